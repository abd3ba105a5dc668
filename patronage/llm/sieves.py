"""Bounded-size, single-hash Bloom filters that let a task drop most non-matching rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BLOOM_FILTER_BITS = 1 << 28


def build_bloom_filter(hashes_df: DataFrame, n_bits: int) -> np.ndarray:
    """Build a Bloom filter from the ``hash`` column. ``n_bits`` must be a power of two.

    Only the aggregated 64-bit words of the bitmap are collected to the driver.
    """
    bits_df = hashes_df.selectExpr(
        f"shiftright(hash & {n_bits - 1}, 6) AS word",
        "shiftleft(1L, int(hash & 63)) AS bit",
    )
    words = bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def build_auto_sized_bloom_filter(
    materialized_df: DataFrame, hash_col: str
) -> np.ndarray:
    """Build a Bloom filter with 32 to 64 bits per row, capped at ``MAX_BLOOM_FILTER_BITS`` in total."""
    n_bits = min(
        max(32 << materialized_df.count().bit_length(), 64), MAX_BLOOM_FILTER_BITS
    )
    return build_bloom_filter(
        materialized_df.select(F.col(hash_col).alias("hash")), n_bits
    )


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership. False positives are possible, but false negatives are not."""
    return (
        bloom_filter[hashes.view(np.int64) >> 6 & len(bloom_filter) - 1]
        >> (hashes.view(np.uint64) & 63)
        & 1
    ).astype(bool)
