"""Key lookups on large tables, at a cost that scales with the number of keys rather than the table size.

A plain join would scan the whole table, so the keys are also summarized as a bounded-size predicate that Spark pushes
down to the Parquet reader. Small key sets become equality predicates, which let Parquet Bloom filters skip row groups
regardless of key distribution. Larger sets become range predicates, which skip the row groups and pages between the
ranges. The remaining rows are then joined with the keys: by broadcast if the key set is small enough, and otherwise
after prefiltering with a bounded-size Bloom filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import materialize, run_with_metrics

MAX_RANGES = 128
SIEVE_FROM_ROWS = 50_000
# The Bloom filter is capped at 16 MB. More keys mean more false positives reach the join, but the result is the same.
_SIEVE_BLOCKS, _WORDS_PER_BLOCK = 1 << 17, 16


class KeySet:
    """The materialized distinct, non-null values of ``column``. ``ranges`` is computed only for integer keys."""

    def __init__(self, df: DataFrame, column: str):
        metrics = {"size": F.count("*"), "low": F.min(column), "high": F.max(column)}
        self.keys, stats = run_with_metrics(
            df.select(column).dropna().distinct(), materialize, **metrics
        )
        self.column, self.size = column, stats["size"]
        self.ranges = (
            self._covering_ranges(stats["high"] - stats["low"])
            if isinstance(stats["low"], int)
            else []
        )

    def within(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose value in the key column is in this set.

        The rebalance adds a stage boundary, without which Spark could not split a skewed key in a subsequent join.
        """
        predicate = (
            _build_or_predicate([self._between(*bounds) for bounds in self.ranges])
            if self.ranges
            else F.lit(self.size > 0)
        )
        filtered_df = table.filter(predicate)
        if self.size > len(self.ranges):
            filtered_df = prefiltered_join(
                filtered_df,
                self.keys.filter(predicate),
                self.column,
                "left_semi",
                self.size,
            )
        return filtered_df.select(table.columns).hint("rebalance")

    def outside(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in this set (an anti join)."""
        return prefiltered_join(
            table, self.keys, self.column, "left_anti", self.size
        ).select(table.columns)

    def outside_in_place(
        self, table: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Like ``outside``, but keep rows in their input partitions.

        Only the few rows that pass the Bloom filter are shuffled, and these are rebalanced by ``partition_columns``.
        """
        if self.size < SIEVE_FROM_ROWS:
            return table.join(F.broadcast(self.keys), self.column, "left_anti").select(
                table.columns
            )
        candidate_df, unmatched_df = _split_by_key_filter(table, self.keys, self.column)
        return unmatched_df.unionByName(
            candidate_df.join(self.keys, self.column, "left_anti").hint(
                "rebalance", *partition_columns
            )
        )

    def _covering_ranges(self, span: int) -> list[tuple[int, int]]:
        """Return inclusive ranges that cover all keys.

        Small sets get one range per key. Otherwise, keys are grouped into equal-width bins, and each run of consecutive
        non-empty bins yields one range from its minimum key to its maximum key.
        """
        if self.size <= MAX_RANGES:
            return sorted((key, key) for (key,) in self.keys.collect())
        bin_expr = F.shiftright(self.column, (span // (MAX_RANGES - 1)).bit_length())
        bins = sorted(
            self.keys.groupBy(bin_expr)
            .agg(F.min(self.column), F.max(self.column))
            .collect()
        )
        bin_ids = {bin_id for bin_id, _, _ in bins}
        lower_bounds = (low for bin_id, low, _ in bins if bin_id - 1 not in bin_ids)
        return list(
            zip(
                lower_bounds,
                (high for bin_id, _, high in bins if bin_id + 1 not in bin_ids),
            )
        )

    def _between(self, low: int, high: int) -> str:
        return (
            f"{self.column} = {low}L"
            if low == high
            else f"{self.column} >= {low}L AND {self.column} <= {high}L"
        )


def filter_by_keys(table: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Return the rows of ``table`` whose ``column`` value appears in ``keys_df``."""
    return KeySet(keys_df, column).within(table)


def prefiltered_join(
    table: DataFrame, right_df: DataFrame, column: str, how: str, n_rows: int
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join where ``right_df`` matches a small part of ``table``.

    ``n_rows`` is the approximate row count of ``right_df``. If it is too large to broadcast, Spark would shuffle and
    sort the whole table. Instead, a Bloom filter that sets three bits per key is broadcast, and only the rows that pass
    it are shuffled for the join.
    """
    if n_rows < SIEVE_FROM_ROWS:
        return table.join(right_df, column, how)
    candidate_df, unmatched_df = _split_by_key_filter(table, right_df, column)
    joined_df = candidate_df.join(right_df, column, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def prefilter_for_join(
    table: DataFrame, keys_df: DataFrame, column: str, n_rows: int
) -> DataFrame:
    """Prefilter ``table`` for a later join with ``keys_df`` (about ``n_rows`` rows). May keep false positives."""
    if n_rows < SIEVE_FROM_ROWS:
        return table.join(keys_df.select(column).distinct(), column, "left_semi").hint(
            "rebalance"
        )
    return _split_by_key_filter(table, keys_df, column)[0]


def _split_by_key_filter(
    table: DataFrame, keys_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` into possible matches and definite non-matches, using a blocked Bloom filter of the keys."""
    key_hash = f"xxhash64(try_cast(`{column}` AS {dict(table.dtypes)[column]}))"
    block_index = F.expr(f"shiftright({key_hash}, 32) & {_SIEVE_BLOCKS - 1}")
    word_index = f"int(shiftright({key_hash}, 18) & {_WORDS_PER_BLOCK - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    word_aggs = (
        F.expr(f"bit_or(if(word = {index}, bits, 0L))")
        for index in range(_WORDS_PER_BLOCK)
    )
    key_bits_df = keys_df.select(
        block_index.alias("_block"),
        F.expr(f"{word_index} AS word"),
        F.expr(f"{bit_mask} AS bits"),
    )
    bloom_filter_df = (
        key_bits_df.repartition("_block")
        .groupBy("_block")
        .agg(F.array(*word_aggs).alias("_words"))
    )
    joined_df = table.join(
        F.broadcast(bloom_filter_df), block_index == F.col("_block"), "left"
    )
    might_match = F.expr(f"(~_words[{word_index}] & ({bit_mask})) <=> 0L")
    candidate_df, unmatched_df = (
        joined_df.filter(condition).drop("_block", "_words")
        for condition in (might_match, ~might_match)
    )
    return candidate_df, unmatched_df


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine ``conditions`` with OR as a balanced tree, to limit recursion depth in Spark and Parquet."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])}) OR ({_build_or_predicate(conditions[middle:])})"
