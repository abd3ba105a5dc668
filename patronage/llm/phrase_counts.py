"""Exact counts of the frequent phrases in a chunk dictionary, without shuffling rare phrases as text.

A phrase is counted in the chunk that owns its first word, weighted by the chunk's frequency. An n-word phrase can be
frequent only if both of its (n - 1)-word subphrases are (Apriori pruning). So for each length in turn, phrases are
first counted by a short hash, at four bytes each, and hashes that reach the minimum count are added to a Bloom filter
of bounded size. Phrases that pass the filters are then counted by their text. Hash collisions and saturated filters
only add false positives, which cost time but do not affect the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_by_size,
    mix64,
    offsets_to_parent_indices,
    batch_ranges,
)
from patronage.llm.packing import pack_binary, run_offsets, unpack_binary
from patronage.llm.prefix_free import extract_byte_ranges, split_chunk_words
from patronage.llm.sieves import (
    MAX_BLOOM_FILTER_BITS,
    build_bloom_filter,
    might_contain,
)
from patronage.llm.texts import SLICE_BYTES, SPACE, TextBatch, WordSpans, hash_bytes

# Approximate number of occurrences a task pre-aggregates before emitting partial counts.
_ENTRY_BATCH_SIZE = 1 << 21
# Each 32-bit entry packs a hash's offset within its range and a saturating count.
_PLACE_BITS, _COUNT_BITS = 22, 10
_SATURATED_COUNT = (1 << _COUNT_BITS) - 1


class _PhraseOccurrences(NamedTuple):
    """Phrases of one ``length`` owned by ``chunks``, with their ``rows``, first-word indices (``firsts``) and ``hashes``."""

    chunks: pa.RecordBatch
    words: WordSpans
    length: int
    rows: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    def weights(self) -> np.ndarray:
        return self.chunks["frequency"].to_numpy()[self.rows]

    def spelled_out(self) -> pa.Table:
        starts = self.words.starts[self.firsts]
        ends = self.words.ends[self.firsts + self.length - 1]
        phrases = (
            extract_byte_ranges(self.words.data, starts, ends)
            .to_arrow()
            .cast(pa.string())
        )
        return pa.table(
            {
                "lang": self.chunks["lang"].take(self.rows),
                "phrase": phrases,
                "count": self.weights(),
            }
        )


def count_frequent_phrases(
    dictionary: DataFrame,
    max_words: int,
    min_count: int,
    max_filter_bits: int = MAX_BLOOM_FILTER_BITS,
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases of 1 to ``max_words`` words seen at least ``min_count`` times.

    The dictionary is scanned once per phrase length, so it should be materialized. ``max_filter_bits`` must be a power
    of two and at least 64.
    """
    n_words = (
        dictionary.agg(F.sum(F.col("n_owned") * F.col("frequency"))).first()[0] or 0
    )
    chunks = dictionary.withColumn("lang_hash", F.xxhash64("lang"))
    # At most ``n_words // min_count`` phrases of each length can be frequent.
    filter_bits = min(
        max(4 << (n_words // min_count).bit_length(), 64), max_filter_bits
    )
    hash_bits = max(2 * n_words, filter_bits).bit_length()
    bloom_filters = []
    while len(bloom_filters) < max_words - 1 and not (
        bloom_filters and np.bitwise_count(bloom_filters[-1]).mean() > 56
    ):
        bloom_filters.append(
            build_bloom_filter(
                _find_frequent_hashes(
                    chunks, tuple(bloom_filters), hash_bits, min_count
                ),
                filter_bits,
            )
        )
    return _count_phrases_exact(chunks, bloom_filters, max_words, min_count)


def _count_phrases_exact(
    chunks: DataFrame,
    bloom_filters: Sequence[np.ndarray],
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count phrases by text, shuffling partial counts as one row per language and bucket with newline-delimited phrases."""
    n_buckets = 4 * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (
            _sum_phrase_counts([occurrences.spelled_out()])
            for occurrences in _iter_occurrences(batches, bloom_filters, max_words)
        )
        for totals in map(
            _sum_phrase_counts, batch_by_size(tables, _ENTRY_BATCH_SIZE // 2)
        ):
            langs, phrases, counts = (
                column.combine_chunks() for column in totals.columns
            )
            texts = TextBatch.of(phrases)
            lang_codes = langs.dictionary_encode().indices.to_numpy()
            buckets = (
                hash_bytes(texts.data, texts.offsets[:-1], np.diff(texts.offsets)).view(
                    np.int64
                )
                % n_buckets
            )
            order = np.lexsort([counts.to_numpy(), buckets, lang_codes])
            offsets = run_offsets(lang_codes[order], buckets[order])
            lines = TextBatch.of(
                pc.binary_join_element_wise(phrases.take(order), "", "\n")
            )
            first_rows = order[offsets[:-1]]
            packed_columns = pack_binary(
                lines.data, lines.offsets[offsets]
            ), pack_binary(counts.to_numpy()[order], offsets)
            yield pa.record_batch(
                [langs.take(first_rows), buckets[first_rows], *packed_columns],
                ["lang", "bucket", "lines", "counts"],
            )
        pa.default_memory_pool().release_unused()

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = []
        for batch in batches:
            phrases = pc.split_pattern(
                pc.utf8_rtrim(batch["lines"].cast(pa.string()), "\n"), "\n"
            ).flatten()
            columns = (
                pa.repeat(key[0], len(phrases)),
                phrases,
                unpack_binary(batch["counts"], np.int64),
            )
            totals = [
                _sum_phrase_counts(
                    [*totals, pa.table(list(columns), ["lang", "phrase", "count"])]
                )
            ]
        yield from totals[0].filter(pc.field("count") >= min_count).to_batches()

    partial_counts = chunks.mapInArrow(
        count_partition, "lang string, bucket bigint, lines binary, counts binary"
    )
    return partial_counts.groupBy("lang", "bucket").applyInArrow(
        merge_counts, "lang string, phrase string, count bigint"
    )


def _iter_occurrences(
    batches: Iterable[pa.RecordBatch],
    bloom_filters: Sequence[np.ndarray],
    max_words: int,
) -> Iterator[_PhraseOccurrences]:
    """Yield, per slice of chunks and length, the phrases that pass the available filters along with all their subphrases."""
    for batch in batches:
        texts = TextBatch.of(batch["chunk"])
        for start, stop in batch_ranges(texts.offsets, SLICE_BYTES):
            chunks = batch[start:stop]
            words = split_chunk_words(texts.between(start, stop))
            rows = offsets_to_parent_indices(words.offsets)
            word_hashes = words.hashes()
            has_next_word = words.data[words.ends] == SPACE
            phrase_starts = np.arange(len(rows))
            is_owned = (
                phrase_starts
                < (words.offsets[:-1] + chunks["n_owned"].to_numpy())[rows]
            )
            hashes = chunks["lang_hash"].to_numpy().view(np.uint64)[rows]
            for length in range(1, max_words + 1):
                hashes = mix64(
                    hashes * GOLDEN_RATIO_64 + word_hashes[phrase_starts + length - 1]
                )
                if length <= len(bloom_filters):
                    candidates = np.flatnonzero(
                        might_contain(bloom_filters[length - 1], hashes)
                    )
                    phrase_starts = phrase_starts[candidates]
                    hashes = hashes[candidates]
                owned = np.flatnonzero(is_owned[phrase_starts])
                yield _PhraseOccurrences(
                    chunks,
                    words,
                    length,
                    rows[phrase_starts[owned]],
                    phrase_starts[owned],
                    hashes[owned],
                )
                extendable = np.flatnonzero(
                    (np.diff(phrase_starts) == 1) & has_next_word[phrase_starts[:-1]]
                )
                phrase_starts = phrase_starts[extendable]
                hashes = hashes[extendable]


def _find_frequent_hashes(
    chunks: DataFrame,
    bloom_filters: Sequence[np.ndarray],
    hash_bits: int,
    min_count: int,
) -> DataFrame:
    """Return the low bits of the ``hash`` of every frequent phrase of the next length, plus a few false positives."""
    length = len(bloom_filters) + 1
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_bits = min(max(hash_bits - (4 * n_partitions).bit_length(), 1), _PLACE_BITS)

    def encode_entries(occurrences: _PhraseOccurrences) -> np.ndarray:
        return (
            occurrences.hashes.view(np.int64) & (1 << hash_bits) - 1
        ) << _COUNT_BITS | np.minimum(occurrences.weights(), _SATURATED_COUNT)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = (
            occurrences
            for occurrences in _iter_occurrences(batches, bloom_filters, length)
            if occurrences.length == length
        )
        for entry_arrays in batch_by_size(
            map(encode_entries, longest), _ENTRY_BATCH_SIZE
        ):
            entries = np.sort(np.concatenate(entry_arrays))
            run_starts = run_offsets(entries >> _COUNT_BITS)[:-1]
            hashes = entries[run_starts] >> _COUNT_BITS
            counts = np.add.reduceat(entries & _SATURATED_COUNT, run_starts)
            entries = (
                (hashes & (1 << offset_bits) - 1) << _COUNT_BITS
                | np.minimum(counts, _SATURATED_COUNT)
            ).astype(np.uint32)
            offsets = run_offsets(hashes >> offset_bits)
            yield pa.record_batch(
                {
                    "range": hashes[offsets[:-1]] >> offset_bits,
                    "entries": pack_binary(entries, offsets),
                }
            )

    def merge_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << offset_bits, np.int64)
        for batch in batches:
            entries = unpack_binary(batch["entries"], np.uint32).astype(np.int64)
            counts = entries & _SATURATED_COUNT
            np.add.at(
                totals,
                entries >> _COUNT_BITS,
                np.where(counts == _SATURATED_COUNT, min_count, counts),
            )
        yield pa.record_batch(
            {
                "hash": key[0].as_py() << offset_bits
                | np.flatnonzero(totals >= min_count)
            }
        )

    return (
        chunks.mapInArrow(count_partition, "range bigint, entries binary")
        .groupBy("range")
        .applyInArrow(merge_counts, "hash bigint")
    )


def _sum_phrase_counts(tables: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by(["lang", "phrase"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).select(
        ["lang", "phrase", "count"]
    )
