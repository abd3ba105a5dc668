"""Detect documents that contain a benchmark item, verbatim or paraphrased, using latent semantic retrieval.

1. Inverse document frequencies (IDF) are computed over the passages of the whole corpus.
2. A single randomized SVD factorizes the TF-IDF matrix of all benchmark and corpus passages, restricted to the
   benchmark's vocabulary. The projected benchmark passages form the index.
3. Each document passage is projected and searched by cosine similarity. The index is sent to the executors, so the
   search needs no shuffle. A benchmark too large for one index is searched block by block, with the same result.
4. Candidates are verified by word-level longest common subsequence, with a lower threshold if the answer also appears.

Paraphrases of very short items are indistinguishable from chance, so those items are matched exactly instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    GOLDEN_RATIO_64,
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from patronage.llm.frames import unique_column_name
from patronage.llm.scripts import segment_unspaced_scripts
from patronage.llm.sequences import common_subsequence_length
from patronage.llm.svd import SPARSE_ROW_SCHEMA, SparseRows, stacked_singular_vectors
from patronage.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    TextBatch,
    map_texts,
    compute_text_histogram,
    to_valid_utf8,
)
from patronage.runtime import materialize, run_with_metrics

# Document passages span two strides, so adjacent ones overlap by half. Items are split only if longer than four.
STRIDE_WORDS = 16
ITEM_PASSAGE_WORDS = 4 * STRIDE_WORDS
_FREQUENCY_BITS = 18
_VOCABULARY_BITS = 22
_PASSAGE_BITS = 26
_COSINE_BATCH_SIZE = 1 << 21
# Per-item overhead added to the text size, so that a large number of short items cannot overfill an index.
_ITEM_BYTES = 64
_LEAK_FIELDS = {
    "item_id": pa.int64(),
    "cosine": pa.float64(),
    "overlap": pa.float64(),
    "has_answer": pa.bool_(),
}
_LEAKS_DDL = "array<struct<item_id: bigint, cosine: double, overlap: double, has_answer: boolean>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and index size limits.

    A candidate must reach ``min_cosine``. It is a leak if the surrounding text contains ``min_overlap`` of the item's
    words in order, or ``min_overlap_with_answer`` of them plus the answer, or ``excerpt_words`` consecutive words. An
    item without an ``answer`` is treated as a completion task whose answer is its last ``closing_words`` words. The
    cosine threshold is low because a paraphrase may retain only the item's most common, lowest-weighted words.

    Items shorter than ``min_item_words`` require an exact match. They are ignored if their total information content
    is below ``min_item_bits``, as with "of the"; any three words meet the default.

    The SVD is fitted on the items and the whole corpus, and keeps ``rank`` dimensions. Beyond ``max_columns`` terms,
    multiple terms share a column. Each index holds about ``index_bytes`` of benchmark text.
    """

    min_cosine: float = 0.1
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.45
    excerpt_words: int = 20
    closing_words: int = 5
    min_item_words: int = 6
    min_item_bits: float = 12.0
    rank: int = 256
    max_columns: int = 1 << 15
    index_bytes: int = 8_000_000


class Vocabulary(NamedTuple):
    """IDF weights per term bucket, and the hash ``slots`` of the benchmark's terms, mapped to ``n_columns`` columns."""

    idf: np.ndarray
    slots: pa.Array
    n_columns: int

    def weights(self, terms: np.ndarray) -> np.ndarray:
        return self.idf[terms & len(self.idf) - 1]

    def bits(self, terms: np.ndarray) -> float:
        """Return the information content of the terms in bits: how unlikely the sequence is to occur by chance."""
        return float(
            (self.weights(terms) / math.log(2) + math.log2(STRIDE_WORDS)).sum()
        )


class PassageTermCounts(NamedTuple):
    """Distinct terms and their counts, sorted by passage, with the offset of each text's first passage."""

    passages: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def count(
        cls, passages: np.ndarray, terms: np.ndarray, offsets: np.ndarray
    ) -> PassageTermCounts:
        term_bits = 63 - _PASSAGE_BITS
        packed_keys, counts = np.unique(
            passages << term_bits | terms, return_counts=True
        )
        return cls(
            packed_keys >> term_bits,
            packed_keys & (1 << term_bits) - 1,
            counts,
            offsets,
        )

    @classmethod
    def overlapping(
        cls, terms: np.ndarray, word_offsets: np.ndarray
    ) -> PassageTermCounts:
        n_strides = -(-np.diff(word_offsets) // STRIDE_WORDS)
        offsets = lengths_to_offsets(np.maximum(n_strides - 1, n_strides > 0))
        rows = offsets_to_parent_indices(word_offsets)
        passage_ids = (
            offsets[rows] + (np.arange(len(terms)) - word_offsets[rows]) // STRIDE_WORDS
        )
        in_current = passage_ids < offsets[rows + 1]
        in_previous = passage_ids > offsets[rows]
        return cls.count(
            np.append(passage_ids[in_current], passage_ids[in_previous] - 1),
            np.append(terms[in_current], terms[in_previous]),
            offsets,
        )

    def tf_idf(self, vocabulary: Vocabulary) -> SparseRows:
        """Return TF-IDF rows, L2-normalized over all terms and then restricted to the vocabulary."""
        weights = np.sqrt(self.counts) * vocabulary.weights(self.terms)
        norms = np.sqrt(np.bincount(self.passages, weights**2))
        columns = (
            pc.index_in(_term_slots(self.terms), vocabulary.slots)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(columns >= 0)
        rows = self.passages[in_vocab]
        return SparseRows(
            rows,
            columns[in_vocab] % vocabulary.n_columns,
            weights[in_vocab] / norms[rows],
            self.offsets[-1],
        )


class BenchmarkItem(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray


class ItemPassage(NamedTuple):
    """A passage of an item. With ``is_seam``, it spans a passage boundary and only detects excerpts that cross it."""

    item: int
    start: int
    stop: int
    is_seam: bool = False


def _hash_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = segment_unspaced_scripts(texts).words(PUNCTUATION_SPLIT_TABLE)
    return (words.hashes() >> _PASSAGE_BITS + 1).view(np.int64), words.offsets


def _term_slots(terms: np.ndarray) -> np.ndarray:
    return terms & (1 << _VOCABULARY_BITS) - 1


def _ngram_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` terms."""
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = hashes * GOLDEN_RATIO_64 + terms[offset : offset + len(hashes)].view(
            np.uint64
        )
    return hashes


class BenchmarkIndex:
    """Index over one block of items: ``latent`` passage vectors, plus exact-match hashes of short items by length."""

    def __init__(
        self,
        block: pa.Table,
        vocabulary: Vocabulary,
        basis: np.ndarray,
        rule: DecontaminationConfig,
    ):
        self.vocabulary = vocabulary
        self.basis = basis
        self.rule = rule
        texts, answers = (
            _hash_terms_per_text(TextBatch.of(block[name].combine_chunks()))
            for name in ("text", "answer")
        )
        resolved_answers = (
            answer if len(answer) else words[-rule.closing_words :]
            for words, answer in zip(texts, answers)
        )
        self.items = list(
            map(BenchmarkItem, block["item_id"].to_pylist(), texts, resolved_answers)
        )
        self.passages = list(_split_item_passages(texts, rule))
        self.latent = _build_item_tf_idf(texts, self.passages, vocabulary).times(basis)
        self.short: dict[int, dict[int, list[BenchmarkItem]]] = defaultdict(dict)
        for item in self.items:
            length = len(item.terms)
            if (
                0 < length < rule.min_item_words
                and vocabulary.bits(item.terms) >= rule.min_item_bits
            ):
                self.short[length].setdefault(
                    _ngram_hashes(item.terms, length).item(), []
                ).append(item)

    def candidates(self, rows: SparseRows) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage, item passage, cosine)`` for every pair that reaches ``min_cosine`` in the latent space.

        The passage's projected norm is clamped to at least the item's. Otherwise a single word shared by chance could
        give an unrelated passage a near-perfect similarity.
        """
        if not self.passages:
            return
        projected = rows.times(self.basis)
        item_norms = np.linalg.norm(self.latent, axis=1)
        norms = np.sqrt(np.vecdot(projected, projected))
        batch_size = max(1, _COSINE_BATCH_SIZE // len(item_norms))
        eligible = np.flatnonzero(norms >= self.rule.min_cosine * item_norms.min())
        for passages in (
            eligible[start : start + batch_size]
            for start in range(0, len(eligible), batch_size)
        ):
            dot_products = projected[passages] @ self.latent.T
            batch_rows, items = np.divmod(
                np.flatnonzero(dot_products > self.rule.min_cosine * item_norms**2),
                len(item_norms),
            )
            passage_norms = np.maximum(norms[passages[batch_rows]], item_norms[items])
            cosines = dot_products[batch_rows, items] / (
                passage_norms * item_norms[items]
            )
            is_similar = cosines >= self.rule.min_cosine
            yield from zip(
                passages[batch_rows[is_similar]].tolist(),
                items[is_similar].tolist(),
                cosines[is_similar].tolist(),
            )

    def leaks(self, texts: TextBatch) -> pa.Array:
        terms, word_offsets = _hash_terms(texts)
        passages = PassageTermCounts.overlapping(terms, word_offsets)
        rows = offsets_to_parent_indices(passages.offsets)
        best_matches = defaultdict(dict)
        overlap_cache = {}
        for passage, item_passage_idx, cosine in self.candidates(
            passages.tf_idf(self.vocabulary)
        ):
            row, item_passage = rows[passage], self.passages[item_passage_idx]
            words = terms[word_offsets[row] : word_offsets[row + 1]]
            start = (passage - passages.offsets[row]) * STRIDE_WORDS
            if match := self._confirm(item_passage, words, start):
                item, (overlap, has_answer) = self.items[item_passage.item], match
                if len(item.terms) > ITEM_PASSAGE_WORDS:
                    # Passages of one occurrence imply roughly the same start, so its overlap is computed once or twice.
                    cache_key = (
                        row,
                        item_passage.item,
                        (start - item_passage.start) // (len(item.terms) // 2),
                    )
                    overlap = overlap_cache[cache_key] = overlap_cache.get(
                        cache_key
                    ) or _full_item_overlap(item.terms, words, cache_key[2])
                best_matches[row][item.item_id] = max(
                    best_matches[row].get(item.item_id, ()),
                    (overlap, has_answer, cosine),
                )
        for row, item, has_answer in self._short_items(terms, word_offsets):
            best_matches[row][item.item_id] = max(
                best_matches[row].get(item.item_id, ()), (1.0, has_answer, 1.0)
            )
        leaks_per_text = [
            [
                (item_id, cosine, overlap, has_answer)
                for item_id, (overlap, has_answer, cosine) in best_matches[row].items()
            ]
            for row in range(len(texts))
        ]
        return pa.array(leaks_per_text, pa.list_(pa.struct(_LEAK_FIELDS)))

    def _short_items(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, BenchmarkItem, bool]]:
        """Yield the row, the item and whether its answer is nearby, for each exact match of a short item."""
        for length, items in self.short.items():
            hashes = _ngram_hashes(terms, length)
            starts = pc.indices_nonzero(
                pc.is_in(hashes, pa.array(items, pa.uint64()))
            ).to_pylist()
            for start, row in zip(
                starts, np.searchsorted(offsets, starts, "right") - 1
            ):
                for item in (
                    items[hashes.item(start)]
                    if start + length <= offsets[row + 1]
                    else ()
                ):
                    context = terms[
                        start : min(
                            start + length + len(item.answer) + STRIDE_WORDS,
                            offsets[row + 1],
                        )
                    ]
                    yield row, item, _has_common_ngram(
                        item.answer.tolist(), context.tolist(), len(item.answer)
                    )

    def _confirm(
        self, item_passage: ItemPassage, words: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Verify the candidate passage at ``start``. Return ``(overlap, has_answer)`` if it is a leak, else None."""
        item = self.items[item_passage.item]
        terms = item.terms[item_passage.start : item_passage.stop].tolist()
        window_start = max(start - len(terms), 0)
        window_stop = start + 2 * STRIDE_WORDS + len(terms)
        lcs_length = common_subsequence_length(
            terms, words[window_start:window_stop].tolist()
        )
        rule, overlap = self.rule, lcs_length / len(terms)
        if (
            overlap < min(rule.min_overlap, rule.min_overlap_with_answer)
            and lcs_length < rule.excerpt_words
        ):
            return None
        context = words[
            window_start : window_stop + len(item.answer) + STRIDE_WORDS
        ].tolist()
        has_answer = _has_common_ngram(item.answer.tolist(), context, len(item.answer))
        meets_threshold = overlap >= rule.min_overlap or (
            has_answer and overlap >= rule.min_overlap_with_answer
        )
        is_leak = (meets_threshold and not item_passage.is_seam) or _has_common_ngram(
            terms, context, rule.excerpt_words
        )
        return (overlap, has_answer) if is_leak else None


def _full_item_overlap(
    item_terms: np.ndarray, words: np.ndarray, start_bucket: int
) -> float:
    """Return the fraction of a long item's words that appear in order around one occurrence.

    ``start_bucket`` is the occurrence's start position, in units of half the item's length.
    """
    half_length = len(item_terms) // 2
    window = words[
        max(start_bucket * half_length - ITEM_PASSAGE_WORDS, 0) : (start_bucket + 3)
        * half_length
        + ITEM_PASSAGE_WORDS
    ]
    return common_subsequence_length(item_terms.tolist(), window.tolist()) / len(
        item_terms
    )


def _has_common_ngram(first: list[int], second: list[int], length: int) -> bool:
    ngram_sets = (
        {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}
        for words in (first, second)
    )
    return bool(set.intersection(*ngram_sets))


def _compute_idf(docs: DataFrame) -> tuple[np.ndarray, float]:
    """Return the IDF of each term bucket, treating each stride as a document, and the approximate total word count."""
    n_buckets = 1 << _FREQUENCY_BITS

    def compute_bucket_ids(texts: TextBatch) -> np.ndarray:
        terms, offsets = _hash_terms(texts)
        stride_offsets = lengths_to_offsets(-(-np.diff(offsets) // STRIDE_WORDS))
        rows = offsets_to_parent_indices(offsets)
        strides = PassageTermCounts.count(
            stride_offsets[rows]
            + (np.arange(len(terms)) - offsets[rows]) // STRIDE_WORDS,
            terms,
            stride_offsets,
        )
        return np.append(
            strides.terms % n_buckets, np.full(stride_offsets[-1], n_buckets)
        )

    counts = compute_text_histogram(docs, compute_bucket_ids, n_buckets + 1)
    return (
        np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32),
        counts[-1] * STRIDE_WORDS,
    )


def _hash_terms_per_text(texts: TextBatch) -> list[np.ndarray]:
    terms, offsets = _hash_terms(texts)
    return np.split(terms, offsets[1:-1])


def _split_item_passages(
    items: list[np.ndarray], rule: DecontaminationConfig
) -> Iterator[ItemPassage]:
    for item_idx, n_words in enumerate(map(len, items)):
        if n_words >= max(rule.min_item_words, 1):
            boundaries = (
                np.linspace(0, n_words, math.ceil(n_words / ITEM_PASSAGE_WORDS) + 1)
                .astype(int)
                .tolist()
            )
            yield from (
                ItemPassage(item_idx, *bounds) for bounds in pairwise(boundaries)
            )
            for boundary in boundaries[1:-1]:
                start = max(boundary - rule.excerpt_words + 1, 0)
                stop = min(boundary + rule.excerpt_words - 1, n_words)
                if stop - start >= rule.excerpt_words:
                    yield ItemPassage(item_idx, start, stop, is_seam=True)


def _build_item_tf_idf(
    items: list[np.ndarray], passages: list[ItemPassage], vocabulary: Vocabulary
) -> SparseRows:
    passage_terms = [
        items[passage.item][passage.start : passage.stop] for passage in passages
    ]
    terms = np.concatenate([np.zeros(0, np.int64), *passage_terms])
    passage_ids = offsets_to_parent_indices(
        lengths_to_offsets(list(map(len, passage_terms)))
    )
    return PassageTermCounts.count(
        passage_ids, terms, np.arange(len(passage_terms) + 1)
    ).tf_idf(vocabulary)


def _latent_basis(
    items: DataFrame,
    docs: DataFrame,
    weight: float,
    vocabulary: Vocabulary,
    rule: DecontaminationConfig,
) -> np.ndarray:
    def vectorize_items(texts: TextBatch) -> pa.Array:
        terms = _hash_terms_per_text(texts)
        passages = list(_split_item_passages(terms, rule))
        offsets = np.searchsorted(
            [passage.item for passage in passages], np.arange(len(texts) + 1)
        )
        return make_list_array(
            offsets, _build_item_tf_idf(terms, passages, vocabulary).to_arrow()
        )

    def vectorize_corpus(batch: pa.RecordBatch) -> Iterator[SparseRows]:
        for texts in TextBatch.of(batch["text"]).slices():
            rows = PassageTermCounts.overlapping(*_hash_terms(texts)).tf_idf(vocabulary)
            yield rows._replace(values=rows.values * weight)

    item_vectors_df = items.select(
        F.explode(map_texts(vectorize_items, f"array<{SPARSE_ROW_SCHEMA}>")).alias(
            "entries"
        )
    )
    matrix_df = materialize(item_vectors_df.hint("rebalance"))
    corpus_df = docs.select(to_valid_utf8().alias("text"))
    return stacked_singular_vectors(
        matrix_df, corpus_df, vectorize_corpus, vocabulary.n_columns, rule.rank
    )


def build_benchmark_indexes(
    docs: DataFrame, benchmark: DataFrame, rule: DecontaminationConfig
) -> Iterator[BenchmarkIndex]:
    """Yield one index per benchmark block, all sharing a basis. Only one block's text is collected at a time."""
    answer = to_valid_utf8("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        to_valid_utf8().alias("text"),
        answer.alias("answer"),
    )
    total_bytes = F.sum(F.octet_length("text") + F.octet_length("answer") + _ITEM_BYTES)
    items, metrics = run_with_metrics(
        items.distinct(), materialize, n_bytes=total_bytes
    )
    counts = compute_text_histogram(
        items, lambda texts: _term_slots(_hash_terms(texts)[0]), 1 << _VOCABULARY_BITS
    )
    if not len(slots := np.flatnonzero(counts)):
        return
    idf, n_words = _compute_idf(docs)
    vocabulary = Vocabulary(idf, pa.array(slots), min(len(slots), rule.max_columns))
    # Cap the corpus's total weight at that of the items, or corpus topics would dominate the latent dimensions.
    basis = _latent_basis(
        items,
        docs,
        math.sqrt(min(1, counts.sum() / 2 / max(n_words, 1))),
        vocabulary,
        rule,
    )
    n_blocks = math.ceil(metrics["n_bytes"] / rule.index_bytes)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        if len(block):
            yield BenchmarkIndex(block, vocabulary, basis, rule)


def _add_leaks_column(
    docs: DataFrame, benchmark: DataFrame, rule: DecontaminationConfig, output_col: str
) -> DataFrame:
    """Add each document's leaks as ``output_col``.

    The first index is applied lazily. Matches from any others are materialized, so at most two indexes are in memory
    at a time.
    """
    indexes = build_benchmark_indexes(docs, benchmark, rule)
    empty_leaks = F.array().cast(_LEAKS_DDL)
    first_index = next(indexes, None)
    first_leaks = (
        map_texts(first_index.leaks, _LEAKS_DDL) if first_index else empty_leaks
    )
    digest = F.md5("text")
    leak_dfs = [
        materialize(docs.select(digest, F.explode(map_texts(index.leaks, _LEAKS_DDL))))
        for index in indexes
    ]
    if not leak_dfs:
        return docs.withColumn(output_col, F.sort_array(first_leaks))
    by_digest = (
        reduce(DataFrame.union, leak_dfs).toDF("digest", "leak").groupBy("digest")
    )
    other_leaks_df = by_digest.agg(F.collect_set("leak").alias("leaks")).select(
        F.struct("*").alias(output_col)
    )
    joined_df = docs.join(other_leaks_df, digest == F.col(output_col)["digest"], "left")
    return joined_df.withColumn(
        output_col,
        F.sort_array(
            F.concat(first_leaks, F.coalesce(F.col(output_col)["leaks"], empty_leaks))
        ),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add ``leaks``: the items found in the text, sorted by ``item_id``, with ``cosine``, ``overlap``, ``has_answer``.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``. ``overlap`` is a fraction of the whole item,
    regardless of its length. Text is tokenized on ASCII whitespace and punctuation, with A-Z lowercased; in scripts
    without spaces, each character is a word. Null and empty texts on either side match nothing, duplicate items are
    reported once, and an item with a null ID is reported with a null ``item_id``. Each row is searched in full and
    independently, regardless of its ID or duplicates. Empty input gives an empty result, and an empty benchmark gives
    no leaks.
    """
    temp_col = unique_column_name(docs)
    return (
        _add_leaks_column(docs, benchmark, rule, temp_col)
        .withColumn("leaks", F.col(temp_col))
        .drop(temp_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, with the schema unchanged."""
    temp_col = unique_column_name(docs)
    return (
        _add_leaks_column(docs, benchmark, rule, temp_col)
        .filter(F.size(temp_col) == 0)
        .drop(temp_col)
    )
