"""Toxicity scoring for deobfuscated text.

Abuse is typically a few words in otherwise ordinary text, so a full-vocabulary model would dilute the signal. Instead,
words and stems that are significantly overrepresented in toxic examples form a lexicon, and a logistic regression is
fitted on their counts and the text length. The total count is also a feature, so terms with few examples share weight
with the others. Both steps operate only on the output of :mod:`patronage.llm.deobfuscation`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    make_struct_array,
)
from patronage.llm.deobfuscation import CharNgramModel
from patronage.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    SLICE_BYTES,
    TextBatch,
    hash_bytes,
    map_texts,
)
from patronage.runtime import materialize

MAX_EXAMPLES = 20_000
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum G statistic for a term, and minimum toxic fraction of the documents that contain it.
MIN_EVIDENCE, MIN_PRECISION = 15.0, 0.5
# Long texts contain almost any stem by chance, so a document only counts fully with one occurrence per this many words.
WORDS_PER_OCCURRENCE = 200
_ROW_BITS = 20
# Features appended after the per-term features: total term count, text length and bias.
_N_GENERAL_FEATURES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A character n-gram model, the lexicon's term hashes, and the weights of the per-term and general features."""

    characters: CharNgramModel
    lexicon: pa.Array
    weights: np.ndarray

    def score(self) -> Column:
        """Return a column with the probability that ``text`` is toxic."""

        def score_batch(texts: TextBatch) -> pa.Array:
            features = _extract_features(self.characters.restore(texts), self.lexicon)
            return pa.array(
                _sigmoid(_compute_margins(*_to_coo(features), self.weights))
            )

        return map_texts(score_batch, "double")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train the character model on all ``docs`` and fit the classifier to ``labels``, with columns ``(doc_id, toxic)``.

    At most ``max_examples`` labelled documents are sampled by id hash, which also bounds the data broadcast and
    collected. Null ids and labels are ignored, and a document with several labels is toxic if any of them is. Exact and
    near duplicates are usually reduced to one example. Without toxic examples, all scores are low.
    """
    char_model = CharNgramModel.train(docs)

    def preprocess(texts: TextBatch) -> pa.Array:
        deobfuscated = char_model.restore(texts)
        words = deobfuscated.words()
        minhash = np.zeros(len(texts), np.int64)
        np.minimum.at(
            minhash,
            offsets_to_parent_indices(words.offsets),
            words.ngram_hashes(3).view(np.int64),
        )
        return make_struct_array(
            text=deobfuscated.to_arrow().cast("string"), sketch=minhash
        )

    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    preprocessed = labelled.select(
        "toxic", map_texts(preprocess, "text string, sketch bigint").alias("example")
    )
    examples = materialize(
        preprocessed.groupBy("example.sketch", "toxic").agg(
            F.min("example.text").alias("text")
        )
    )
    lexicon = _select_terms(examples)
    features = map_texts(
        lambda texts: _extract_features(texts, lexicon),
        "array<struct<feature: int, value: float>>",
    )
    train_df = (
        examples.select("sketch", "toxic", features.alias("features"))
        .orderBy("sketch", "toxic")
        .limit(max_examples)
    )
    table = train_df.toArrow()
    weights = _fit_logistic_regression(
        table["features"].combine_chunks(), table["toxic"].to_numpy(), len(lexicon)
    )
    return ToxicityModel(char_model, lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from the row's full text.

    A null or empty text is scored as a text with no toxic words. Every row is scored regardless of its id, including
    duplicates. Empty input produces empty output.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving the schema unchanged."""
    return docs.filter(model.score() < threshold)


def _extract_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and every stem (prefix) of a longer word, plus each text's word count."""
    words = texts.words(PUNCTUATION_SPLIT_TABLE)
    rows = [offsets_to_parent_indices(words.offsets)]
    hashes = [words.hashes()]
    for length in STEM_LENGTHS:
        longer_words = np.flatnonzero(words.ends - words.starts > length)
        rows.append(rows[0][longer_words])
        hashes.append(
            hash_bytes(
                words.data,
                words.starts[longer_words],
                np.full(len(longer_words), length),
            )
        )
    return (
        np.concatenate(rows),
        (np.concatenate(hashes) >> _ROW_BITS + 1).view(np.int64),
        np.diff(words.offsets),
    )


def _document_frequencies(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each term and its document frequency. Documents with a low density of the term count fractionally."""
    rows, hashes, n_words = _extract_terms(texts)
    packed_keys, counts = np.unique(hashes << _ROW_BITS | rows, return_counts=True)
    terms, doc_indices = np.divmod(packed_keys, 1 << _ROW_BITS)
    term_starts = np.flatnonzero(np.diff(terms, prepend=-1))
    return terms[term_starts], np.add.reduceat(
        np.minimum(counts * WORDS_PER_OCCURRENCE / n_words[doc_indices], 1), term_starts
    )


def _select_terms(examples: DataFrame) -> pa.Array:
    """Select the terms associated with toxicity by a G-test on document frequencies. The examples bound the result size."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
            for texts in TextBatch.of(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ).slices(2 * SLICE_BYTES):
                terms, doc_freqs = _document_frequencies(texts)
                yield pa.record_batch(
                    {"term": terms, "n": doc_freqs, "toxic": doc_freqs * label}
                )

    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    base_rate = (n_toxic + 0.5) / (n_examples + 1)
    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_terms, "term bigint, n double, toxic double"
    )
    term_stats = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), (F.sum("toxic") / F.sum("n")).alias("rate")
    )
    rate = F.col("rate")
    kl_divergence = rate * F.log(rate / base_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
    )
    candidates = term_stats.filter(rate >= max(MIN_PRECISION, base_rate)).withColumn(
        "evidence", 2 * F.col("n") * kl_divergence
    )
    return (
        candidates.filter(F.col("evidence") >= MIN_EVIDENCE)
        .select("term")
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )


def _extract_features(texts: TextBatch, lexicon: pa.Array) -> pa.Array:
    """Build a sparse feature vector per text: log-scaled term counts, total count and length, plus a bias feature."""
    rows, hashes, n_words = _extract_terms(texts)
    term_ids = pc.index_in(hashes, lexicon).fill_null(-1).to_numpy()
    n_features = len(lexicon) + _N_GENERAL_FEATURES
    flat_indices, counts = np.unique(
        rows[term_ids >= 0] * n_features + term_ids[term_ids >= 0], return_counts=True
    )
    totals = np.bincount(flat_indices // n_features, counts, len(texts))
    row_ends = np.arange(1, len(texts) + 1) * n_features
    general_features = np.log1p(totals), -np.log1p(n_words / 100), -np.ones(len(texts))
    flat_indices = np.concatenate(
        [
            flat_indices,
            *(row_ends + offset for offset in range(-_N_GENERAL_FEATURES, 0)),
        ]
    )
    values = np.concatenate([np.log1p(counts), *general_features]).astype(np.float32)
    order = np.argsort(flat_indices)
    entries = make_struct_array(
        feature=(flat_indices[order] % n_features).astype(np.int32), value=values[order]
    )
    return make_list_array(
        lengths_to_offsets(np.bincount(flat_indices // n_features)), entries
    )


def _to_coo(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns, values = features.flatten().flatten()
    return (
        pc.list_parent_indices(features).to_numpy(),
        columns.to_numpy(),
        values.to_numpy(),
    )


def _compute_margins(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.bincount(rows, weights[columns] * values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic_regression(
    features: pa.ListArray, labels: np.ndarray, n_terms: int, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularised logistic regression with accelerated projected gradient descent.

    Weights are constrained to be non-negative, so no term can be added to a text to make it look harmless. The bias is
    regularised towards low scores, which determines the result when there are no examples.
    """
    rows, columns, values = _to_coo(features)
    prior = np.append(np.zeros(n_terms + _N_GENERAL_FEATURES - 1), 3.0)
    curvature = (
        np.bincount(
            columns,
            np.abs(values) * np.bincount(rows, np.abs(values))[rows],
            len(prior),
        )
        / 4
        + l2_penalty
    )
    weights = lookahead = prior
    for step in range(600):
        errors = _sigmoid(_compute_margins(rows, columns, values, lookahead)) - labels
        gradient = np.bincount(
            columns, errors[rows] * values, len(prior)
        ) + l2_penalty * (lookahead - prior)
        prev_weights = weights
        weights = np.maximum(lookahead - gradient / curvature, 0)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
