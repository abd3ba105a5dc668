"""Test deobfuscation against exhaustive search, and toxicity scores on held-out texts. All examples are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.llm import queries
from patronage.llm.deobfuscation import BOUNDARY, build_lattice, deobfuscate_texts
from patronage.llm.texts import TextBatch
from patronage.llm.toxicity import (
    _extract_terms,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from patronage.runtime import create_small_df
from tests.llm.corpora import (
    INSULTS,
    generate_abusive_text,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)

RNG = random.Random(10)
LABEL_SCHEMA = "doc_id bigint, toxic int"
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "mooooron": "moron",
    "l o s e r": "loser",
    "m.0.r.0.n": "moron",
    "l0000s3r!!": "loser!!",
    "2024 1.2.3 a": "2024 1.2.3 a",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_abusive_text(RNG, 80) if doc_id % 4 == 0 else generate_prose(RNG, 80)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(None, 1), (1, None), (0, 0), (0, 1), (999, 1)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*enumerate(texts), (None, None), (0, texts[0])]),
        "toxic example",
    )
    return fit_toxicity(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))


def test_restores_obfuscated_words_and_preserves_plain_text(spark, model):
    docs_df = create_documents_df(
        spark, enumerate(f"Ñe the {obfuscated} and" for obfuscated in OBFUSCATED_WORDS)
    )
    restored = [
        row.restored
        for row in sorted(deobfuscate_texts(docs_df, model.characters).collect())
    ]
    assert restored == [
        f"ñe the {expected} and" for expected in OBFUSCATED_WORDS.values()
    ]


@pytest.mark.parametrize("written", ["1d1007", "s 7 u p 1 d", "b4dd3f111", "é-1-l"])
def test_viterbi_finds_minimum_cost_path(model, written):
    costs = {}
    for path in product(*build_lattice(written)):
        candidate = "".join(piece for piece, _ in path)
        cost = (
            sum(cost for _, cost in path)
            + model.characters.advance(BOUNDARY, candidate + " ")[1]
        )
        costs[candidate] = min(cost, costs.get(candidate, cost))
    assert costs[model.characters.best_path(build_lattice(written))] == pytest.approx(
        min(costs.values())
    )


def test_obfuscated_abuse_scores_same_as_plain_abuse(spark, model):
    context = generate_prose(RNG, 40)
    texts = [
        f"{context} {insults} {context}"
        for insults in (", ".join(INSULTS), "1d10t, m o r o n, $tup1d, looooser")
    ]
    plain, obfuscated = score_toxicity(
        create_documents_df(spark, enumerate(texts)), model
    ).collect()
    assert plain.score == obfuscated.score > 0.9


def test_edge_case_rows_are_scored_and_only_toxic_rows_are_dropped(spark, model):
    clean_rows = [
        (1, None),
        (None, ""),
        (2, "!!! 111"),
        (3, generate_prose(RNG, 100_000)),
        (4, "x1" * 5_000),
        (5, "ok"),
        (5, "ok"),
    ]
    toxic_rows = [
        (None, generate_abusive_text(RNG, 50)),
        (5, f"{generate_prose(RNG, 2000)} {' '.join(INSULTS * 3)}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + toxic_rows), "score"
    )
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(map(str, (row[:2] for row in filtered_df.collect()))) == sorted(
        map(str, clean_rows)
    )


def test_learns_toxic_term_despite_incidental_use_in_long_clean_texts(spark):
    rng = random.Random(11)
    toxic_texts = [
        f"{generate_prose(rng, 30)} nitwit {generate_prose(rng, 5)} nitwit"
        for _ in range(12)
    ]
    clean_texts = (
        [f"{generate_prose(rng, 4000)} nitwit" for _ in range(20)]
        + [generate_prose(rng, 40) for _ in range(100)]
        + [None, "..."]
    )
    labels_df = create_small_df(
        spark,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(toxic_texts + clean_texts))
        ],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )
    held_out_df = create_documents_df(
        spark,
        enumerate(
            [
                f"nitwit {generate_prose(rng, 30)} n1tw1t",
                f"nitwit {generate_prose(rng, 4000)}",
            ]
        ),
    )
    assert [row.doc_id for row in drop_toxic(held_out_df, model).collect()] == [1]


def test_model_fitted_on_empty_input_predicts_non_toxic(spark):
    empty_model = fit_toxicity(
        create_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(create_documents_df(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "idiot")]), empty_model)
        .first()
        .score
        < 0.1
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium, tmp_path
):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    scores_df = queries.toxicity_scores(spark, medium)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert (
        sum(row.predicted == row.toxic for row in held_out_rows)
        >= 0.95 * len(held_out_rows)
        > 50
    )
    assert (
        sum(row.predicted for row in held_out_rows if row.toxic)
        > sum(row.toxic for row in held_out_rows) / 2
    )

    flipped_labels_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scores_df.collect()
    )


def test_lexicon_keeps_all_discriminative_terms(spark):
    rng = random.Random(12)
    # Synthetic slurs, too short to produce stems.
    slurs = [
        "".join(letters)
        for letters in product("bdgkp", "aeiou", "lmnrstvwxz", "bcdfghjkpq")
    ]
    toxic_texts = [
        " ".join(rng.sample(slurs[group::50], 50))
        for group in range(50)
        for _ in range(7)
    ]
    docs_df = create_documents_df(
        spark,
        enumerate([*toxic_texts, *(generate_prose(rng, 20) for _ in range(2500))]),
    )
    labels_df = docs_df.select(
        "doc_id", (F.col("doc_id") < len(toxic_texts)).alias("toxic")
    )
    assert len(fit_toxicity(docs_df, labels_df).lexicon) == len(slurs) == 2500


def test_scores_match_python_reference_on_deobfuscated_texts(spark, medium):
    docs_df = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    fitted_model = fit_toxicity(docs_df, spark.read.parquet(f"{medium}/labels.parquet"))
    *term_weights, total_count_weight, length_weight, bias = fitted_model.weights
    weights_by_term = dict(zip(fitted_model.lexicon.to_pylist(), term_weights))
    edge_case_df = create_documents_df(spark, [(-1, None), (-2, "")])
    for row in deobfuscate_texts(
        score_toxicity(docs_df.union(edge_case_df), fitted_model),
        fitted_model.characters,
    ).collect():
        words = re.findall(rb"[^\s!-/:-@\[-`{-~]+", row.restored.encode())
        counts = Counter(
            [
                *words,
                *(
                    word[:size]
                    for word in words
                    for size in range(4, 8)
                    if len(word) > size
                ),
            ]
        )
        hashes = _extract_terms(TextBatch.of(pa.array([b" ".join(counts)])))[1].tolist()
        matches = [
            (weights_by_term[term], count)
            for term, count in zip(hashes, counts.values())
            if term in weights_by_term
        ]
        margin = sum(weight * math.log1p(count) for weight, count in matches) - bias
        margin += total_count_weight * math.log1p(
            sum(count for _, count in matches)
        ) - length_weight * math.log1p(len(words) / 100)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-4) and (
            row.text or row.restored == ""
        )
    assert (
        deobfuscate_texts(edge_case_df.limit(0), fitted_model.characters).collect()
        == []
    )
