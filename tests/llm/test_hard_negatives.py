"""Tests for the threshold index against a matrix product, and for mined triples against a brute-force ranking per anchor."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronage.llm import threshold_index
from patronage.llm.hard_negatives import MiningConfig, mine_hard_negatives
from patronage.llm.threshold_index import (
    N_BANDS,
    ThresholdIndex,
    top_k_per_window,
    split_into_bands,
    suffix_norms,
)
from patronage.runtime import create_small_df
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_hard_negatives(
    rows: list[tuple], anchor_modulus: int, config: MiningConfig
) -> list[tuple]:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e30 for x in vector)
    ]
    triples = []
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if anchor_id % anchor_modulus == 0:
            candidates = valid_rows[:i] + valid_rows[i + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(anchor, vector)), id_, label)
                for id_, vector, label in candidates
            )
            for positive_score, positive_id in [
                (-s, id_) for s, id_, label in ranked if label == anchor_label
            ][: config.n_positives]:
                negatives = (
                    (-s, id_) for s, id_, label in ranked if label != anchor_label
                )
                hard_negatives = [
                    pair
                    for pair in negatives
                    if config.min_pct * positive_score
                    <= 100 * pair[0]
                    <= config.max_pct * positive_score
                ]
                for rank, (negative_score, negative_id) in enumerate(
                    hard_negatives[: config.n_negatives], start=1
                ):
                    triples.append(
                        (
                            anchor_id,
                            positive_id,
                            rank,
                            negative_id,
                            positive_score,
                            negative_score,
                        )
                    )
    return sorted(triples)


@pytest.mark.parametrize("spread", [3, 300, 200_000_000])
def test_index_prunes_bands_without_missing_matches(spread):
    rng = np.random.default_rng(1)
    indexed_matrix, probe_matrix = (
        np.int64(rng.normal(size=(n, 37)) * spread * 0.9 ** np.arange(37))
        for n in (60, 500)
    )
    scores = indexed_matrix @ probe_matrix.T
    thresholds = np.sort(scores)[np.arange(60), rng.choice([0, 250, 480, 499], 60)]
    vectors, probes = split_into_bands(
        pa.array(indexed_matrix.tolist()), pa.array(probe_matrix.tolist())
    )
    index = ThresholdIndex(vectors, thresholds, suffix_norms(probes).max())
    match_mask = scores >= thresholds[:, None]
    assert sorted(zip(*index.matches(probes, suffix_norms(probes)))) == list(
        zip(*match_mask.nonzero(), scores[match_mask])
    )
    assert (
        index.depths[thresholds > 0].mean() < N_BANDS * 0.75
        and (index.depths[thresholds <= 0] == N_BANDS).all()
    )


def test_top_k_lowers_thresholds_until_k_matches_or_lower_bound(monkeypatch):
    monkeypatch.setattr(threshold_index, "PROBES_AT_ONCE", 70)
    rng = np.random.default_rng(2)
    query_matrix = rng.integers(-3, 4, (25, 10))
    probe_matrix = rng.integers(-3, 4, (300, 10))
    lower_bounds = rng.integers(-60, 50, (25, 4))
    upper_bounds = lower_bounds + rng.integers(-2, 40, (25, 4))
    query_vectors, probes = split_into_bands(
        pa.array(query_matrix.tolist()), pa.array(probe_matrix.tolist())
    )
    actual = top_k_per_window(
        query_vectors,
        lower_bounds,
        upper_bounds,
        probes,
        lambda a, b: (a + b) % 3 > 0,
        3,
    )
    expected = []
    for window, (lower, upper) in enumerate(zip(lower_bounds.flat, upper_bounds.flat)):
        scores = enumerate(probe_matrix @ query_matrix[window // 4])
        candidates = sorted(
            (-s, probe)
            for probe, s in scores
            if lower <= s <= upper and (window // 4 + probe) % 3
        )
        expected += [(window, probe, -score) for score, probe in candidates[:3]]
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize(
    "rule",
    [MiningConfig(block_rows=40), MiningConfig(2, 4, min_pct=0, max_pct=100, scale=2)],
)
def test_triples_match_brute_force_with_edge_case_rows(spark, rule):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(240, 12))
    labels = rng.choice([0, 0, 1, 2], 240).tolist()
    vectors[::3] = vectors[0]
    rows = list(zip(range(-20, 220), vectors.tolist(), labels))
    rows += [
        rows[0],
        (0, [1.0] * 12, 2),
        (None, [1.0] * 12, 0),
        (300, None, 0),
        (304, [1.0] * 12, None),
    ]
    rows += [
        (308 + 4 * i, [1.0, x], 0)
        for i, x in enumerate([None, math.nan, math.inf, -math.inf, 1e300])
    ]
    rows += [
        (400, [], 0),
        (404, [0.0] * 12, 1),
        (408, [2.0, -1.0], 1),
        (412, [0.5] * 30, 2),
        (416, [1.0] * 12, 77),
    ]
    rows += [
        (420, [1.0] * 12, 8),
        (424, [-1.0] * 12, 8),
        (428, [4e6 + 0.1], 9),
        (429, [3e6 + 0.7], 9),
        (430, [2e6], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(3),
        "row vector score rank pool is_anchor",
    )
    triples = mine_hard_negatives(
        embeddings_df, F.col("vec_id") % 4 == 0, rule
    ).collect()
    assert sorted(triples) == reference_hard_negatives(rows, 4, rule) and 428 in {
        row.anchor_id for row in triples
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_no_triples_without_rows_anchors_or_negatives(spark, rows):
    assert (
        mine_hard_negatives(
            create_small_df(spark, rows, SCHEMA), F.col("vec_id") == 0
        ).collect()
        == []
    )


def test_triples_match_brute_force_on_full_embeddings_table(spark, medium):
    path = f"{medium}/embeddings.parquet"
    rows = [
        tuple(row.values())
        for row in pq.read_table(
            path, columns=["vec_id", "embedding", "label"]
        ).to_pylist()
    ]
    triples_df = mine_hard_negatives(
        spark.read.parquet(path), F.col("vec_id") % 50 == 0
    )
    assert (
        sorted(triples_df.collect())
        == reference_hard_negatives(rows, 50, MiningConfig())
        != []
    )
