"""Tests for the metric range join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from patronage.llm import queries
from patronage.llm.range_join import (
    assign_cells,
    choose_pivots,
    find_near_duplicate_vectors,
)
from patronage.runtime import create_small_df
from tests.llm.brute_force import connected_components
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_groups(ids: list[int], points: np.ndarray, threshold: float) -> Counter:
    norms = np.linalg.norm(points, axis=1)
    edges = np.argwhere(
        np.triu(points @ points.T / np.outer(norms, norms) >= threshold, 1)
    ).tolist()
    return Counter(
        (id_, degree, component_id, id_ == component_id)
        for id_, (component_id, degree) in zip(ids, connected_components(ids, edges))
    )


def test_join_matches_brute_force_across_cells_and_blocks(spark):
    rng = np.random.default_rng(8)
    base_points = rng.normal(size=(2000, 7))
    points = np.vstack(
        [
            base_points,
            base_points[0] + rng.normal(size=(1000, 7)) / 4,
            base_points[:50],
            base_points[:50] * 3,
        ]
    )
    ids = (rng.permutation(len(points)) * 10**10).tolist()
    vectors_df = create_small_df(spark, zip(ids, points.tolist()), SCHEMA)
    result = find_near_duplicate_vectors(vectors_df, 0.95, block_rows=300).collect()
    assert Counter(map(tuple, result)) == brute_force_groups(ids, points, 0.95)


def test_only_vectors_near_cell_boundary_are_replicated():
    angles = np.radians([0, 40, 50, 90])
    primary_cells, replica_mask = assign_cells(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.eye(2), radius=0.2
    )
    assert primary_cells.tolist() == [0, 0, 1, 1] and replica_mask.nonzero()[
        0
    ].tolist() == [2]


def test_uses_many_pivots_only_when_pruning_is_effective():
    rng = np.random.default_rng(9)
    isotropic = rng.normal(size=(2048, 64))
    clustered = np.repeat(rng.normal(size=(32, 64)), 64, axis=0) + isotropic / 20
    n_isotropic_pivots, n_clustered_pivots = (
        len(
            choose_pivots(
                points / np.linalg.norm(points, axis=1)[:, None], 500_000, radius=0.45
            )
        )
        for points in (isotropic, clustered)
    )
    assert n_isotropic_pivots <= 16 and n_clustered_pivots >= 32


def test_floats_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(10)
    angles = np.append(0, math.acos(0.9) + rng.uniform(-2e-7, 2e-7, 200))
    points = (
        np.column_stack([np.cos(angles), np.sin(angles)]) * rng.uniform(1, 2, (201, 1))
    ).astype(np.float32)
    vectors_df = create_small_df(
        spark, enumerate(points.tolist()), "vec_id bigint, embedding array<float>"
    )
    expected = brute_force_groups(list(range(201)), points.astype(np.float64), 0.9)
    assert 50 < min(expected)[1] < 150
    assert (
        Counter(map(tuple, find_near_duplicate_vectors(vectors_df).collect()))
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (2, [1e-300, -0.0]),
    ]
    # The last two vectors have a cosine similarity of exactly 0.9, the default threshold.
    rows += [
        (3, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
        (5, [1.0, 0.0, 0.0, 0.0]),
        (4, [9.0, 3.0, 3.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "vector node kept"
    )
    expected = [(1, 3, 1, True)] * 2 + [
        (None, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
        (None, 0, None, True),
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((id_, 0, id_, True) for id_ in range(100, 112)),
    ]
    assert Counter(
        map(tuple, find_near_duplicate_vectors(vectors_df).collect())
    ) == Counter(expected)
    assert find_near_duplicate_vectors(vectors_df.limit(0)).collect() == []


def test_query_matches_brute_force(spark, small):
    table = pq.read_table(f"{small}/embeddings.parquet")
    expected = brute_force_groups(
        table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()), 0.9
    )
    assert (
        Counter(map(tuple, queries.embedding_groups(spark, small).collect()))
        == expected
    )
