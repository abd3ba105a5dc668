"""Detect near-duplicate embeddings with an exact range join in a metric space.

For unit vectors, a cosine similarity of at least ``t`` equals a Euclidean distance of at most ``sqrt(2 - 2t)``, the
*radius*. Each vector is assigned to the Voronoi cell of its nearest pivot (its *home* cell) and replicated to every
lower-numbered cell where the triangle inequality cannot rule out a match. Each cell independently joins its home rows
with each other and with its replicas, so every pair is compared at most once and no match is missed. Cells are split
into blocks of bounded size, with one task per block pair. Identical vectors are deduplicated into one node up front.

Pruning depends on the data: vectors spread uniformly over many dimensions lie near most cell boundaries, so adding
cells only increases replication. The number of pivots is therefore chosen from the pruning measured on a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import make_list_array, lengths_to_offsets
from patronage.llm.frames import releasing_shuffles
from patronage.llm.groups import LINK_SUMMARY_SCHEMA, assign_components, summarize_links
from patronage.runtime import materialize, scratch_scope, create_small_df

BLOCK_ROWS = 16_384
MAX_PIVOTS = 1024
_SAMPLES_PER_PIVOT = 8
_TRIAL_ROWS = 2048
_PAIR_BATCH_SIZE = 1 << 21
# Shuffling one row to a task costs about as much as this many pairwise comparisons.
_REPLICATION_COST_IN_PAIRS = 2000
# Widen bounds by this margin so that rounding errors can only add comparisons, never drop matches.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors_df: DataFrame, threshold: float = 0.9, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and the row with that id is kept. Vectors that are null, empty, all
    zeros, or contain a null or non-finite element are never linked, nor are vectors of different dimensions. Duplicate
    rows are linked to each other and get the same result. A row with a null id is kept only if all ids in its component
    are null. Other columns are ignored, and empty input produces an empty result.
    """
    spark = vectors_df.sparkSession
    fingerprinted_df = _fingerprint_vectors(vectors_df)
    with releasing_shuffles(spark), scratch_scope(spark) as checkpoint:
        by_fingerprint = fingerprinted_df.dropna(subset="vector").groupBy("fingerprint")
        distinct_df = by_fingerprint.agg(
            F.first("vector").alias("vector"), F.count("*").alias("copies")
        )
        nodes = materialize(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )
        links_df = create_small_df(spark, [], LINK_SUMMARY_SCHEMA)
        for dim, count in (
            nodes.groupBy(F.size("vector")).count().filter("count > 1").collect()
        ):
            links_df = links_df.union(
                _join_cells(
                    nodes.filter(F.size("vector") == dim), count, threshold, block_rows
                )
            )
        link_summary = checkpoint(links_df)
        node_lookup = checkpoint(nodes.drop("vector"))
    members = fingerprinted_df.join(node_lookup, "fingerprint", "left").select(
        "vec_id", "node", "copies"
    )
    is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
    return assign_components(members, link_summary, "vec_id").select(
        "vec_id", "n_links", "component_id", is_kept
    )


def _fingerprint_vectors(vectors_df: DataFrame) -> DataFrame:
    """Null out invalid vectors and add a 128-bit hash as the join key. Floats are upcast only inside the tasks."""
    is_float32 = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    cleaned_df = vectors_df.select(
        F.col("vec_id").cast("bigint"),
        F.when(_is_finite_nonzero(vector), vector).alias("vector"),
    )
    hash_cols = (
        F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("high", "low")
    )
    return cleaned_df.withColumn("fingerprint", F.struct(*hash_cols))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and nonzero. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to preserve cosines and keep squared values in range."""
    matrix = (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1)[:, None]


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _max_pivot_count(n_nodes: int) -> int:
    return min(MAX_PIVOTS, math.ceil(math.sqrt(n_nodes) / 16))


def _sample_unit_vectors(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    sample_size = max(_TRIAL_ROWS, _max_pivot_count(n_nodes) * _SAMPLES_PER_PIVOT)
    return _l2_normalize(
        _to_scaled_matrix(
            nodes.orderBy("fingerprint")
            .limit(sample_size)
            .toArrow()["vector"]
            .combine_chunks()
        )
    )


def choose_pivots(
    sample: np.ndarray, n_nodes: int, radius: float, block_rows: int = BLOCK_ROWS
) -> np.ndarray:
    """Select pivots by farthest-first traversal of a sample of unit vectors. Pivots affect cost, not correctness.

    Return the first 2, 4, 8, ... pivots, whichever prefix has the lowest estimated join cost for ``n_nodes`` vectors.
    """
    pivot_indices = [0]
    max_similarity = sample @ sample[0]
    while len(pivot_indices) < _max_pivot_count(n_nodes):
        pivot_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[pivot_indices[-1]])

    def estimate_cost(pivots: np.ndarray) -> float:
        home_cells, replica_mask = assign_cells(sample[:_TRIAL_ROWS], pivots, radius)
        counts = np.stack(
            [np.bincount(home_cells, minlength=len(pivots)), replica_mask.sum(axis=0)]
        ) * (n_nodes / len(home_cells))
        (n_home, n_replicas), (home_blocks, replica_blocks) = counts, np.ceil(
            counts / block_rows
        )
        return _REPLICATION_COST_IN_PAIRS * (
            n_home @ (home_blocks + replica_blocks) + n_replicas @ home_blocks
        ) + n_home @ (n_home / 2 + n_replicas)

    return min(
        (
            sample[pivot_indices[: 2 << power]]
            for power in range(len(pivot_indices).bit_length())
        ),
        key=estimate_cost,
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the cells it must be replicated to.

    If ``x`` in cell ``i`` has a match in cell ``j``, the triangle inequality gives ``d(x, j) - d(x, i) <= 2 r``.
    Euclidean space gives a tighter bound: ``x`` is within ``r`` of the hyperplane bisecting the two pivots.
    """
    cosines = unit_vectors @ pivots.T
    home_cells = cosines.argmax(axis=1)
    home_cosines = cosines.max(axis=1, keepdims=True)
    within_triangle_bound = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(home_cosines) <= 2 * radius
    )
    within_plane_bound = home_cosines - cosines <= radius * (
        _cosine_to_euclidean(pivots[home_cells] @ pivots.T) + _TOLERANCE
    )
    return home_cells, within_triangle_bound & within_plane_bound & (
        np.arange(len(pivots)) < home_cells[:, None]
    )


def _join_cells(
    nodes: DataFrame, n_nodes: int, threshold: float, block_rows: int
) -> DataFrame:
    radius = _cosine_to_euclidean(threshold) + _TOLERANCE
    pivots = choose_pivots(
        _sample_unit_vectors(nodes, n_nodes), n_nodes, radius, block_rows
    )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _PAIR_BATCH_SIZE // len(pivots)
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            home_cells, cell_mask = assign_cells(
                _l2_normalize(_to_scaled_matrix(chunk["vector"])), pivots, radius
            )
            cell_mask[np.arange(len(home_cells)), home_cells] = True
            cells = make_list_array(
                lengths_to_offsets(cell_mask.sum(axis=1)), cell_mask.nonzero()[1]
            )
            yield chunk.append_column("home", pa.array(home_cells)).append_column(
                "cells", cells
            )

    def join_block_pair(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell, first_block, second_block = (part.as_py() for part in group_key)
        blocks = table["block"].to_numpy()
        block_indices = np.flatnonzero(blocks == first_block), np.flatnonzero(
            blocks == second_block
        )
        pair_batches = _iter_similar_pairs(
            _to_scaled_matrix(table["vector"].combine_chunks()),
            *block_indices,
            pivots[cell],
            threshold,
        )
        node_columns = table["node"].to_numpy(), table["copies"].to_numpy()
        empty_batch = summarize_links(
            *node_columns, block_indices[0][:0], block_indices[1][:0]
        )
        return pa.Table.from_batches(
            [
                empty_batch,
                *(summarize_links(*node_columns, *pairs) for pairs in pair_batches),
            ]
        )

    schema = f"node bigint, copies bigint, vector {dict(nodes.dtypes)['vector']}, home bigint, cells array<bigint>"
    assigned_df = nodes.select("node", "copies", "vector").mapInArrow(
        add_cell_columns, schema
    )
    block_pairs = _replicate_to_block_pairs(
        materialize(assigned_df), block_rows
    ).groupBy("cell", "first", "second")
    return block_pairs.applyInArrow(join_block_pair, LINK_SUMMARY_SCHEMA)


def _replicate_to_block_pairs(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each row to every block pair ``first <= second`` that needs it. Home blocks are numbered first."""
    exploded_df = assigned_df.withColumn("cell", F.explode("cells"))
    is_home = F.col("cell") == F.col("home")
    block_counts = (
        F.ceil(F.count_if(condition) / block_rows) for condition in (is_home, ~is_home)
    )
    # Safe to broadcast: one row per cell, so at most MAX_PIVOTS rows.
    blocks_per_cell = F.broadcast(
        exploded_df.groupBy("cell").agg(*block_counts).toDF("cell", "own", "more")
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_home, F.pmod(node_hash, "own")).otherwise(
        F.col("own") + F.pmod(node_hash, "more")
    )
    n_paired_blocks = F.when(is_home, F.col("own") + F.col("more")).otherwise(
        F.col("own")
    )
    return (
        exploded_df.join(blocks_per_cell, "cell")
        .filter("own > 0")
        .select(
            "*",
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)).alias("partner"),
        )
        .withColumns(
            {
                "first": F.least("block", "partner"),
                "second": F.greatest("block", "partner"),
            }
        )
        .select("cell", "first", "second", "block", "node", "copies", "vector")
    )


def _iter_similar_pairs(
    matrix: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row index pairs between two sets of rows, or within one set for a self-join.

    Candidates are pruned by distance to the pivot, which differs by at most the radius between matching rows.
    """
    is_self_join = np.array_equal(left, right)
    radius = _cosine_to_euclidean(threshold) + _TOLERANCE
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / norms[:, None]
    pivot_dist = _cosine_to_euclidean(unit_vectors @ pivot)
    left = left[np.argsort(pivot_dist[left])]
    right = right[np.argsort(pivot_dist[right])]
    right_vectors = unit_vectors[right]
    right_dist = pivot_dist[right]
    chunk_size = max(1, _PAIR_BATCH_SIZE // max(len(right), 1))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        low, high = np.searchsorted(
            right_dist, [pivot_dist[chunk[0]] - radius, pivot_dist[chunk[-1]] + radius]
        )
        low = max(low, start) if is_self_join else low
        cosines = (unit_vectors[chunk] @ right_vectors[low:high].T).ravel()
        candidates = np.flatnonzero(cosines >= threshold - _TOLERANCE)
        left_offsets, right_offsets = np.divmod(candidates, max(high - low, 1))
        a = chunk[left_offsets]
        b = right[low + right_offsets]
        is_match = cosines[candidates] >= threshold + _TOLERANCE
        borderline = np.flatnonzero(~is_match)
        exact_cosines = np.vecdot(matrix[a[borderline]], matrix[b[borderline]]) / (
            norms[a[borderline]] * norms[b[borderline]]
        )
        is_match[borderline] = exact_cosines >= threshold
        is_match &= not is_self_join or start + left_offsets < low + right_offsets
        if is_match.any():
            yield a[is_match], b[is_match]
