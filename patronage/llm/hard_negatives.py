"""Hard negative mining for contrastive training: rows with a different label that score just below an anchor's positives.

Two exact searches run in sequence: one for positives within each label, then one for negatives across all rows. Both
are top-k queries over score *windows* (ranges). Anchors and candidates are hash-partitioned by row into blocks of
bounded size (the ``block`` and ``lot`` columns), so large labels and heavily duplicated rows do not cause skew. Each
task joins one anchor block with one candidate block using :mod:`patronage.llm.threshold_index`, and emits only the
top k matches per window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.vectors import to_matrix
from patronage.llm.threshold_index import top_k_per_window, split_into_bands
from patronage.runtime import materialize

# Exclusive bound on the absolute score, guaranteed by filtering out vectors whose squared norm reaches it.
_SCORE_LIMIT = 1 << 62
_ANCHOR_BATCH_SIZE = 128
_MATCHES_SCHEMA = "anchor_row bigint, window bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Sample counts and difficulty range for hard negative mining.

    Each anchor gets up to ``n_positives`` positives. Each positive gets up to ``n_negatives`` negatives that score
    between ``min_pct`` and ``max_pct`` percent of its score; higher-scoring rows are likely to be mislabelled. Vectors
    are quantized by multiplying by ``scale`` and rounding down, which makes all scores exact. Each task processes
    about ``block_rows`` anchors and the same number of candidates.
    """

    n_positives: int = 5
    n_negatives: int = 3
    min_pct: int = 50
    max_pct: int = 95
    scale: float = 256
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives, self.block_rows) < 1
            or not 0 <= self.min_pct <= self.max_pct <= 100
        ):
            raise ValueError(
                "The counts must be positive, and the percents in order between 0 and 100"
            )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets from ``(vec_id, embedding, label)`` rows, using those matching ``is_anchor`` as anchors.

    The output columns are ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. A score is the inner product with the anchor. Matches are ranked by
    descending score, with ties broken by the smaller id. Positives are the top-ranked other rows with the anchor's
    label; a positive that scores below zero gets no negatives.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if the scaled
    vector's norm is about 2^31 or more, since its scores could overflow 64 bits. Shorter or empty vectors are
    zero-padded. Duplicate rows and rows that share an id are treated as separate rows. Labels may be of any atomic
    type, other columns are ignored, and empty input returns an empty result.
    """
    quantized = materialize(_quantize_vectors(vectors, is_anchor, config.scale))
    anchors = quantized.filter("is_anchor")
    unbounded_window = {
        "bottoms": F.lit([-_SCORE_LIMIT]),
        "tops": F.lit([_SCORE_LIMIT]),
    }
    positives = materialize(
        _search_top_k(
            anchors.withColumns(unbounded_window),
            quantized,
            True,
            config.n_positives,
            config.block_rows,
        )
    )
    queries = materialize(
        anchors.join(_negative_score_windows(positives, config), "row")
    )
    negatives = _search_top_k(
        queries, quantized, False, config.n_negatives, config.block_rows
    )
    pairs = positives.selectExpr(
        "anchor_row",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    pairs_with_ids = pairs.join(
        anchors.selectExpr("row AS anchor_row", "vec_id AS anchor_id"), "anchor_row"
    )
    return negatives.join(pairs_with_ids, ["anchor_row", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: x * float(scale)
    )
    # Null and NaN components fail the check below: nulls propagate, and Spark orders NaN above every number.
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & (squared_norm_bound < _SCORE_LIMIT * 0.999)
    )
    return vectors.filter(is_valid).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"),
        is_anchor.alias("is_anchor"),
    )


def _negative_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the score bounds for each positive's negatives, per anchor ``row``. Unused windows are empty ranges."""
    decimal_score = "cast(score AS decimal(19))"
    lower = f"({decimal_score} * {config.min_pct} + 99) div 100"
    upper = f"{decimal_score} * {config.max_pct} div 100"
    ranks = range(1, config.n_positives + 1)
    bound_arrays = (
        F.array(
            *(
                F.expr(f"coalesce(max(if(rank = {rank}, {bound}, NULL)), {default})")
                for rank in ranks
            )
        ).alias(name)
        for name, bound, default in (("bottoms", lower, 1), ("tops", upper, 0))
    )
    return (
        positives.filter("score >= 0")
        .groupBy(F.col("anchor_row").alias("row"))
        .agg(*bound_arrays)
    )


def _search_top_k(
    queries: DataFrame, candidates: DataFrame, same_label: bool, k: int, block_rows: int
) -> DataFrame:
    """Return the top ``k`` candidates and their ``rank`` per query window, with the query's label or a different one."""

    def join_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and candidate_block.num_rows):
            return pa.table({})
        candidate_block = candidate_block.sort_by("vec_id")
        query_vectors, probes = split_into_bands(
            query_block["vector"].combine_chunks(),
            candidate_block["vector"].combine_chunks(),
        )
        # Positives exclude only the query row itself, as the group has a single label. Negatives exclude its label.
        exclusion_col = "row" if same_label else "label"
        codes = (
            pa.concat_arrays(
                [
                    *query_block[exclusion_col].chunks,
                    *candidate_block[exclusion_col].chunks,
                ]
            )
            .dictionary_encode()
            .indices.to_numpy()
        )
        query_codes, candidate_codes = np.split(codes, [len(query_block)])
        min_scores = to_matrix(query_block["bottoms"])
        max_scores = to_matrix(query_block["tops"])
        results = []
        for indices in np.array_split(
            np.arange(len(query_block)),
            math.ceil(len(query_block) / _ANCHOR_BATCH_SIZE),
        ):
            top_k = top_k_per_window(
                query_vectors[indices],
                min_scores[indices],
                max_scores[indices],
                probes,
                lambda a, b: query_codes[indices[a]] != candidate_codes[b],
                k,
            )
            query_indices, windows = np.divmod(top_k.owners, max_scores.shape[1])
            columns = [
                query_block["row"].take(indices[query_indices]),
                windows,
                candidate_block["vec_id"].take(top_k.probes),
                top_k.scores,
            ]
            results.append(
                pa.table(columns, ["anchor_row", "window", "vec_id", "score"])
            )
        return pa.concat_tables(results)

    query_blocks, candidate_blocks = _replicate_for_block_join(
        queries, candidates, same_label, block_rows
    )
    group_keys = ["label", "block", "lot"] if same_label else ["block", "lot"]
    matches = (
        query_blocks.groupBy(*group_keys)
        .cogroup(candidate_blocks.groupBy(*group_keys))
        .applyInArrow(join_blocks, _MATCHES_SCHEMA)
    )
    rank_window = Window.partitionBy("anchor_row", "window").orderBy(
        F.desc("score"), "vec_id"
    )
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _replicate_for_block_join(
    queries: DataFrame, candidates: DataFrame, by_label: bool, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query ``block`` once per candidate ``lot`` and vice versa, optionally within each label."""

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        with_counts = (
            df.join(block_counts, "label") if by_label else df.withColumns(block_counts)
        )
        partitioned = with_counts.withColumn(
            partition_col, F.pmod(F.xxhash64("row"), f"n_{partition_col}s")
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1))
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return replicated.select(
            [
                F.col(name).alias(name)
                for name in (*df.columns, partition_col, replica_col)
            ]
        )

    sides = {"n_blocks": queries, "n_lots": candidates}
    if by_label:
        label_block_counts = (
            df.groupBy("label").agg(F.ceil(F.count("*") / block_rows).alias(name))
            for name, df in sides.items()
        )
        block_counts = materialize(DataFrame.join(*label_block_counts, "label"))
    else:
        block_counts = {
            name: F.ceil(F.lit(max(df.count(), 1) / block_rows))
            for name, df in sides.items()
        }
    return partition_and_replicate(queries, "block", "lot"), partition_and_replicate(
        candidates, "lot", "block"
    )
