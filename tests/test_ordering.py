"""Tests for row numbers, running totals and quantiles across many partitions, checked against plain Python."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronage.operators import ordering
from patronage.operators.ordering import (
    with_global_row_number,
    with_group_row_number,
    running_total,
    materialize_sorted_slices,
)
from patronage.operators.passes import IterativeAggregator
from patronage.operators.quantiles import (
    cut_points,
    exact_quantile,
    with_approx_percent_rank,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have the same group and amount."""
    return spark.range(-300, 700, numPartitions=5).selectExpr(
        "id * 9007199254740993 AS id",
        "if(id % 2 = 0, 4, pmod(hash(id), 9)) AS grp",
        "cast(if(id % 2 = 0, 0, hash(id) % 1000 / 7) AS decimal(20,2)) AS amount",
    )


@pytest.mark.parametrize("n_partitions", [1, 7])
def test_global_row_numbers_are_consecutive_regardless_of_partitioning(
    rows, n_partitions
):
    result = with_global_row_number(
        rows.repartition(n_partitions), [F.desc("amount"), "id"], "key"
    ).collect()
    assert [
        row.key for row in sorted(result, key=lambda row: (-row.amount, row.id))
    ] == list(range(1, 1001))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_global_row_number_with_fewer_rows_than_partitions(spark, n_rows):
    numbered_df = with_global_row_number(spark.range(n_rows), [F.desc("id")], "key")
    assert dict(numbered_df.collect()) == {
        index: n_rows - index for index in range(n_rows)
    }


def test_running_total_accumulates_across_slices(rows):
    result = running_total(rows, ["amount", "id"], "amount").collect()
    result.sort(key=lambda row: (row.amount, row.id))
    assert [row.rank for row in result] == list(range(1, 1001))
    assert [row.running_total for row in result] == list(
        accumulate(row.amount for row in result)
    )


def test_skewed_group_is_numbered_across_balanced_slices(rows):
    order_by = [F.desc("amount"), "id"]
    assert (
        max(
            row["count"]
            for row in materialize_sorted_slices(rows, ["grp", *order_by])
            .groupBy("_slice")
            .count()
            .collect()
        )
        < 200
    )
    group_counts = Counter()
    for row in sorted(
        with_group_row_number(rows, "grp", order_by, "place").collect(),
        key=lambda r: (-r.amount, r.id),
    ):
        group_counts[row.grp] += 1
        assert row.place == group_counts[row.grp]


@pytest.mark.parametrize("q", [0.0, 0.3, 0.5, 0.95, 0.999, 1.0])
def test_exact_quantile_bracketing_search_matches_numpy(spark, q):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.standard_cauchy(40_000), np.zeros(20_001)])
    df = spark.createDataFrame(pa.table({"v": [*rng.permutation(values), None]}))
    assert float(exact_quantile(df, "v", q, top_k_limit=5)) == pytest.approx(
        np.quantile(values, q), rel=1e-12
    )


def test_exact_quantile_interpolates_between_groups_of_ties(spark):
    df = spark.range(1000).selectExpr("cast(id % 2 / 100 AS decimal(20,2)) AS v")
    assert exact_quantile(df, "v", 0.5, top_k_limit=5) == Decimal("0.005")
    assert exact_quantile(df.where("v < 0"), "v", 0.5) is None


def test_approx_percent_rank_is_within_tolerance_with_many_ties(rows):
    boundaries = rows.agg(cut_points("amount")).first()
    ranked_pdf = with_approx_percent_rank(
        rows, "amount", boundaries, F.lit(0), "share"
    ).toPandas()
    expected = (ranked_pdf.amount.rank(method="min") - 1) / len(ranked_pdf)
    assert (ranked_pdf.share - expected).abs().max() < 0.004


@pytest.mark.parametrize("max_partials", [1, 64])
def test_aggregator_sums_are_independent_of_max_partials(spark, max_partials):
    aggregator = IterativeAggregator(spark.range(1000, numPartitions=6), max_partials)
    sums = aggregator.sum(
        lambda batch: np.array(
            [[batch.num_rows, 0], [batch["id"].to_numpy().sum(), 0]]
        ),
        (2, 2),
    )
    assert sums.tolist() == [[1000, 0], [499_500, 0]]


@pytest.mark.parametrize("bucket_limit", [10, 5_000])
def test_row_number_from_counts_is_correct_with_or_without_oversized_buckets(
    spark, monkeypatch, bucket_limit
):
    monkeypatch.setattr(ordering, "MAX_BUCKET_ROWS", bucket_limit)
    df = (
        spark.range(40_000)
        .repartition(3)
        .selectExpr("id", "int(sqrt(id)) * 2 AS bucket")
    )
    bucket_sizes = np.bincount(np.sqrt(np.arange(40_000)).astype(int) * 2)
    numbered_df = ordering.with_row_number_from_counts(
        df, ["id"], "number", F.col("bucket"), bucket_sizes
    )
    assert tuple(
        numbered_df.selectExpr("count(*)", "count_if(number = id + 1)").first()
    ) == (40_000, 40_000)


def test_row_number_from_counts_scales_partitions_with_row_count(spark):
    df = spark.range(1).selectExpr("id", "int(id) AS bucket")
    bucket_sizes = np.full(1000, 60_000)
    numbered_df = ordering.with_row_number_from_counts(
        df, ["id"], "number", F.col("bucket"), bucket_sizes
    )
    assert bucket_sizes.sum() / numbered_df.rdd.getNumPartitions() <= 500_000
