"""Tests for the physical plan properties that jobs need in order to scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from patronage.operators.star.facts import Dimensions, validate_lines
from patronage.plans import loads
from patronage.plans.queries import customers, lifetime, sales
from patronage.plans.views import SourceViews
from patronage.runtime import materialize
from patronage.sources import lookups
from patronage.streaming.lookups import LineLookup
from tests.event_log import shuffled_rows


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_joins_split_hot_customer_product_and_sale_keys(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "24",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )

    def build_skewed_key(name: str, salt: int, n_values: int) -> str:
        return f"if(pmod(hash(id, {salt}), 3) = 0, 0, pmod(xxhash64(id, {salt}), {n_values})) AS {name}"

    amounts = [
        "1 AS quantity",
        "2.00 AS unit_price",
        "2.00 AS subtotal",
        "id AS offer_id",
    ]
    items = spark.range(60_000).selectExpr(
        "id AS sale_item_id",
        build_skewed_key("sale_id", 1, 30_000),
        build_skewed_key("product_id", 2, 900),
        *amounts,
    )
    headers = spark.range(30_000).selectExpr(
        "id AS sale_id",
        build_skewed_key("customer_id", 3, 900),
        build_skewed_key("store_id", 4, 900),
        "TIMESTAMP_NTZ '2024-01-01' AS sale_date",
    )
    dim_df = materialize(
        spark.range(900).selectExpr(
            "id AS customer_id",
            "id AS product_id",
            "id AS store_id",
            "1.00 AS unit_cost",
        )
    )
    plan = get_final_plan(
        validate_lines(items, headers, Dimensions(dim_df, dim_df, dim_df)).select(
            "sale_item_id", "reason"
        )
    )
    assert len(re.findall(r"Join\(skew=true\)", plan)) == 4


@pytest.mark.parametrize(
    "query",
    [
        sales.customer_orders,
        customers.cltv_pareto_curve,
        customers.customer_percentiles,
    ],
)
def test_rankings_avoid_single_partition_windows(spark, small, query):
    plan = get_final_plan(query(spark, small))
    assert "Window" in plan and "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query", [sales.global_kpis, sales.cohort_value, lifetime.customer_history]
)
def test_queries_avoid_forced_broadcasts_cartesian_products_and_row_wise_python_udfs(
    spark, small, query
):
    assert not re.search(
        "Broadcast|CartesianProduct|BatchEvalPython",
        get_final_plan(query(spark, small)),
    )


def test_source_scans_use_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_final_plan(sales.annual_sales(spark, small))
    assert (
        "GreaterThan(quantity,0)" in plan
        and "GreaterThanOrEqual(sale_date,2019-01-01" in plan
    )
    assert not re.search("offer_id|sale_item_id|first_name|address", plan)


def test_micro_batch_does_not_shuffle_headers_products_or_customers(
    spark, small, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_RANGES", 8)
    views = SourceViews.of_folder(spark, small)
    lookup = LineLookup(views.read("src_sale"), views.dimensions)
    nodes = get_final_plan(lookup.screen(views.read("src_sale_item"))).splitlines()
    static_scan_indices = [
        index
        for index, node in enumerate(nodes)
        if "FileScan" in node and "/buckets-" in node
    ]
    assert len(static_scan_indices) == 2 and not re.search(
        r"src_(sale|customer|product)\.parquet", "".join(nodes)
    )
    for index in static_scan_indices:
        nearest_join_or_exchange = next(
            node for node in reversed(nodes[:index]) if re.search("Join|Exchange", node)
        )
        assert (
            "Bucketed: true" in nodes[index] and "LeftSemi" in nearest_join_or_exchange
        )


def test_sales_are_bucketed_by_customer_with_single_range_sort(spark, medium, tmp_path):
    with shuffled_rows(spark, tmp_path) as shuffles:
        customers.customer_drilldown(spark, medium, [1])
    [sort_exchange] = [
        exchange
        for exchange, _ in shuffles
        if re.search("rangepartitioning.*sale_item_id", exchange)
    ]
    assert "customer_bucket" in sort_exchange
