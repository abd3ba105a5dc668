"""Tests for the intermediate storage of sale lines between their joins and the sales fact table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.operators.star import facts
from patronage.operators.star.screening import get_accepted_rows
from tests.test_bulk import collect_row_counts, force_large_table_paths
from tests.test_load_widths import get_column_encodings


@pytest.fixture
def source(spark):
    items = spark.range(600).selectExpr(
        "id AS sale_item_id",
        "id DIV 3 AS sale_id",
        "id * 7 % 11 AS product_id",
        "int(id % 5) AS quantity",
        "cast(2.5 AS dec(10,2)) AS unit_price",
        "nullif(id % 2, 0) AS offer_id",
        "cast(CASE id % 3 WHEN 0 THEN id % 5 * 2.5 WHEN 1 THEN -1 END AS dec(10,2)) AS subtotal",
    )
    sale_date_expr = (
        "timestampadd(DAY, -id, TIMESTAMP_NTZ '2024-03-01 10:00:00') AS sale_date"
    )
    sales = spark.range(200).selectExpr(
        "id AS sale_id", "id % 9 AS customer_id", "id % 4 AS store_id", sale_date_expr
    )
    dimensions = facts.Dimensions(
        spark.range(9).selectExpr("id AS customer_id", "id + 1 AS customer_key"),
        spark.range(10).selectExpr(
            "id AS product_id",
            "10 - id AS product_key",
            "cast(id AS dec(10,2)) AS unit_cost",
        ),
        spark.range(4).selectExpr("id AS store_id", "id + 1 AS location_key"),
    )
    return items, sales, dimensions


def test_derivable_values_are_omitted_from_materialized_lines_and_restored(source):
    items, _, dimensions = source
    validated_df = facts.validate_lines(*source)
    materialized_df = facts.materialize_lines(validated_df, dimensions)
    derivable_df = get_accepted_rows(materialized_df).select(
        "product_id", "unit_cost", "store_id", "subtotal"
    )
    assert set(collect_row_counts(derivable_df)) == {
        (None, None, None, None),
        (None, None, None, Decimal(-1)),
    }
    rejected_df, expected_df = (
        df.filter("reason IS NOT NULL").select(items.columns)
        for df in (materialized_df, validated_df)
    )
    assert collect_row_counts(rejected_df) == collect_row_counts(expected_df)
    columns = [
        name
        for name in [*facts.SALES_COLUMNS, *facts.NATURAL_KEYS]
        if name in validated_df.columns
    ]
    keyed_df = facts.with_sales_key_from_counts(
        get_accepted_rows(materialized_df), dimensions
    ).orderBy("sale_item_key")
    assert (
        keyed_df.select(columns).collect()
        == get_accepted_rows(validated_df)
        .orderBy(facts.SALES_ORDER)
        .select(columns)
        .collect()
    )


def test_materialized_lines_delta_encode_ids_and_dictionary_encode_prices(source):
    materialized_df = facts.materialize_lines(facts.validate_lines(*source), source[2])
    assert "DELTA_BINARY_PACKED" in get_column_encodings(
        materialized_df, "sale_item_id"
    )
    assert "RLE_DICTIONARY" in get_column_encodings(materialized_df, "unit_price")


def test_lines_stay_sorted_by_sale_id_when_products_are_shuffled(source, monkeypatch):
    force_large_table_paths(monkeypatch)
    partition_sale_ids = (
        facts.validate_lines(*source, whole=True)
        .select(F.spark_partition_id(), "sale_id")
        .collect()
    )
    assert len(partition_sale_ids) == 600
    assert partition_sale_ids == sorted(partition_sale_ids)
