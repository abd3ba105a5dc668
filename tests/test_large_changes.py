"""Test change sets large enough to be filtered with bitmaps and written without a shuffle."""

from __future__ import annotations

import pytest
from patronage.sources import warehouse as storage
from tests.event_log import shuffled_rows


def make_segment_rows(spark, start: int, stop: int, key_expr: str = "id"):
    constant_columns = (
        "0 AS cluster_id",
        "'Champions' AS cluster_name",
        "DATE '2025-01-01' AS snapshot_date",
    )
    return storage.with_loaded_at(
        spark.range(start, stop).selectExpr(
            "id AS customer_id", f"{key_expr} AS customer_key", *constant_columns
        )
    )


def test_large_insert_is_written_without_repartitioning(
    spark, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(storage, "UNSHUFFLED_FROM_ROWS", 1)
    table = warehouse.staging["src_customer"]
    df = spark.range(500).selectExpr("id AS customer_id", "-id AS score")
    table.replace(df.filter("customer_id < 100"))
    with shuffled_rows(spark, tmp_path) as shuffles:
        table.merge(df.filter("customer_id >= 100"))
    assert not [exchange for exchange, _ in shuffles if "_lot" in exchange]
    assert sorted(table.read().collect()) == df.collect()
