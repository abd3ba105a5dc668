"""Tests for the column pruning and Parquet encodings that reduce row size during a load."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from patronage.operators.star.screening import (
    get_accepted_rows,
    prune_columns,
    get_rejected_rows,
)


def get_column_encodings(df: DataFrame, column: str) -> set[str]:
    footers = [
        footer for footer in map(pq.read_metadata, df.inputFiles()) if footer.num_rows
    ]
    return {
        enc
        for footer in footers
        for enc in footer.row_group(0)
        .column(footer.schema.names.index(column))
        .encodings
    }


def test_only_rejected_rows_retain_source_columns(spark):
    validated_df = spark.range(4).selectExpr(
        "id",
        "string(id) AS raw",
        "id * 2 AS shown",
        "0 AS unused",
        "if(id = 1, 'rule', NULL) AS reason",
    )
    pruned_df = prune_columns(validated_df, ["id", "key", "shown"], ["id", "raw"])
    assert get_accepted_rows(pruned_df).collect() == [
        (0, 0, None, None),
        (2, 4, None, None),
        (3, 6, None, None),
    ]
    assert get_rejected_rows(pruned_df, ["id", "raw"]).collect() == [(1, "1", "rule")]


def test_staged_ids_are_delta_encoded(spark, warehouse):
    warehouse.staging["src_sale_item"].replace(
        spark.range(4000).selectExpr("id AS sale_item_id", "id AS sale_id")
    )
    assert "DELTA_BINARY_PACKED" in get_column_encodings(
        warehouse.staging.read("src_sale_item"), "sale_item_id"
    )
