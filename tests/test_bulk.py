"""Test bulk joins and loads against native Spark joins and the small-source load path."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators import bulk
from patronage.plans import loads
from patronage.sources import lookups
from tests.event_log import logged_events


def force_large_table_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    for name, value in {
        "BULK_ROWS": 0,
        "BROADCAST_ROWS": -1,
        "ROWS_PER_JOIN": 1500,
    }.items():
        monkeypatch.setattr(bulk, name, value)
    monkeypatch.setattr(lookups, "SIEVE_FROM_ROWS", 1)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(df.drop("loaded_at").collect())


@pytest.mark.parametrize("n_parents", [0, 3, 400])
def test_bulk_join_matches_native_join_and_distributes_skewed_key(
    spark, monkeypatch, n_parents
):
    force_large_table_paths(monkeypatch)
    key_expr = "CASE WHEN id % 2 = 0 THEN -7000 WHEN id % 11 > 0 THEN (id % 500 - 9) * 1000 END"
    child_df = spark.range(12_000).selectExpr(
        "id", f"int({key_expr}) AS key", "cast(nullif(id, 5) / 7 AS dec(10,2)) AS price"
    )
    parent_df = spark.range(n_parents).selectExpr(
        "(nullif(id % 350, 1) - 9) * 1000 AS key", "string(id) AS name"
    )
    joined_rows = (
        bulk.left_join(child_df, parent_df, "key", child_df, n_parents)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == collect_row_counts(
        child_df.join(parent_df, "key", "left")
    )
    assert (
        max(
            Counter(
                task for _, task in {(row.id, row.task) for row in joined_rows}
            ).values()
        )
        < 2000
    )


def test_ascending_ids_are_delta_encoded_in_shuffle(spark, monkeypatch, tmp_path):
    force_large_table_paths(monkeypatch)
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "id * 7919 AS id", "int(id % 2) AS task"
    )
    with logged_events(spark, tmp_path) as events:
        repartitioned = bulk.repartition_by_id(df, 2, "task", 200_000).toArrow()
    assert sorted(repartitioned["id"].to_pylist()) == list(
        range(0, 200_000 * 7919, 7919)
    )
    task_metrics = (
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )
        < 20_000
    )
