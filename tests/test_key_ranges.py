"""Test counting orphan rows in a large table using the parent table's key range."""

from __future__ import annotations

import pytest

from patronage.operators.quality.measures import OrphanCount, collect_measure_values
from patronage.sources.tables import DataFrameSource
from tests.event_log import shuffled_rows
from tests.test_bulk import force_large_table_paths


@pytest.mark.parametrize(
    "keys", ["id", "id DIV 2", "if(id = 7, 8, id)", "nullif(id, 7)", "bigint(NULL)"]
)
def test_orphan_count_is_exact_with_gaps_duplicates_or_nulls_in_parent_keys(
    spark, monkeypatch, keys
):
    force_large_table_paths(monkeypatch)
    parent_df = spark.range(-70, 70).selectExpr(f"{keys} AS key")
    child_df = spark.range(600).selectExpr("int(nullif(id % 200, 103) - 100) AS key")
    actual = collect_measure_values(
        DataFrameSource(spark, child=child_df, parent=parent_df),
        [OrphanCount("child", "key", "parent")],
    )
    assert actual == [child_df.join(parent_df, "key", "left_anti").count()]


def test_child_keys_are_not_shuffled_when_parent_keys_are_contiguous(
    spark, monkeypatch, tmp_path
):
    force_large_table_paths(monkeypatch)
    child_df = spark.range(0, 20_000, 1, 20).selectExpr("id * 67 % 6400 AS key")
    tables = DataFrameSource(
        spark, child=child_df, parent=spark.range(0, 6400, 1, 2).toDF("key")
    )
    with shuffled_rows(spark, tmp_path) as shuffles:
        assert collect_measure_values(
            tables, [OrphanCount("child", "key", "parent")]
        ) == [0]
    assert max(n_rows for _, n_rows in shuffles) <= 100
