"""Tests for shuffle volume when deleting rows from a stored table."""

from __future__ import annotations

import pytest

from patronage.sources import lookups
from tests.event_log import shuffled_rows


@pytest.mark.parametrize("sieve_from_rows", [1, lookups.SIEVE_FROM_ROWS])
def test_remove_does_not_shuffle_retained_rows(
    spark, warehouse, monkeypatch, tmp_path, sieve_from_rows
):
    monkeypatch.setattr(lookups, "SIEVE_FROM_ROWS", sieve_from_rows)
    df = spark.range(0, 8000, 1, 16).selectExpr(
        "nullif(id DIV 2, 3001) AS sale_item_id", "id AS sale_id"
    )
    delete_condition = "sale_item_id < 250 OR sale_item_id % 50 = 0"
    table = warehouse.staging["src_sale_item"]
    table.replace(df)
    with shuffled_rows(spark, tmp_path) as shuffles:
        table.remove(df.filter(delete_condition))
    assert (
        table.read().orderBy("sale_id").collect()
        == df.filter(f"({delete_condition}) IS NOT TRUE").collect()
    )
    assert max(n_rows for _, n_rows in shuffles) < 1000
