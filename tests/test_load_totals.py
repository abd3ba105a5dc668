"""Tests for the sales fact table's control totals."""

from __future__ import annotations

from patronage.operators.reports.sales import sales_control_totals
from tests.event_log import shuffled_rows


def test_control_totals_are_exact_without_shuffling_a_row_per_sale(spark, tmp_path):
    lines = spark.range(-30_000, 30_000).selectExpr(
        "floor(id / 3) AS sale_id",
        "pmod(id, 7) * 1000000007 - 5 AS customer_id",
        "cast(2.5 AS dec(20,2)) AS net_amount",
        "cast(1 AS dec(20,2)) AS cost_amount",
    )
    with shuffled_rows(spark, tmp_path) as shuffles:
        assert sales_control_totals(lines).collect() == [(150_000, 90_000, 7, 20_000)]
    assert sum(n_rows for _, n_rows in shuffles) < 1000
    assert sales_control_totals(lines.limit(0)).collect() == [(None, None, 0, 0)]
