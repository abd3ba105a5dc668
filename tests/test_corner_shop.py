"""Test against hand-computed results for a dataset with three customers and six sale lines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from patronage.functions.dates import Period
from patronage.operators.reports.sales import customer_orders
from patronage.operators.star.dimensions import calendar
from patronage.operators.star.facts import aggregate_orders_from_lines
from patronage.operators.star.screening import LoadPolicy, replicate_rows
from patronage.plans import loads
from patronage.plans.queries import lifetime, sales
from patronage.plans.views import SourceViews
from patronage.sources.tables import open_source_folder
from patronage.sources.warehouse import Warehouse
from tests.comparison import collect_as_strings


@pytest.fixture(scope="module")
def stored(spark, corner_shop):
    return loads.load_star(
        open_source_folder(spark, corner_shop), Warehouse.in_scratch(spark)
    )


def test_replicate_rows_preserves_counts_across_batches(spark):
    counts_df = spark.range(1, 8).selectExpr(
        "named_struct('copies', id) AS line", "id AS count"
    )
    rows = replicate_rows(counts_df, "line", at_once=3).collect()
    assert sorted(row.copies for row in rows) == [
        count for count in range(1, 8) for _ in range(count)
    ]


def test_line_outside_date_range_is_quarantined_unchanged(stored):
    assert collect_as_strings(stored.quarantine.read("src_sale_item")) == [
        "6|104|10|1|10.00|10.00|None|date"
    ]


def test_quality_gate_reports_one_error_and_two_warnings(spark, corner_shop, stored):
    report = loads.run_quality_gate(open_source_folder(spark, corner_shop), stored)
    assert (report.n_passed, report.ok) == (17, False)
    assert [
        (error.check_no, error.actual, error.expected) for error in report.errors
    ] == [(9, 5, 6)]
    assert [(warning.check_no, warning.actual) for warning in report.warnings] == [
        (19, 67),
        (20, 40),
    ]


def test_warehouse_supports_parameterized_sql(stored):
    statement = "SELECT sum(net_amount) FROM fact_sales JOIN dim_customer USING (customer_key) WHERE full_name = :name"
    assert collect_as_strings(stored.sql(statement, name="Ana Ruiz")) == ["64.99"]


def test_global_kpis(spark, corner_shop):
    assert collect_as_strings(
        sales.global_kpis(spark, corner_shop).drop("margin_pct")
    ) == ["3|5|4|84.97|43.00|18.32|8.33"]


def test_store_metrics_zero_fill_missing_sales_and_exclude_stores_without_coordinates(
    spark, corner_shop
):
    metrics_df = sales.store_metrics(spark, corner_shop)
    assert collect_as_strings(
        metrics_df, "store_id revenue margin n_orders avg_ticket"
    ) == ["1|64.97|31.00|3|21.66", "2|0.00|0.00|0|0.00"]


def test_heuristic_scores_use_capped_spend(spark, corner_shop):
    first, second = sorted(lifetime.heuristic_cltv(spark, corner_shop).collect())
    assert tuple(first) == pytest.approx((1, 0.75, 9.125, 29.97 * 9.125))
    assert tuple(second) == (2, 0.95, 0, 0)


def test_custom_policy_overrides_date_range_and_imputed_cost(spark, corner_shop):
    policy = LoadPolicy(
        Period(date(2024, 2, 10), date(2027, 1, 5)), cost_ratio=Decimal("0.5")
    )
    lines_df = SourceViews(open_source_folder(spark, corner_shop), policy).lines()
    assert collect_as_strings(lines_df, "sale_item_id unit_cost") == [
        "5|5.00",
        "6|4.00",
    ]


def test_calendar_uses_iso_weeks(spark):
    calendar_df = calendar(spark, Period(date(2021, 1, 3), date(2021, 1, 4)))
    assert collect_as_strings(
        calendar_df, "date_key week_of_year day_of_week day_name is_weekend"
    ) == [
        "20210103|53|7|Domingo|True",
        "20210104|1|1|Lunes|False",
    ]
