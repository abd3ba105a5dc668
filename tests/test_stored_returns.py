"""Tests for the intermediate steps between matching returns to sale lines and building the returns fact table."""

from __future__ import annotations

import pytest

from patronage.operators.ordering import with_global_row_number
from patronage.operators.star import facts
from patronage.plans import loads
from tests.event_log import shuffled_rows
from tests.test_bulk import collect_row_counts, force_large_table_paths


@pytest.fixture
def lines(spark):
    keys = [
        "sale_item_id",
        "sale_item_key",
        "customer_key",
        "product_key",
        "location_key",
        *facts.NATURAL_KEYS,
    ]
    amounts = {
        "net_amount": "id / 3",
        "cost_amount": "id * 100000000000000",
        "margin_amount": "-id",
    }
    return spark.range(3000).selectExpr(
        *(f"id + {offset} AS {name}" for offset, name in enumerate(keys)),
        *(f"cast({value} AS dec(20,2)) AS {name}" for name, value in amounts.items()),
        "TIMESTAMP_NTZ '2020-03-01 10:00:00' AS sale_timestamp",
        "3 AS quantity",
    )


@pytest.fixture
def returns(spark):
    return spark.range(2000).selectExpr(
        "id AS return_id",
        "id * 7 % 3100 AS sale_item_id",
        "id % 3 AS reason_id",
        "timestampadd(HOUR, nullif(id % 700, 5) * 150, TIMESTAMP_NTZ '2018-01-01 00:30:00') AS return_date",
        "int(id % 4) AS quantity",
    )


@pytest.fixture
def reasons(spark):
    return spark.range(2).selectExpr(
        "id AS reason_id", "concat('reason ', id) AS reason"
    )


def test_large_returns_table_is_keyed_chronologically_without_full_shuffle(
    spark, lines, returns, reasons, monkeypatch, tmp_path
):
    priced_df = facts.price_valid_returns(
        facts.with_return_reason(returns, reasons), lines, waived=["quantity", "date"]
    )
    columns = [*facts.RETURNS_COLUMNS, *facts.NATURAL_KEYS]
    expected = collect_row_counts(
        with_global_row_number(priced_df, facts.RETURNS_ORDER, "return_key").select(
            columns
        )
    )
    force_large_table_paths(monkeypatch)
    with shuffled_rows(spark, tmp_path) as shuffles:
        assert (
            collect_row_counts(facts.with_returns_key(priced_df).select(columns))
            == expected
        )
    assert (
        max(
            n_rows
            for exchange, n_rows in shuffles
            if "_groupingexpression" not in exchange
        )
        < 200
    )


@pytest.mark.parametrize(
    ("key", "is_hot"), [("id * 7 % 3100", False), ("least(id, 900)", True)]
)
def test_referenced_lines_are_rebalanced_only_for_hot_keys(
    spark, lines, monkeypatch, tmp_path, key, is_hot
):
    force_large_table_paths(monkeypatch)
    monkeypatch.setattr(facts, "HOT_KEY_ROWS", 400)
    referencing_df = spark.range(2000).selectExpr(f"{key} AS sale_item_id")
    with shuffled_rows(spark, tmp_path) as shuffles:
        actual = collect_row_counts(
            facts.filter_referenced_rows(lines, referencing_df, "sale_item_id")
        )
    assert actual == collect_row_counts(
        lines.join(referencing_df, "sale_item_id", "left_semi")
    )
    assert any("REBALANCE" in exchange for exchange, _ in shuffles) == is_hot
