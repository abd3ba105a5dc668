"""Tests for the source-to-mart refresh and downstream CLI commands."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from patronage.__main__ import main
from patronage.plans import marts
from patronage.plans.queries import sql
from patronage.plans.queries.customers import dashboard_from_marts
from tests import shops
from tests.comparison import collect_as_strings

N_BUYERS = 120


@pytest.fixture(scope="module")
def tidy_shop(tmp_path_factory):
    """Write a synthetic dataset with no invalid rows, whose customers purchase and churn at different rates."""
    rng = np.random.default_rng(8)
    start_date = datetime(2021, 1, 1)
    purchases = []
    for customer_id in range(N_BUYERS):
        first_day, gap_days = rng.integers(300), rng.exponential(
            rng.uniform(9, 90), rng.geometric(0.2) - 1
        )
        purchases += [
            (customer_id, day)
            for day in first_day + np.append(0, gap_days).cumsum()
            if day < 900
        ]
    tables = {
        "src_customer": [
            (customer_id, "Buyer", str(customer_id), None, None, None, start_date)
            for customer_id in range(N_BUYERS + 5)
        ],
        "src_sale": [
            (sale_id, customer_id, 1, start_date + timedelta(days=day))
            for sale_id, (customer_id, day) in enumerate(purchases)
        ],
        "src_sale_item": [
            (sale_id, sale_id, 10, int(rng.integers(1, 9)), "10.00", None, None)
            for sale_id in range(len(purchases))
        ],
    }
    return shops.write_tables(
        tmp_path_factory.mktemp("tidy"), shops.CORNER_SHOP | tables
    )


def test_cli_writes_query_output(spark, corner_shop, tmp_path):
    assert (
        main(
            ["query", "annual_sales", corner_shop, "--output", str(tmp_path / "years")]
        )
        == 0
    )
    assert collect_as_strings(spark.read.parquet(str(tmp_path / "years"))) == [
        "2024|4|84.97|43.00|50.61"
    ]
