"""Tests that streaming results match a full load, regardless of arrival order or point of failure."""

from __future__ import annotations

from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from patronage.plans.views import SourceViews
from patronage.sources.warehouse import Table
from patronage.streaming import facts, summaries
from patronage.streaming.arrivals import FileStreamSource
from tests import shops
from tests.comparison import collect_as_strings

SALE_ITEMS = shops.CORNER_SHOP["src_sale_item"]
# The earliest sale arrives late, split across two micro-batches, so it updates the customer's first purchase date.
MICRO_BATCHES = [
    [SALE_ITEMS[2], SALE_ITEMS[4], SALE_ITEMS[5]],
    [SALE_ITEMS[0], (7, None, 10, 1, "3.00", None, None)],
    [SALE_ITEMS[1], SALE_ITEMS[3], (8, 103, 10, 1, "3.00", "-2.00", None)],
]


@pytest.fixture(scope="module")
def views(spark, corner_shop):
    return SourceViews.of_folder(spark, corner_shop)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch, warehouse):
    """Write one file per batch and restart the job for each. The second batch fails after its first table write."""

    def inject_crash_after(write_method):
        def write_and_crash(*args, **kwargs):
            with write_lock:
                if not errors:
                    write_method(*args, **kwargs)
                errors.append(OSError("simulated crash"))
            raise errors[-1]

        return write_and_crash

    write_lock, errors = Lock(), []

    def run_batches(table_name, batches, job, *inputs):
        stream_source = FileStreamSource(
            spark, str(tmp_path / "arrivals"), files_per_batch=1
        )
        for batch_index, rows in enumerate(batches):
            shops.write_rows(
                tmp_path / "arrivals" / f"{batch_index}.parquet", table_name, rows
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="simulated crash"
                ):
                    for method_name in ("add_batch", "merge", "replace"):
                        patch.setattr(
                            Table,
                            method_name,
                            inject_crash_after(getattr(Table, method_name)),
                        )
                    job(stream_source, *inputs, warehouse.live).awaitTermination()
            else:
                job(stream_source, *inputs, warehouse.live).awaitTermination()

    return run_batches


def test_sale_lines(replay, views, warehouse):
    replay(
        "src_sale_item",
        MICRO_BATCHES,
        facts.stream_sale_lines,
        views.read("src_sale"),
        views.keyed_dimensions,
    )
    assert collect_as_strings(
        warehouse.live.read(facts.SALE_LINES), "sale_item_id product_key net_amount"
    ) == [
        "1|1|25.00",
        "2|2|9.99",
        "3|1|10.00",
        "4|1|20.00",
        "5|2|19.98",
        "8|1|-2.00",
    ]
    assert collect_as_strings(
        warehouse.live.read(facts.REJECTED_LINES), "sale_item_id reason"
    ) == ["6|date", "7|sale"]


def test_returns(replay, views, warehouse):
    first, second = shops.CORNER_SHOP["src_return_item"]
    batches = [
        [second],
        [first, (3, 6, 1, "2026-01-01", 1)],
        [(4, *first[1:]), (5, 1, 1, None, 1)],
    ]
    replay(
        "src_return_item",
        batches,
        facts.stream_returns,
        views.stored_lines(),
        views.read("src_return_reason"),
    )
    assert collect_as_strings(
        warehouse.live.read(facts.RETURNS), "return_id refund_amount"
    ) == ["1|8.33", "2|9.99", "4|8.33"]
    assert collect_as_strings(
        warehouse.live.read(facts.REJECTED_RETURNS), "return_id reason"
    ) == ["3|line", "5|date"]


def test_monthly_sales(replay, views, warehouse):
    replay(
        "src_sale_item",
        MICRO_BATCHES,
        summaries.stream_monthly_sales,
        views.read("src_sale"),
        views.dimensions,
    )
    assert collect_as_strings(warehouse.live.read(summaries.MONTHLY_SALES)) == [
        "2024-01|4|3|1|64.99|35.00",
        "2024-02|2|1|1|17.98|2.00",
    ]


def test_customer_rfm(replay, views, warehouse):
    replay(
        "src_sale_item",
        MICRO_BATCHES,
        summaries.stream_customer_rfm,
        views.read("src_sale"),
        views.dimensions,
    )
    columns = (
        "customer_id first_purchase last_purchase frequency recency_days monetary_value"
    )
    assert collect_as_strings(warehouse.live.read(summaries.CUSTOMER_RFM), columns) == [
        "1|2024-01-01|2024-01-11|1|10|30.0",
        "2|2024-02-10|2024-02-10|0|0|0.0",
    ]


def test_load_counters(replay, views, warehouse):
    replay(
        "src_sale_item",
        MICRO_BATCHES,
        summaries.stream_load_counters,
        views.read("src_sale"),
        views.dimensions,
    )
    assert collect_as_strings(warehouse.live.read(summaries.LOAD_COUNTERS)) == [
        "date|1|10.00",
        "loaded_negative|1|-2.00",
        "loaded|5|84.97",
        "sale|1|3.00",
    ]
