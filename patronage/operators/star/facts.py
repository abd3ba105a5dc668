"""Fact tables for sale lines, orders and returns.

Customer and store lookups are joined to the sale headers, and product lookups to the lines, before the two large
tables are joined. These joins have no broadcast hints, since every dimension except stores grows with the business.
Spark chooses the strategy from runtime sizes and splits partitions skewed by a hot product, customer or sale.

Jobs that need every column of every line pass ``whole=True``. The source is then counted and, if large, joined with
:mod:`patronage.operators.bulk`, which blocks predicate pushdown and column pruning.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import Period, date_key, to_day, elapsed_days
from patronage.functions.money import to_money, prorate
from patronage.operators import bulk
from patronage.operators.ordering import with_row_number_from_counts
from patronage.operators.star.screening import (
    DEFAULT_POLICY,
    ValidationRules,
    filter_by_rules,
    screen,
)
from patronage.runtime import materialize
from patronage.sources import lookups
from patronage.sources.layouts import parquet_encoding_options
from patronage.sources.lookups import prefilter_for_join, prefiltered_join

SALES_COLUMNS = (
    "sale_item_id sale_item_key sale_id customer_key product_key location_key date_key sale_timestamp quantity "
    "unit_price unit_cost gross_amount discount_amount net_amount cost_amount margin_amount has_discount is_returned"
).split()
RETURNS_COLUMNS = (
    "return_id return_key sale_item_id sale_item_key customer_key product_key location_key date_key return_timestamp "
    "sale_timestamp days_to_return return_reason quantity_returned refund_amount cost_recovered margin_lost"
).split()
# Stored facts also include the natural keys, so reports can skip the dimension joins.
NATURAL_KEYS = ["customer_id", "product_id", "store_id"]

SALES_ORDER = ["sale_timestamp", "sale_item_id"]
RETURNS_ORDER = ["return_timestamp", "return_id"]
HOT_KEY_ROWS = 100_000

SALES_COLUMNS_FOR_RETURNS = (
    "sale_item_key customer_key product_key location_key sale_timestamp quantity net_amount cost_amount margin_amount"
).split()

_LOOKUP_FLAGS = ["known_sale", "known_customer", "known_product", "known_store"]
_COLUMNS_IMPLIED_BY_KEY = {
    "product_key": ["product_id", "unit_cost"],
    "location_key": ["store_id"],
}
_STORED_RETURN_COLUMNS = {*RETURNS_COLUMNS, *NATURAL_KEYS} - {
    "return_key",
    "date_key",
    "days_to_return",
}


@dataclass(frozen=True)
class Dimensions:
    """The dimensions that facts reference. Surrogate keys are propagated to the facts when present."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    calendar: Period = DEFAULT_POLICY.calendar

    @cached_property
    def implied(self) -> dict[str, DataFrame]:
        """Lookup tables of the line columns each surrogate key determines, for dimensions small enough to broadcast."""
        dims_by_key = {"product_key": self.products, "location_key": self.stores}
        broadcast_keys = (
            key
            for key, df in dims_by_key.items()
            if key in df.columns and df.count() <= bulk.BROADCAST_ROWS
        )
        return {
            key: dims_by_key[key].select(key, *_COLUMNS_IMPLIED_BY_KEY[key])
            for key in broadcast_keys
        }


def resolve_headers(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return sale headers with customer and store surrogate keys, and a match flag for each lookup."""
    headers = _join_lookup(
        _headers(sales), dimensions.stores, "store_id", "known_store", ["location_key"]
    )
    return _join_lookup(
        headers, dimensions.customers, "customer_id", "known_customer", ["customer_key"]
    )


def validate_lines(
    items: DataFrame, sales: DataFrame, dimensions: Dimensions, whole: bool = False
) -> DataFrame:
    """Return every source line with its keys, amounts and rejection ``reason`` (null if valid)."""
    lines = _join_source_lines(items, sales, dimensions, whole)
    return screen(lines, _line_rules(dimensions.calendar)).drop(*_LOOKUP_FLAGS)


def validate_resolved_lines(
    items: DataFrame, headers: DataFrame, products: DataFrame, calendar: Period
) -> DataFrame:
    """Validate lines as in ``validate_lines``, using headers from ``resolve_headers``."""
    return screen(
        _join_line_lookups(items, headers, products), _line_rules(calendar)
    ).drop(*_LOOKUP_FLAGS)


def sale_lines(
    items: DataFrame,
    sales: DataFrame,
    dimensions: Dimensions,
    waived: Collection[str] = (),
    whole: bool = False,
) -> DataFrame:
    """Return the lines that pass validation, ignoring any ``waived`` rules."""
    lines = _join_source_lines(items, sales, dimensions, whole)
    return filter_by_rules(lines, _line_rules(dimensions.calendar), waived).drop(
        *_LOOKUP_FLAGS
    )


def drop_measures(lines: DataFrame) -> DataFrame:
    """Drop the columns that ``with_measures`` can recompute. Wide decimals are expensive to sort, store or cache."""
    return lines.drop(*_line_measures())


def with_measures(lines: DataFrame) -> DataFrame:
    """Add the amounts, the discount flag and the date key."""
    return lines.withColumns(_line_measures())


def with_sales_key(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``sale_item_key`` in timestamp order. Each action on the result repeats the sort and yields the same keys."""
    return with_sales_key_from_counts(materialize_lines(lines, dimensions), dimensions)


def materialize_lines(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Materialize lines after applying ``drop_measures``. Rejected rows keep all their source values.

    In accepted rows, recoverable values are set to null: columns determined by a surrogate key, and any subtotal that
    equals quantity times unit price.
    """
    is_rejected = (
        F.col("reason").isNotNull() if "reason" in lines.columns else F.lit(False)
    )
    masked_cols = {
        name: F.when(is_rejected, F.col(name))
        for key in dimensions.implied
        for name in _COLUMNS_IMPLIED_BY_KEY[key]
    }
    is_subtotal_derivable = F.expr("subtotal <=> quantity * unit_price")
    masked_cols["subtotal"] = F.when(
        is_rejected | ~is_subtotal_derivable, F.col("subtotal")
    )
    options = parquet_encoding_options(
        ["quantity", "unit_price", "unit_cost", "offer_id", "location_key", "reason"]
    )
    return materialize(drop_measures(lines).withColumns(masked_cols), "zstd", options)


def with_sales_key_from_counts(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add ``sale_item_key`` to accepted lines from ``materialize_lines``, using hourly row counts as key offsets."""
    hour_bucket, bucket_sizes = _bucket_by_hour(
        lines, "sale_timestamp", dimensions.calendar
    )
    implied_cols = [
        name for key in dimensions.implied for name in _COLUMNS_IMPLIED_BY_KEY[key]
    ]
    keyed_df = with_row_number_from_counts(
        lines.drop("reason", *implied_cols),
        SALES_ORDER,
        "sale_item_key",
        hour_bucket,
        bucket_sizes,
    )
    for key, lookup_df in dimensions.implied.items():
        keyed_df = keyed_df.join(F.broadcast(lookup_df), key, "left")
    return with_measures(
        keyed_df.withColumns(
            {
                name: F.col(name).cast(lines.schema[name].dataType)
                for name in implied_cols
            }
        )
    )


def with_returns_key(
    priced_returns: DataFrame, calendar: Period = DEFAULT_POLICY.calendar
) -> DataFrame:
    """Build the returns fact columns, assigning ``return_key`` in timestamp order with nulls first."""
    return with_returns_key_from_counts(materialize_returns(priced_returns), calendar)


def materialize_returns(returns: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Materialize priced returns with only the fact columns that cannot be recomputed, plus those in ``keep``."""
    return materialize(
        returns.drop(*set(returns.columns) - {*_STORED_RETURN_COLUMNS, *keep}), "zstd"
    )


def with_returns_key_from_counts(
    returns: DataFrame, calendar: Period = DEFAULT_POLICY.calendar
) -> DataFrame:
    """Add ``return_key`` and the derived date columns to the output of ``materialize_returns``."""
    pruned_df = returns.drop(*set(returns.columns) - _STORED_RETURN_COLUMNS)
    keyed_df = with_row_number_from_counts(
        pruned_df,
        RETURNS_ORDER,
        "return_key",
        *_bucket_by_hour(returns, "return_timestamp", calendar),
    )
    return keyed_df.withColumns(_return_date_columns("return_timestamp"))


def with_year(df: DataFrame) -> DataFrame:
    """Add the ``year`` partition column to sale lines or returns."""
    return df.withColumn(
        "year",
        F.year("return_timestamp" if "return_id" in df.columns else "sale_timestamp"),
    )


def flag_returned(
    lines: DataFrame, returns: DataFrame, name: str = "is_returned"
) -> DataFrame:
    """Flag the lines referenced by any return, valid or not. Multiple returns never duplicate a line."""
    returned_ids = (
        returns.select("sale_item_id").distinct().withColumn(name, F.lit(True))
    )
    return prefiltered_join(
        lines, returned_ids, "sale_item_id", "left", returns.count()
    ).fillna(False, name)


def filter_referenced_rows(
    large_df: DataFrame, referencing_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join ``large_df`` to ``referencing_df`` on ``key``. The table is scanned, but few unmatched rows are shuffled.

    The result is rebalanced into its own stage, which Spark needs in order to split a skewed key in a later join.
    If it was already shuffled by ``key`` and ``referencing_df`` has no hot keys, its partitioning is kept for that join.
    """
    n_rows = referencing_df.count()
    matched_df = prefiltered_join(
        large_df, referencing_df.select(key).distinct(), key, "left_semi", n_rows
    )
    bucket_counts = referencing_df.groupBy(
        F.pmod(F.hash(key), n_rows // (HOT_KEY_ROWS // 4) + 1)
    ).count()
    is_evenly_partitioned = (
        n_rows >= lookups.SIEVE_FROM_ROWS
        and bucket_counts.filter(F.col("count") > HOT_KEY_ROWS).isEmpty()
    )
    return matched_df if is_evenly_partitioned else matched_df.hint("rebalance")


def prefilter_returned_lines(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Prefilter stored lines to those referenced by ``returns``, allowing some false positives.

    Unlike ``filter_referenced_rows``, this does not shuffle the lines.
    """
    return prefilter_for_join(lines, returns, "sale_item_id", returns.count())


def aggregate_orders_from_lines(lines: DataFrame, n_lines: int = 0) -> DataFrame:
    """Aggregate accepted lines to one row per sale, so orders can be counted without a distinct count.

    Jobs that need every total for every sale should pass ``n_lines`` to enable bulk aggregation on large inputs.
    """
    return _aggregate_order_totals(
        lines, ["sale_id", "customer_id", "store_id", "sale_timestamp"], n_lines
    )


def aggregate_orders_from_source(
    items: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    calendar: Period = DEFAULT_POLICY.calendar,
) -> DataFrame:
    """Compute the rows of ``aggregate_orders_from_lines`` directly from the source, without the customer lookup.

    Lines are aggregated per sale before the header join, making that join one-to-one. The caller must check that each
    customer exists, and can often do so after grouping by customer, which avoids skew.
    """
    rules = _line_rules(calendar)
    priced_items = _with_cost(items, products).withColumns(_amount_columns())
    lines = filter_by_rules(
        priced_items,
        {name: rules[name] for name in ("quantity", "unit_price", "product")},
    )
    headers = _headers(sales).filter(rules["date"] & F.col("customer_id").isNotNull())
    totals = _aggregate_order_totals(lines, ["sale_id"])
    return totals.join(
        headers.join(stores.select("store_id"), "store_id", "left_semi"), "sale_id"
    )


def validate_returns(
    returns: DataFrame, lines: DataFrame, calendar: Period = DEFAULT_POLICY.calendar
) -> DataFrame:
    """Price every source return against the accepted ``lines`` and add its rejection ``reason`` (null if valid)."""
    return screen(_join_returns_to_lines(returns, lines), _return_rules(calendar))


def price_valid_returns(
    returns: DataFrame,
    lines: DataFrame,
    calendar: Period = DEFAULT_POLICY.calendar,
    waived: Collection[str] = (),
) -> DataFrame:
    """Price returns and keep those that pass validation, ignoring any ``waived`` rules.

    Each amount is prorated from the sale line by quantity and rounded independently.
    """
    return filter_by_rules(
        _join_returns_to_lines(returns, lines), _return_rules(calendar), waived
    )


def is_valid_return(calendar: Period = DEFAULT_POLICY.calendar) -> Column:
    """Build a predicate for whether a source return is valid, assuming its sale line is valid."""
    rules = _return_rules(calendar)
    return rules["quantity"] & rules["date"]


def with_return_reason(returns: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add the ``return_reason`` description, which is null if ``reason_id`` has no match."""
    return returns.join(
        reasons.select("reason_id", F.col("reason").alias("return_reason")),
        "reason_id",
        "left",
    )


def _bucket_by_hour(
    df: DataFrame, timestamp_col: str, calendar: Period
) -> tuple[Column, np.ndarray]:
    """Return an hourly bucket index expression and the row count of each bucket.

    Null timestamps and those before the calendar go in the first bucket. Those after it go in the last.
    """
    day_offset = F.least(
        F.greatest(F.datediff(to_day(timestamp_col), F.lit(calendar.first)), F.lit(-1)),
        F.lit(calendar.n_days),
    )
    hour_bucket = F.least(
        F.greatest(day_offset * 24 + F.hour(timestamp_col), F.lit(0)),
        F.lit(calendar.n_days * 24),
    )
    counts = df.groupBy(hour_bucket.alias("hour")).count().toArrow()
    return hour_bucket, np.bincount(
        counts["hour"].to_numpy(), counts["count"].to_numpy(), minlength=1
    ).astype(np.int64)


def _return_date_columns(timestamp_col: str) -> dict[str, Column]:
    return {
        "date_key": date_key(timestamp_col),
        "days_to_return": elapsed_days("sale_timestamp", timestamp_col),
    }


def _line_rules(calendar: Period) -> ValidationRules:
    return {
        "quantity": F.col("quantity") > 0,
        "unit_price": F.col("unit_price").isNotNull(),
        "sale": F.col("known_sale"),
        "date": calendar.covers("sale_timestamp"),
        "customer": F.col("known_customer"),
        "product": F.col("known_product"),
        "store": F.col("known_store"),
    }


def _return_rules(calendar: Period) -> ValidationRules:
    return {
        "quantity": F.col("quantity") > 0,
        "date": calendar.covers("return_date"),
        "line": F.col("known_line"),
    }


def _join_lookup(
    df: DataFrame, parent: DataFrame, key: str, match_col: str, lookup_cols: list[str]
) -> DataFrame:
    """Left-join the ``lookup_cols`` present in ``parent``, plus a ``match_col`` flag that is true for matched rows."""
    return df.join(
        _select_lookup_columns(parent, key, match_col, lookup_cols), key, "left"
    )


def _select_lookup_columns(
    parent: DataFrame, key: str, match_col: str, lookup_cols: list[str]
) -> DataFrame:
    available_cols = [
        name for name in parent.columns if name in lookup_cols and name != key
    ]
    return parent.select(key, *available_cols, F.lit(True).alias(match_col))


def _headers(sales: DataFrame) -> DataFrame:
    return sales.select(
        "sale_id", "customer_id", "store_id", F.col("sale_date").alias("sale_timestamp")
    )


def _with_cost(items: DataFrame, products: DataFrame) -> DataFrame:
    return _join_lookup(
        items, products, "product_id", "known_product", ["product_key", "unit_cost"]
    )


def _amount_columns() -> dict[str, Column]:
    return {
        "net_amount": to_money(F.expr("coalesce(subtotal, quantity * unit_price)")),
        "cost_amount": to_money(F.expr("quantity * unit_cost")),
    }


def _line_measures() -> dict[str, Column]:
    """Return the derived column expressions for a sale line.

    The source records only the amount charged, so an offer sets ``has_discount`` but ``discount_amount`` is always 0.
    """
    amounts = _amount_columns()
    return {
        **amounts,
        "margin_amount": to_money(amounts["net_amount"] - amounts["cost_amount"]),
        "gross_amount": amounts["net_amount"],
        "discount_amount": to_money(F.lit(0)),
        "has_discount": F.col("offer_id").isNotNull(),
        "date_key": date_key("sale_timestamp"),
    }


def _join_line_lookups(
    items: DataFrame, headers: DataFrame, products: DataFrame
) -> DataFrame:
    return with_measures(
        _join_lookup(
            _with_cost(items, products),
            headers,
            "sale_id",
            "known_sale",
            headers.columns,
        )
    )


def _join_source_lines(
    items: DataFrame, sales: DataFrame, dimensions: Dimensions, whole: bool
) -> DataFrame:
    """Join source lines to their headers and dimensions, and add the measures.

    In the bulk path, products are joined last if they can be broadcast, keeping their columns out of the header
    shuffle. Otherwise they are joined first, while the rows are still narrow. Either way the output is ordered by
    sale, so the header columns compress well.
    """
    if not whole or (n_sales := sales.count()) < bulk.BULK_ROWS:
        return _join_line_lookups(
            items, resolve_headers(sales, dimensions), dimensions.products
        )
    customers = _select_lookup_columns(
        dimensions.customers, "customer_id", "known_customer", ["customer_key"]
    )
    stores = _select_lookup_columns(
        dimensions.stores, "store_id", "known_store", ["location_key"]
    )
    products = _select_lookup_columns(
        dimensions.products, "product_id", "known_product", ["product_key", "unit_cost"]
    )
    headers = bulk.left_join(
        _headers(sales), customers, "customer_id", sales, customers.count()
    )
    headers = bulk.left_join(headers, stores, "store_id", sales, stores.count())
    lines, n_products = items, products.count()
    joins = [
        (headers.withColumn("known_sale", F.lit(True)), "sale_id", n_sales),
        (products, "product_id", n_products),
    ]
    for parent, key, n_parent_rows in (
        joins if n_products <= bulk.BROADCAST_ROWS else reversed(joins)
    ):
        lines = bulk.left_join(lines, parent, key, items, n_parent_rows)
    return with_measures(lines)


def _join_returns_to_lines(returns: DataFrame, lines: DataFrame) -> DataFrame:
    amount_sources = {
        "refund_amount": "net_amount",
        "cost_recovered": "cost_amount",
        "margin_lost": "margin_amount",
    }
    lookup_cols = [*SALES_COLUMNS_FOR_RETURNS, *NATURAL_KEYS, "quantity_sold"]
    sold_lines = lines.withColumnRenamed("quantity", "quantity_sold")
    return _join_lookup(
        returns, sold_lines, "sale_item_id", "known_line", lookup_cols
    ).withColumns(
        {
            "return_timestamp": F.col("return_date"),
            **_return_date_columns("return_date"),
            "quantity_returned": F.col("quantity"),
            **{
                name: prorate(source_col, "quantity", "quantity_sold")
                for name, source_col in amount_sources.items()
            },
        }
    )


def _aggregate_order_totals(
    lines: DataFrame, keys: list[str], n_lines: int = 0
) -> DataFrame:
    measure_exprs = [
        "1 AS n_lines",
        "quantity AS units",
        "net_amount AS amount",
        "cost_amount",
    ]
    if "is_returned" in lines.columns:
        measure_exprs.append("int(is_returned IS TRUE) AS n_returned")
    totals = bulk.sum_by_keys(lines.selectExpr(*keys, *measure_exprs), keys, n_lines)
    amounts = to_money("amount").alias("amount"), to_money(
        F.col("amount") - F.col("cost_amount")
    ).alias("margin")
    return totals.select(
        *keys,
        "n_lines",
        "units",
        *amounts,
        *{"n_returned"}.intersection(totals.columns),
    )
