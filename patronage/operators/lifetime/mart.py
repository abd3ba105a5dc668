"""The lifetime value data mart: one row per customer with order history, RFM summary and scores."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import to_day
from patronage.functions.money import to_money, rounded_ratio
from patronage.operators.lifetime.purchases import PurchaseModel
from patronage.operators.lifetime.rfm import (
    RFM_COLUMNS,
    with_snapshot_age,
    cap_spend,
    get_last_purchase_and_buyer_count,
    aggregate_purchase_days,
    summarise_buyers,
)
from patronage.operators.lifetime.spend import SpendModel
from patronage.operators.lifetime.value import score_buyers
from patronage.runtime import materialize

IS_BUYER = "num_orders > 0"

HISTORY_COLUMNS = (
    "customer_id first_purchase last_purchase num_orders num_units revenue_total margin_total avg_order_value "
    "cltv_historic cltv_simple"
).split()
MART_COLUMNS = (
    "customer_id customer_key full_name first_purchase last_purchase num_orders num_units revenue_total margin_total "
    "avg_order_value frequency recency_days customer_age_days expected_purchases_12m alive_probability cltv_historic "
    "cltv_predicted_12m cltv_simple snapshot_date"
).split()


def build_customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate the order history of each customer, including non-buyers. Returns are not deducted.

    ``cltv_historic`` is the total margin. ``avg_order_value`` is the mean amount per order line, not per order, and
    ``cltv_simple`` is that mean times the number of orders.
    """
    totals = orders.groupBy("customer_id").agg(
        to_day(F.min("sale_timestamp")).alias("first_purchase"),
        to_day(F.max("sale_timestamp")).alias("last_purchase"),
        F.sum("amount").alias("value"),
        *(F.sum(measure).alias(name) for name, measure in _order_measures().items()),
    )
    return _add_history_columns(
        customers.select("customer_id").join(totals, "customer_id", "left")
    ).select(HISTORY_COLUMNS)


def customer_base(
    customers: DataFrame,
    orders: DataFrame,
    snapshot: date | None = None,
    n_orders: int = 0,
) -> DataFrame:
    """Compute each customer's order history, RFM summary and capped spend in a single pass over the orders.

    Orders with no match in ``customers`` are dropped. Non-buyers have a null RFM summary. If ``snapshot`` is given,
    later orders are excluded and age is measured as of that date; otherwise it is measured as of the last sale date.
    ``n_orders`` is a row count hint (an upper bound is fine) that enables the compressed shuffle for large inputs.
    """
    if snapshot is not None:
        orders = orders.filter(to_day("sale_timestamp") <= snapshot)
    purchase_days = aggregate_purchase_days(
        orders, "customer_id", "sale_timestamp", "amount", n_orders, **_order_measures()
    )
    customer_attrs = customers.select(
        [name for name in MART_COLUMNS if name in customers.columns]
    )
    base = materialize(
        _add_history_columns(
            customer_attrs.join(
                summarise_buyers(purchase_days, "customer_id"), "customer_id", "left"
            )
        )
    )
    last_purchase_date, n_buyers = get_last_purchase_and_buyer_count(base)
    return cap_spend(
        with_snapshot_age(base, snapshot or last_purchase_date), n_buyers=n_buyers
    )


def lifetime_mart(
    base: DataFrame,
    purchase_model: PurchaseModel | None,
    spend_model: SpendModel | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score the output of ``customer_base`` and round the scores, passing through any extra columns in ``keep``.

    Non-buyers get scores of 0, except for ``alive_probability``, which is null.
    """
    scored = score_buyers(base, purchase_model, spend_model).withColumns(
        {
            **{name: F.coalesce(name, F.lit(0)) for name in RFM_COLUMNS},
            "alive_probability": F.col("alive_probability").cast("decimal(6,4)"),
            "expected_purchases_12m": F.coalesce(
                "expected_purchases_12m", F.lit(0)
            ).cast("decimal(10,4)"),
            "cltv_predicted_12m": to_money("cltv_predicted_12m"),
        }
    )
    return scored.select(
        *(name for name in MART_COLUMNS if name in scored.columns), *keep
    )


def compute_mart_totals(mart: DataFrame) -> DataFrame:
    """Compute the mart's control totals. ``n_repeaters`` counts anyone with two or more orders, even on one day."""
    avg_alive = rounded_ratio(
        F.sum("alive_probability"), F.count("alive_probability"), 3
    )
    return mart.agg(
        F.count("*").alias("n_customers"),
        F.count_if(F.col("num_orders") >= 2).alias("n_repeaters"),
        avg_alive.cast("decimal(6,3)").alias("avg_alive"),
        F.sum("cltv_historic").cast("decimal(20,0)").alias("total_historic"),
        F.sum("cltv_predicted_12m").cast("decimal(20,0)").alias("total_predicted"),
        rounded_ratio(F.sum("cltv_predicted_12m"), F.count("*")).alias("avg_predicted"),
    )


def _order_measures() -> dict[str, Column]:
    return {
        "num_orders": F.lit(1),
        "n_lines": F.col("n_lines"),
        "num_units": F.col("units"),
        "margin_total": F.col("margin"),
    }


def _add_history_columns(totals: DataFrame) -> DataFrame:
    zero = F.lit(0)
    avg_line_amount = rounded_ratio("value", "n_lines")
    margin = to_money(F.coalesce("margin_total", zero))
    return totals.withColumns(
        {
            "num_orders": F.coalesce("num_orders", zero),
            "num_units": F.coalesce("num_units", zero),
            "revenue_total": to_money(F.coalesce("value", zero)),
            "margin_total": margin,
            "avg_order_value": avg_line_amount,
            "cltv_historic": margin,
            "cltv_simple": to_money(
                F.coalesce(avg_line_amount * F.col("num_orders"), zero)
            ),
        }
    ).drop("value", "n_lines")
