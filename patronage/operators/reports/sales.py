"""Sales reports by period, customer and signup cohort. ``orders`` has one row per order; returns are not deducted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.dates import to_day, month_start, year_month
from patronage.functions.money import (
    to_money,
    percent_or_zero,
    ratio,
    rounded_percent,
    total,
)
from patronage.operators.ordering import with_group_row_number

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14


def global_kpis(
    customers: DataFrame, orders: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return the overall KPIs as exactly one row. The three inputs are unioned so that one aggregation covers them."""
    combined = (
        orders.select("n_lines", "amount", "margin")
        .unionByName(
            returns.select("refund_amount", "margin_lost"), allowMissingColumns=True
        )
        .unionByName(customers.select("customer_id"), allowMissingColumns=True)
    )
    return combined.agg(
        F.count("customer_id").alias("total_customers"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("total_lines"),
        F.count("n_lines").alias("total_orders"),
        total("amount").alias("total_revenue"),
        total("margin").alias("total_margin"),
        total("refund_amount").alias("total_refunds"),
        total("margin_lost").alias("margin_lost"),
    ).withColumn("margin_pct", percent_or_zero("total_margin", "total_revenue"))


def sales_control_totals(lines: DataFrame) -> DataFrame:
    """Compute control totals for a load of the sales fact table. The sums are null if the input is empty."""
    revenue = F.sum("net_amount")
    cost = F.sum("cost_amount")
    totals = lines.agg(
        to_money(revenue).alias("total_revenue"),
        to_money(revenue - cost).alias("total_margin"),
    )
    customer_count = _count_distinct_ids(lines, "customer_id", "unique_customers")
    return totals.crossJoin(customer_count).crossJoin(
        _count_distinct_ids(lines, "sale_id", "total_orders")
    )


def _count_distinct_ids(df: DataFrame, column: str, name: str) -> DataFrame:
    """Compute the exact distinct count of an integer column, using one bitmap word per 64 IDs."""
    bitmap = F.expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS bits")
    return (
        df.groupBy(F.shiftright(column, 6))
        .agg(bitmap)
        .selectExpr(f"coalesce(sum(bit_count(bits)), 0) AS {name}")
    )


def daily_sales(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the order count and revenue for every calendar day, with 0 for days without sales."""
    daily_totals = orders.groupBy(to_day("sale_timestamp").alias("full_date")).agg(
        F.count("*").alias("n_orders"), total("amount").alias("revenue")
    )
    zero_filled = [
        F.coalesce(name, F.lit(0)).alias(name) for name in ("n_orders", "revenue")
    ]
    return calendar.join(daily_totals, "full_date", "left").select(
        *calendar.columns, *zero_filled
    )


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Return one row per month with sales. Returned lines count toward the sale month, not the return month."""
    monthly_totals = orders.groupBy(
        month_start("sale_timestamp").alias("year_month")
    ).agg(
        F.count("*").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        total("amount").alias("revenue"),
        total("margin").alias("margin"),
        F.sum("n_returned").alias("items_returned"),
        F.sum("n_lines").alias("items_total"),
    )
    return monthly_totals.withColumns(
        {
            "year_month": year_month("year_month"),
            "margin_pct": rounded_percent("margin", "revenue"),
            "return_rate_pct": rounded_percent("items_returned", "items_total"),
        }
    )


def annual_sales(orders: DataFrame) -> DataFrame:
    """Return one row per year with sales. ``margin_pct`` is computed from annual totals, not averaged over months."""
    annual_totals = orders.groupBy(F.year("sale_timestamp").alias("year")).agg(
        F.count("*").alias("n_orders"),
        total("amount").alias("revenue"),
        total("margin").alias("margin"),
    )
    return annual_totals.withColumn("margin_pct", rounded_percent("margin", "revenue"))


def with_order_details(orders: DataFrame) -> DataFrame:
    """Add the order date and a flag indicating whether any line was returned."""
    return orders.withColumns(
        {"order_date": to_day("sale_timestamp"), "has_return": F.col("n_returned") > 0}
    )


def customer_orders(
    orders: DataFrame, customer_ids: Sequence[int] | None = None
) -> DataFrame:
    """Number the orders of all or selected customers, newest first per customer. The lower ``sale_id`` breaks ties."""
    selected = (
        orders
        if customer_ids is None
        else orders.filter(F.col("customer_id").isin(list(customer_ids)))
    )
    newest_first = [F.desc("sale_timestamp"), "sale_id"]
    return with_order_details(
        with_group_row_number(
            selected.drop("store_id"), "customer_id", newest_first, "order_no"
        )
    ).select(
        "sale_id",
        "customer_id",
        "order_no",
        "order_date",
        "n_lines",
        "units",
        "amount",
        "margin",
        "has_return",
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, total spend, average order value and number of orders with a return."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("n_orders"),
        total("amount").alias("total_spent"),
        ratio(F.sum("amount"), F.count("*")).alias("avg_ticket"),
        F.count_if(F.col("n_returned") > 0).alias("orders_with_return"),
    )


def cohort_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative margin per customer for each monthly signup cohort, by months since signup.

    Orders are pre-aggregated by customer and month, so a row count equals a distinct customer count and the join has
    no hot keys. The inner join also drops orders from unknown customers.
    """
    customer_cohorts = customers.select(
        "customer_id", month_start("signup_date").alias("cohort")
    )
    monthly_activity = orders.groupBy(
        "customer_id", month_start("sale_timestamp").alias("month")
    ).agg(total("amount").alias("revenue"), total("margin").alias("margin"))
    month_offset = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_metrics = (
        monthly_activity.join(customer_cohorts, "customer_id")
        .groupBy("cohort", month_offset.alias("month_offset"))
        .agg(
            F.count("*").alias("n_active"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
        )
    )
    cumulative_margin = F.sum("margin").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    return cohort_metrics.join(
        customer_cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size")),
        "cohort",
    ).select(
        year_month("cohort").alias("signup_month"),
        "month_offset",
        "cohort_size",
        "n_active",
        "revenue",
        "margin",
        percent_or_zero("n_active", "cohort_size").alias("retention_pct"),
        ratio(cumulative_margin, "cohort_size").alias("cum_margin_per_customer"),
    )


def approx_distinct_buyers(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders by month, by year and overall by merging monthly HyperLogLog sketches."""
    monthly_sketches = lines.groupBy(month_start("sale_timestamp").alias("month")).agg(
        F.count("*").alias("n_lines"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
        F.hll_sketch_agg("sale_id", SKETCH_BITS).alias("orders"),
    )
    periods = F.array(year_month("month"), F.year("month").cast("string"), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )
