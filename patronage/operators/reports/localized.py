"""Spanish-locale formatting of report tables for display or export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.display import (
    format_compact_euros,
    format_euros,
    flag,
    format_number,
    format_percentage,
    text_or_default,
)


def format_order_report(orders: DataFrame) -> DataFrame:
    """Format orders for display. Requires the columns added by ``with_order_details``."""
    return orders.select(
        "sale_id",
        "customer_id",
        "n_lines",
        "units",
        F.col("order_date").cast("string").alias("date_text"),
        format_euros("amount", 2).alias("amount_text"),
        format_euros("margin", 2).alias("margin_text"),
        flag("has_return").alias("return_text"),
    )


def format_store_report(metrics: DataFrame) -> DataFrame:
    """Format store metrics for display."""
    return metrics.select(
        "store_id",
        text_or_default("district").alias("district_text"),
        format_euros("revenue").alias("revenue_text"),
        format_compact_euros("revenue").alias("revenue_compact"),
        format_percentage("margin_pct").alias("margin_text"),
        format_number("n_orders").alias("orders_text"),
        format_euros("avg_ticket", 2).alias("ticket_text"),
    )


def format_annual_report(annual_totals: DataFrame) -> DataFrame:
    """Format annual sales for display."""
    return annual_totals.select(
        "year",
        format_number("n_orders").alias("orders_text"),
        format_euros("revenue").alias("revenue_text"),
        format_euros("margin").alias("margin_text"),
        format_percentage("margin_pct", 2).alias("margin_pct_text"),
    )


def format_segment_report(summary: DataFrame) -> DataFrame:
    """Format the segment summary for display."""
    amount_cols = (
        "avg_revenue",
        "avg_margin",
        "avg_cltv_12m",
        "total_cltv_12m",
        "total_margin",
    )
    return summary.select(
        "cluster_id",
        "cluster_name",
        format_number("n_customers").alias("customers_text"),
        format_number("avg_orders", 1, grouped=False).alias("avg_orders_text"),
        format_number("avg_alive", 2).alias("avg_alive_text"),
        *(format_euros(name).alias(f"{name}_text") for name in amount_cols),
    )
