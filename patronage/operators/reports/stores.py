"""Store network reports. All reports except the segment mix include only stores that have coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.money import (
    to_money,
    one_if_zero,
    percent_or_zero,
    ratio,
    rounded_percent,
    rounded_ratio,
    total,
)
from patronage.operators.star.dimensions import LOCATION_COLUMNS

# Minimum margin percentage for each band, and map marker sizes for a zero-revenue store and the top store.
HIGH_MARGIN, MEDIUM_MARGIN = 35, 25
SMALLEST_MARKER, LARGEST_MARKER = 12, 38


def store_metrics(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate sales metrics for each store that has both coordinates.

    Stores with no sales get zeros. A zero denominator is treated as 1.
    """
    store_sales = orders.groupBy("store_id").agg(
        total("amount").alias("revenue"),
        total("margin").alias("margin"),
        F.sum("units").alias("units"),
        F.count("*").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("n_returned").alias("n_returned"),
        F.sum("n_lines").alias("n_lines"),
    )
    return (
        stores.select([name for name in LOCATION_COLUMNS if name in stores.columns])
        .dropna(subset=["latitude", "longitude"])
        .join(store_sales, "store_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.lit(0)) for name in store_sales.columns[1:]}
        )
        .withColumns(
            {
                "latitude": F.col("latitude").cast("double"),
                "longitude": F.col("longitude").cast("double"),
                "margin_pct": rounded_percent("margin", one_if_zero("revenue")),
                "return_rate_pct": rounded_percent(
                    "n_returned", one_if_zero("n_lines")
                ),
                "avg_ticket": rounded_ratio("revenue", one_if_zero("n_orders")),
            }
        )
    )


def network_kpis(metrics: DataFrame) -> DataFrame:
    """Return totals, map centre and margin range from ``store_metrics``. The result is empty if there are no stores."""
    return metrics.agg(
        F.count("*").alias("n_stores"),
        total("revenue").alias("total_revenue"),
        total("margin").alias("total_margin"),
        F.sum("n_orders").alias("total_orders"),
        percent_or_zero(F.sum("margin"), F.sum("revenue")).alias("margin_pct"),
        ratio(F.sum("revenue"), F.sum("n_orders")).alias("avg_ticket"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"),
        F.min("margin_pct").alias("min_margin_pct"),
        F.max("margin_pct").alias("max_margin_pct"),
    ).filter("n_stores > 0")


def store_ranking(metrics: DataFrame) -> DataFrame:
    """Rank stores by descending revenue, adding percentage of the top store's revenue, marker size and margin band."""
    max_revenue = F.col("leader_revenue")
    margin_pct = F.col("margin_pct")
    margin_band = (
        F.when(margin_pct >= HIGH_MARGIN, "high")
        .when(margin_pct >= MEDIUM_MARGIN, "medium")
        .otherwise("low")
    )
    return _rank_by_revenue(metrics).select(
        "store_id",
        "store_name",
        "revenue_rank",
        "revenue",
        "margin_pct",
        "n_orders",
        percent_or_zero("revenue", max_revenue).alias("pct_of_leader"),
        (
            SMALLEST_MARKER
            + (LARGEST_MARKER - SMALLEST_MARKER)
            * ratio("revenue", one_if_zero(max_revenue))
        ).alias("marker_size"),
        margin_band.alias("margin_band"),
    )


def store_concentration(metrics: DataFrame, n_top: int = 3) -> DataFrame:
    """Return the revenue share of the top ``n_top`` stores and the gap between the best and worst margins."""
    is_top = F.col("revenue_rank") <= n_top
    top_stores = F.sort_array(
        F.collect_list(F.when(is_top, F.struct("revenue_rank", "store_name")))
    )
    top_revenue = total(F.when(is_top, F.col("revenue")))
    summary = _rank_by_revenue(metrics).agg(
        F.array_join(top_stores["store_name"], ", ").alias("top_store_names"),
        top_revenue.alias("top_revenue"),
        total("revenue").alias("total_revenue"),
        percent_or_zero(top_revenue, total("revenue")).alias("top_pct"),
        F.min_by("store_name", F.struct(-F.col("margin_pct"), "store_id")).alias(
            "best_store_name"
        ),
        F.max("margin_pct").alias("best_margin_pct"),
        F.min_by("store_name", F.struct("margin_pct", "store_id")).alias(
            "worst_store_name"
        ),
        F.min("margin_pct").alias("worst_margin_pct"),
        to_money(F.max("margin_pct") - F.min("margin_pct")).alias("margin_gap"),
    )
    return summary.filter("margin_gap IS NOT NULL")


def segment_mix(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Break down each store's revenue by customer segment. Customers are counted in every store they ordered from.

    Orders are pre-aggregated by store and customer to avoid skew on customer in the join and on store after it.
    """
    customer_totals = orders.groupBy("store_id", "customer_id").agg(
        F.count("*").alias("n_orders"),
        total("amount").alias("revenue"),
        total("margin").alias("margin"),
    )
    mix = (
        customer_totals.join(
            segments.select("customer_id", "cluster_id", "cluster_name"), "customer_id"
        )
        .groupBy("store_id", "cluster_id", "cluster_name")
        .agg(
            F.count("*").alias("n_customers"),
            F.sum("n_orders").alias("n_orders"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
        )
    )
    return mix.withColumn(
        "revenue_pct",
        percent_or_zero(
            "revenue", F.sum("revenue").over(Window.partitionBy("store_id"))
        ),
    )


def _rank_by_revenue(metrics: DataFrame) -> DataFrame:
    """Add ``revenue_rank`` and ``leader_revenue``.

    The unpartitioned window is safe because the input has one row per store, regardless of sales volume.
    """
    window = Window.orderBy(F.desc("revenue"), "store_id")
    rank = F.row_number().over(window).cast("bigint")
    max_revenue = F.first("revenue").over(window)
    return metrics.withColumns({"revenue_rank": rank, "leader_revenue": max_revenue})
