"""Customer and segment reports, based on the lifetime value mart and segments scored with the saved models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lifetime.mart import customer_base, lifetime_mart
from patronage.operators.reports import customers, localized, sales, segments, stores
from patronage.operators.star.facts import (
    NATURAL_KEYS,
    SALES_COLUMNS,
    aggregate_orders_from_lines,
    with_measures,
    drop_measures,
)
from patronage.plans import dashboard, marts, saved
from patronage.plans.views import SourceViews
from patronage.runtime import run_concurrently, materialize, scratch_scope
from patronage.sources.metrics_csv import read_metrics
from patronage.sources.warehouse import Warehouse


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's lifetime values and segment, ranked by predicted value."""
    return customers.customer_value(
        saved.assign_segments(_build_mart(spark, folder, keyed=True), with_plane=True)
    )


def portfolio_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, activity and total value of the customer base."""
    return customers.portfolio_kpis(_build_mart(spark, folder))


def top_customers(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """Return the top ``n`` customers by predicted value. The segment is null if there are fewer than 20 buyers."""
    return customers.top_customers(
        saved.try_assign_segments(_build_mart(spark, folder, named=True)), n
    )


def cltv_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of predicted value, clipped at the 95th percentile, with the mean and median."""
    return customers.value_histogram(
        materialize(_build_mart(spark, folder).select("cltv_predicted_12m"))
    )


def cltv_pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative share of predicted value against the cumulative share of customers."""
    return customers.pareto_curve(
        materialize(
            _build_mart(spark, folder).select("customer_id", "cltv_predicted_12m")
        )
    )


def customer_lookup(
    spark: SparkSession, folder: str, texts: Sequence[str] = ("ÑA", "17")
) -> DataFrame:
    """Return value metrics for customers whose id or name contains any of the search terms."""
    return customers.search_customers(_build_mart(spark, folder, named=True), texts)


def customer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's exact percentile rank across all customers on five metrics."""
    return customers.customer_percentiles(_materialize_standing_metrics(spark, folder))


def approx_customer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's approximate percentile rank on five metrics, avoiding a sort."""
    return customers.approx_customer_percentiles(
        _materialize_standing_metrics(spark, folder)
    )


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median, histogram clipping threshold and outlier cap of three customer value metrics."""
    base_df = SourceViews.of_folder(spark, folder).customer_base()
    mart = lifetime_mart(
        base_df, saved.PURCHASE_MODEL, saved.SPEND_MODEL, keep=["monetary_value"]
    )
    return customers.approx_quantiles(
        mart, ["monetary_value", "cltv_historic", "cltv_predicted_12m"]
    )


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, share of customers, means and totals of each segment."""
    return segments.segment_summary(saved.assign_segments(_build_mart(spark, folder)))


def localized_segment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment summary formatted for display."""
    return localized.format_segment_report(segment_summary(spark, folder))


def champions_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top segment's share of predicted value with that of all other customers."""
    return segments.segment_share(saved.assign_segments(_build_mart(spark, folder)))


def segment_points(spark: SparkSession, folder: str) -> DataFrame:
    """Project each buyer onto the first two principal components, with segment and tooltip fields."""
    return segments.segment_points(
        saved.assign_segments(_build_mart(spark, folder, named=True), with_plane=True)
    )


def store_segment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each store's revenue by customer segment."""
    views = SourceViews.of_folder(spark, folder)
    orders = materialize(views.orders_of_anyone().drop("sale_id"))
    mart = lifetime_mart(
        customer_base(views.customers.select("customer_id"), orders),
        saved.PURCHASE_MODEL,
        saved.SPEND_MODEL,
    )
    return stores.segment_mix(orders, saved.assign_segments(mart))


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six dashboard datasets and reconcile their margins."""
    views = SourceViews.of_folder(spark, folder)
    reports = Warehouse.in_scratch(spark).reports
    customers_df, locations, orders = run_concurrently(
        spark,
        views.keyed_names,
        views.locations,
        lambda: materialize(views.orders(flagged=True)),
    )
    mart = lifetime_mart(
        customer_base(customers_df, orders), saved.PURCHASE_MODEL, saved.SPEND_MODEL
    )
    dashboard.publish_reports(
        reports,
        saved.assign_segments(mart, with_plane=True),
        locations,
        orders,
        views.returns(),
    )
    return dashboard.reconcile_margins(reports)


def dashboard_from_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and write both marts, publish their reports, and return the UMAP points joined to the segment summaries."""
    warehouse = Warehouse.in_scratch(spark)
    marts.build_marts(warehouse, SourceViews.of_folder(spark, folder))
    dashboard.publish_from_marts(warehouse)
    points, values, summaries = map(
        warehouse.reports.read, ("segment_points", "customer_value", "segment_summary")
    )
    customer_columns = "full_name num_orders revenue_total margin_total alive_probability cltv_predicted_12m cluster_id cluster_name"
    summaries = summaries.drop("cluster_name", "base_pct")
    return (
        points.selectExpr("customer_id", "x AS umap_x", "y AS umap_y", "segment_size")
        .join(values.select("customer_id", *customer_columns.split()), "customer_id")
        .join(summaries, "cluster_id")
        .select(
            "customer_id",
            *customer_columns.split(),
            "umap_x",
            "umap_y",
            "segment_size",
            *summaries.columns[1:],
        )
        .withColumn(
            "optimal_k",
            F.lit(read_metrics(spark, warehouse.exports).filter("optimal").first().k),
        )
    )


def customer_drilldown(
    spark: SparkSession, folder: str, customer_ids: Sequence[int] | None = None
) -> DataFrame:
    """Write all sales by customer, then return the order history of ``customer_ids`` (default: the top 50 by value)."""
    views = SourceViews.of_folder(spark, folder)
    reports = Warehouse.in_scratch(spark).reports
    sales_table = reports[dashboard.SALES_BY_CUSTOMER]
    with scratch_scope(spark):
        lines = with_measures(
            dashboard.by_customer(drop_measures(views.keyed_lines(flagged=True)))
        )
        sales_table.replace(
            lines.select(*SALES_COLUMNS, *NATURAL_KEYS, *sales_table.layout.partitions)
        )
        if customer_ids is None:
            base_df = customer_base(
                views.customers, aggregate_orders_from_lines(sales_table.read())
            )
            top_df = customers.most_valuable(
                lifetime_mart(base_df, saved.PURCHASE_MODEL, saved.SPEND_MODEL)
            )
            customer_ids = [row.customer_id for row in top_df.collect()]
    return sales.customer_orders(dashboard.order_history(reports, customer_ids))


def segment_migration(spark: SparkSession, folder: str, days: int = 365) -> DataFrame:
    """Summarize how buyers and their predicted value moved between the saved segments in the last ``days`` days of sales."""
    views = SourceViews.of_folder(spark, folder)
    customers_df = views.customers.select("customer_id")
    orders = materialize(views.orders_of_anyone().drop("sale_id"))
    current_df = saved.with_cluster_id(
        lifetime_mart(
            customer_base(customers_df, orders), saved.PURCHASE_MODEL, saved.SPEND_MODEL
        )
    )
    cutoff = current_df.select("snapshot_date").first()[0] - timedelta(days)
    previous_df = saved.with_cluster_id(
        lifetime_mart(
            customer_base(customers_df, orders, cutoff),
            saved.PURCHASE_MODEL,
            saved.SPEND_MODEL,
        )
    )
    transitions = segments.segment_migration(previous_df, current_df).withColumn(
        "cutoff_date", F.lit(cutoff)
    )
    metric_columns = [
        "n_customers",
        "from_pct",
        "cltv_before",
        "cltv_now",
        "revenue_since",
    ]
    return transitions.select(
        "from_cluster", "to_cluster", "cutoff_date", *metric_columns
    )


def _build_mart(
    spark: SparkSession, folder: str, named: bool = False, keyed: bool = False
) -> DataFrame:
    return saved.score_lifetime_mart(SourceViews.of_folder(spark, folder), named, keyed)


def _materialize_standing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        _build_mart(spark, folder).select("customer_id", *customers.STANDING_METRICS)
    )
