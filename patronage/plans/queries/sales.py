"""Sales, product and store reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.reports import localized, products, sales, stores
from patronage.operators.star.dimensions import calendar
from patronage.operators.star.facts import price_valid_returns, with_return_reason
from patronage.plans.views import SourceViews
from patronage.runtime import run_concurrently, materialize


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return company-wide totals for customers, orders, revenue, margin and returns."""
    views = SourceViews.of_folder(spark, folder)
    return sales.global_kpis(views.customers, views.orders(), views.returns())


def calendar_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar dimension with daily orders and revenue."""
    views = SourceViews.of_folder(spark, folder)
    return sales.daily_sales(calendar(spark, views.policy.calendar), views.orders())


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers, revenue, margin and return rate by month."""
    return sales.monthly_sales(
        SourceViews.of_folder(spark, folder).orders(flagged=True)
    )


def annual_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, revenue and margin by year."""
    return sales.annual_sales(SourceViews.of_folder(spark, folder).orders())


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's order history, numbered from newest to oldest."""
    return sales.customer_orders(
        SourceViews.of_folder(spark, folder).orders(flagged=True)
    )


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's order count, total spend, average order value and number of orders with returns."""
    views = SourceViews.of_folder(spark, folder)
    return views.of_known_customers(
        sales.customer_order_stats(views.orders_of_anyone(flagged=True))
    )


def cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention and cumulative margin per customer for each monthly signup cohort."""
    views = SourceViews.of_folder(spark, folder)
    return sales.cohort_value(views.customers, views.orders_of_anyone())


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of customers and orders by month, by year and overall."""
    return sales.approx_distinct_buyers(SourceViews.of_folder(spark, folder).lines())


def category_brand_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and margin, before and after returns, over the product hierarchy."""
    views = SourceViews.of_folder(spark, folder)
    hierarchy = views.with_hierarchy(views.products).select(
        "product_id", "category_name", "brand_name"
    )
    hierarchy, lines = run_concurrently(
        spark, lambda: materialize(hierarchy), views.stored_lines
    )
    returns = price_valid_returns(
        views.read("src_return_item"), lines, views.policy.calendar
    )
    return products.category_brand_margin(hierarchy, lines, returns)


def returns_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate return volume, cost and time to return by month and reason."""
    views = SourceViews.of_folder(spark, folder)
    return products.returns_by_reason(
        with_return_reason(views.returns(), views.read("src_return_reason"))
    )


def store_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, margin, customers, average order value and returns for each store that can be plotted on a map."""
    views = SourceViews.of_folder(spark, folder)
    return stores.store_metrics(
        *run_concurrently(spark, views.locations, lambda: views.orders(flagged=True))
    )


def store_network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals, map centre and margin range of the store network."""
    return stores.network_kpis(
        _store_metrics_without_returns(SourceViews.of_folder(spark, folder))
    )


def store_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stores by revenue, with revenue relative to the top store, marker size and margin band."""
    return stores.store_ranking(
        _store_metrics_without_returns(SourceViews.of_folder(spark, folder))
    )


def store_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the revenue share of the top three stores and the spread between the highest and lowest margin."""
    return stores.store_concentration(
        _store_metrics_without_returns(SourceViews.of_folder(spark, folder))
    )


def localized_order_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders formatted for display."""
    return localized.format_order_report(
        sales.with_order_details(
            SourceViews.of_folder(spark, folder).orders(flagged=True)
        )
    )


def localized_store_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the store metrics formatted for display."""
    return localized.format_store_report(
        _store_metrics_without_returns(
            SourceViews.of_folder(spark, folder), with_zone=True
        )
    )


def localized_annual_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annual sales metrics formatted for display."""
    return localized.format_annual_report(annual_sales(spark, folder))


def _store_metrics_without_returns(
    views: SourceViews, with_zone: bool = False
) -> DataFrame:
    """Compute store metrics for reports that omit returns, using a null placeholder to avoid the returns join."""
    orders = views.orders().withColumn("n_returned", F.lit(None).cast("bigint"))
    metrics = stores.store_metrics(
        views.with_zone(views.stores) if with_zone else views.stores, orders
    )
    return metrics.drop("n_returned", "return_rate_pct")
