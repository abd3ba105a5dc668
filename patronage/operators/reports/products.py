"""Reports on margin by product hierarchy and returns by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import month_start, year_month
from patronage.functions.money import to_money, total


def category_brand_margin(
    products: DataFrame, lines: DataFrame, returns: DataFrame
) -> DataFrame:
    """Roll up revenue and margin, before and after returns, by brand within category, by category and overall.

    Amounts are pre-aggregated per product before the join to the hierarchy. Only the distinct customer count needs a
    large shuffle, which carries no other measures. Returns are unioned with the sales lines rather than joined, so
    multiple returns cannot duplicate a line.
    """
    levels = ["category_name", "brand_name"]
    hierarchy = products.select("product_id", *levels)
    grain = F.element_at(
        F.lit(["brand", "category", "total"]), F.bit_count(F.grouping_id()) + 1
    ).alias("grain")
    amounts = [
        total(name).alias(name)
        for name in ("revenue", "margin", "refunds", "margin_lost")
    ]
    units = F.sum("units").alias("units")

    sales = lines.selectExpr(
        "product_id",
        "quantity AS units",
        "net_amount AS revenue",
        "margin_amount AS margin",
    )
    refunds = returns.selectExpr(
        "product_id", "refund_amount AS refunds", "margin_lost"
    )
    per_product = (
        sales.unionByName(refunds, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(units, *amounts)
    )
    totals = (
        per_product.join(hierarchy, "product_id")
        .rollup(*levels)
        .agg(grain, units, *amounts)
    )
    buyer_counts = (
        lines.join(hierarchy, "product_id")
        .rollup(*levels)
        .agg(grain, F.count_distinct("customer_id").alias("n"))
    )
    return (
        totals.unionByName(buyer_counts, allowMissingColumns=True)
        .groupBy("grain", *levels)
        .agg(units, F.sum("n").alias("n_customers"), *amounts)
        .withColumn("net_margin", to_money(F.col("margin") - F.col("margin_lost")))
    )


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Aggregate return volume, cost and days to return by return month and reason text.

    The median keeps one count per distinct ``days_to_return`` value, so its state is bounded by the calendar length.
    """
    monthly_returns = returns.groupBy(
        month_start("return_timestamp").alias("year_month"), "return_reason"
    ).agg(
        F.count("*").alias("n_returns"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("quantity_returned").alias("units"),
        total("refund_amount").alias("refunds"),
        total("margin_lost").alias("margin_lost"),
        F.avg("days_to_return").alias("mean_days"),
        F.median("days_to_return").alias("median_days"),
    )
    return monthly_returns.withColumn("year_month", year_month("year_month"))
