"""Incremental aggregates over incoming sale lines: monthly sales, customer RFM and load counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import month_start, year_month
from patronage.functions.money import to_money, total
from patronage.operators.lifetime.rfm import aggregate_purchase_days, rfm_measures
from patronage.operators.star.facts import Dimensions
from patronage.runtime import cached, materialize
from patronage.sources.layouts import WRITE_BATCH_COLUMN
from patronage.sources.lookups import filter_by_keys
from patronage.sources.warehouse import Layer, Table
from patronage.streaming.arrivals import FileStreamSource
from patronage.streaming.lookups import LineLookup

MONTHLY_SALES = "monthly_sales"
MONTHLY_MEMBERS = "monthly_members"
CUSTOMER_RFM = "customer_rfm"
LOAD_COUNTERS = "load_counters"


def stream_monthly_sales(
    arrivals: FileStreamSource, sales: DataFrame, dimensions: Dimensions, target: Layer
) -> StreamingQuery:
    """Incrementally update ``monthly_sales``, with exact distinct counts of orders and customers.

    ``monthly_members`` tracks the orders and customers already counted in each month, so only new ones increase the
    counts. New members are written first, so a replayed batch reads them back from its own partition.
    """
    monthly_table = target[MONTHLY_SALES]
    members_table = target[MONTHLY_MEMBERS]
    lookup = LineLookup(sales, dimensions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if _is_batch_applied(monthly_table, batch_id):
            return
        orders_with_month = lookup.orders(batch_df).withColumn(
            "month", month_start("sale_timestamp")
        )
        with cached(
            orders_with_month.drop("sale_timestamp", "store_id", "units")
        ) as orders:
            members_table.add_batch(
                _find_new_monthly_members(orders, members_table), batch_id
            )
            new_members = members_table.read(with_lots=True).filter(
                F.col(WRITE_BATCH_COLUMN) == batch_id
            )
            _merge_increment(
                monthly_table, _compute_monthly_increment(orders, new_members), batch_id
            )

    return arrivals.follow(
        "src_sale_item", [monthly_table, members_table], process_batch
    )


def stream_customer_rfm(
    arrivals: FileStreamSource, sales: DataFrame, dimensions: Dimensions, target: Layer
) -> StreamingQuery:
    """Upsert the customers in each batch into ``customer_rfm``.

    Alongside the RFM measures, each row stores the customer's distinct purchase dates, their total value and the value
    of the first date. This state is enough to apply a late-arriving line, even one that changes the first purchase
    date. Each row also records the last ``batch`` applied, so a replay skips customers who are already updated.
    """
    table = target[CUSTOMER_RFM]
    lookup = LineLookup(sales, dimensions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        purchase_days = aggregate_purchase_days(
            lookup.orders(batch_df), "customer_id", "sale_timestamp", "amount"
        )
        batch_totals = purchase_days.groupBy("customer_id").agg(
            F.collect_list("day").alias("days"),
            total("value").alias("total_value"),
            to_money(F.min_by("value", "day")).alias("first_value"),
        )
        totals = (
            _merge_buyer_totals(materialize(batch_totals), table, batch_id)
            if table.exists()
            else batch_totals
        )
        totals_with_dates = totals.withColumns(
            {
                "first_purchase": F.array_min("days"),
                "last_purchase": F.array_max("days"),
            }
        )
        rfm_df = totals_with_dates.withColumns(
            rfm_measures(F.size("days"), F.col("total_value") - F.col("first_value"))
        )
        table.merge(
            materialize(rfm_df.withColumn("batch", F.lit(batch_id).cast("bigint")))
        )

    return arrivals.follow("src_sale_item", [table], process_batch)


def stream_load_counters(
    arrivals: FileStreamSource, sales: DataFrame, dimensions: Dimensions, target: Layer
) -> StreamingQuery:
    """Accumulate line counts and net amounts in ``load_counters``, grouped by rejection reason or loaded status."""
    counters_table = target[LOAD_COUNTERS]
    lookup = LineLookup(sales, dimensions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outcome = F.coalesce(
            "reason",
            F.when(F.col("net_amount") < 0, "loaded_negative").otherwise("loaded"),
        )
        aggregations = [
            F.count("*").alias("n_rows"),
            total("net_amount").alias("net_amount"),
        ]
        _merge_increment(
            counters_table,
            lookup.screen(batch_df)
            .groupBy(outcome.alias("outcome"))
            .agg(*aggregations),
            batch_id,
        )

    return arrivals.follow("src_sale_item", [counters_table], process_batch)


def _find_new_monthly_members(orders: DataFrame, members_table: Table) -> DataFrame:
    """Return the orders and customers not yet counted in their month. Looks up only the batch's months and IDs."""
    unpivot_expr = "stack(2, true, sale_id, false, customer_id) AS (is_order, id)"
    batch_members = orders.selectExpr("month", unpivot_expr).distinct()
    if members_table.exists():
        months = orders.agg(F.collect_set("month")).first()[0]
        existing_members = filter_by_keys(
            members_table.read().filter(F.col("month").isin(months)),
            batch_members,
            "id",
        )
        batch_members = batch_members.join(
            existing_members, batch_members.columns, "left_anti"
        )
    return batch_members


def _compute_monthly_increment(orders: DataFrame, new_members: DataFrame) -> DataFrame:
    monthly_totals = (
        orders.unionByName(new_members, allowMissingColumns=True)
        .groupBy(F.col("month").alias("year_month"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count_if("is_order").alias("n_orders"),
            F.count_if(~F.col("is_order")).alias("n_customers"),
            total("amount").alias("revenue"),
            total("margin").alias("margin"),
        )
    )
    return monthly_totals.withColumn("year_month", year_month("year_month"))


def _is_batch_applied(table: Table, batch_id: int) -> bool:
    return table.notes().get("batch", -1) >= batch_id


def _merge_increment(table: Table, increment_df: DataFrame, batch_id: int) -> None:
    """Add a batch's sums to a small table keyed by its first column, unless the batch was already applied."""
    if _is_batch_applied(table, batch_id):
        return
    if table.exists():
        (key, _), *measures = increment_df.dtypes
        sums = [F.sum(name).cast(data_type).alias(name) for name, data_type in measures]
        increment_df = increment_df.unionByName(table.read()).groupBy(key).agg(*sums)
    table.replace(increment_df, batch=batch_id)


def _merge_buyer_totals(
    batch_totals: DataFrame, table: Table, batch_id: int
) -> DataFrame:
    """Combine each customer's batch totals with their stored totals, omitting those already updated by this batch."""
    existing_totals = filter_by_keys(
        table.read(), batch_totals, "customer_id"
    ).selectExpr(
        "customer_id",
        "days AS old_days",
        "total_value AS old_total",
        "first_value AS old_first",
        "batch",
    )
    pending_updates = batch_totals.join(existing_totals, "customer_id", "left").filter(
        f"batch IS NULL OR batch < {batch_id}"
    )
    return pending_updates.selectExpr(
        "customer_id",
        "coalesce(array_union(old_days, days), days) AS days",
        "cast(total_value + coalesce(old_total, 0) AS decimal(20,2)) AS total_value",
        """cast(CASE WHEN array_min(old_days) < array_min(days) THEN old_first
                     WHEN array_min(old_days) = array_min(days) THEN old_first + first_value
                     ELSE first_value END AS decimal(20,2)) AS first_value""",
    )
