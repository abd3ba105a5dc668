"""RFM features for the purchase and spend models: frequency, recency, age and monetary value per buyer.

Transactions are first aggregated by buyer and day. This step pre-aggregates within each task and limits every buyer to
one row per calendar day, regardless of how many transactions they made.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from patronage.functions.dates import to_day
from patronage.functions.money import column, ratio
from patronage.operators.bulk import sum_by_keys
from patronage.operators.quantiles import exact_quantile
from patronage.runtime import materialize

RFM_COLUMNS = ["frequency", "recency_days", "customer_age_days"]
SPEND_CAP_QUANTILE = 0.999


def aggregate_purchase_days(
    transactions: DataFrame,
    buyer_col: str,
    time_col: str,
    value: Column | str,
    n_rows: int = 0,
    **measures: Column,
) -> DataFrame:
    """Sum ``value`` and any additional ``measures`` by buyer and ``day``.

    If they are all integers or decimals, pass the row count as ``n_rows`` to use a compressed shuffle on large inputs.
    """
    measure_cols = [
        column(measure).alias(name)
        for name, measure in {"value": value, **measures}.items()
    ]
    return sum_by_keys(
        transactions.select(buyer_col, to_day(time_col).alias("day"), *measure_cols),
        [buyer_col, "day"],
        n_rows,
    )


def summarise_buyers(purchase_days: DataFrame, buyer_col: str) -> DataFrame:
    """Aggregate to one row per buyer, with all features that do not depend on a snapshot date.

    ``frequency`` counts purchase days after the first, ``recency_days`` is the time from the first to the last, and
    ``monetary_value`` is the mean value of the repeat purchase days. ``value`` and any other measures are summed.
    """
    sums = [
        F.sum(name).alias(name)
        for name in purchase_days.columns
        if name not in (buyer_col, "day")
    ]
    if (
        isinstance(dtype := purchase_days.schema["value"].dataType, DecimalType)
        and dtype.precision < 38
    ):
        # Decimal sums are exact, so subtracting the first day is lossless and rows can be combined before the shuffle.
        repeat_value = F.sum("value").cast(DecimalType(37, dtype.scale)) - F.zeroifnull(
            F.min_by("value", "day")
        )
    else:
        purchase_days, repeat_value = _with_repeat_value(
            purchase_days, buyer_col
        ), F.sum("repeat_value")
    return _derive_rfm(
        purchase_days.groupBy(buyer_col).agg(
            *_purchase_day_aggregates(repeat_value), *sums
        )
    )


def get_last_purchase_and_buyer_count(buyers: DataFrame) -> tuple[date | None, int]:
    """Return the latest purchase date across all buyers and the number of buyers."""
    return tuple(buyers.agg(F.max("last_purchase"), F.count("last_purchase")).first())


def with_snapshot_age(buyers: DataFrame, snapshot: date | None) -> DataFrame:
    """Add ``snapshot_date`` and each buyer's ``customer_age_days`` as of that date."""
    snapshot_date = F.lit(snapshot).cast("date")
    age = F.datediff(snapshot_date, "first_purchase")
    return buyers.withColumns(
        {"customer_age_days": age, "snapshot_date": snapshot_date}
    )


def build_rfm_summary(
    transactions: DataFrame,
    buyer_col: str,
    time_col: str,
    value: Column | str,
    snapshot: date | None = None,
) -> DataFrame:
    """Build an RFM summary as of ``snapshot`` (default: the latest transaction date), excluding later transactions."""
    purchase_days = aggregate_purchase_days(transactions, buyer_col, time_col, value)
    if snapshot is None:
        buyers = materialize(summarise_buyers(purchase_days, buyer_col))
        snapshot, _ = get_last_purchase_and_buyer_count(buyers)
    else:
        buyers = summarise_buyers(
            purchase_days.filter(F.col("day") <= snapshot), buyer_col
        )
    return with_snapshot_age(buyers, snapshot)


def cap_spend(
    buyers: DataFrame, quantile: float = SPEND_CAP_QUANTILE, n_buyers: int | None = None
) -> DataFrame:
    """Add ``spend_cap``, the exact ``quantile`` of monetary value over all buyers, and the clipped ``capped_value``."""
    cap = exact_quantile(buyers, "monetary_value", quantile, n_buyers)
    spend_cap = F.lit(None if cap is None else float(cap)).cast("double")
    capped = F.when(F.col("monetary_value") > spend_cap, spend_cap).otherwise(
        F.col("monetary_value")
    )
    return buyers.withColumns({"spend_cap": spend_cap, "capped_value": capped})


def build_year_end_summaries(purchase_days: DataFrame, buyer_col: str) -> DataFrame:
    """Build each buyer's RFM summary as of 31 December of every year that has purchases.

    The input is scanned once. Yearly totals are turned into running totals per buyer, and each row is forward-filled
    to all snapshots before the buyer's next active year.
    """
    by_year = _with_repeat_value(purchase_days, buyer_col).groupBy(
        buyer_col, F.year("day").alias("year")
    )
    yearly_totals = by_year.agg(*_purchase_day_aggregates(F.sum("repeat_value")))
    buyer_window = Window.partitionBy(buyer_col).orderBy("year")
    running_totals = materialize(
        yearly_totals.withColumns(
            {
                "first_purchase": F.min("first_purchase").over(buyer_window),
                "n_days": F.sum("n_days").over(buyer_window),
                "repeat_value": F.sum("repeat_value").over(buyer_window),
                "next_year": F.lead("year").over(buyer_window),
            }
        )
    )
    years = running_totals.agg(F.collect_set("year")).first()[0]
    snapshot_years = F.sequence(
        "year", F.coalesce(F.col("next_year") - 1, F.lit(max(years, default=0)))
    )
    snapshots = running_totals.withColumn("year", F.explode(snapshot_years)).filter(
        F.col("year").isin(years)
    )
    year_end = F.expr("make_date(year, 12, 31)")
    return _derive_rfm(snapshots).withColumns(
        {
            "snapshot_date": year_end,
            "customer_age_days": F.datediff(year_end, "first_purchase"),
        }
    )


def _with_repeat_value(purchase_days: DataFrame, buyer_col: str) -> DataFrame:
    is_repeat = F.col("day") > F.min("day").over(Window.partitionBy(buyer_col))
    return purchase_days.withColumn("repeat_value", F.when(is_repeat, F.col("value")))


def _purchase_day_aggregates(repeat_value: Column) -> list[Column]:
    return [
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
        F.count("*").alias("n_days"),
        repeat_value.alias("repeat_value"),
    ]


def _derive_rfm(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        rfm_measures(F.col("n_days"), F.col("repeat_value"))
    ).drop("n_days", "repeat_value")


def rfm_measures(n_days: Column, repeat_value: Column) -> dict[str, Column]:
    """Return frequency, recency and monetary value columns, given the purchase day count and total repeat value."""
    frequency = (n_days - 1).cast("int")
    return {
        "frequency": frequency,
        "recency_days": F.datediff("last_purchase", "first_purchase"),
        "monetary_value": ratio(repeat_value, frequency),
    }
