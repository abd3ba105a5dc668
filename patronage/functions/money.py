"""Exact monetary arithmetic. Amounts stay decimal from source to report and are rounded half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return F.col(value) if isinstance(value, str) else value


def to_money(value: Column | str) -> Column:
    return column(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return to_money(F.coalesce(F.sum(value), F.lit(0)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 2
) -> Column:
    """Return the quotient rounded to ``scale`` decimal places, or null if the denominator is zero.

    Spark reduces the scale to 6 when dividing high-precision sums, causing double rounding. These casts keep it at 18.
    """
    quotient = F.try_divide(
        column(numerator).cast("decimal(22,4)"), to_money(denominator)
    )
    return quotient.cast(f"decimal({max(20, 18 + scale)},{scale})")


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` rounded to two decimal places, or null if the denominator is zero."""
    return to_money(rounded_ratio(numerator, denominator, 4) * 100)


def prorate(
    amount: Column | str, units: Column | str, total_units: Column | str
) -> Column:
    """Prorate an amount by ``units / total_units``, multiplying first and rounding to cents only at the end."""
    numerator = (column(amount) * column(units)).cast("decimal(29,2)")
    return to_money(F.try_divide(numerator, column(total_units)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or 0 if the denominator is zero."""
    quotient = F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )
    return F.coalesce(quotient, F.lit(0.0))


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or 0 if the denominator is zero."""
    return ratio(numerator, denominator) * 100


def one_if_zero(value: Column | str) -> Column:
    """Replace 0 with 1 to avoid division by zero."""
    return F.when(column(value) == 0, 1).otherwise(column(value))
