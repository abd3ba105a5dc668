"""Date and time expressions. Timestamps are local wall-clock time; results do not depend on the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.money import column


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    @property
    def n_days(self) -> int:
        return (self.last - self.first).days + 1

    def covers(self, timestamp_col: str) -> Column:
        """Return a filter for timestamps within the range, in a form that supports Parquet predicate pushdown."""
        end = self.last + timedelta(days=1)
        return F.expr(
            f"{timestamp_col} >= TIMESTAMP_NTZ '{self.first}' AND {timestamp_col} < TIMESTAMP_NTZ '{end}'"
        )


def to_day(timestamp: Column | str) -> Column:
    return column(timestamp).cast("date")


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    day = to_day(timestamp)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, which is much cheaper to group by than a formatted string."""
    return F.trunc(to_day(timestamp), "month")


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a ``yyyy-MM`` string."""
    return F.date_format(to_day(timestamp), "yyyy-MM")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of full 24-hour wall-clock periods from ``start`` to ``end``, or 0 if ``end`` is earlier."""
    return F.greatest(F.extract(F.lit("DAY"), column(end) - column(start)), F.lit(0))
