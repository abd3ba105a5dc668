"""Row-level validation and handling of rejected rows.

A *validated* DataFrame contains every source row with its original columns plus ``reason``: the name of the first rule
the row fails, or null if it is accepted. Accepted and rejected row counts therefore always add up to the source count.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import Period
from patronage.operators.ordering import with_global_row_number

ValidationRules = Mapping[str, Column]


@dataclass(frozen=True)
class LoadPolicy:
    """Business settings for a load: the valid date range for facts and the defaults for missing values."""

    calendar: Period = Period(date(2019, 1, 1), date(2026, 12, 31))
    cost_ratio: Decimal = Decimal("0.6")
    default_city: str = "Madrid"


DEFAULT_POLICY = LoadPolicy()


def screen(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Add ``reason``, the name of the first failed rule. A condition that evaluates to null counts as a failure."""
    failure_reasons = [
        F.when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
    return df.withColumn("reason", F.coalesce(*failure_reasons))


def filter_by_rules(
    df: DataFrame, rules: ValidationRules, waived: Collection[str] = ()
) -> DataFrame:
    """Keep rows that pass all rules not in ``waived``. Unlike a filter on ``reason``, this allows predicate pushdown."""
    return df.filter(
        reduce(
            and_, (condition for name, condition in rules.items() if name not in waived)
        )
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL")


def get_rejected_rows(
    validated_df: DataFrame, original_columns: Sequence[str]
) -> DataFrame:
    """Return the rejected rows with their original columns and the rejection ``reason``."""
    return validated_df.filter("reason IS NOT NULL").select(*original_columns, "reason")


def prune_columns(
    validated_df: DataFrame, columns: Collection[str], original_columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and ``reason``, plus the remaining ``original_columns`` populated only for rejected rows."""
    is_rejected = F.col("reason").isNotNull()
    masked_cols = (
        F.when(is_rejected, F.col(name)).alias(name)
        for name in original_columns
        if name not in columns
    )
    return validated_df.select(
        *(name for name in validated_df.columns if name in columns),
        *masked_cols,
        "reason",
    )


def replicate_rows(
    counts_df: DataFrame, struct_col: str, at_once: int = 10_000
) -> DataFrame:
    """Expand each ``struct_col`` struct into ``count`` identical rows, in chunks of ``at_once`` to limit array size."""
    chunks = counts_df.select(
        struct_col,
        "count",
        F.explode(F.sequence(F.lit(1), "count", F.lit(at_once))).alias("first"),
    )
    return chunks.select(
        F.inline(
            F.array_repeat(
                struct_col, F.expr(f"int(least(count - first + 1, {at_once}))")
            )
        )
    )


def with_surrogate_key(
    df: DataFrame, order_by: Sequence[str], key_col: str
) -> DataFrame:
    """Assign surrogate keys 1..n to the accepted rows.

    Rejected rows sort last, so a single sort serves both the target table and the quarantine table.
    """
    rejected_last = [F.col("reason").isNotNull()] if "reason" in df.columns else []
    return with_global_row_number(df, [*rejected_last, *order_by], key_col)
