"""Spanish number formatting: decimal comma, period as the thousands separator and a space before the unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.money import column

NULL_PLACEHOLDER = "—"
YES_LABEL = "Sí"


def format_number(
    value: Column | str, scale: int = 0, unit: str = "", grouped: bool = True
) -> Column:
    """Format a number regardless of the system locale, rounding half away from zero. Nulls are shown as a dash."""
    rounded = column(value).cast(f"decimal(38,{scale})")
    digits = F.format_number(rounded, scale) if grouped else rounded.cast("string")
    formatted = F.concat(
        F.translate(digits, ",.", ".,"), F.lit(f" {unit}" if unit else "")
    )
    return F.coalesce(formatted, F.lit(NULL_PLACEHOLDER))


def format_euros(value: Column | str, scale: int = 0) -> Column:
    """Format an amount in euros, e.g. ``1.234,56 €``."""
    return format_number(value, scale, "€")


def format_compact_euros(value: Column | str) -> Column:
    """Format an amount as ``2,50 M €``, ``12,3 k €`` or ``987 €``, based on its unrounded magnitude."""
    amount = column(value)
    return (
        F.when(
            F.abs(amount) >= 1_000_000,
            format_number(amount / 1_000_000, 2, "M €", grouped=False),
        )
        .when(
            F.abs(amount) >= 1_000,
            format_number(amount / 1_000, 1, "k €", grouped=False),
        )
        .otherwise(format_number(amount, 0, "€", grouped=False))
    )


def format_percentage(value: Column | str, scale: int = 1) -> Column:
    """Format a percentage, e.g. ``41,3 %``."""
    return format_number(value, scale, "%", grouped=False)


def flag(value: Column | str) -> Column:
    return F.when(column(value), YES_LABEL).otherwise(NULL_PLACEHOLDER)


def text_or_default(
    value: Column | str, default: Column | str = NULL_PLACEHOLDER
) -> Column:
    """Replace null or empty strings with ``default``, which can be a literal or an expression."""
    return F.when(column(value) != "", column(value)).otherwise(default)
