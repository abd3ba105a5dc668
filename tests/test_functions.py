"""Test monetary arithmetic, date functions and display formatting."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patronage.functions import display
from patronage.functions.dates import elapsed_days
from patronage.functions.money import prorate, rounded_percent, rounded_ratio
from patronage.runtime import create_small_df

CENTS = st.integers(-(10**13), 10**13)


def round_to_cents(value: Fraction) -> Fraction:
    return Fraction(math.floor(abs(value) * 100 + Fraction(1, 2)), 100) * (
        1 if value > 0 else -1
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(CENTS, CENTS.filter(bool), st.integers(1, 999), st.integers(1, 999)),
        min_size=40,
    )
)
@example(
    [
        (1, 200, 1, 2),
        (-1, 200, 1, 2),
        (1, 20_000, 3, 2),
        (49_999_999, 10_000_000_000, 1, 3),
    ]
)
def test_ratios_round_half_away_from_zero_without_double_rounding(spark, cases):
    rows = [
        (Decimal(a).scaleb(-2), Decimal(b).scaleb(-2), units, total_units)
        for a, b, units, total_units in cases
    ]
    df = create_small_df(
        spark, rows, "a decimal(20,2), b decimal(20,2), units int, of int"
    )
    result_df = df.select(
        "*",
        rounded_ratio("a", "b"),
        rounded_percent("a", "b"),
        prorate("a", "units", "of"),
    )
    for a, b, units, total_units, *rounded in result_df.collect():
        a, b = Fraction(a), Fraction(b)
        assert rounded == [
            round_to_cents(a / b),
            round_to_cents(100 * a / b),
            round_to_cents(a * units / total_units),
        ]


def test_elapsed_days_uses_wall_clock_time_across_dst_transition(spark):
    sale_time = datetime(2024, 3, 30, 2, 45)
    return_times = [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 3, 31, 3, 0),
        datetime(2024, 3, 1),
        datetime(2025, 3, 31),
    ]
    df = create_small_df(
        spark,
        [(sale_time, end) for end in return_times],
        "sold timestamp_ntz, returned timestamp_ntz",
    )
    assert [
        row[0] for row in df.select(elapsed_days("sold", "returned")).collect()
    ] == [0, 1, 0, 365]


def test_formats_euros_and_percentages(spark):
    expected = {
        "1234.56": ("1.234,56 €", "1.235 €", "1,2 k €", "1234,6 %"),
        "-0.50": ("-0,50 €", "-1 €", "-1 €", "-0,5 %"),
        "-0.04": ("-0,04 €", "0 €", "0 €", "0,0 %"),
        "2.50": ("2,50 €", "3 €", "3 €", "2,5 %"),
        "999.50": ("999,50 €", "1.000 €", "1000 €", "999,5 %"),
        "999950.00": ("999.950,00 €", "999.950 €", "1000,0 k €", "999950,0 %"),
        "-2505000.00": ("-2.505.000,00 €", "-2.505.000 €", "-2,51 M €", "-2505000,0 %"),
        None: ("—", "—", "—", "—"),
    }
    value = F.col("text").cast("decimal(20,2)")
    formatted_df = create_small_df(
        spark, [(text,) for text in expected], "text string"
    ).select(
        "text",
        display.format_euros(value, 2),
        display.format_euros(value),
        display.format_compact_euros(value),
        display.format_percentage(value),
    )
    assert {
        text: tuple(formatted) for text, *formatted in formatted_df.collect()
    } == expected
