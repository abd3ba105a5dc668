"""Scalable exact quantiles, and approximate percent ranks that do not require a sort.

Spark's ``percentile`` collects every distinct value in one task. This module instead uses a quantile sketch to bound
the target rank, counts rows to prune those outside the bounds, and recurses into the remaining range (about 500 times
smaller) until a small top-k query can return the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_K_LIMIT = 20_000
SKETCH_ACCURACY = 2_000
N_CUT_POINTS = 255


def exact_quantile(
    df: DataFrame,
    column: str,
    q: float,
    n_values: int | None = None,
    top_k_limit: int = TOP_K_LIMIT,
) -> Fraction | None:
    """Return the ``q`` quantile of the non-null values, or ``None`` if there are none.

    Interpolates linearly at sorted position ``q * (n - 1)``. Pass the non-null count as ``n_values`` to save a scan.
    """
    values = df.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    n = values.count() if n_values is None else n_values
    if n == 0:
        return None
    position = Fraction(str(q)) * (n - 1)
    neighbors = _get_values_at_ranks(
        values, n, range(math.floor(position), math.ceil(position) + 1), top_k_limit
    )
    low = Fraction(neighbors[0])
    high = Fraction(neighbors[-1])
    return low + (high - low) * (position % 1)


def cut_points(column: str) -> Column:
    """Return an aggregate expression for evenly spaced approximate quantiles, computed with a mergeable sketch."""
    probabilities = F.expr(
        f"array({', '.join(f'{(index + 0.5) / N_CUT_POINTS}D' for index in range(N_CUT_POINTS))})"
    )
    return F.percentile_approx(
        F.col(column).cast("double"), probabilities, SKETCH_ACCURACY
    )


def with_approx_percent_rank(
    df: DataFrame,
    column: str,
    cut_point_sets: Sequence[Sequence[float]],
    set_index: Column,
    name: str,
) -> DataFrame:
    """Add the estimated fraction of values strictly below each row's value, accurate to about 0.25%.

    ``cut_point_sets`` holds one or more results of ``cut_points``, and ``set_index`` selects the one for each row. The
    binary search is unrolled into projections, so it runs in generated code.
    """
    n_cuts = len(cut_point_sets[0])
    boundaries = F.from_json(F.lit(json.dumps(cut_point_sets)), "array<array<double>>")[
        set_index
    ]
    df = df.withColumn(name, F.lit(0))
    for power in reversed(range(n_cuts.bit_length())):
        candidate = F.col(name) + (1 << power)
        df = df.withColumn(
            name,
            F.when(
                F.get(boundaries, candidate - 1) < F.col(column), candidate
            ).otherwise(F.col(name)),
        )
    return df.withColumn(name, F.col(name) / n_cuts)


def _get_values_at_ranks(
    values: DataFrame, n: int, ranks: range, top_k_limit: int
) -> list:
    """Return the values at a small range of consecutive 0-based ranks, in ascending order."""
    if min(ranks.stop, n - ranks.start) <= top_k_limit:
        descending = n - ranks.start < ranks.stop
        offset = n - ranks.stop if descending else ranks.start
        rows = (
            values.orderBy("value", ascending=not descending)
            .offset(offset)
            .limit(len(ranks))
            .collect()
        )
        return sorted(row.value for row in rows)

    tolerance = 2 / SKETCH_ACCURACY
    probabilities = [
        max(ranks.start / n - tolerance, 0.0),
        min(ranks.stop / n + tolerance, 1.0),
    ]
    low, high = values.agg(
        F.percentile_approx("value", probabilities, SKETCH_ACCURACY)
    ).first()[0]
    value = F.col("value")
    # Each bound gets its own bucket, so a value shared by most rows is resolved from its count without recursing.
    buckets = [
        (value < low, None),
        (value == low, low),
        ((value > low) & (value < high), None),
        ((value > low) & (value == high), high),
        (value > high, None),
    ]
    bucket_sizes = values.agg(
        *(F.count_if(predicate) for predicate, _ in buckets)
    ).first()
    result, bucket_start = [], 0
    for (predicate, constant_value), size in zip(buckets, bucket_sizes):
        local_ranks = range(
            max(ranks.start - bucket_start, 0), min(ranks.stop - bucket_start, size)
        )
        if local_ranks and constant_value is not None:
            result += [constant_value] * len(local_ranks)
        elif local_ranks:
            result += _get_values_at_ranks(
                values.filter(predicate), size, local_ranks, top_k_limit
            )
        bucket_start += size
    return result
