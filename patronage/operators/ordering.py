"""Scalable global row numbers and running totals.

A window over a whole table, or over one very large group, runs in a single task. These operators sort the rows into
range partitions ("slices") instead, process each one independently, and add an offset for the preceding partitions.
The last sort column must be unique, so that ties cannot skew a partition and task retries are deterministic.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.bulk import repartition_by_id
from patronage.runtime import materialize

# Number of low bits ``monotonically_increasing_id`` uses for the row index; the upper bits hold the partition ID.
_ROW_BITS = 33
MAX_BUCKET_ROWS = 5_000_000
# A task can sort this many wide rows in memory without spilling.
ROWS_PER_TASK = 400_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers 1..n in the given order, for use as keys or ranks. The sort is the only shuffle."""
    slices = materialize_sorted_slices(df, order_by)
    [row_offset] = _slice_prefix_sums(slices, F.count("*"))
    return slices.withColumn(name, F.col("_row") + row_offset).drop("_slice", "_row")


def with_row_number_from_counts(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    bucket: Column,
    bucket_sizes: np.ndarray,
) -> DataFrame:
    """Add global row numbers without materializing, given the row count of each ``bucket`` 0, 1, ... in sort order.

    Adjacent buckets share a task. Falls back to ``with_global_row_number`` if any bucket is too large for one task.
    """
    if bucket_sizes.max(initial=0) > MAX_BUCKET_ROWS:
        return with_global_row_number(df, order_by, name)
    n_rows = max(int(bucket_sizes.sum()), 1)
    n_tasks = max(
        min(df.sparkSession.sparkContext.defaultParallelism, n_rows // 10_000 + 1),
        n_rows // ROWS_PER_TASK,
    )
    task_ids = (bucket_sizes.cumsum() - bucket_sizes) * n_tasks // n_rows
    row_offsets = accumulate(
        np.bincount(task_ids, bucket_sizes).astype(np.int64).tolist(), initial=0
    )
    partitioned = repartition_by_id(
        df.withColumn("_slice", _array_literal(task_ids.tolist(), "int")[bucket]),
        n_tasks,
        "_slice",
        n_rows,
    )
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1) + 1
    )
    row_number = (
        local_row_number + _array_literal(row_offsets, "bigint")[F.col("_slice")]
    )
    return (
        partitioned.sortWithinPartitions(*order_by)
        .withColumn(name, row_number)
        .drop("_slice")
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value: str
) -> DataFrame:
    """Add each row's ``rank`` and the exact, inclusive ``running_total`` of a decimal or integer column."""
    slices = materialize_sorted_slices(df, order_by)
    row_offset, total_offset = _slice_prefix_sums(slices, F.count("*"), F.sum(value))
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns = {
        "rank": F.col("_row") + row_offset,
        "running_total": F.coalesce(F.sum(value).over(running_window), F.lit(0))
        + total_offset,
    }
    return repartition_by_slice(slices).withColumns(columns).drop("_slice", "_row")


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, regardless of group size. ``group_col`` must not contain nulls."""
    slices = materialize_sorted_slices(df, [group_col, *order_by])
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_offsets = (
        slices.groupBy("_slice", group_col)
        .count()
        .select(
            "_slice", group_col, F.sum("count").over(preceding_window).alias("_carried")
        )
        .filter("_carried > 0")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice", group_col).orderBy("_row")
    )
    # Only one group can span each slice boundary, so the broadcast table has at most one row per slice.
    return (
        repartition_by_slice(slices)
        .join(F.broadcast(group_offsets), ["_slice", group_col], "left")
        .select(
            *df.columns,
            (local_row_number + F.coalesce("_carried", F.lit(0))).alias(name),
        )
    )


def materialize_sorted_slices(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the rows and add their partition ID (``_slice``) and 1-based row number within it (``_row``).

    The result is materialized because Spark would sample different range boundaries each time it ran the sort.
    """
    materialized = materialize(
        df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id()),
        "zstd",
    )
    local_row_number = F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return materialized.withColumns(
        {
            "_slice": F.shiftright("_row", _ROW_BITS).cast("int"),
            "_row": local_row_number,
        }
    )


def repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Repartition by slice ID for window functions. Hash partitioning would put several slices in the same task."""
    n_tasks = max(
        len(slices.inputFiles()), slices.sparkSession.sparkContext.defaultParallelism
    )
    return slices.repartitionById(n_tasks, "_slice")


def _slice_prefix_sums(slices: DataFrame, *aggregates: Column) -> list[Column]:
    """Return one column per aggregate with its sum over all preceding slices. Collects one row per slice."""
    if len(slices.inputFiles()) <= 1:
        return [F.lit(0)] * len(aggregates)
    per_slice = slices.groupBy("_slice").agg(*aggregates)
    totals = {row[0]: row for row in per_slice.collect()}
    columns = []
    for position, (_, data_type) in enumerate(per_slice.dtypes[1:], start=1):
        increments = [
            (totals[slice_id][position] or 0) if slice_id in totals else 0
            for slice_id in range(max(totals))
        ]
        columns.append(
            _array_literal(accumulate(increments, initial=0), data_type)[
                F.col("_slice")
            ]
        )
    return columns


def _array_literal(values: Iterable, data_type: str) -> Column:
    """Build an array of any length as a single literal in the query plan."""
    return F.from_json(F.lit(json.dumps(list(map(str, values)))), "array<string>").cast(
        f"array<{data_type}>"
    )
