"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.runtime import materialize

MAX_BROADCAST_ROWS = 500_000


def materialize_for_join(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow numeric table for use in joins, with a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the texts on the other side. A larger table uses a regular join, with the same result.
    """
    return broadcast_if_small(materialize(keys_df))


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Like :func:`materialize_for_join`, for a few numeric columns of an already materialized table."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files as soon as it finishes, for blocks that materialize every step.

    The setting is unset on exit. If the session already sets it explicitly, it is left unchanged.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    if was_unset := spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df)
    with_struct_df = df.withColumn(temp_col, struct)
    return with_struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in with_struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of the text with ``replacement``, merging overlapping spans into one.

    ``spans`` is an array of structs with ``start`` and ``end``, sorted by start. A null text stays null.
    """

    def merge_span(acc: Column, span: Column) -> Column:
        piece = F.concat(
            F.substring(text, acc["end"] + 1, span["start"] - acc["end"]),
            F.lit(replacement),
        )
        pieces = F.when(
            span["start"] >= acc["end"], F.array_append(acc["pieces"], piece)
        ).otherwise(acc["pieces"])
        return F.struct(
            pieces.alias("pieces"),
            F.greatest(acc["end"], span["end"].cast("int")).alias("end"),
        )

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["pieces"], ""), F.substr(text, acc["end"] + 1))

    initial_value = F.struct(
        F.array().cast("array<string>").alias("pieces"), F.lit(0).alias("end")
    )
    return F.when(
        F.size(spans) > 0, F.aggregate(spans, initial_value, merge_span, finish)
    ).otherwise(text)
