"""Streaming loads of the sales and returns facts, using the same validation rules as a full load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.dates import Period
from patronage.operators.star import facts
from patronage.operators.star.screening import (
    DEFAULT_POLICY,
    get_accepted_rows,
    get_rejected_rows,
)
from patronage.runtime import materialize_bucketed, cached, run_concurrently
from patronage.sources.lookups import filter_by_keys
from patronage.sources.warehouse import Layer, Table, with_loaded_at
from patronage.streaming.arrivals import FileStreamSource
from patronage.streaming.lookups import LineLookup

SALE_LINES = "sale_lines"
REJECTED_LINES = "rejected_sale_lines"
RETURNS = "returns"
REJECTED_RETURNS = "rejected_returns"


def stream_sale_lines(
    arrivals: FileStreamSource,
    sales: DataFrame,
    dimensions: facts.Dimensions,
    target: Layer,
) -> StreamingQuery:
    """Append valid incoming sale lines to ``sale_lines`` and invalid ones to ``rejected_sale_lines``."""
    lookup = LineLookup(sales, dimensions)
    tables = [target[SALE_LINES], target[REJECTED_LINES]]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(facts.drop_measures(lookup.screen(batch_df))) as validated_df:
            fact_df = _to_fact_rows(
                facts.with_measures(validated_df), facts.SALES_COLUMNS
            )
            _add_batch(
                tables,
                [fact_df, get_rejected_rows(validated_df, batch_df.columns)],
                batch_id,
            )

    return arrivals.follow("src_sale_item", tables, process_batch)


def stream_returns(
    arrivals: FileStreamSource,
    lines: DataFrame,
    reasons: DataFrame,
    target: Layer,
    calendar: Period = DEFAULT_POLICY.calendar,
) -> StreamingQuery:
    """Price incoming returns against the stored ``lines`` and append them to ``returns`` or ``rejected_returns``."""
    lookup_columns = [
        "sale_item_id",
        *facts.SALES_COLUMNS_FOR_RETURNS,
        *facts.NATURAL_KEYS,
    ]
    lines = materialize_bucketed(
        lines.select([name for name in lookup_columns if name in lines.columns]),
        "sale_item_id",
    )
    tables = [target[RETURNS], target[REJECTED_RETURNS]]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_lines = filter_by_keys(lines, batch_df, "sale_item_id")
        with cached(
            facts.validate_returns(
                facts.with_return_reason(batch_df, reasons), matched_lines, calendar
            )
        ) as validated_df:
            _add_batch(
                tables,
                [
                    _to_fact_rows(validated_df, facts.RETURNS_COLUMNS),
                    get_rejected_rows(validated_df, batch_df.columns),
                ],
                batch_id,
            )

    return arrivals.follow("src_return_item", tables, process_batch)


def _to_fact_rows(validated_df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the accepted rows, selecting the fact columns that do not depend on other batches."""
    available_columns = [
        name for name in columns + facts.NATURAL_KEYS if name in validated_df.columns
    ]
    return facts.with_year(
        with_loaded_at(get_accepted_rows(validated_df).select(available_columns))
    )


def _add_batch(tables: list[Table], dfs: list[DataFrame], batch_id: int) -> None:
    run_concurrently(
        dfs[0].sparkSession,
        *(partial(table.add_batch, df, batch_id) for table, df in zip(tables, dfs)),
    )
