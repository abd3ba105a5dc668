"""Lookup tables for incoming sale lines, materialized once so that each micro-batch reads only the data it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.operators.star import facts
from patronage.operators.star.screening import get_accepted_rows
from patronage.runtime import materialize_bucketed, run_concurrently
from patronage.sources.lookups import filter_by_keys


class LineLookup:
    """Sale headers (with customer and store resolved) and product costs, each bucketed by its join key."""

    def __init__(self, sales: DataFrame, dimensions: facts.Dimensions):
        product_columns = [
            name
            for name in ("product_id", "product_key", "unit_cost")
            if name in dimensions.products.columns
        ]
        self._calendar = dimensions.calendar
        self._headers, self._products = run_concurrently(
            sales.sparkSession,
            lambda: materialize_bucketed(
                facts.resolve_headers(sales, dimensions), "sale_id"
            ),
            lambda: materialize_bucketed(
                dimensions.products.select(product_columns), "product_id"
            ),
        )

    def screen(self, batch_df: DataFrame) -> DataFrame:
        """Validate a batch of sale lines, producing the same output as ``validate_lines``."""
        headers, products = run_concurrently(
            batch_df.sparkSession,
            lambda: filter_by_keys(self._headers, batch_df, "sale_id"),
            lambda: filter_by_keys(self._products, batch_df, "product_id"),
        )
        return facts.validate_resolved_lines(
            batch_df, headers, products, self._calendar
        )

    def orders(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch's accepted lines by sale. Other lines of the same sale may arrive in other batches."""
        return facts.aggregate_orders_from_lines(
            get_accepted_rows(self.screen(batch_df))
        )
