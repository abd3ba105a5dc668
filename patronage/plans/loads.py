"""Full-refresh warehouse loads for staging, dimension and fact tables.

Each load publishes its tables only after all of them have been written and have passed constraint validation. On a
violation it raises ``ConstraintError`` and leaves the existing tables unchanged. Rejected rows go to the quarantine
layer under their source table name. Surrogate keys restart from 1 on each load, so publishing truncates dependent tables.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import Period
from patronage.operators.quality.constraints import enforce
from patronage.operators.quality.gate import GateReport, run_checks
from patronage.operators.star import dimensions, facts
from patronage.operators.star.screening import (
    DEFAULT_POLICY,
    LoadPolicy,
    get_accepted_rows,
    prune_columns,
    get_rejected_rows,
    with_surrogate_key,
)
from patronage.plans.views import SourceViews
from patronage.runtime import run_concurrently, scratch_scope
from patronage.sources.schemas import (
    FOREIGN_KEYS,
    SOURCE_TABLES,
    get_dependent_tables,
    source_columns,
)
from patronage.sources.tables import CompositeSource, TableSource
from patronage.sources.warehouse import (
    PendingWrite,
    LoadError,
    Warehouse,
    publish_all,
    with_loaded_at,
)

# Map each star schema table to its source table.
DIMENSION_SOURCES = {
    "dim_customer": "src_customer",
    "dim_product": "src_product",
    "dim_location": "src_store",
}
FACT_SOURCES = {"fact_sales": "src_sale_item", "fact_returns": "src_return_item"}
DIMENSIONS = ("dim_date", *DIMENSION_SOURCES)
FACTS = tuple(FACT_SOURCES)

STAGED_SCHEMA = "table_name string, n_columns int, n_rows bigint"

log = logging.getLogger(__name__)


class StagedTable(NamedTuple):
    table_name: str
    n_columns: int
    n_rows: int


def load_staging_tables(
    source: TableSource, warehouse: Warehouse, names: Sequence[str] = SOURCE_TABLES
) -> list[StagedTable]:
    """Overwrite each staging table with a raw copy. The first failure aborts the load with an error naming the table."""

    def stage_table(name: str) -> tuple[PendingWrite, StagedTable]:
        try:
            df = source.read(name)
        except Exception as error:
            raise LoadError(name) from error
        pending_write = warehouse.staging[name].draft(df)
        return pending_write, StagedTable(name, len(df.columns), pending_write.n_rows)

    pending_writes, staged_tables = zip(
        *run_concurrently(source.spark, *(partial(stage_table, name) for name in names))
    )
    publish_all(pending_writes)
    return list(staged_tables)


def load_tables(
    staging: TableSource,
    warehouse: Warehouse,
    names: Collection[str],
    policy: LoadPolicy = DEFAULT_POLICY,
) -> dict[str, int]:
    """Fully refresh the given star schema tables.

    Foreign keys resolve against parent tables from this load, falling back to the stored ones. Dependent facts and
    marts outside the load are truncated. Returns the row count of each table, plus its quarantined row count keyed by
    source table name.
    """
    if unknown := set(names) - {*DIMENSIONS, *FACTS}:
        raise ValueError(f"The star schema has no table {', '.join(sorted(unknown))}")
    parent_tables = {
        parent for name in names for parent in FOREIGN_KEYS.get(name, {}).values()
    }
    if truncated_parents := parent_tables.intersection(
        get_dependent_tables(names)
    ) - set(names):
        raise ValueError(
            f"This load would empty {', '.join(sorted(truncated_parents))}, which it also needs; name that too"
        )
    with _StarSchemaLoader(staging, warehouse, policy).publishing() as loader:
        dimension_names = [name for name in DIMENSIONS if name in names]
        loader.draft_dimensions(dimension_names)
        loader.enforce(*dimension_names)
        if "fact_sales" in names:
            loader.draft_facts(with_returns="fact_returns" in names)
        elif "fact_returns" in names:
            loader.draft_returns()
    return loader.row_counts()


def load_dimensions(
    staging: TableSource, warehouse: Warehouse, policy: LoadPolicy = DEFAULT_POLICY
) -> dict[str, int]:
    """Fully refresh the four dimensions. No history is kept, and surrogate keys restart from 1."""
    return load_tables(staging, warehouse, DIMENSIONS, policy)


def load_facts(
    staging: TableSource, warehouse: Warehouse, policy: LoadPolicy = DEFAULT_POLICY
) -> dict[str, int]:
    """Fully refresh both fact tables: sales against the stored dimensions, then returns against the new sales."""
    return load_tables(staging, warehouse, FACTS, policy)


def load_star(
    staging: TableSource, warehouse: Warehouse, policy: LoadPolicy = DEFAULT_POLICY
) -> Warehouse:
    """Fully refresh the dimensions and facts in one load, running independent steps concurrently."""
    with _StarSchemaLoader(staging, warehouse, policy).publishing() as loader:
        loader.draft_dimensions()
        run_concurrently(
            staging.spark, partial(loader.enforce, *DIMENSIONS), loader.draft_facts
        )
    return warehouse


def replace_table_checked(warehouse: Warehouse, name: str, df: DataFrame) -> None:
    """Overwrite one star schema table with ``df`` if it passes constraint validation.

    The caller supplies the surrogate keys. Dependent tables are truncated unless every existing natural key keeps its
    surrogate key.
    """
    table = warehouse.star[name]
    pending_write = table.draft(with_loaded_at(df))
    enforce(warehouse.star, **{name: pending_write.read()})
    key_columns = table.read().columns[:2] if table.exists() else []
    if (
        key_columns
        and table.read().join(pending_write.read(), key_columns, "left_anti").isEmpty()
    ):
        pending_write.publish()
    else:
        publish_all([pending_write])


def run_quality_gate(staging: TableSource, warehouse: Warehouse) -> GateReport:
    """Run the data quality checks on the stored star schema and log the result."""
    report = run_checks(CompositeSource(warehouse.star, staging))
    log.log(logging.INFO if report.ok else logging.ERROR, report.verdict())
    return report


def scan_sales(
    warehouse: Warehouse, period: Period, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` of the sales within ``period``, using partition pruning and row group skipping."""
    partition_filter = F.col("year").between(period.first.year, period.last.year)
    return (
        warehouse.star.read("fact_sales")
        .filter(partition_filter & period.covers("sale_timestamp"))
        .select(*columns)
    )


def read_dimensions(
    warehouse: Warehouse, policy: LoadPolicy = DEFAULT_POLICY
) -> facts.Dimensions:
    return facts.Dimensions(
        *map(warehouse.star.read, DIMENSION_SOURCES), policy.calendar
    )


def to_storage_format(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select a fact's ``columns`` plus its natural keys, load timestamp and ``year`` partition column."""
    df_with_year = df if "year" in df.columns else facts.with_year(df)
    return with_loaded_at(df_with_year).select(
        *columns, *facts.NATURAL_KEYS, "loaded_at", "year"
    )


class _StarSchemaLoader:
    """Tracks the pending writes of one load. Each step reads earlier pending writes, falling back to stored tables."""

    def __init__(self, staging: TableSource, warehouse: Warehouse, policy: LoadPolicy):
        self.spark = staging.spark
        self.views = SourceViews(staging, policy)
        self._warehouse = warehouse
        self._calendar = policy.calendar
        self._drafts: dict[str, PendingWrite] = {}

    @contextmanager
    def publishing(self) -> Iterator[_StarSchemaLoader]:
        with scratch_scope(self.spark):
            yield self
        publish_all(self._drafts.values())

    def has(self, name: str) -> bool:
        return name in self._drafts or self._warehouse.star.has(name)

    def read(self, name: str) -> DataFrame:
        return (
            self._drafts[name].read()
            if name in self._drafts
            else self._warehouse.star.read(name)
        )

    def enforce(self, *names: str) -> None:
        enforce(self, **{name: self.read(name) for name in names})

    def members(self) -> facts.Dimensions:
        return facts.Dimensions(*map(self.read, DIMENSION_SOURCES), self._calendar)

    def row_counts(self) -> dict[str, int]:
        return {
            name: pending_write.n_rows for name, pending_write in self._drafts.items()
        }

    def draft_dimensions(self, names: Sequence[str] = DIMENSIONS) -> None:
        def write_dimension(name: str) -> None:
            if name == "dim_date":
                return self._draft(
                    name, dimensions.calendar(self.spark, self._calendar)
                )
            natural_key, surrogate_key, *_ = columns = dimensions.DIMENSION_COLUMNS[
                name
            ]
            validated_df = prune_columns(
                self.views.screened_dimension(name),
                columns,
                source_columns(DIMENSION_SOURCES[name]),
            )
            keyed_df = with_surrogate_key(validated_df, [natural_key], surrogate_key)
            self._draft_with_rejects(
                name,
                with_loaded_at(get_accepted_rows(keyed_df).select(columns)),
                keyed_df,
            )

        run_concurrently(
            self.spark, *(partial(write_dimension, name) for name in names)
        )

    def draft_facts(self, with_returns: bool = True) -> None:
        """Write the facts. Joined lines are materialized once, without measures, for the quarantine, count and fact."""
        dims = self.members()
        items = facts.flag_returned(
            self.views.read("src_sale_item"), self.views.read("src_return_item")
        )
        lines = facts.validate_lines(
            items, self.views.read("src_sale"), dims, whole=True
        )
        with scratch_scope(self.spark):
            lines = facts.materialize_lines(lines, dims)
            write_sales = partial(self._draft_sales, lines, dims)
            run_concurrently(
                self.spark, partial(self._reject, "fact_sales", lines), write_sales
            )
        run_concurrently(
            self.spark,
            partial(self.enforce, "fact_sales"),
            *[self.draft_returns] * with_returns,
        )

    def draft_returns(self) -> None:
        returns = facts.with_return_reason(
            self.views.read("src_return_item"), self.views.read("src_return_reason")
        )
        validated_df = facts.validate_returns(
            returns,
            facts.prefilter_returned_lines(self.read("fact_sales"), returns),
            self._calendar,
        )
        validated_df = facts.materialize_returns(
            validated_df, keep=["reason_id", "reason"]
        )
        keyed_df = facts.with_returns_key_from_counts(
            get_accepted_rows(validated_df), self._calendar
        )
        source_df = validated_df.withColumnsRenamed(
            {"return_timestamp": "return_date", "quantity_returned": "quantity"}
        )
        self._draft_with_rejects(
            "fact_returns",
            to_storage_format(keyed_df, facts.RETURNS_COLUMNS),
            source_df,
        )
        self.enforce("fact_returns")

    def _draft_sales(self, validated_df: DataFrame, dims: facts.Dimensions) -> None:
        keyed_df = facts.with_sales_key_from_counts(
            get_accepted_rows(validated_df), dims
        )
        self._draft("fact_sales", to_storage_format(keyed_df, facts.SALES_COLUMNS))

    def _draft_with_rejects(
        self, name: str, df: DataFrame, validated_df: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            partial(self._draft, name, df),
            partial(self._reject, name, validated_df),
        )

    def _draft(self, name: str, df: DataFrame) -> None:
        self._drafts[name] = self._warehouse.star[name].draft(df)

    def _reject(self, name: str, validated_df: DataFrame) -> None:
        source = (DIMENSION_SOURCES | FACT_SOURCES)[name]
        self._drafts[source] = self._warehouse.quarantine[source].draft(
            get_rejected_rows(validated_df, source_columns(source))
        )
