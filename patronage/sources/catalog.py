"""Expose the warehouse as a database in the Spark catalog for ad hoc SQL.

Each stored table is registered as an external table ``stored_<name>`` and as a view ``<name>`` without its partition
columns. Views are read-only, so ordinary statements cannot bypass load validation.

Fact tables are partitioned by year, but queries typically filter ``dim_date`` and join on ``date_key``. Two things
still enable partition pruning. First, the ``dim_date`` view derives the year, month and date from ``date_key``, so a
filter on any of them propagates to tables joined on that key. Second, each fact view takes its ``date_key`` from a join
with ``dim_date`` on both key and year, so dynamic partition pruning turns that filter into a list of years.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from patronage.runtime import run_concurrently

if TYPE_CHECKING:
    from patronage.sources.warehouse import Table, Warehouse

_DATE_KEY_EXPRESSIONS = {
    "year": "smallint(date_key div 10000)",
    "year_month": "format_string('%04d-%02d', date_key div 10000, date_key div 100 % 100)",
    "full_date": "make_date(int(date_key div 10000), int(date_key div 100 % 100), date_key % 100)",
}
# The current database is session-wide state, shared by all threads.
_current_database_lock = Lock()


class Catalog:
    """Registers the staging, star schema and mart tables under their own names in a single ``database``.

    The database should contain nothing else. Its name defaults to one that is unique to this warehouse.
    """

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        self.spark = warehouse.spark
        self._warehouse = warehouse
        self.database = (
            database
            or f"patronage_{hashlib.sha256(str(warehouse.folder).encode()).hexdigest()[:12]}"
        )
        self._entered: dict[str, str] = {}

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, object] | Sequence[object] | None = None,
    ) -> DataFrame:
        """Run Spark SQL on the current tables. ``:name`` and ``?`` parameters are bound, never interpolated."""
        with _current_database_lock:
            self.refresh()
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(_quote_identifier(self.database))
            try:
                return self.spark.sql(statement, parameters)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def refresh(self) -> list[str]:
        """Register the tables that changed since the last call and return all table names. No rows are read."""
        layers = self._warehouse.staging, self._warehouse.star, self._warehouse.marts
        tables = {
            name: layer[name]
            for layer in layers
            for name in layer.folder.children()
            if layer.has(name)
        }
        states = {name: table.state() for name, table in tables.items()}
        if changed := [
            tables[name] for name, _ in states.items() - self._entered.items()
        ]:
            location = str(self._warehouse.folder / "catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION ?",
                [location],
            )
            run_concurrently(
                self.spark, *(partial(self._enter_table, table) for table in changed)
            )
            run_concurrently(
                self.spark,
                *(
                    partial(self._enter_view, table, "dim_date" in tables)
                    for table in changed
                ),
            )
        for name in self._entered.keys() - tables.keys():
            self.spark.sql(f"DROP VIEW IF EXISTS {self._name(name)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._name(f'stored_{name}')}")
        self._entered = states
        return sorted(tables)

    def _enter_table(self, table: Table) -> None:
        """Recreate the external table. Dropping it removes only the catalog entry, not the data files."""
        name = self._name(f"stored_{table.name}")
        columns_ddl = table.read(with_lots=True).schema.toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.layout.partitions)})"
            if table.layout.partitions
            else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION ?",
            [str(table.folder())],
        )
        if partition_clause:
            self.spark.catalog.recoverPartitions(name)

    def _enter_view(self, table: Table, has_dim_date: bool) -> None:
        from_clause = f"{self._name(f'stored_{table.name}')} AS stored"
        exprs = {
            name: f"stored.{_quote_identifier(name)}"
            for name in table.read().drop(*table.layout.partitions).columns
        }
        if table.name == "dim_date":
            exprs |= _DATE_KEY_EXPRESSIONS
        elif "year" in table.layout.partitions and has_dim_date:
            # Safe to broadcast: the date dimension has one row per day, regardless of data volume.
            days_query = f"SELECT /*+ BROADCAST */ date_key, year FROM {self._name('stored_dim_date')}"
            from_clause += f" JOIN ({days_query}) AS days ON days.date_key = stored.date_key AND days.year = stored.year"
            exprs["date_key"] = "days.date_key"
        select_list = ", ".join(
            f"{expr} AS {_quote_identifier(name)}" for name, expr in exprs.items()
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(table.name)} AS SELECT {select_list} FROM {from_clause}"
        )

    def _name(self, table_name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table_name)}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
