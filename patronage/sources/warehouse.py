"""Warehouse storage. Each table is a directory of partitioned Parquet files that any Spark job can read directly.

::

    <root>/generation-000001/<layer>/<table>/000001-0-<token>/year=2024/_lot=3/part-*.parquet
                                                              _published.json

A load is written to a new directory, validated, and then published by writing its marker file. Merges and streaming
writes rely on Spark's dynamic partition overwrite. Files written by an earlier run are never overwritten or deleted;
``Table.superseded`` lists the directories that a retention policy may expire. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.runtime import (
    run_concurrently,
    materialize,
    run_with_metrics,
    new_scratch_path,
    scratch_scope,
)
from patronage.sources.catalog import Catalog
from patronage.sources.filesystem import SharedPath
from patronage.sources.layouts import LAYOUTS, WRITE_BATCH_COLUMN, TableLayout
from patronage.sources.lookups import KeySet
from patronage.sources.schemas import (
    FOREIGN_KEYS,
    get_dependent_tables,
    sort_topologically,
)
from patronage.sources.tables import CompositeSource, MissingTableError, TableSource

LAYERS = ("staging", "star", "quarantine", "marts", "reports", "live")
# Insert-only merges of at least this many rows skip the shuffle. Smaller ones are rebalanced to avoid small files.
UNSHUFFLED_FROM_ROWS = 100_000

# Report and streaming tables that copy surrogate keys, mapped to the tables those keys come from.
_SURROGATE_KEY_DEPENDENCIES = {
    ("reports", "customer_value"): {"dim_customer"},
    ("reports", "store_metrics"): {"dim_location"},
    ("reports", "sales_by_customer"): {"fact_sales"},
    ("live", "sale_lines"): set(FOREIGN_KEYS["fact_sales"].values()),
    ("live", "rejected_sale_lines"): set(FOREIGN_KEYS["fact_sales"].values()),
    ("live", "returns"): {"fact_sales"},
    ("live", "rejected_returns"): {"fact_sales"},
}

_PUBLISH_MARKER_FILE = "_published.json"
# Captures the load number and the number of times the table has been truncated since that load.
_LOAD_NAME_PATTERN = re.compile(r"(\d+)-(\d+)-\w+")
_GENERATION_NAME_PATTERN = re.compile(r"generation-(\d+)")

# Load directories written by this process, mapped to the number of merges applied to each.
_process_loads: dict[str, int] = {}


class LoadError(RuntimeError):
    """Raised when a table write fails. The previously published data remains current."""

    def __init__(self, table: str):
        super().__init__(f"Could not load table {table}")
        self.table = table


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but is not visible to readers of the table until ``publish_all`` publishes it."""

    table: Table
    folder: SharedPath
    schema: StructType
    n_rows: int

    def read(self) -> DataFrame:
        return _read_parquet(self.folder, self.schema).drop(WRITE_BATCH_COLUMN)

    def publish(self, **metadata) -> None:
        """Write the marker file without truncating dependents. Safe only if all of the table's keys are unchanged."""
        (self.folder / _PUBLISH_MARKER_FILE).write_text(
            json.dumps({"schema": self.schema.jsonValue(), **metadata})
        )


class Table:
    """A stored table, backed by its latest published load directory. The first column is the merge key."""

    def __init__(self, layer: Layer, name: str):
        self.spark = layer.spark
        self.layer = layer
        self.name = name
        self.layout = LAYOUTS.get(name, TableLayout())
        self._root = layer.folder / name

    def exists(self) -> bool:
        return self._published() is not None

    def folder(self) -> SharedPath:
        if (load := self._published()) is None:
            raise MissingTableError(
                f"Table {self.name} has not been loaded into {self._root}"
            )
        return self._root / load[0]

    def notes(self) -> dict:
        """Return the metadata of the latest published load, or an empty dict if there is none."""
        return _read_marker_metadata(self.folder()) if self.exists() else {}

    def times_emptied(self) -> int:
        """Return how many times upstream reloads have truncated this table since it was last loaded."""
        return int(load[2]) if (load := self._published()) else 0

    def state(self) -> str:
        """Return a version token that changes whenever the table is loaded, truncated or merged into."""
        return f"{(folder := self.folder())} {_process_loads.get(str(folder))}"

    def read(self, with_lots: bool = False) -> DataFrame:
        df = _read_parquet(
            folder := self.folder(),
            StructType.fromJson(_read_marker_metadata(folder)["schema"]),
        )
        return df if with_lots else df.drop(WRITE_BATCH_COLUMN)

    def draft(self, df: DataFrame) -> PendingWrite:
        """Write a full replacement for the table without publishing it, counting rows during the write."""
        folder = self._new_folder(
            max((int(load[1]) for load in self._loads()), default=0) + 1
        )
        if WRITE_BATCH_COLUMN in self.layout.partitions:
            df = df.withColumn(
                WRITE_BATCH_COLUMN, F.spark_partition_id().cast("bigint")
            )
        try:
            _, metrics = run_with_metrics(
                df,
                lambda df: self.layout.writer(df).parquet(str(folder)),
                n_rows=F.count("*"),
            )
        except Exception as error:
            raise LoadError(self.name) from error
        _process_loads[str(folder)] = 0
        return PendingWrite(self, folder, df.schema, metrics["n_rows"])

    def replace(self, df: DataFrame, **metadata) -> None:
        """Fully reload the table and truncate its dependent tables."""
        publish_all([self.draft(df)], **metadata)

    def empty(self) -> None:
        """Truncate the table by publishing an empty load. It reuses the load number, so later writes take precedence."""
        if load := self._published():
            schema = StructType.fromJson(
                _read_marker_metadata(self._root / load[0])["schema"]
            )
            PendingWrite(
                self, self._new_folder(int(load[1]), int(load[2]) + 1), schema, 0
            ).publish()

    def add_batch(self, df: DataFrame, batch: int) -> None:
        """Atomically write a micro-batch to its own partition, skipping it if that partition already exists."""
        df = df.withColumn(WRITE_BATCH_COLUMN, F.lit(batch).cast("bigint"))
        if not self.exists():
            PendingWrite(self, self._new_folder(1), df.schema, 0).publish()
        if not (self.folder() / f"{WRITE_BATCH_COLUMN}={batch}").exists():
            self._overwrite_partitions(df)

    def merge(self, df: DataFrame, delete_keys: DataFrame | None = None) -> None:
        """Upsert without validation: delete rows matching ``delete_keys`` (default: the keys of ``df``), then insert.

        Only partitions containing a deleted key are overwritten, one at a time; other rows go to new partitions.
        Neither DataFrame may read from this table. If an earlier run loaded the table, the first merge writes a new
        copy instead.
        """
        if not self.exists():
            return self.draft(df).publish()
        target_df = self.read()
        delete_keys = df if delete_keys is None else delete_keys
        if self._can_change_in_place():
            with scratch_scope(self.spark):
                self._merge_in_place(
                    df.select(target_df.columns),
                    KeySet(delete_keys, target_df.columns[0]),
                )
        else:
            self.draft(
                target_df.join(
                    delete_keys, target_df.columns[0], "left_anti"
                ).unionByName(df)
            ).publish()

    def remove(self, ids: DataFrame) -> None:
        """Delete the rows matching ``ids``. When partitions are overwritten, the remaining rows are not shuffled."""
        if not self._can_change_in_place():
            return self.merge(self.read().limit(0), ids)
        with scratch_scope(self.spark):
            self._merge_in_place(None, KeySet(ids, self.read().columns[0]))

    def superseded(self) -> list[str]:
        """Return the directories of superseded loads and abandoned pending writes."""
        names = [load[0] for load in self._loads()]
        current = self._published()
        return [
            str(self._root / name)
            for name in names[: names.index(current[0]) if current else 0]
        ]

    def _can_change_in_place(self) -> bool:
        return (
            WRITE_BATCH_COLUMN in self.layout.partitions
            and str(self.folder()) in _process_loads
        )

    def _merge_in_place(self, df: DataFrame | None, delete_keys: KeySet) -> None:
        folder = self.folder()
        target_df = self.read(with_lots=True)
        partition_cols = self.layout.partitions
        _process_loads[str(folder)] += 1
        partition_path = F.concat_ws(
            "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_cols)
        )
        key_partitions = delete_keys.within(target_df).select(
            delete_keys.column, *partition_cols
        )
        key_partitions, affected = run_with_metrics(
            key_partitions, materialize, paths=F.collect_set(partition_path)
        )
        new_write_batch = (
            F.lit(_process_loads[str(folder)] << 32) + F.spark_partition_id()
        )
        if (
            df is not None
            and not affected["paths"]
            and delete_keys.size >= UNSHUFFLED_FROM_ROWS
        ):
            return self._overwrite_partitions(
                df.withColumn(WRITE_BATCH_COLUMN, new_write_batch).to(target_df.schema)
            )
        affected_df = target_df.filter(partition_path.isin(affected["paths"]))
        if df is None:
            merged_df = delete_keys.outside_in_place(affected_df, partition_cols)
        else:
            incoming_df = df.join(
                key_partitions,
                [name for name in key_partitions.columns if name != WRITE_BATCH_COLUMN],
                "left",
            )
            merged_df = (
                delete_keys.outside(affected_df)
                .unionByName(incoming_df)
                .to(target_df.schema)
                .hint("rebalance", *partition_cols)
            )
            merged_df = merged_df.withColumn(
                WRITE_BATCH_COLUMN, F.coalesce(WRITE_BATCH_COLUMN, new_write_batch)
            )
        _, written = run_with_metrics(
            merged_df, self._overwrite_partitions, paths=F.collect_set(partition_path)
        )
        # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
        for empty_partition in set(affected["paths"]) - set(written["paths"]):
            target_df.drop(*partition_cols).limit(0).write.parquet(
                str(folder / empty_partition), "overwrite"
            )

    def _overwrite_partitions(self, df: DataFrame) -> None:
        self.layout.writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            str(self.folder()), "overwrite"
        )

    def _new_folder(self, load_number: int, truncation_count: int = 0) -> SharedPath:
        return (
            self._root / f"{load_number:06d}-{truncation_count}-{uuid.uuid4().hex[:12]}"
        )

    def _loads(self) -> list[re.Match]:
        matches = filter(None, map(_LOAD_NAME_PATTERN.fullmatch, self._root.children()))
        return sorted(matches, key=lambda load: (int(load[1]), int(load[2])))

    def _published(self) -> re.Match | None:
        return next(
            (
                load
                for load in reversed(self._loads())
                if (self._root / load[0] / _PUBLISH_MARKER_FILE).exists()
            ),
            None,
        )


def _read_marker_metadata(folder: SharedPath) -> dict:
    return json.loads((folder / _PUBLISH_MARKER_FILE).read_text())


def _read_parquet(folder: SharedPath, schema: StructType) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(str(folder)).select(schema.names)


def write_pending_tables(dfs_by_table: Mapping[Table, DataFrame]) -> list[PendingWrite]:
    """Write replacements for several tables concurrently, without publishing them."""
    spark = next(iter(dfs_by_table)).spark
    return run_concurrently(
        spark, *(partial(table.draft, df) for table, df in dfs_by_table.items())
    )


def publish_all(pending_writes: Iterable[PendingWrite], **metadata) -> None:
    """Publish one warehouse's pending writes after all have finished, so that a failed write changes no table.

    Dependents of the replaced tables are truncated first, children before parents. The writes are then published,
    parents before children. This order preserves referential integrity if publishing is interrupted at any point.
    """
    if pending_writes := list(pending_writes):
        tables = [pending.table for pending in pending_writes]
        for dependent in reversed(tables[0].layer.warehouse.dependents(tables)):
            dependent.empty()
        publish_order = sort_topologically(table.name for table in tables)
        for pending in sorted(
            pending_writes, key=lambda pending: publish_order.index(pending.table.name)
        ):
            pending.publish(**metadata)


def with_loaded_at(df: DataFrame) -> DataFrame:
    """Add the load timestamp as ``loaded_at``."""
    return df.withColumn("loaded_at", F.localtimestamp())


class Layer:
    """A warehouse layer, stored as a directory of tables."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.name = name
        self.folder = warehouse.folder / name

    def __getitem__(self, name: str) -> Table:
        return Table(self, name)

    def has(self, name: str) -> bool:
        return self[name].exists()

    def read(self, name: str) -> DataFrame:
        return self[name].read()


class Warehouse:
    """All layers under one root directory. Multiple processes may open the same root, but not concurrently."""

    staging: Layer
    star: Layer
    quarantine: Layer
    marts: Layer
    reports: Layer
    live: Layer

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = SharedPath(spark, root)
        self._open(max(self._latest_generation(), 1))

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that exists for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def reset(self) -> None:
        """Start a new generation with empty layers. The previous generation stays on disk but is no longer read."""
        self._open(self._latest_generation() + 1)
        for name in LAYERS:
            getattr(self, name).folder.make_folder()

    @property
    def tables(self) -> TableSource:
        """The staging, star and mart tables as a single table source."""
        return CompositeSource(self.marts, self.staging, self.star)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self)

    def sql(self, statement: str, /, **parameters: object) -> DataFrame:
        """Run Spark SQL with ``:name`` parameters against the current version of the stored tables."""
        return self.catalog.sql(statement, parameters)

    def keyed_table(self, name: str) -> Table:
        """Return the named dimension, fact or mart table, whether or not it has been loaded."""
        return (self.star if name.startswith(("dim_", "fact_")) else self.marts)[name]

    def dependents(self, tables: Iterable[Table]) -> list[Table]:
        """Return the tables that directly or transitively reference surrogate keys of ``tables``, parents first."""
        replaced_names = {table.name for table in tables if table.layer.name == "star"}
        dependent_names = get_dependent_tables(replaced_names)
        derived_tables = (
            table_id
            for table_id, parents in _SURROGATE_KEY_DEPENDENCIES.items()
            if parents & {*replaced_names, *dependent_names}
        )
        return [
            *map(self.keyed_table, dependent_names),
            *(getattr(self, layer)[name] for layer, name in derived_tables),
        ]

    def _latest_generation(self) -> int:
        return max(
            (
                int(m[1])
                for m in map(_GENERATION_NAME_PATTERN.fullmatch, self._root.children())
                if m
            ),
            default=0,
        )

    def _open(self, generation: int) -> None:
        self.folder = self._root / f"generation-{generation:06d}"
        self.exports = str(self.folder / "exports")
        for name in LAYERS:
            setattr(self, name, Layer(self, name))
