"""The ``TableSource`` protocol and its basic implementations, such as a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.filesystem import SharedPath
from patronage.sources.schemas import SOURCE_SCHEMAS


class MissingTableError(LookupError):
    """Raised when a required table is missing from the warehouse or the source."""


class TableSource(Protocol):
    """A collection of named tables, backed by files, a database or a warehouse layer."""

    spark: SparkSession

    def has(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


class ParquetFolder:
    """Reads tables from ``<folder>/<name>.parquet``, inferring the schema from the files if none is declared."""

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._folder = SharedPath(spark, folder)
        self._schemas = schemas or {}

    def has(self, name: str) -> bool:
        return (self._folder / f"{name}.parquet").exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(
            str(self._folder / f"{name}.parquet"), "parquet", self._schemas.get(name)
        )


def open_source_folder(spark: SparkSession, folder: str) -> ParquetFolder:
    """Return a source that reads the operational tables in ``folder`` with their declared schemas."""
    return ParquetFolder(spark, folder, SOURCE_SCHEMAS)


class DataFrameSource:
    """Exposes existing DataFrames as named tables."""

    def __init__(self, spark: SparkSession, **dataframes: DataFrame):
        self.spark = spark
        self._frames = dataframes

    def has(self, name: str) -> bool:
        return name in self._frames

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTableError(f"No table named {name}")
        return self._frames[name]


class CompositeSource:
    """Combines several table sources, reading each table from the first source that has it."""

    def __init__(self, *sources: TableSource):
        self.spark = sources[0].spark
        self._parts = sources

    def has(self, name: str) -> bool:
        return any(source.has(name) for source in self._parts)

    def read(self, name: str) -> DataFrame:
        for source in self._parts:
            if source.has(name):
                return source.read(name)
        raise MissingTableError(f"Table {name} has not been loaded")
