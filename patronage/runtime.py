"""Session configuration, shared scratch space and helpers for materializing and caching intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronage.sources.filesystem import SharedPath
from patronage.sources.layouts import parquet_lookup_options

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates far more classes than the 100 that Spark's codegen cache holds by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let ID sets too large to broadcast still prefilter a large table before its shuffle, via a runtime Bloom filter.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "10000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "10000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
}

_current_scratch_scope: ContextVar[SharedPath | None] = ContextVar(
    "scratch_scope", default=None
)


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with this library's defaults; leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("patronage").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_skew_join(spark)
    return spark


def configure_skew_join(spark: SparkSession, partition_size: str = "16m") -> None:
    """Configure AQE to split skewed join partitions above ``partition_size``, without overriding existing settings.

    By default, Spark only splits partitions above 256 MB and five times the median, and never if that adds a shuffle.
    Jobs do not call this; it is intended for the owner of the session.
    """
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
    return spark_context.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession) -> SharedPath:
    folder = (
        SharedPath(spark, get_shared_folder(spark)) / f"patronage-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the current ``scratch_scope`` (or the application) ends."""
    return str(
        (_current_scratch_scope.get() or _get_run_folder(spark))
        / f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete a block's scratch data on exit. Yields a ``materialize`` function whose results outlive the block."""
    outer_context = copy_context()
    with SharedPath(
        spark, new_scratch_path(spark, "scope")
    ).temporary_folder() as folder:
        token = _current_scratch_scope.set(folder)
        try:
            yield lambda *args: outer_context.copy().run(materialize, *args)
        finally:
            _current_scratch_scope.reset(token)


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``materialize`` function for loop state. Each call writes its result, then deletes the previous one."""

    def checkpoint(
        df: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] = materialize
    ) -> DataFrame:
        with exit_stack.pop_all():
            inner_context = copy_context()
            folder = SharedPath(spark, new_scratch_path(spark, "round"))
            inner_context.run(
                _current_scratch_scope.set,
                exit_stack.enter_context(folder.temporary_folder()),
            )
            return inner_context.run(materialize_fn, df)

    with ExitStack() as exit_stack:
        yield checkpoint


def materialize(
    df: DataFrame,
    compression: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so that it is computed only once.

    The result survives executor loss and supports column pruning. The optimizer knows its actual size and therefore
    broadcasts it only if it is small. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    # Dictionary encoding accounts for a quarter of the write time and makes a table look smaller than it is in memory.
    df.write.option("parquet.enable.dictionary", "false").options(
        **(options or {})
    ).parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def run_with_metrics[Result](
    df: DataFrame, action: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict[str, Any]]:
    """Run ``action`` on ``df`` and collect aggregate ``metrics`` in the same pass, avoiding a second job."""
    observation = Observation()
    result = action(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def materialize_bucketed(
    df: DataFrame, key: str, compression: str | None = None
) -> DataFrame:
    """Like ``materialize``, but bucket by a unique ``key`` so that joins on it do not shuffle these rows again.

    Spark stores bucketing metadata only in its catalog, so a table is registered just long enough to read the files
    back. Parquet pages are kept small because a lookup reads one page per key in every bucket that contains any of
    its keys.
    """
    spark = df.sparkSession
    table_name = f"patronage_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    options = parquet_lookup_options([key], page_rows=500) | (
        {"compression": compression} if compression else {}
    )
    df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(
        key
    ).saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "buckets"), **options
    )
    bucketed_df = spark.table(table_name).select(df.columns)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block. Lost partitions are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters or control totals."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The first failure in that order is raised, and any jobs that have not started by then are cancelled.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
