"""Compressed shuffles for large DataFrames of small numeric values.

A row-based shuffle costs three to four bytes per value, and sixteen or more in the sort that follows. Instead, each
task serializes the rows for one target partition into a Parquet block (the ``parcel`` column), which is a third of the
size. The partition count is derived from the row count, so each partition fits in memory regardless of the session's
shuffle partition setting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Below this row count, the overhead of the Python round trip outweighs the savings.
BULK_ROWS = 1_000_000
BROADCAST_ROWS = 1_000_000
ROWS_PER_JOIN = 800_000
_PACK_BATCH_ROWS = 500_000
# With more target partitions than this, blocks would hold too few rows to reduce the shuffle size.
_MAX_TASKS = _PACK_BATCH_ROWS // 200
_ENCODINGS = ("PLAIN", "DELTA_BINARY_PACKED", "BYTE_STREAM_SPLIT")
_ENCODING_SAMPLE_ROWS = 4000


def repartition_by_id(
    df: DataFrame, n_partitions: int, partition_col: str, n_rows: int
) -> DataFrame:
    """Repartition like ``df.repartitionById``, using a compressed shuffle if the estimated ``n_rows`` is large."""
    if n_rows < BULK_ROWS or n_partitions > _MAX_TASKS:
        return df.repartitionById(n_partitions, partition_col)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from _deserialize_blocks(batch["parcel"]).to_batches(10_000)

    return _pack_and_shuffle(df, n_partitions, partition_col).mapInArrow(
        unpack, df.schema.toNullable()
    )


def left_join(
    df: DataFrame, parent: DataFrame, key: str, source: DataFrame, n_parents: int
) -> DataFrame:
    """Left join ``df`` to a narrow ``parent`` table of about ``n_parents`` rows on an integer join key.

    ``source`` must have the same keys as ``df`` and be cheap to scan. It is used to count rows per bucket and detect
    skew. A bucket with a hot key is salted across several partitions, and its parent rows are replicated to each.
    """
    if n_parents <= BROADCAST_ROWS:
        return df.join(F.broadcast(parent), key, "left")
    n_buckets = max(
        (source.count() + n_parents) // ROWS_PER_JOIN,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if n_buckets > _MAX_TASKS:
        return df.join(parent, key, "left")
    # Assign adjacent keys to the same bucket, because they compress better together.
    bucket = F.pmod(
        F.hash(F.shiftright(F.col(key).cast("bigint"), 12)), F.lit(n_buckets)
    )
    bucket_sizes = dict(source.groupBy(bucket).count().collect())
    salt_counts = [
        bucket_sizes.get(bucket_id, 0) // ROWS_PER_JOIN + 1
        for bucket_id in range(n_buckets)
    ]
    offset = _array_literal(accumulate(salt_counts, initial=0))[bucket]
    n_salts = _array_literal(salt_counts)[bucket]
    salt = F.when(n_salts > 1, F.pmod(F.hash(*df.columns), n_salts)).otherwise(0)
    sides = (
        df.withColumn("_task", offset + salt),
        parent.dropna(subset=key).withColumn(
            "_task", F.explode(F.sequence(offset, offset + n_salts - 1))
        ),
    )
    schema = df.join(parent, key, "left").schema.toNullable()
    empty_parents = sides[1].limit(0).toArrow()

    def join_partition(children: pa.Table, parents: pa.Table) -> pa.Table:
        if not children.num_rows:
            return pa.table({})
        children, parents = _deserialize_blocks(children["parcel"]), (
            _deserialize_blocks(parents["parcel"])
            if parents.num_rows
            else empty_parents
        )
        children, parents = (
            side.append_column("_key", side[key].cast(pa.int64()))
            for side in (children, parents)
        )
        joined = children.join(
            parents.drop(["_task", key]),
            "_key",
            join_type="left outer",
            use_threads=False,
        )
        return pa.Table.from_batches(
            joined.select(schema.names).sort_by(key).to_batches(10_000)
        )

    left, right = (
        _pack_and_shuffle(side, sum(salt_counts), "_task").groupBy("_task")
        for side in sides
    )
    return left.cogroup(right).applyInArrow(join_partition, schema)


def sum_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Group by ``keys`` and sum the remaining columns, which must be integers or decimals.

    ``n_rows`` is the estimated input row count. Each task pre-aggregates its rows before the shuffle. The compressed
    shuffle partitions and sorts the result by the first key, so no single value of that key may have too many groups.
    """
    sums = df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in keys)
    )
    n_partitions = max(
        n_rows // ROWS_PER_JOIN, df.sparkSession.sparkContext.defaultParallelism
    )
    if n_rows < BULK_ROWS or n_partitions > _MAX_TASKS:
        return sums
    schema = sums.schema.toNullable()
    agg_schema = to_arrow_schema(schema).insert(0, pa.field("_task", pa.int32()))

    def sum_groups(table: pa.Table) -> pa.Table:
        groups = (
            table.select(agg_schema.names)
            .cast(agg_schema)
            .group_by(["_task", *keys], use_threads=False)
        )
        totals = groups.aggregate([(name, "sum") for name in schema.names[len(keys) :]])
        return totals.rename_columns(agg_schema.names).cast(agg_schema).sort_by(keys[0])

    def merge_partial_sums(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            sum_groups(_deserialize_blocks(blocks["parcel"]))
            .drop("_task")
            .to_batches(10_000)
        )

    with_partition_id = df.withColumn(
        "_task", F.pmod(F.hash(keys[0]), F.lit(n_partitions))
    )
    return (
        _pack_and_shuffle(with_partition_id, n_partitions, "_task", sum_groups)
        .groupBy("_task")
        .applyInArrow(merge_partial_sums, schema)
    )


def _pack_and_shuffle(
    df: DataFrame,
    n_partitions: int,
    partition_col: str,
    combiner: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Apply the map-side ``combiner``, pack the rows into Parquet blocks and shuffle them by ``partition_col``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(combiner, _coalesce_batches(batches)):
            table = table.take(
                np.argsort(table[partition_col].to_numpy(), kind="stable")
            )
            partition_ids, starts = np.unique(
                table[partition_col].to_numpy(), return_index=True
            )
            encodings = _choose_encodings(table)
            blocks = [
                _serialize_block(table[start:stop], encodings)
                for start, stop in pairwise([*starts, len(table)])
            ]
            yield pa.record_batch(
                {partition_col: partition_ids.astype(np.int32), "parcel": blocks}
            )

    return df.mapInArrow(pack, f"{partition_col} int, parcel binary").repartitionById(
        n_partitions, partition_col
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (n_buffered_rows := n_buffered_rows + len(batch)) >= _PACK_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _choose_encodings(table: pa.Table) -> dict[str, str]:
    """Choose the most compact Parquet encoding for each integer, timestamp or decimal column from its first rows."""

    def choose_encoding(name: str) -> str:
        sample = table.select([name])[:_ENCODING_SAMPLE_ROWS]
        dtype = table[name].type
        # High-precision decimals are stored as byte arrays whose leading bytes rarely vary.
        if pa.types.is_decimal(dtype) and dtype.precision > 18:
            return "BYTE_STREAM_SPLIT"
        return min(
            _ENCODINGS,
            key=lambda encoding: len(_serialize_block(sample, {name: encoding})),
        )

    type_checks = (pa.types.is_integer, pa.types.is_timestamp, pa.types.is_decimal)
    return {
        field.name: choose_encoding(field.name)
        for field in table.schema
        if any(check(field.type) for check in type_checks)
    }


def _serialize_block(table: pa.Table, encodings: dict[str, str]) -> bytes:
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
        "column_encoding": encodings,
    }
    pq.write_table(
        table,
        sink := pa.BufferOutputStream(),
        compression="zstd",
        store_decimal_as_integer=True,
        **options,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Array | pa.ChunkedArray) -> pa.Table:
    files = (pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


def _array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")
