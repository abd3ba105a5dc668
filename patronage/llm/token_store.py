"""Store a corpus as shards of raw token ids sorted by ``doc_id``, with constant-time lookup by that key.

A store is a folder containing ``shards/`` (see :mod:`patronage.llm.shard_format`) and a Parquet ``manifest/`` that lists
each shard's key range and global token offset. Every task attempt writes to a unique file name, and only attempts that
Spark commits are added to the manifest, so a lost executor cannot corrupt or duplicate a shard. The folder must be on
a file system accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.arrays import make_list_array, batch_ranges
from patronage.llm.shard_format import ShardReader, open_shard, write_shard
from patronage.llm.texts import SLICE_BYTES, TextBatch, to_valid_utf8
from patronage.llm.word_encoder import WordEncoder
from patronage.operators.ordering import running_total
from patronage.runtime import materialize
from patronage.sources.filesystem import SharedPath

SHARD_TEXT_BYTES = 24 << 20
_WRITTEN_SHARD_SCHEMA = "task bigint, number bigint, name string, first_key bigint, last_key bigint, n_docs bigint, n_tokens bigint"
_READ_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write the store to a new folder and return its manifest.

    A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored, ordered by text hash.
    Rows with a null id sort last and can be scanned but not looked up. A new shard starts once the current one reaches
    ``shard_text_bytes``. Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    root = SharedPath(spark, folder)
    if root.children():
        raise FileExistsError(f"{folder} is not empty")
    (root / "shards").make_folder()
    shard_folder = (root / "shards").uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for shard_index, batch in enumerate(
            _rebatch_by_bytes(batches, shard_text_bytes)
        ):
            encoder = encoder or WordEncoder(tokenizer_json)
            token_ids = _append_end_id(encoder.encode(batch["text"]), end_id)
            partition_id = TaskContext.get().partitionId()
            name = f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}"
            id_bytes = (
                2
                if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
                else 4
            )
            write_shard(f"{shard_folder}/{name}", batch["doc_id"], token_ids, id_bytes)
            key_range = (
                pa.array([key.as_py()], pa.int64())
                for key in pc.min_max(batch["doc_id"]).values()
            )
            columns = [
                [partition_id],
                [shard_index],
                [name],
                *key_range,
                [len(batch)],
                [len(token_ids.values)],
            ]
            yield pa.record_batch(columns, _field_names(_WRITTEN_SHARD_SCHEMA))

    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    shards = materialize(
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _WRITTEN_SHARD_SCHEMA)
    )
    with_totals = running_total(shards, ["task", "number"], "n_tokens")
    start = (F.col("running_total") - F.col("n_tokens")).alias("start")
    with_totals.select(
        "name", "first_key", "last_key", "n_docs", "n_tokens", start
    ).write.parquet(str(root / "manifest"))
    return read_manifest(spark, folder)


def _field_names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each one once its text and keys reach ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = TextBatch.of(batch["text"]).offsets[1:] + 8 * np.arange(
                1, len(batch) + 1
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffered = [*buffered, batch[:n_rows]]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            batch = batch[n_rows:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _append_end_id(token_ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = token_ids.offsets.to_numpy()
    return make_list_array(
        offsets + np.arange(len(offsets)),
        np.insert(token_ids.values.to_numpy(), offsets[1:], end_id),
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(str(SharedPath(spark, folder) / "manifest"))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    shard_folder = (SharedPath(spark, folder) / "shards").uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_shard(f"{shard_folder}/{entry['name']}") as shard:
                records, n_keyed, ids = shard.scan()
            keys = pa.array(records["key"], mask=np.arange(len(records)) >= n_keyed)
            packed_ids = TextBatch(
                ids.astype("<u4").view(np.uint8),
                4 * np.append(records["start"], len(ids)),
            )
            columns = [
                keys,
                entry["start"] + records["start"],
                records["n_tokens"],
                packed_ids.to_arrow().cast("binary"),
            ]
            documents = pa.record_batch(columns, _field_names(_READ_SCHEMA))
            yield from (
                documents[start:stop]
                for start, stop in batch_ranges(packed_ids.offsets, 4 * SLICE_BYTES)
            )

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, folder)
        .select("name", "start")
        .repartition(n_partitions)
        .mapInArrow(read_partition, _READ_SCHEMA)
    )


class TokenLookup(ExitStack):
    """Key lookups for a single process, such as a training data loader. Keeps one manifest row per shard in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._folder = (SharedPath(spark, folder) / "shards").uri()
        self._entries = read_manifest(spark, folder).dropna().orderBy("start").collect()
        self._open: dict[str, ShardReader] = {}

    def __getitem__(self, key: int) -> list[np.ndarray]:
        """Return the token ids of each document stored under ``key``, or an empty list if there are none."""
        matches = []
        index = bisect_left(self._entries, key, key=lambda entry: entry.last_key)
        while index < len(self._entries) and self._entries[index].first_key <= key:
            shard = self._shard(self._entries[index].name)
            matches += map(shard.token_ids, shard.find(key))
            index += 1
        return matches

    def _shard(self, name: str) -> ShardReader:
        if name not in self._open:
            self._open[name] = self.enter_context(open_shard(f"{self._folder}/{name}"))
        return self._open[name]
