"""File stream ingestion with exactly-once processing of each micro-batch.

Batch handlers run in ``foreachBatch`` and keep their state in warehouse tables. Lines can arrive months late and must
not be dropped, so a watermark could never evict executor state. Within a batch, Spark can also split skewed keys and
choose join strategies by size, which it does not do in a stateful streaming plan.

Writes are idempotent: rows are stored in one partition per batch, and aggregates record the ID of the last batch
applied. After a failure, Spark replays the unfinished batch and any output that already includes it is skipped. The
checkpoint is stored alongside the stream's tables so that they are reset together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.runtime import scratch_scope
from patronage.sources.schemas import SOURCE_SCHEMAS
from patronage.sources.warehouse import Table


class StaleKeysError(RuntimeError):
    """Raised when the tables that supply a running stream's surrogate keys have been reloaded."""


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that receives Parquet files for one source table.

    Without a trigger ``interval``, such as ``"5 minutes"``, the stream processes the available files and stops.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def follow(
        self,
        table: str,
        targets: Sequence[Table],
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start or resume the stream that writes to ``targets``.

        If a reload truncates the targets, the stream fails on its next batch. A restart then reprocesses all files.
        """

        def get_truncation_count() -> int:
            return sum(target.times_emptied() for target in targets)

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            if get_truncation_count() != initial_truncations:
                raise StaleKeysError(
                    f"A reload has emptied {targets[0].name}; restart its stream with the new keys"
                )
            # Set this on the stream's cloned session. Otherwise cached DataFrames keep every shuffle partition,
            # and a small batch is written as hundreds of files.
            batch_df.sparkSession.conf.set(
                "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
            )
            with scratch_scope(self.spark):
                process_batch(batch_df, batch_id)

        initial_truncations = get_truncation_count()
        checkpoint = (
            targets[0].layer.folder
            / "checkpoints"
            / f"{targets[0].name}-{initial_truncations}"
        )
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            reader.parquet(self.folder)
            .writeStream.foreachBatch(run_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", str(checkpoint)).start()
