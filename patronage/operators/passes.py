"""Aggregation for iterative model fitting: each task computes a small array of partial sums, which are then merged."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import cached

MAX_PARTIALS_COLLECTED = 64


class IterativeAggregator:
    """Repeatedly aggregates a cached DataFrame, with different parameters on each iteration."""

    def __init__(self, rows: DataFrame, max_partials: int = MAX_PARTIALS_COLLECTED):
        self.rows = rows
        self._add_on_cluster = rows.rdd.getNumPartitions() > max_partials

    def sum(
        self, kernel: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``kernel(batch)``, an array of the given shape, over all Arrow batches."""

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (kernel(batch) for batch in batches if batch.num_rows), np.zeros(shape)
            ).ravel()
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"slot": indices, "value": sums[indices]})

        partials = self.rows.mapInArrow(
            compute_partial_sums, "slot bigint, value double"
        )
        if self._add_on_cluster:
            partials = partials.groupBy("slot").agg(F.sum("value").alias("value"))
        collected = partials.toArrow()
        indices = collected["slot"].to_numpy()
        values = collected["value"].to_numpy()
        return (
            np.bincount(indices, values, minlength=np.prod(shape))
            .astype(float)
            .reshape(shape)
        )


@contextmanager
def passes_over(rows: DataFrame) -> Iterator[IterativeAggregator]:
    with cached(rows):
        yield IterativeAggregator(rows)
