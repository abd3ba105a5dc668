"""Pack many small entries into a few binary values to reduce shuffle overhead.

Every shuffled row costs about twenty bytes and a pass through the JVM's hash tables, regardless of its payload. A task
with millions of entries instead sorts them by bucket and emits one row per bucket, concatenating each column's bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from patronage.llm.texts import TextBatch


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of entries that are equal in all columns, plus the end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each range of entries delimited by ``offsets`` into one binary value."""
    return (
        TextBatch(
            np.ascontiguousarray(values).view(np.uint8), offsets * values.itemsize
        )
        .to_arrow()
        .cast(pa.binary())
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Unpack a binary column into one flat array of ``dtype`` entries."""
    return TextBatch.of(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    ).data.view(dtype)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        last_run_start = run_offsets(batch[key].to_numpy())[-2]
        if last_run_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
