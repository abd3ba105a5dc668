"""Points as ``array<double>`` columns: expressions on them, and their passage to and from NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(point: str, direction: Iterable[float]) -> Column:
    return F.expr(
        " + ".join(
            f"{point}[{axis}] * {_double_literal(value)}"
            for axis, value in enumerate(direction)
        )
    )


def squared_distance(point: str, centre: Iterable[float]) -> Column:
    gaps = (
        f"({point}[{axis}] - {_double_literal(value)})"
        for axis, value in enumerate(centre)
    )
    return F.expr(" + ".join(f"{gap} * {gap}" for gap in gaps))


def squared_distances_to_centres(
    point: str, centres: Sequence[Iterable[float]]
) -> Column:
    return F.array(*(squared_distance(point, centre) for centre in centres))


def uniform(seed: int, *columns: Column | str) -> Column:
    """A number in (0, 1) that depends only on the values and the seed, so a retried task draws it again."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix with one row per list."""
    whole = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return whole.flatten().to_numpy().reshape(len(whole), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def pairwise_squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances from a block of points to a few others, from differences so that equal points give 0."""
    squares = np.zeros((len(points), len(others)))
    for mine, theirs in zip(
        np.ascontiguousarray(points.T), np.ascontiguousarray(others.T)
    ):
        gaps = np.subtract.outer(mine, theirs)
        squares += np.square(gaps, out=gaps)
    return squares


def row_block_slices(n_rows: int, n_columns: int, cells: int = 1 << 16) -> list[slice]:
    """Row ranges that keep a matrix of ``n_columns`` within the processor's cache."""
    step = max(cells // max(n_columns, 1), 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Column sums of ``values`` for each label."""
    return np.column_stack(
        [np.bincount(labels, column, minlength=n_labels) for column in values.T]
    )


def _double_literal(value: float) -> str:
    return f"({float(value)!r}D)"
