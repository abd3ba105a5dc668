"""Randomised SVD of a row-partitioned, distributed sparse matrix (Halko, Martinsson and Tropp, 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from patronage.llm.arrays import make_list_array, lengths_to_offsets, make_struct_array

SPARSE_ROW_SCHEMA = "array<struct<column: int, value: float>>"
_OVERSAMPLING = 16
_COLUMNS_PER_BLOCK = 512
# Weight of the previous basis in each pass, so directions outside the matrix's row space keep their random initial values.
_DAMPING = 0.05


class SparseRows(NamedTuple):
    """A sparse matrix of ``n_rows`` rows in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, column: pa.ListArray) -> SparseRows:
        columns, values = column.flatten().flatten()
        return cls(
            pc.list_parent_indices(column).to_numpy(),
            columns.to_numpy(),
            values.to_numpy(),
            len(column),
        )

    def to_arrow(self) -> pa.ListArray:
        entries = make_struct_array(
            column=self.columns.astype(np.int32), value=self.values.astype(np.float32)
        )
        return make_list_array(
            lengths_to_offsets(np.bincount(self.rows, minlength=self.n_rows)), entries
        )

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(
            self.columns.astype(np.min_scalar_type(n_columns)), kind="stable"
        )
        return SparseRows(
            self.columns[order], self.rows[order], self.values[order], n_columns
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        counts = np.bincount(self.rows, minlength=self.n_rows)
        starts = lengths_to_offsets(counts)
        product = np.zeros((self.n_rows, dense.shape[1]), dense.dtype)
        values = self.values.astype(dense.dtype)
        for count in np.unique(counts[counts > 0]):
            row_indices = np.flatnonzero(counts == count)
            for chunk in np.array_split(
                row_indices, -(-len(row_indices) * count // 2048)
            ):
                entries = starts[chunk, None] + np.arange(count)
                product[chunk] = (
                    values[entries][:, None, :] @ dense[self.columns[entries]]
                )[:, 0]
        return product


type RowsOf = Callable[[pa.RecordBatch], Iterable[SparseRows]]


def right_singular_vectors(
    matrix: DataFrame, n_columns: int, rank: int, n_passes: int = 3
) -> np.ndarray:
    """Approximate the top ``rank`` right singular vectors of the sparse rows in ``entries``, returned as columns.

    Each pass multiplies a randomly initialised basis by the matrix and its transpose on the executors. Only the basis,
    whose size is independent of the row count, is collected and re-orthonormalised. The last pass rotates it instead.
    """
    width = min(rank + _OVERSAMPLING, n_columns)
    sketch = np.random.default_rng(0).standard_normal((n_columns, width), np.float32)
    for _ in range(n_passes):
        basis = np.linalg.qr(sketch).Q
        sketch = _multiply_gram(matrix, basis)
    eigenvalues, eigenvectors = np.linalg.eigh((basis.T @ sketch).astype(float))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return basis @ eigenvectors[:, top_indices].astype(np.float32)


def stacked_singular_vectors(
    matrix: DataFrame,
    table: DataFrame,
    extract_rows: RowsOf,
    n_columns: int,
    rank: int,
    n_passes: int = 3,
) -> np.ndarray:
    """Like :func:`right_singular_vectors`, for ``matrix`` (rows of roughly unit norm) stacked with all of ``table``.

    The table may be much larger, so its rows are computed per batch and never materialised. The initial passes run
    power iteration on ``matrix`` only. The last pass covers both inputs, and the vectors are recovered from its product
    with the Nystrom method (Tropp, Yurtsever, Udell and Cevher, 2017), which needs no further pass.
    """
    width = min(rank + _OVERSAMPLING, n_columns)
    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((n_columns, width), np.float32)
    ).Q
    for _ in range(n_passes - 1):
        basis = np.linalg.qr(_multiply_gram(matrix, basis) + _DAMPING * basis).Q
    sketch = (
        _multiply_gram(matrix, basis) + _multiply_gram(table, basis, extract_rows)
    ).astype(float)
    factor = sketch @ _whitening_matrix(basis.T @ sketch)
    return (factor @ _whitening_matrix(factor.T @ factor)[:, :rank]).astype(np.float32)


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the eigenvectors scaled by ``1 / sqrt(eigenvalue)``, largest eigenvalue first, dropping negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])


def _read_sparse_rows(batch: pa.RecordBatch) -> list[SparseRows]:
    return [SparseRows.of(batch["entries"])]


def _multiply_gram(
    matrix: DataFrame, basis: np.ndarray, extract_rows: RowsOf = _read_sparse_rows
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` per partition, then sum the partial products by column block of ``A``."""
    schema = "first bigint, sums binary"

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(basis)
        for batch in batches:
            for rows in extract_rows(batch):
                sums += rows.transposed(len(basis)).times(rows.times(basis))
        for start in range(0, len(sums), _COLUMNS_PER_BLOCK):
            if (block := sums[start : start + _COLUMNS_PER_BLOCK]).any():
                yield pa.record_batch({"first": [start], "sums": [block.tobytes()]})

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(block.as_buffer(), np.float32).astype(float)
            for b in batches
            for block in b["sums"]
        )
        yield pa.record_batch(
            {"first": [key[0].as_py()], "sums": [total.astype(np.float32).tobytes()]}
        )

    product = np.zeros_like(basis)
    for start, sums in (
        matrix.mapInArrow(multiply_partition, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
        .collect()
    ):
        product[start : start + _COLUMNS_PER_BLOCK] = np.frombuffer(
            sums, np.float32
        ).reshape(-1, basis.shape[1])
    return product
