"""Text batches backed by a single byte array, word tokenization, and two helpers that run batch kernels on Spark."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import GOLDEN_RATIO_64, mix64, batch_ranges, ranges

# Intermediate arrays are tens of times larger than the text, so tasks process batches in slices of this size.
SLICE_BYTES = 1 << 20
SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the separators to spaces."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    string.whitespace + string.punctuation
)


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        full_batch = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return full_batch.between(column.offset, column.offset + len(column))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()

    def between(self, start: int, stop: int) -> TextBatch:
        offsets = self.offsets[start : stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, slice_bytes: int = SLICE_BYTES) -> Iterator[TextBatch]:
        return (
            self.between(start, stop)
            for start, stop in batch_ranges(self.offsets, slice_bytes)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points_before(self, row: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the text at ``row``."""
        start = self.offsets[row]
        continuations = np.flatnonzero(
            self.data[start : self.offsets[row + 1]] >> 6 == 2
        )
        return positions - start - np.searchsorted(continuations, positions - start)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal runs of true values in ``mask``. Runs never cross text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def translate(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, table: bytes = WHITESPACE_SPLIT_TABLE) -> WordSpans:
        normalized = self.translate(table)
        starts, ends = self.runs(normalized != SPACE)
        return WordSpans(
            normalized, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class WordSpans:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` has the words ``offsets[i] .. offsets[i + 1] - 1``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def ngram_hashes(self, width: int, hashes: np.ndarray | None = None) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text.

        Uses a polynomial rolling hash over the word ``hashes``. Prefix sums make the cost independent of ``width``.
        """
        word_hashes = self.hashes() if hashes is None else hashes
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.full(len(word_hashes), _GOLDEN_RATIO_64_INVERSE).cumprod(),
            out=prefix_sums[1:],
        )
        stops = np.minimum(
            np.arange(width, width + len(word_hashes)),
            np.repeat(self.offsets[1:], np.diff(self.offsets)),
        )
        return mix64(
            (prefix_sums[stops] - prefix_sums[:-1])
            * np.full(len(word_hashes) + width - 1, GOLDEN_RATIO_64).cumprod()[
                width - 1 :
            ]
        )


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_indices] - 1) // 8
    parents = np.repeat(long_indices, n_tail_blocks)
    byte_offsets = 8 * ranges(np.ones_like(n_tail_blocks), n_tail_blocks)
    tail_blocks = (
        blocks[starts[parents] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[parents] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        parents,
        mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes)


def to_valid_utf8(text: Column | str = "text") -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def map_texts(
    kernel: Callable[[TextBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to slices of the ``text`` column as an Arrow UDF. The kernel must return one value per text."""

    def evaluate(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from map(kernel, TextBatch.of(column).slices(slice_bytes))
            # Python workers are reused and would otherwise retain the peak memory of every operator they have run.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(evaluate, return_type)(to_valid_utf8())


def compute_text_histogram(
    docs: DataFrame, kernel: Callable[[TextBatch], np.ndarray], n_bins: int
) -> np.ndarray:
    """Count how often ``kernel`` emits each of ``n_bins`` bin indices across all texts. Only the totals are collected."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bins, np.int64)
        for batch in batches:
            for texts in TextBatch.of(batch["text"]).slices():
                counts += np.bincount(kernel(texts), minlength=n_bins)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"slot": nonzero_bins, "n": counts[nonzero_bins]})

    partial_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), n_bins
    ).astype(float)
