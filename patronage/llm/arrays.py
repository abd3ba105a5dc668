"""NumPy helpers for text operator tasks: hashing, and ragged arrays stored as flat values with offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_ranges(offsets: np.ndarray, max_elements: int) -> Iterator[tuple[int, int]]:
    """Yield ``[start, stop)`` list index ranges, each covering at most ``max_elements`` elements.

    Lists are never split, so a list that exceeds the limit gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield start, stop
        start = stop


def batch_by_size[Part: Sized](
    parts: Iterable[Part], min_elements: int
) -> Iterator[list[Part]]:
    """Group parts into batches, yielding each as soon as its total length reaches ``min_elements``.

    The final batch may be smaller, and is dropped if all of its parts are empty.
    """
    batch, num_elements = [], 0
    for part in parts:
        batch.append(part)
        num_elements += len(part)
        if num_elements >= min_elements:
            yield batch
            batch, num_elements = [], 0
    if num_elements:
        yield batch


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
