"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The ``n`` keys are hashed into buckets, and each bucket stores one *pilot*: a seed that maps its keys to free slots in
``0 .. n - 1``. The largest buckets are placed first. A single-key bucket encodes its slot directly as a negative pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from patronage.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets


def bucket_count(n_keys: int) -> int:
    return 2 * n_keys // 3 + 1


def bucket_indices(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    return (fingerprints % bucket_count(n_keys)).astype(np.int64)


def slot_indices(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Return each fingerprint's slot, given its bucket's pilot. An unknown key maps to another key's slot."""
    hashed_slots = (
        mix64(fingerprints ^ pilots.astype(np.uint64) * GOLDEN_RATIO_64) % n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit fingerprints to distinct slots."""
    n_keys = len(fingerprints)
    buckets = bucket_indices(fingerprints, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    by_bucket = fingerprints[np.argsort(buckets, kind="stable")]
    starts = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), np.int32)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count(1):
            if not len(pending):
                break
            slots = slot_indices(
                by_bucket[starts[pending, None] + np.arange(size)],
                np.array([pilot]),
                n_keys,
            )
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, first_indices = np.unique(slots[candidates], return_index=True)
            placed = candidates[
                np.bincount(first_indices // size, minlength=len(candidates)) == size
            ]
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending = np.delete(pending, placed)
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
