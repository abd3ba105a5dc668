"""The per-task part of an exact inner product search, based on L2AP (Anastasiu and Karypis, 2014).

Dimensions are sorted by weight and grouped into a few *bands*, each with one posting list. Vectors are stored as
integer-valued arrays of shape ``(vector, band, dimension)``.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronage.llm.arrays import ranges

N_BANDS = 8
PROBES_AT_ONCE = 4096
# An unfilled window's threshold decays by this factor per round, then drops to its lower bound after this many rounds.
LOWERING, GRADUAL_ROUNDS = 0.8, 8
# Bounds are relaxed by this fraction of the product of the norms, so rounding errors can add work but never drop a match.
_TOLERANCE = 1e-9


class ScoredPairs(NamedTuple):
    """Scored vector pairs. ``owners`` identifies the indexed vector or one of its windows, and ``probes`` the other vector."""

    owners: np.ndarray
    probes: np.ndarray
    scores: np.ndarray

    def at(self, selection: np.ndarray) -> ScoredPairs:
        return ScoredPairs(*(column[selection] for column in self))


def split_into_bands(*sides: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad integer lists into a common band layout. Uses float64 only if all inner products stay exact, else int64."""
    lengths = [side.value_lengths().to_numpy().astype(np.int64) for side in sides]
    width = (
        max(-(-max(side_lengths.max() for side_lengths in lengths) // N_BANDS), 1)
        * N_BANDS
    )
    matrices = [np.zeros((len(side), width)) for side in sides]
    for matrix, side, side_lengths in zip(matrices, sides, lengths):
        matrix.ravel()[
            ranges(np.arange(len(side)) * width, side_lengths)
        ] = side.flatten().to_numpy()
    order = np.argsort(
        -np.prod([np.square(matrix).mean(axis=0) for matrix in matrices], axis=0),
        stable=True,
    )
    fits_float64 = max(np.vecdot(matrix, matrix).max() for matrix in matrices) < 2.0**52
    dtype = np.float64 if fits_float64 else np.int64
    return [
        matrix.take(order, axis=1).astype(dtype).reshape(len(matrix), N_BANDS, -1)
        for matrix in matrices
    ]


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return, for each vector, the L2 norm of the suffix starting at each band, followed by a zero."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=2)
    return np.sqrt(
        np.pad(squared_norms, ((0, 0), (0, 1)))[:, ::-1].cumsum(axis=1)[:, ::-1]
    )


class ThresholdIndex:
    """An inverted index with a score threshold per vector, for probes whose norm is at most ``max_probe_norm``.

    Trailing bands that cannot reach a vector's threshold on their own are not indexed. ``depths`` counts the indexed bands.
    """

    def __init__(
        self, vectors: np.ndarray, thresholds: np.ndarray, max_probe_norm: float
    ):
        self._vectors = vectors
        self._thresholds = thresholds
        self._norms = suffix_norms(vectors)
        self._least = thresholds - _TOLERANCE * self._norms[:, 0] * max_probe_norm
        is_indexed = self._norms[:, :-1] * max_probe_norm >= self._least[:, None]
        self.depths = is_indexed.sum(axis=1)
        self.postings = [
            np.flatnonzero(band_mask)
            for band_mask in (is_indexed & vectors.any(axis=2)).T
        ]

    def matches(self, probes: np.ndarray, probe_norms: np.ndarray) -> ScoredPairs:
        """Return all pairs that reach the threshold, pruning candidates as soon as their suffix norm bound falls short."""
        partial_scores = np.zeros((len(self._vectors), len(probes)), probes.dtype)
        for band, posting_list in enumerate(self.postings):
            partial_scores[posting_list] += (
                self._vectors[posting_list, band] @ probes[:, band].T
            )
        unindexed_bounds = (
            np.take_along_axis(self._norms, self.depths[:, None], 1)
            * probe_norms.T[self.depths]
        )
        candidate_indices = np.flatnonzero(
            partial_scores + unindexed_bounds >= self._least[:, None]
        )
        pairs = ScoredPairs(
            *np.divmod(candidate_indices, len(probes)),
            partial_scores.ravel()[candidate_indices],
        )
        for band in range(self.depths.min(), N_BANDS):
            pending = np.flatnonzero(self.depths[pairs.owners] <= band)
            pairs.scores[pending] += np.vecdot(
                self._vectors[pairs.owners[pending], band],
                probes[pairs.probes[pending], band],
            )
            next_band = np.maximum(self.depths[pairs.owners], band + 1)
            suffix_bounds = (
                self._norms[pairs.owners, next_band]
                * probe_norms[pairs.probes, next_band]
            )
            pairs = pairs.at(pairs.scores + suffix_bounds >= self._least[pairs.owners])
        pairs = pairs._replace(scores=pairs.scores.astype(np.int64))
        return pairs.at(pairs.scores >= self._thresholds[pairs.owners])


def top_k_per_window(
    queries: np.ndarray,
    bottoms: np.ndarray,
    tops: np.ndarray,
    probes: np.ndarray,
    is_eligible: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> ScoredPairs:
    """Return the top ``size`` eligible probes in each score window, breaking ties by lower probe index.

    ``bottoms`` and ``tops`` are the windows' lower and upper bounds, with one row per query and one column per window.
    Windows are numbered in row-major order. Each threshold starts just below the upper bound and is lowered until the
    window is full. After that, the window's lowest score is the threshold for all remaining probes.
    """
    n_windows = tops.shape[1]
    query_norms = suffix_norms(queries)[:, :1]
    top_k = ScoredPairs(*np.zeros((3, 0), np.int64))
    bottoms = bottoms.copy()
    is_full = np.zeros(tops.shape, bool)
    for start in range(0, len(probes), PROBES_AT_ONCE):
        probe_batch = probes[start : start + PROBES_AT_ONCE]
        probe_norms = suffix_norms(probe_batch)
        upper_bounds = np.minimum(
            tops, (query_norms * probe_norms.max() * (1 + _TOLERANCE)).astype(np.int64)
        )
        for round_no in count():
            is_open = bottoms <= upper_bounds
            if not len(active := np.flatnonzero(is_open.any(axis=1))):
                break
            should_decay = ~is_full & (upper_bounds > 0) & (round_no < GRADUAL_ROUNDS)
            thresholds = np.where(
                should_decay,
                np.maximum((upper_bounds * LOWERING).astype(np.int64), bottoms),
                bottoms,
            )
            min_thresholds = thresholds.min(
                axis=1, where=is_open, initial=np.iinfo(np.int64).max
            )
            pairs = ThresholdIndex(
                queries[active], min_thresholds[active], probe_norms.max()
            ).matches(probe_batch, probe_norms)
            pairs = ScoredPairs(
                active[pairs.owners], start + pairs.probes, pairs.scores
            )
            pairs = pairs.at(is_eligible(pairs.owners, pairs.probes))
            scores = pairs.scores[:, None]
            pair_indices, windows = np.nonzero(
                (thresholds[pairs.owners] <= scores)
                & (scores <= upper_bounds[pairs.owners])
            )
            pairs = pairs.at(pair_indices)._replace(
                owners=pairs.owners[pair_indices] * n_windows + windows
            )
            top_k, kth_best = _top_k_per_owner(
                ScoredPairs(*map(np.concatenate, zip(top_k, pairs))), size
            )
            is_full.flat[kth_best.owners], bottoms.flat[kth_best.owners] = (
                True,
                kth_best.scores,
            )
            upper_bounds = np.minimum(upper_bounds, thresholds - 1)
    return top_k


def _top_k_per_owner(pairs: ScoredPairs, size: int) -> tuple[ScoredPairs, ScoredPairs]:
    """Return the top ``size`` pairs per owner, and the lowest-ranked of them for each owner that has that many."""
    pairs = pairs.at(np.lexsort([pairs.probes, -pairs.scores, pairs.owners]))
    ranks = np.arange(len(pairs.owners)) - np.searchsorted(pairs.owners, pairs.owners)
    return pairs.at(ranks < size), pairs.at(ranks == size - 1)
