"""Signature trees over a tile of sets, and a dual-tree traversal that finds similar set pairs.

Each node stores the bitwise OR of the token bitmaps in its subtree and their minimum and maximum set sizes. The number
of bits two nodes share is an upper bound on the overlap of any two sets below them, so a node pair is pruned if that
bound is too low even for its smallest sets. Bits are assigned per tile pair, one for each token present on both sides,
so there are no collisions and the bound equals the exact overlap at the leaves.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from patronage.llm.arrays import offsets_to_parent_indices

FAN_OUT = 4
_BITMAP_BATCH_WORDS = 1 << 20


class TreeLevel(NamedTuple):
    """The nodes of one tree level. The children of node ``i`` start at index ``i * FAN_OUT`` in the next level."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def find_similar_sets(
    tokens: np.ndarray, offsets: np.ndarray, n_left: int, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return similar pairs between the first ``n_left`` sets and the rest, or self-join if there are no other sets."""
    sizes = np.diff(offsets)
    is_self_join = n_left == len(sizes)
    bitmaps = _build_bitmaps(tokens, offsets, n_left)
    left = np.argsort(sizes[:n_left])
    right = left if is_self_join else n_left + np.argsort(sizes[n_left:])
    n_leaves = max(len(left), len(right))
    left_tree = build_tree(bitmaps[left], sizes[left], n_leaves)
    right_tree = (
        left_tree
        if is_self_join
        else build_tree(bitmaps[right], sizes[right], n_leaves)
    )
    left_leaves, right_leaves = traverse_trees(left_tree, right_tree, threshold)
    return left[left_leaves], right[right_leaves]


def _build_bitmaps(tokens: np.ndarray, offsets: np.ndarray, n_left: int) -> np.ndarray:
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    left_counts = np.bincount(codes[: offsets[n_left]], minlength=len(token_counts))
    is_shared = (
        token_counts > 1
        if n_left == len(offsets) - 1
        else (left_counts > 0) & (left_counts < token_counts)
    )
    has_bit = is_shared[codes]
    bits = (np.cumsum(is_shared) - 1)[codes[has_bit]]
    width = int(is_shared.sum()) // 64 + 1
    bitmaps = np.zeros((len(offsets) - 1) * width, np.uint64)
    np.add.at(
        bitmaps,
        offsets_to_parent_indices(offsets)[has_bit] * width + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps.reshape(-1, width)


def build_tree(
    bitmaps: np.ndarray, sizes: np.ndarray, n_leaves: int
) -> list[TreeLevel]:
    """Build enough levels for ``n_leaves`` sets, root first. Sorting the sets by size keeps the size ranges narrow."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while FAN_OUT ** (len(levels) - 1) < n_leaves:
        child_starts = np.arange(0, len(levels[0].bitmaps), FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), levels[0])
        levels.insert(
            0,
            TreeLevel(
                *(ufunc.reduceat(values, child_starts) for ufunc, values in reductions)
            ),
        )
    return levels


def traverse_trees(
    left_tree: list[TreeLevel], right_tree: list[TreeLevel], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two trees in lockstep and return the similar leaf pairs. A self-join returns each pair once."""
    is_self_join = left_tree is right_tree
    left_offsets, right_offsets = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = right = np.zeros(1, np.int64)
    for left_level, right_level in zip(left_tree, right_tree, strict=True):
        left = (left[:, None] * FAN_OUT + left_offsets).ravel()
        right = (right[:, None] * FAN_OUT + right_offsets).ravel()
        is_valid = (
            (left < len(left_level.bitmaps))
            & (right < len(right_level.bitmaps))
            & (not is_self_join or left <= right)
        )
        left, right = left[is_valid], right[is_valid]
        min_size_sum = left_level.smallest[left] + right_level.smallest[right]
        overlap = _overlap_upper_bound(left_level, right_level, left, right)
        is_candidate = (
            overlap * threshold.denominator
            >= (min_size_sum - overlap) * threshold.numerator
        )
        left = left[is_candidate]
        right = right[is_candidate]
    return (
        (left[left != right], right[left != right]) if is_self_join else (left, right)
    )


def _overlap_upper_bound(
    left_level: TreeLevel, right_level: TreeLevel, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    overlap = np.minimum(left_level.largest[left], right_level.largest[right])
    batch_size = max(1, _BITMAP_BATCH_WORDS // left_level.bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        shared_bits = (
            left_level.bitmaps[left[batch]] & right_level.bitmaps[right[batch]]
        )
        overlap[batch] = np.minimum(
            overlap[batch], np.bitwise_count(shared_bits).sum(axis=1, dtype=np.int64)
        )
    return overlap
