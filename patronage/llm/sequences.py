"""Bit-parallel comparison of word sequences, encoding dynamic programming columns as Python integer bit vectors."""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _position_bitmasks(sequence: Sequence[Hashable]) -> dict[Hashable, int]:
    masks: dict[Hashable, int] = {}
    for position, item in enumerate(sequence):
        masks[item] = masks.get(item, 0) | 1 << position
    return masks


def common_subsequence_length(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> int:
    """Return the length of the longest common subsequence (Crochemore, Iliopoulos, Pinzon and Reid, 2001)."""
    masks = _position_bitmasks(first)
    full_mask = (1 << len(first)) - 1
    unmatched = full_mask
    for item in second:
        matches = unmatched & masks.get(item, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(first) - unmatched.bit_count()


def edit_distance(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions (Myers, 1999)."""
    masks = _position_bitmasks(first)
    full_mask = (1 << len(first)) - 1
    vert_pos, vert_neg = full_mask, 0
    for item in second:
        matches = masks.get(item, 0)
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()
