"""Brute-force reference implementations of algorithms used by the text operators."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def connected_components(
    ids: Sequence[int | None], edges: Sequence[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """For each row, return the minimum ID in its connected component and the row's degree."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            union = components[src] | components[dst]
            for row in union:
                components[row] = union
    degrees = Counter(row for edge in edges for row in edge)
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return [(min_id, degrees[row]) for row, min_id in enumerate(min_ids)]


def edit_distance(left: Sequence, right: Sequence, substitution: int = 1) -> int:
    costs = list(range(len(right) + 1))
    for left_item in left:
        previous, costs = costs, [costs[0] + 1]
        for j, right_item in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous[j + 1] + 1,
                    previous[j] + substitution * (left_item != right_item),
                )
            )
    return costs[-1]


def lcs_length(left: Sequence, right: Sequence) -> int:
    return (len(left) + len(right) - edit_distance(left, right, substitution=2)) // 2
