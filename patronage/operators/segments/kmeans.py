"""K-Means with multiple restarts and values of K, batched so that all runs share the same passes over the data.

One MLlib fit per restart would scan the points on the order of a thousand times per sweep. Instead, each restart is
initialised with k-means++ (Arthur and Vassilvitskii, 2007) from a fixed-size summary of the points. All distinct
restarts then run Lloyd's algorithm together on the full dataset. Each runs to convergence, even if its inertia is far
worse than the others'. Distance bounds skip the distance computations for most points in most passes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.vectors import (
    pairwise_squared_distances,
    squared_distances_to_centres,
    to_matrix,
)
from patronage.operators.segments.bounds import BoundedPasses
from patronage.operators.segments.cloud import Cells, Cloud, Labelling, unpack

SEEDING_CELLS = 512
# A run has converged when its squared centre shifts sum to at most this value, assuming unit variance per axis.
CONVERGENCE_TOLERANCE = 1e-4
MAX_REFINEMENT_ITERATIONS = 300
# Step multiplier for a centre that keeps moving in the same direction. Below 2, a step never increases inertia.
OVER_RELAXATION_FACTOR = 1.8
_ROUNDING_TOLERANCE = 1e-24

log = logging.getLogger(__name__)


class Clustering(NamedTuple):
    """The result of a K-Means run.

    Each point is assigned to the nearest of ``centres``. ``means`` holds the cluster means, falling back to the centre
    for an empty cluster.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float
    n_iterations: int

    @property
    def squared_moves(self) -> np.ndarray:
        return ((self.means - self.centres) ** 2).sum(axis=1)

    @property
    def gain(self) -> float:
        """The reduction in inertia from moving the centres to the cluster means."""
        return float(self.sizes @ self.squared_moves)


def run_kmeans_restarts(
    cloud: Cloud, k_values: Iterable[int], n_starts: int, seed: int = 42
) -> list[tuple[int, Clustering]]:
    """Run ``n_starts`` restarts per K and return ``(k, clustering)`` pairs. Identical initialisations are deduplicated."""
    cells = cloud.cells(cloud.sites(SEEDING_CELLS, seed))[0]
    initial_centres = {}
    for k, restart in product(k_values, range(n_starts)):
        centres = np.unique(
            _init_kmeans_plus_plus(cells, k, np.random.default_rng([seed, k, restart])),
            axis=0,
        )
        initial_centres[k, centres.tobytes()] = centres
    tolerance = max(
        CONVERGENCE_TOLERANCE * cloud.variance / cloud.dimensions,
        _ROUNDING_TOLERANCE * cloud.mean @ cloud.mean,
    )
    runs = _run_lloyd(
        cloud,
        list(initial_centres.values()),
        lambda run: run.squared_moves.sum() <= tolerance,
        OVER_RELAXATION_FACTOR,
    )
    return [(k, run) for (k, _), run in zip(initial_centres, runs)]


def fit_best_clusterings(
    cloud: Cloud, k_values: Iterable[int], n_starts: int, seed: int = 42
) -> dict[int, Clustering]:
    """Return the best of ``n_starts`` restarts for each K: most non-empty clusters first, then lowest inertia.

    The number of clusters never exceeds the number of distinct points.
    """
    runs = run_kmeans_restarts(cloud, k_values, n_starts, seed)
    best_by_k = {}
    for k, run in sorted(
        runs,
        key=lambda pair: (pair[0], -np.count_nonzero(pair[1].sizes), pair[1].inertia),
    ):
        best_by_k.setdefault(k, run)
    return best_by_k


def refine_centres(
    cloud: Cloud,
    centres: Sequence[Sequence[float]],
    tolerance: float = CONVERGENCE_TOLERANCE,
) -> Clustering:
    """Run Lloyd's algorithm from ``centres``.

    Stops when the squared centre shifts sum to at most ``tolerance``, or after ``MAX_REFINEMENT_ITERATIONS``.
    """

    def should_stop(run: Clustering) -> bool:
        return (
            run.squared_moves.sum() <= tolerance
            or run.n_iterations == MAX_REFINEMENT_ITERATIONS
        )

    return _run_lloyd(cloud, [np.array(centres, dtype=float)], should_stop)[0]


def assign_nearest_centre(
    points: DataFrame, point_col: str, centres: Sequence[Iterable[float]]
) -> DataFrame:
    """Add the ``cluster_id`` of the nearest centre and the ``distance`` to it. Ties go to the lowest ID."""
    min_sq_distance = F.array_min("_squares")
    return (
        points.withColumn("_squares", squared_distances_to_centres(point_col, centres))
        .withColumns(
            {
                "cluster_id": (F.array_position("_squares", min_sq_distance) - 1).cast(
                    "int"
                ),
                "distance": F.sqrt(min_sq_distance),
            }
        )
        .drop("_squares")
    )


def with_cluster_labels(
    points: DataFrame, point_col: str, clustering: Clustering
) -> DataFrame:
    """Add ``cluster_id`` and the ``squared_distance`` to the mean of that cluster."""
    sq_distance = squared_distances_to_centres(point_col, clustering.means)[
        F.col("cluster_id")
    ]
    return (
        assign_nearest_centre(points, point_col, clustering.centres)
        .withColumn("squared_distance", sq_distance)
        .drop("distance")
    )


def build_labelling(clusterings: Sequence[Clustering]) -> Labelling:
    all_centres = [clustering.centres for clustering in clusterings]

    def assign_labels(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["point"])
        return np.array(
            [
                pairwise_squared_distances(centres, points).argmin(axis=0)
                for centres in all_centres
            ]
        )

    return Labelling(assign_labels, len(all_centres), max(map(len, all_centres)))


def _run_lloyd(
    cloud: Cloud,
    initial_centres: Sequence[np.ndarray],
    should_stop: Callable[[Clustering], bool],
    relaxation_factor: float = 1.0,
) -> list[Clustering]:
    active_centres, runs, iteration = dict(enumerate(initial_centres)), {}, 0
    with BoundedPasses(cloud) as passes:
        while active_centres:
            iteration += 1
            for (run_id, centres), sums in zip(
                active_centres.items(), passes.totals(active_centres)
            ):
                sizes = sums[:, 0]
                means = np.divide(
                    sums[:, 1:],
                    sizes[:, None],
                    out=centres.copy(),
                    where=sizes[:, None] > 0,
                )
                prev_shift = (
                    runs[run_id].means - runs[run_id].centres if run_id in runs else 0
                )
                same_direction = ((means - centres) * prev_shift).sum(
                    axis=1, keepdims=True
                ) > _ROUNDING_TOLERANCE**0.5 * cloud.variance
                active_centres[run_id] = means + same_direction * (
                    relaxation_factor - 1
                ) * (means - centres)
                runs[run_id] = Clustering(centres, means, sizes, np.nan, iteration)
            active_centres = {
                run_id: centres
                for run_id, centres in active_centres.items()
                if not should_stop(runs[run_id])
            }
    n_naive_distances = cloud.n_distinct * sum(
        len(run.centres) * run.n_iterations for run in runs.values()
    )
    log.info(
        "K-Means: %d passes took %d of %d distances",
        iteration,
        passes.n_distances,
        n_naive_distances,
    )
    return _with_inertia(cloud, list(runs.values()))


def _with_inertia(cloud: Cloud, runs: Sequence[Clustering]) -> list[Clustering]:
    all_centres = [run.centres for run in runs]

    def compute_batch_inertia(batch: pa.RecordBatch) -> np.ndarray:
        points, weights = unpack(batch)
        return np.array(
            [
                pairwise_squared_distances(centres, points).min(axis=0) @ weights
                for centres in all_centres
            ]
        )

    centre_inertias = cloud.passes.sum(compute_batch_inertia, (len(runs),)).tolist()
    return [
        run._replace(inertia=max(inertia - run.gain, 0.0))
        for run, inertia in zip(runs, centre_inertias)
    ]


def _init_kmeans_plus_plus(
    cells: Cells, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose up to ``k`` initial centres with greedy k-means++.

    Each centre after the first is the best of a few candidate cells, sampled in proportion to their current inertia.
    """
    centre_indices = [
        rng.choice(len(cells.weight), p=cells.weight / cells.weight.sum())
    ]
    min_sq_distances = pairwise_squared_distances(
        cells.centroid[centre_indices], cells.centroid
    )[0]
    while len(centre_indices) < k and min_sq_distances.any():
        cell_inertias = cells.weight * min_sq_distances
        candidates = rng.choice(
            len(cell_inertias),
            2 + int(np.log(k)),
            p=cell_inertias / cell_inertias.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances,
            pairwise_squared_distances(cells.centroid[candidates], cells.centroid),
        )
        best_index = np.argmin(candidate_sq_distances @ cells.weight)
        centre_indices.append(candidates[best_index])
        min_sq_distances = candidate_sq_distances[best_index]
    return cells.centroid[centre_indices]
