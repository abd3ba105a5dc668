"""Brute-force reference implementations of the models and metrics, written from their definitions for small inputs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

lgamma = np.vectorize(math.lgamma)


def purchase_log_likelihood(parameters, x, t, age):
    r, alpha, a, b = parameters
    log_beta_ratio = lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x)
    log_prefactor = lgamma(r + x) - lgamma(r) + r * np.log(alpha) + log_beta_ratio
    log_dropout = np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + t)
    return log_prefactor + np.logaddexp(
        -(r + x) * np.log(alpha + age), np.where(x > 0, log_dropout, -np.inf)
    )


def spend_log_likelihood(parameters, x, m):
    p, q, v = parameters
    log_prefactor = lgamma(p * x + q) - lgamma(p * x) - lgamma(q) + q * np.log(v)
    return (
        log_prefactor
        + (p * x - 1) * np.log(m)
        + p * x * np.log(x)
        - (p * x + q) * np.log(x * m + v)
    )


def alive_probability(parameters, x, t, age):
    r, alpha, a, b = parameters
    return np.where(
        x > 0,
        1
        / (
            1
            + a / (b + np.maximum(x - 1, 0)) * ((alpha + age) / (alpha + t)) ** (r + x)
        ),
        1,
    )


def expected_purchases(parameters, x, t, age, days, n_terms=1500):
    r, alpha, a, b = parameters
    c, z = a + b + x - 1, days / (alpha + age + days)
    term = series = (1 - z) ** (r + x)
    for j in range(n_terms):
        term = term * (r + x + j) * (b + x + j) * z / ((c + j) * (j + 1))
        series = series + term
    return alive_probability(parameters, x, t, age) * c / (a - 1) * (1 - series)


def lifetime_value(purchase_parameters, spend_parameters, x, t, age, m):
    p, q, v = spend_parameters
    monthly_purchases = np.diff(
        [
            expected_purchases(purchase_parameters, x, t, age, 30 * month)
            for month in range(13)
        ],
        axis=0,
    )
    value = (
        p
        * (v + x * m)
        / (p * x + q - 1)
        * (1.01 ** -np.arange(1, 13) @ monthly_purchases)
    )
    return np.where((x > 0) & (m > 0), value, 0)


def minimize_nelder_mead(
    objective: Callable[[np.ndarray], float], n_parameters: int
) -> tuple[np.ndarray, float]:
    """Minimize ``objective`` over positive parameters using the derivative-free Nelder-Mead simplex method."""

    def make_vertex(point):
        return objective(np.exp(point)), point

    simplex = [
        make_vertex(point)
        for point in np.vstack([np.zeros(n_parameters), -np.eye(n_parameters)])
    ]
    for _ in range(2000):
        simplex.sort(key=lambda vertex: vertex[0])
        (best_value, best), (worst_value, worst) = simplex[0], simplex[-1]
        if worst_value - best_value < 1e-13:
            break
        centroid = np.mean([point for _, point in simplex[:-1]], axis=0)
        candidate = make_vertex(2 * centroid - worst)
        if candidate[0] < best_value:
            candidate = min(
                candidate,
                make_vertex(3 * centroid - 2 * worst),
                key=lambda vertex: vertex[0],
            )
        elif candidate[0] >= simplex[-2][0]:
            candidate = make_vertex((centroid + worst) / 2)
        simplex = (
            [*simplex[:-1], candidate]
            if candidate[0] < worst_value
            else [make_vertex((best + point) / 2) for _, point in simplex]
        )
    return np.exp(best), best_value


def purchase_objective(parameters, x, t, age, penalizer=0.001):
    time_scale = max(age.max(), 1)
    scaled = np.asarray(parameters) / [1, time_scale, 1, 1]
    return (
        penalizer * scaled @ scaled
        - purchase_log_likelihood(scaled, x, t / time_scale, age / time_scale).mean()
    )


def fit_purchases(x, t, age):
    scale_factors = np.array([1, max(age.max(), 1), 1, 1])
    scaled, objective = minimize_nelder_mead(
        lambda parameters: purchase_objective(parameters * scale_factors, x, t, age), 4
    )
    return scaled * scale_factors, objective


def fit_spend(x, m):
    x, m = x[(x > 0) & (m > 0)], m[(x > 0) & (m > 0)]
    return minimize_nelder_mead(
        lambda theta: 0.001 * theta @ theta - spend_log_likelihood(theta, x, m).mean(),
        3,
    )


def pairwise_distances(points, other_points=None):
    other_points = points if other_points is None else other_points
    return np.sqrt(
        sum(
            (left[:, None] - right) ** 2
            for left, right in zip(points.T, other_points.T)
        )
    )


def principal_axes(points):
    """Return the principal components that explain 95% of the variance and their variance ratios, using SVD."""
    _, singular_values, axes = np.linalg.svd(points, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = np.argmax(variance_ratios.cumsum() > 0.95) + 1
    return (
        np.array(
            [
                axis * np.sign(axis[np.abs(axis).argmax()])
                for axis in axes[:n_components]
            ]
        ),
        variance_ratios[:n_components],
    )


def run_lloyd(points, centroids, tolerance=0.0):
    """Run Lloyd's k-means algorithm and return the final centroids and the number of iterations."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        means = np.array(
            [
                points[labels == c].mean(axis=0) if c in labels else centroids[c]
                for c in range(len(centroids))
            ]
        )
        centroids, squared_shift = means, ((means - centroids) ** 2).sum()
        if squared_shift <= tolerance:
            break
    return centroids, iteration


def find_min_inertia(points, k, n_starts):
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(n_starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            squared_distances = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=squared_distances / squared_distances.sum()),
                ]
            )
        min_inertia = min(
            min_inertia,
            (
                pairwise_distances(points, run_lloyd(points, centroids)[0]).min(axis=1)
                ** 2
            ).sum(),
        )
    return min_inertia


def silhouette_score(points, labels):
    distances, scores = pairwise_distances(points), []
    for row, label in zip(distances, labels):
        n_peers = (labels == label).sum() - 1
        intra_distance = row[labels == label].sum() / max(n_peers, 1)
        inter_distance = min(
            row[labels == other].mean() for other in np.unique(labels) if other != label
        )
        scores.append(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance)
            if n_peers and max(intra_distance, inter_distance)
            else 0
        )
    return np.mean(scores)


def find_nearest_neighbors(points, k=15):
    """Return the indices and distances of each point's ``k`` nearest neighbors, excluding the point itself."""
    distances = pairwise_distances(points)
    np.fill_diagonal(distances, np.inf)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def neighbor_weights(distances):
    """Return a point's edge weights for neighbors at the given ``distances``, finding the bandwidth by bisection."""
    shifted_distances = np.maximum(
        distances - min(distances[distances > 0], default=0), 0
    )
    if (shifted_distances == 0).sum() >= 4:
        return (shifted_distances == 0).astype(float)
    low, high = 1e-15, 1e6
    for _ in range(60):
        middle = math.sqrt(low * high)
        low, high = (
            (middle, high)
            if np.exp(-shifted_distances / middle).sum() < math.log2(15)
            else (low, middle)
        )
    return np.exp(-shifted_distances / low)


def embedding_quality(points, embedding, k=15):
    """Return an embedding's trustworthiness and its mean recall of the true ``k`` nearest neighbors."""
    n = len(points)
    ranks = np.argsort(find_nearest_neighbors(points, n)[0], axis=1) + 1
    neighbor_ranks = np.take_along_axis(
        ranks, find_nearest_neighbors(embedding, k)[0], axis=1
    )
    return (
        1 - 2 * np.maximum(neighbor_ranks - k, 0).sum() / (n * k * (2 * n - 3 * k - 1)),
        (neighbor_ranks <= k).mean(),
    )
