"""Feature standardisation and principal component analysis (PCA) for buyer segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.vectors import dot
from patronage.operators.lifetime.mart import IS_BUYER
from patronage.runtime import create_small_df

# Columns of the lifetime value mart used as clustering features.
FEATURES = (
    "num_orders",
    "num_units",
    "revenue_total",
    "margin_total",
    "avg_order_value",
    "alive_probability",
    "expected_purchases_12m",
    "cltv_predicted_12m",
)
MIN_BUYERS = 20
EXPLAINED_VARIANCE_THRESHOLD = 0.95

_TIE_TOLERANCE = 1e-12


class TooFewBuyersError(ValueError):
    """Raised when there are too few buyers, or too few distinct buyers, to segment."""


def with_features(
    mart: DataFrame, features: Sequence[str] = FEATURES, min_buyers: int = MIN_BUYERS
) -> DataFrame:
    """Add ``features``, an array of z-scores based on the population standard deviation, or null for non-buyers.

    Null inputs are treated as 0. A feature that is constant across buyers gets a z-score of 0.
    """
    value_exprs = [f"coalesce(cast({name} AS double), 0D)" for name in features]
    stat_exprs = [
        f"struct(avg({v}), if(min({v}) < max({v}), stddev_pop({v}), 0D))"
        for v in value_exprs
    ]
    n_buyers, *stats = mart.filter(IS_BUYER).selectExpr("count(*)", *stat_exprs).first()
    if n_buyers < min_buyers:
        raise TooFewBuyersError(
            f"Segmentation needs at least {min_buyers} buyers, but there are {n_buyers}"
        )
    z_scores = [
        (F.expr(value_expr) - mean) / stddev if stddev else F.lit(0.0)
        for value_expr, (mean, stddev) in zip(value_exprs, stats)
    ]
    return mart.withColumn("features", F.when(F.expr(IS_BUYER), F.array(*z_scores)))


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model.

    ``axes`` holds all principal axes as rows, in descending order of variance. ``variance_ratios`` holds the
    explained variance ratios of the retained components only.
    """

    axes: np.ndarray
    variance_ratios: np.ndarray

    @property
    def kept(self) -> np.ndarray:
        return self.axes[: len(self.variance_ratios)]

    @property
    def dimensions(self) -> int:
        return max(len(self.variance_ratios), 1)

    def scores(self) -> Column:
        """Project ``features`` onto the retained components. With zero variance, all buyers score 0 on a single axis."""
        return F.array(
            *(dot("features", axis) for axis in self.axes[: self.dimensions])
        )

    def plane(self) -> dict[str, Column]:
        """Return the first two component scores as ``pca_x`` and ``pca_y``.

        A score is 0 if its component was not retained, and null for non-buyers.
        """
        pc1, pc2, *_ = np.vstack([self.kept, np.zeros((2, len(self.axes)))])
        return {
            "pca_x": dot("features", pc1) + 0.0,
            "pca_y": dot("features", pc2) + 0.0,
        }

    def frame(
        self, spark: SparkSession, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Return the loadings as a DataFrame with one row per retained component and feature."""
        components = zip(
            self.kept.tolist(),
            self.variance_ratios.tolist(),
            self.variance_ratios.cumsum().tolist(),
        )
        rows = [
            (component, feature, loading, variance_ratio, cumulative_ratio)
            for component, (axis, variance_ratio, cumulative_ratio) in enumerate(
                components, start=1
            )
            for feature, loading in zip(features, axis)
        ]
        schema = "component int, feature string, loading double, variance_ratio double, cumulative_ratio double"
        return create_small_df(spark, rows, schema)


def fit_pca(
    buyers: DataFrame,
    n_features: int = len(FEATURES),
    variance_threshold: float = EXPLAINED_VARIANCE_THRESHOLD,
) -> PrincipalComponents:
    """Fit PCA on the centred ``features`` column.

    Retains the fewest components whose cumulative explained variance ratio exceeds ``variance_threshold``. The
    covariance matrix is computed in a single aggregation. Each eigenvector's sign is chosen so that its
    largest-magnitude loading is positive.
    """
    upper_indices = np.triu_indices(n_features)
    z_scores = buyers.selectExpr(*(f"features[{i}] AS z{i}" for i in range(n_features)))
    covariance = np.zeros((n_features, n_features))
    covariance[upper_indices] = z_scores.selectExpr(
        *(f"coalesce(sum(z{i} * z{j}), 0D)" for i, j in zip(*upper_indices))
    ).first()
    if not covariance.trace():
        return PrincipalComponents(np.eye(n_features), np.empty(0))

    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    variance_ratios = eigenvalues[::-1] / covariance.trace()
    eigenvectors = eigenvectors.T[::-1]
    n_components = min(
        int(np.sum(variance_ratios.cumsum() <= variance_threshold)) + 1, n_features
    )
    max_indices = np.argmax(
        np.abs(eigenvectors)
        >= np.abs(eigenvectors).max(axis=1, keepdims=True) - _TIE_TOLERANCE,
        axis=1,
    )
    signs = np.sign(eigenvectors[np.arange(n_features), max_indices])
    return PrincipalComponents(
        eigenvectors * signs[:, None], variance_ratios[:n_components]
    )
