"""Saved model parameters, and helpers that score the marts with them without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.lifetime.mart import IS_BUYER, lifetime_mart
from patronage.operators.lifetime.purchases import PurchaseModel
from patronage.operators.lifetime.spend import SpendModel
from patronage.operators.segments.features import (
    TooFewBuyersError,
    fit_pca,
    with_features,
)
from patronage.operators.segments.kmeans import assign_nearest_centre
from patronage.operators.segments.profiles import profile_segments, with_cluster_names
from patronage.plans.views import SourceViews
from patronage.runtime import run_concurrently, materialize

PURCHASE_MODEL = PurchaseModel(r=0.6, alpha=70.0, a=0.4, b=3.0)
SPEND_MODEL = SpendModel(p=6.0, q=3.5, v=20.0)

# Segment centroids indexed by cluster id, as z-scores in clustering feature order.
SEGMENT_CENTRES = (
    (-0.3, -0.3, -0.3, -0.3, -0.3, 0.6, -0.1, -0.2),
    (-0.1, -0.1, -0.1, -0.1, -0.1, -1.4, -0.5, -0.3),
    (4.0, 4.0, 4.0, 4.0, 0.0, 0.5, 3.5, 3.5),
    (-0.4, -0.3, -0.2, -0.2, 2.5, 0.2, -0.3, -0.2),
    (1.2, 1.0, 1.0, 1.0, 0.0, 0.6, 1.5, 1.3),
)


def score_lifetime_mart(
    views: SourceViews, named: bool = False, keyed: bool = False
) -> DataFrame:
    """Build the lifetime value mart using the saved purchase and spend models."""
    return lifetime_mart(views.customer_base(named, keyed), PURCHASE_MODEL, SPEND_MODEL)


def build_buyer_features(views: SourceViews) -> DataFrame:
    """Return the buyers in the scored lifetime value mart with a ``features`` column."""
    return with_features(materialize(score_lifetime_mart(views).filter(IS_BUYER)))


def with_cluster_id(mart: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of the nearest saved centroid to each row. It is null for non-buyers."""
    return assign_nearest_centre(
        with_features(materialize(mart)), "features", SEGMENT_CENTRES
    )


def try_assign_segments(mart: DataFrame) -> DataFrame:
    """Apply ``assign_segments``, falling back to a null ``cluster_name`` if there are too few buyers to segment."""
    try:
        return assign_segments(mart)
    except TooFewBuyersError:
        return mart.withColumn("cluster_name", F.lit(None).cast("string"))


def assign_segments(mart: DataFrame, with_plane: bool = False) -> DataFrame:
    """Add the cluster id and name of the nearest saved centroid, plus ``pca_x`` and ``pca_y`` if ``with_plane`` is set."""
    clustered_df = with_cluster_id(mart)
    if not with_plane:
        return with_cluster_names(clustered_df, profile_segments(clustered_df))
    profiles, components = run_concurrently(
        mart.sparkSession,
        lambda: profile_segments(clustered_df),
        lambda: fit_pca(clustered_df),
    )
    return with_cluster_names(clustered_df, profiles).withColumns(components.plane())
