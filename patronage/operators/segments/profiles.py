"""Cluster profiling and rule-based segment naming."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.runtime import create_small_df

HIGHEST, LOWEST = -1, 1
CHAMPIONS = "Champions"

# Rules in priority order. Each names the not-yet-named cluster with the highest or lowest value of its metric.
NAMING_RULES = (
    (CHAMPIONS, HIGHEST, "mean_cltv"),
    ("En riesgo de churn", LOWEST, "mean_alive"),
    ("Recurrentes leales", HIGHEST, "mean_orders"),
    ("Nuevos prometedores", HIGHEST, "mean_alive"),
)
DEFAULT_SEGMENT_NAME = "Ocasionales"


class SegmentProfile(NamedTuple):
    """Summary statistics for one cluster. Means are exact fractions, so rounding error cannot create or break ties."""

    cluster_id: int
    cluster_name: str
    n_customers: int
    mean_cltv: Fraction
    mean_orders: Fraction
    mean_alive: Fraction
    mean_margin: Fraction


def profile_segments(clustered_df: DataFrame) -> list[SegmentProfile]:
    """Aggregate lifetime value mart rows into one named profile per ``cluster_id``."""
    metric_cols = (
        "cltv_predicted_12m",
        "num_orders",
        "alive_probability",
        "margin_total",
    )
    cluster_totals = (
        clustered_df.groupBy("cluster_id")
        .agg(F.count("*"), *map(F.sum, metric_cols))
        .collect()
    )
    return name_segments(
        SegmentProfile(
            cluster_id,
            DEFAULT_SEGMENT_NAME,
            size,
            *(Fraction(total or 0) / size for total in totals),
        )
        for cluster_id, size, *totals in cluster_totals
        if cluster_id is not None
    )


def name_segments(
    profiles: Iterable[SegmentProfile],
    rules: Sequence[tuple[str, int, str]] = NAMING_RULES,
    default_name: str = DEFAULT_SEGMENT_NAME,
) -> list[SegmentProfile]:
    """Apply the naming rules and return profiles sorted by descending mean CLTV, then ID. Ties use the same order."""
    sorted_profiles = sorted(
        profiles, key=lambda profile: (-profile.mean_cltv, profile.cluster_id)
    )
    names_by_id = {}
    for name, direction, metric in rules[: len(sorted_profiles)]:
        sort_keys = {
            p.cluster_id: direction * getattr(p, metric)
            for p in sorted_profiles
            if p.cluster_id not in names_by_id
        }
        names_by_id[min(sort_keys, key=sort_keys.get)] = name
    return [
        profile._replace(cluster_name=names_by_id.get(profile.cluster_id, default_name))
        for profile in sorted_profiles
    ]


def with_cluster_names(
    clustered_df: DataFrame, profiles: Iterable[SegmentProfile]
) -> DataFrame:
    """Add ``cluster_name``, which is null for rows without a ``cluster_id``."""
    return clustered_df.withColumn(
        "cluster_name",
        _map_cluster_id({p.cluster_id: p.cluster_name for p in profiles}),
    )


def profiles_to_df(
    spark: SparkSession, profiles: Iterable[SegmentProfile]
) -> DataFrame:
    schema = (
        "cluster_id int, cluster_name string, n_customers bigint, mean_cltv double, mean_orders double, "
        "mean_alive double, mean_margin double"
    )
    return create_small_df(
        spark,
        [(*profile[:3], *map(float, profile[3:])) for profile in profiles],
        schema,
    )


def _map_cluster_id(mapping: Mapping[int, str]) -> Column:
    cases = (
        F.when(F.col("cluster_id") == cluster_id, value)
        for cluster_id, value in mapping.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))
