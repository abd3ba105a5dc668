"""Local (single-task) and distributed connected components algorithms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.runtime import materialize


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node ID in their component, given undirected edges ``(src, dst)``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(node, root)`` with ``root < node`` to one edge from each node to its component's smallest node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neighbours are aggregated to their minimum and never collected, so a node may have any degree.
    """
    edges = materialize(edges.distinct())
    while (
        max_roots := (non_star_nodes := _find_non_star_nodes(edges))
        .agg(F.max("n_roots"))
        .first()[0]
    ):
        shortcuts = non_star_nodes.filter("is_root").select(
            F.col("node").alias("root"), "lowest"
        )
        large_star_edges = edges.join(shortcuts, "root", "left").select(
            "node", F.coalesce("lowest", "root").alias("root")
        )
        edges = materialize(large_star_edges)
        # The small-star step is a no-op on a forest.
        if max_roots > 1:
            min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
            relinked_roots = (
                edges.join(min_roots, "node")
                .filter("root != lowest")
                .select("root", "lowest")
            )
            edges = materialize(
                min_roots.union(relinked_roots).toDF("node", "root").distinct()
            )
    return edges


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, or both have a root and are one, with their ``lowest`` root.

    An empty result means that every component is a star. The result is materialized because Spark applies its skew
    join optimization only if neither side comes directly from an aggregation.
    """
    endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (node, root)")
    root_aggs = F.count("root").alias("n_roots"), F.bool_or(F.isnull("root")).alias(
        "is_root"
    )
    nodes = endpoints.groupBy("node").agg(F.min("root").alias("lowest"), *root_aggs)
    return materialize(nodes.filter("n_roots + int(is_root) > 1"))
