"""Reduce the links found by a similarity join to one row per item, with its connected component and link count.

A cluster of near-duplicates has quadratically many links, so they are aggregated within the task that finds them. Each
task emits one *link summary* per linked node instead: the number of rows the node links to and the smallest node
reachable from it, both local to that task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.components import (
    connected_components,
    local_connected_components,
)
from patronage.runtime import materialize

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize the links ``nodes[left] - nodes[right]``, each listed once. A node represents ``copies`` rows."""
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    labels = local_connected_components(len(nodes), left, right)
    roots = nodes.copy()
    np.minimum.at(roots, labels, nodes)
    has_links = n_links > 0
    columns = {
        "node": nodes,
        "root": roots[labels],
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(
        {name: values[has_links] for name, values in columns.items()}
    )


def assign_components(
    members_df: DataFrame, link_summaries_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and a ``group`` key to rows that have ``node`` and ``copies`` columns.

    Rows that share a node are linked to each other, and a row with a null node has no links. ``component_id`` is the
    smallest ID in the row's component, and is null only if every ID in it is null.
    """
    roots_df = connected_components(
        link_summaries_df.filter("root < node").select("node", "root")
    )
    node_stats_df = materialize(
        link_summaries_df.groupBy("node")
        .agg(F.sum("n_links").alias("found"))
        .join(roots_df, "node", "left")
    )
    n_links = F.coalesce("found", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    passthrough_cols = [
        name for name in members_df.columns if name not in ("node", "copies")
    ]
    grouped_df = members_df.join(node_stats_df, "node", "left")
    grouped_df = materialize(
        grouped_df.select(
            *passthrough_cols,
            n_links.alias("n_links"),
            F.coalesce("root", "node").alias("group"),
        )
    )
    component_ids_df = materialize(
        grouped_df.filter("n_links > 0")
        .groupBy("group")
        .agg(F.min(id_column).alias("component_id"))
    )
    return grouped_df.join(component_ids_df, "group", "left").withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
