"""Exact Jaccard similarity self-join of documents on their word shingles, using signature trees.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node gets *blocking keys*: a few of its shingles, chosen so that any two similar sets share a key. Nodes that
   share no key, which is most of them, are pruned.
3. The remaining nodes are partitioned into *tiles* of bounded size that co-locate likely matches. Each tile is one
   signature tree.
4. A join pairs tiles that share a key and have compatible size ranges, and tasks traverse each pair of trees.

Every pair of nodes belongs to exactly one pair of tiles, so no link is counted twice, and a large cluster of near
duplicates is spread over many tasks. Counting its links is still quadratic in its size. When link counts are not
requested, such a cluster is connected first, in linear time, and its internal comparisons are then skipped.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.llm.arrays import (
    make_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    make_struct_array,
)
from patronage.llm.frames import (
    broadcast_if_small,
    materialize_for_join,
    unique_column_name,
)
from patronage.llm.groups import LINK_SUMMARY_SCHEMA, assign_components, summarize_links
from patronage.llm.signature_tree import find_similar_sets
from patronage.llm.texts import TextBatch, map_texts, to_valid_utf8
from patronage.operators.components import connected_components
from patronage.runtime import materialize

SETS_PER_TILE = 256
# Sets with more shingles than this count proportionally more towards a tile's capacity.
_TYPICAL_SHINGLE_COUNT = 512
_SET_PROFILE_SCHEMA = "n_shingles bigint, fingerprint struct<high: bigint, low: bigint>, prefix array<bigint>, n_common bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "The width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are never lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap of a set of this size with a similar set, which is also that set's minimum size."""
        return -(-size * self.ratio.numerator // self.ratio.denominator)

    def promised(self, size: np.ndarray) -> np.ndarray:
        """Return how many of the first common shingles, in hash order, are guaranteed to be in such a set's prefix."""
        return np.minimum(self.least_overlap(size), 8 + size // 25)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links`` for each input row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle width forms a
    single shingle. Null, empty and blank texts have no shingles and match nothing. ``component_id`` is the smallest id
    in the row's connected component, including its own, and ``n_links`` counts the other rows it matches directly.
    Duplicate rows match each other; rows that share only an id, or have a null id, are each compared by their own
    text. Other columns are ignored, and empty input returns an empty result.
    """
    groups = _find_duplicate_groups(
        docs,
        similarity,
        tile_sets,
        _find_all_links if count_links else _find_spanning_links,
    )
    return groups.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Keep all unmatched rows and one row per :func:`jaccard_join` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text. Texts without
    words are always kept, since they match nothing.
    """
    linked = _find_duplicate_groups(
        docs, similarity, tile_sets, _find_spanning_links
    ).filter("n_links > 0")
    min_identity = F.min(F.struct(F.isnull("doc_id"), "identity"))["identity"]
    key_col = unique_column_name(docs)
    linked_keys = materialize_for_join(
        linked.select(F.col("identity").alias(key_col)).distinct()
    )
    representative_keys = materialize_for_join(
        linked.groupBy("group").agg(min_identity.alias(key_col)).select(key_col)
    )
    rows = docs.withColumn(key_col, _row_fingerprint())
    representatives = rows.join(
        representative_keys, key_col, "left_semi"
    ).dropDuplicates([key_col])
    return (
        rows.join(linked_keys, key_col, "left_anti")
        .union(representatives)
        .drop(key_col)
    )


def _row_fingerprint() -> Column:
    """Return a row key that only exact duplicates share, even when ids are null or not unique."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    tile_sets: int,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    rows = docs.select(_row_fingerprint().alias("identity"), "text")
    members = _assign_set_nodes(rows, similarity)
    link_summaries = find_links(
        rows,
        _add_blocking_keys(members.filter("row = node AND n_shingles > 0")),
        similarity,
        tile_sets,
    )
    members = members.select(
        "identity.doc_id", "identity", "n_shingles", "node", "copies"
    )
    return assign_components(members, link_summaries, "doc_id")


def _find_all_links(
    rows: DataFrame, keyed: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    tiled_nodes = _assign_tiles(keyed, tile_sets)
    size_ranges = _tile_size_ranges(tiled_nodes)
    pairs = _filter_tile_pairs_by_size(
        size_ranges.alias("a")
        .join(size_ranges.alias("b"), "key")
        .filter("a.tile < b.tile"),
        similarity,
    )
    return _compare_tiles(
        _build_tiles(rows, tiled_nodes, F.lit(True)), pairs, similarity
    )


def _find_spanning_links(
    rows: DataFrame, keyed: DataFrame, similarity: SimilarityConfig, tile_sets: int
) -> DataFrame:
    """Find a subset of the links that yields the same connected components as the full set.

    When an anchor spans several tiles, an initial pass compares each of them with its first tile only. Any resulting
    component that fills at least half a tile is a *cluster*. It gets its own tiles under a negative anchor, and these
    are compared only with tiles outside the cluster.
    """
    tiled_nodes = _assign_tiles(keyed, tile_sets)
    multi_tile_nodes = tiled_nodes.filter("n_tiles > 1")
    first_tile_pairs = (
        multi_tile_nodes.select("tile", _tile_id(F.lit(0)))
        .toDF("left_tile", "right_tile")
        .distinct()
    )
    tiles = _build_tiles(rows, multi_tile_nodes, F.col("tile") == _tile_id(F.lit(0)))
    initial_links = _compare_tiles(
        tiles, first_tile_pairs.filter("left_tile != right_tile"), similarity
    )

    components = connected_components(
        initial_links.filter("root < node").select("node", "root")
    )
    component_sizes = (
        components.join(multi_tile_nodes, "node")
        .groupBy("root")
        .agg(F.sum(_set_weight()).alias("room"))
    )
    clusters = components.join(
        materialize(component_sizes.filter(F.col("room") >= tile_sets / 2)),
        "root",
        "left_semi",
    )
    regrouped = keyed.join(clusters, "node", "left").withColumn(
        "anchor", F.coalesce(-1 - F.col("root"), "anchor")
    )
    tiled_nodes = _assign_tiles(materialize(regrouped), tile_sets)

    size_ranges = _tile_size_ranges(tiled_nodes)
    cluster_ranges = size_ranges.filter("anchor < 0")
    unclustered_pairs = (
        size_ranges.filter("anchor >= 0")
        .alias("a")
        .join(size_ranges.alias("b"), "key")
        .filter("b.anchor < 0 OR a.tile < b.tile")
    )
    cluster_keys = materialize(
        cluster_ranges.select("key", F.col("anchor").alias("rival")).distinct()
    )
    left_ranges = (
        cluster_ranges.join(cluster_keys, "key").filter("anchor < rival").alias("a")
    )
    cross_cluster_pairs = left_ranges.join(
        cluster_ranges.withColumnRenamed("anchor", "rival").alias("b"), ["key", "rival"]
    )
    pairs = _filter_tile_pairs_by_size(unclustered_pairs, similarity).union(
        _filter_tile_pairs_by_size(cross_cluster_pairs, similarity)
    )
    remaining_links = _compare_tiles(
        _build_tiles(rows, tiled_nodes, F.col("anchor") >= 0), pairs, similarity
    )
    # The initial pass contributes its edges as node-to-root star graphs; its summaries are kept only for the counts.
    return remaining_links.union(components.withColumn("n_links", F.lit(0))).union(
        initial_links.withColumn("root", F.col("node"))
    )


def build_shingle_sets(texts: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a flat array with per-text offsets."""
    words = texts.words()
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = words.ngram_hashes(width)[ranges(words.offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _assign_set_nodes(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Annotate each row with its shingle set's size, prefix, representative ``node`` and number of ``copies``."""

    def compute_profiles(texts: TextBatch) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.width)
        sizes = np.diff(offsets)
        high, low = (
            np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
            for values in (shingles, mix64(shingles))
        )
        prefix_lengths = (
            sizes - similarity.least_overlap(sizes) + similarity.promised(sizes)
        )
        return make_struct_array(
            n_shingles=sizes,
            fingerprint=make_struct_array(high=high, low=low),
            prefix=make_list_array(
                lengths_to_offsets(prefix_lengths),
                shingles.view(np.int64)[ranges(offsets[:-1], prefix_lengths)],
            ),
            n_common=similarity.promised(similarity.least_overlap(sizes)),
        )

    profiled = rows.select(
        "identity", map_texts(compute_profiles, _SET_PROFILE_SCHEMA).alias("profile")
    )
    profiles = materialize(
        profiled.select(
            "identity", "profile.*", F.monotonically_increasing_id().alias("row")
        )
    )
    by_fingerprint = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    duplicate_sets = materialize_for_join(
        by_fingerprint.agg(
            F.min("row").alias("node"), F.count("*").alias("copies")
        ).filter("copies > 1")
    )
    singleton_defaults = {
        "node": F.coalesce("node", "row"),
        "copies": F.coalesce("copies", F.lit(1)),
    }
    return profiles.join(duplicate_sets, "fingerprint", "left").withColumns(
        singleton_defaults
    )


def _add_blocking_keys(nodes: DataFrame) -> DataFrame:
    """Return the nodes that may have a match, with their blocking ``keys`` and ``anchor`` (the smallest node with one).

    The prefixes of similar sets share at least ``n_common`` shingles. A node can therefore drop the ``n_common - 1``
    most frequent shingles of its prefix, which filters out boilerplate, and still keep the rarest shared one.
    """
    postings = nodes.select("node", F.explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"), F.min("node").alias("anchor")
    )
    shared_postings = postings.join(
        materialize(shingle_stats.filter("n_holders > 1")), "shingle"
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("n_holders", "shingle", "anchor"))
    )
    keys = F.slice("shared", 1, (F.size("shared") - F.col("n_common") + 1).cast("int"))
    return materialize(
        shared_postings.groupBy("node")
        .agg(sorted_by_frequency.alias("shared"))
        .join(nodes, "node")
        .filter(F.size("shared") >= F.col("n_common"))
        .withColumns({"keys": keys["shingle"], "anchor": F.array_min(keys["anchor"])})
        .select("node", "copies", "identity", "n_shingles", "keys", "anchor")
    )


def _set_weight() -> Column:
    return F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))


def _tile_id(tile_index: Column) -> Column:
    return F.xxhash64("anchor", tile_index.cast("bigint"))


def _assign_tiles(keyed: DataFrame, tile_sets: int) -> DataFrame:
    """Hash-partition each anchor's nodes into as many tiles as their total weight requires."""
    tile_counts = keyed.groupBy("anchor").agg(
        F.ceil(F.sum(_set_weight()) / tile_sets).alias("n_tiles")
    )
    with_counts = keyed.join(
        materialize(tile_counts.filter("n_tiles > 1")), "anchor", "left"
    ).fillna({"n_tiles": 1})
    return materialize(
        with_counts.withColumn("tile", _tile_id(F.pmod(F.xxhash64("node"), "n_tiles")))
    )


def _tile_size_ranges(tiled_nodes: DataFrame) -> DataFrame:
    """Return the minimum and maximum set size per blocking key and tile."""
    size_bounds = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
        "largest"
    )
    return materialize(
        tiled_nodes.withColumn("key", F.explode("keys"))
        .groupBy("key", "anchor", "tile")
        .agg(*size_bounds)
    )


def _filter_tile_pairs_by_size(
    candidate_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct tile pairs whose size ranges, aliased ``a`` and ``b``, allow a match."""
    numerator, denominator = similarity.ratio.as_integer_ratio()
    sizes_compatible = (
        F.least("a.largest", "b.largest") * denominator
        >= F.greatest("a.smallest", "b.smallest") * numerator
    )
    return (
        candidate_pairs.filter(sizes_compatible)
        .select("a.tile", "b.tile")
        .toDF("left_tile", "right_tile")
        .distinct()
    )


def _build_tiles(
    rows: DataFrame, tiled_nodes: DataFrame, needs_self_join: Column
) -> DataFrame:
    """Collect each tile's texts, which are smaller than their shingle sets, and flag the tiles to self-join."""
    assignments = broadcast_if_small(
        tiled_nodes.select(
            "identity", "node", "copies", "tile", needs_self_join.alias("meets_itself")
        )
    )
    leaves = F.collect_set(F.struct("node", "copies", to_valid_utf8().alias("text")))
    return materialize(
        rows.join(assignments, "identity")
        .groupBy("tile", "meets_itself")
        .agg(leaves.alias("leaves"))
    )


def _compare_tiles(
    tiles: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                compare_pair(left.values, right.values)
                for left, right in zip(batch["left"], batch["right"])
            ]
            if summaries:
                yield pa.concat_batches(summaries)

    def compare_pair(
        left: pa.StructArray, right: pa.StructArray | None
    ) -> pa.RecordBatch:
        nodes, copies, texts = (
            left if right is None else pa.concat_arrays([left, right])
        ).flatten()
        links = find_similar_sets(
            *build_shingle_sets(TextBatch.of(texts), similarity.width),
            len(left),
            similarity.ratio,
        )
        return summarize_links(nodes.to_numpy(), copies.to_numpy(), *links)

    left_tiles, right_tiles = (
        tiles.select("tile", "leaves").toDF(f"{side}_tile", side)
        for side in ("left", "right")
    )
    cross_pairs = (
        pairs.join(left_tiles, "left_tile")
        .join(right_tiles, "right_tile")
        .select("left", "right")
    )
    self_pairs = tiles.filter("meets_itself AND size(leaves) > 1").select(
        F.col("leaves").alias("left")
    )
    return materialize(
        cross_pairs.unionByName(self_pairs, allowMissingColumns=True).mapInArrow(
            compare_batches, LINK_SUMMARY_SCHEMA
        )
    )
