"""Mixing sources to target weights, in built-in expressions only.

1. Every document is measured and given a random key, a hash of its id and text. Only these few numbers are shuffled.
2. The sources share the wanted number of words by weight. What a source cannot supply goes to the others.
3. A range sort orders each source by key, across as many tasks as it fills. Sums within each task, shifted by the
   totals of the tasks before it, give every document the number of words that precede it in its source.
4. A source is taken whole as often as that fits into its budget. The last epoch is cut at the exact word.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.texts import to_valid_utf8
from patronage.operators.ordering import (
    with_global_row_number,
    repartition_by_slice,
    materialize_sorted_slices,
)
from patronage.runtime import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Takes one row per ``source`` with its ``source_size``, and adds a ``weight``.
type Weighing = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``share`` times as many words as the corpus, and repeats no source more than ``max_epochs`` times."""

    weigh: Weighing
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.share >= 0 and self.max_epochs >= 1):
            raise ValueError(
                "The share must not be negative, and one epoch at least must be allowed"
            )


def weights_by_name(weights: Mapping[str | None, float]) -> Weighing:
    """Weights by the name of the source. Any other source weighs nothing."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(*weights: float) -> Weighing:
    """The given weights over and over, along the sources in the order of their code points, with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = with_global_row_number(
            sources, [F.asc_nulls_last("source")], "weight"
        )
        return numbered.withColumn(
            "weight",
            F.lit(list(map(float, weights)))[(F.col("weight") - 1) % len(weights)],
        )

    return weigh


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per row of ``(doc_id, source, text)``, with the number of its words that the mix has ``taken``.

    The other columns are ``doc_id``, ``source``, ``text_hash``, the row's ``size`` in words, and its source's
    ``source_size`` and ``target``. The words taken from a source are its target, rounded to a whole number.

    Words are split at ASCII white space. A null, empty or blank text has size 0 and gives nothing, and a text of any
    length is counted whole. Null is a source like any other, and a null or negative weight counts as 0. Repeated rows
    and rows with null or shared ids each take part on their own. The result depends on the rows and the seed, and not
    on their order or partitioning. Other columns are ignored, and an empty table gives an empty result.
    """
    size = (
        F.regexp_count(to_valid_utf8(), F.lit(f"[^{_WHITESPACE_CHARS}]+"))
        .cast("bigint")
        .alias("size")
    )
    measured = materialize(
        docs.select(
            *_doc_key_columns(), size, F.monotonically_increasing_id().alias("copy")
        )
    )
    key = F.xxhash64(F.lit(recipe.seed), "doc_id", "text_hash")
    slices = materialize_sorted_slices(
        measured, ["origin", key, "doc_id", "text_hash", "copy"]
    )
    parts = materialize(
        slices.groupBy("_slice", "origin").agg(F.sum("size").alias("part_size"))
    )

    sources = parts.groupBy("origin.source").agg(
        F.sum("part_size").alias("source_size")
    )
    targets = compute_source_targets(recipe.weigh(sources), recipe).withColumn(
        "origin", F.struct("source")
    )
    carried = _exclusive_running_sum("part_size", ["origin"], "_slice").alias("carried")
    starts = materialize(
        parts.select("_slice", "origin", carried).join(targets, "origin")
    )

    within = _exclusive_running_sum("size", ["_slice", "origin"], "_row")
    placed = (
        repartition_by_slice(slices)
        .withColumn("within", within)
        .join(starts, ["_slice", "origin"])
    )
    budget = "bigint(round(target))"
    epoch = "greatest(source_size, 1)"
    last_epoch = f"least(greatest({budget} % {epoch} - carried - within, 0), size)"
    taken = f"({budget} div {epoch}) * size + {last_epoch} AS taken"
    return placed.selectExpr(
        "doc_id", "size", "source_size", "target", taken, "source", "text_hash"
    )


def compute_source_targets(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """Replace the ``weight`` of each source by its ``target``: its share by weight, but no more than it can supply.

    Each round sets aside the sources that run out and shares the rest again; only three sums leave the executors. If
    all sources of any weight run out, the mix is smaller than the recipe asks.
    """
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    supply = F.col("source_size") * recipe.max_epochs
    weight = F.col("weight")
    n_words, open_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    wanted = recipe.share * (n_words or 0)
    supplied = 0
    n_exhausted = 0
    while True:
        portion = F.coalesce(
            F.try_divide(float(wanted - supplied) * weight, F.lit(open_weight or 0.0)),
            supply,
        )
        runs_out = (portion >= supply) & (weight > 0)
        sums = (
            F.count_if(runs_out),
            F.sum(F.when(runs_out, supply)),
            F.sum(F.when(~runs_out, weight)),
        )
        n_before, (n_exhausted, supplied, open_weight) = (
            n_exhausted,
            sources.agg(*sums).first(),
        )
        if n_exhausted <= n_before:
            target = F.when(weight > 0, F.least(portion, supply)).otherwise(0.0)
            return sources.select("source", "source_size", target.alias("target"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """The mix that :func:`plan_mix` has planned for ``docs``: a row for each ``epoch``, from 0, that takes a document.

    The rows have ``doc_id``, ``source``, ``text``, its ``size``, and a ``shuffle_key`` by which to interleave them.
    Texts are whole, except that one per source may end early, after the word that fills the budget. Texts without
    words are left out, as are other columns.
    """
    texts = (
        docs.select(*_doc_key_columns(), to_valid_utf8().alias("text"))
        .dropDuplicates(["text_hash"])
        .drop("doc_id", "origin")
    )
    epochs = F.explode(F.sequence(F.lit(0), F.expr("int((taken - 1) div size)")))
    copies = (
        plan.filter("taken > 0").join(texts, "text_hash").withColumn("epoch", epochs)
    )
    size = F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    words = F.regexp_extract_all(
        "text", F.lit(rf"\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    text = F.when(
        size < F.col("size"), F.array_join(F.slice(words, 1, size.cast("int")), "")
    ).otherwise(F.col("text"))
    key = F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash")
    return copies.select(
        "doc_id",
        "source",
        "epoch",
        text.alias("text"),
        size.alias("size"),
        key.alias("shuffle_key"),
    )


def _doc_key_columns() -> list[Column]:
    """The source is wrapped as ``origin``, which joins with itself even if the source is null."""
    origin = F.struct(F.col("source").cast("string").alias("source"))
    return [
        F.col("doc_id").cast("bigint"),
        origin.alias("origin"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _exclusive_running_sum(value: str, group: list[str], order: str) -> Column:
    so_far = (
        Window.partitionBy(*group)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(so_far) - F.col(value)
