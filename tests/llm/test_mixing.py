"""Tests for source mixing against budgets computed with exact fractions and a sequential allocation within each source."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronage.llm import mixing, queries
from patronage.llm.mixing import (
    MixConfig,
    apply_mix_plan,
    weights_by_name,
    plan_mix,
    cyclic_weights,
)
from patronage.runtime import materialize, create_small_df
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpora import generate_prose, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, text string"


def make_skewed_corpus() -> list[tuple]:
    """Build a corpus where one source has most of the words, one has none, and a third of the rows are identical."""
    rng = random.Random(1)
    sources = ["web"] * 14 + ["Z", "é", "～", "\U0001f600", "", None]
    rows = [
        (doc_id, rng.choice(sources), generate_prose(rng, rng.randrange(1, 60)))
        for doc_id in range(400)
    ]
    rows += [
        (400, "web", generate_prose(rng, 30_000)),
        (None, "Z", "a b\tc\x0bd\r\n e\x1ff "),
        (7, "Z", "same id"),
    ]
    return [
        *rows,
        (401, "silent", None),
        (402, "silent", " \n"),
        (403, "Z", ""),
        *[(404, "web", "on and on")] * 200,
    ]


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def allocate_budget(
    sizes: Counter, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    targets, uncapped = dict.fromkeys(sizes, Fraction(0)), {
        source for source in sizes if weights.get(source)
    }
    while budget and uncapped:
        for source in uncapped:
            targets[source] += (
                budget * weights[source] / sum(weights[other] for other in uncapped)
            )
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        budget = sum(
            targets[source] - max_epochs * sizes[source] for source in over_cap
        )
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped -= over_cap
    return targets


def count_words_by_source(rows: list[tuple]) -> Counter:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += count_words(text)
    return sizes


def test_plan_matches_sequential_allocation_in_hash_order(spark, many_partitions):
    rows = make_skewed_corpus()
    sizes = count_words_by_source(rows)
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = allocate_budget(sizes, weights, Fraction(sizes.total()), 3)
    assert (
        any(0 < targets[source] == 3 * sizes[source] for source in sizes)
        and targets["web"] < sizes["web"]
    )

    docs_df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA).repartition(5),
        "size origin taken weight copy _slice _row",
    )
    plan_df = plan_mix(docs_df, MixConfig(cyclic_weights(1, 2, 3), seed=9))
    plan_rows = plan_df.orderBy(
        F.xxhash64(F.lit(9), "doc_id", "text_hash"), F.desc("taken")
    ).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in plan_rows) == Counter(
        (*row[:2], count_words(row[2])) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        remaining = round(target)
        expected_taken = [0] * len(source_rows)
        for i in [*range(len(source_rows))] * 3:
            expected_taken[i] += min(remaining, source_rows[i].size)
            remaining -= min(remaining, source_rows[i].size)
        assert [row.taken for row in source_rows] == expected_taken
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )


@pytest.mark.parametrize("share", [Fraction(1, 8), 50])
def test_mixed_output_meets_each_word_budget_exactly(spark, share):
    rows = make_skewed_corpus()
    weights = {"web": 4, "Z": 2, None: 1, "silent": 1, "é": 0}
    sizes = count_words_by_source(rows)
    docs_df = create_small_df(spark, rows, SCHEMA)
    targets = allocate_budget(sizes, weights, Fraction(share * sizes.total()), 4)
    mixed_rows = apply_mix_plan(
        docs_df,
        plan_mix(
            docs_df, MixConfig(weights_by_name(weights), float(share), max_epochs=4)
        ),
    ).collect()
    assert +count_words_by_source(
        [(None, row.source, row.text) for row in mixed_rows]
    ) == +Counter({source: round(target) for source, target in targets.items()})
    assert all(
        0 < row.size == count_words(row.text) and 0 <= row.epoch < 4
        for row in mixed_rows
    )
    truncated_rows = [
        row for row in mixed_rows if (row.doc_id, row.source, row.text) not in rows
    ]
    assert len(truncated_rows) == len({row.source for row in truncated_rows}) and bool(
        truncated_rows
    ) == (share < 1)
    assert all(
        any(
            original[0] == row.doc_id and original[2].startswith(row.text)
            for original in rows
        )
        for row in truncated_rows
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    def collect_plan(rows: list[tuple], n_partitions: int, seed: int) -> Counter:
        docs_df = create_small_df(spark, rows, SCHEMA).repartition(n_partitions)
        return Counter(
            plan_mix(
                docs_df, MixConfig(cyclic_weights(1), share=0.05, seed=seed)
            ).collect()
        )

    assert (
        collect_plan(make_skewed_corpus(), 1, 0)
        == collect_plan(make_skewed_corpus()[::-1], 7, 0)
        != collect_plan(make_skewed_corpus(), 1, 1)
    )


def test_plan_handles_empty_and_all_null_input(spark):
    config = MixConfig(cyclic_weights(1, 2))
    assert plan_mix(create_small_df(spark, [], SCHEMA), config).collect() == []
    assert plan_mix(
        create_small_df(spark, [(None, None, None)], SCHEMA), config
    ).first()[:5] == (None, 0, 0, 0.0, 0)


def test_query_meets_reference_sql_targets_without_python_workers(
    spark, medium, monkeypatch
):
    intermediate_dfs = []
    monkeypatch.setattr(
        mixing, "materialize", lambda df: intermediate_dfs.append(df) or materialize(df)
    )
    plan_df = queries.source_mix(spark, medium)
    source_totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert_same_table(
        source_totals_df.drop("taken"), run_sql(queries.SOURCE_TARGETS_SQL, medium)
    )
    assert all(abs(row.taken - row.target) <= 0.5 for row in source_totals_df.collect())
    assert plan_df.where("taken > 3 * size").isEmpty()
    for df in (*intermediate_dfs, plan_df):
        assert not re.search(
            "Python|Arrow|Pandas|RDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
