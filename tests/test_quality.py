"""Tests that each type of data quality check and constraint detects its violations without false positives."""

from __future__ import annotations

import random

import pytest

from patronage.operators.quality import constraints
from patronage.operators.quality.measures import (
    DuplicateCount,
    FlagMismatchCount,
    OrphanCount,
    collect_measure_values,
)
from patronage.plans import loads, marts
from patronage.runtime import create_small_df
from patronage.sources.tables import (
    CompositeSource,
    DataFrameSource,
    open_source_folder,
)
from patronage.sources.warehouse import Warehouse
from tests import shops
from tests.comparison import collect_as_strings


@pytest.fixture(scope="module")
def sound(spark, tmp_path_factory):
    """Return the staging and star schema tables for the corner shop dataset, excluding its invalid sale line."""
    tables = {
        **shops.CORNER_SHOP,
        "src_sale_item": shops.CORNER_SHOP["src_sale_item"][:5],
    }
    staging = open_source_folder(
        spark, shops.write_tables(tmp_path_factory.mktemp("sound"), tables)
    )
    return CompositeSource(
        loads.load_star(staging, Warehouse.in_scratch(spark)).star, staging
    )


def test_constraint_audit_counts_violations_with_per_rule_null_handling(spark):
    child_df = create_small_df(
        spark,
        [(1, "a😀"), (1, "a  "), (1, None), (0, None), (None, "")],
        "id bigint, code string",
    )
    rules = [
        *constraints.not_null("child", "id", "code"),
        *constraints.positive("child", "id"),
        *constraints.max_length("child", code=2),
        *constraints.unique("child", "id", "code"),
        *constraints.foreign_keys("child", id="parent"),
    ]
    audit_df = constraints.audit_constraints(
        DataFrameSource(spark, child=child_df, parent=spark.range(1, 3)), rules
    )
    assert collect_as_strings(audit_df, "rule column_name violations") == [
        "foreign_key|id|2",
        "max_length|code|1",
        "not_null|code|2",
        "not_null|id|1",
        "positive|id|1",
        "unique|code|0",
        "unique|id|2",
    ]


@pytest.mark.parametrize("n_repeated", [0, 40])
def test_key_measures_are_exact_on_bitmap_and_fallback_paths(spark, n_repeated):
    rng = random.Random(n_repeated)
    keys = [*range(-130, 130), 2**63 - 1, -(2**63)]
    child_ids, parent_ids = (
        rng.sample(keys, 150) + rng.choices([*keys[:9], None], k=n_repeated)
        for _ in range(2)
    )
    parent_rows = [(key, rng.choice([True, False, None])) for key in parent_ids]
    tables = DataFrameSource(
        spark,
        child=create_small_df(spark, zip(child_ids), "id bigint"),
        parent=create_small_df(spark, parent_rows, "id bigint, used boolean"),
    )
    child_id_set = set(child_ids) - {None}
    parent_id_set = set(parent_ids) - {None}
    expected = {
        DuplicateCount("child", "id"): len(child_ids)
        - child_ids.count(None)
        - len(child_id_set),
        OrphanCount("child", "id", "parent"): sum(
            key not in parent_id_set for key in child_ids
        ),
        FlagMismatchCount("parent", "used", "child", "id"): sum(
            used != (key in child_id_set) for key, used in parent_rows
        ),
    }
    assert collect_measure_values(tables, list(expected)) == list(expected.values())
