"""Tests for warehouse tables, scratch space and merges."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from patronage.plans.loads import load_staging_tables
from patronage.plans.queries import sales
from patronage.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from patronage.sources.filesystem import SharedPath
from patronage.sources.tables import MissingTableError, open_source_folder
from patronage.sources.warehouse import LoadError, Warehouse
from tests.comparison import collect_as_strings
from tests.event_log import count_scanned_rows, scanned_rows


def test_failed_load_leaves_table_unchanged(spark, warehouse):
    table = warehouse.star["numbers"]
    table.replace(spark.range(2))
    with pytest.raises(LoadError):
        table.replace(
            spark.range(100, numPartitions=4).selectExpr(
                "if(id = 99, raise_error('broken'), id) AS id"
            )
        )
    table.draft(spark.range(5))
    assert collect_as_strings(table.read()) == ["0", "1"]


def test_superseded_loads_are_reported_but_not_deleted(spark, warehouse):
    table = warehouse.star["numbers"]
    table.replace(spark.range(2))
    assert table.superseded() == []
    table.merge(spark.range(5, 6))
    assert collect_as_strings(table.read()) == ["0", "1", "5"]
    table.replace(spark.range(0))
    assert table.read().count() == 0
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]


def test_merge_upserts_by_id(spark, warehouse):
    table = warehouse.live["customer_rfm"]
    expected = {}
    for version in range(5):
        table.merge(
            spark.range(version, version + 3, numPartitions=1).selectExpr(
                "id AS customer_id", f"{version} AS turn"
            )
        )
        expected.update(dict.fromkeys(range(version, version + 3), version))
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.superseded() == []


def lines(spark, ids: range, year_expr: str):
    ids_df = spark.range(ids.start, ids.stop, numPartitions=4)
    return ids_df.selectExpr(
        "id AS sale_item_id",
        "id AS sale_id",
        "id AS sale_timestamp",
        f"int({year_expr}) AS year",
    )


def test_staging_counts_and_writes_rows_in_single_scan(
    spark, corner_shop, warehouse, configure, tmp_path
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    with scanned_rows(spark, tmp_path) as scans:
        load_stats = load_staging_tables(
            open_source_folder(spark, corner_shop), warehouse, ["src_sale", "src_offer"]
        )
    assert load_stats == [("src_sale", 4, 5), ("src_offer", 5, 0)]
    assert (
        count_scanned_rows(scans) == count_scanned_rows(scans, "src_sale.parquet") == 5
    )


def test_reset_hides_tables_from_new_instances_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    Warehouse(spark, str(tmp_path)).marts["numbers"].replace(spark.range(1))
    Warehouse(spark, str(tmp_path)).reset()
    with pytest.raises(MissingTableError, match="numbers"):
        Warehouse(spark, str(tmp_path)).marts.read("numbers")
    assert (tmp_path / "notes.txt").exists()


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_uses_session_checkpoint_dir():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"),
        conf={"spark.checkpoint.dir": "/shared"},
    )
    assert get_shared_folder(session) == "/shared"


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_add_batch_partitions_by_batch_id_and_is_idempotent(spark, warehouse):
    table = warehouse.live["rejected_returns"]
    for batch_id in range(3):
        table.add_batch(spark.range(batch_id), batch_id)
    files_before = set(table.read().inputFiles())
    table.add_batch(spark.range(2), 2)
    assert (
        collect_as_strings(table.read(with_lots=True)) == ["0|1", "0|2", "1|2"]
        and set(table.read().inputFiles()) == files_before
    )


def test_scratch_scope_deletes_temp_files_except_retained_results(spark):
    with scratch_scope(spark) as retain:
        temp_df, retained_df = run_concurrently(
            spark, lambda: materialize(spark.range(3)), lambda: retain(spark.range(3))
        )
    assert not any(SharedPath(spark, file).exists() for file in temp_df.inputFiles())
    assert retained_df.count() == 3


def test_query_does_not_modify_session_config(spark, corner_shop):
    session = spark.newSession()
    conf_before = session.conf.getAll
    sales.annual_sales(session, corner_shop).collect()
    assert session.conf.getAll == conf_before
