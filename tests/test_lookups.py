"""Tests that key lookups match a join, at a cost that scales with the number of keys. All sales data is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from patronage.operators.star.facts import Dimensions
from patronage.runtime import materialize, create_small_df
from patronage.sources import lookups
from patronage.sources.lookups import MAX_RANGES, KeySet, filter_by_keys
from patronage.sources.schemas import SOURCE_SCHEMAS
from patronage.streaming import facts
from patronage.streaming.arrivals import FileStreamSource
from tests.comparison import collect_as_strings
from tests.event_log import count_scanned_rows, scanned_rows, shuffled_rows

N_ROWS = 600_000


@pytest.fixture(autouse=True)
def whole_paths_in_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize("n_keys", [0, 5, MAX_RANGES + 1, 900])
def test_key_lookup_matches_semi_join(spark, n_keys):
    rng = random.Random(n_keys)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-600, 600),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    lookup_ids = [
        *ids[: min(n_keys, 2)],
        *rng.sample(ids, n_keys),
        *[777_777] * bool(n_keys),
    ]
    df = materialize(create_small_df(spark, zip([*ids, *ids[::7], None]), "id bigint"))
    keys = KeySet(
        create_small_df(spark, zip([*lookup_ids, *lookup_ids, None]), "id bigint"), "id"
    )
    assert keys.size == len(set(lookup_ids)) and len(keys.ranges) <= MAX_RANGES
    assert sorted(row.id for row in keys.within(df).collect()) == sorted(
        i for i in ids + ids[::7] if i in lookup_ids
    )


def test_non_integer_keys_fall_back_to_join(spark):
    df = create_small_df(spark, zip("abc'"), "id string")
    assert collect_as_strings(
        filter_by_keys(df, create_small_df(spark, zip("b'z"), "id string"), "id")
    ) == ["'", "b"]


@pytest.mark.parametrize(
    "sale_ids", [range(5, N_ROWS, 60_000), [7, *range(N_ROWS - 3000, N_ROWS)]]
)
def test_small_batch_scans_small_fraction_of_headers(
    spark, warehouse, tmp_path, sale_ids
):
    """Cover a batch of a few scattered lines, and a batch of thousands of recent lines plus one very late arrival."""
    headers = spark.range(N_ROWS).selectExpr(
        "id AS sale_id",
        "0L AS customer_id",
        "0L AS store_id",
        "TIMESTAMP_NTZ '2024-01-01' AS sale_date",
    )
    dim_df = spark.sql(
        "SELECT 0L AS customer_id, 0L AS product_id, 0L AS store_id, 1.00 AS unit_cost"
    )
    lines = [(sale_id, sale_id, 0, 1, 2, None, None) for sale_id in sale_ids]
    create_small_df(spark, lines, SOURCE_SCHEMAS["src_sale_item"]).write.parquet(
        str(tmp_path / "arrivals")
    )
    stream_source = FileStreamSource(spark, str(tmp_path / "arrivals"))
    with scanned_rows(spark, tmp_path) as scans:
        facts.stream_sale_lines(
            stream_source, headers, Dimensions(*[dim_df] * 3), warehouse.live
        ).awaitTermination()
    assert warehouse.live.read(facts.SALE_LINES).count() == len(lines)
    assert 0 < count_scanned_rows(scans, "buckets-", "sale_id") < N_ROWS / 12


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("n_blocks", "most_shuffled"), [(1 << 17, 2_100), (1, 20_000)])
def test_prefiltered_join_matches_plain_join(
    spark, configure, monkeypatch, tmp_path, how, n_blocks, most_shuffled
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(lookups, "_SIEVE_BLOCKS", n_blocks)
    left_df = spark.range(-10_000, 10_000, numPartitions=2).selectExpr(
        "id", "nullif(id div 2, 40) AS key"
    )
    right_df = spark.range(-500, 500, numPartitions=2).selectExpr(
        "int(nullif(id div 2 * 20, 60)) AS key", "id AS other"
    )
    with shuffled_rows(spark, tmp_path) as shuffles:
        actual = lookups.prefiltered_join(
            left_df, right_df, "key", how, lookups.SIEVE_FROM_ROWS
        ).collect()
    assert Counter(actual) == Counter(left_df.join(right_df, "key", how).collect())
    assert max(n_rows for _, n_rows in shuffles) <= most_shuffled
