"""Declarative data quality measures, evaluated together in one Spark job.

Each table is scanned at most twice: once for all row counts and once for all key checks. Keys are pre-aggregated to
one row each before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators import bulk
from patronage.sources.tables import TableSource

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class RowCount:
    """Number of rows that match a SQL predicate. Rows where the predicate is null are not counted."""

    table: str
    where: str = "true"


@dataclass(frozen=True)
class DuplicateCount:
    """Number of duplicates in a column: the non-null count minus the distinct count."""

    table: str
    column: str


@dataclass(frozen=True)
class OrphanCount:
    """Number of rows whose ``column`` has no match in the same-named column of ``parent``, including null keys."""

    table: str
    column: str
    parent: str


@dataclass(frozen=True)
class FlagMismatchCount:
    """Number of rows whose ``flag`` is null or disagrees with whether their ``key`` exists in table ``other``."""

    table: str
    flag: str
    other: str
    key: str


Measure = RowCount | DuplicateCount | OrphanCount | FlagMismatchCount


class KeyComparison(NamedTuple):
    """A key column to check, optionally against the keys of a ``parent`` table and a ``flag`` column of that table."""

    table: str
    column: str
    parent: str | None = None
    flag: str | None = None


def collect_measure_values(
    tables: TableSource, measures: Sequence[Measure]
) -> list[int]:
    """Return the value of each measure, falling back to per-key aggregation only where bitmaps are inconclusive."""
    measures = _rewrite_orphans_as_range_checks(tables, measures)
    values = (
        dict(evaluate_measures(tables, measures, by_bitmaps=True).collect())
        if measures
        else {}
    )
    if unresolved := [
        position for position in range(len(measures)) if position not in values
    ]:
        fallback_rows = evaluate_measures(
            tables, [measures[position] for position in unresolved]
        ).collect()
        values |= {unresolved[position]: value for position, value in fallback_rows}
    return [values[position] for position in range(len(measures))]


def evaluate_measures(
    tables: TableSource, measures: Sequence[Measure], by_bitmaps: bool = False
) -> DataFrame:
    """Return one ``(position, value)`` row per measure. With ``by_bitmaps``, omit those that bitmaps cannot resolve."""
    read = cache(tables.read)
    counts_by_table = defaultdict(list)
    link_ids = {}
    key_measures = []
    for position, measure in enumerate(measures):
        match measure:
            case RowCount(table, where):
                counts_by_table[table].append(f"struct({position}, count_if({where}))")
                continue
            case DuplicateCount(table, column):
                comparison, value_expr = KeyComparison(table, column), "n_repeats"
            case OrphanCount(table, column, parent):
                comparison, value_expr = (
                    KeyComparison(table, column, parent),
                    "n_null + n_orphans",
                )
            case FlagMismatchCount(table, flag, other, key):
                comparison, value_expr = (
                    KeyComparison(other, key, table, flag),
                    "n_mismatches",
                )
        key_measures.append((position, comparison, value_expr))

    struct_exprs = []
    for position, comparison, value_expr in key_measures:
        # If a flag check covers the same foreign key, reuse its comparison so both are computed in one pass.
        comparison = next(
            (
                other
                for _, other, _ in key_measures
                if other._replace(flag=None) == comparison != other
            ),
            comparison,
        )
        struct_exprs.append(
            f"struct({position}, if(link = {link_ids.setdefault(comparison, len(link_ids))}, {value_expr}, NULL))"
        )
    result_dfs = [
        read(table).selectExpr(_inline_structs_sql(counts))
        for table, counts in counts_by_table.items()
    ]
    if struct_exprs:
        has_integer_keys = all(
            _get_key_type(read, link) in ("int", "bigint") for link in link_ids
        )
        counts = (
            _count_keys_with_bitmaps if by_bitmaps and has_integer_keys else link_counts
        )(read, list(link_ids))
        result_dfs.append(counts.selectExpr(_inline_structs_sql(struct_exprs)).dropna())
    return reduce(DataFrame.union, result_dfs).toDF("position", "value")


def link_counts(read: TableReader, links: Sequence[KeyComparison]) -> DataFrame:
    """Count child rows, null keys, duplicates, orphans, missing keys and flag mismatches for each of ``links``.

    The ``link`` column is the index into ``links``. All child and parent keys are unioned, using one scan per table,
    and compared in a single aggregation. Joins would require two scans and two shuffles per link.
    """
    key_types = [_get_key_type(read, link) for link in links]
    key_cols_by_type = {
        key_type: f"key_{index}"
        for index, key_type in enumerate(dict.fromkeys(key_types))
    }
    exprs_by_table = defaultdict(list)
    for link_id, (link, key_type) in enumerate(zip(links, key_types)):
        keys = ", ".join(
            f"cast({link.column if dtype == key_type else 'NULL'} AS {dtype})"
            for dtype in key_cols_by_type
        )
        exprs_by_table[link.table].append(f"{link_id}, {keys}, 1, 0, 0")
        if link.parent:
            flags = (
                f"int({link.flag} IS NOT TRUE), int({link.flag} IS NOT FALSE)"
                if link.flag
                else "1, 0"
            )
            exprs_by_table[link.parent].append(f"{link_id}, {keys}, 0, {flags}")
    stacked = [
        read(table).selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})")
        for table, exprs in exprs_by_table.items()
    ]
    count_cols = ["n", "not_true", "not_false"]
    per_key = (
        reduce(DataFrame.union, stacked)
        .toDF("link", *key_cols_by_type.values(), *count_cols)
        .groupBy("link", *key_cols_by_type.values())
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    is_null = " AND ".join(
        f"{key_col} IS NULL" for key_col in key_cols_by_type.values()
    )
    # Ensure every link has an output row, even when both of its tables are empty.
    zero_rows = per_key.sparkSession.sql(
        f"SELECT explode(sequence(0, {len(links) - 1})), 0L, 0L, 0L, true"
    )
    return (
        per_key.selectExpr("link", *count_cols, f"{is_null} AS is_null")
        .union(zero_rows)
        .withColumn("orphan", F.expr("NOT is_null AND not_true + not_false = 0"))
        .groupBy("link")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(is_null, n, 0)) AS n_null"),
            F.expr("sum(if(orphan, n, 0)) AS n_orphans"),
            F.expr("count_if(orphan) AS n_missing_keys"),
            F.expr("sum(if(is_null, 0, greatest(n - 1, 0))) AS n_repeats"),
            F.expr(
                "sum(if(n > 0 AND NOT is_null, not_true, not_false)) AS n_mismatches"
            ),
        )
    )


def _rewrite_orphans_as_range_checks(
    tables: TableSource, measures: Sequence[Measure]
) -> list[Measure]:
    """Rewrite orphan counts on large tables as range checks when the parent is smaller and has contiguous keys.

    A range check needs only a scan. With unclustered keys, the bitmap words each task emits grow with the parent size.
    """
    read = cache(tables.read)
    count_rows = cache(lambda table: read(table).count())
    get_key_range = cache(partial(_find_contiguous_key_range, read))

    def rewrite_measure(measure: Measure) -> Measure:
        match measure:
            case OrphanCount(table, column, parent) if count_rows(
                table
            ) >= bulk.BULK_ROWS and count_rows(parent) < count_rows(table):
                has_integer_keys = all(
                    dict(read(side).dtypes)[column] in ("int", "bigint")
                    for side in (table, parent)
                )
                if has_integer_keys and (bounds := get_key_range(parent, column)):
                    return RowCount(
                        table,
                        f"({column} BETWEEN {bounds[0]}L AND {bounds[1]}L) IS NOT TRUE",
                    )
        return measure

    return list(map(rewrite_measure, measures))


def _find_contiguous_key_range(
    read: TableReader, table: str, column: str
) -> tuple[int, int] | None:
    """Return ``(min, max)`` of an integer key column, or ``None`` if it has gaps or no keys."""
    keys = read(table).selectExpr(f"bigint({column}) AS key").dropna()
    bitmaps = keys.groupBy(F.shiftright("key", 6)).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.expr("bit_or(shiftleft(1L, int(key & 63))) AS bits"),
    )
    min_key, max_key, n_keys = bitmaps.agg(
        F.min("low"), F.max("high"), F.sum(F.bit_count("bits"))
    ).first()
    return (min_key, max_key) if n_keys and n_keys == max_key - min_key + 1 else None


def _count_keys_with_bitmaps(
    read: TableReader, links: Sequence[KeyComparison]
) -> DataFrame:
    """Bitmap variant of ``link_counts`` that packs 64 integer keys per word, reducing the shuffle for dense keys.

    Bitmaps do not track the row count per key. ``n_orphans`` is therefore null if there are orphans and the child has
    duplicate keys, and ``n_mismatches`` is null if the parent has duplicate keys.
    """
    exprs_by_table = defaultdict(list)
    for link_id, link in enumerate(links):
        exprs_by_table[link.table].append(
            f"{link_id}, bigint({link.column}), true, true"
        )
        if link.parent:
            exprs_by_table[link.parent].append(
                f"{link_id}, bigint({link.column}), false, {link.flag or 'true'}"
            )
    stacked = [
        read(table).selectExpr(f"stack({len(exprs)}, {', '.join(exprs)})")
        for table, exprs in exprs_by_table.items()
    ]

    def build_bitmap(condition: str, name: str) -> Column:
        return F.expr(
            f"bit_or(if({condition} AND key IS NOT NULL, shiftleft(1L, int(key & 63)), 0L)) AS {name}"
        )

    bitmaps = (
        reduce(DataFrame.union, stacked)
        .toDF("link", "key", "is_child", "flag")
        .withColumn("key_block", F.shiftright("key", 6))
        .groupBy("link", "key_block")
        .agg(
            F.expr("count_if(is_child) AS n"),
            F.expr("count_if(NOT is_child) AS n_parents"),
            build_bitmap("is_child", "held"),
            build_bitmap("NOT is_child AND flag IS NOT TRUE", "not_true"),
            build_bitmap("NOT is_child AND flag IS NOT FALSE", "not_false"),
        )
    )
    totals = bitmaps.groupBy("link").agg(
        F.expr("sum(if(key_block IS NULL, n, 0)) AS n_null"),
        F.expr("sum(if(key_block IS NULL, 0, n - bit_count(held))) AS n_repeats"),
        F.expr("sum(n_parents - bit_count(not_true | not_false)) AS n_parent_repeats"),
        F.expr("sum(bit_count(held & ~(not_true | not_false))) AS n_missing_keys"),
        F.expr("sum(bit_count(held & not_true | ~held & not_false)) AS n_wrong_keys"),
    )
    return totals.selectExpr(
        "*",
        "if(n_missing_keys = 0 OR n_repeats = 0, n_missing_keys, NULL) AS n_orphans",
        "if(n_parent_repeats = 0, n_wrong_keys, NULL) AS n_mismatches",
    )


def _get_key_type(read: TableReader, link: KeyComparison) -> str:
    return dict(read(link.table).dtypes)[link.column]


def _inline_structs_sql(structs: Sequence[str]) -> str:
    return f"inline(array({', '.join(structs)}))"
