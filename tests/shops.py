"""Source tables for the tests. All people, products and places are fictional."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb

from patronage.sources.schemas import SOURCE_SCHEMAS

# A dataset small enough to verify by hand. Sale 104 falls outside the date dimension's range.
CORNER_SHOP = {
    "src_customer": [
        (1, "Ana", "Ruiz", "", None, None, "2023-01-15"),
        (2, "Luis", None, "Mora", None, None, "2023-01-15"),
        (3, "", None, "", None, None, "2023-01-15"),
    ],
    "src_product": [
        (10, "Balm", "skin", None, "12.00"),
        (20, "Gel", "hair", None, "5.00"),
        (30, "Bag", None, None, "0"),
    ],
    "src_central_product": [
        (10, "B", "01", 1, 1, "10.00", "4.00"),
        (20, "G", "02", 9, 9, "9.99", None),
    ],
    "src_category": [(1, "Skin care")],
    "src_brand": [(1, "Acme")],
    "src_store": [
        (1, "Centre", None, "00101", "Town", "40.1", "-3.1", None),
        (2, "Outlet", None, "99999", None, "40.3", "-3.3", None),
        (3, "Web", None, None, "Town", None, None, None),
    ],
    "src_city_zone": [("00101", "Old quarter", "Big town", "central", "north")],
    "src_sale": [
        (100, 1, 1, "2024-01-01 23:00:00"),
        (101, 1, 1, "2024-01-11 09:00:00"),
        (102, 1, 3, "2024-01-11 18:00:00"),
        (103, 2, 1, "2024-02-10 12:00:00"),
        (104, 2, 1, "2027-01-05 12:00:00"),
    ],
    "src_sale_item": [
        (1, 100, 10, 3, "10.00", "25.00", 7),
        (2, 100, 20, 1, "9.99", None, None),
        (3, 101, 10, 1, "10.00", "10.00", None),
        (4, 102, 10, 2, "10.00", "20.00", None),
        (5, 103, 20, 2, "9.99", "19.98", None),
        (6, 104, 10, 1, "10.00", "10.00", None),
    ],
    "src_return_item": [
        (1, 1, 1, "2024-01-02 01:00:00", 1),
        (2, 5, 9, "2024-02-08 12:00:00", 1),
    ],
    "src_return_reason": [(1, "Broken")],
}

_BIGINT_ID_COLUMNS = (
    "sale_item_id",
    "sale_id",
    "return_id",
    "customer_id",
    "product_id",
)


def write_rows(path: Path, table: str, rows: Sequence[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE TABLE content ({SOURCE_SCHEMAS[table].replace('timestamp_ntz', 'timestamp')})"
        )
        if rows:
            conn.executemany(
                f"INSERT INTO content VALUES ({', '.join('?' * len(rows[0]))})", rows
            )
        conn.table("content").write_parquet(str(path))


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all source tables to ``output_dir`` and return its path. Tables missing from ``tables`` are empty."""
    for table in SOURCE_SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def write_edge_case_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the source tables, injecting nulls, skewed keys, 64-bit IDs, edge-case timestamps and non-finite values."""
    edge_timestamp_template = (
        "CASE dice % 199 WHEN 0 THEN TIMESTAMP '0001-01-01' WHEN 1 THEN TIMESTAMP '9999-12-31 23:59:59.999999' "
        "WHEN 2 THEN TIMESTAMP '2024-03-31 02:30:00' WHEN 3 THEN TIMESTAMP '2019-01-01' ELSE {} END"
    )
    hot_key_template = "if(dice % 3 = 0, mode({0}) OVER (), {0})"
    column_templates = {
        ("src_sale", "customer_id"): hot_key_template,
        ("src_sale_item", "product_id"): hot_key_template,
        ("src_return_item", "sale_item_id"): hot_key_template,
        ("src_sale", "sale_date"): edge_timestamp_template,
        ("src_customer", "created_at"): edge_timestamp_template,
        ("src_return_item", "return_date"): edge_timestamp_template,
        (
            "events",
            "value",
        ): "CASE dice % 20 WHEN 0 THEN 'nan'::DOUBLE WHEN 1 THEN '-inf'::DOUBLE ELSE {} END",
    }
    with duckdb.connect() as conn:
        for table in (*SOURCE_SCHEMAS, "events"):
            relation = conn.read_parquet(f"{source_dir}/{table}.parquet")
            select_exprs = []
            for position, column in enumerate(relation.columns):
                expr = column_templates.get((table, column), "{}").format(column)
                expr = (
                    f"({expr} - 150) * 1400000000000001"
                    if column in _BIGINT_ID_COLUMNS
                    else expr
                )
                select_exprs.append(
                    f"if({position} > 0 AND hash(dice, {position}) % 80 = 0, NULL, {expr}) AS {column}"
                )
            hashed_relation = relation.select(f"*, hash({relation.columns[0]}) AS dice")
            hashed_relation.select(", ".join(select_exprs)).write_parquet(
                str(output_dir / f"{table}.parquet")
            )
    return str(output_dir)
