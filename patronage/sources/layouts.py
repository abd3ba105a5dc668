"""Physical layouts of the large tables, designed to maximize data skipping and minimize file rewrites on merge."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter

# Partition column hidden from readers: the ID of the task or micro-batch that wrote the row.
WRITE_BATCH_COLUMN = "_lot"

ROW_GROUP_ROWS = 500_000
PAGE_ROWS = 2_000


def parquet_lookup_options(
    id_columns: Sequence[str], page_rows: int = PAGE_ROWS
) -> dict[str, str]:
    """Return Parquet writer options for point lookups on ``id_columns``.

    Bloom filters skip row groups regardless of how the IDs are distributed. Page-level min/max statistics skip more
    data, to the extent that the rows are sorted by an ID.
    """
    options = {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.page.row.count.limit": str(page_rows),
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    for column in id_columns:
        options[f"parquet.enable.dictionary#{column}"] = "false"
        options[f"parquet.bloom.filter.enabled#{column}"] = "true"
        options[f"parquet.bloom.filter.fpp#{column}"] = "0.002"
    return options if id_columns else {}


def parquet_encoding_options(dictionary_columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet options that dictionary-encode these columns and delta-encode integers without a dictionary."""
    return {"parquet.writer.version": "PARQUET_2_0"} | {
        f"parquet.enable.dictionary#{c}": "true" for c in dictionary_columns
    }


@dataclass(frozen=True)
class TableLayout:
    """A table's partition columns, sort order within partitions, and ID columns used for lookups.

    ``deltas`` lists columns whose cardinality is too high for dictionary encoding. These and the ID columns are
    delta-encoded.
    """

    partitions: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    deltas: tuple[str, ...] = ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        if self.partitions:
            df = df.sortWithinPartitions(*self.partitions, *self.order)
        options = parquet_lookup_options(self.ids) | {
            f"parquet.enable.dictionary#{name}": "false" for name in self.deltas
        }
        if self.deltas:
            options["parquet.writer.version"] = "PARQUET_2_0"
        return df.write.partitionBy(*self.partitions).options(
            compression="zstd", **options
        )


def _layout_by_id(*id_columns: str, times: tuple[str, ...] = ()) -> TableLayout:
    return TableLayout(
        (WRITE_BATCH_COLUMN,), id_columns[:1], id_columns, (*id_columns, *times)
    )


_BY_SALE = ("sale_timestamp", "sale_item_id")
_BY_RETURN = ("return_timestamp", "return_id")
_LINE_KEY_COLUMNS = (
    "sale_item_key",
    "sale_id",
    "sale_timestamp",
    "customer_id",
    "customer_key",
    "product_id",
    "product_key",
)

# Facts are sorted by time, so a date filter prunes year partitions, then row groups. Unlisted tables are unpartitioned.
LAYOUTS = {
    "src_customer": _layout_by_id("customer_id"),
    "src_product": _layout_by_id("product_id"),
    "src_central_product": _layout_by_id("product_id"),
    "src_sale": _layout_by_id("sale_id", times=("sale_date",)),
    "src_sale_item": _layout_by_id("sale_item_id", "sale_id"),
    "src_return_item": _layout_by_id(
        "return_id", "sale_item_id", times=("return_date",)
    ),
    "dim_customer": _layout_by_id("customer_id"),
    "dim_product": _layout_by_id("product_id"),
    "fact_sales": TableLayout(
        ("year", WRITE_BATCH_COLUMN),
        _BY_SALE,
        ("sale_item_id", "sale_id"),
        _LINE_KEY_COLUMNS,
    ),
    "fact_returns": TableLayout(
        ("year", WRITE_BATCH_COLUMN),
        _BY_RETURN,
        ("return_id", "sale_item_id"),
        _LINE_KEY_COLUMNS,
    ),
    "sales_by_customer": TableLayout(
        ("customer_bucket",), ("customer_id", "sale_item_id"), deltas=_LINE_KEY_COLUMNS
    ),
    "customer_rfm": _layout_by_id("customer_id"),
    "sale_lines": TableLayout((WRITE_BATCH_COLUMN,), _BY_SALE),
    "returns": TableLayout((WRITE_BATCH_COLUMN,), _BY_RETURN),
    "rejected_sale_lines": TableLayout((WRITE_BATCH_COLUMN,)),
    "rejected_returns": TableLayout((WRITE_BATCH_COLUMN,)),
    "monthly_members": TableLayout((WRITE_BATCH_COLUMN,), ("month", "id"), ("id",)),
}
