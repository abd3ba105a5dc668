"""Database-style constraints that Parquet does not enforce, used to audit tables and reject invalid loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.lifetime.mart import IS_BUYER
from patronage.operators.quality.measures import (
    DuplicateCount,
    KeyComparison,
    Measure,
    OrphanCount,
    RowCount,
    link_counts,
    collect_measure_values,
)
from patronage.operators.star.dimensions import FULL_NAME
from patronage.runtime import create_small_df
from patronage.sources.schemas import FOREIGN_KEYS
from patronage.sources.tables import CompositeSource, DataFrameSource, TableSource


@dataclass(frozen=True)
class Constraint:
    rule: str
    column: str
    violations: Measure

    def __str__(self) -> str:
        parent = (
            f" -> {self.violations.parent}"
            if isinstance(self.violations, OrphanCount)
            else ""
        )
        return f"{self.rule}({self.violations.table}.{self.column}{parent})"


def not_null(table: str, *columns: str) -> list[Constraint]:
    return [
        Constraint("not_null", column, RowCount(table, f"{column} IS NULL"))
        for column in columns
    ]


def positive(table: str, *columns: str) -> list[Constraint]:
    return [
        Constraint("positive", column, RowCount(table, f"{column} <= 0"))
        for column in columns
    ]


def max_length(table: str, **limits: int) -> list[Constraint]:
    """Build maximum length constraints. Lengths are measured in code points, including spaces."""
    return [
        Constraint("max_length", name, RowCount(table, f"length({name}) > {n}"))
        for name, n in limits.items()
    ]


def unique(table: str, *columns: str) -> list[Constraint]:
    return [
        Constraint("unique", column, DuplicateCount(table, column))
        for column in columns
    ]


def foreign_keys(table: str, **parents: str) -> list[Constraint]:
    """Build foreign key constraints, by default those declared for the table. Null and unknown keys are violations."""
    parents = parents or FOREIGN_KEYS[table]
    return [
        Constraint("foreign_key", column, OrphanCount(table, column, parent))
        for column, parent in parents.items()
    ]


# Constraints that source rows must satisfy to fit the star schema, including its text column widths.
SOURCE_CONSTRAINTS = (
    *not_null("src_customer", "created_at"),
    *not_null("src_product", "name"),
    *not_null("src_store", "name"),
    *not_null("src_sale", "sale_date"),
    *not_null("src_sale_item", "quantity", "unit_price"),
    *not_null("src_return_item", "quantity", "return_date"),
    *positive("src_sale_item", "quantity"),
    *positive("src_return_item", "quantity"),
    Constraint(
        "max_length",
        "full_name",
        RowCount("src_customer", f"length({FULL_NAME}) > 310"),
    ),
    *max_length("src_customer", email=150, phone=20),
    *max_length("src_product", name=200, category=100, manufacturer=150),
    *max_length("src_central_product", sku=50, barcode=50),
    *max_length("src_category", name=100),
    *max_length("src_brand", name=150),
    *max_length("src_store", name=100, address=200, postal_code=10),
    *max_length("src_return_reason", reason=100),
    *unique("src_customer", "customer_id"),
    *unique("src_product", "product_id"),
    *unique("src_store", "store_id"),
    *unique("src_city_zone", "postal_code"),
    *unique("src_sale_item", "sale_item_id"),
    *unique("src_return_item", "return_id"),
)

# Key columns of each warehouse table. Each column must be unique and non-null.
_UNIQUE_KEY_COLUMNS = {
    "dim_date": "date_key full_date",
    "dim_customer": "customer_key customer_id",
    "dim_product": "product_key product_id",
    "dim_location": "location_key store_id",
    "fact_sales": "sale_item_key sale_item_id",
    "fact_returns": "return_key return_id",
    "customer_lifetime_value": "customer_key",
    "customer_segments": "customer_key",
}
# Other non-nullable columns of each warehouse table.
_REQUIRED_COLUMNS = {
    "dim_date": "year quarter month month_name week_of_year day_of_month day_of_week day_name is_weekend year_month",
    "dim_customer": "full_name signup_date signup_year signup_month loaded_at",
    "dim_product": "product_name unit_price cost_was_imputed loaded_at",
    "dim_location": "store_name city loaded_at",
    "fact_sales": (
        "sale_id customer_key product_key location_key date_key sale_timestamp quantity unit_price gross_amount "
        "discount_amount net_amount has_discount is_returned loaded_at"
    ),
    "fact_returns": (
        "sale_item_id sale_item_key customer_key product_key location_key date_key return_timestamp sale_timestamp "
        "days_to_return quantity_returned refund_amount loaded_at"
    ),
    "customer_lifetime_value": "customer_id num_orders num_units revenue_total margin_total cltv_historic loaded_at",
    "customer_segments": "cluster_id cluster_name snapshot_date loaded_at",
}


def _unique_and_not_null_constraints(table: str) -> list[Constraint]:
    keys = _UNIQUE_KEY_COLUMNS[table].split()
    return [
        *unique(table, *keys),
        *not_null(table, *keys, *_REQUIRED_COLUMNS[table].split()),
    ]


# Constraints on the warehouse tables. Text length is not restricted.
STAR_CONSTRAINTS = (
    *chain.from_iterable(
        _unique_and_not_null_constraints(table)
        for table in _UNIQUE_KEY_COLUMNS
        if table.startswith(("dim_", "fact_"))
    ),
    *positive("fact_sales", "quantity"),
    *positive("fact_returns", "quantity_returned"),
    *foreign_keys("fact_sales"),
    *foreign_keys("fact_returns"),
)
MART_CONSTRAINTS = (
    *_unique_and_not_null_constraints("customer_lifetime_value"),
    # The snapshot date is the latest sale date, so it is null until there is at least one sale.
    Constraint(
        "not_null",
        "snapshot_date",
        RowCount("customer_lifetime_value", f"snapshot_date IS NULL AND {IS_BUYER}"),
    ),
    *_unique_and_not_null_constraints("customer_segments"),
    *foreign_keys("customer_lifetime_value"),
    *foreign_keys("customer_segments"),
)
WAREHOUSE_CONSTRAINTS = STAR_CONSTRAINTS + MART_CONSTRAINTS

SOURCE_FOREIGN_KEYS = (
    OrphanCount("src_sale", "customer_id", "src_customer"),
    OrphanCount("src_sale", "store_id", "src_store"),
    OrphanCount("src_sale_item", "sale_id", "src_sale"),
    OrphanCount("src_sale_item", "product_id", "src_product"),
    OrphanCount("src_sale_item", "offer_id", "src_offer"),
    OrphanCount("src_return_item", "sale_item_id", "src_sale_item"),
    OrphanCount("src_return_item", "reason_id", "src_return_reason"),
    OrphanCount("src_central_product", "product_id", "src_product"),
    OrphanCount("src_central_product", "category_id", "src_category"),
    OrphanCount("src_central_product", "brand_id", "src_brand"),
    OrphanCount("src_store", "postal_code", "src_city_zone"),
)


def audit_constraints(
    tables: TableSource, constraints: Sequence[Constraint] = SOURCE_CONSTRAINTS
) -> DataFrame:
    """Return one row per constraint with its violation count, including constraints that pass."""
    counts = collect_measure_values(
        tables, [constraint.violations for constraint in constraints]
    )
    rows = [
        (c.rule, c.violations.table, c.column, count, count == 0)
        for c, count in zip(constraints, counts)
    ]
    schema = "rule string, table_name string, column_name string, violations bigint, passed boolean"
    return create_small_df(tables.spark, rows, schema)


def audit_foreign_keys(
    tables: TableSource, links: Sequence[OrphanCount] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """Return one row per foreign key with its counts of null and orphaned keys."""
    labels = create_small_df(
        tables.spark,
        [
            (position, link.table, link.column, link.parent)
            for position, link in enumerate(links)
        ],
        "link int, child_table string, child_column string, parent_table string",
    )
    counts = link_counts(
        cache(tables.read),
        [KeyComparison(link.table, link.column, link.parent) for link in links],
    )
    return labels.join(counts, "link").drop("link", "n_repeats", "n_mismatches")


def get_applicable_constraints(
    tables: TableSource, constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS
) -> list[Constraint]:
    """Return the constraints whose referenced tables all exist."""
    has_table = cache(tables.has)
    measures = ((constraint, constraint.violations) for constraint in constraints)
    return [
        c
        for c, measure in measures
        if has_table(measure.table)
        and has_table(getattr(measure, "parent", measure.table))
    ]


class ConstraintError(RuntimeError):
    """Raised when a write is rejected. ``n_offending`` counts violating rows, including all rows of a duplicate key."""

    def __init__(self, table: str, violated: Sequence[Constraint], n_offending: int):
        super().__init__(
            f"A write to {table} was refused: {n_offending} row(s) break {', '.join(map(str, violated))}"
        )
        self.table = table
        self.broken = list(violated)
        self.rules = sorted({constraint.rule for constraint in violated})
        self.n_offending = n_offending


def enforce(existing: TableSource, **staged: DataFrame) -> None:
    """Validate the staged DataFrames, keyed by table name, and raise ``ConstraintError`` for the first invalid one.

    Foreign keys are resolved against the other staged DataFrames and the ``existing`` tables, and are skipped if the
    parent table is in neither. All staged DataFrames are checked together.
    """
    tables = CompositeSource(DataFrameSource(existing.spark, **staged), existing)
    rules = get_applicable_constraints(
        tables,
        [rule for rule in WAREHOUSE_CONSTRAINTS if rule.violations.table in staged],
    )
    counts = collect_measure_values(tables, [rule.violations for rule in rules])
    for table in staged:
        if violated := [
            rule
            for rule, count in zip(rules, counts)
            if count and rule.violations.table == table
        ]:
            raise ConstraintError(
                table, violated, find_violating_rows(tables, violated).count()
            )


def find_violating_rows(
    tables: TableSource, constraints: Sequence[Constraint]
) -> DataFrame:
    """Return the rows that violate any of the constraints, which must all apply to the same table."""
    df = original_df = tables.read(constraints[0].violations.table)
    is_violation = F.lit(False)
    for index, constraint in enumerate(constraints):
        count_col = f"_found{index}"
        match constraint.violations:
            case RowCount(_, where):
                is_violation |= F.expr(where)
            case DuplicateCount(_, column):
                duplicate_keys = (
                    original_df.groupBy(column)
                    .agg(F.count("*").alias(count_col))
                    .filter(F.col(count_col) > 1)
                )
                df = df.join(duplicate_keys, column, "left")
                is_violation = is_violation | F.isnotnull(count_col)
            case OrphanCount(_, column, parent):
                parent_keys = (
                    tables.read(parent)
                    .groupBy(column)
                    .agg(F.count("*").alias(count_col))
                )
                df = df.join(parent_keys, column, "left")
                is_violation = is_violation | F.isnull(count_col)
    return df.filter(is_violation).select(original_df.columns)
