"""Schemas of the operational tables and foreign keys of the warehouse tables."""

from collections.abc import Iterable

# The first column is the primary key, except in ``src_city_zone``.
SOURCE_SCHEMAS = {
    "src_sale_item": (
        "sale_item_id bigint, sale_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
        "subtotal decimal(12,2), offer_id bigint"
    ),
    "src_sale": "sale_id bigint, customer_id bigint, store_id bigint, sale_date timestamp_ntz",
    "src_return_item": (
        "return_id bigint, sale_item_id bigint, reason_id bigint, return_date timestamp_ntz, quantity int"
    ),
    "src_customer": (
        "customer_id bigint, first_name string, last_name string, last_name2 string, email string, phone string, "
        "created_at timestamp_ntz"
    ),
    "src_product": "product_id bigint, name string, category string, manufacturer string, price decimal(10,2)",
    "src_central_product": (
        "product_id bigint, sku string, barcode string, category_id bigint, brand_id bigint, "
        "unit_price decimal(10,2), unit_cost decimal(10,2)"
    ),
    "src_store": (
        "store_id bigint, name string, address string, postal_code string, city string, latitude decimal(9,6), "
        "longitude decimal(9,6), opened_date date"
    ),
    "src_city_zone": "postal_code string, district string, city string, area_type string, zone_orientation string",
    "src_category": "category_id bigint, name string",
    "src_brand": "brand_id bigint, name string",
    "src_return_reason": "reason_id bigint, reason string",
    "src_offer": "offer_id bigint, description string, discount_pct decimal(5,2), start_date date, end_date date",
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)


def source_columns(table: str) -> list[str]:
    """Return the column names of an operational table in schema order."""
    return [field.split()[0] for field in SOURCE_SCHEMAS[table].split(", ")]


_DIMENSION_KEYS = {
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "location_key": "dim_location",
    "date_key": "dim_date",
}
# Maps each warehouse table to {foreign key column: referenced table}. Parent tables are listed before their children.
FOREIGN_KEYS = {
    "fact_sales": _DIMENSION_KEYS,
    "fact_returns": {"sale_item_key": "fact_sales", **_DIMENSION_KEYS},
    "customer_lifetime_value": {"customer_key": "dim_customer"},
    "customer_segments": {"customer_key": "dim_customer"},
}


def sort_topologically(tables: Iterable[str]) -> list[str]:
    """Sort table names so that each table comes after the tables it references."""
    return sorted(
        tables,
        key=lambda name: list(FOREIGN_KEYS).index(name) if name in FOREIGN_KEYS else -1,
    )


def get_dependent_tables(tables: Iterable[str]) -> list[str]:
    """Return the tables that reference any of ``tables``, directly or transitively, in topological order."""
    visited, dependents = set(tables), []
    for child, foreign_keys in FOREIGN_KEYS.items():
        if visited.intersection(foreign_keys.values()):
            visited.add(child)
            dependents.append(child)
    return dependents
