"""The calendar, customer, product and location dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.dates import Period, date_key, to_day, year_month
from patronage.functions.money import rounded_percent
from patronage.operators.star.screening import DEFAULT_POLICY, LoadPolicy, screen

# Spanish month and weekday names. Weekdays start on Monday.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()
DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()

FULL_NAME = "trim(concat_ws(' ', nullif(first_name, ''), nullif(last_name, ''), nullif(last_name2, '')))"

# The first two columns of each dimension are its natural key and its surrogate key.
CUSTOMER_COLUMNS = "customer_id customer_key full_name email phone signup_date signup_year signup_month".split()
PRODUCT_COLUMNS = (
    "product_id product_key product_name sku barcode category_name brand_name manufacturer unit_price unit_cost "
    "margin_pct cost_was_imputed"
).split()
LOCATION_COLUMNS = (
    "store_id location_key store_name address postal_code district city area_type zone_orientation latitude "
    "longitude opened_date"
).split()
DIMENSION_COLUMNS = {
    "dim_customer": CUSTOMER_COLUMNS,
    "dim_product": PRODUCT_COLUMNS,
    "dim_location": LOCATION_COLUMNS,
}


def calendar(
    spark: SparkSession,
    period: Period = DEFAULT_POLICY.calendar,
    month_names: Sequence[str] = MONTH_NAMES,
    day_names: Sequence[str] = DAY_NAMES,
) -> DataFrame:
    """Build the date dimension with one row per day of ``period``, using ISO week and weekday numbers."""
    days = spark.range(period.n_days, numPartitions=1).select(
        F.date_add(F.lit(period.first), F.col("id").cast("int")).alias("full_date")
    )
    weekday = F.weekday("full_date") + 1

    def as_smallint(column: Column, name: str) -> Column:
        return column.cast("smallint").alias(name)

    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        as_smallint(F.year("full_date"), "year"),
        as_smallint(F.quarter("full_date"), "quarter"),
        as_smallint(F.month("full_date"), "month"),
        F.element_at(F.lit(list(month_names)), F.month("full_date")).alias(
            "month_name"
        ),
        as_smallint(F.weekofyear("full_date"), "week_of_year"),
        as_smallint(F.dayofmonth("full_date"), "day_of_month"),
        as_smallint(weekday, "day_of_week"),
        F.element_at(F.lit(list(day_names)), weekday).alias("day_name"),
        (weekday >= 6).alias("is_weekend"),
        year_month("full_date").alias("year_month"),
    )


def validate_customers(customers: DataFrame) -> DataFrame:
    """Add the full name and signup cohort, and mark customers with a null ``created_at`` as rejected."""
    enriched_df = customers.withColumns(
        {
            "full_name": F.expr(FULL_NAME),
            "signup_date": to_day("created_at"),
            "signup_year": F.year("created_at").cast("smallint"),
            "signup_month": year_month("created_at"),
        }
    )
    return screen(enriched_df, {"created_at": F.col("created_at").isNotNull()})


def validate_products(
    products: DataFrame, master_products: DataFrame, policy: LoadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Join the local catalogue to the master data, and mark products with a null name or price as rejected.

    The master price takes precedence over the local price. A missing cost is imputed as a fraction of the price. The
    margin is computed before that cost is rounded to cents, so all imputed products have the same margin.
    """
    price = F.coalesce("unit_price", "price")
    cost = F.coalesce("unit_cost", price * F.lit(policy.cost_ratio))
    priced_df = products.join(master_products, "product_id", "left").withColumns(
        {
            "product_name": F.col("name"),
            "unit_price": price,
            "unit_cost": cost.cast("decimal(10,2)"),
            "margin_pct": F.when(price > 0, rounded_percent(price - cost, price)),
            "cost_was_imputed": F.col("unit_cost").isNull(),
        }
    )
    return screen(
        priced_df,
        {"name": F.col("name").isNotNull(), "price": F.col("unit_price").isNotNull()},
    )


def with_hierarchy(
    products: DataFrame, categories: DataFrame, brands: DataFrame
) -> DataFrame:
    """Add category and brand names. A missing master category falls back to the local free-text category."""
    return (
        products.join(
            categories.select("category_id", F.col("name").alias("category_name")),
            "category_id",
            "left",
        )
        .join(
            brands.select("brand_id", F.col("name").alias("brand_name")),
            "brand_id",
            "left",
        )
        .withColumn("category_name", F.coalesce("category_name", "category"))
    )


def validate_stores(stores: DataFrame) -> DataFrame:
    """Add ``store_name``, and mark stores with a null name as rejected."""
    return screen(
        stores.withColumn("store_name", F.col("name")),
        {"name": F.col("name").isNotNull()},
    )


def with_zone(
    stores: DataFrame, zones: DataFrame, policy: LoadPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add district and area attributes to validated stores by postal code.

    The zone table has no unique key, so it is deduplicated to the lexicographically first row per postal code to avoid
    join fan-out. The zone's city takes precedence over the store's, but rejected stores keep their original values.
    """
    zone_cols = ("district", "city", "area_type", "zone_orientation")
    window = Window.partitionBy("postal_code").orderBy(
        *map(F.asc_nulls_last, zone_cols)
    )
    deduped_zones = (
        zones.withColumn("precedence", F.row_number().over(window))
        .filter("precedence = 1")
        .select("postal_code", *zone_cols)
        .withColumnRenamed("city", "zone_city")
    )
    resolved_city = F.coalesce("zone_city", "city", F.lit(policy.default_city))
    city = F.when(F.col("reason").isNull(), resolved_city).otherwise(F.col("city"))
    return (
        stores.join(deduped_zones, "postal_code", "left")
        .withColumn("city", city)
        .drop("zone_city")
    )
