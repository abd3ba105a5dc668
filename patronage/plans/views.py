"""Star schema views derived directly from the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import bulk
from patronage.operators.lifetime.mart import customer_base
from patronage.operators.ordering import with_global_row_number
from patronage.operators.star import dimensions, facts
from patronage.operators.star.screening import (
    DEFAULT_POLICY,
    LoadPolicy,
    get_accepted_rows,
)
from patronage.runtime import run_concurrently, materialize
from patronage.sources.tables import TableSource, open_source_folder


def build_keyed_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, generating the surrogate key (second column) in natural key (first column) order."""
    natural_key, surrogate_key, *attributes = columns
    return with_global_row_number(
        df.select(natural_key, *attributes), [natural_key], surrogate_key
    ).select(*columns)


class SourceViews:
    """Dimension and fact views for ad hoc queries that do not need a loaded warehouse.

    The views join on natural keys. Each surrogate key requires a sort, so only the ``keyed`` views include them.
    """

    def __init__(self, source: TableSource, policy: LoadPolicy = DEFAULT_POLICY):
        self.spark = source.spark
        self.policy = policy
        self.read = cache(source.read)

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> SourceViews:
        return cls(open_source_folder(spark, folder))

    @cached_property
    def screened_customers(self) -> DataFrame:
        return dimensions.validate_customers(self.read("src_customer"))

    @cached_property
    def screened_products(self) -> DataFrame:
        return dimensions.validate_products(
            self.read("src_product"), self.read("src_central_product"), self.policy
        )

    @cached_property
    def screened_stores(self) -> DataFrame:
        return dimensions.validate_stores(self.read("src_store"))

    @property
    def customers(self) -> DataFrame:
        return get_accepted_rows(self.screened_customers)

    @property
    def products(self) -> DataFrame:
        return get_accepted_rows(self.screened_products)

    @property
    def stores(self) -> DataFrame:
        return get_accepted_rows(self.screened_stores)

    @cached_property
    def n_sales(self) -> int:
        return self.read("src_sale").count()

    def with_hierarchy(self, products: DataFrame) -> DataFrame:
        return dimensions.with_hierarchy(
            products, self.read("src_category"), self.read("src_brand")
        )

    def with_zone(self, stores: DataFrame) -> DataFrame:
        return dimensions.with_zone(stores, self.read("src_city_zone"), self.policy)

    def screened_dimension(self, name: str) -> DataFrame:
        """Return all source rows of a dimension, with every attribute except the surrogate key."""
        return {
            "dim_customer": lambda: self.screened_customers,
            "dim_product": lambda: self.with_hierarchy(self.screened_products),
            "dim_location": lambda: self.with_zone(self.screened_stores),
        }[name]()

    def locations(self) -> DataFrame:
        """Return the full location dimension."""
        return build_keyed_dimension(
            self.with_zone(self.stores), dimensions.LOCATION_COLUMNS
        )

    def keyed_names(self) -> DataFrame:
        return build_keyed_dimension(
            self.customers, ["customer_id", "customer_key", "full_name"]
        )

    @cached_property
    def dimensions(self) -> facts.Dimensions:
        # Costs come from a join whose size Spark cannot estimate. Once materialized, they are broadcast if small and
        # otherwise use a plain shuffle join, which lets Spark split the partitions of a skewed product.
        costs = materialize(self.products.select("product_id", "unit_cost"))
        return facts.Dimensions(
            self.customers, costs, self.stores, self.policy.calendar
        )

    @cached_property
    def keyed_dimensions(self) -> facts.Dimensions:
        dimension_dfs = run_concurrently(
            self.spark,
            lambda: build_keyed_dimension(
                self.customers, ["customer_id", "customer_key"]
            ),
            lambda: build_keyed_dimension(
                self.products, ["product_id", "product_key", "unit_cost"]
            ),
            lambda: build_keyed_dimension(self.stores, ["store_id", "location_key"]),
        )
        return facts.Dimensions(*dimension_dfs, self.policy.calendar)

    def screened_lines(self) -> DataFrame:
        return facts.validate_lines(
            self.read("src_sale_item"), self.read("src_sale"), self.dimensions
        )

    def lines(self) -> DataFrame:
        return facts.sale_lines(
            self.read("src_sale_item"), self.read("src_sale"), self.dimensions
        )

    def stored_lines(self) -> DataFrame:
        """Materialize the ID and amount columns of ``lines`` for jobs that read them more than once."""
        lines = self.lines()
        columns = [
            "sale_item_id",
            "customer_id",
            "product_id",
            *facts.SALES_COLUMNS_FOR_RETURNS,
        ]
        return materialize(
            lines.select([name for name in columns if name in lines.columns])
        )

    def keyed_lines(self, flagged: bool = False) -> DataFrame:
        """Return valid sale lines with all surrogate keys, plus ``is_returned`` if ``flagged``."""
        lines = facts.sale_lines(
            self._items(flagged),
            self.read("src_sale"),
            self.keyed_dimensions,
            whole=True,
        )
        return facts.with_sales_key(lines, self.keyed_dimensions)

    def screened_returns(self) -> DataFrame:
        return facts.validate_returns(
            self.read("src_return_item"), self._returned_lines(), self.policy.calendar
        )

    def returns(self) -> DataFrame:
        return facts.price_valid_returns(
            self.read("src_return_item"), self._returned_lines(), self.policy.calendar
        )

    def orders(self, flagged: bool = False) -> DataFrame:
        """Return one row per sale that has valid lines, with a count of returned lines if ``flagged``."""
        return self.of_known_customers(self.orders_of_anyone(flagged))

    def orders_of_anyone(self, flagged: bool = False) -> DataFrame:
        """Like ``orders``, but include unknown customers, for jobs that drop them after grouping by customer."""
        dims = self.dimensions
        sales = self.read("src_sale")
        costs = dims.products
        if self.n_sales >= bulk.BULK_ROWS and costs.count() <= bulk.BROADCAST_ROWS:
            costs = costs.hint("broadcast")
        return facts.aggregate_orders_from_source(
            self._items(flagged), sales, costs, dims.stores, dims.calendar
        )

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        return df.join(self.customers.select("customer_id"), "customer_id", "left_semi")

    def customer_base(self, with_name: bool = False, keyed: bool = False) -> DataFrame:
        """Build the input of the lifetime value mart.

        ``with_name`` adds ``full_name``; ``keyed`` adds both ``full_name`` and ``customer_key``.
        """
        if keyed:
            customers, orders = run_concurrently(
                self.spark, self.keyed_names, self.orders_of_anyone
            )
            return customer_base(customers, orders, n_orders=self.n_sales)
        columns = ["customer_id", "full_name"] if with_name else ["customer_id"]
        return customer_base(
            self.customers.select(columns),
            self.orders_of_anyone(),
            n_orders=self.n_sales,
        )

    def _returned_lines(self) -> DataFrame:
        """Build sale lines for returned items only, filtering first to keep the joins small."""
        items = facts.filter_referenced_rows(
            self.read("src_sale_item"), self.read("src_return_item"), "sale_item_id"
        )
        return facts.sale_lines(items, self.read("src_sale"), self.dimensions)

    def _items(self, flagged: bool) -> DataFrame:
        items = self.read("src_sale_item")
        return (
            facts.flag_returned(items, self.read("src_return_item"))
            if flagged
            else items
        )
