"""Test ad hoc SQL queries on the warehouse tables. The data is synthetic."""

from __future__ import annotations

import pytest
from patronage.plans import loads
from patronage.sources.catalog import Catalog
from patronage.sources.tables import open_source_folder
from patronage.sources.warehouse import Warehouse
from tests.comparison import assert_same_table

SALES_BY_DATE_SQL_PREFIX = "SELECT sum(net_amount) FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key WHERE "


@pytest.fixture(scope="module")
def loaded(spark, small):
    warehouse = loads.load_star(
        open_source_folder(spark, small), Warehouse.in_scratch(spark)
    )
    return warehouse, Catalog(warehouse)


@pytest.mark.parametrize("name", [*loads.DIMENSIONS, *loads.FACTS])
def test_view_matches_underlying_table(loaded, name):
    warehouse, catalog = loaded
    expected_df = warehouse.star.read(name).drop(
        *warehouse.star[name].layout.partitions
    )
    assert_same_table(catalog.sql(f"SELECT * FROM {name}"), expected_df.toArrow())
