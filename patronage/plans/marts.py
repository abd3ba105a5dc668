"""Build the lifetime value and segment marts. A mart is overwritten only after its models have been fitted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from patronage.operators.lifetime.mart import (
    IS_BUYER,
    customer_base,
    lifetime_mart,
    compute_mart_totals,
)
from patronage.operators.lifetime.purchases import PurchaseModel
from patronage.operators.lifetime.spend import SpendModel
from patronage.operators.lifetime.value import FittedModels, fit_models
from patronage.operators.quality.constraints import enforce
from patronage.operators.segments.evaluation import SWEEP_SCHEMA
from patronage.operators.segments.mart import Segmentation, segment_buyers
from patronage.operators.segments.profiles import profiles_to_df
from patronage.operators.star.dimensions import CUSTOMER_COLUMNS
from patronage.operators.star.facts import aggregate_orders_from_lines
from patronage.plans import saved
from patronage.plans.views import SourceViews, build_keyed_dimension
from patronage.runtime import run_concurrently, scratch_scope, create_small_df
from patronage.sources.metrics_csv import write_metrics
from patronage.sources.warehouse import (
    Warehouse,
    write_pending_tables,
    publish_all,
    with_loaded_at,
)

LIFETIME_MART = "customer_lifetime_value"
LIFETIME_MODELS = "lifetime_models"
SEGMENT_MART = "customer_segments"
SEGMENT_PROFILES = "segment_profiles"

log = logging.getLogger(__name__)


def read_customer_base(warehouse: Warehouse) -> DataFrame:
    """Build the ``customer_base`` from the stored star schema."""
    customers = warehouse.star.read("dim_customer")
    lines = warehouse.star.read("fact_sales")
    n_lines = lines.count()
    return customer_base(
        customers,
        aggregate_orders_from_lines(lines.drop("is_returned"), n_lines),
        n_orders=n_lines,
    )


def build_lifetime_mart(
    warehouse: Warehouse, base_df: DataFrame
) -> tuple[FittedModels, Row]:
    """Fit both models to a ``customer_base`` and write them with the mart. Return the fits and the mart totals."""
    fits = fit_models(base_df.filter(IS_BUYER))
    mart = lifetime_mart(base_df, fits.purchases.model, fits.spend.model)
    write_marts(
        warehouse,
        {LIFETIME_MART: mart, LIFETIME_MODELS: fits.frame(warehouse.spark).coalesce(1)},
    )
    totals = compute_mart_totals(warehouse.marts.read(LIFETIME_MART)).first()
    log.info(
        "Lifetime value mart: %s; %s",
        fits.describe(),
        ", ".join(f"{k} {v}" for k, v in totals.asDict().items()),
    )
    return fits, totals


def read_models(warehouse: Warehouse) -> tuple[PurchaseModel | None, SpendModel | None]:
    """Read the most recently fitted models. A model that did not converge is returned as ``None``."""
    params = dict(
        warehouse.marts.read(LIFETIME_MODELS).select("model", "parameters").collect()
    )
    return params["purchases"] and PurchaseModel(*params["purchases"]), params[
        "spend"
    ] and SpendModel(*params["spend"])


def rescore_lifetime_mart(
    warehouse: Warehouse,
    base_df: DataFrame,
    purchase_model: PurchaseModel | None,
    spend_model: SpendModel | None,
) -> None:
    """Overwrite the mart with scores from the given models, without refitting."""
    write_marts(
        warehouse, {LIFETIME_MART: lifetime_mart(base_df, purchase_model, spend_model)}
    )


def build_segment_mart(warehouse: Warehouse, seed: int = 42) -> Segmentation:
    """Segment the buyers in the stored lifetime value mart, write the result and export the metrics for each K."""
    result = segment_buyers(warehouse.marts.read(LIFETIME_MART), seed)
    profiles = profiles_to_df(warehouse.spark, result.profiles)
    write_marts(
        warehouse, {SEGMENT_MART: result.rows, SEGMENT_PROFILES: profiles.coalesce(1)}
    )
    write_metrics(
        create_small_df(warehouse.spark, result.candidates, SWEEP_SCHEMA),
        warehouse.exports,
    )
    for profile in result.profiles:
        log.info(
            "Cluster %d, %s: %d buyers; mean value %.2f, orders %.1f, alive %.3f, margin %.2f",
            *profile,
        )
    return result


def build_marts(warehouse: Warehouse, views: SourceViews) -> None:
    """Fit and write both marts directly from the source tables. The only star schema table written is ``dim_customer``."""

    def write_customer_dimension() -> DataFrame:
        warehouse.star["dim_customer"].replace(
            with_loaded_at(build_keyed_dimension(views.customers, CUSTOMER_COLUMNS))
        )
        return warehouse.star.read("dim_customer")

    customers, orders = run_concurrently(
        warehouse.spark, write_customer_dimension, views.orders_of_anyone
    )
    with scratch_scope(warehouse.spark):
        build_lifetime_mart(
            warehouse, customer_base(customers, orders, n_orders=views.n_sales)
        )
        build_segment_mart(warehouse)


def build_marts_from_saved_models(warehouse: Warehouse) -> None:
    """Write both marts from the stored star schema using the saved models and centroids, with no fitting or 2D embedding."""
    with scratch_scope(warehouse.spark):
        rescore_lifetime_mart(
            warehouse,
            read_customer_base(warehouse),
            saved.PURCHASE_MODEL,
            saved.SPEND_MODEL,
        )
        buyers = saved.assign_segments(warehouse.marts.read(LIFETIME_MART)).filter(
            IS_BUYER
        )
        columns = [
            "customer_id",
            "customer_key",
            "cluster_id",
            "cluster_name",
            "snapshot_date",
        ]
        write_marts(warehouse, {SEGMENT_MART: buyers.select(columns)})


def write_marts(warehouse: Warehouse, tables: dict[str, DataFrame]) -> None:
    """Overwrite the named marts, all or nothing. Raise ``ConstraintError`` if any of them violates a constraint."""
    pending_writes = write_pending_tables(
        {warehouse.marts[name]: with_loaded_at(df) for name, df in tables.items()}
    )
    enforce(
        warehouse.star,
        **{
            name: pending_write.read()
            for name, pending_write in zip(tables, pending_writes)
        },
    )
    publish_all(pending_writes)
