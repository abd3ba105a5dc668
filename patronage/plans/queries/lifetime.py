"""Queries on purchase history, the purchase and spend models, and lifetime value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lifetime import mart, rfm, studies
from patronage.operators.lifetime.fitting import Fit
from patronage.operators.lifetime.purchases import (
    PurchaseModel,
    alive_probability,
    expected_purchases,
    fit_purchase_model,
)
from patronage.operators.lifetime.rfm import RFM_COLUMNS
from patronage.operators.lifetime.spend import (
    IS_REPEAT_BUYER,
    SpendModel,
    expected_spend,
    fit_spend,
)
from patronage.operators.lifetime.value import score_buyers
from patronage.plans import marts, saved
from patronage.plans.views import SourceViews
from patronage.runtime import materialize, create_small_df
from patronage.sources.tables import ParquetFolder
from patronage.sources.warehouse import Warehouse

_SUMMARY_COLUMNS = [*RFM_COLUMNS, "monetary_value"]


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's purchase history with historic and simple lifetime value."""
    views = SourceViews.of_folder(spark, folder)
    return mart.build_customer_history(views.customers, views.orders_of_anyone())


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each buyer's frequency, recency, age and monetary value."""
    return _build_buyer_summary(spark, folder).select(
        "customer_id", *_SUMMARY_COLUMNS, "snapshot_date"
    )


def rfm_spend_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Return monetary values capped at their exact 99.9th percentile."""
    return _build_buyer_summary(spark, folder, capped=True).select(
        "customer_id", "monetary_value", "spend_cap", "capped_value"
    )


def event_rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the RFM summary from purchase events. Null and non-finite values are treated as 0."""
    events = ParquetFolder(spark, folder).read("events")
    purchases = events.filter(
        "event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL"
    )
    value = F.when(F.abs("value") < float("inf"), F.col("value")).otherwise(0.0)
    return rfm.build_rfm_summary(purchases, "user_id", "ts", value).select(
        "user_id", *_SUMMARY_COLUMNS, "snapshot_date"
    )


def rfm_snapshot_backfill(
    spark: SparkSession, folder: str, model: PurchaseModel = saved.PURCHASE_MODEL
) -> DataFrame:
    """Backfill year-end snapshots of each buyer's RFM summary and probability of being active."""
    snapshots = rfm.build_year_end_summaries(
        _known_customer_purchase_days(spark, folder), "customer_id"
    )
    p_alive = alive_probability(model).alias("alive_probability")
    return snapshots.select("snapshot_date", "customer_id", *_SUMMARY_COLUMNS, p_alive)


def bgnbd_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the BG/NBD purchase and dropout model to all buyers."""
    return _fit_to_df(
        spark,
        fit_purchase_model(_build_buyer_summary(spark, folder)),
        PurchaseModel._fields,
        "n_buyers",
    )


def bgnbd_fit_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one BG/NBD purchase model per signup year."""
    return studies.compare_cohorts(_build_buyer_summary(spark, folder), "signup_year")


def gamma_gamma_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the Gamma-Gamma spend model to repeat buyers."""
    return _fit_to_df(
        spark,
        fit_spend(_build_buyer_summary(spark, folder, capped=True)),
        SpendModel._fields,
        "n_repeaters",
    )


def alive_scores(
    spark: SparkSession, folder: str, model: PurchaseModel = saved.PURCHASE_MODEL
) -> DataFrame:
    """Return the probability that each buyer is still active."""
    p_alive = alive_probability(model).alias("alive_probability")
    return _build_buyer_summary(spark, folder).select(
        "customer_id", *RFM_COLUMNS, p_alive
    )


def purchase_forecast(
    spark: SparkSession, folder: str, model: PurchaseModel = saved.PURCHASE_MODEL
) -> DataFrame:
    """Forecast each buyer's number of purchase days over the next year."""
    return _build_buyer_summary(spark, folder).select(
        "customer_id", expected_purchases(model).alias("expected_purchases_12m")
    )


def spend_forecast(
    spark: SparkSession, folder: str, model: SpendModel = saved.SPEND_MODEL
) -> DataFrame:
    """Forecast each repeat buyer's spend per purchase day."""
    repeat_buyers = _build_buyer_summary(spark, folder, capped=True).filter(
        IS_REPEAT_BUYER
    )
    return repeat_buyers.select(
        "customer_id",
        "frequency",
        "capped_value",
        expected_spend(model).alias("expected_spend"),
    )


def cltv_forecast(
    spark: SparkSession,
    folder: str,
    purchases: PurchaseModel = saved.PURCHASE_MODEL,
    spend: SpendModel = saved.SPEND_MODEL,
) -> DataFrame:
    """Forecast each buyer's discounted revenue over the next twelve months."""
    scored_df = score_buyers(
        _build_buyer_summary(spark, folder, capped=True), purchases, spend
    )
    return scored_df.select("customer_id", "cltv_predicted_12m")


def heuristic_cltv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heuristic fallback scores used when no model can be fitted."""
    scored_df = score_buyers(
        _build_buyer_summary(spark, folder, capped=True), purchases=None, spend=None
    )
    return scored_df.select(
        "customer_id",
        "alive_probability",
        "expected_purchases_12m",
        "cltv_predicted_12m",
    )


def purchase_holdout_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each buyer's forecast and actual purchases, using the last year as the holdout period."""
    return studies.run_holdout_backtest(
        _known_customer_purchase_days(spark, folder), "customer_id"
    )


def net_margin_cltv(
    spark: SparkSession, folder: str, purchases: PurchaseModel = saved.PURCHASE_MODEL
) -> DataFrame:
    """Return historic and predicted lifetime value, measured as margin net of returns."""
    views = SourceViews.of_folder(spark, folder)
    return studies.compute_net_margin_cltv(views.orders(), views.returns(), purchases)


def cltv_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both models and write each customer's historic, simple and predicted lifetime value."""
    warehouse = Warehouse.in_scratch(spark)
    marts.build_lifetime_mart(
        warehouse, SourceViews.of_folder(spark, folder).customer_base(keyed=True)
    )
    return warehouse.marts.read(marts.LIFETIME_MART).select(mart.MART_COLUMNS)


def cltv_rescore(
    spark: SparkSession,
    folder: str,
    purchases: PurchaseModel = saved.PURCHASE_MODEL,
    spend: SpendModel = saved.SPEND_MODEL,
) -> DataFrame:
    """Score and write the lifetime value mart with the given models, without refitting."""
    warehouse = Warehouse.in_scratch(spark)
    base_df = SourceViews.of_folder(spark, folder).customer_base(keyed=True)
    marts.rescore_lifetime_mart(warehouse, base_df, purchases, spend)
    return warehouse.marts.read(marts.LIFETIME_MART).select(mart.MART_COLUMNS)


def cltv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals for the lifetime value mart scored with the saved models."""
    return mart.compute_mart_totals(
        saved.score_lifetime_mart(SourceViews.of_folder(spark, folder))
    )


def _unfiltered_purchase_days(views: SourceViews) -> DataFrame:
    return rfm.aggregate_purchase_days(
        views.orders_of_anyone(), "customer_id", "sale_timestamp", "amount"
    )


def _known_customer_purchase_days(spark: SparkSession, folder: str) -> DataFrame:
    views = SourceViews.of_folder(spark, folder)
    return views.of_known_customers(_unfiltered_purchase_days(views))


def _build_buyer_summary(
    spark: SparkSession, folder: str, capped: bool = False
) -> DataFrame:
    views = SourceViews.of_folder(spark, folder)
    customers = views.customers.select("customer_id", "signup_year")
    buyers = materialize(
        rfm.summarise_buyers(_unfiltered_purchase_days(views), "customer_id").join(
            customers, "customer_id"
        )
    )
    snapshot_date, n_buyers = rfm.get_last_purchase_and_buyer_count(buyers)
    return rfm.with_snapshot_age(
        rfm.cap_spend(buyers, n_buyers=n_buyers) if capped else buyers, snapshot_date
    )


def _fit_to_df(
    spark: SparkSession, fit: Fit, parameters: tuple[str, ...], counted: str
) -> DataFrame:
    double_fields = ", ".join(
        f"{name} double" for name in (*parameters, "penalizer", "objective")
    )
    row = (
        *(fit.model or [None] * len(parameters)),
        fit.penalizer,
        fit.objective,
        fit.n_buyers,
        fit.converged,
    )
    return create_small_df(
        spark, [row], f"{double_fields}, {counted} bigint, converged boolean"
    )
