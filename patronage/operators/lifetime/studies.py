"""Analyses built on the lifetime value models: holdout backtest, cohort comparison and net margin CLTV."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.money import to_money
from patronage.operators.lifetime.purchases import (
    DAYS_PER_YEAR,
    PurchaseModel,
    alive_probability,
    expected_purchases,
    fit_purchase_model,
    fit_purchase_models_by_group,
)
from patronage.operators.lifetime.rfm import (
    RFM_COLUMNS,
    with_snapshot_age,
    cap_spend,
    build_rfm_summary,
    summarise_buyers,
)
from patronage.operators.lifetime.spend import fit_spend
from patronage.operators.lifetime.value import score_buyers
from patronage.runtime import materialize, create_small_df


def run_holdout_backtest(
    purchase_days: DataFrame, buyer_col: str, holdout_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Fit the purchase model without the last ``holdout_days`` and return predicted and actual purchases per buyer.

    Buyers whose first purchase is in the holdout period are excluded. The prediction is null if no fit converges.
    """
    purchase_days = materialize(purchase_days)
    latest_date = purchase_days.agg(F.max("day")).first()[0]
    cutoff = latest_date and latest_date - timedelta(days=holdout_days)
    is_holdout = F.col("day") > F.lit(cutoff).cast("date")
    actuals = purchase_days.filter(is_holdout).groupBy(buyer_col).count()
    calibration = with_snapshot_age(
        summarise_buyers(purchase_days.filter(~is_holdout), buyer_col), cutoff
    ).select(buyer_col, "snapshot_date", *RFM_COLUMNS)
    calibration = materialize(calibration.join(actuals, buyer_col, "left"))
    model = fit_purchase_model(calibration).model
    return calibration.select(
        buyer_col,
        F.col("snapshot_date").alias("cutoff_date"),
        *RFM_COLUMNS,
        (
            expected_purchases(model, holdout_days)
            if model
            else F.lit(None).cast("double")
        ).alias("predicted_purchases"),
        F.coalesce("count", F.lit(0)).cast("int").alias("actual_purchases"),
    )


def compare_cohorts(buyers: DataFrame, cohort_col: str) -> DataFrame:
    """Fit one purchase model per cohort and return its parameters with the cohort's mean alive probability."""
    fits = fit_purchase_models_by_group(buyers, cohort_col)
    models = create_small_df(
        buyers.sparkSession,
        [(key, fit.n_buyers, *fit.model, fit.objective) for key, fit in fits.items()],
        f"{cohort_col} int, n_buyers bigint, r double, alpha double, a double, b double, objective double",
    )
    cohort_model = PurchaseModel(*map(F.col, PurchaseModel._fields))
    buyers_with_params = models.join(
        buyers.select(cohort_col, *RFM_COLUMNS), cohort_col
    )
    return buyers_with_params.groupBy(*models.columns).agg(
        F.avg(alive_probability(cohort_model)).alias("mean_alive")
    )


def compute_net_margin_cltv(
    orders: DataFrame, returns: DataFrame, purchase_model: PurchaseModel
) -> DataFrame:
    """Compute historic and predicted CLTV as margin net of returns. Lost margin is booked on the original sale date."""
    order_margins = orders.select("customer_id", "sale_timestamp", "margin")
    return_margins = returns.select(
        "customer_id", "sale_timestamp", -F.col("margin_lost")
    )
    buyers = cap_spend(
        build_rfm_summary(
            order_margins.union(return_margins),
            "customer_id",
            "sale_timestamp",
            "margin",
        )
    )
    return score_buyers(buyers, purchase_model, fit_spend(buyers).model).select(
        "customer_id",
        to_money("value").alias("net_margin_historic"),
        "frequency",
        "capped_value",
        F.col("cltv_predicted_12m").alias("net_margin_12m"),
    )
