"""Lifetime value prediction from the purchase and spend models, with heuristic fallbacks when they cannot be fitted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.money import one_if_zero
from patronage.operators.lifetime.fitting import Fit
from patronage.operators.lifetime.purchases import (
    DAYS_PER_YEAR,
    PurchaseModel,
    alive_probability,
    expected_purchases,
    fit_purchase_model,
    weighted_expected_purchases,
)
from patronage.operators.lifetime.spend import (
    IS_REPEAT_BUYER,
    SpendModel,
    expected_spend,
    fit_spend,
)
from patronage.runtime import run_concurrently, create_small_df

MONTH_DAYS = 30
HEURISTIC_ALIVE_RANGE = (0.05, 0.95)


@dataclass(frozen=True)
class FittedModels:
    purchases: Fit[PurchaseModel]
    spend: Fit[SpendModel]

    def describe(self) -> str:
        """Describe which penalizer or fallback was used to produce the scores."""
        if not self.purchases.converged:
            return "no purchase model converged, so all scores are heuristic"
        purchase_status = (
            f"purchase model converged with penalizer {self.purchases.penalizer}"
        )
        if not self.spend.converged:
            return f"{purchase_status}; no spend model converged, so each buyer's own mean spend is used"
        return f"{purchase_status}; spend model converged with penalizer {self.spend.penalizer}"

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per model. ``parameters`` is null if the model did not converge."""
        rows = [
            (
                name,
                fit.model and list(fit.model),
                fit.penalizer,
                fit.objective,
                fit.n_buyers,
            )
            for name, fit in (("purchases", self.purchases), ("spend", self.spend))
        ]
        schema = "model string, parameters array<double>, penalizer double, objective double, n_buyers bigint"
        return create_small_df(spark, rows, schema)


def fit_models(buyers: DataFrame) -> FittedModels:
    """Fit the purchase and spend models concurrently."""
    return FittedModels(
        *run_concurrently(
            buyers.sparkSession,
            lambda: fit_purchase_model(buyers),
            lambda: fit_spend(buyers),
        )
    )


def predict_cltv(
    purchases: PurchaseModel,
    spend: SpendModel,
    months: int = 12,
    discount_rate: float = 0.01,
) -> Column:
    """Predict a repeat buyer's CLTV as expected spend times expected purchases over ``months``, discounted monthly.

    Each month's purchases are the difference of two cumulative expectations. Summation by parts gives each of these a
    positive weight, which avoids numerical cancellation.
    """
    discount_factors = [
        (1 + discount_rate) ** -month for month in range(1, months + 1)
    ] + [0.0]
    weights = {
        MONTH_DAYS * (index + 1): discount_factors[index] - discount_factors[index + 1]
        for index in range(months)
    }
    return expected_spend(spend) * weighted_expected_purchases(purchases, weights)


def heuristic_activity_columns(favour_recent: bool = False) -> dict[str, Column]:
    """Estimate alive probability and purchases without a model, extrapolating the past purchase rate over a year.

    By default the alive score is ``1 - recency / age``, which decreases as the last purchase gets more recent. This
    keeps scores comparable with those already in use. Set ``favour_recent`` to use ``recency / age`` instead.
    """
    age = one_if_zero("customer_age_days")
    recency_ratio = F.col("recency_days") / age
    score = recency_ratio if favour_recent else 1 - recency_ratio
    low, high = HEURISTIC_ALIVE_RANGE
    return {
        "alive_probability": F.when(score < low, low)
        .when(score > high, high)
        .otherwise(score),
        "expected_purchases_12m": F.col("frequency") * float(DAYS_PER_YEAR) / age,
    }


def score_buyers(
    buyers: DataFrame,
    purchases: PurchaseModel | None,
    spend: SpendModel | None,
    favour_recent: bool = False,
) -> DataFrame:
    """Add unrounded ``alive_probability``, ``expected_purchases_12m`` and ``cltv_predicted_12m``.

    Without a purchase model, the first two fall back to heuristics. If either model is missing, CLTV is the buyer's
    capped mean spend times the expected purchases, undiscounted. Only repeat buyers get a predicted CLTV; others get 0.
    """
    if purchases is None:
        activity_cols = heuristic_activity_columns(favour_recent)
    else:
        activity_cols = {
            "alive_probability": alive_probability(purchases),
            "expected_purchases_12m": expected_purchases(purchases),
        }
    if purchases is None or spend is None:
        cltv = F.col("capped_value") * activity_cols["expected_purchases_12m"]
    else:
        cltv = predict_cltv(purchases, spend)
    return buyers.withColumns(
        {
            **activity_cols,
            "cltv_predicted_12m": F.when(F.expr(IS_REPEAT_BUYER), cltv).otherwise(0.0),
        }
    )
