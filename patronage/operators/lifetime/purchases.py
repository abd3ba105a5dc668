"""The BG/NBD model of repeat purchases and dropout (Fader, Hardie and Lee, Marketing Science, 2005).

Purchases follow a Poisson process whose rate is Gamma(r, alpha) distributed across buyers. After each repeat purchase,
a buyer drops out permanently with a Beta(a, b) distributed probability. In the formulas, x is a buyer's frequency,
t the recency and T the age.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import log_rising
from patronage.operators.lifetime.fitting import (
    PENALIZERS,
    Expansion,
    Fit,
    first_converging,
    minimise,
)
from patronage.operators.lifetime.rfm import RFM_COLUMNS
from patronage.operators.passes import passes_over
from patronage.runtime import run_concurrently, materialize

DAYS_PER_YEAR = 365

_INITIAL_PARAMS = np.array(
    [
        (r, alpha, a, 2.0)
        for r, alpha, a in product((0.4, 1.5), (0.01, 0.05, 0.3), (0.2, 1.0))
    ]
)
# A small group can have a second local minimum, where buyers drop out either after their first repeat purchase or never.
_BOUNDARY_INITIAL_PARAMS = _INITIAL_PARAMS * [1, 1, 1e-3, 1e-3]
_SERIES_TOLERANCE = 1e-16
_SERIES_CELLS = 1 << 20


class PurchaseModel(NamedTuple):
    """BG/NBD parameters, with ``alpha`` in days. Scoring expressions also accept columns in place of scalars."""

    r: float
    alpha: float
    a: float
    b: float


def fit_purchase_model(
    buyers: DataFrame, penalizers: Sequence[float] = PENALIZERS
) -> Fit[PurchaseModel]:
    """Fit the model to all buyers, including those with a single purchase day.

    Time is scaled by the maximum age during fitting, so that ``alpha`` is penalized like the other parameters.
    """
    patterns, group_sizes, time_scales = _aggregate_rfm_patterns(buyers, F.lit(0))
    if not group_sizes:
        return Fit(0)
    with passes_over(patterns) as dataset:
        return first_converging(
            dataset,
            log_likelihood,
            _INITIAL_PARAMS,
            group_sizes[0],
            partial(_rescale_to_days, time_scales[0]),
            penalizers,
        )


def fit_purchase_models_by_group(
    buyers: DataFrame, group_col: str, penalizer: float = PENALIZERS[0]
) -> dict[int, Fit[PurchaseModel]]:
    """Fit one model per value of a low-cardinality integer column, such as the signup year.

    All groups are optimized in the same passes over the data, and each stays distributed across the cluster. If a
    group's objective has no minimum, the fit returns the parameters at which further improvement became negligible.
    """
    patterns, group_sizes, time_scales = _aggregate_rfm_patterns(
        buyers, F.col(group_col)
    )
    with passes_over(patterns) as dataset:
        optimize = partial(
            minimise, dataset, log_likelihood, sizes=group_sizes, penalizer=penalizer
        )
        runs = run_concurrently(
            buyers.sparkSession,
            partial(optimize, _INITIAL_PARAMS),
            partial(optimize, _BOUNDARY_INITIAL_PARAMS),
        )
    fits = {}
    for key, size in group_sizes.items():
        best = min(
            (optima[key] for optima in runs), key=lambda optimum: optimum.objective
        )
        fits[key] = Fit(
            size,
            _rescale_to_days(time_scales[key], *best.parameters.tolist()),
            penalizer,
            best.objective,
        )
    return fits


def alive_probability(model: PurchaseModel) -> Column:
    """Return the probability that a buyer has not dropped out. It is 1 for buyers with no repeat purchase."""
    r, alpha, a, b = map(F.lit, model)
    x, t, age = map(F.col, RFM_COLUMNS)
    dropout_odds = a / (b + (x - 1)) * F.pow((alpha + age) / (alpha + t), r + x)
    return F.when(x == 0, 1.0).otherwise(1 / (1 + dropout_odds))


def expected_purchases(model: PurchaseModel, days: float = DAYS_PER_YEAR) -> Column:
    """Return a buyer's expected number of purchase days within the next ``days`` days."""
    return weighted_expected_purchases(model, {days: 1.0})


def weighted_expected_purchases(
    model: PurchaseModel, weights: Mapping[float, float]
) -> Column:
    """Return a weighted sum of the expected purchases over several horizons, given as ``{days: weight}``.

    The expectation contains a hypergeometric series whose length varies by row, so it is evaluated in an Arrow UDF.
    """
    if min(model) <= 0:
        raise ValueError(
            f"The parameters of a purchase model must be positive: {model}"
        )
    horizons = np.array(list(weights), dtype=float)
    horizon_weights = np.array(list(weights.values()))

    @F.arrow_udf("double")
    def purchases_if_alive(frequency: pa.Array, age: pa.Array) -> pa.Array:
        packed_pairs, inverse = np.unique(
            frequency.to_numpy().astype(np.int64) << 32 | age.to_numpy(),
            return_inverse=True,
        )
        by_horizon = [
            _expected_purchases_if_alive(
                model, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF, days
            )
            for days in horizons
        ]
        return pa.array((horizon_weights @ np.array(by_horizon))[inverse])

    non_null_inputs = [
        F.coalesce(name, F.lit(0)) for name in ("frequency", "customer_age_days")
    ]
    return alive_probability(model) * purchases_if_alive(*non_null_inputs)


def log_likelihood(parameters: np.ndarray, rows: Mapping[str, np.ndarray]) -> Expansion:
    """Compute the weighted log-likelihood of the rows, with its gradient and Hessian in ``(r, alpha, a, b)``.

    Each row contributes the log-likelihood of its history with the buyer still active, plus ``ln(1 + dropout odds)``.
    """
    r, alpha, a, b = parameters
    x, weight = rows["x"], rows["weight"]
    alpha_age = alpha + rows["age"]
    alpha_t = alpha + rows["t"]
    b_shifted = b + np.maximum(x - 1, 0)
    log_rising_r, log_rising_b, log_rising_ab = (
        log_rising(z, x) @ weight for z in (r, b, a + b)
    )
    n = weight.sum()
    shape = r + x
    log_alpha_age = np.log(alpha_age)

    alive_log_lik = (
        log_rising_r[0]
        + log_rising_b[0]
        - log_rising_ab[0]
        + n * r * np.log(alpha)
        - weight @ (shape * log_alpha_age)
    )
    gradient = np.array(
        [
            log_rising_r[1] + n * np.log(alpha) - weight @ log_alpha_age,
            n * r / alpha - weight @ (shape / alpha_age),
            -log_rising_ab[1],
            log_rising_b[1] - log_rising_ab[1],
        ]
    )
    hessian = np.diag(
        [
            log_rising_r[2],
            weight @ (shape / alpha_age**2) - n * r / alpha**2,
            0,
            log_rising_b[2],
        ]
    )
    hessian[2:, 2:] -= log_rising_ab[2]

    log_ratio = log_alpha_age - np.log(alpha_t)
    log_ratio_grad = 1 / alpha_age - 1 / alpha_t
    log_odds = np.where(x > 0, np.log(a / b_shifted) + shape * log_ratio, -np.inf)
    log1p_odds = np.logaddexp(0, log_odds)
    dropout_weight = weight * np.exp(log_odds - log1p_odds)
    log_odds_grad = np.stack(
        [log_ratio, shape * log_ratio_grad, np.full(len(x), 1 / a), -1 / b_shifted]
    )
    hessian += np.diag(
        [
            0,
            dropout_weight @ (shape * (alpha_t**-2 - alpha_age**-2)),
            -dropout_weight.sum() / a**2,
            dropout_weight @ b_shifted**-2,
        ]
    )
    hessian[[0, 1], [1, 0]] += (
        n / alpha - weight @ (1 / alpha_age) + dropout_weight @ log_ratio_grad
    )
    hessian += (
        log_odds_grad * (dropout_weight * np.exp(-log1p_odds))
    ) @ log_odds_grad.T
    return Expansion(
        alive_log_lik + weight @ log1p_odds,
        gradient + log_odds_grad @ dropout_weight,
        hessian,
    )


def _rescale_to_days(
    span: int, r: float, alpha: float, a: float, b: float
) -> PurchaseModel:
    return PurchaseModel(r, alpha * span, a, b)


def _aggregate_rfm_patterns(
    buyers: DataFrame, group: Column
) -> tuple[DataFrame, dict[int, int], dict[int, int]]:
    """Return distinct time-scaled ``(x, t, T)`` rows weighted by buyer count, plus each group's size and time scale."""
    patterns = materialize(
        buyers.groupBy(group.cast("int").alias("group"), *RFM_COLUMNS).count()
    )
    group_stats = (
        patterns.groupBy("group")
        .agg(F.sum("count"), F.max("customer_age_days"))
        .collect()
    )
    group_sizes = {key: size for key, size, _ in group_stats}
    time_scales = {key: max_age or 1 for key, _, max_age in group_stats}
    time_scale = F.coalesce(
        *(F.when(F.col("group") == key, days) for key, days in time_scales.items()),
        F.lit(1),
    )
    scaled = patterns.select(
        "group",
        F.col("count").cast("double").alias("weight"),
        F.col("frequency").alias("x"),
        (F.col("recency_days") / time_scale).alias("t"),
        (F.col("customer_age_days") / time_scale).alias("age"),
    )
    return scaled, group_sizes, time_scales


def _expected_purchases_if_alive(
    model: PurchaseModel, x: np.ndarray, age: np.ndarray, days: float
) -> np.ndarray:
    """Evaluate ``c / (a - 1) * [1 - (1 - z) ** (a - 1) * 2F1(a + b - 1 - r, a - 1; c; z)]``, ``c = a + b + x - 1``.

    This is Euler's transformation of the published form, and its terms do not grow with ``x``. The factor
    ``(a - 1) / c`` of the series is cancelled analytically, which removes the poles at ``a = 1`` and ``c = 0``.
    """
    r, alpha, a, b = model
    z = days / (alpha + age + days)
    log_one_minus_z = -np.log1p(days / (alpha + age))
    term = (a + b - 1 - r) * z
    series = term.copy()
    active_rows, j = np.arange(len(x)), 1
    while len(active_rows):
        term_indices = (
            j
            + np.arange(max(min(j + 7, _SERIES_CELLS // len(active_rows)), 1))[:, None]
        )
        ratio_coeffs = (
            (a + b - 1 - r + term_indices)
            * (a + (term_indices - 1))
            / (term_indices + 1)
        )
        terms = term * np.cumprod(
            ratio_coeffs
            * z[active_rows]
            / (a + b + (x[active_rows] + term_indices - 1)),
            axis=0,
        )
        series[active_rows] += terms.sum(axis=0)
        unconverged = np.abs(terms[-1]) > _SERIES_TOLERANCE * (
            1 - z[active_rows]
        ) * np.abs(series[active_rows])
        active_rows = active_rows[unconverged]
        term = terms[-1][unconverged]
        j = j + len(term_indices)
    leading_term = (
        -log_one_minus_z if a == 1 else -np.expm1((a - 1) * log_one_minus_z) / (a - 1)
    )
    return np.maximum(
        (a + b + (x - 1)) * leading_term - np.exp((a - 1) * log_one_minus_z) * series,
        0.0,
    )
