"""The Gamma-Gamma model of spend per purchase day (Fader, Hardie and Lee, Journal of Marketing Research, 2005).

A buyer's daily spend is Gamma distributed with shape p and a buyer-specific rate, and the rates follow Gamma(q, v).
The model applies only to repeat buyers: those with a repeat purchase and a positive capped monetary value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.special import log_gamma
from patronage.operators.lifetime.fitting import (
    PENALIZERS,
    Expansion,
    Fit,
    first_converging,
)
from patronage.operators.passes import passes_over

IS_REPEAT_BUYER = "frequency > 0 AND capped_value > 0"

_INITIAL_PARAMS = np.array(
    [(scale, q, scale) for scale, q in product((0.5, 3.0, 10.0), (0.3, 2.0))]
)


class SpendModel(NamedTuple):
    p: float
    q: float
    v: float


def fit_spend(
    buyers: DataFrame, penalizers: Sequence[float] = PENALIZERS
) -> Fit[SpendModel]:
    """Fit the model to the ``frequency`` and ``capped_value`` of the repeat buyers in ``buyers``."""
    repeat_buyers = buyers.filter(IS_REPEAT_BUYER).selectExpr(
        "0 AS group", "frequency AS x", "capped_value AS m"
    )
    with passes_over(repeat_buyers) as dataset:
        n = repeat_buyers.count()
        return (
            first_converging(
                dataset, log_likelihood, _INITIAL_PARAMS, n, SpendModel, penalizers
            )
            if n
            else Fit(0)
        )


def expected_spend(model: SpendModel) -> Column:
    """Return a repeat buyer's mean spend shrunk toward the population mean, with more shrinkage at low frequency.

    Under a very heavy-tailed fit, the posterior mean is undefined for the lowest-frequency buyers, so their observed
    mean is used instead.
    """
    p, q, v = model
    x, m = F.col("frequency"), F.col("capped_value")
    denominator = x * p + (q - 1)
    return F.when(denominator > 0, (x * m + v) * p / denominator).otherwise(m)


def log_likelihood(parameters: np.ndarray, rows: Mapping[str, np.ndarray]) -> Expansion:
    """Compute the total log-likelihood of the rows, with its gradient and Hessian in ``(p, q, v)``."""
    p, q, v = parameters
    x = rows["x"].astype(float)
    m = rows["m"]
    n = len(rows["x"])
    unique_x, counts = np.unique(x, return_counts=True)
    lgamma_pxq = counts * log_gamma(p * unique_x + q)
    lgamma_px = counts * log_gamma(p * unique_x)
    lgamma_q = n * log_gamma(q)
    shape, rate = p * x + q, x * m + v
    log_spend_share = -np.log1p(v / (x * m))
    sum_log_prior_share = np.log(v / rate).sum()

    log_lik = (
        (lgamma_pxq[0] - lgamma_px[0]).sum()
        - lgamma_q[0]
        + p * (x @ log_spend_share)
        + q * sum_log_prior_share
        - np.log(m).sum()
    )
    gradient = [
        unique_x @ (lgamma_pxq[1] - lgamma_px[1]) + x @ log_spend_share,
        lgamma_pxq[1].sum() - lgamma_q[1] + sum_log_prior_share,
        n * q / v - (shape / rate).sum(),
    ]
    hess_pq = unique_x @ lgamma_pxq[2]
    hess_pv = -(x / rate).sum()
    hess_qv = n / v - (1 / rate).sum()
    hessian = [
        [unique_x**2 @ (lgamma_pxq[2] - lgamma_px[2]), hess_pq, hess_pv],
        [hess_pq, lgamma_pxq[2].sum() - lgamma_q[2], hess_qv],
        [hess_pv, hess_qv, (shape / rate**2).sum() - n * q / v**2],
    ]
    return Expansion(log_lik, np.array(gradient), np.array(hessian))
