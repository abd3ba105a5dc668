"""Test the model-fitting queries against brute-force optimization on RFM summaries computed in SQL."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from patronage.operators.lifetime.rfm import RFM_COLUMNS, build_rfm_summary
from patronage.plans import saved
from patronage.plans.queries import lifetime, sql
from patronage.runtime import create_small_df
from tests import brute_force
from tests.comparison import (
    assert_same_table,
    run_sql,
    run_reference_sql,
    collect_as_strings,
)

SCORE_COLUMNS = ["alive_probability", "expected_purchases_12m", "cltv_predicted_12m"]


@pytest.fixture(scope="module")
def buyers(small):
    return run_reference_sql("model_inputs", small)


def get_rfm_arrays(buyers):
    return buyers[RFM_COLUMNS].to_numpy().T


def test_bgnbd_fit_matches_reference_optimum(spark, small, buyers):
    parameters, objective = brute_force.fit_purchases(*get_rfm_arrays(buyers))
    fit = lifetime.bgnbd_fit(spark, small).first()
    np.testing.assert_allclose(fit[:4], parameters, rtol=1e-4)
    assert fit[4:] == (0.001, pytest.approx(objective, abs=1e-9), len(buyers), True)


def test_gamma_gamma_fit_matches_reference_optimum(spark, small, buyers):
    frequency = buyers.frequency.to_numpy()
    capped_value = buyers.capped_value.to_numpy()
    parameters, objective = brute_force.fit_spend(frequency, capped_value)
    fit = lifetime.gamma_gamma_fit(spark, small).first()
    np.testing.assert_allclose(fit[:3], parameters, rtol=1e-4)
    assert fit[3:] == (
        0.001,
        pytest.approx(objective, abs=1e-9),
        np.sum((frequency > 0) & (capped_value > 0)),
        True,
    )


def test_cohort_fits_minimize_objective_per_cohort(spark, small, buyers):
    fits = {
        row.signup_year: row
        for row in lifetime.bgnbd_fit_by_cohort(spark, small).collect()
    }
    assert sorted(fits) == sorted(buyers.signup_year.unique())
    for year, cohort in buyers.groupby("signup_year"):
        fit, parameters = fits[year], fits[year][2:6]
        assert fit.n_buyers == len(cohort)
        assert fit.objective == pytest.approx(
            brute_force.purchase_objective(parameters, *get_rfm_arrays(cohort)),
            abs=1e-9,
        )
        assert (
            fit.objective
            <= brute_force.fit_purchases(*get_rfm_arrays(cohort))[1] + 1e-6
        )
        assert fit.mean_alive == pytest.approx(
            brute_force.alive_probability(parameters, *get_rfm_arrays(cohort)).mean()
        )


def test_cltv_mart_scores_match_reference_models(spark, small, buyers):
    mart_df = lifetime.cltv_mart(spark, small)
    assert_same_table(
        mart_df.drop(*SCORE_COLUMNS),
        run_sql(sql.statement("cltv_rescore"), small).drop_columns(SCORE_COLUMNS),
    )
    assert set(
        collect_as_strings(mart_df.where("num_orders = 0"), " ".join(SCORE_COLUMNS))
    ) == {"None|0.0000|0.00"}

    rfm = get_rfm_arrays(buyers)
    capped_value = buyers.capped_value.to_numpy()
    purchase_params = brute_force.fit_purchases(*rfm)[0]
    spend_params = brute_force.fit_spend(rfm[0], capped_value)[0]
    scores_df = (
        mart_df.where("num_orders > 0").orderBy("customer_id").select(SCORE_COLUMNS)
    )
    p_alive, predicted_purchases, cltv = np.array(scores_df.collect(), float).T
    np.testing.assert_allclose(
        p_alive, brute_force.alive_probability(purchase_params, *rfm), atol=1e-4
    )
    np.testing.assert_allclose(
        predicted_purchases,
        brute_force.expected_purchases(purchase_params, *rfm, 365),
        rtol=1e-4,
        atol=1e-4,
    )
    np.testing.assert_allclose(
        cltv,
        brute_force.lifetime_value(purchase_params, spend_params, *rfm, capped_value),
        rtol=1e-4,
        atol=0.01,
    )


def test_backtest_holds_out_last_year_and_forecasts_it_accurately(spark, medium):
    expected = run_reference_sql("holdout_summaries", medium)
    result = (
        lifetime.purchase_holdout_backtest(spark, medium)
        .orderBy("customer_id")
        .toPandas()
    )
    assert result[expected.columns].to_numpy().tolist() == expected.to_numpy().tolist()
    purchase_params = brute_force.fit_purchases(*get_rfm_arrays(expected))[0]
    forecast = brute_force.expected_purchases(
        purchase_params, *get_rfm_arrays(expected), 365
    )
    np.testing.assert_allclose(
        result.predicted_purchases, forecast, rtol=1e-3, atol=1e-9
    )
    assert result.predicted_purchases.corr(result.actual_purchases) > 0.7


def test_net_margin_cltv_accounts_for_returns(spark, small, buyers):
    expected = run_reference_sql("margins_after_returns", small)
    result = lifetime.net_margin_cltv(spark, small).orderBy("customer_id").toPandas()
    rfm = get_rfm_arrays(buyers)
    uncapped_value = expected.monetary_value.to_numpy()
    capped_value = np.minimum(uncapped_value, np.quantile(uncapped_value, 0.999))
    assert result.net_margin_historic.tolist() == expected.net_margin_historic.tolist()
    assert result.frequency.tolist() == buyers.frequency.tolist()
    np.testing.assert_allclose(result.capped_value, capped_value)
    expected_cltv = brute_force.lifetime_value(
        saved.PURCHASE_MODEL,
        brute_force.fit_spend(rfm[0], capped_value)[0],
        *rfm,
        capped_value,
    )
    np.testing.assert_allclose(
        result.net_margin_12m, expected_cltv, rtol=1e-4, atol=1e-9
    )


def test_rfm_summary_ignores_transactions_after_snapshot_date(spark):
    rows = [
        ("a", date(2024, 1, 1), 1e300),
        ("a", date(2024, 1, 3), 2.0),
        ("a", date(2024, 1, 3), 5.0),
        ("a", date(2024, 2, 1), 9.0),
        ("b", date(2024, 2, 1), 1.0),
    ]
    transactions_df = create_small_df(
        spark, rows, "card string, paid_on date, paid double"
    )
    summary_df = build_rfm_summary(
        transactions_df, "card", "paid_on", "paid", snapshot=date(2024, 1, 31)
    )
    assert collect_as_strings(
        summary_df, "card frequency recency_days customer_age_days monetary_value"
    ) == ["a|1|2|30|7.0"]
