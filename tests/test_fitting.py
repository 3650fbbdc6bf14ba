"""The distributed fits converge to the same minima as the reference optimizer."""

import logging
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.fitting import bootstrap, estimation, passes, studies
from patronage.fitting.families import PURCHASE, SPEND
from patronage.fitting.models import fit_models, fit_purchase_model, fit_spend_model
from patronage.kernels.objective import PenalisedObjective
from patronage.operators.scoring import with_model_clv
from patronage.plans import modelling
from patronage.plans.preparation import customer_summary
from patronage.settings import Settings
from tests import by_hand
from tests.comparison import run_named_sql
from tests.shop import TRUE_MODELS


@pytest.fixture(scope="module")
def customers(lifelike) -> pd.DataFrame:
    return run_named_sql(lifelike, "prepare_customer_data").to_pandas()


@pytest.fixture(scope="module")
def summary(spark, customers):
    return spark.createDataFrame(customers)


def assert_is_minimum(objective, parameters, reported_value=None):
    value = objective(parameters)
    if reported_value is not None:
        assert reported_value == pytest.approx(value, abs=1e-8)
    assert value <= by_hand.find_minimum(objective, np.maximum(parameters, 1)) + 1e-8


def purchase_parameters(row):
    return row.r, row.alpha, row.a, row.b


def test_purchase_fit(spark, lifelike, customers):
    fit = modelling.fit_bgnbd(spark, lifelike).first()
    assert fit.customers == len(customers)
    assert_is_minimum(by_hand.purchase_objective(customers), fit[:4], fit.objective)


def test_spend_fit_warns_when_mean_is_not_finite(spark, lifelike, customers, caplog):
    with caplog.at_level(logging.WARNING):
        fit = modelling.fit_gamma_gamma(spark, lifelike).first()
    assert fit.repeat_buyers == (customers.frequency > 0).sum()
    assert_is_minimum(by_hand.spend_objective(customers), fit[:3], fit.objective)
    assert fit.population_mean < 0
    assert not fit.finite_mean
    assert "is at most 1" in caplog.text


def test_scaled_spend_fit_is_invariant_to_currency_unit(
    spark, lifelike, customers, summary
):
    fit = modelling.fit_gamma_gamma_scaled(spark, lifelike).first()
    assert_is_minimum(
        by_hand.spend_objective(customers, scaled=True), fit[:3], fit.objective
    )
    cents_fit = fit_spend_model(
        summary.withColumn("monetary", F.col("monetary") * 100), scaled=True
    )
    assert cents_fit.model == pytest.approx((fit.p, fit.q, 100 * fit.v), rel=1e-6)


def test_scaled_spend_fit_stops_at_lower_bound(spark, customers):
    heavy_tailed_pdf = customers.assign(
        monetary=np.exp(np.linspace(0, 18, len(customers)))
    )
    model = fit_spend_model(spark.createDataFrame(heavy_tailed_pdf), scaled=True).model
    assert (model.q, model.population_mean) == (1.0, None)
    objective = by_hand.spend_objective(heavy_tailed_pdf, scaled=True)
    assert_is_minimum(
        lambda params: objective([params[0], 1.0, params[1]]), [model.p, model.v]
    )


def test_fit_is_independent_of_partitioning(summary, monkeypatch):
    expected = fit_models(summary)
    monkeypatch.setattr(passes, "MAX_PARTIAL_SUMS", 0)
    actual = fit_models(summary.repartition(13))
    assert actual.models.parameters() == pytest.approx(
        expected.models.parameters(), rel=1e-6
    )


def test_large_low_churn_fit_has_stable_iteration_count_across_partitionings(spark):
    rng, size = np.random.default_rng(0), 12_000
    age = rng.uniform(30, 360, size)
    arrivals = rng.poisson(rng.gamma(0.8, 1 / 30, size) * age)
    frequency = np.minimum(arrivals, rng.geometric(0.01, size))
    recency = (
        age * rng.beta(frequency.clip(1), arrivals - frequency + 1) * (frequency > 0)
    )
    pdf = pd.DataFrame({"frequency": frequency, "recency": recency, "t_days": age})
    fit_2, fit_3 = (
        fit_purchase_model(spark.createDataFrame(pdf).repartition(n)) for n in (2, 3)
    )
    assert fit_2.objective == pytest.approx(fit_3.objective, abs=1e-9)
    assert abs(fit_2.iterations - fit_3.iterations) <= 1
    assert_is_minimum(by_hand.purchase_objective(pdf), fit_2.model, fit_2.objective)


def test_multistart_selects_lowest_minimum_regardless_of_start_order():
    def evaluate_double_well(_, points):
        x = points[:, 0]
        value = (x - 1) ** 2 * (x - 3) ** 2 - x
        gradient = 4 * (x - 1) * (x - 2) * (x - 3) - 1
        return np.column_stack(
            [np.ones(len(x)), -value, -gradient, 4 - 12 * (x - 2) ** 2]
        )

    objective = PenalisedObjective(
        None, penalties=np.zeros((2, 1)), floor=np.array([1e-9])
    )
    minima = objective.solve(
        evaluate_double_well, np.array([[[1.0], [3.0]], [[3.0], [1.0]]]), 50
    )
    assert minima.converged.all() and (minima.points > 3).all()


def test_fit_converges_with_zero_churn(spark, customers):
    no_churn_pdf = customers.assign(
        recency=customers.t_days.where(customers.frequency > 0, 0)
    )
    fit = fit_purchase_model(spark.createDataFrame(no_churn_pdf))
    assert fit.model.a < 1e-6
    assert_is_minimum(
        by_hand.purchase_objective(no_churn_pdf), fit.model, fit.objective
    )


@pytest.mark.parametrize(
    ("fit", "spoil", "message"),
    [
        (fit_purchase_model, lambda df: df.limit(0), "no customers"),
        (fit_spend_model, lambda df: df.where("frequency = 0"), "no repeat buyers"),
        (
            fit_purchase_model,
            lambda df: df.withColumn("t_days", F.lit(5)),
            "do not satisfy",
        ),
        (
            fit_spend_model,
            lambda df: df.withColumn("monetary", F.lit(0.0)),
            "do not satisfy",
        ),
    ],
)
def test_fit_rejects_invalid_customer_data(summary, fit, spoil, message):
    with pytest.raises(FitError, match=message):
        fit(spoil(summary))


def test_fit_raises_on_non_convergence(summary, monkeypatch):
    monkeypatch.setattr(estimation, "MAX_PASSES", 1)
    with pytest.raises(FitError, match="did not converge"):
        fit_purchase_model(summary)


def test_fits_separate_model_per_country_with_enough_repeat_buyers(
    spark, lifelike, monkeypatch
):
    monkeypatch.setattr(studies, "GROUPS_PER_SEARCH", 3)
    countries = run_named_sql(lifelike, "home_countries").to_pandas().fillna("unknown")
    groups = (
        run_named_sql(lifelike, "customer_summary")
        .to_pandas()
        .merge(countries)
        .groupby("home_country")
    )
    fits = modelling.fit_bgnbd_by_country(spark, lifelike).fillna("unknown").collect()
    assert len(fits) == groups.ngroups
    assert sum(fit.objective is not None for fit in fits) > 3
    for fit in fits:
        group = groups.get_group(fit.home_country)
        assert (fit.customers, fit.repeat_buyers) == (
            len(group),
            (group.frequency > 0).sum(),
        )
        if fit.repeat_buyers < 30:
            assert set(fit[3:]) == {None}
        else:
            objective = by_hand.purchase_objective(group)
            assert_is_minimum(objective, purchase_parameters(fit), fit.objective)


def test_penalizer_search(spark, lifelike, customers):
    (days,) = run_named_sql(lifelike, "period_bounds")["holdout_days"].to_pylist()
    candidates = modelling.penalizer_search(spark, lifelike).collect()
    assert [row[:2] for row in candidates] == [
        (1, 0.0001),
        (2, 0.001),
        (3, 0.01),
        (4, 0.1),
    ]
    assert [row for row in candidates if row.is_best] == [
        min(candidates, key=lambda row: row.mae)
    ]
    for row in candidates:
        model = purchase_parameters(row)
        assert_is_minimum(by_hand.purchase_objective(customers, row.penalizer), model)
        errors = customers.actual_future_purchases - by_hand.forecasts(
            model, customers, days
        )
        assert (row.mae, row.rmse**2) == pytest.approx(
            (errors.abs().mean(), (errors**2).mean())
        )


def test_backtest_does_not_leak_data_after_cutoff(spark, lifelike):
    lines = run_named_sql(lifelike, "invoiced_lines").to_pandas()
    results = modelling.rolling_backtest(spark, lifelike).collect()
    assert [row.train_percent for row in results] == [45, 55, 65, 75]
    for row in results:
        settings = Settings(train_fraction=row.train_percent / 100)
        train = customer_summary(spark, lifelike, settings).toPandas()
        model = purchase_parameters(row)
        assert_is_minimum(by_hand.purchase_objective(train), model, row.objective)

        horizon_end = row.cutoff + timedelta(days=row.horizon_days)
        holdout = lines[
            lines.invoice_date.between(row.cutoff, horizon_end, inclusive="right")
        ]
        actual = train.customer_id.map(
            holdout.groupby("customer_id").invoice_no.nunique()
        ).fillna(0)
        predicted = by_hand.forecasts(model, train, row.horizon_days)
        correlation = np.corrcoef(actual, predicted)[0, 1]
        expected = (len(train), (actual - predicted).abs().mean(), correlation)
        assert (row.customers, row.mae, row.correlation) == pytest.approx(expected)


def test_standard_errors(spark, lifelike, customers):
    result_pdf = modelling.parameter_standard_errors(spark, lifelike).toPandas()
    assert result_pdf.parameter_name.tolist() == ["r", "alpha", "a", "b", "p", "q", "v"]
    objectives = by_hand.purchase_objective(customers), by_hand.spend_objective(
        customers
    )
    for model, objective in zip(
        (result_pdf[:4], result_pdf[4:]), objectives, strict=True
    ):
        hessian = model.customers.max() * by_hand.hessian(
            objective, model.estimate.to_numpy()
        )
        expected = np.sqrt(np.diag(np.linalg.inv(hessian)))
        np.testing.assert_allclose(model.std_error, expected, rtol=1e-4)


def test_fit_without_penalty_recovers_true_parameters(summary):
    simulated_df = summary.where(F.col("customer_id").startswith("lifelike"))
    for row in studies.standard_errors(
        simulated_df, [PURCHASE, SPEND], penalizer=0.0
    ).collect():
        true_value = TRUE_MODELS.parameters()[row.parameter_name]
        assert row.std_error < true_value / 2
        assert row.estimate == pytest.approx(true_value, abs=3 * row.std_error)


def test_resample_weights_are_poisson_and_deterministic(summary):
    resampled_df = bootstrap.resample(summary, 200)
    weights = np.stack(resampled_df.toPandas().weights)[:, 1:]
    proportions = np.bincount(weights.ravel()) / weights.size
    assert proportions[:4] == pytest.approx([0.368, 0.368, 0.184, 0.061], abs=0.01)
    assert resampled_df.exceptAll(
        bootstrap.resample(summary.repartition(5), 200)
    ).isEmpty()


def test_bootstrap_matches_refitting_each_replicate_separately(summary):
    def compute_total_clv(replicate: int) -> float:
        weighted_df = passes.explode_fit_weights(bootstrap.resample(summary, 3)).where(
            F.col("fit") == replicate
        )
        sample_df = weighted_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "weight"))
        )
        return (
            with_model_clv(sample_df, fit_models(sample_df).models)
            .agg(F.sum("bgnbd_clv"))
            .first()[0]
        )

    estimate, *totals = map(compute_total_clv, range(4))
    interval = bootstrap.portfolio_interval(summary, replicates=3).first()
    expected = (estimate, np.std(totals, ddof=1), *np.quantile(totals, [0.025, 0.975]))
    assert interval[1:5] == pytest.approx(expected, rel=1e-5)


def test_bootstrap_interval_contains_point_estimate(spark, awkward):
    interval = modelling.bootstrap_portfolio_interval(spark, awkward).first()
    assert interval.customers == run_named_sql(awkward, "customer_summary").num_rows
    assert interval.ci_low < interval.total_clv < interval.ci_high
