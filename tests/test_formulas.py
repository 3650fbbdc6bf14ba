"""Test the scoring formulas against known values and a reference summation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.kernels.batches import per_distinct_row
from patronage.kernels.forecast import purchases_by_horizon
from patronage.kernels.likelihood import purchase_terms, spend_terms
from patronage.operators.scoring import with_model_clv
from patronage.operators.segments import with_simple_and_model_clv
from patronage.runtime import create_local_df
from patronage.settings import STANDARD_MODELS, ValuationTerms
from tests import by_hand

SUMMARY_SCHEMA = (
    "frequency bigint, recency bigint, t_days bigint, monetary double, n_orders bigint"
)


def forecast(model, x, age, *days):
    vectors = (np.array([float(value)]) for value in (*model, x, age))
    return purchases_by_horizon(*vectors, np.array([days], dtype=float))[0]


def log_scale_floats(min_exponent: float, max_exponent: float):
    return st.floats(min_exponent, max_exponent).map(lambda exponent: 10.0**exponent)


def test_scores_match_known_values(spark):
    customers = [
        (0, 0, 100, 50.0, 1),
        (2, 30, 100, 200.0, 3),
        (10, 250, 270, 1200.0, 11),
    ]
    scored_df = with_simple_and_model_clv(
        create_local_df(spark, customers, SUMMARY_SCHEMA)
    ).orderBy("frequency")
    actual_df = scored_df.select(
        "prob_alive",
        "predicted_purchases",
        "predicted_avg_value",
        "bgnbd_clv",
        "simple_clv_npv",
    )
    expected = [
        [1, 0.413062817, 1000, 1118.549432, 181.664538],
        [0.538068431, 0.760417090, 360, 684.076421, 2179.974455],
        [0.907034565, 2.497158002, 1190.476190, 8330.224950, 17762.754821],
    ]
    np.testing.assert_allclose(actual_df.collect(), expected, rtol=1e-8)


@pytest.mark.parametrize(
    ("model", "x", "age", "days"),
    [
        pytest.param((0.8, 60, 0.6, 2.5), 0, 1, 1080, id="slow series"),
        pytest.param(
            (0.8, 60, 0.6, 2.5), 500, 273, 1080, id="published form overflows"
        ),
        pytest.param(
            (0.8, 60, 0.6, 2.5), 3_000_000, 273, 90, id="millions of purchases"
        ),
        pytest.param((0.8, 60, 0.05, 0.3), 0, 10, 90, id="a + b below 1"),
        pytest.param((0.8, 60, 1.0, 2.5), 2, 100, 90, id="a is 1"),
        pytest.param((0.8, 60, 0.4, 0.6), 0, 100, 90, id="a + b is 1"),
        pytest.param((0.8, 60, 1e-12, 1e-6), 0, 100, 90, id="nobody leaves"),
        pytest.param(
            (0.3, 0.5, 0.85, 2.7), 0, 0.1, 1080, id="horizon far beyond the history"
        ),
        pytest.param((40.0, 9, 30.0, 400.0), 1, 5, 1080, id="large parameters"),
    ],
)
def test_forecast_handles_numerical_edge_cases(model, x, age, days):
    expected = by_hand.purchases_if_alive(model, x, age, days)
    assert forecast(model, x, age, days) == pytest.approx([expected], rel=1e-9)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    model=st.tuples(
        log_scale_floats(-2, 1.5),
        log_scale_floats(0.5, 3),
        log_scale_floats(-3, 2),
        log_scale_floats(-3, 2.5),
    ),
    x=st.integers(0, 200),
    age=st.floats(0, 1000),
)
def test_forecast_starts_at_zero_and_matches_summation(model, x, age):
    days = (0, 1, 30, 365, 1080)
    expected = [by_hand.purchases_if_alive(model, x, age, horizon) for horizon in days]
    assert forecast(model, x, age, *days) == pytest.approx(expected, rel=1e-9, abs=0)


def test_batched_forecast_matches_per_row_forecast():
    x, age = np.meshgrid(np.arange(30.0), np.arange(0.0, 400, 13))
    x, age, days = x.ravel(), age.ravel(), 30.0 * np.arange(1, 37)
    model = (np.full(len(x), value) for value in STANDARD_MODELS.purchase)
    batched = purchases_by_horizon(*model, x, age, days[None, :])
    per_row = [
        forecast(STANDARD_MODELS.purchase, *customer, *days) for customer in zip(x, age)
    ]
    assert (batched == per_row).all()


@pytest.mark.parametrize(
    ("terms", "parameters", "customer"),
    [
        (purchase_terms, [0.8, 60.0, 0.6, 2.5], [0, 3, 100]),
        (purchase_terms, [0.3, 9.0, 0.2, 0.4], [1, 0, 50]),
        (purchase_terms, [1.5, 40.0, 2.0, 7.0], [25, 180, 200]),
        (spend_terms, [3.0, 0.3, 4.0], [1, 250]),
        (spend_terms, [6.0, 4.0, 500.0], [40, 12.5]),
    ],
)
def test_likelihood_derivatives(terms, parameters, customer):
    def evaluate(point):
        return np.ravel(
            terms(*(np.array([float(value)]) for value in (*point, *customer)))
        )

    n_params = len(parameters)
    actual = evaluate(parameters)
    steps = np.diag(np.multiply(parameters, 1e-5))
    finite_diffs = np.array(
        [
            (evaluate(parameters + h) - evaluate(parameters - h)) / (2 * h.sum())
            for h in steps
        ]
    )
    hessian = finite_diffs[:, 1 : n_params + 1][np.triu_indices(n_params)]
    np.testing.assert_allclose(
        actual[1:], [*finite_diffs[:, 0], *hessian], rtol=1e-5, atol=1e-9
    )


@pytest.mark.parametrize("values", [[2, None, 2, 3], [None], []])
def test_null_input_returns_null(values):
    doubled = per_distinct_row(lambda value: 2 * value, [pa.array(values, pa.int64())])
    assert doubled.to_pylist() == [value and 2 * value for value in values]


def test_undiscounted_clv_equals_margin_on_forecast_revenue(spark):
    customer_df = create_local_df(spark, [(2, 30, 100, 200.0, 3)], SUMMARY_SCHEMA)
    row = with_model_clv(
        customer_df, terms=ValuationTerms(0.25, 0.0, 2), days=720
    ).first()
    assert row.bgnbd_clv == pytest.approx(
        0.25 * row.predicted_avg_value * row.predicted_purchases
    )
