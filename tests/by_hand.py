"""Unoptimised reference implementations of the model formulas, used to verify the library."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from patronage.settings import PENALIZER, DEFAULT_TERMS, Models, ValuationTerms


def log_gamma(values):
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse]


def log_beta(a, b):
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def prob_alive(model: Sequence[float], x: float, recency: float, age: float) -> float:
    r, alpha, a, b = model
    if x == 0:
        return 1.0
    log_odds = math.log(a / (b + x - 1)) + (r + x) * math.log(
        (alpha + age) / (alpha + recency)
    )
    return math.exp(-np.logaddexp(0, log_odds))


def purchases_if_alive(
    model: Sequence[float], x: float, age: float, days: float
) -> float:
    """Return expected purchases if alive, using a negative binomial sum, not a hypergeometric series."""
    r, alpha, a, b = model
    shape, scale = r + x, days / (alpha + age)
    if days == 0:
        return 0.0
    n = np.arange(shape * scale + 60 * (math.sqrt(shape) + 1) * (scale + 1))
    log_weights = np.append(
        0, np.cumsum(np.log((shape + n) / (n + 1) * scale / (1 + scale)))
    )
    weights = np.exp(log_weights - log_weights.max())
    survival = np.append(1, np.cumprod((b + x + n) / (a + b + x + n)))
    return float(weights[1:] @ np.cumsum(survival)[:-1] / weights.sum())


def model_value(
    models: Models, customer, terms: ValuationTerms = DEFAULT_TERMS
) -> float:
    x, (p, q, v) = customer.frequency, models.spend
    months = np.arange(12 * terms.horizon_years + 1)
    cumulative_purchases = [
        purchases_if_alive(models.purchase, x, customer.t_days, 30 * i) for i in months
    ]
    discounted = np.diff(cumulative_purchases) @ (
        1 + terms.discount_rate / 12
    ) ** -months[1:].astype(float)
    p_alive = prob_alive(models.purchase, x, customer.recency, customer.t_days)
    return (
        terms.margin
        * p
        * (v + x * customer.monetary)
        / (p * x + q - 1)
        * p_alive
        * discounted
    )


def forecasts(
    model: Sequence[float], customers: pd.DataFrame, days: float
) -> np.ndarray:
    features = customers[["frequency", "recency", "t_days"]].to_numpy()
    return np.array(
        [
            prob_alive(model, x, recency, age) * purchases_if_alive(model, x, age, days)
            for x, recency, age in features
        ]
    )


def purchase_objective(
    customers: pd.DataFrame, penalizer: float = PENALIZER
) -> Callable:
    x, recency, age = customers[["frequency", "recency", "t_days"]].to_numpy(float).T

    def objective(parameters: Sequence[float]) -> float:
        r, alpha, a, b = parameters
        alive_term = log_beta(a, b + x) - (r + x) * np.log(alpha + age)
        churn_term = log_beta(a + 1, b + np.maximum(x - 1, 0)) - (r + x) * np.log(
            alpha + recency
        )
        common_term = (
            log_gamma(r + x) - log_gamma(r) + r * np.log(alpha) - log_beta(a, b)
        )
        log_likelihood = common_term + np.logaddexp(
            alive_term, np.where(x > 0, churn_term, -np.inf)
        )
        return -log_likelihood.mean() + penalizer * (
            r**2 + (alpha / age.max()) ** 2 + a**2 + b**2
        )

    return objective


def spend_objective(customers: pd.DataFrame, scaled: bool = False) -> Callable:
    x, m = customers.query("frequency > 0")[["frequency", "monetary"]].to_numpy(float).T
    scale = m.mean() if scaled else 1.0

    def objective(parameters: Sequence[float]) -> float:
        p, q, v = parameters
        log_likelihood = (
            q * np.log(v)
            + (p * x - 1) * np.log(m)
            + p * x * np.log(x)
            - (p * x + q) * np.log(x * m + v)
            - log_beta(p * x, q)
        )
        return -log_likelihood.mean() + PENALIZER * (p**2 + q**2 + (v / scale) ** 2)

    return objective


def find_minimum(
    objective: Callable, initial_params: Sequence[float], generations: int = 60
) -> float:
    """Return the lowest objective value found by a derivative-free cross-entropy search."""
    rng = np.random.default_rng(0)
    mean = np.log(initial_params)
    covariance = np.eye(len(initial_params))
    min_value = objective(initial_params)
    for _ in range(generations):
        samples = rng.multivariate_normal(
            mean, covariance, 40, check_valid="ignore"
        ).clip(-25, 15)
        values = np.array([objective(np.exp(point)) for point in samples])
        elites = samples[np.argsort(values)[:10]]
        covariance = (
            covariance + (elites - mean).T @ (elites - mean) / len(elites)
        ) / 2
        mean = elites.mean(axis=0)
        min_value = min(min_value, values.min())
    return min_value


def hessian(objective: Callable, point: Sequence[float]) -> np.ndarray:
    """Approximate the Hessian at ``point`` using central differences."""
    steps = np.diag(np.multiply(point, 1e-3))

    def second_derivative(row_step: np.ndarray, col_step: np.ndarray) -> float:
        terms = [
            i * j * objective(point + i * row_step + j * col_step)
            for i in (1, -1)
            for j in (1, -1)
        ]
        return sum(terms) / (4 * row_step.sum() * col_step.sum())

    return np.array(
        [
            [second_derivative(row_step, col_step) for col_step in steps]
            for row_step in steps
        ]
    )


def assign_tiers(values: pd.Series, edges: Sequence[float] | None = None) -> list[str]:
    edges = values.quantile([0.25, 0.5, 0.75]) if edges is None else edges
    labels = np.array(["Low Value", "Mid Value", "High Value", "Top Value"])
    return labels[np.searchsorted(edges, values)].tolist()


def segments(
    valuations: pd.DataFrame, medians: Sequence[float] | None = None
) -> list[str]:
    values = valuations[["simple_clv_npv", "bgnbd_clv"]].to_numpy()
    is_high = values >= (np.median(values, axis=0) if medians is None else medians)
    return np.array(["Dormant", "Rising Stars", "At Risk", "Champions"])[
        is_high @ [2, 1]
    ].tolist()
