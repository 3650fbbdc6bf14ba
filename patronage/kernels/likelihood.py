"""Per-customer BG/NBD and Gamma-Gamma log-likelihoods, with first and second derivatives.

Each likelihood returns a list of vectors: ln L, then its gradient, then the upper triangle of its
Hessian in row-major order. Derivatives are with respect to the untransformed parameters.
"""

import math

import numpy as np


def purchase_terms(r, alpha, a, b, x, recency, age) -> list[np.ndarray]:
    """Compute the BG/NBD log-likelihood and its derivatives (Fader, Hardie and Lee, 2005).

    L is the likelihood of a customer who is still active, times one plus the odds of churn.
    """
    lgamma_r, lgamma_b, lgamma_ab = (
        _log_gamma(param + x) - _log_gamma(param) for param in (r, b, a + b)
    )
    shape = r + x
    posterior_b = b + np.maximum(x - 1, 0)
    inv_age = 1 / (alpha + age)
    inv_recency = 1 / (alpha + recency)
    log_age_ratio = np.log1p((age - recency) * inv_recency)
    inv_diff = inv_age - inv_recency

    log_odds = np.where(x > 0, np.log(a / posterior_b) + shape * log_age_ratio, -np.inf)
    correction = np.logaddexp(0, log_odds)
    churn_prob = np.exp(log_odds - correction)
    churn_var = churn_prob * np.exp(-correction)
    d_r = log_age_ratio
    d_alpha = shape * inv_diff
    d_a = 1 / a
    d_b = -1 / posterior_b
    log_exposure = np.log1p(age / alpha)

    return [
        lgamma_r[0]
        + lgamma_b[0]
        - lgamma_ab[0]
        - r * log_exposure
        + x * np.log(inv_age)
        + correction,
        lgamma_r[1] - log_exposure + churn_prob * d_r,
        r / alpha - shape * inv_age + churn_prob * d_alpha,
        churn_prob * d_a - lgamma_ab[1],
        lgamma_b[1] - lgamma_ab[1] + churn_prob * d_b,
        lgamma_r[2] + churn_var * d_r**2,
        1 / alpha - inv_age + churn_prob * inv_diff + churn_var * d_r * d_alpha,
        churn_var * d_r * d_a,
        churn_var * d_r * d_b,
        shape * ((1 - churn_prob) * inv_age**2 + churn_prob * inv_recency**2)
        - r / alpha**2
        + churn_var * d_alpha**2,
        churn_var * d_alpha * d_a,
        churn_var * d_alpha * d_b,
        -lgamma_ab[2] - (churn_prob * d_a) ** 2,
        churn_var * d_a * d_b - lgamma_ab[2],
        lgamma_b[2] - lgamma_ab[2] + (churn_prob + churn_var) * d_b**2,
    ]


def spend_terms(p, q, v, x, monetary) -> list[np.ndarray]:
    """Compute the Gamma-Gamma log-likelihood and its derivatives (Fader and Hardie, 2013).

    Applies only to customers with a repeat purchase.
    """
    shape, total_spend = p * x, x * monetary
    lgamma_joint = _log_gamma(shape + q)
    lgamma_shape = _log_gamma(shape)
    lgamma_q = _log_gamma(q)
    log_spend_ratio = np.log1p(v / total_spend)
    log_prior_ratio = np.log1p(total_spend / v)
    inv_total = 1 / (total_spend + v)

    return [
        lgamma_joint[0]
        - lgamma_shape[0]
        - lgamma_q[0]
        - np.log(monetary)
        - shape * log_spend_ratio
        - q * log_prior_ratio,
        x * (lgamma_joint[1] - lgamma_shape[1] - log_spend_ratio),
        lgamma_joint[1] - lgamma_q[1] - log_prior_ratio,
        q / v - (shape + q) * inv_total,
        x**2 * (lgamma_joint[2] - lgamma_shape[2]),
        x * lgamma_joint[2],
        -x * inv_total,
        lgamma_joint[2] - lgamma_q[2],
        1 / v - inv_total,
        (shape + q) * inv_total**2 - q / v**2,
    ]


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma, plus digamma and trigamma via recurrence and Stirling's series.

    Consecutive equal values are evaluated once, so sorted input is very cheap.
    """
    run_starts = np.flatnonzero(np.diff(values, prepend=np.nan) != 0)
    run_values = values[run_starts]
    reciprocals = 1 / (run_values + np.arange(20)[:, None])
    u = 1 / (run_values + 20)
    w = u * u
    digamma = (
        -np.log(u) - u / 2 - w * (1 / 12 - w * (1 / 120 - w * (1 / 252 - w / 240)))
    )
    trigamma = u + w / 2 + u * w * (1 / 6 - w * (1 / 30 - w * (1 / 42 - w / 30)))
    log_gamma = np.fromiter(map(math.lgamma, run_values), float, len(run_values))
    run_results = np.stack(
        [
            log_gamma,
            digamma - reciprocals.sum(axis=0),
            trigamma + (reciprocals**2).sum(axis=0),
        ]
    )
    return run_results.repeat(np.diff(run_starts, append=len(values)), axis=1)
