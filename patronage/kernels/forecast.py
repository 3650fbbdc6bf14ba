"""Expected purchases under the BG/NBD model, conditional on the customer being active.

Fader, Hardie and Lee (2005) give the expectation over ``h`` days as

    c/(a-1) * (1 - (1-z)^(r+x) * 2F1(r+x, b+x; c; z)),   c = a+b+x-1,   z = h/(alpha+T+h),

which overflows for frequent buyers and is 0/0 at ``a = 1`` and at ``c = 0``. Applying Euler's
transformation and taking the first term out of the series avoids all three problems:

    c * (1 - (1-z)^(a-1))/(a-1)  -  s * z * (1-z)^(a-1) * sum_k (s+1)_k (a)_k / ((c+1)_k (2)_k) z^k

with ``s = a+b-1-r``. Convergence is checked per row, so results do not depend on batching.
"""

import numpy as np

TERMS_PER_BLOCK = 16
MAX_TERMS = 32_768
MAX_CANCELLATION = 1e4
VALUES_PER_CHUNK = 65_536
QUADRATURE_GRID = np.linspace(-32.0, 32.0, 3073)


def purchases_by_horizon(r, alpha, a, b, x, age, days) -> np.ndarray:
    """Compute expected purchases, with one row per customer and one column per horizon.

    ``days`` is two-dimensional with each row in ascending order; the other arguments are vectors.
    """
    scaled_horizon = days / (alpha + age)[:, None]
    z = scaled_horizon / (1 + scaled_horizon)
    log_growth = np.log1p(scaled_horizon)
    s = a + b - 1 - r
    with np.errstate(all="ignore"):
        series, abs_sum = _sum_series(s + 1, a, a + b + x, z)
        exponent = (1 - a)[:, None] * log_growth
        leading_term = (
            np.where(exponent == 0, 1.0, np.expm1(exponent) / exponent) * log_growth
        )
        weight = s[:, None] * z * np.exp(exponent)
        purchases = (a + b + x - 1)[:, None] * leading_term - weight * series
        weighted_abs_sum = np.abs(weight) * abs_sum[:, None]
        is_stable = np.isfinite(weighted_abs_sum) & (
            weighted_abs_sum <= MAX_CANCELLATION * purchases
        )
    unstable_rows = np.flatnonzero(~is_stable.all(axis=1))
    shapes = np.stack([r + x, a, b + x])
    chunk_size = max(
        1, 16 * VALUES_PER_CHUNK // (scaled_horizon.shape[1] * len(QUADRATURE_GRID))
    )
    for start in range(0, len(unstable_rows), chunk_size):
        rows = unstable_rows[start : start + chunk_size]
        purchases[rows] = _integrate(*shapes[:, rows, None, None], scaled_horizon[rows])
    return purchases


def purchases_by_period(
    r, alpha, a, b, x, age, first, *, period_days, periods
) -> np.ndarray:
    """Compute expected purchases in each of ``periods`` periods, offset by ``first`` periods.

    ``first`` is given per row and may be negative or fractional. Time in the past contributes zero.
    """
    period_ends = period_days * (first[:, None] + np.arange(periods + 1)).clip(0)
    return np.diff(purchases_by_horizon(r, alpha, a, b, x, age, period_ends))


def discounted_purchases(
    r, alpha, a, b, x, age, *, period_days, discounts
) -> np.ndarray:
    """Sum discounted expected purchases over periods, with one column per discount vector."""
    customers = np.stack([r, alpha, a, b, x, age])
    period_ends = period_days * np.arange(1.0, max(map(len, discounts)) + 1)[None, :]
    chunk_size = max(1, VALUES_PER_CHUNK // period_ends.size)
    totals = np.empty((len(x), len(discounts)))
    for start in range(0, len(x), chunk_size):
        chunk = slice(start, start + chunk_size)
        purchases = np.diff(
            purchases_by_horizon(*customers[:, chunk], period_ends), prepend=0.0
        )
        for column, discount in enumerate(discounts):
            totals[chunk, column] = (purchases[:, : len(discount)] * discount).sum(
                axis=1
            )
    return totals


def _sum_series(first, second, lower, z):
    """Sum ``(first)_k (second)_k / ((lower)_k (2)_k) z^k`` over k.

    Also returns the sum of the terms' absolute values at each row's last ``z``, which bounds the
    precision lost to cancellation. It is infinite for rows that did not converge.
    """
    total, abs_sum = np.ones_like(z), np.ones(len(z))
    rows, term, z_block_power = np.arange(len(z)), np.ones_like(z), z**TERMS_PER_BLOCK
    for start in range(0, MAX_TERMS, TERMS_PER_BLOCK):
        k = np.arange(start, start + TERMS_PER_BLOCK)[:, None]
        ratios = (first[rows] + k) * (second[rows] + k) / ((lower[rows] + k) * (2 + k))
        coefficients = np.cumprod(ratios, axis=0)
        block_sum = np.zeros_like(z)
        for coefficient in coefficients[::-1]:
            block_sum += coefficient[:, None]
            block_sum *= z
        total[rows] += term * block_sum
        abs_terms = np.abs(term[:, -1] * np.cumprod(ratios * z[:, -1], axis=0))
        abs_sum[rows] += abs_terms.cumsum(axis=0)[-1]
        term *= coefficients[-1][:, None] * z_block_power
        unconverged = abs_terms[-1] > 1e-15 * abs_sum[rows] * (1 - z[:, -1])
        if not unconverged.any():
            return total, abs_sum
        rows, term, z, z_block_power = (
            array[unconverged] for array in (rows, term, z, z_block_power)
        )
    abs_sum[rows] = np.inf
    return total, abs_sum


def _integrate(shape, a, b, scaled_horizon):
    """Compute expected purchases by integrating over the dropout probability p ~ Beta(a, b).

    The trapezoid rule on a sinh-transformed log-odds axis is slower than the series, but stays
    accurate where the series does not: horizons far beyond ``alpha + T``, and large parameters.
    """
    scale = np.sqrt(1 / (a + 1) + 1 / (b + 1))
    log_odds = np.log((a + 1) / (b + 1)) + scale * np.sinh(QUADRATURE_GRID)
    log_p = -np.logaddexp(0, -log_odds)
    log_density = a * log_p - b * np.logaddexp(0, log_odds)
    max_log_density = log_density.max(axis=2, keepdims=True)
    weights = np.exp(log_density - max_log_density) * np.cosh(QUADRATURE_GRID)
    p = np.exp(np.maximum(log_p, -400))
    purchases_given_p = -np.expm1(-shape * np.log1p(scaled_horizon[:, :, None] * p)) / p
    return (purchases_given_p * weights).sum(axis=2) / weights.sum(axis=2)
