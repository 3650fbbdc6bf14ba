"""Monte Carlo distribution of customer value, conditional on a repurchase.

The distribution has no closed form, so it is sampled from the models' posteriors. Monetary value is
only a scale factor, so the normalised distribution depends on frequency and age alone. All
customers use common random numbers, so sampling is vectorised and results do not depend on
batching.
"""

import numpy as np

VALUES_PER_CHUNK = 65_536
GAMMA_MAX_ATTEMPTS = 6
LARGE_MEAN = 12


def value_quantiles(
    *customers: np.ndarray, discounts, days, levels, draws
) -> np.ndarray:
    """Estimate quantiles of discounted spend per unit of ``v + x * monetary``, given a repurchase.

    ``customers`` are vectors of r, alpha, a, b, p, q, frequency and age. ``discounts`` has one
    factor for each equal-length period of the ``days`` horizon.
    """
    columns = np.stack(customers)[:, :, None]
    chunk_size = max(VALUES_PER_CHUNK // draws, 1)
    quantiles = np.empty((columns.shape[1], len(levels)))
    ranks = np.rint(levels * (draws - 1)).astype(int)
    for start in range(0, len(quantiles), chunk_size):
        outcomes = _simulate_outcomes(
            *columns[:, start : start + chunk_size],
            discounts,
            days,
            _VariateSampler(draws),
        )
        quantiles[start : start + chunk_size] = np.sort(outcomes)[:, ranks]
    return quantiles


class _VariateSampler:
    """Sampler that takes one row of parameters per customer and uses common random numbers."""

    def __init__(self, draws: int) -> None:
        self._random = np.random.default_rng(0)
        self._draws = draws

    def uniform(self) -> np.ndarray:
        """Return a shuffled stratified sample of (0, 1), with one value per equal-width stratum."""
        return (self._random.permutation(self._draws) + 0.5) / self._draws

    def gamma(self, shape: np.ndarray) -> np.ndarray:
        """Sample gamma variates (Marsaglia and Tsang, 2000).

        Samples are drawn at ``shape + 1`` and scaled down so that any shape is supported.
        """
        shifted_shape = shape + np.full(self._draws, 2 / 3)
        values = shifted_shape.flatten()
        pending = np.arange(shifted_shape.size)
        for _ in range(GAMMA_MAX_ATTEMPTS):
            d = values[pending]
            draw_idx = pending % self._draws
            z = self._random.standard_normal(self._draws)[draw_idx]
            log_u = np.log(self.uniform())[draw_idx]
            cube = np.maximum(1 + z / np.sqrt(9 * d), 1e-9) ** 3
            accepted = log_u < z * z / 2 + d * (1 - cube + np.log(cube))
            values[pending], pending = (
                np.where(accepted, d * cube, d),
                pending[~accepted],
            )
        return values.reshape(shifted_shape.shape) * self.uniform() ** (
            1 / np.maximum(shape, 1e-300)
        )

    def beta(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Sample beta variates as X / (X + Y), where X and Y are gamma variates."""
        gamma_a = self.gamma(a) + 1e-300
        return gamma_a / (gamma_a + self.gamma(b))

    def poisson(self, mean: np.ndarray) -> np.ndarray:
        """Sample Poisson variates by counting arrivals.

        Large means use a corrected normal approximation instead (Giles, 2016).
        """
        z = self._random.standard_normal(self._draws)
        stddev = np.sqrt(np.maximum(mean, LARGE_MEAN))
        normal_approx = np.floor(
            mean + stddev * z + (2 + z * z) / 6 - (2 + z * z) * z / (72 * stddev)
        )
        arrivals = self._random.exponential(size=(3 * LARGE_MEAN, self._draws)).cumsum(
            axis=0
        )
        return np.where(
            mean < LARGE_MEAN,
            sum(mean > time for time in arrivals),
            normal_approx.clip(0),
        )


def _simulate_outcomes(
    r, alpha, a, b, p, q, x, age, discounts, days, sampler: _VariateSampler
) -> np.ndarray:
    shape = r + x
    scaled_horizon = days / (alpha + age)

    # Times are fractions of the horizon. The first purchase is conditioned to fall within it.
    neg_cdf = sampler.uniform() * np.expm1(-shape * np.log1p(scaled_horizon))
    first_time = np.minimum(np.expm1(-np.log1p(neg_cdf) / shape) / scaled_horizon, 1)
    num_arrivals = sampler.poisson(
        sampler.gamma(shape + 1)
        * scaled_horizon
        / (1 + first_time * scaled_horizon)
        * (1 - first_time)
    )
    dropout_prob = sampler.beta(a, b + x).clip(1e-12, 1 - 1e-12)
    num_repeats = np.minimum(
        np.floor(np.log(sampler.uniform()) / np.log1p(-dropout_prob)), num_arrivals
    )

    # Subsequent purchases are spread evenly up to the first arrival after dropout.
    end_time = first_time + np.maximum(
        sampler.beta(num_repeats + 1, num_arrivals - num_repeats) * (1 - first_time),
        1e-9,
    )
    cumulative_discount = np.append(0, np.cumsum(discounts)) / len(discounts)
    discount_integrals = np.interp(
        [first_time, end_time],
        np.linspace(0, 1, len(discounts) + 1),
        cumulative_discount,
    )
    first_discount = discounts[
        np.minimum(first_time * len(discounts), len(discounts) - 1).astype(int)
    ]
    repeat_spend = (
        (discount_integrals[1] - discount_integrals[0])
        / (end_time - first_time)
        * sampler.gamma(p * num_repeats)
    )
    return (first_discount * sampler.gamma(p) + repeat_spend) / sampler.gamma(p * x + q)
