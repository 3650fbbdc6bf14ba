"""Prediction intervals for each customer's realised value around the model's expected CLV."""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.errors import SettingsError
from patronage.functions.purchases import (
    purchase_probability_if_alive,
    apply_kernel,
    monthly_discounts,
)
from patronage.kernels.outcomes import value_quantiles
from patronage.operators.skew import join_lookup_table
from patronage.runtime import materialise, repartition_for_compute
from patronage.settings import DAYS_PER_MONTH, Models, ValuationTerms

COVERAGE = 0.9
NUM_DRAWS = 2000


def estimate_clv_intervals(
    scored: DataFrame,
    models: Models,
    terms: ValuationTerms,
    coverage: float = COVERAGE,
    draws: int = NUM_DRAWS,
) -> DataFrame:
    """Estimate ``clv_low``, ``clv_median`` and ``clv_high`` for each scored customer.

    The interval covers both uncertainty in the customer's latent parameters and randomness given
    those parameters. The value is 0 with probability ``chance_of_nothing``, computed exactly. The
    rest of the distribution is simulated once per frequency and age as a quantile grid, so
    simulation cost does not grow with the number of customers. Each bound's actual quantile level
    has a standard error of at most ``0.5 / sqrt(draws)``, which is roughly the grid spacing.
    """
    if not (0 < coverage < 1 and draws > 1):
        raise SettingsError(
            "the coverage must be between 0 and 1, with at least two draws"
        )
    num_steps = 2 * math.isqrt(draws)
    join_keys = ["frequency", "t_days"]
    discounts = monthly_discounts(terms)
    horizon_days = DAYS_PER_MONTH * len(discounts)
    levels = np.linspace(0, 1, num_steps + 1)
    kernel = partial(
        value_quantiles,
        discounts=discounts,
        days=horizon_days,
        levels=levels,
        draws=draws,
    )
    parameters = [*models.purchase, models.spend.p, models.spend.q]
    quantile_grids = repartition_for_compute(
        scored.select(*join_keys).distinct(), *join_keys
    ).withColumn("grid", apply_kernel(kernel, "array<double>", *parameters, *join_keys))
    scale = (F.expr("frequency * monetary") + models.spend.v) * terms.margin

    def interpolate_quantile(level: float) -> Column:
        position = (1 - F.try_divide(F.lit(1 - level), "buys")) * num_steps
        lower, upper = (
            F.get("grid", round_func(position).cast("int"))
            for round_func in (F.floor, F.ceil)
        )
        value = scale * (lower + (upper - lower) * (position % 1))
        return F.when(F.col("buys") > 1 - level, value).otherwise(0.0)

    return (
        join_lookup_table(scored, materialise(quantile_grids), join_keys)
        .withColumn(
            "buys",
            F.col("prob_alive")
            * purchase_probability_if_alive(models.purchase, horizon_days),
        )
        .select(
            "customer_id",
            "bgnbd_clv",
            interpolate_quantile((1 - coverage) / 2).alias("clv_low"),
            interpolate_quantile(0.5).alias("clv_median"),
            interpolate_quantile((1 + coverage) / 2).alias("clv_high"),
            (1 - F.col("buys")).alias("chance_of_nothing"),
            F.lit(coverage).alias("coverage"),
        )
    )
