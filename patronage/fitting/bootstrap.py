"""Poisson bootstrap confidence interval for total portfolio value.

Each replicate gives every customer a Poisson(1) weight derived from a hash of their id. This avoids
copying rows and keeps the sample deterministic across task retries.
"""

import itertools
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.fitting.estimation import (
    BatchEstimator,
    FitResult,
    prepare_training_rows,
)
from patronage.fitting.families import PURCHASE, ModelFamily, get_spend_family
from patronage.fitting.models import fit_models
from patronage.fitting.passes import explode_fit_weights
from patronage.fitting.studies import with_fitted_parameters
from patronage.functions.basics import uniform_hash
from patronage.functions.purchases import discounted_purchases_if_alive, prob_alive
from patronage.functions.spend import expected_order_value
from patronage.operators.segments import RFM_COLUMNS
from patronage.runtime import (
    run_concurrently,
    materialise,
    create_local_df,
    repartition_for_compute,
)
from patronage.settings import DEFAULTS, COLUMN_MODELS, Settings, ValuationTerms

REPLICATES = 100

# Truncated at 17, where the Poisson(1) tail probability falls below double precision.
POISSON_CDF = (
    *itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(17)),
    1.0,
)


def portfolio_interval(
    summary: DataFrame,
    settings: Settings = DEFAULTS,
    replicates: int = REPLICATES,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return one row with the total predicted CLV, its standard error and percentile interval.

    Both models are refitted on each replicate, which is then scored with its own models. All
    replicates share each pass over the data and are warm-started from the fit to the original data.
    """
    spark = summary.sparkSession
    customers_df = repartition_for_compute(
        summary.select("customer_id", *RFM_COLUMNS), "customer_id"
    )
    samples_df = materialise(
        resample(customers_df, replicates, seed).drop("customer_id")
    )
    base_fits = fit_models(samples_df, settings.penalizer, settings.scaled_spend)
    fit_ids = range(replicates + 1)

    def refit(family: ModelFamily, base_fit: FitResult) -> list[FitResult]:
        training_df = prepare_training_rows(
            samples_df, family, weights=[f"weights[{fit_id}]" for fit_id in fit_ids]
        )
        return BatchEstimator(
            family, training_df, [settings.penalizer] * len(fit_ids)
        ).fit([base_fit.model])

    families = [PURCHASE, get_spend_family(settings.scaled_spend)]
    refits = run_concurrently(
        spark, [partial(refit, *pair) for pair in zip(families, base_fits)]
    )
    estimate, *totals = _portfolio_totals(
        explode_fit_weights(samples_df), *refits, settings.terms
    )
    ci_low, ci_high = np.quantile(totals, [(1 - confidence) / 2, (1 + confidence) / 2])
    std_error = np.std(totals, ddof=1)
    return create_local_df(
        spark,
        [
            (
                base_fits.purchase.customers,
                estimate,
                std_error,
                ci_low,
                ci_high,
                confidence,
                replicates,
            )
        ],
        "customers bigint, total_clv double, std_error double, ci_low double, ci_high double, "
        "confidence double, replicates int",
    )


def resample(customers_df: DataFrame, replicates: int, seed: int = 0) -> DataFrame:
    """Add a ``weights`` array: 1 for the original data, then one Poisson weight per replicate."""

    def draw_poisson_weight(replicate_id: Column) -> Column:
        draw = uniform_hash(F.lit(seed), "customer_id", replicate_id)
        return F.coalesce(
            *(F.when(draw < cdf, count) for count, cdf in enumerate(POISSON_CDF))
        )

    weights = F.transform(F.sequence(F.lit(1), F.lit(replicates)), draw_poisson_weight)
    return customers_df.select(
        F.lit(0).alias("fit"), F.array_prepend(weights, 1).alias("weights"), "*"
    )


def _portfolio_totals(
    samples_df: DataFrame,
    purchase_fits: Sequence[FitResult],
    spend_fits: Sequence[FitResult],
    terms: ValuationTerms,
) -> list[float]:
    """Return each sample's total CLV, computing its monthly forecast once per frequency and age."""
    purchase_model = COLUMN_MODELS.purchase
    group_keys = ["fit", "frequency", "t_days"]
    per_purchase = (
        F.col("weight")
        * prob_alive(purchase_model)
        * expected_order_value(COLUMN_MODELS.spend)
    )
    grouped_df = (
        with_fitted_parameters(
            with_fitted_parameters(samples_df, purchase_fits), spend_fits
        )
        .groupBy(*group_keys)
        .agg(F.sum(per_purchase).alias("per_purchase"))
    )
    revenue = (
        F.col("per_purchase")
        * discounted_purchases_if_alive(purchase_model, [terms])[0]
    )
    totals_df = (
        with_fitted_parameters(
            repartition_for_compute(grouped_df, *group_keys), purchase_fits
        )
        .withColumn("value", revenue * terms.margin)
        .groupBy("fit")
        .agg(F.sum("value"))
    )
    return [total for _, total in sorted(totals_df.collect())]
