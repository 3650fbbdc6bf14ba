"""Penalised maximum-likelihood fits of the purchase and spend models."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from patronage.fitting.estimation import (
    BatchEstimator,
    FitResult,
    prepare_training_rows,
)
from patronage.fitting.families import PURCHASE, get_spend_family
from patronage.runtime import run_concurrently
from patronage.settings import PENALIZER, Models, SpendModel

log = logging.getLogger(__name__)


class FittedModels(NamedTuple):
    """Purchase and spend fit results for one customer base."""

    purchase: FitResult
    spend: FitResult

    @property
    def models(self) -> Models:
        """The fitted models, ready for scoring."""
        return Models(self.purchase.model, self.spend.model)


def fit_purchase_model(summary: DataFrame, penalizer: float = PENALIZER) -> FitResult:
    """Fit BG/NBD to all customers. The penalty term divides alpha by the maximum ``t_days``."""
    return BatchEstimator(
        PURCHASE, prepare_training_rows(summary, PURCHASE), [penalizer]
    ).fit()[0]


def fit_spend_model(
    summary: DataFrame, penalizer: float = PENALIZER, scaled: bool = False
) -> FitResult:
    """Fit Gamma-Gamma to repeat buyers and warn if the population mean is undefined.

    The unscaled penalty shrinks v towards 0 regardless of currency, which tends to push q below 1.
    ``scaled`` normalises v by the mean order value in the penalty and constrains q >= 1.
    """
    family = get_spend_family(scaled)
    (fit,) = BatchEstimator(
        family, prepare_training_rows(summary, family), [penalizer]
    ).fit()
    warn_if_mean_undefined(fit.model)
    return fit


def fit_models(
    stored: DataFrame, penalizer: float = PENALIZER, scaled_spend: bool = False
) -> FittedModels:
    """Fit the purchase and spend models concurrently on the same customer summary."""
    tasks = [
        partial(fit_purchase_model, stored, penalizer),
        partial(fit_spend_model, stored, penalizer, scaled_spend),
    ]
    return FittedModels(*run_concurrently(stored.sparkSession, tasks))


def warn_if_mean_undefined(model: SpendModel) -> None:
    """Log a warning if q <= 1, since the spend model then cannot score one-time buyers."""
    if model.q <= 1:
        log.warning(
            "q = %.4g is at most 1: the spend model has no finite population mean, so one-time "
            "buyers get negative or missing values",
            model.q,
        )
