"""Batch optimisation of multiple fits of one model family, using shared passes over the data."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from patronage.errors import FitError
from patronage.fitting.families import ModelFamily, Model
from patronage.fitting.passes import explode_fit_weights, sum_terms
from patronage.functions.basics import as_sql
from patronage.kernels.objective import PenalisedObjective
from patronage.runtime import materialise

MAX_PASSES = 100
MIN_PARAMETER_VALUE = 1e-100


class FitResult(NamedTuple):
    """A fitted model. ``scale`` is defined by its family; ``iterations`` counts full data passes."""

    model: Model
    objective: float
    customers: int
    scale: float
    iterations: int


class BatchEstimator:
    """Fits one model of a family per penalizer, sharing each pass over ``rows``.

    ``rows`` is the output of ``prepare_training_rows``.
    """

    def __init__(
        self, family: ModelFamily, rows: DataFrame, penalizers: Sequence[float]
    ) -> None:
        self._family = family
        self._rows = rows.select("fit", "weights", *family.features)
        self._sizes = self._measure(len(penalizers))
        param_names = np.array(family.model._fields)
        scales = np.where(
            param_names == family.scaled, [[stats.scale] for stats in self._sizes], 1.0
        )
        self._problems = PenalisedObjective(
            family.likelihood,
            penalties=np.array(penalizers)[:, None] / scales**2,
            floor=np.where(
                param_names == family.at_least_one, 1.0, MIN_PARAMETER_VALUE
            ),
        )

    def fit(
        self,
        starts: Sequence[Model] = (),
        on_step: Callable[[list[Model]], None] | None = None,
    ) -> list[FitResult]:
        """Return each fit's best minimum from ``starts`` (default: the family's initial guesses).

        After each pass, ``on_step`` is called with starting points for resuming the first fit.
        """
        points = np.array(
            [starts or stats.guesses for stats in self._sizes], float
        ).swapaxes(0, 1)
        compute_sums = partial(sum_terms, self._rows, self._problems)
        callback = on_step and (lambda iterates: on_step(self._models(iterates[:, 0])))
        minima = self._problems.solve(compute_sums, points, MAX_PASSES, callback)
        if not minima.converged.all():
            unconverged = self._models(minima.points[~minima.converged])[0]
            raise FitError(
                f"the fit did not converge in {MAX_PASSES} passes; it reached {unconverged}"
            )
        results = zip(
            self._models(minima.points), minima.values, minima.evaluations, self._sizes
        )
        return [
            FitResult(
                model, float(objective), stats.customers, stats.scale, int(passes)
            )
            for model, objective, passes, stats in results
        ]

    def standard_errors(self, model: Model) -> list[float | None]:
        """Return standard errors at the first fit's minimum.

        All values are ``None`` if the Hessian is not positive definite.
        """
        fit_ids = np.array([0])
        parameters = np.array([model])
        sums = sum_terms(self._rows, self._problems, fit_ids, parameters)
        (hessian,) = self._problems.evaluate(fit_ids, parameters, sums)[2]
        try:
            inv_cholesky = np.linalg.inv(
                np.linalg.cholesky(self._sizes[0].customers * hessian)
            )
        except np.linalg.LinAlgError:
            return [None] * len(model)
        return np.linalg.norm(inv_cholesky, axis=0).tolist()

    def _measure(self, count: int) -> list[Row]:
        """Validate the rows and compute each fit's ``customers``, ``guesses`` and ``scale``."""
        family = self._family
        guesses = (
            f"array({', '.join(map(as_sql, guess))})" for guess in family.guesses
        )
        agg_exprs = [
            F.sum("weight").alias("customers"),
            F.array(*map(F.expr, guesses)).alias("guesses"),
            F.expr(f"{family.scale} AS scale"),
            F.expr(f"sum(if({family.requirement}, 0, weight)) AS faulty"),
        ]
        fit_stats = sorted(
            explode_fit_weights(self._rows).groupBy("fit").agg(*agg_exprs).collect()
        )
        if len(fit_stats) < count:
            raise FitError(
                f"there are no {family.members} to fit the {family.name} model to"
            )
        if invalid_count := max(stats.faulty for stats in fit_stats):
            raise FitError(
                f"{invalid_count} {family.members} do not satisfy {family.requirement}"
            )
        return fit_stats

    def _models(self, points: np.ndarray) -> list[Model]:
        return [self._family.model(*point) for point in points.tolist()]


def prepare_training_rows(
    summary: DataFrame,
    family: ModelFamily,
    fit: str = "0",
    weights: Sequence[str] = ("1",),
) -> DataFrame:
    """Materialise the family's eligible customers as weighted training rows.

    ``fit`` is a SQL expression for the id of a customer's first fit. ``weights`` holds SQL
    expressions for their sample weight in that fit and each subsequent one.
    """
    eligible_df = summary.filter(family.condition).withColumn("fit", F.expr(fit))
    keys = ["fit", *family.features]
    weight_cols = list(map(F.expr, weights))
    if family.features_repeat:
        summed_weights = F.array(*map(F.sum, weight_cols)).alias("weights")
        return materialise(eligible_df.groupBy(*keys).agg(summed_weights))
    return materialise(eligible_df.select(*keys, F.array(weight_cols).alias("weights")))
