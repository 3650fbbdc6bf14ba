"""Penalised objective for model fitting, and per-partition aggregation of its terms.

Input rows are Arrow batches with the columns ``fit``, ``weights`` and then the likelihood's
features. Parameters are optimised in log space to keep them positive.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from patronage.kernels.batches import as_floats
from patronage.kernels.newton import VALUE_TOLERANCE, OptimisationResult, minimise

VALUES_PER_CHUNK = 8192

# (fit IDs, parameters) -> one row per fit: total weight, followed by the summed likelihood terms
Summation = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PenalisedObjective(NamedTuple):
    """Minimise ``-mean(ln L) + sum(penalty * parameter ** 2)`` for each row of ``penalties``."""

    likelihood: Callable[..., list[np.ndarray]]
    penalties: np.ndarray
    floor: np.ndarray

    def solve(
        self,
        sum_terms: Summation,
        initial_points: np.ndarray,
        max_evaluations: int,
        on_step: Callable[[np.ndarray], None] | None = None,
    ) -> OptimisationResult:
        """Run multi-start optimisation and return the lowest minimum found for each fit.

        ``initial_points`` is indexed by start, then fit. ``sum_terms`` is called once per step for
        all unconverged problems. ``on_step`` receives the current points in the same shape as
        ``initial_points``.
        """
        num_fits, num_params = initial_points.shape[1:]

        def objective(problem_idx, log_params):
            fit_ids = problem_idx % num_fits
            params = np.exp(log_params)
            value, gradient, hessian = self.evaluate(
                fit_ids, params, sum_terms(fit_ids, params)
            )
            gradient = gradient * params
            hessian = hessian * params[:, None] * params[:, :, None]
            return value, gradient, hessian + _diagonal(gradient)

        callback = on_step and (
            lambda log_params: on_step(np.exp(log_params).reshape(initial_points.shape))
        )
        log_params = np.log(initial_points).reshape(-1, num_params)
        minima = minimise(
            objective, log_params, np.log(self.floor), max_evaluations, callback
        )
        values = (minima.values - VALUE_TOLERANCE * minima.converged).reshape(
            -1, num_fits
        )
        best_idx = values.argmin(axis=0) * num_fits + np.arange(num_fits)
        evaluations = minima.evaluations.reshape(-1, num_fits).max(axis=0)
        points = np.exp(minima.points[best_idx])
        return OptimisationResult(
            points, minima.values[best_idx], evaluations, minima.converged[best_idx]
        )

    def evaluate(self, fit_ids: np.ndarray, params: np.ndarray, sums: np.ndarray):
        """Return the objective, gradient and Hessian in terms of the untransformed parameters."""
        num_params = params.shape[1]
        penalties = self.penalties[fit_ids]
        means = sums / sums[:, :1]
        rows, columns = np.triu_indices(num_params)
        hessian = np.empty((len(fit_ids), num_params, num_params))
        hessian[:, rows, columns] = hessian[:, columns, rows] = means[
            :, num_params + 2 :
        ]
        return (
            (penalties * params**2).sum(axis=1) - means[:, 1],
            2 * penalties * params - means[:, 2 : num_params + 2],
            2 * _diagonal(penalties) - hessian,
        )

    def sum_partition(
        self, fit_ids: np.ndarray, params: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Reduce a partition to one row of partial sums per entry of ``fit_ids`` that has data."""
        ascending_runs = np.split(
            np.arange(len(fit_ids)), np.flatnonzero(np.diff(fit_ids) <= 0) + 1
        )
        sums = sum(
            self._sums(params, run[fit_idx], *columns)
            for batch in batches
            for run in ascending_runs
            for fit_idx, *columns in _iter_fit_chunks(batch, fit_ids[run])
        )
        if np.ndim(sums):
            result = pa.record_batch(
                {"place": np.arange(len(fit_ids)), "sums": list(sums)}
            )
            yield result.filter(sums[:, 0] > 0)

    def _sums(
        self, params: np.ndarray, fit_idx: np.ndarray, weights: np.ndarray, *features
    ):
        group_starts = np.flatnonzero(np.diff(fit_idx, prepend=-1))
        with np.errstate(all="ignore"):
            terms = [1, *self.likelihood(*params.T.take(fit_idx, axis=1), *features)]
            sums = np.zeros((len(terms), len(params)))
            sums[:, fit_idx[group_starts]] = [
                np.add.reduceat(weights * term, group_starts) for term in terms
            ]
        return sums.T


def _iter_fit_chunks(
    batch: pa.RecordBatch, fit_ids: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Explode rows into chunks of (index into ``fit_ids``, weight, features), sorted by index."""
    batch = batch.sort_by("frequency")
    parent_idx = batch["weights"].value_parent_indices().to_numpy()
    weights = as_floats(batch["weights"].flatten())
    fit_offsets = batch["fit"].to_numpy() - batch["weights"].offsets.to_numpy()[:-1]
    entry_fit_ids = fit_offsets[parent_idx] + np.arange(len(parent_idx))
    selected_idx = np.flatnonzero((weights > 0) & np.isin(entry_fit_ids, fit_ids))
    selected_idx = selected_idx[
        np.argsort(
            entry_fit_ids[selected_idx].astype(np.min_scalar_type(fit_ids[-1])),
            kind="stable",
        )
    ]
    features = [as_floats(column) for column in batch.columns[2:]]
    for start in range(0, len(selected_idx), VALUES_PER_CHUNK):
        chunk = selected_idx[start : start + VALUES_PER_CHUNK]
        fit_idx, rows = (
            np.searchsorted(fit_ids, entry_fit_ids[chunk]),
            parent_idx[chunk],
        )
        yield [fit_idx, weights[chunk], *(feature[rows] for feature in features)]


def _diagonal(vectors: np.ndarray) -> np.ndarray:
    return vectors[:, None] * np.eye(vectors.shape[1])
