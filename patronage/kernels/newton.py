"""Batched damped Newton optimiser that lets several small problems share each data pass."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

TOLERANCE = 1e-10
MAX_STEP = 2.0
FLAT = 1e-13
VALUE_TOLERANCE = 1e-8

# (problem indices, points) -> (values, gradients, Hessians)
Objective = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


class OptimisationResult(NamedTuple):
    """Final point, objective value, evaluation count and convergence flag for each problem."""

    points: np.ndarray
    values: np.ndarray
    evaluations: np.ndarray
    converged: np.ndarray


def minimise(
    objective: Objective,
    initial_points: np.ndarray,
    lower_bounds: np.ndarray,
    max_evaluations: int,
    on_step: Callable[[np.ndarray], None] | None = None,
) -> OptimisationResult:
    """Find a local minimum from each row of ``initial_points``, subject to ``lower_bounds``.

    Each call to ``objective`` evaluates all unconverged problems. A problem converges when the
    predicted decrease is below ``TOLERANCE`` and there is no negative curvature. The final step is
    applied without being evaluated, which saves a call.
    """
    num_problems = len(initial_points)
    points = np.maximum(initial_points, lower_bounds)
    steps = np.zeros_like(initial_points)
    values = np.full(num_problems, np.inf)
    gains = np.full(num_problems, np.inf)
    evaluations = np.zeros(num_problems, dtype=int)
    converged = np.zeros(num_problems, dtype=bool)

    for _ in range(max_evaluations):
        active_idx = np.flatnonzero(~converged)
        if not len(active_idx):
            break
        trial_points = np.maximum(points[active_idx] + steps[active_idx], lower_bounds)
        with np.errstate(all="ignore"):
            value, gradient, hessian = objective(active_idx, trial_points)
            is_finite = np.isfinite(
                value + gradient.sum(axis=1) + hessian.sum(axis=(1, 2))
            )
        gradient[~is_finite], hessian[~is_finite] = 0.0, 0.0
        step, gain, is_convex = _newton_step(
            gradient, hessian, (trial_points <= lower_bounds) & (gradient > 0)
        )

        within_tolerance = value <= values[active_idx] + VALUE_TOLERANCE
        accepted = is_finite & (
            (value <= values[active_idx])
            | (within_tolerance & (gain < gains[active_idx]))
        )
        accepted_idx = active_idx[accepted]
        points[accepted_idx], values[accepted_idx] = (
            trial_points[accepted],
            value[accepted],
        )
        steps[accepted_idx], gains[accepted_idx] = step[accepted], gain[accepted]
        converged[accepted_idx] = (is_convex & (gain < TOLERANCE))[accepted]
        steps[active_idx[~accepted]] /= 4
        evaluations[active_idx] += 1
        if on_step:
            on_step(points)

    points[converged] = np.maximum(points + steps, lower_bounds)[converged]
    values[converged] -= gains[converged]
    return OptimisationResult(points, values, evaluations, converged)


def _newton_step(gradient, hessian, is_fixed):
    """Return a descent step in the free variables, its predicted decrease and a convexity flag."""
    is_free = ~is_fixed
    identity = np.eye(gradient.shape[1])
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.where(is_free[:, None] & is_free[:, :, None], hessian, identity)
    )
    rotated_gradient = np.einsum("nij,ni->nj", eigenvectors, gradient * is_free)
    rotated_step = np.clip(
        -rotated_gradient / np.maximum(np.abs(eigenvalues), FLAT), -MAX_STEP, MAX_STEP
    )
    step = np.einsum("nij,nj->ni", eigenvectors, rotated_step) * is_free
    return (
        step,
        -(rotated_gradient * rotated_step).sum(axis=1) / 2,
        eigenvalues.min(axis=1) > -FLAT,
    )
