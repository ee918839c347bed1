"""Solver for the small, dense quadratic problem that remains after Spark aggregates the rows into sums of products."""

from __future__ import annotations

import numpy as np

# Added to the unit diagonal so the system stays solvable with collinear features, such as a full one-hot encoding.
DAMPING = 1e-12
OPTIMALITY_TOLERANCE = 1e-10


def minimise_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1: np.ndarray | float = 0.0,
    nonnegative: bool = False,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Return the w that minimises ``w @ hessian @ w / 2 - linear_term @ w + sum(l1 * abs(w))``, optionally with w >= 0.

    Uses an active-set method (Lawson and Hanson 1974; Lee et al. 2007): guess which weights are nonzero and their
    signs, solve for those weights, then update the active set. It terminates at the exact optimum, with exact
    zeros, even when features are highly correlated.
    """
    scale = np.sqrt(np.diag(hessian).clip(min=0))
    usable = scale > 0
    scale[~usable] = 1.0
    scaled_hessian = hessian / np.outer(scale, scale) + DAMPING * np.eye(len(scale))
    rhs = linear_term / scale
    penalty = np.broadcast_to(l1, scale.shape) / scale
    sign_constrained = (penalty > 0) | nonnegative

    def solve(active: np.ndarray, signs: np.ndarray) -> np.ndarray:
        solution = np.zeros(len(scale))
        solution[active] = np.linalg.solve(
            scaled_hessian[np.ix_(active, active)], (rhs - penalty * signs)[active]
        )
        return solution

    if not sign_constrained.any():
        return solve(usable, 0.0) / scale
    weights = solve(usable, 0.0) if start is None else start * scale * usable
    if nonnegative:
        weights = weights.clip(min=0)
    signs = np.sign(weights)
    active = usable & ((weights != 0) | ~sign_constrained)
    for _ in range(100 * len(scale)):
        candidate = solve(active, signs)
        sign_flips = np.flatnonzero(active & sign_constrained & (candidate * signs < 0))
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights += step_sizes.min() * (candidate - weights)
            leaving_idx = sign_flips[step_sizes.argmin()]
            weights[leaving_idx], active[leaving_idx] = 0.0, False
            continue
        weights = candidate
        neg_gradient = rhs - scaled_hessian @ weights
        violations = np.where(
            usable & ~active,
            (neg_gradient if nonnegative else np.abs(neg_gradient)) - penalty,
            0.0,
        )
        entering_idx = violations.argmax()
        if violations[entering_idx] <= OPTIMALITY_TOLERANCE * np.abs(rhs).max():
            return weights / scale
        active[entering_idx], signs[entering_idx] = True, np.sign(
            neg_gradient[entering_idx]
        )
    raise ArithmeticError(
        "The active set did not settle; the features may be badly scaled."
    )
