"""Newton solver for penalised linear models with a smooth convex loss, fitting many models in shared data passes.

Each pass aggregates the loss, gradient and Hessian of every unconverged problem over the blocks, and each problem
then takes a Newton step. A search over a hundred hyperparameter and fold combinations needs about ten passes in
total, whereas fitting them sequentially with a first-order method needs thousands.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, groupby

import numpy as np

from foldcraft.models.blocks import BlockTrainer, BlockReader
from foldcraft.models.quadratic import minimise_quadratic

MAX_PASSES = 100
MAX_HESSIAN_BYTES_PER_PASS = 32 << 20

# Takes margins (rows by outputs) and labels. Returns the total loss, its gradient with respect to the margins,
# and a function that returns each row's second derivative for a pair of outputs.
LossFn = Callable[
    [np.ndarray, np.ndarray], tuple[float, np.ndarray, Callable[[int, int], np.ndarray]]
]
# Takes features, labels and (loss, weights) pairs. Yields the total loss, gradient and Hessian for each pair.
DerivativesFn = Callable[
    [np.ndarray, np.ndarray, Sequence[tuple[LossFn, np.ndarray]]], Iterator[tuple]
]


def _linear_derivatives(
    features: np.ndarray, labels: np.ndarray, points: Sequence[tuple]
) -> Iterator[tuple]:
    """Yield the total loss, gradient and Hessian of a linear model for each (loss, weights) pair.

    Matrices are stored in column-major order because NumPy is slow on tall, narrow row-major arrays.
    """
    design = np.asfortranarray(with_intercept(features))
    for loss, weights in points:
        total_loss, margin_gradients, second_derivative = loss(
            (weights @ design.T).T, labels
        )
        hessian = np.empty(weights.shape * 2)
        for a, b in combinations_with_replacement(range(len(weights)), 2):
            hessian[a, :, b] = hessian[b, :, a] = (
                design.T * second_derivative(a, b)
            ) @ design
        yield total_loss, (margin_gradients.T @ design).ravel(), hessian.reshape(
            weights.size, weights.size
        )


@dataclass(frozen=True)
class OptimisationProblem:
    """Minimise ``loss + l1 * sum(|w|) + l2 * sum(w^2) / 2`` with an unpenalised intercept per output.

    Consecutive problems with the same ``read`` and ``derivatives`` objects share computation. ``start`` holds the
    initial weights, which default to 0. ``damping`` is added to every Hessian, reducing the step size without
    changing the optimum. It is multiplied by ``damping_decay`` after each accepted step and divided by it, up to
    its initial value, after each rejected step.
    """

    read: BlockReader
    loss: LossFn
    width: int
    outputs: int = 1
    l1: float = 0.0
    l2: float = 0.0
    tolerance: float = 1e-10
    start: np.ndarray | None = None
    derivatives: DerivativesFn = _linear_derivatives
    damping: np.ndarray | float = 0.0
    damping_decay: float = 1.0


def with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def class_probabilities(margins: np.ndarray) -> np.ndarray:
    """Return the row-wise softmax. A single margin is treated as the log odds of the second of two classes."""
    if margins.shape[1] == 1:
        margins = np.vstack([np.zeros(len(margins)), margins[:, 0]]).T
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def log_loss(margins: np.ndarray, labels: np.ndarray, classes: np.ndarray) -> tuple:
    """Compute log loss as a :data:`LossFn`, for binary (one margin) or multiclass (one margin per class) labels."""
    probabilities = class_probabilities(margins)
    one_hot = (classes[:, None] == labels).T
    total = -np.log(
        (probabilities * one_hot).sum(axis=1).clip(min=np.finfo(float).tiny)
    ).sum()
    modelled = probabilities[:, -margins.shape[1] :]
    return (
        total,
        modelled - one_hot[:, -margins.shape[1] :],
        lambda a, b: modelled[:, a] * ((a == b) - modelled[:, b]),
    )


def _compute_block_derivatives(
    blocks: Iterator[np.ndarray],
    points: Sequence[tuple[BlockReader, DerivativesFn, LossFn, np.ndarray]],
) -> Iterator[list]:
    for block in blocks:
        sums = []
        for (read, derivatives), group in groupby(points, lambda point: point[:2]):
            sums += derivatives(*read(block), [point[2:] for point in group])
        yield sums


class _SolverState:
    """Solver state for one problem: the best weights so far and the candidate (``_trying``) for the next pass."""

    def __init__(self, problem: OptimisationProblem) -> None:
        self.problem = problem
        is_penalised = np.tile(np.append(np.ones(problem.width), 0.0), problem.outputs)
        self._l1 = problem.l1 * is_penalised
        self._l2 = problem.l2 * is_penalised
        self._best = self._trying = (
            np.zeros(len(is_penalised))
            if problem.start is None
            else problem.start.ravel()
        )
        self._objective, self._damping_share = np.inf, 1.0
        self.is_done = False

    @property
    def weights(self) -> np.ndarray:
        return self._trying.reshape(self.problem.outputs, -1)

    def give_up(self) -> None:
        """Fall back to the best weights evaluated so far."""
        self._trying = self._best

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        current = self._trying
        objective = loss + self._l1 @ np.abs(current) + self._l2 @ current**2 / 2
        if not objective <= self._objective:
            self._trying = self._best + (current - self._best) / 4
            self._damping_share = min(
                self._damping_share / self.problem.damping_decay, 1.0
            )
            return
        self._best, self._objective = current, objective
        damping = self._damping_share * self.problem.damping
        self._damping_share *= self.problem.damping_decay
        gradient = gradient + self._l2 * current
        hessian = hessian + damping + np.diag(self._l2)
        start = current if current.any() else None
        self._trying = minimise_quadratic(
            hessian, hessian @ current - gradient, self._l1, start=start
        )
        expected_decrease = gradient @ (current - self._trying) + self._l1 @ (
            np.abs(current) - np.abs(self._trying)
        )
        self.is_done = expected_decrease <= self.problem.tolerance * max(objective, 1.0)


def minimise(
    trainer: BlockTrainer, problems: Sequence[OptimisationProblem]
) -> list[np.ndarray]:
    """Return the optimal weights for each problem, with one row per output and the intercept last."""
    states = [_SolverState(problem) for problem in problems]
    problems_per_pass = max(
        MAX_HESSIAN_BYTES_PER_PASS
        // max(8 * state.weights.size**2 for state in states),
        1,
    )
    for offset in range(0, len(states), problems_per_pass):
        pending = states[offset : offset + problems_per_pass]
        for _ in range(MAX_PASSES):
            points = [
                (s.problem.read, s.problem.derivatives, s.problem.loss, s.weights)
                for s in pending
            ]
            hessian_bytes = sum(8 * state.weights.size**2 for state in pending)
            totals = trainer.aggregate(
                partial(_compute_block_derivatives, points=points),
                summary_bytes=hessian_bytes,
            )
            for state, sums in zip(pending, totals):
                state.advance(*sums)
            pending = [state for state in pending if not state.is_done]
            if not pending:
                break
        else:
            warnings.warn(
                f"{len(pending)} models had not converged after {MAX_PASSES} passes.",
                stacklevel=2,
            )
            for state in pending:
                state.give_up()
    return [state.weights for state in states]
