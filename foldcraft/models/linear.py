"""Least squares, ridge, lasso and elastic net.

These models need only means and sums of products as sufficient statistics. One pass computes them per fold,
and every penalty, fold and feature subset is then fitted and scored without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from foldcraft.models.base import (
    Learner,
    Predictor,
    Trainer,
    Trial,
    linear_combination,
    balanced_sum_expr,
    with_model_output,
)
from foldcraft.models.quadratic import minimise_quadratic
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import FEATURES_COL
from foldcraft.operators.moments import Moments, grouped_moments
from foldcraft.operators.recoding import Recoding
from foldcraft.runtime import create_summary_df

# At this limit, the cross-product matrix takes 128 MB per fold.
MAX_FEATURES = 4096
METRICS_FROM_MOMENTS = {"mse", "rmse", "r2"}


@dataclass(eq=False, kw_only=True)
class LeastSquares(Learner):
    """Minimises the sum of squared errors, with non-negative weights if ``positive``. The intercept is never penalised."""

    fit_intercept: bool = True
    positive: bool = False

    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return the coefficients l1 and l2 in ``(squared errors) / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``."""
        return 0.0, 0.0

    def trainer(self, rows: DataFrame) -> Trainer:
        return MomentTrainer(self, rows)


@dataclass(eq=False, kw_only=True)
class Ridge(LeastSquares):
    """Minimises ``(squared errors) + alpha * sum(w^2)``."""

    alpha: float = 1.0

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return 0.0, self.alpha


@dataclass(eq=False, kw_only=True)
class ElasticNet(LeastSquares):
    """Minimises ``(mean squared error) / 2 + alpha * (l1_ratio * sum(|w|) + (1 - l1_ratio) * sum(w^2) / 2)``."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def penalties(self, n_rows: int) -> tuple[float, float]:
        return n_rows * self.alpha * self.l1_ratio, n_rows * self.alpha * (
            1 - self.l1_ratio
        )


@dataclass(eq=False, kw_only=True)
class Lasso(ElasticNet):
    """Minimises ``(mean squared error) / 2 + alpha * sum(|w|)``."""

    l1_ratio: float = 1.0


@dataclass(eq=False, kw_only=True)
class LinearModel(Predictor):
    """A fitted model with one weight per feature and an intercept. Predictions use a plain SQL expression."""

    weights: np.ndarray
    intercept: float

    @property
    def importances(self) -> np.ndarray:
        return np.abs(self.weights)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_expr = linear_combination(self.weights, self.intercept, self.columns)
        return with_model_output(dataset, "prediction", expr(prediction_expr))


class MomentTrainer(Trainer):
    """Fits linear models from per-fold moments of the features and label, with the label as the last column."""

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        if self.width > MAX_FEATURES:
            raise ValueError(
                f"Linear models take up to {MAX_FEATURES} features; encode large categories as binary."
            )
        self._moments = self._fold_moments(f"concat({FEATURES_COL}, array(label))")
        self._last_weights: dict[Hashable, np.ndarray] = {}

    def _fold_moments(self, values: str) -> dict[int, Moments]:
        return grouped_moments(self.rows, values, FOLD_COL)

    def _with_label(self, moments: Moments, columns: Sequence[int] | None) -> Moments:
        return (
            moments if columns is None else moments.of_columns([*columns, self.width])
        )

    def fit(self, trials: Sequence[Trial]) -> list[Predictor]:
        return [self.fit_one(trial) for trial in trials]

    def fit_one(self, trial: Trial) -> LinearModel:
        return self._solve(
            trial, self._with_label(self._pooled(trial), trial.columns), trial.columns
        )

    def _pooled(self, trial: Trial) -> Moments:
        train_moments = [
            moments for fold, moments in self._moments.items() if trial.uses(fold)
        ]
        if not train_moments:
            raise ValueError("There are no labelled rows to train on.")
        return Moments.pooled(train_moments)

    def _solve(
        self, trial: Trial, moments: Moments, feature_set: Hashable
    ) -> LinearModel:
        """Solve for the optimal weights, warm-starting from the last solution for the same ``feature_set``."""
        learner = trial.learner
        count, means, products = moments
        if not learner.fit_intercept:
            products = products + count * np.outer(means, means)
        l1, l2 = learner.penalties(count)
        hessian = products[:-1, :-1] + l2 * np.eye(len(means) - 1)
        initial_weights = self._last_weights.get(feature_set)
        weights = minimise_quadratic(
            hessian, products[:-1, -1], l1, learner.positive, initial_weights
        )
        self._last_weights[feature_set] = weights
        intercept = (
            float(means[-1] - means[:-1] @ weights) if learner.fit_intercept else 0.0
        )
        return LinearModel(weights=weights, intercept=intercept, columns=trial.columns)

    def score(
        self, checks: Sequence[tuple[Predictor, int]], metrics: Sequence[str]
    ) -> list[dict]:
        if not set(metrics) <= METRICS_FROM_MOMENTS:
            return super().score(checks, metrics)
        results = [self._squared_errors(model, fold) for model, fold in checks]
        return [
            {name: scores.get(name) for name in ("n_rows", *metrics)}
            for scores in results
        ]

    def _squared_errors(self, model: LinearModel, fold: int) -> dict:
        if fold not in self._moments:
            return {"n_rows": 0}
        count, means, products = self._with_label(self._moments[fold], model.columns)
        residual_coefs = np.append(-model.weights, 1.0)
        mse = float(
            max(residual_coefs @ products @ residual_coefs / count, 0.0)
            + (residual_coefs @ means - model.intercept) ** 2
        )
        variance = float(products[-1, -1] / count)
        r2 = 1 - mse / variance if variance else float(mse == 0)
        return {"n_rows": count, "mse": mse, "rmse": math.sqrt(mse), "r2": r2}


@dataclass(frozen=True)
class RecodedTrial(Trial):
    """A trial that uses all the features produced by applying ``recoding`` to the trainer's features."""

    recoding: Recoding | None = None


class RecodingTrainer(MomentTrainer):
    """Cross-validates trials that apply different scaling and encoding to the same raw features.

    Stores the moments of the expanded terms (see ``operators.recoding``). The fitted models have one weight per term
    rather than per feature, so they are only valid as input to :meth:`score`.
    """

    def _fold_moments(self, values: str) -> dict[int, Moments]:
        return grouped_moments(self.rows, values, FOLD_COL, [*self.level_counts, 0])

    def fit_one(self, trial: RecodedTrial) -> LinearModel:
        recoding = trial.recoding
        recoding_with_label = Recoding.side_by_side([recoding, Recoding.of_number()])
        model = self._solve(
            trial, recoding_with_label.moments_from(self._pooled(trial)), recoding
        )
        weights = recoding.factors @ model.weights
        return LinearModel(
            weights=weights,
            intercept=float(model.intercept - recoding.centres @ weights),
        )

    def score(
        self, checks: Sequence[tuple[Predictor, int]], metrics: Sequence[str]
    ) -> list[dict]:
        """Score all models in one pass, broadcast-joining the model weights to the rows on the fold column."""
        if set(metrics) <= METRICS_FROM_MOMENTS:
            return super().score(checks, metrics)
        models_df = create_summary_df(
            self.spark,
            [
                (check_no, fold, model.intercept, model.weights.tolist())
                for check_no, (model, fold) in enumerate(checks)
            ],
            f"check_no int, {FOLD_COL} int, intercept double, weights array<double>",
        )
        offsets = accumulate(
            (n_categories + 1 for n_categories in self.level_counts), initial=0
        )
        term_exprs = [
            (
                f"weights[{offset + 1} + int({FEATURES_COL}[{i}])]"
                if n_categories
                else f"weights[{offset}] * {FEATURES_COL}[{i}]"
            )
            for i, (offset, n_categories) in enumerate(zip(offsets, self.level_counts))
        ]
        prediction = expr(balanced_sum_expr(["intercept", *term_exprs]))
        scored_df = self.rows.join(broadcast(models_df), FOLD_COL).withColumn(
            "prediction", prediction
        )
        return self._metrics_by_check(scored_df, len(checks), metrics, None)
