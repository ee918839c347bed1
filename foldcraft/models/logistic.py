"""Binary and multinomial logistic regression with an L1 or L2 penalty."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.ml import classification
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import array_expr
from foldcraft.models.base import (
    CLASSIFICATION,
    Learner,
    Predictor,
    Trainer,
    Trial,
    select_features_expr,
    linear_combination,
)
from foldcraft.models.blocks import BlockTrainer, reader
from foldcraft.models.newton import (
    OptimisationProblem,
    class_probabilities,
    log_loss,
    minimise,
    with_intercept,
)

# The Hessian grows quadratically with the number of weights; at this limit it takes 32 MB.
MAX_NEWTON_WEIGHTS = 2048
FIRST_ORDER_TOLERANCE = 1e-14
MAX_FIRST_ORDER_PASSES = 1000


@dataclass(eq=False, kw_only=True)
class Logistic(Learner):
    """Minimises ``c * (summed log loss)`` plus ``sum(w^2) / 2`` (``l2``) or ``sum(|w|)`` (``l1``).

    The ``newton`` solver fits an entire hyperparameter search in about ten passes over the data. MLlib's ``lbfgs``
    needs hundreds of passes per model but supports any number of weights.
    """

    task: str = CLASSIFICATION
    c: float = 1.0
    penalty: str = "l2"
    solver: str = "newton"

    def __post_init__(self) -> None:
        super().__post_init__()
        if (
            self.penalty not in ("l1", "l2")
            or self.solver not in ("newton", "lbfgs")
            or self.c <= 0
        ):
            raise ValueError(
                "The penalty is l1 or l2, the solver newton or lbfgs, and c is positive."
            )

    def trainer(self, rows: DataFrame) -> Trainer:
        return LogisticTrainer(self, rows)


@dataclass(eq=False, kw_only=True)
class LogisticModel(Predictor):
    """A fitted logistic model. ``weights`` has one row per class (a single row if binary), with the intercept last."""

    weights: np.ndarray

    @property
    def importances(self) -> np.ndarray:
        return np.abs(self.weights[:, :-1]).sum(axis=0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins = [
            linear_combination(row[:-1], row[-1], self.columns) for row in self.weights
        ]
        margins = ["0D", *margins] if len(margins) == 1 else margins
        odds = [
            f"exp(_margins[{i}] - array_max(_margins))" for i in range(len(margins))
        ]
        scored_df = (
            dataset.withColumn("_margins", expr(array_expr(margins)))
            .withColumn("_odds", expr(array_expr(odds)))
            .withColumn(
                "_total", expr(" + ".join(f"_odds[{i}]" for i in range(len(odds))))
            )
        )
        probabilities = array_expr(f"_odds[{i}] / _total" for i in range(len(odds)))
        return self._with_decision(scored_df, probabilities).drop(
            "_margins", "_odds", "_total"
        )


def _predict_blocks(
    blocks: Iterator[np.ndarray], checks: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        for check_no, (read_block, weights, classes) in enumerate(checks):
            features, labels = read_block(block)
            probabilities = class_probabilities(with_intercept(features) @ weights.T)
            yield pa.record_batch(
                {
                    "check_no": np.full(len(labels), check_no),
                    "label": labels.astype(np.int64),
                    "prediction": classes[probabilities.argmax(axis=1)],
                    "probability": probabilities[:, -1],
                }
            )


class LogisticTrainer(BlockTrainer):
    """Fits a batch of trials together, sharing each pass over the data."""

    models_at_a_time = None

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        self._reader = cache(reader)
        # Refits on other folds or fewer features warm-start from the last solution for the same penalty and classes.
        self._solved: dict[tuple, np.ndarray] = {}

    def _kind(self, trial: Trial) -> tuple:
        return trial.learner.c, trial.learner.penalty, *self.class_sizes(trial)

    def _terms(self, trial: Trial) -> list[int]:
        return [
            *(range(self.width) if trial.columns is None else trial.columns),
            self.width,
        ]

    def _problem(self, trial: Trial) -> OptimisationProblem:
        classes = self.class_numbers(self.class_sizes(trial))
        previous_weights = self._solved.get(self._kind(trial))
        return OptimisationProblem(
            self._reader(trial.folds, trial.columns),
            partial(log_loss, classes=classes),
            width=len(self._terms(trial)) - 1,
            outputs=1 if len(classes) == 2 else len(classes),
            start=(
                None
                if previous_weights is None
                else previous_weights[:, self._terms(trial)]
            ),
            **{trial.learner.penalty: 1 / trial.learner.c},
        )

    def fit_one(self, trial: Trial) -> Predictor:
        return self.fit([trial])[0]

    def fit(self, trials: Sequence[Trial]) -> list[Predictor]:
        problems = {
            trial: self._problem(trial)
            for trial in trials
            if trial.learner.solver == "newton"
        }
        if any(
            problem.outputs * (problem.width + 1) > MAX_NEWTON_WEIGHTS
            for problem in problems.values()
        ):
            raise ValueError(
                f"The newton solver takes up to {MAX_NEWTON_WEIGHTS} weights; set solver to lbfgs."
            )
        solutions = (
            dict(zip(problems, minimise(self, list(problems.values()))))
            if problems
            else {}
        )
        models = []
        for trial in trials:
            weights = (
                solutions[trial] if trial in solutions else self._fit_first_order(trial)
            )
            padded_weights = np.zeros((len(weights), self.width + 1))
            padded_weights[:, self._terms(trial)] = weights
            self._solved[self._kind(trial)] = padded_weights
            models.append(
                LogisticModel(
                    weights=weights,
                    columns=trial.columns,
                    classes=self.classes_of(trial),
                )
            )
        return models

    def _fit_first_order(self, trial: Trial) -> np.ndarray:
        train_df = trial.rows_of(self.rows).select(
            array_to_vector(expr(select_features_expr(trial.columns))).alias(
                "features"
            ),
            expr(self.classes_of(trial).number_of("label")).alias("label"),
        )
        model = classification.LogisticRegression(
            regParam=1 / (trial.learner.c * sum(self.class_sizes(trial).values())),
            elasticNetParam=float(trial.learner.penalty == "l1"),
            standardization=False,
            maxIter=MAX_FIRST_ORDER_PASSES,
            tol=FIRST_ORDER_TOLERANCE,
        ).fit(train_df)
        return np.column_stack(
            [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
        )

    def score(
        self, checks: Sequence[tuple[Predictor, int]], metrics: Sequence[str]
    ) -> list[dict]:
        """Score all models in one pass over the data."""
        scorers = [
            (
                reader([fold], model.columns),
                model.weights,
                self.class_numbers(model.classes.labels),
            )
            for model, fold in checks
        ]
        schema = "check_no bigint, label bigint, prediction bigint, probability double"
        scored_df = self.map_blocks(partial(_predict_blocks, checks=scorers), schema)
        return self._metrics_by_check(
            scored_df, len(checks), metrics, positive=len(self.all_classes) - 1
        )
