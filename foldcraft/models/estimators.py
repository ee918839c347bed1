"""Wraps any MLlib classifier or regressor as a learner, so it can be tuned, compared and saved like the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldcraft.functions.sqltext import array_expr
from foldcraft.models.base import (
    CountingTrainer,
    Learner,
    Predictor,
    Trainer,
    Trial,
    select_features_expr,
    with_model_output,
)
from foldcraft.models.trees import (
    MIN_ROWS_PER_TASK,
    label_with_metadata,
    set_single_output_column,
)


@dataclass(eq=False, kw_only=True)
class SparkEstimator(Learner):
    """A learner that wraps a user-configured MLlib ``estimator`` and exposes its params as settings by name.

    The estimator is copied, never mutated. Its feature and label columns are overridden, as is its seed unless the
    caller has set one.
    """

    estimator: Estimator

    def with_settings(self, **settings) -> Self:
        field_names = {field.name for field in fields(self)}
        param_names = [
            name
            for name in settings
            if name not in field_names and self.estimator.hasParam(name)
        ]
        params = {
            self.estimator.getParam(name): settings.pop(name) for name in param_names
        }
        return super().with_settings(
            **{"estimator": self.estimator.copy(params)} | settings
        )

    def trainer(self, rows: DataFrame) -> Trainer:
        return EstimatorTrainer(self, rows)


def _with_feature_vector(rows: DataFrame, columns: Sequence[int] | None) -> DataFrame:
    return rows.withColumn(
        "_vector", array_to_vector(expr(select_features_expr(columns)))
    )


@dataclass(eq=False, kw_only=True)
class EstimatorModel(Predictor):
    """A fitted MLlib ``model``. Non-probabilistic classifiers assign probability 1 to the predicted class."""

    model: Model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(_with_feature_vector(dataset, self.columns))
        if self.classes is None:
            scored_df = with_model_output(scored_df, "prediction", col("_output"))
        elif self.model.hasParam("probabilityCol"):
            scored_df = self._with_decision(
                scored_df.withColumn("_output", vector_to_array(col("_output"))),
                "_output",
            )
        else:
            scored_df = self._with_decision(
                scored_df,
                array_expr(f"double(_output = {k})" for k in range(len(self.classes))),
            )
        return scored_df.drop("_vector", "_output")


class EstimatorTrainer(CountingTrainer):
    """Materializes the features once, then fits each trial's estimator on its training rows."""

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        self.rows = self._keep(self._spread(MIN_ROWS_PER_TASK)[0])

    def fit_one(self, trial: Trial) -> EstimatorModel:
        classes = self.classes_of(trial)
        estimator = trial.learner.estimator
        label = (
            col("label")
            if classes is None
            else label_with_metadata(classes.number_of("label"), len(classes))
        )
        params = {estimator.featuresCol: "_vector", estimator.labelCol: "label"}
        if estimator.hasParam("seed") and not estimator.isSet("seed"):
            params[estimator.seed] = trial.learner.seed
        model = estimator.fit(
            _with_feature_vector(trial.rows_of(self.rows), trial.columns).select(
                "_vector", label
            ),
            params,
        )
        return EstimatorModel(
            model=set_single_output_column(model, "_output"),
            columns=trial.columns,
            classes=classes,
        )
