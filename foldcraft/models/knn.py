"""K-nearest neighbours classification and regression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldcraft.functions.sqltext import array_expr, quoted
from foldcraft.models.base import (
    CountingTrainer,
    Learner,
    Predictor,
    Trainer,
    Trial,
    select_features_expr,
)
from foldcraft.operators.frames import FEATURES_COL
from foldcraft.operators.neighbours import nearest_neighbours
from foldcraft.runtime import map_concurrently

WEIGHTINGS = ("uniform", "distance")


def neighbour_mean(value_expr: str, weights: str) -> str:
    """Build a SQL aggregate for the uniform or inverse-distance-weighted mean over a row's neighbours.

    With distance weighting, any neighbours at distance 0 take all the weight.
    """
    if weights == "uniform":
        return f"avg({value_expr})"
    weighted_mean = (
        f"sum(try_divide({value_expr}, distance)) / sum(try_divide(1, distance))"
    )
    return f"coalesce(avg(IF(distance = 0, {value_expr}, NULL)), {weighted_mean})"


@dataclass(eq=False, kw_only=True)
class NearestNeighbours(Learner):
    """Predicts the vote or mean of the ``k`` nearest rows. ``power``, ``slack`` and ``probes`` configure the k-NN join."""

    k: int = 5
    weights: str = "distance"
    power: int = 2
    slack: float = 0.0
    probes: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.weights not in WEIGHTINGS:
            raise ValueError(
                f"Unknown weights {self.weights!r}; choose from {', '.join(WEIGHTINGS)}."
            )

    @property
    def search(self) -> dict:
        return {"power": self.power, "slack": self.slack, "probes": self.probes}

    def trainer(self, rows: DataFrame) -> Trainer:
        return NearestNeighboursTrainer(self, rows)


@dataclass(eq=False, kw_only=True)
class NearestNeighboursModel(Predictor):
    """A fitted k-NN model, which stores its training rows as a DataFrame."""

    points: DataFrame
    settings: NearestNeighbours

    def neighbours_of(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        query_df = dataset.selectExpr(
            quoted(settings.id_col),
            f"{select_features_expr(self.columns)} AS {FEATURES_COL}",
        )
        return nearest_neighbours(
            query_df.distinct(),
            self.points,
            "label",
            settings.k,
            id_col=settings.id_col,
            **settings.search,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.predict_from(dataset, self.neighbours_of(dataset))

    def predict_from(self, dataset: DataFrame, neighbours_df: DataFrame) -> DataFrame:
        """Predict from neighbours precomputed for this ``k`` or a larger one."""
        settings = self.settings
        id_col = quoted(self.settings.id_col)
        if self.classes is None:
            mean_expr = neighbour_mean("label", settings.weights)
        else:
            class_indicators = (
                f"double({self.classes.number_of('label')} = {k})"
                for k in range(len(self.classes))
            )
            mean_expr = array_expr(
                neighbour_mean(indicator, settings.weights)
                for indicator in class_indicators
            )
        means_df = (
            neighbours_df.filter(f"place <= {settings.k}")
            .groupBy(id_col)
            .agg(expr(f"{mean_expr} AS _mean"))
        )
        scored_df = dataset.join(means_df, settings.id_col, "left").select(
            *map(quoted, dataset.columns), "_mean"
        )
        if self.classes is None:
            return scored_df.withColumn("prediction", col("_mean")).drop("_mean")
        return self._with_decision(scored_df, "_mean").drop("_mean")


class NearestNeighboursTrainer(CountingTrainer):
    """Trainer for k-NN. Fitting only selects the training rows; the neighbour search runs at prediction time."""

    def fit_one(self, trial: Trial) -> NearestNeighboursModel:
        train_df = trial.rows_of(self.rows).selectExpr(
            "id", f"{select_features_expr(trial.columns)} AS {FEATURES_COL}", "label"
        )
        return NearestNeighboursModel(
            points=self._as_given(train_df),
            settings=trial.learner,
            columns=trial.columns,
            classes=self.classes_of(trial),
        )

    def cross_validate(
        self, trials: Sequence[tuple[Trial, int]], metric: str
    ) -> list[float | None]:
        """Score each trial on its fold. Trials differing only in ``k`` and weights share a k-NN join for the largest ``k``."""
        search_keys = [
            (fold, trial.folds, trial.columns, *trial.learner.search.values())
            for trial, fold in trials
        ]
        trials_by_key = defaultdict(list)
        for search_key, (trial, _) in zip(search_keys, trials):
            trials_by_key[search_key].append(trial)

        def find_neighbours(search_key: tuple) -> DataFrame:
            max_k_model = self.fit_one(
                max(trials_by_key[search_key], key=lambda trial: trial.learner.k)
            )
            return self._keep(max_k_model.neighbours_of(self._fold_rows(search_key[0])))

        neighbours_by_key = dict(
            zip(
                trials_by_key,
                map_concurrently(self.spark, find_neighbours, trials_by_key),
            )
        )
        predictions = []
        for search_key, (trial, fold) in zip(search_keys, trials):
            model = self.fit_one(trial)
            predictions.append(
                (
                    model,
                    model.predict_from(
                        self._fold_rows(fold), neighbours_by_key[search_key]
                    ),
                )
            )
        return [scores[metric] for scores in self._metrics_of(predictions, [metric])]
