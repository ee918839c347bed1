"""Base classes and shared helpers for learners.

A learner reads an id, a ``features`` array and a label. Cross-validation, hyperparameter search and feature
elimination fit many models on the same data, so fitting is delegated to a :class:`Trainer`. It prepares the data
once and then fits batches of :class:`Trial` objects, sharing passes over the data between them where possible.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from foldcraft.functions.sqltext import (
    literal,
    quoted,
    split_codegen_exprs,
    wide_array_expr,
)
from foldcraft.functions.values import number, nan_to_null
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import FEATURES_COL, feature_level_counts, union_all
from foldcraft.operators.metrics import metric_table
from foldcraft.operators.ordering import seeded_hash
from foldcraft.runtime import MAX_CONCURRENT_ACTIONS, map_concurrently, materialized
from foldcraft.stages import FittedStage, Stage

CLASSIFICATION = "classification"
REGRESSION = "regression"
MAX_CLASSES = 1000
MAX_VALUES_PER_TASK = 16_000_000
# Small tables are still split into up to this many partitions for parallelism.
SMALL_TABLE_TASKS = 8


@dataclass(eq=False, kw_only=True)
class Learner(Stage):
    """Model configuration. ``fit`` ignores rows without a ``label`` and returns a :class:`Predictor`.

    Resampling and averaging happen per partition, so the number of ``partitions`` affects some fitted models. The
    default is derived from the table size, never from the cluster size.
    """

    task: str = REGRESSION
    label: str = "label"
    id_col: str = "id"
    seed: int = 42
    partitions: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.task not in (CLASSIFICATION, REGRESSION):
            raise ValueError(
                f"The task is {CLASSIFICATION} or {REGRESSION}, not {self.task!r}."
            )

    @abstractmethod
    def trainer(self, rows: DataFrame) -> Trainer:
        """Create a trainer that can fit any number of learners of this type. Use it as a context manager."""

    def _fit(self, dataset: DataFrame) -> Predictor:
        with self.trainer(dataset.drop(FOLD_COL)) as trainer:
            return trainer.fit_one(Trial(self))


@dataclass(frozen=True)
class Trial:
    """A single model to fit, with its training ``folds`` (default: all rows) and feature indices (default: all)."""

    learner: Learner
    folds: tuple[int, ...] | None = None
    columns: tuple[int, ...] | None = None

    @classmethod
    def leaving_out(
        cls,
        learner: Learner,
        fold: int,
        folds: int,
        columns: Sequence[int] | None = None,
    ) -> Trial:
        train_folds = tuple(i for i in range(folds) if i != fold)
        return cls(learner, train_folds, None if columns is None else tuple(columns))

    def uses(self, fold: int) -> bool:
        return self.folds is None or fold in self.folds

    def rows_of(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self.folds is None
            else rows.filter(f"{FOLD_COL} IN ({', '.join(map(str, self.folds))})")
        )


def select_features_expr(columns: Sequence[int] | None) -> str:
    """Build a SQL expression for the ``features`` array, optionally restricted to the given indices."""
    return (
        FEATURES_COL
        if columns is None
        else wide_array_expr([f"{FEATURES_COL}[{i}]" for i in columns])
    )


def balanced_sum_expr(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, avoiding deeply nested expressions for wide models."""
    terms = split_codegen_exprs(terms)
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 8])})" for i in range(0, len(terms), 8)]
    return terms[0]


def linear_combination(
    weights: np.ndarray, intercept: float, columns: Sequence[int] | None
) -> str:
    """Build a SQL expression for the intercept plus a weighted sum of features."""
    indices = range(len(weights)) if columns is None else columns
    products = (
        f"{FEATURES_COL}[{i}] * {literal(weight)}"
        for i, weight in zip(indices, weights)
        if weight
    )
    return balanced_sum_expr([literal(intercept), *products])


def with_model_output(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a model output column that is evaluated only once.

    Predicate pushdown inlines a column's expression into downstream filters, which for a model duplicates the
    whole feature array once per weight. Wrapping the column in a generator blocks the pushdown.
    """
    return df.withColumn(name, value).withColumn(name, expr(f"explode(array({name}))"))


@dataclass(frozen=True)
class ClassLabels:
    """A classifier's sorted class labels and their SQL type."""

    labels: Sequence
    data_type: str

    def __len__(self) -> int:
        return len(self.labels)

    @property
    def sql(self) -> str:
        return f"CAST({literal(list(self.labels))} AS array<{self.data_type}>)"

    def number_of(self, value: str) -> str:
        return f"(array_position({self.sql}, {value}) - 1)"

    def with_highest(self, scores: str) -> str:
        """Build a SQL expression for the label at the argmax of a score array. Ties resolve to the lowest label."""
        return f"{self.sql}[int(array_position({scores}, array_max({scores}))) - 1]"


@dataclass(eq=False, kw_only=True)
class Predictor(FittedStage):
    """A fitted model. ``transform`` adds a ``prediction`` column.

    Classifiers also add ``probabilities``, one per class in sorted order, and ``probability``, the probability of
    the last class (class 1 for a 0/1 label).
    """

    columns: Sequence[int] | None = None
    classes: ClassLabels | None = None

    @property
    def importances(self) -> np.ndarray:
        """Feature importances, one per feature the model was trained on."""
        raise TypeError(f"A {type(self).__name__} does not rate its features.")

    def _with_decision(self, df: DataFrame, probabilities: str) -> DataFrame:
        prediction_expr = self.classes.with_highest("probabilities")
        if len(self.classes) == 2:
            prediction_expr = f"{self.classes.sql}[int(probabilities[1] > 0.5)]"
        return with_model_output(df, "probabilities", expr(probabilities)).withColumns(
            {
                "probability": expr("element_at(probabilities, -1)"),
                "prediction": expr(prediction_expr),
            }
        )


class Trainer(ABC):
    """Fits and scores models on labelled rows with ``id``, ``features``, ``label`` and ``kfold`` columns."""

    # Maximum number of fitted models a search holds and scores per batch. Small models need no limit.
    models_at_a_time: int | None = 32

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        self.learner = learner
        self.spark = rows.sparkSession
        self._resources = ExitStack()
        self.level_counts = feature_level_counts(rows)
        self.width = len(self.level_counts)
        self.fits_at_once = MAX_CONCURRENT_ACTIONS
        self.is_classifier = learner.task == CLASSIFICATION
        label_type = rows.schema[learner.label].dataType
        self.rows = rows.selectExpr(
            f"{quoted(learner.id_col)} AS id",
            FEATURES_COL,
            f"{nan_to_null(learner.label, label_type) if self.is_classifier else number(learner.label)} AS label",
            FOLD_COL if FOLD_COL in rows.columns else f"0 AS {FOLD_COL}",
        ).filter("label IS NOT NULL")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def close(self) -> None:
        """Release the trainer's data from executor memory and shared storage. Fitted models remain valid."""
        self._resources.close()

    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in shared storage until the trainer is closed."""
        return self._resources.enter_context(materialized(df))

    def classes_of(self, trial: Trial) -> ClassLabels | None:
        """Return the class labels in a trial's training rows, or ``None`` for regression."""
        return None

    @abstractmethod
    def fit_one(self, trial: Trial) -> Predictor:
        """Fit a single model."""

    def fit(self, trials: Sequence[Trial]) -> list[Predictor]:
        return map_concurrently(self.spark, self.fit_one, trials, self.fits_at_once)

    def score(
        self, checks: Sequence[tuple[Predictor, int]], metrics: Sequence[str]
    ) -> list[dict]:
        """Compute ``n_rows`` and the metrics for each (model, fold) pair in a single grouped aggregation."""
        return self._metrics_of(
            [(model, model.transform(self._fold_rows(fold))) for model, fold in checks],
            metrics,
        )

    def cross_validate(
        self, trials: Sequence[tuple[Trial, int]], metric: str
    ) -> list[float | None]:
        """Fit each trial and score it on its validation fold, holding only one batch of models at a time."""
        scores = []
        for batch in batched(trials, self.models_at_a_time or len(trials)):
            models = self.fit([trial for trial, _ in batch])
            checks = [(model, fold) for model, (_, fold) in zip(models, batch)]
            scores += [result[metric] for result in self.score(checks, [metric])]
        return scores

    @staticmethod
    def _metrics_by_check(
        scored_df: DataFrame, checks: int, metrics: Sequence[str], positive: object
    ) -> list[dict]:
        classifier_kwargs = (
            {}
            if positive is None
            else {"probability": "probability", "positive": positive}
        )
        metrics_df = metric_table(
            scored_df, metrics, "label", by=["check_no"], **classifier_kwargs
        )
        results = {
            row.check_no: {name: row[name] for name in ("n_rows", *metrics)}
            for row in metrics_df.collect()
        }
        return [
            results.get(check_no, {"n_rows": 0, **dict.fromkeys(metrics)})
            for check_no in range(checks)
        ]

    def _metrics_of(
        self, scored: Sequence[tuple[Predictor, DataFrame]], metrics: Sequence[str]
    ) -> list[dict]:
        output_cols = (
            ["label", "prediction", "probability"]
            if self.is_classifier
            else ["label", "prediction"]
        )
        scored_df = union_all(
            df.selectExpr(f"{i} AS check_no", *output_cols)
            for i, (_, df) in enumerate(scored)
        )
        positive = (
            max(model.classes.labels[-1] for model, _ in scored)
            if self.is_classifier
            else None
        )
        return self._metrics_by_check(scored_df, len(scored), metrics, positive)

    def _fold_rows(self, fold: int) -> DataFrame:
        return self._as_given(self.rows.filter(f"{FOLD_COL} = {fold}"))

    def _as_given(self, rows: DataFrame) -> DataFrame:
        return rows.withColumnRenamed("id", self.learner.id_col)


class CountingTrainer(Trainer):
    """A trainer that precomputes row counts per fold and class."""

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        counts_df = self.rows.groupBy(
            FOLD_COL, "label" if self.is_classifier else lit(None)
        ).count()
        self._census = counts_df.limit(MAX_CLASSES**2).collect()
        self.n_rows = sum(count for _, _, count in self._census)
        if len({label for _, label, _ in self._census}) > MAX_CLASSES:
            raise ValueError(
                f"{learner.label} has more than {MAX_CLASSES} classes; is this a regression?"
            )

    def class_sizes(self, trial: Trial) -> dict:
        """Return the trial's training row count per class, sorted by label. Regression uses the single key ``None``."""
        class_counts = Counter()
        for fold, label, count in self._census:
            if trial.uses(fold):
                class_counts[label] += count
        if not class_counts:
            raise ValueError("There are no labelled rows to train on.")
        if self.is_classifier and len(class_counts) == 1:
            raise ValueError(
                "A classifier needs training rows of at least two classes."
            )
        return dict(sorted(class_counts.items()))

    def classes_of(self, trial: Trial) -> ClassLabels | None:
        labels = list(self.class_sizes(trial))
        return (
            ClassLabels(labels, self.rows.schema["label"].dataType.simpleString())
            if self.is_classifier
            else None
        )

    def _spread(self, min_rows_per_task: int) -> tuple[DataFrame, int]:
        """Repartition the rows evenly, sort them by a seeded hash, and return them with the partition count.

        Both depend only on the data and the settings. A model is therefore independent of the cluster and the input
        layout, and a partition recomputed after executor loss has the same rows in the same order.
        """
        partitions_for_parallelism = min(
            SMALL_TABLE_TASKS, math.ceil(self.n_rows / min_rows_per_task)
        )
        partitions_for_memory = math.ceil(
            self.n_rows * (self.width + 2) / MAX_VALUES_PER_TASK
        )
        n_partitions = self.learner.partitions or max(
            partitions_for_parallelism, partitions_for_memory, 2
        )
        shuffle_key = expr(seeded_hash("id", self.learner.seed + 1))
        return (
            self.rows.repartition(n_partitions, shuffle_key).sortWithinPartitions(
                shuffle_key
            ),
            n_partitions,
        )
