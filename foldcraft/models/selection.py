"""Feature selection by variance, correlation, univariate scores and the weights of fitted models."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.sqltext import quoted
from foldcraft.models.base import CLASSIFICATION, REGRESSION, Learner, Trainer, Trial
from foldcraft.models.linear import Lasso
from foldcraft.models.logistic import Logistic
from foldcraft.models.trees import RandomForest
from foldcraft.operators.cleaning import fill_missing
from foldcraft.operators.correlation import CorrelationFilter
from foldcraft.operators.feature_scores import (
    classification_feature_scores,
    feature_variances,
    linear_f_scores,
    mutual_information,
)
from foldcraft.operators.frames import with_features
from foldcraft.operators.scaling import Standardizer, StandardizerModel
from foldcraft.runtime import create_summary_df, run_concurrently
from foldcraft.sources.tables import write_csv
from foldcraft.stages import FittedStage, Stage

METHODS = ("variance", "correlation", "univariate", "rfe", "importance", "lasso")
SCORERS = {
    CLASSIFICATION: ("anova_f", "chi2", "mutual_info"),
    REGRESSION: ("linear_f", "mutual_info"),
}
# Sparse model weights below this threshold are treated as zero.
MIN_SPARSE_WEIGHT = 0.00001


def univariate_scores(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    task: str,
    scorers: Sequence[str] | None = None,
) -> tuple[str, dict[str, float | None]]:
    """Return the name of the scorer with the highest single score, and its score for each column.

    All ``SCORERS`` for the task are tried by default, but ``chi2`` is skipped if any value is negative. Ties go
    to the earlier scorer.
    """
    scorers = SCORERS[task] if scorers is None else scorers
    if not scorers or not set(scorers) <= set(SCORERS[task]):
        raise ValueError(f"The scorers for {task} are {', '.join(SCORERS[task])}.")

    def compute_moment_scores() -> dict[str, dict]:
        if set(scorers) == {"mutual_info"}:
            return {}
        if task == REGRESSION:
            return {
                "linear_f": {
                    row.feature: row.f_score
                    for row in linear_f_scores(df, columns, label).collect()
                }
            }
        rows = classification_feature_scores(df, columns, label).collect()
        chi2 = (
            {}
            if any(row.has_negative for row in rows)
            else {row.feature: row.chi2_score for row in rows}
        )
        return {"anova_f": {row.feature: row.f_score for row in rows}, "chi2": chi2}

    def compute_mutual_info() -> dict[str, dict]:
        rows = (
            mutual_information(df, columns, label, task == REGRESSION).collect()
            if "mutual_info" in scorers
            else []
        )
        return {"mutual_info": {row.feature: row.mutual_info for row in rows}}

    scores = ChainMap(
        *run_concurrently(df.sparkSession, compute_moment_scores, compute_mutual_info)
    )
    best_scorer = max(
        scorers,
        key=lambda name: max(
            (s for s in scores[name].values() if s is not None), default=-1.0
        ),
    )
    return best_scorer, {name: scores[best_scorer].get(name) for name in columns}


def rank_by_score(scores: Mapping[str, float | None]) -> list[str]:
    """Sort features by descending score, with undefined scores last. Ties go to the later column."""
    return sorted(
        reversed(list(scores)),
        key=lambda name: 1.0 if scores[name] is None else -scores[name],
    )


def compute_importances(
    trainer: Trainer, names: Sequence[str], subset: Sequence[str] | None = None
) -> dict[str, float]:
    """Fit the trainer's learner on ``subset`` (all of ``names`` by default) and return the feature importances."""
    subset = list(names if subset is None else subset)
    model = trainer.fit_one(
        Trial(trainer.learner, columns=tuple(map(list(names).index, subset)))
    )
    return dict(zip(subset, model.importances.tolist()))


def eliminate_features(
    trainer: Trainer,
    names: Sequence[str],
    n_keep: int | None = None,
    subset: Sequence[str] | None = None,
) -> list[str]:
    """Run recursive feature elimination until ``n_keep`` features remain (half by default).

    Each round refits the model and removes the least important feature, the earlier one on a tie. Returns the
    removed features in elimination order.
    """
    remaining = list(names if subset is None else subset)
    removed = []
    n_keep = max(len(remaining) // 2 if n_keep is None else n_keep, 1)
    while len(remaining) > n_keep:
        importances = compute_importances(trainer, names, remaining)
        removed.append(min(remaining, key=importances.get))
        remaining.remove(removed[-1])
    return removed


def select_by_importance(
    importances: Mapping[str, float],
    threshold: float | None = None,
    at_most: int | None = None,
) -> list[str]:
    """Return the features with importance at or above ``threshold`` (the mean by default).

    If more than ``at_most`` qualify, the most important are kept and ties go to the earlier feature.
    """
    threshold = (
        min(fmean(importances.values()), max(importances.values()))
        if threshold is None
        else threshold
    )
    top_features = sorted(importances, key=lambda name: -importances[name])[:at_most]
    return [
        name
        for name in importances
        if name in top_features and importances[name] >= threshold
    ]


def write_importances(
    spark: SparkSession, importances: Mapping[str, float | None], path: str
) -> None:
    """Write one CSV line per feature, with the columns ``Feature`` and ``Importance``."""
    write_csv(
        create_summary_df(
            spark, importances.items(), "Feature string, Importance double"
        ).coalesce(1),
        path,
    )


@dataclass(eq=False)
class FeatureSelector(Stage):
    """Runs selection ``methods`` in order, each on the features kept so far. Missing values are filled with 0.

    Attributes:
        columns: the numeric candidate columns.
        methods: a subset of ``METHODS``. Variance and univariate scores use raw values; model-based methods use
            standardised values.
        keep: the target number of features for the last four methods. If unset, ``univariate`` only computes
            scores, ``rfe`` keeps half, and the others keep every feature that passes their threshold.
        learner: the model used by ``rfe`` and ``importance``; a random forest by default.
        scorers: the ``SCORERS`` that ``univariate`` chooses from; all of them by default.
    """

    columns: Sequence[str]
    label: str
    task: str = CLASSIFICATION
    methods: Sequence[str] = METHODS
    keep: int | None = None
    learner: Learner | None = None
    scorers: Sequence[str] | None = None
    min_variance: float = 0.1
    max_correlation: float = 0.9
    id_col: str = "id"

    def _fit(self, dataset: DataFrame) -> SelectionModel:
        if unknown := [method for method in self.methods if method not in METHODS]:
            raise ValueError(
                f"Unknown selection method {unknown[0]!r}; choose from {', '.join(METHODS)}."
            )
        remaining, dropped_by = list(self.columns), dict.fromkeys(self.columns)
        with ExitStack() as resources:
            run = _SelectionRun(self, dataset, resources)
            for method in self.methods:
                selected = getattr(run, method)(remaining) if remaining else []
                dropped_by |= {
                    name: method for name in remaining if name not in selected
                }
                remaining = [name for name in remaining if name in selected]
            importances = (
                compute_importances(run.trainer, self.columns)
                if "importance" in self.methods
                else run.scores
            )
        scaler = StandardizerModel(
            {name: run.scaler.scales[name] for name in remaining}
        )
        return SelectionModel(scaler, dropped_by, run.scores, importances, self.id_col)


class _SelectionRun:
    """State for one selector fit. Each of the ``METHODS`` takes the remaining features and returns those selected."""

    def __init__(
        self, selector: FeatureSelector, dataset: DataFrame, resources: ExitStack
    ) -> None:
        self.selector = selector
        self._resources = resources
        self._roles = {
            "task": selector.task,
            "label": selector.label,
            "id_col": selector.id_col,
        }
        self.raw = fill_missing(dataset, dict.fromkeys(selector.columns, 0))
        self.scaler = Standardizer(selector.columns).fit(self.raw)
        self.scores: dict[str, float | None] = {}

    @cached_property
    def rows(self) -> DataFrame:
        return with_features(self.scaler.transform(self.raw), self.selector.columns)

    @cached_property
    def trainer(self) -> Trainer:
        learner = (self.selector.learner or RandomForest(trees=100)).with_settings(
            **self._roles
        )
        return self._resources.enter_context(learner.trainer(self.rows))

    def variance(self, names: list[str]) -> list[str]:
        variances = feature_variances(self.raw, names).collect()
        return [
            name
            for name, variance in variances
            if (variance or 0.0) > self.selector.min_variance
        ]

    def correlation(self, names: list[str]) -> Sequence[str]:
        return (
            CorrelationFilter(names, self.selector.max_correlation).fit(self.raw).kept
        )

    def univariate(self, names: list[str]) -> list[str]:
        selector = self.selector
        _, self.scores = univariate_scores(
            self.raw, names, selector.label, selector.task, selector.scorers
        )
        return rank_by_score(self.scores)[: selector.keep]

    def rfe(self, names: list[str]) -> list[str]:
        removed = eliminate_features(
            self.trainer, self.selector.columns, self.selector.keep, names
        )
        return [name for name in names if name not in removed]

    def importance(self, names: list[str]) -> list[str]:
        learner = self.trainer.learner
        is_sparse = isinstance(learner, Lasso) or (
            isinstance(learner, Logistic) and learner.penalty == "l1"
        )
        importances = compute_importances(self.trainer, self.selector.columns, names)
        return select_by_importance(
            importances, MIN_SPARSE_WEIGHT if is_sparse else None, self.selector.keep
        )

    def lasso(self, names: list[str]) -> list[str]:
        l1_learner = (
            Logistic(penalty="l1") if self.selector.task == CLASSIFICATION else Lasso()
        )
        with l1_learner.with_settings(**self._roles).trainer(self.rows) as trainer:
            weights = compute_importances(trainer, self.selector.columns, names)
        return select_by_importance(weights, MIN_SPARSE_WEIGHT, self.selector.keep)


@dataclass(eq=False)
class SelectionModel(FittedStage):
    """A fitted selector. ``dropped_by`` maps each candidate to the method that removed it, or ``None`` if it was kept.

    ``scores`` holds the univariate scores. ``importances`` holds the learner's importances for all candidates if
    the ``importance`` method ran, and the univariate scores otherwise.
    """

    scaler: StandardizerModel
    dropped_by: Mapping[str, str | None]
    scores: Mapping[str, float | None]
    importances: Mapping[str, float | None]
    id_col: str = "id"

    @property
    def kept(self) -> list[str]:
        return list(self.scaler.scales)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, method, self.scores.get(name))
            for name, method in self.dropped_by.items()
        ]
        return create_summary_df(
            spark, rows, "feature string, dropped_by string, score double"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Return the id column and the standardised selected features."""
        filled_df = fill_missing(dataset, dict.fromkeys(self.kept, 0))
        return self.scaler.transform(filled_df).select(
            *map(quoted, [self.id_col, *self.kept])
        )
