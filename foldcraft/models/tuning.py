"""Cross-validation and random search.

Rows have a ``kfold`` column. Rows in no fold form the holdout set, which is used only to evaluate the selected model.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import (
    CLASSIFICATION,
    REGRESSION,
    Learner,
    Predictor,
    Trainer,
    Trial,
)
from foldcraft.models.linear import LeastSquares, RecodedTrial, RecodingTrainer
from foldcraft.models.recipe import Recipe, max_prior_correlations
from foldcraft.models.spaces import SearchSpace, sample_candidates
from foldcraft.operators.correlation import non_redundant_indices
from foldcraft.operators.folds import NO_FOLD, kfold, split_fold, stratified_kfold
from foldcraft.operators.frames import union_all
from foldcraft.operators.metrics import get_metric
from foldcraft.operators.preprocessing import PreprocessorModel
from foldcraft.operators.recoding import plain_features, build_recoding
from foldcraft.runtime import map_concurrently, create_summary_df

TUNING_METHODS = ("random",)
SEARCH_METRIC = {CLASSIFICATION: "accuracy", REGRESSION: "r2"}


@dataclass(frozen=True)
class SearchResult:
    """The evaluated ``candidates`` and their per-fold ``metric`` scores, with ``None`` where a score is undefined."""

    candidates: Sequence[dict]
    metric: str
    fold_scores: Sequence[Sequence[float | None]]
    decimals: int | None = None

    @property
    def skipped_folds(self) -> list[int]:
        """Folds where any candidate has no score. They are excluded for all candidates to keep the means comparable."""
        return [
            fold for fold, scores in enumerate(zip(*self.fold_scores)) if None in scores
        ]

    @property
    def mean_scores(self) -> list[float]:
        skipped = self.skipped_folds
        if len(skipped) == len(self.fold_scores[0]):
            raise ValueError(f"{self.metric} is undefined on every fold.")
        if skipped:
            warnings.warn(
                f"{self.metric} is undefined on folds {skipped}, which count for no candidate.",
                stacklevel=2,
            )
        return [
            fmean(score for fold, score in enumerate(row) if fold not in skipped)
            for row in self.fold_scores
        ]

    @property
    def best(self) -> int:
        """Index of the best candidate, with scores rounded to ``decimals`` places if set. Ties go to the first."""
        means = [
            mean if self.decimals is None else round(mean, self.decimals)
            for mean in self.mean_scores
        ]
        return means.index(
            max(means) if get_metric(self.metric).larger_is_better else min(means)
        )

    @property
    def best_settings(self) -> dict:
        return self.candidates[self.best]

    @property
    def best_score(self) -> float:
        return self.mean_scores[self.best]

    def table(self, spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
        """Return one row per ``candidate`` with its hyperparameters, mean score and ``is_best``.

        ``types`` maps the hyperparameters to include to their SQL types.
        """
        best_idx = self.best
        rows = [
            (idx, *map(params.get, types), score, idx == best_idx)
            for idx, (params, score) in enumerate(
                zip(self.candidates, self.mean_scores)
            )
        ]
        fields = [
            "candidate int",
            *map(" ".join, types.items()),
            f"mean_{self.metric} double",
            "is_best boolean",
        ]
        return create_summary_df(spark, rows, ", ".join(fields))


@dataclass(frozen=True)
class TuningResult:
    """A search result, the best ``learner``, its ``model`` refitted on all folds, and its ``holdout`` metrics."""

    search: SearchResult
    learner: Learner
    model: Predictor
    holdout: Mapping[str, float | None]

    @property
    def notes(self) -> dict:
        """Metadata to save with the model: the best hyperparameters, CV score and holdout metrics."""
        search = self.search
        return {
            "settings": search.best_settings,
            "cv_score": search.best_score,
            "holdout": dict(self.holdout),
        }


def split_for_tuning(
    df: DataFrame, learner: Learner, folds: int = 5, test_share: float = 0.2
) -> DataFrame:
    """Hold out a random fraction of the rows and assign the rest to folds, stratified for a classifier."""
    split_kwargs = {
        "seed": learner.seed,
        "id_col": learner.id_col,
        "test_share": test_share,
    }
    if learner.task == CLASSIFICATION:
        return stratified_kfold(df, learner.label, folds, **split_kwargs)
    return kfold(df, folds, **split_kwargs)


def cross_validate(
    learner: Learner, rows: DataFrame, metrics: Sequence[str], folds: int = 5
) -> list[dict]:
    """Return ``n_rows`` and the metrics for each fold, using a model fitted on the other folds."""
    with learner.trainer(rows) as trainer:
        models = trainer.fit(
            [Trial.leaving_out(learner, fold, folds) for fold in range(folds)]
        )
        return trainer.score(
            [(model, fold) for fold, model in enumerate(models)], metrics
        )


def predict_out_of_fold(learner: Learner, rows: DataFrame, folds: int = 5) -> DataFrame:
    """Return each fold's rows with predictions from a model fitted on the other folds."""
    with learner.trainer(rows) as trainer:
        models = trainer.fit(
            [Trial.leaving_out(learner, fold, folds) for fold in range(folds)]
        )
    return union_all(
        model.transform(split_fold(rows, fold)[1]) for fold, model in enumerate(models)
    )


def random_search(
    trainer: Trainer,
    space: SearchSpace,
    draws: int,
    folds: int,
    metric: str | None = None,
) -> SearchResult:
    """Cross-validate the trainer's learner with hyperparameters sampled from ``space``."""
    learner = trainer.learner
    metric = metric or SEARCH_METRIC[learner.task]
    if get_metric(metric).task != learner.task:
        raise ValueError(f"{metric} is no metric for {learner.task}.")
    candidates = sample_candidates(space, draws, learner.seed)
    variants = [learner.with_settings(**candidate) for candidate in candidates]
    trials = [
        (Trial.leaving_out(variant, fold, folds), fold)
        for fold in range(folds)
        for variant in variants
    ]
    scores = trainer.cross_validate(trials, metric)
    return SearchResult(
        candidates, metric, [scores[i :: len(variants)] for i in range(len(variants))]
    )


def tune(
    trainer: Trainer,
    space: SearchSpace,
    draws: int = 10,
    folds: int = 5,
    metric: str | None = None,
    holdout_metrics: Sequence[str] | None = None,
    method: str = "random",
) -> TuningResult:
    """Search the hyperparameters, refit the best candidate on all folds and evaluate it on the holdout set.

    The holdout metric defaults to RMSE for regression, AUC for binary classification and accuracy for multiclass.
    """
    if method not in TUNING_METHODS:
        raise ValueError(
            f"Unknown tuning method {method!r}; choose from {', '.join(TUNING_METHODS)}."
        )
    search = random_search(trainer, space, draws, folds, metric)
    best_learner = trainer.learner.with_settings(**search.best_settings)
    model = trainer.fit_one(Trial(best_learner, tuple(range(folds))))
    if holdout_metrics is None:
        holdout_metrics = [
            (
                "rmse"
                if model.classes is None
                else "auc" if len(model.classes) == 2 else "accuracy"
            )
        ]
    (holdout_scores,) = trainer.score([(model, NO_FOLD)], holdout_metrics)
    return TuningResult(search, best_learner, model, holdout_scores)


def search_recipe(
    recipe: Recipe,
    folded_df: DataFrame,
    space: SearchSpace,
    draws: int,
    folds: int,
    metric: str,
) -> SearchResult:
    """Cross-validate hyperparameters of a whole recipe. Every stage is fitted on the training folds only.

    Candidates with the same encoding share a fold's fitted preprocessor, correlations and cached features.
    Unfiltered least-squares candidates with :func:`plain_features` also share data passes across folds and encodings.
    """
    get_metric(metric)
    candidates = sample_candidates(space, draws, recipe.learner.seed)
    variants_by_limit: dict[int, dict[int, Recipe]] = {}
    for idx, candidate in enumerate(candidates):
        variant = recipe.with_settings(**candidate)
        variants_by_limit.setdefault(variant.preprocessor.encoder.max_one_hot, {})[
            idx
        ] = variant

    def evaluate_fold(job: tuple[int, PreprocessorModel, dict[int, Recipe]]) -> dict:
        fold, preprocessor, variants = job
        features_df = preprocessor.transform(folded_df)
        has_correlation_filter = any(
            variant.max_correlation is not None for variant in variants.values()
        )
        correlations = (
            max_prior_correlations(split_fold(features_df, fold)[0])
            if has_correlation_filter
            else None
        )
        trials = []
        for variant in variants.values():
            columns = (
                None
                if variant.max_correlation is None
                else non_redundant_indices(correlations, variant.max_correlation)
            )
            trials.append(
                (Trial.leaving_out(variant.learner, fold, folds, columns), fold)
            )
        with recipe.learner.trainer(features_df) as trainer:
            return {
                (idx, fold): score
                for idx, score in zip(variants, trainer.cross_validate(trials, metric))
            }

    def evaluate_all_folds(base_preprocessor: PreprocessorModel) -> dict:
        trials = {}
        for fold, preprocessor, variants in jobs:
            recoding = build_recoding(preprocessor, base_preprocessor)
            for idx, variant in variants.items():
                trial = replace(
                    RecodedTrial.leaving_out(variant.learner, fold, folds),
                    recoding=recoding,
                )
                trials[idx, fold] = trial, fold
        with RecodingTrainer(
            recipe.learner, base_preprocessor.transform(folded_df)
        ) as trainer:
            return dict(
                zip(trials, trainer.cross_validate(list(trials.values()), metric))
            )

    preprocessors = recipe.preprocessor.fit_per_limit(
        folded_df, range(folds), variants_by_limit
    )
    jobs = [
        (fold, preprocessor, variants_by_limit[limit])
        for limit in variants_by_limit
        for fold, preprocessor in enumerate(preprocessors[limit])
    ]
    correlation_thresholds = {
        variant.max_correlation
        for variants in variants_by_limit.values()
        for variant in variants.values()
    }
    is_unfiltered_linear = isinstance(
        recipe.learner, LeastSquares
    ) and correlation_thresholds == {None}
    if is_unfiltered_linear and (
        base_preprocessor := plain_features(
            folded_df, [preprocessor for _, preprocessor, _ in jobs]
        )
    ):
        scores = evaluate_all_folds(base_preprocessor)
    else:
        job_results = map_concurrently(folded_df.sparkSession, evaluate_fold, jobs)
        scores = {
            key: score
            for job_scores in job_results
            for key, score in job_scores.items()
        }
    return SearchResult(
        candidates,
        metric,
        [[scores[i, fold] for fold in range(folds)] for i in range(len(candidates))],
    )
