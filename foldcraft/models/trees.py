"""Decision trees, random forests and gradient-boosted trees, trained on all rows.

Small tables are trained with MLlib. MLlib re-bins and re-caches the data for every fit and processes it row by row,
so large tables use :mod:`foldcraft.models.growing`, which follows the same algorithm with its own random sampling.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark import RDD, SparkContext
from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from foldcraft.functions.sqltext import array_expr, literal
from foldcraft.models.base import (
    CLASSIFICATION,
    CountingTrainer,
    Learner,
    Predictor,
    Trainer,
    Trial,
    with_model_output,
)
from foldcraft.models.growing import (
    BinnedModel,
    BinnedRows,
    FittedTree,
    binned,
    fit_boosted_trees,
    grow_trees,
    packed,
    predict_fold,
)
from foldcraft.models.histograms import TreeParams
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import FEATURES_COL, union_all
from foldcraft.runtime import WeightedSemaphore, map_concurrently, storage_bytes

# MLlib's maximum tree depth, used when no limit is set.
MAX_DEPTH = 30
MIN_ROWS_PER_TASK = 32_000
# Up to this row count, per-job overhead dominates, and MLlib jobs need no Python worker.
MAX_MLLIB_ROWS = 150_000
# A forest is trained as independently seeded sub-forests of about this many trees, so their jobs can run concurrently.
TREES_PER_GROVE = 25
# A checkpoint writes each row's node ID for every tree, which only pays off for the long lineage of deep forests.
LEVELS_PER_CHECKPOINT = 16
# Label-encoded features with fewer levels than this are split as unordered categoricals, the rest as ordinals.
MAX_UNORDERED_LEVELS = 64
# Every MLlib fit caches its own binned copy of the data, spilling to disk once memory is full. Concurrent fits across
# all trainers are therefore limited to this many tasks per core, and their copies to this fraction of storage memory.
TASKS_PER_CORE = 4
CACHE_SHARE = 0.5
# Approximate size of that copy per row: object headers, a bin per feature, and a count and node IDs per tree.
ROW_BYTES, FEATURE_BYTES, TREE_BYTES = 200, 4, 16
_RUNNING_FITS = WeightedSemaphore()


class EnsembleMember(NamedTuple):
    """One MLlib estimator in an ensemble, with its weight (``share``) and its one-vs-rest positive class, if any."""

    estimator: Estimator
    share: float = 1.0
    against_rest: int | None = None


class GrowthSpec(NamedTuple):
    """Identifies a sequence of trees. Learners with equal ``settings`` train the same one; ``trees`` is its length."""

    settings: str
    trees: int


@dataclass(eq=False, kw_only=True)
class TreeLearner(Learner):
    """Hyperparameters common to all tree models. ``balanced`` weights the rows so that all classes count equally."""

    max_depth: int | None = None
    min_leaf: int = 1
    max_bins: int = 32
    balanced: bool = False

    def trainer(self, rows: DataFrame) -> Trainer:
        return TreeTrainer(self, rows)

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth

    def check_settings(self) -> None:
        """Trigger MLlib's param validation by copying an estimator, so the same values are rejected at any data size."""
        self.members(classes=1)[0].estimator.copy()

    @abstractmethod
    def members(self, classes: int) -> list[EnsembleMember]:
        """Build the MLlib estimators that make up this model from its hyperparameters, without reading any data."""

    @abstractmethod
    def ensembles(self, blocks: RDD, rules: TreeParams) -> list[list[FittedTree]]:
        """Train this model's trees on binned rows. ``rules`` holds the parameters common to all tree models."""

    def growth(self) -> GrowthSpec:
        return GrowthSpec(repr(self), 1)

    def cut_from(self, full_model: TreeModel) -> TreeModel:
        """Derive this learner's model from one with the same :class:`GrowthSpec` settings and at least as many trees."""
        return full_model

    def _estimator(self, classifier: type, regressor: type, **params) -> Estimator:
        common_params = {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf,
            "featuresCol": "_vector",
            "weightCol": "weight",
            "seed": self.seed,
        }
        return (classifier if self.task == CLASSIFICATION else regressor)(
            **common_params | params
        )


@dataclass(eq=False, kw_only=True)
class DecisionTree(TreeLearner):
    """A single decision tree."""

    max_bins: int = 128

    def members(self, classes: int) -> list[EnsembleMember]:
        return [
            EnsembleMember(
                self._estimator(
                    classification.DecisionTreeClassifier,
                    regression.DecisionTreeRegressor,
                )
            )
        ]

    def ensembles(self, blocks: RDD, rules: TreeParams) -> list[list[FittedTree]]:
        return [grow_trees(blocks, rules, [0])]


@dataclass(eq=False, kw_only=True)
class RandomForest(TreeLearner):
    """Random forest that considers ``max_features`` (``sqrt``, ``log2``, ``all`` or a fraction) features per split.

    Without ``bootstrap``, every tree uses all rows, as in extremely randomised trees, but thresholds are not random.
    """

    trees: int = 200
    max_depth: int | None = 10
    max_features: str | float = "sqrt"
    bootstrap: bool = True

    def members(self, classes: int) -> list[EnsembleMember]:
        n_subforests = max(self.trees // TREES_PER_GROVE, 1)
        members = []
        for subforest_idx in range(n_subforests):
            n_trees = len(range(subforest_idx, self.trees, n_subforests))
            estimator = self._estimator(
                classification.RandomForestClassifier,
                regression.RandomForestRegressor,
                numTrees=n_trees,
                featureSubsetStrategy=str(self.max_features),
                bootstrap=self.bootstrap,
                # MLlib adds the partition index to the seed, so the sub-forest seeds must be far apart.
                seed=self.seed + (subforest_idx << 32),
                cacheNodeIds=n_trees >= TREES_PER_GROVE,
                checkpointInterval=LEVELS_PER_CHECKPOINT,
            )
            members.append(EnsembleMember(estimator, n_trees / self.trees))
        return members

    def ensembles(self, blocks: RDD, rules: TreeParams) -> list[list[FittedTree]]:
        rules = replace(
            rules,
            tried=self._features_tried(len(rules.columns)),
            bootstrap=self.bootstrap,
        )
        return [grow_trees(blocks, rules, range(self.trees))]

    def _features_tried(self, width: int) -> int:
        sizes = {
            "all": width,
            "sqrt": math.sqrt(width),
            "log2": max(math.log2(width), 1),
            "onethird": width / 3,
        }
        sizes["auto"] = sizes[
            (
                "all"
                if self.trees == 1
                else "sqrt" if self.task == CLASSIFICATION else "onethird"
            )
        ]
        strategy = str(self.max_features).lower()
        if strategy.isdigit():
            return min(int(strategy), width)
        return math.ceil(
            sizes[strategy] if strategy in sizes else float(strategy) * width
        )

    def growth(self) -> GrowthSpec:
        has_full_subforests = self.trees % TREES_PER_GROVE == 0
        return GrowthSpec(
            repr(replace(self, trees=0) if has_full_subforests else self), self.trees
        )

    def cut_from(self, full_model: TreeModel) -> TreeModel:
        subforests = full_model.models[: max(self.trees // TREES_PER_GROVE, 1)]
        return replace(
            full_model,
            models=subforests,
            shares=[forest.getNumTrees / self.trees for forest in subforests],
        )


@dataclass(eq=False, kw_only=True)
class GradientBoosting(TreeLearner):
    """Gradient-boosted trees. Multiclass problems are trained one-vs-rest.

    MLlib initialises with a full-weight first tree rather than a constant, so ``learning_rate`` only shrinks later trees.
    """

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 5
    row_share: float = 1.0
    feature_share: float = 1.0

    def _step(self) -> float:
        """Return the step size: the learning rate, halved for regression, where trees fit twice the residual."""
        return (
            self.learning_rate
            if self.task == CLASSIFICATION
            else self.learning_rate / 2
        )

    def members(self, classes: int) -> list[EnsembleMember]:
        params = {
            "maxIter": self.rounds,
            "stepSize": self._step(),
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": str(float(self.feature_share)),
        }
        return [
            EnsembleMember(
                self._estimator(
                    classification.GBTClassifier, regression.GBTRegressor, **params
                ),
                against_rest=k,
            )
            for k in (range(classes) if classes > 2 else [None])
        ]

    def ensembles(self, blocks: RDD, rules: TreeParams) -> list[list[FittedTree]]:
        rules = replace(
            rules,
            tried=math.ceil(self.feature_share * len(rules.columns)),
            row_share=self.row_share,
        )
        n_classes = len(rules.class_weights or ())
        positive_classes = (
            range(n_classes) if n_classes > 2 else [1 if n_classes else None]
        )
        return [
            fit_boosted_trees(blocks, rules, self.rounds, self._step(), positive)
            for positive in positive_classes
        ]

    def growth(self) -> GrowthSpec:
        return GrowthSpec(repr(replace(self, rounds=0)), self.rounds)

    def cut_from(self, full_model: TreeModel) -> TreeModel:
        return replace(
            full_model,
            models=[
                _truncate_boosted_model(model, self.rounds)
                for model in full_model.models
            ],
        )


def _truncate_boosted_model(model: Model, rounds: int) -> Model:
    """Truncate a boosted model to its first ``rounds`` trees. Only MLlib's JVM classes can be built from trees."""
    if rounds == model.getNumTrees:
        return model
    java_model = model._java_obj
    java_class = getattr(SparkContext._jvm, java_model.getClass().getName())
    extra_args = (
        [model.numClasses]
        if isinstance(model, classification.GBTClassificationModel)
        else []
    )
    truncated = java_class(
        model.uid,
        java_model.trees()[:rounds],
        java_model.treeWeights()[:rounds],
        model.numFeatures,
        *extra_args,
    )
    return model._copyValues(type(model)(truncated))


def _to_feature_vector(unordered: Sequence[int]) -> Column:
    """Convert the features to a vector whose metadata marks those with a level count in ``unordered`` as nominal.

    Unseen categories map to an extra last level.
    """
    features_sql = FEATURES_COL
    if any(unordered):
        n_levels_sql = f"{literal(list(unordered))}[_i]"
        features_sql = f"transform({FEATURES_COL}, (_x, _i) -> IF(_x < 0 AND {n_levels_sql} > 0, {n_levels_sql}, _x))"
    attributes = {
        "numeric": [{"idx": i} for i, count in enumerate(unordered) if not count],
        "nominal": [
            {"idx": i, "num_vals": count + 1}
            for i, count in enumerate(unordered)
            if count
        ],
    }
    ml_attr = {
        "attrs": {kind: attrs for kind, attrs in attributes.items() if attrs},
        "num_attrs": len(unordered),
    }
    return array_to_vector(expr(features_sql)).alias(
        FEATURES_COL, metadata={"ml_attr": ml_attr}
    )


def _with_feature_vector(
    df: DataFrame, columns: Sequence[int] | None, unordered: Sequence[int]
) -> DataFrame:
    """Add ``_vector``, an MLlib vector of the selected features, or of all of them if ``columns`` is ``None``."""
    is_vector = isinstance(df.schema[FEATURES_COL].dataType, VectorUDT)
    full_vector = expr(FEATURES_COL) if is_vector else _to_feature_vector(unordered)
    if columns is None:
        return df.withColumn("_vector", full_vector)
    slicer = VectorSlicer(inputCol="_whole", outputCol="_vector", indices=list(columns))
    return slicer.transform(df.withColumn("_whole", full_vector)).drop("_whole")


@dataclass(eq=False, kw_only=True)
class TreeModel(Predictor):
    """Ensemble of MLlib ``models``, either averaged with ``shares`` as weights or combined one-vs-rest.

    ``unordered`` holds the level count of each low-cardinality categorical, so new rows are encoded as in training.
    """

    models: Sequence[Model]
    shares: Sequence[float]
    unordered: Sequence[int]
    one_per_class: bool = False

    @property
    def importances(self) -> np.ndarray:
        total = sum(
            weight * model.featureImportances.toArray()
            for model, weight in zip(self.models, self.shares)
        )
        return total / (total.sum() or 1.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = _with_feature_vector(dataset, self.columns, self.unordered)
        for model in self.models:
            scored_df = model.transform(scored_df)
        output_cols = [f"_member{i}" for i in range(len(self.models))]

        def weighted_average_sql(subscript: str = "") -> str:
            weighted_sum = " + ".join(
                f"{name}{subscript} * {literal(weight)}"
                for name, weight in zip(output_cols, self.shares)
            )
            return f"({weighted_sum}) / ({' + '.join(map(literal, self.shares))})"

        if self.classes is None:
            return with_model_output(
                scored_df, "prediction", expr(weighted_average_sql())
            ).drop("_vector", *output_cols)
        scored_df = scored_df.withColumns(
            {name: vector_to_array(col(name)) for name in output_cols}
        )
        if self.one_per_class:
            total = " + ".join(f"{name}[1]" for name in output_cols)
            probabilities = (
                f"coalesce(try_divide({name}[1], {total}), 1 / {len(output_cols)})"
                for name in output_cols
            )
        else:
            probabilities = (
                weighted_average_sql(f"[{k}]") for k in range(len(self.classes))
            )
        return self._with_decision(scored_df, array_expr(probabilities)).drop(
            "_vector", *output_cols
        )


def set_single_output_column(model: Model, column: str) -> Model:
    """Configure a model to output a single column: its probabilities if available, otherwise its prediction."""
    if isinstance(model, HasTrainingSummary):
        # The summary references the SparkSession, which cannot be serialised to tasks once it has observed metrics.
        model._java_obj.setSummary(SparkContext._jvm.scala.Option.empty())
    if not model.hasParam("probabilityCol"):
        return model.setPredictionCol(column)
    return model.setProbabilityCol(column).setPredictionCol("").setRawPredictionCol("")


def label_with_metadata(index_sql: str, classes: int) -> Column:
    """Build a label column with the class count in its metadata, so MLlib skips the pass that counts the classes."""
    return expr(f"double({index_sql})").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}
    )


class TreeTrainer(CountingTrainer):
    """Converts the rows once, to MLlib vectors or to bins, and fits every trial on the converted table."""

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        self._unordered = [
            count if count < MAX_UNORDERED_LEVELS else 0 for count in self.level_counts
        ]
        # With more than two classes, categorical levels have no optimal ordering, and only MLlib searches subset splits.
        needs_subset_splits = (
            any(self._unordered) and len({label for _, label, _ in self._census}) > 2
        )
        self._uses_bins = self.n_rows > MAX_MLLIB_ROWS and not needs_subset_splits
        self._binned: dict[tuple, BinnedRows] = {}
        self._packs: dict[tuple, DataFrame] = {}
        if not self._uses_bins:
            self._keep_vectors()

    def _keep_vectors(self) -> None:
        partitioned_df, self._tasks = self._spread(MIN_ROWS_PER_TASK)
        # Training runs one job per tree level. Truncate the lineage so that tasks do not carry the whole feature plan.
        self.rows = self._keep(
            partitioned_df.withColumn(FEATURES_COL, _to_feature_vector(self._unordered))
        )
        self._cache_bytes = CACHE_SHARE * storage_bytes(self.spark)
        self._slices: dict[tuple, DataFrame] = {}

    def _rows_of(self, trial: Trial) -> DataFrame:
        """Return the trial's training rows with columns ``_vector`` and ``label``."""
        if (trial.folds, trial.columns) in self._slices:
            return self._slices[trial.folds, trial.columns]
        return _with_feature_vector(
            trial.rows_of(self.rows), trial.columns, self._unordered
        ).select("_vector", "label")

    def _share_slices(self, trials: Sequence[Trial]) -> None:
        """Materialise feature subsets used by several trials, because MLlib scans its input three times per fit."""
        usage_counts = Counter(
            (trial.folds, trial.columns)
            for trial in trials
            if trial.columns is not None
        )
        for trial in trials:
            slice_key = trial.folds, trial.columns
            if usage_counts[slice_key] > 1 and slice_key not in self._slices:
                self._slices[slice_key] = self._keep(self._rows_of(trial))

    def _share_of_cluster(self, estimator: Estimator, n_rows: int) -> float:
        """Estimate the fraction of task slots or of the cache budget that a fit needs, whichever is larger."""
        n_trees = estimator.getNumTrees() if estimator.hasParam("numTrees") else 1
        estimated_bytes = n_rows * (
            ROW_BYTES + FEATURE_BYTES * self.width + TREE_BYTES * n_trees
        )
        task_slots = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        return max(self._tasks / task_slots, estimated_bytes / self._cache_bytes)

    def _label_and_weight(
        self, trial: Trial, against_rest: int | None
    ) -> tuple[Column, Column]:
        classes, weight_sql = self.classes_of(trial), "1D"
        if classes is None:
            return expr("label"), expr(f"{weight_sql} AS weight")
        index_sql = classes.number_of("label")
        if trial.learner.balanced:
            class_counts = self.class_sizes(trial).values()
            weight_sql = f"{literal([max(class_counts) / count for count in class_counts])}[int({index_sql})]"
        if against_rest is None:
            return label_with_metadata(index_sql, len(classes)), expr(
                f"{weight_sql} AS weight"
            )
        return label_with_metadata(f"{index_sql} = {against_rest}", 2), expr(
            f"{weight_sql} AS weight"
        )

    def fit(self, trials: Sequence[Trial]) -> list[Predictor]:
        """Fit one model per trial. Trials that differ only in tree count reuse the largest model, truncated."""

        def group_key(trial: Trial) -> tuple:
            return trial.learner.growth().settings, trial.folds, trial.columns

        largest_trials = {
            group_key(trial): trial
            for trial in sorted(trials, key=lambda trial: trial.learner.growth().trees)
        }
        if self._uses_bins:
            models = self._fit_sharing_levels(list(largest_trials.values()))
            return [
                models[largest_trials[group_key(trial)]].first(
                    trial.learner.growth().trees
                )
                for trial in trials
            ]
        self._share_slices(list(largest_trials.values()))
        full_models = dict(
            zip(largest_trials, super().fit(list(largest_trials.values())))
        )
        return [
            trial.learner.cut_from(full_models[group_key(trial)]) for trial in trials
        ]

    def fit_one(self, trial: Trial) -> Predictor:
        return (
            self._fit_on_bins(trial) if self._uses_bins else self._fit_on_vectors(trial)
        )

    def score(
        self, checks: Sequence[tuple[Predictor, int]], metrics: Sequence[str]
    ) -> list[dict]:
        """Evaluate each model on its fold. Models with the same bins share one pass over that fold's packed rows."""
        if not self._uses_bins or not all(
            isinstance(model, BinnedModel) for model, _ in checks
        ):
            return super().score(checks, metrics)
        model_groups: dict[tuple, dict[int, BinnedModel]] = defaultdict(dict)
        for check_idx, (model, fold) in enumerate(checks):
            model_groups[fold, id(model.bins)][check_idx] = model
        packed_df = self._packs_of(Trial(self.learner))
        classes = self.classes_of(Trial(self.learner))
        scored_df = union_all(
            predict_fold(packed_df, fold, models)
            for (fold, _), models in model_groups.items()
        )
        if classes is None:
            return self._metrics_by_check(scored_df, len(checks), metrics, None)
        scored_df = scored_df.withColumn("label", expr(f"{classes.sql}[int(label)]"))
        positive_label = max(model.classes.labels[-1] for model, _ in checks)
        return self._metrics_by_check(scored_df, len(checks), metrics, positive_label)

    def _packs_of(self, trial: Trial) -> DataFrame:
        """Return the packed rows of all folds, cached across trials with the same seed and classes."""
        classes = self.classes_of(trial)
        seed = trial.learner.seed
        label_sql = "label" if classes is None else classes.number_of("label")
        if (seed, label_sql) not in self._packs:
            rows = self.rows.withColumn("label", expr(f"double({label_sql})"))
            self._packs[seed, label_sql] = self._keep(
                packed(rows, self.n_rows, self.width, seed)
            )
        return self._packs[seed, label_sql]

    def _class_weights(self, trial: Trial) -> tuple[float, ...] | None:
        class_counts = self.class_sizes(trial).values()
        weights = tuple(
            max(class_counts) / count if trial.learner.balanced else 1.0
            for count in class_counts
        )
        return weights if self.is_classifier else None

    def _binning(self, trial: Trial) -> tuple:
        """Return the cache key for the trial's binned rows: folds, number of bins, seed and class weights."""
        max_bins = max(trial.learner.max_bins, max(self._unordered, default=0) + 1)
        return trial.folds, max_bins, trial.learner.seed, self._class_weights(trial)

    @contextmanager
    def _binned_rows(self, trial: Trial) -> Iterator[BinnedRows]:
        """Yield the trial's binned training rows, with bin edges learned from those rows only."""
        folds, max_bins, _, class_weights = binning_key = self._binning(trial)
        if binning_key in self._binned:
            yield self._binned[binning_key]
            return
        n_rows = sum(self.class_sizes(trial).values())
        with binned(
            self._packs_of(trial),
            n_rows,
            self._unordered,
            folds,
            max_bins,
            class_weights,
        ) as binned_rows:
            self._binned[binning_key] = binned_rows
            try:
                yield binned_rows
            finally:
                self._binned.pop(binning_key, None)

    def _fit_sharing_levels(self, trials: Sequence[Trial]) -> dict[Trial, BinnedModel]:
        """Fit the deepest of the trials that differ only in depth, and truncate it for the others.

        Boosted models are fitted separately per depth, because each tree depends on the previous ones.
        """

        def group_key(trial: Trial) -> tuple:
            learner = (
                trial.learner
                if isinstance(trial.learner, GradientBoosting)
                else replace(trial.learner, max_depth=0)
            )
            return repr(learner), trial.folds, trial.columns

        for learner in dict.fromkeys(trial.learner for trial in trials):
            learner.check_settings()
        deepest_trials = {
            group_key(trial): trial
            for trial in sorted(trials, key=lambda trial: trial.learner.depth)
        }
        models = self._fit_sharing_bins(list(deepest_trials.values()))
        return {
            trial: models[deepest_trials[group_key(trial)]].first(
                trial.learner.growth().trees, trial.learner.depth
            )
            for trial in trials
        }

    def _fit_sharing_bins(self, trials: Sequence[Trial]) -> dict[Trial, BinnedModel]:
        """Fit the trials grouped by binning key, caching only one group's binned rows at a time."""
        models = {}
        for binning_key in dict.fromkeys(map(self._binning, trials)):
            group = [trial for trial in trials if self._binning(trial) == binning_key]
            with self._binned_rows(group[0]):
                models.update(zip(group, super().fit(group)))
        return models

    def _fit_on_bins(self, trial: Trial) -> BinnedModel:
        learner = trial.learner
        classes = self.classes_of(trial)
        learner.check_settings()
        blocks, bins = self._resources.enter_context(self._binned_rows(trial))
        columns = range(self.width) if trial.columns is None else trial.columns
        tree_params = TreeParams(
            bins=bins,
            columns=columns,
            tried=len(columns),
            max_depth=learner.depth,
            min_leaf=learner.min_leaf,
            seed=learner.seed,
            class_weights=self._class_weights(trial),
        )
        return BinnedModel(
            bins=bins,
            ensembles=learner.ensembles(blocks, tree_params),
            is_boosted=isinstance(learner, GradientBoosting),
            columns=trial.columns,
            classes=classes,
        )

    def _fit_on_vectors(self, trial: Trial) -> TreeModel:
        classes = self.classes_of(trial)
        class_counts = self.class_sizes(trial)
        members = trial.learner.members(len(class_counts))
        train_df = self._rows_of(trial)
        # MLlib needs one bin per level of an unordered feature, and caps the number of bins at the row count.
        required_bins = max(self._unordered, default=0) + 1
        if sum(class_counts.values()) < required_bins:
            train_df = train_df.withMetadata("_vector", {})

        def fit_member(member_idx: int) -> Model:
            estimator, _, against_rest = members[member_idx]
            estimator.setMaxBins(max(trial.learner.max_bins, required_bins))
            with _RUNNING_FITS.holding(
                self._share_of_cluster(estimator, sum(class_counts.values()))
            ):
                model = estimator.fit(
                    train_df.select(
                        "_vector", *self._label_and_weight(trial, against_rest)
                    )
                )
            return set_single_output_column(model, f"_member{member_idx}")

        return TreeModel(
            models=map_concurrently(
                self.spark, fit_member, range(len(members)), self.fits_at_once
            ),
            shares=[member.share for member in members],
            unordered=self._unordered,
            one_per_class=members[0].against_rest is not None,
            columns=trial.columns,
            classes=classes,
        )
