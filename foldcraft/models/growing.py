"""Distributed histogram-based tree training for large tables.

Rows are binned once, and a single Spark job grows one level of every tree in a forest. Each task builds partial
histograms per node, feature and bin. These are shuffled by tree, and the tasks that merge them choose the splits.
Histogram size depends on the number of nodes, not the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame

from foldcraft.models.base import Predictor, with_model_output
from foldcraft.models.blocks import apply_matrix_udf
from foldcraft.models.histograms import (
    Bins,
    TreeStructure,
    Frontier,
    TargetFn,
    TreeParams,
    as_labelled,
    find_best_splits,
    compute_histograms,
)
from foldcraft.models.packing import Folds, bin_packs, pack, read_packs, sample
from foldcraft.operators.batches import as_lists
from foldcraft.runtime import checkpointed

# As in MLlib, bin edges are quantiles of a sample of this many rows, or of max_bins**2 rows if that is larger.
CUT_SAMPLE_ROWS = 10_000
ROWS_PER_BLOCK = 128_000
MIN_ROWS_PER_TASK = 16_000
MAX_BYTES_PER_TASK = 128 << 20
# Per-row overhead on top of one byte per feature: a hash, a label and, during boosting, a score.
ROW_BYTES = 20
# Limits on histogram entries: per histogram, merged by one task, and collected to the driver to avoid a shuffle.
MAX_SUMS_PER_HISTOGRAM = 1 << 21
MAX_SUMS_PER_TASK = 1 << 24
MAX_FETCHED_SUMS = 1 << 20
ROUNDS_PER_CHECKPOINT = 10


class BinnedRows(NamedTuple):
    """Cached ``blocks`` of bin codes, row hashes, labels and boosting scores."""

    blocks: RDD
    bins: Bins


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers (e.g. counts, class indices) to the smallest dtype; leave other arrays as is."""
    if (
        values.size
        and 0 <= values.min()
        and values.max() < 2**32
        and (values == np.floor(values)).all()
    ):
        return values.astype(np.min_scalar_type(int(values.max())))
    return values


def _to_binned_blocks(
    packs: Iterable[bytes], folds: Folds, bins: Bins, must_be_finite: bool = True
) -> Iterator[tuple]:
    if not (
        arrays := [
            np.hstack(chunks)
            for chunks in zip(*bin_packs(packs, folds, bins, must_be_finite))
        ]
    ):
        return
    arrays[-1] = _downcast(arrays[-1])
    n_blocks = math.ceil(len(arrays[-1]) / ROWS_PER_BLOCK)
    for chunks in zip(*(np.array_split(array, n_blocks, axis=-1) for array in arrays)):
        yield *map(np.ascontiguousarray, chunks), None


@contextmanager
def _persisted(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def packed(rows: DataFrame, n_rows: int, width: int, seed: int) -> DataFrame:
    """:func:`pack` the rows and repartition them so that all cores are busy and each task's bins fit in memory."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows * (width + ROW_BYTES) / (n_cores * MAX_BYTES_PER_TASK))
    return pack(rows, seed).repartition(
        min(n_waves * n_cores, math.ceil(n_rows / MIN_ROWS_PER_TASK))
    )


@contextmanager
def binned(
    packs: DataFrame,
    n_rows: int,
    unordered: Sequence[int],
    folds: Folds,
    max_bins: int,
    class_weights: Sequence[float] | None,
) -> Iterator[BinnedRows]:
    """Bin the ``n_rows`` packed rows of the given folds and persist them until the context exits."""
    features, labels = sample(packs, folds, n_rows, max(CUT_SAMPLE_ROWS, max_bins**2))
    weights = np.take(class_weights, labels.astype(np.intp)) if class_weights else None
    bins = Bins.of(features, unordered, max_bins, weights)
    with _persisted(
        packs.rdd.map(itemgetter(0)).mapPartitions(
            partial(_to_binned_blocks, folds=folds, bins=bins)
        )
    ) as blocks:
        yield BinnedRows(blocks, bins)


def _to_sparse(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a histogram as a bitmask of its non-zero entries and their values."""
    is_nonzero = histogram != 0
    return np.packbits(is_nonzero), _downcast(histogram[is_nonzero])


def _compute_partial_histograms(
    blocks: Iterable[tuple],
    frontiers: Sequence[Frontier],
    rules: TreeParams,
    goal: TargetFn,
) -> Iterator[tuple]:
    for frontier_id, histogram in compute_histograms(
        list(blocks), frontiers, rules, goal
    ):
        yield frontier_id, [_to_sparse(stat) for stat in histogram]


def _choose_splits(
    partials: Iterable[tuple],
    frontiers: Sequence[Frontier],
    rules: TreeParams,
    with_sums: bool,
) -> Iterator[tuple]:
    histograms, n_bins = {}, rules.bins.size
    for frontier_id, sparse_stats in partials:
        if frontier_id not in histograms:
            histograms[frontier_id] = np.zeros(
                (
                    rules.sums_per_bin,
                    *frontiers[frontier_id].summed_candidates.T.shape,
                    n_bins,
                )
            )
        for total, (bitmask, values) in zip(histograms[frontier_id], sparse_stats):
            total.reshape(-1)[
                np.flatnonzero(np.unpackbits(bitmask).view(bool))
            ] += values
    for frontier_id, histogram in histograms.items():
        histogram = frontiers[frontier_id].completed(histogram, rules)
        yield frontier_id, (
            find_best_splits(histogram, frontiers[frontier_id].candidates, rules),
            histogram if with_sums else None,
        )


def _splits_of(
    blocks: RDD, frontiers: Sequence[Frontier], rules: TreeParams, goal: TargetFn
) -> Iterator[tuple]:
    """Yield the best splits for each frontier, in as few passes as task memory allows.

    The histograms are included if they are small and the next level can reuse them, which requires that it
    evaluates the same features.
    """
    n_partitions = blocks.getNumPartitions()
    max_histogram_size = (
        max(frontier.candidates.size for frontier in frontiers)
        * rules.bins.size
        * rules.sums_per_bin
    )
    batch_size = n_partitions * max(MAX_SUMS_PER_TASK // max_histogram_size, 1)
    with_sums = (
        rules.tried == len(rules.columns)
        and len(frontiers) * max_histogram_size <= MAX_FETCHED_SUMS
    )
    for start in range(0, len(frontiers), batch_size):
        batch = frontiers[start : start + batch_size]
        map_frontiers = [frontier._replace(parents=None) for frontier in batch]
        reduce_frontiers = [frontier._replace(branches=None) for frontier in batch]
        partials = blocks.mapPartitions(
            partial(
                _compute_partial_histograms,
                frontiers=map_frontiers,
                rules=rules,
                goal=goal,
            )
        )
        choose_splits = partial(
            _choose_splits, frontiers=reduce_frontiers, rules=rules, with_sums=with_sums
        )
        if n_partitions * len(batch) * max_histogram_size <= MAX_FETCHED_SUMS:
            results = dict(choose_splits(partials.collect()))
        else:
            results = (
                partials.partitionBy(min(n_partitions, len(batch)), int)
                .mapPartitions(choose_splits)
                .collectAsMap()
            )
        yield from (results[frontier_id] for frontier_id in range(len(batch)))


@dataclass(frozen=True)
class FittedTree:
    """A fitted tree: its structure (``branches``), per-node ``outputs``, and split gains per feature and per node."""

    branches: TreeStructure
    outputs: np.ndarray
    gains: np.ndarray
    node_gains: np.ndarray | None = None

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        row_indices = np.arange(codes.shape[1])
        return self.outputs.take(
            self.branches.router(len(row_indices))(codes, row_indices), axis=0
        )

    def down_to(self, depth: int) -> FittedTree:
        """Truncate the tree, giving the same result as training with ``depth`` as the maximum depth."""
        structure = self.branches
        level_start = 0
        level_end = 1
        if depth >= structure.depth:
            return self
        for _ in range(depth):
            level_start, level_end = level_end, level_end + 2 * np.count_nonzero(
                structure.left[level_start:level_end] >= level_end
            )
        nodes = _allocate_nodes(
            level_end, structure.goes_right.shape[1], self.outputs.shape[1]
        )
        nodes["outputs"], nodes["gain"][:level_start] = (
            self.outputs[:level_end],
            self.node_gains[:level_start],
        )
        for name in ("feature", "left", "goes_right"):
            nodes[name][:level_start] = getattr(structure, name)[:level_start]
        return _finalize_tree(nodes, depth, len(self.gains))


def _allocate_nodes(count: int, bin_bytes: int, outputs: int) -> np.ndarray:
    array_fields = [("goes_right", "u1", (bin_bytes,)), ("outputs", "f8", (outputs,))]
    nodes = np.zeros(
        count, [("feature", "i4"), ("left", "i4"), ("gain", "f8"), *array_fields]
    )
    nodes["left"] = np.arange(count)
    return nodes


def _to_tree_structure(nodes: np.ndarray, depth: int) -> TreeStructure:
    return TreeStructure(
        nodes["feature"].copy(), nodes["left"].copy(), nodes["goes_right"].copy(), depth
    )


def _finalize_tree(nodes: np.ndarray, depth: int, width: int) -> FittedTree:
    """Build a :class:`FittedTree`, pruning splits whose leaves predict the same class, as MLlib does."""
    node_ids = np.arange(len(nodes))
    has_classes = nodes["outputs"].shape[1] > 1
    left = nodes["left"]
    predictions = nodes["outputs"].argmax(axis=1)
    keep_mask = np.ones(len(nodes), bool)
    for _ in range(depth if has_classes else 0):
        parents = np.flatnonzero(left != node_ids)
        left_ids = left[parents]
        right_ids = left[parents] + 1
        redundant = parents[
            (left[left_ids] == left_ids)
            & (left[right_ids] == right_ids)
            & (predictions[left_ids] == predictions[right_ids])
        ]
        keep_mask[left[redundant]] = keep_mask[left[redundant] + 1] = False
        left[redundant], nodes["gain"][redundant], nodes["goes_right"][redundant] = (
            redundant,
            0,
            0,
        )
    nodes = nodes[keep_mask]
    nodes["left"] = (np.cumsum(keep_mask) - 1)[nodes["left"]]
    gains = np.bincount(nodes["feature"], nodes["gain"], width)
    return FittedTree(
        _to_tree_structure(nodes, depth),
        nodes["outputs"].copy(),
        gains,
        nodes["gain"].copy(),
    )


class _TreeBuilder:
    """Builds a tree level by level. Nodes are indexed breadth-first, and those from ``first`` on may still split."""

    def __init__(self, rules: TreeParams, tree_id: int) -> None:
        self.rules = rules
        self.draw = np.random.default_rng([rules.seed % 2**64, tree_id])
        self.salt = self.draw.integers(2**32, size=2, dtype=np.uint32)
        self.first = self.depth = 0
        self.summed = self.parent_sums = None
        self.nodes = _allocate_nodes(
            1, rules.bins.size // 8, len(rules.class_weights or [1])
        )

    def frontiers(self) -> list[Frontier]:
        rules = self.rules
        structure = _to_tree_structure(self.nodes, self.depth)
        frontiers = []
        columns = np.array(rules.columns, np.min_scalar_type(max(rules.columns)))
        max_nodes = max(
            MAX_SUMS_PER_HISTOGRAM
            // (rules.tried * rules.bins.size * rules.sums_per_bin),
            1,
        )
        for start in range(self.first, len(self.nodes), max_nodes):
            permutations = self.draw.random(
                (min(max_nodes, len(self.nodes) - start), len(columns))
            ).argsort()
            frontiers.append(
                Frontier(
                    structure,
                    self.salt,
                    start,
                    columns[np.sort(permutations[:, : rules.tried])],
                )
            )
        if self.parent_sums is not None and len(frontiers) == 1:
            return [frontiers[0]._replace(summed=self.summed, parents=self.parent_sums)]
        return frontiers

    def split(self, found: Sequence[tuple]) -> bool:
        """Apply the splits to add a level, and return whether the tree can grow further."""
        splits, histograms = zip(*found)
        gains, features, goes_right, outputs, smaller_child = map(
            np.concatenate, zip(*splits)
        )
        level, self.first = self.nodes[self.first :], len(self.nodes)
        level["outputs"] = outputs[:, 0]
        parents = np.flatnonzero(gains > 0)
        if not len(parents) or not self.rules.max_depth:
            return False
        self.summed = 2 * np.arange(len(parents)) + smaller_child[parents]
        self.parent_sums = (
            None
            if histograms[0] is None
            else np.concatenate(histograms, axis=2)[:, :, parents]
        )
        children = np.zeros(2 * len(parents), self.nodes.dtype)
        children["left"] = self.first + np.arange(len(children))
        children["outputs"] = outputs[parents, 1:].reshape(len(children), -1)
        level["left"][parents] = children["left"][::2]
        for name, values in (
            ("gain", gains),
            ("feature", features),
            ("goes_right", goes_right),
        ):
            level[name][parents] = values[parents]
        self.nodes, self.depth = np.concatenate([self.nodes, children]), self.depth + 1
        return self.depth < self.rules.max_depth


def grow_trees(
    blocks: RDD,
    rules: TreeParams,
    tree_ids: Iterable[int],
    goal: TargetFn = as_labelled,
) -> list[FittedTree]:
    """Grow trees together, one level at a time. Each tree's RNG is seeded from ``rules.seed`` and its tree id."""
    active = builders = [_TreeBuilder(rules, tree_id) for tree_id in tree_ids]
    while active:
        frontiers = [builder.frontiers() for builder in active]
        splits = _splits_of(
            blocks,
            [frontier for tree_frontiers in frontiers for frontier in tree_frontiers],
            rules,
            goal,
        )
        active = [
            builder
            for builder, tree_frontiers in zip(active, frontiers)
            if builder.split([next(splits) for _ in tree_frontiers])
        ]
    return [
        _finalize_tree(builder.nodes, builder.depth, len(rules.bins.cuts))
        for builder in builders
    ]


def _pseudo_residuals(
    labels: np.ndarray,
    scores: np.ndarray | None,
    positive: int | None,
    class_weights: Sequence[float] | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return the targets and sample weights for the next tree.

    The first tree fits the labels. Later trees fit the negative gradient of the loss: squared error for regression,
    or log loss with labels -1 and 1 for classification.
    """
    if positive is None:
        return labels if scores is None else 2 * (labels - scores), None
    signs = 2.0 * (labels == positive) - 1
    weights = np.take(class_weights, labels.astype(np.intp))
    return (
        signs if scores is None else 4 * signs / (1 + np.exp(2 * signs * scores))
    ), weights


def _update_scores(
    blocks: Iterable[tuple], tree: FittedTree, with_keys: bool
) -> list[tuple]:
    return [
        (
            codes,
            keys if with_keys else None,
            labels,
            tree(codes)[:, 0] + (0 if scores is None else scores),
        )
        for codes, keys, labels, scores in blocks
    ]


def fit_boosted_trees(
    blocks: RDD,
    rules: TreeParams,
    rounds: int,
    learning_rate: float,
    positive: int | None,
) -> list[FittedTree]:
    """Fit gradient-boosted trees whose summed outputs estimate the label, or half the log odds of class ``positive``.

    Running scores are cached with the rows, so earlier trees are not re-evaluated in each round.
    """
    goal = partial(
        _pseudo_residuals, positive=positive, class_weights=rules.class_weights
    )
    rules = replace(rules, class_weights=None)
    trees = grow_trees(blocks, rules, [0], goal)
    with ExitStack() as checkpoint_stack, ExitStack() as cache_stack:
        for iteration in range(1, rounds):
            with cache_stack.pop_all() as stale_resources:
                scored_blocks = blocks.mapPartitions(
                    partial(_update_scores, tree=trees[-1], with_keys=rules.draws_rows)
                )
                blocks = cache_stack.enter_context(_persisted(scored_blocks))
                if iteration % ROUNDS_PER_CHECKPOINT == 0:
                    stale_resources.enter_context(checkpoint_stack.pop_all())
                    checkpoint_stack.enter_context(checkpointed(blocks))
                (tree,) = grow_trees(blocks, rules, [iteration], goal)
            trees.append(replace(tree, outputs=learning_rate * tree.outputs))
    return trees


def _predict(
    codes: np.ndarray,
    ensembles: Sequence[Sequence[FittedTree]],
    is_boosted: bool,
    is_classifier: bool,
) -> np.ndarray:
    raw_scores = np.hstack([sum(tree(codes) for tree in trees) for trees in ensembles])
    if not is_boosted:
        return raw_scores / len(ensembles[0])
    if not is_classifier:
        return raw_scores
    probs = np.exp(-np.logaddexp(0, -2 * raw_scores))
    return (
        np.hstack([1 - probs, probs])
        if len(ensembles) == 1
        else probs / probs.sum(axis=1, keepdims=True)
    )


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1.0)


@dataclass(eq=False, kw_only=True)
class BinnedModel(Predictor):
    """An averaged or boosted tree ensemble. Multiclass boosting uses one ensemble per class (one-vs-rest)."""

    bins: Bins
    ensembles: Sequence[Sequence[FittedTree]]
    is_boosted: bool

    @property
    def importances(self) -> np.ndarray:
        gains = (
            [
                tree.gains if self.is_boosted else _normalise(tree.gains)
                for tree in trees
            ]
            for trees in self.ensembles
        )
        importances = _normalise(
            sum(_normalise(sum(ensemble_gains)) for ensemble_gains in gains)
        )
        return importances if self.columns is None else importances[list(self.columns)]

    def first(self, trees: int, depth: int | None = None) -> BinnedModel:
        """Keep the first ``trees`` trees of each ensemble. Non-boosted trees can also be truncated to ``depth``."""
        truncated = [
            [
                tree if depth is None else tree.down_to(depth)
                for tree in ensemble[:trees]
            ]
            for ensemble in self.ensembles
        ]
        return replace(self, ensembles=truncated)

    def on_codes(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps bin codes to per-row outputs: the prediction, or the class probabilities."""
        model_flags = {
            "is_boosted": self.is_boosted,
            "is_classifier": self.classes is not None,
        }
        return partial(_predict, ensembles=self.ensembles, **model_flags)

    def with_outputs(self, dataset: DataFrame, outputs: Column) -> DataFrame:
        """Add the prediction columns, given the outputs of the :meth:`on_codes` function."""
        if self.classes is None:
            return with_model_output(dataset, "prediction", outputs[0])
        return self._with_decision(
            dataset.withColumn("_outputs", outputs), "_outputs"
        ).drop("_outputs")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bins, predict = self.bins, self.on_codes()
        return self.with_outputs(
            dataset,
            apply_matrix_udf(lambda features: predict(bins.codes(features)), None),
        )


def predict_fold(
    packs: DataFrame, fold: int, models: Mapping[int, BinnedModel]
) -> DataFrame:
    """Score a fold with all models in one pass, returning ``check_no``, ``label`` and the prediction columns.

    The models are keyed by ``check_no`` and must share the same bins.
    """
    first_model = next(iter(models.values()))
    bins = first_model.bins
    predict_fns = {check_no: model.on_codes() for check_no, model in models.items()}

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, _, labels, _ in _to_binned_blocks(
            read_packs(batches), [fold], bins, must_be_finite=False
        ):
            labels = labels.astype(float)
            for check_no, predict_fn in predict_fns.items():
                check_nos = np.full(len(labels), check_no, np.int32)
                yield pa.record_batch(
                    {
                        "check_no": check_nos,
                        "label": labels,
                        "outputs": as_lists(predict_fn(codes)),
                    }
                )

    scored_df = packs.mapInArrow(
        predict, "check_no int, label double, outputs array<double>"
    )
    return first_model.with_outputs(scored_df, scored_df["outputs"]).drop("outputs")
