"""Tests that tree training on large tables matches MLlib using fewer, shared passes. All data is synthetic."""

from __future__ import annotations

from functools import partial
from unittest.mock import Mock, patch

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldcraft.models import growing, histograms, packing, trees
from foldcraft.models.base import CLASSIFICATION, Trainer, Trial
from foldcraft.models.selection import eliminate_features
from foldcraft.models.trees import GradientBoosting, RandomForest, DecisionTree
from foldcraft.operators.frames import feature_array
from foldcraft.runtime import materialize
from foldcraft.sources.bundles import load_model, save_model
from tests.support import by_id
from tests.test_recovery import list_checkpoints


@pytest.fixture(scope="module")
def rows(spark):
    df = spark.range(0, 1500, numPartitions=2).selectExpr(
        "id", "pmod(hash(id), 11) AS level"
    )
    df = df.selectExpr(
        "*", "sin(id) AS x", "cos(id * id) AS y", "sin(id * id * id) AS z"
    )
    df = df.selectExpr(
        "*",
        "x + y * y + sin(level) / 2 + cos(7 * id) / 3 AS label",
        "int(id % 2) AS kfold",
    )
    df = df.selectExpr(
        "*", "int(label > 1) AS is_high", "int(label > 0) + int(label > 1) AS grade"
    )
    return materialize(
        df.select("*", feature_array(["x", "y", "z", "level"], [0, 0, 0, 11]))
    )


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(growing, "MIN_ROWS_PER_TASK", 750)


def with_feature_array(df):
    return df.drop("features").select(
        "*", feature_array(["x", "y", "z", "level"], [0, 0, 0, 0])
    )


def outputs(model, df) -> list:
    return by_id(
        model.transform(df), "prediction" if model.classes is None else "probabilities"
    )


def assert_matches_mllib(learner, df) -> None:
    model = learner.fit(df)
    with patch.object(trees, "MAX_MLLIB_ROWS", 10_000):
        mllib_model = learner.fit(df)
    assert isinstance(model, growing.BinnedModel) and isinstance(
        mllib_model, trees.TreeModel
    )
    assert_allclose(outputs(model, df), outputs(mllib_model, df), atol=1e-9)
    assert_allclose(model.importances, mllib_model.importances, atol=1e-9)


def test_feature_elimination_bins_once_and_runs_one_pass_per_forest_level(rows):
    forest = RandomForest(task=CLASSIFICATION, label="is_high", trees=50, max_depth=3)
    with (
        patch.object(trees, "binned", wraps=growing.binned) as binning_spy,
        patch.object(growing, "_splits_of", wraps=growing._splits_of) as splits_spy,
        forest.trainer(rows) as trainer,
    ):
        assert eliminate_features(trainer, ["x", "y", "z", "level"])[0] == "z"
    assert (binning_spy.call_count, splits_spy.call_count) == (1, 2 * 3)


@pytest.mark.parametrize("n_rows", [300, 20_000])
@pytest.mark.parametrize("class_weights", [None, [1.0, 1.0]])
def test_histograms_match_bincount_with_and_without_paired_features(
    n_rows, class_weights
):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(n_rows, 4))
    labels = rng.integers(0, 2, n_rows)
    bins = histograms.Bins.of(features, [0] * 4, 8)
    codes = bins.codes(features)
    keys = np.zeros(n_rows, np.uint32)
    settings = {
        "columns": range(4),
        "tried": 3,
        "max_depth": 2,
        "min_leaf": 2,
        "seed": 0,
    }
    params = histograms.TreeParams(bins=bins, class_weights=class_weights, **settings)
    stump = histograms.TreeStructure(
        np.array([3, 0, 0]), np.array([1, 1, 2]), np.uint8([[0b11100000], [0], [0]]), 1
    )
    candidates = np.array([[0, 1, 2], [0, 2, 3]])
    actual = histograms.histogram(
        [(codes, keys, labels, None)],
        histograms.Frontier(stump, keys, 1, candidates),
        params,
    )
    row_stats = (
        [1 - labels, labels]
        if class_weights
        else [np.ones(n_rows), labels, np.ones(n_rows)]
    )
    assert actual.shape == (len(row_stats), 3, 2, 8)
    for node, node_mask in enumerate([codes[3] < 5, codes[3] >= 5]):
        for candidate_idx, feature in enumerate(candidates[node]):
            expected = [
                np.bincount(codes[feature, node_mask], values[node_mask], 8)
                for values in row_stats
            ]
            assert np.array_equal(actual[:, candidate_idx, node], expected)


def test_invalid_mllib_params_are_rejected_on_large_tables(rows):
    with pytest.raises(Exception, match="featureSubsetStrategy"):
        RandomForest(max_features=1.5).fit(rows)


@pytest.mark.parametrize("settings", [{}, {"min_leaf": 40}])
def test_boosting_matches_mllib_and_cleans_up_checkpoints(
    spark, rows, monkeypatch, settings
):
    monkeypatch.setattr(growing, "ROUNDS_PER_CHECKPOINT", 2)
    initial_checkpoints = list_checkpoints(spark)
    assert_matches_mllib(GradientBoosting(rounds=6, max_depth=3, **settings), rows)
    assert list_checkpoints(spark) == initial_checkpoints


def test_trials_reuse_bins_per_fold_without_data_leakage(rows):
    learners = [DecisionTree(max_depth=2), DecisionTree(max_depth=7, min_leaf=8)]
    with (
        patch.object(trees, "binned", wraps=growing.binned) as binning_spy,
        learners[0].trainer(rows) as trainer,
    ):
        models = trainer.fit(
            [Trial(learner, (fold,)) for fold in (0, 1) for learner in learners]
        )
        (score,) = trainer.score([(models[3], 0)], ["r2"])
    assert binning_spy.call_count == 2
    assert score["n_rows"] == 750 and score["r2"] > 0.8
    assert_allclose(
        outputs(models[3], rows),
        outputs(learners[1].fit(rows.filter("kfold = 1")), rows),
        atol=1e-12,
    )


def test_forest_is_independent_of_partitioning_and_batch_limits(
    spark, rows, tmp_path, monkeypatch
):
    forest = RandomForest(trees=3, max_depth=6, min_leaf=3)
    save_model(spark, forest.fit(rows), str(tmp_path))
    limits = {
        "MAX_SUMS_PER_HISTOGRAM": 2000,
        "MAX_SUMS_PER_TASK": 4000,
        "MAX_FETCHED_SUMS": 0,
    }
    for name, value in (
        limits | {"MIN_ROWS_PER_TASK": 500, "ROWS_PER_BLOCK": 200}
    ).items():
        monkeypatch.setattr(growing, name, value)
    expected = outputs(load_model(spark, str(tmp_path)), rows)
    assert_allclose(
        outputs(forest.fit(rows.repartition(5)), rows), expected, atol=1e-12
    )
    assert np.corrcoef(expected, by_id(rows, "label"))[0, 1] > 0.9


@pytest.mark.parametrize("label, balanced", [("is_high", True), ("grade", False)])
def test_boosting_classifier_matches_mllib(rows, label, balanced):
    learner = GradientBoosting(
        task=CLASSIFICATION, label=label, rounds=3, max_depth=2, balanced=balanced
    )
    assert_matches_mllib(
        learner, rows if label == "is_high" else with_feature_array(rows)
    )


def test_forest_without_bootstrap_uses_all_rows_and_matches_mllib(rows):
    assert_matches_mllib(
        RandomForest(
            trees=2, max_depth=7, min_leaf=15, max_features="all", bootstrap=False
        ),
        rows,
    )


@pytest.mark.parametrize("label, balanced", [("is_high", True), ("grade", False)])
def test_forest_class_probabilities_match_mllib(rows, label, balanced):
    settings = {
        "trees": 2,
        "max_depth": 4,
        "min_leaf": 25,
        "max_features": "all",
        "bootstrap": False,
    }
    assert_matches_mllib(
        RandomForest(task=CLASSIFICATION, label=label, balanced=balanced, **settings),
        with_feature_array(rows),
    )


def test_bootstrap_samples_are_poisson_and_differ_between_trees():
    rng = np.random.default_rng(5)
    settings = {"columns": [0], "tried": 1, "max_depth": 1, "min_leaf": 1, "seed": 0}
    params = histograms.TreeParams(
        bins=histograms.Bins([], []), bootstrap=True, **settings
    )
    keys = rng.integers(2**32, size=100_000, dtype=np.uint32)
    counts = np.zeros((2, 100_000))
    for tree_counts, salt in zip(
        counts, rng.integers(2**32, size=(2, 2), dtype=np.uint32)
    ):
        np.put(tree_counts, *params.sample(keys, salt))
    assert_allclose(counts.mean(axis=1), 1, atol=0.02)
    assert_allclose(np.cov(counts), np.eye(2), atol=0.02)
    assert_allclose((counts == 0).mean(), np.exp(-1), atol=0.01)


class LocalBlocks(list):
    """Fake RDD of blocks that runs in the test process so that mocks can record the calls made on them."""

    def getNumPartitions(self) -> int:
        return 1

    def mapPartitions(self, func) -> LocalBlocks:
        return LocalBlocks(func(self))

    def collect(self) -> list:
        return self


def make_binned_block(
    n_rows: int, **settings
) -> tuple[LocalBlocks, histograms.TreeParams]:
    rng = np.random.default_rng(7)
    features = np.hstack(
        [rng.normal(size=(n_rows, 3)), rng.integers(0, 2, (n_rows, 5))]
    )
    labels = features @ rng.normal(size=8) + rng.normal(size=n_rows)
    bins = histograms.Bins.of(features, [0] * 8, 16)
    keys = rng.integers(2**32, size=n_rows, dtype=np.uint32)
    settings = {
        "columns": range(8),
        "tried": 8,
        "max_depth": 4,
        "min_leaf": 1,
        "seed": 0,
    } | settings
    block = (
        bins.codes(features),
        keys,
        labels > 0 if "class_weights" in settings else labels,
        None,
    )
    return LocalBlocks([block]), histograms.TreeParams(bins=bins, **settings)


def record_scatter_adds(func) -> tuple[object, list[int]]:
    """Call ``func`` and return its result along with the number of indices in each ``np.add.at`` call."""
    with patch.object(np, "add", wraps=np.add) as add_spy:
        return func(), [len(call.args[1]) for call in add_spy.at.call_args_list]


def test_only_smaller_sibling_is_aggregated_and_low_cardinality_features_share_a_scatter_add():
    blocks, params = make_binned_block(40_000)
    (tree,), scatter_sizes = record_scatter_adds(
        lambda: growing.grow_trees(blocks, params, [0])
    )
    assert sum(scatter_sizes) <= 2 * 40_000 * (1 + 3 / 2)
    codes, _, labels, _ = blocks[0]
    leaf_means, leaf_ids = np.unique(tree(codes)[:, 0], return_inverse=True)
    assert len(leaf_means) == 16
    assert_allclose(
        leaf_means,
        np.bincount(leaf_ids, labels) / np.bincount(leaf_ids),
        rtol=0,
        atol=1e-12,
    )


@pytest.mark.parametrize("settings", [{}, {"task": CLASSIFICATION, "label": "is_high"}])
def test_truncated_deep_forest_matches_shallow_forest(rows, settings):
    shallow, deep = (
        RandomForest(trees=3, max_depth=depth, **settings) for depth in (3, 5)
    )
    with (
        patch.object(growing, "_splits_of", wraps=growing._splits_of) as splits_spy,
        deep.trainer(rows) as trainer,
    ):
        truncated, _ = trainer.fit([Trial(shallow), Trial(deep)])
        assert splits_spy.call_count == 5
        standalone = trainer.fit_one(Trial(shallow))
    assert_allclose(
        outputs(truncated, rows), outputs(standalone, rows), rtol=0, atol=1e-12
    )
    assert_allclose(truncated.importances, standalone.importances, rtol=0, atol=1e-12)


@pytest.mark.parametrize(
    "settings, metric",
    [({}, "mse"), ({"task": CLASSIFICATION, "label": "size"}, "auc")],
)
def test_all_folds_are_fitted_and_scored_from_a_single_scan(rows, settings, metric):
    rows = rows.selectExpr(
        "id",
        "features",
        "label",
        "IF(label > 1, 'big', 'small') AS size",
        "id % 3 - 1 AS kfold",
    )
    tree = DecisionTree(max_depth=2, **settings)
    with (
        patch.object(trees, "packed", wraps=growing.packed) as packing_spy,
        tree.trainer(rows) as trainer,
    ):
        models = trainer.fit([Trial(tree, (fold,)) for fold in (0, 1)])
        eval_pairs = [
            (models[0], 1),
            (models[1], 0),
            (models[0], -1),
            (models[0].first(1, 1), 1),
        ]
        *scores, empty_fold_score = trainer.score(
            [*eval_pairs, (models[0], 7)], [metric]
        )
        assert scores == [
            pytest.approx(score, rel=1e-12)
            for score in Trainer.score(trainer, eval_pairs, [metric])
        ]
    assert empty_fold_score == {"n_rows": 0, metric: None}
    assert packing_spy.call_count == 1


def test_packed_sample_returns_lowest_hashes_when_hash_range_is_widened(rows):
    expected = (
        rows.filter("kfold = 1")
        .selectExpr("*", "xxhash64(3L, id, label, features) AS key")
        .orderBy("key")
        .head(40)
    )
    features, labels = packing.sample(packing.pack(rows, 3), (1,), n_rows=3000, size=40)
    assert features.tolist() == [row.features for row in expected]
    assert labels.tolist() == [row.label for row in expected]


def test_bin_lookups_share_one_row_major_copy_and_are_independent_of_chunk_size(
    monkeypatch,
):
    blocks, params = make_binned_block(20_000, tried=3, max_depth=2, bootstrap=True)
    with patch.object(
        histograms, "_tested_codes", wraps=histograms._tested_codes
    ) as lookup_spy:
        forest = growing.grow_trees(blocks, params, range(5))
    assert (
        lookup_spy.call_count > 1
        and len({id(call.args[0]) for call in lookup_spy.call_args_list}) == 1
    )
    _, candidates, nodes, row_indices = lookup_args = lookup_spy.call_args.args
    monkeypatch.setattr(histograms, "LOOKUPS_PER_STRETCH", 1000)
    assert np.array_equal(
        histograms._tested_codes(*lookup_args),
        blocks[0][0][candidates[:, nodes], row_indices],
    )
    for tree, refitted_tree in zip(
        forest, growing.grow_trees(blocks, params, range(5)), strict=True
    ):
        assert np.array_equal(tree.outputs, refitted_tree.outputs)


def test_class_labels_use_one_byte_and_gradients_are_computed_only_for_aggregated_rows(
    rows,
):
    binary_df = rows.selectExpr("id", "features", "kfold", "double(is_high) AS label")
    with growing.binned(
        packing.pack(binary_df, 0), 1500, [0] * 4, None, 8, None
    ) as binned_table:
        assert binned_table.blocks.first()[2].itemsize == 1
    blocks, params = make_binned_block(20_000)
    codes, keys, labels, _ = blocks[0]
    residual_fn = Mock(
        wraps=partial(growing._pseudo_residuals, positive=1, class_weights=(1.0, 7 / 3))
    )
    scored_blocks = LocalBlocks(
        [(codes, keys, (labels > 1).astype(np.uint8), np.sin(labels))]
    )
    (tree,) = growing.grow_trees(scored_blocks, params, [1], residual_fn)
    assert sum(len(call.args[0]) for call in residual_fn.call_args_list) < 3 * 20_000
    (targets, weights), (leaf_means, leaf_ids) = residual_fn(
        *scored_blocks[0][2:]
    ), np.unique(tree(codes)[:, 0], return_inverse=True)
    assert_allclose(
        leaf_means,
        np.bincount(leaf_ids, weights * targets) / np.bincount(leaf_ids, weights),
        rtol=0,
        atol=1e-10,
    )


@pytest.mark.parametrize("bootstrap", [False, True])
def test_trees_without_bootstrap_share_histograms_until_splits_diverge(bootstrap):
    blocks, params = make_binned_block(3000, tried=3, max_depth=3, bootstrap=bootstrap)
    with patch.object(
        histograms, "histogram", wraps=histograms.histogram
    ) as histogram_spy:
        forest = growing.grow_trees(blocks, params, range(40))
    calls_per_level = np.bincount(
        [call.args[1].branches.depth for call in histogram_spy.call_args_list]
    ).tolist()
    assert (
        calls_per_level == [40] * 3
        if bootstrap
        else calls_per_level[0] == 1 and calls_per_level[1] <= 8
    )
    for tree_idx, tree in enumerate(forest):
        (standalone,) = growing.grow_trees(blocks, params, [tree_idx])
        assert np.array_equal(tree.branches.feature, standalone.branches.feature)
        assert_allclose(tree.outputs, standalone.outputs, rtol=0, atol=1e-12)


def test_class_counts_are_integers_from_exact_poisson_quantiles():
    blocks, params = make_binned_block(
        5000, tried=3, bootstrap=True, class_weights=(1.0, 1.0)
    )
    poisson_cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    expected = np.searchsorted(poisson_cdf, (np.arange(1 << 16) + 0.5) / (1 << 16))
    sampled_indices, counts = params.sample(
        np.arange(1 << 16, dtype=np.uint32) << 16, np.uint32([0, 1])
    )
    assert np.array_equal(sampled_indices, np.flatnonzero(expected)) and np.array_equal(
        counts, expected[sampled_indices]
    )
    with patch.object(np, "add", wraps=np.add) as add_spy:
        growing.grow_trees(blocks, params, [0])
    assert {call.args[0].dtype for call in add_spy.at.call_args_list} == {
        np.dtype(np.uint32)
    }
