"""Tests that training reuses computation and bounds memory usage without changing the fitted models."""

from __future__ import annotations

import time
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.regression import DecisionTreeRegressor

from foldcraft.models import blocks, newton, svm, trees
from foldcraft.models.base import CLASSIFICATION, Trial
from foldcraft.models.logistic import Logistic
from foldcraft.models.registry import get_model_family
from foldcraft.operators import vocabulary
from foldcraft.operators.batches import as_lists
from foldcraft.operators.frames import with_features
from foldcraft.queries.held_out_models import _predict_holdout
from foldcraft.runtime import WeightedSemaphore, map_concurrently
from tests.support import by_id, make_labelled_df, logistic


def make_regression_df(spark, n_rows: int = 400):
    df = spark.range(n_rows).selectExpr(
        "id", "sin(id) AS x", "cos(3 * id) AS y", "sin(5 * id) AS z"
    )
    return with_features(
        df.selectExpr("*", "x + y * z AS label", "int(id % 2) AS kfold"),
        ["x", "y", "z"],
    )


def track_concurrent_calls(monkeypatch, target, name: str) -> list[int]:
    """Patch a function and return a list that records the number of active calls as each call starts."""
    original = getattr(target, name)
    active_calls = []
    concurrency_counts = []

    def wrapper(*args):
        active_calls.append(None)
        concurrency_counts.append(len(active_calls))
        time.sleep(0.5)
        result = original(*args)
        active_calls.pop()
        return result

    monkeypatch.setattr(target, name, wrapper)
    return concurrency_counts


def test_fits_across_trainers_run_sequentially_when_data_exceeds_storage_memory(
    spark, monkeypatch
):
    monkeypatch.setattr(trees, "storage_bytes", lambda spark: 1000)
    concurrency_counts = track_concurrent_calls(
        monkeypatch, DecisionTreeRegressor, "fit"
    )
    map_concurrently(
        spark,
        lambda depth: trees.DecisionTree(max_depth=depth).fit(
            make_regression_df(spark)
        ),
        [1, 2, 3],
    )
    assert concurrency_counts == [1, 1, 1]


def test_weighted_semaphore_allows_multiple_holders_and_releases_on_error():
    semaphore = WeightedSemaphore()
    with pytest.raises(LookupError), semaphore.holding(0.5), semaphore.holding(0.5):
        raise LookupError
    assert not semaphore._held


def test_trials_with_same_features_slice_once_and_match_individual_fits(spark):
    df = make_regression_df(spark)
    trials = [
        Trial(
            trees.GradientBoosting(rounds=2, max_depth=2, learning_rate=rate),
            (0,),
            (2, 0),
        )
        for rate in (0.1, 0.5)
    ]
    with trials[0].learner.trainer(df) as trainer:
        individual_model = trainer.fit_one(trials[1])
        with patch.object(
            trees, "VectorSlicer", wraps=trees.VectorSlicer
        ) as slicer_spy:
            _, batched_model = trainer.fit(trials)
    assert slicer_spy.call_count == 1
    assert by_id(batched_model.transform(df), "prediction") == by_id(
        individual_model.transform(df), "prediction"
    )


def test_default_random_forest_checkpoint_interval_exceeds_tree_depth():
    for member in trees.RandomForest().members(classes=1):
        assert (
            member.estimator.getCheckpointInterval()
            > member.estimator.getMaxDepth() + 1
        )


@pytest.mark.parametrize("kernel", svm.KERNELS)
def test_hinge_derivatives_from_near_margin_rows_match_full_computation(kernel):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(700, 3))
    labels = rng.integers(0, 2, 700)
    kernel_map = svm.KernelMap.through(features[:20], kernel, 0.3, 3)
    mapped_features = kernel_map(features)
    loss = partial(svm._hinge_loss, positive=1, rounding=0.15)
    points = [
        (loss, scale * rng.normal(size=(1, mapped_features.shape[1] + 1)))
        for scale in (0, 1)
    ]
    derivatives = svm._hinge_derivatives(
        features, labels, points, kernel_map, floor=0.0
    )
    for actual_sums, expected_sums in zip(
        derivatives,
        newton._linear_derivatives(mapped_features, labels, points),
        strict=True,
    ):
        for actual, expected in zip(actual_sums, expected_sums):
            assert_allclose(actual, expected, atol=1e-7)


def test_svm_trials_share_data_passes_and_match_individual_fits(spark, monkeypatch):
    monkeypatch.setattr(svm, "ROUNDINGS", (0.5,))
    learner = svm.SupportVectorMachine(landmarks=8)
    with learner.trainer(make_regression_df(spark)) as trainer, patch.object(
        svm, "minimise", wraps=svm.minimise
    ) as minimise_spy:
        individual_model = trainer.fit_one(Trial(learner, (1,)))
        _, batched_model = trainer.fit([Trial(learner, (0,)), Trial(learner, (1,))])
    assert minimise_spy.call_count == 2
    assert_allclose(batched_model.weights, individual_model.weights, atol=1e-12)


@pytest.mark.filterwarnings("error:.*had not converged")
def test_svm_converges_on_large_separable_dataset(spark, monkeypatch):
    monkeypatch.setattr(svm, "ROUNDINGS", (0.5,))
    monkeypatch.setattr(newton, "MAX_PASSES", 50)
    df = spark.range(200_000).selectExpr(
        "id", "4 * (id % 2) + sin(id) AS x", "cos(id) AS y", "id % 2 AS label"
    )
    model = svm.SupportVectorMachine(task=CLASSIFICATION, kernel="linear").fit(
        with_features(df, ["x", "y"])
    )
    assert_allclose(model.weights, [[1.5, 0, -3]], atol=0.05)


def test_large_hessians_are_aggregated_before_collect(spark, monkeypatch):
    features = np.random.default_rng(4).normal(size=(200, 300))
    labels = (features[:, 0] > 0).astype(int)
    learner = Logistic(c=0.001, partitions=4)
    train_df = make_labelled_df(spark, features, labels, "int")
    collected_row_counts = []
    original_collect = type(train_df).collect

    def collect_and_count(df) -> list:
        rows = original_collect(df)
        collected_row_counts.append(len(rows))
        return rows

    with learner.trainer(train_df) as trainer:
        monkeypatch.setattr(type(train_df), "collect", collect_and_count)
        model = trainer.fit_one(Trial(learner))
    assert set(collected_row_counts) == {1}
    assert_allclose(model.weights[0], logistic(features, labels, 0.001), atol=1e-8)


def test_holdout_of_id_sorted_table_is_scored_across_all_partitions(spark):
    df = spark.range(0, 1000, numPartitions=5).selectExpr(
        "id", "sin(id) AS x", "cos(id) AS label"
    )
    scored_df = _predict_holdout(df, get_model_family("ridge")).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    assert by_id(scored_df, "id") == list(range(800, 1000))
    assert len(set(by_id(scored_df, "task"))) == 5


def test_multiclass_log_loss_uses_column_major_arrays():
    rng = np.random.default_rng(8)
    features = rng.normal(size=(50, 4))
    labels = rng.integers(0, 3, 50)
    weights = rng.normal(size=(3, 5))

    def loss(margins: np.ndarray, labels: np.ndarray) -> tuple:
        total_loss, gradients, curvature = newton.log_loss(
            margins, labels, np.arange(3)
        )
        assert margins.flags.f_contiguous and gradients.flags.f_contiguous
        return total_loss, gradients, curvature

    ((total_loss, _, _),) = newton._linear_derivatives(
        features, labels, [(loss, weights)]
    )
    exp_logits = np.exp(features @ weights[:, :-1].T + weights[:, -1])
    assert total_loss == pytest.approx(
        -np.log(exp_logits[np.arange(50), labels] / exp_logits.sum(axis=1)).sum()
    )


@pytest.mark.parametrize("odd_values", [[], [0.5, 128, -129, 1e300, np.inf, np.nan]])
def test_indicator_block_packing_is_compact_and_lossless(odd_values):
    block = np.random.default_rng(1).integers(-1, 2, (500, 60)).astype(float)
    block[3, : len(odd_values)] = odd_values
    (packed,) = blocks._pack_blocks([pa.record_batch({"values": as_lists(block)})])
    (unpacked,) = blocks._unpack_blocks([packed], 58)
    assert packed.nbytes < block.nbytes / 4
    assert np.array_equal(unpacked, block, equal_nan=True)
