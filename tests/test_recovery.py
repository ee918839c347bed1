"""Tests that results are unchanged by task retries, cache eviction and checkpoint cleanup."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark import TaskContext

from foldcraft.models.base import Trial
from foldcraft.models.linear import Ridge
from foldcraft.models.network import NeuralNetwork
from foldcraft.models.recipe import Recipe
from foldcraft.models.trees import DecisionTree
from foldcraft.operators.folds import kfold, split_fold
from foldcraft.operators.frames import with_features
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.runtime import materialize, materialized
from tests.support import by_id


def make_listings_df(spark):
    return spark.range(0, 1200, numPartitions=2).selectExpr(
        "id", "string(id % 300) AS seller", "sin(id) AS price"
    )


def test_folds_encodings_and_weights_are_unchanged_by_task_retries(spark):
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().partitionId() == TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up loss of this task")

    def fit_predict(df) -> list[float]:
        recipe = Recipe(
            Preprocessor.for_table(df, ["id", "price"]), Ridge(label="price")
        )
        train_df, _ = split_fold(kfold(df, 3, seed=1), 0)
        return by_id(recipe.fit(train_df).transform(df), "prediction")

    listings_df = make_listings_df(spark)
    assert_allclose(
        fit_predict(listings_df.mapInArrow(fail_first_attempt, listings_df.schema)),
        fit_predict(listings_df),
        atol=1e-12,
    )


def test_training_is_deterministic_after_cache_is_cleared(spark):
    network = NeuralNetwork(label="price", hidden=[4], passes=2, dropout=0.5)
    with network.trainer(with_features(make_listings_df(spark), ["price"])) as trainer:
        baseline_model = trainer.fit_one(Trial(network))
        spark.catalog.clearCache()
        assert (
            trainer.fit_one(Trial(network)).weights.tolist()
            == baseline_model.weights.tolist()
        )


def list_checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def test_materialized_removes_only_its_own_checkpoint_on_error(spark):
    checkpointed_df = materialize(make_listings_df(spark))
    initial_checkpoints = list_checkpoints(spark)
    with pytest.raises(LookupError), materialized(checkpointed_df):
        assert len(list_checkpoints(spark) - initial_checkpoints) == 1
        raise LookupError
    assert (
        list_checkpoints(spark) == initial_checkpoints
        and checkpointed_df.count() == 1200
    )


@pytest.mark.parametrize(
    "learner",
    [
        DecisionTree(label="price", max_depth=2),
        NeuralNetwork(label="price", hidden=[4], passes=1),
    ],
)
def test_models_remain_usable_after_trainer_checkpoint_cleanup(spark, learner):
    df = materialize(with_features(make_listings_df(spark), ["price"]))
    initial_checkpoints = list_checkpoints(spark)
    with learner.trainer(df) as trainer:
        model = trainer.fit_one(Trial(learner))
        expected = by_id(model.transform(df), "prediction")
        assert list_checkpoints(spark) > initial_checkpoints
    assert list_checkpoints(spark) == initial_checkpoints
    assert by_id(model.transform(df), "prediction") == expected
