from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from foldcraft.models import logistic as logistic_module
from foldcraft.models import newton
from foldcraft.models.base import CLASSIFICATION, REGRESSION, Trial
from foldcraft.models.linear import LeastSquares, Ridge
from foldcraft.models.logistic import Logistic
from foldcraft.models.network import NetworkLayout, NeuralNetwork
from foldcraft.models.quadratic import minimise_quadratic
from foldcraft.models.recipe import ModelBundle
from foldcraft.models.registry import MODEL_ALIASES, MODEL_FAMILIES, get_model_family
from foldcraft.models.svm import SupportVectorMachine
from foldcraft.models.trees import GradientBoosting, RandomForest, DecisionTree
from foldcraft.operators.frames import with_features
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.runtime import map_concurrently
from foldcraft.sources.bundles import load_model, save_model
from tests.support import (
    assert_l1_optimal,
    by_id,
    make_labelled_df,
    reference_svm_margins,
    logistic,
    get_executed_plan,
    r2,
    ridge,
)

RNG = np.random.default_rng(3)
FEATURES = RNG.normal(size=(900, 3))
REGRESSION_TARGETS = (
    50 + 20 * FEATURES[:, 0] - 10 * FEATURES[:, 1] + RNG.normal(size=900)
)
MULTICLASS_LABELS = np.array(["low", "mid", "top"])[
    np.digitize(REGRESSION_TARGETS, [40, 60])
]
BINARY_LABELS = (REGRESSION_TARGETS + 15 * RNG.normal(size=900) > 60).astype(int)
# Hyperparameters that keep training fast for every learner on the 900 rows above.
FAST_PARAMS = {
    "trees": 8,
    "rounds": 3,
    "max_depth": 5,
    "passes": 6,
    "batch_size": 16,
    "alpha": 0.01,
}


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    l1=st.sampled_from([0.0, 1e-3, 1.0, 30.0]),
    nonnegative=st.booleans(),
)
def test_quadratic_solver_is_optimal_with_collinear_features(seed, l1, nonnegative):
    rng = np.random.default_rng(seed)
    a, b, c, d = rng.normal(size=(4, rng.integers(3, 40)))
    design = np.column_stack([a, b, c, d, a, b - 2 * c, 0 * a, 100 * d + a**2])
    gram = design.T @ design
    xty = design.T @ rng.normal(a)
    weights = minimise_quadratic(gram, xty, l1, nonnegative)
    neg_gradient = xty - gram @ weights
    if nonnegative:
        assert (weights >= 0).all()
        neg_gradient = np.where(weights == 0, neg_gradient.clip(min=0), neg_gradient)
    assert_l1_optimal(weights, neg_gradient, l1, 1e-4)


def test_ridge_is_accurate_for_features_with_large_mean(spark):
    model = Ridge(alpha=5.0).fit(
        make_labelled_df(spark, FEATURES + 1e7, REGRESSION_TARGETS)
    )
    assert_allclose(
        model.weights, ridge(FEATURES, REGRESSION_TARGETS, 5.0)[0], rtol=1e-6
    )


def test_scores_from_moments_match_scores_from_predictions(spark):
    df = make_labelled_df(spark, FEATURES, REGRESSION_TARGETS).withColumn(
        "kfold", expr("int(id % 2)")
    )
    with LeastSquares().trainer(df) as trainer:
        model = trainer.fit_one(Trial(LeastSquares(), folds=(0,), columns=(2, 0)))
        (moment_scores,) = trainer.score([(model, 1)], ["r2", "mse"])
        (prediction_scores,) = trainer.score([(model, 1)], ["r2", "mse", "mae"])
    assert moment_scores | {"mae": prediction_scores["mae"]} == pytest.approx(
        prediction_scores
    )


@pytest.mark.parametrize("solver, tolerance", [("newton", 1e-8), ("lbfgs", 1e-6)])
def test_logistic_weights_are_optimal(spark, solver, tolerance):
    model = Logistic(c=0.1, solver=solver).fit(
        make_labelled_df(spark, FEATURES, BINARY_LABELS, "int")
    )
    assert_allclose(
        model.weights[0], logistic(FEATURES, BINARY_LABELS, 0.1), atol=tolerance
    )


def test_newton_solver_has_no_fallback_and_returns_only_evaluated_weights(
    spark, monkeypatch
):
    df = make_labelled_df(spark, FEATURES, BINARY_LABELS, "int")
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.warns(UserWarning, match="had not converged"):
        assert not Logistic().fit(df).weights.any()
    monkeypatch.setattr(logistic_module, "MAX_NEWTON_WEIGHTS", 3)
    with pytest.raises(ValueError, match="set solver to lbfgs"):
        Logistic().fit(df)


def test_filtering_on_prediction_does_not_duplicate_model_expression(spark):
    df = with_features(
        spark.range(90).selectExpr("id", "sin(id) AS x", "id % 3 AS label"), ["x"]
    )
    scored_df = Logistic().fit(df).transform(df)
    assert (
        get_executed_plan(scored_df.filter("prediction = 1")).count("SIN(")
        == get_executed_plan(scored_df).count("SIN(")
        == 1
    )


def test_logistic_converges_on_separable_data_at_any_scale(spark):
    df = make_labelled_df(
        spark, FEATURES * [1e5, 1e-3, 0], FEATURES[:, 0] > 0, "boolean"
    )
    assert (
        by_id(Logistic().fit(df).transform(df), "prediction")
        == (FEATURES[:, 0] > 0).tolist()
    )


@pytest.mark.parametrize("activation, outputs", [("relu", 1), ("tanh", 3)])
def test_network_gradients_match_finite_differences(activation, outputs):
    layout = NetworkLayout([3, 5, 4, outputs], activation)
    weights = layout.initial_weights(1).astype(float)
    targets = np.eye(3)[[0, 1, 2, 1], :outputs]

    def compute_loss(params: np.ndarray) -> float:
        return layout.loss_and_gradient(layout.layers(params), FEATURES[:4], targets)[0]

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert_allclose(
        layout.loss_and_gradient(layout.layers(weights), FEATURES[:4], targets)[1],
        numerical_gradient,
        atol=1e-6,
    )


@pytest.mark.parametrize("task", [REGRESSION, CLASSIFICATION])
def test_every_model_family_learns_synthetic_signal_and_round_trips(
    spark, tmp_path, task
):
    df = (
        make_labelled_df(spark, FEATURES, REGRESSION_TARGETS)
        if task == REGRESSION
        else make_labelled_df(spark, FEATURES, MULTICLASS_LABELS, "string")
    )

    def compute_holdout_score(name: str) -> float:
        params = {
            key: value
            for key, value in FAST_PARAMS.items()
            if hasattr(MODEL_FAMILIES[name].learner, key)
        }
        model = get_model_family(name, task, **params).learner.fit(
            df.filter("id < 700")
        )
        save_model(spark, model, f"{tmp_path}/{name}")
        holdout_df = df.filter("id >= 700").drop("label")
        predictions = by_id(model.transform(holdout_df), "prediction")
        assert by_id(
            load_model(spark, f"{tmp_path}/{name}").transform(holdout_df), "prediction"
        ) == pytest.approx(predictions)
        return (
            r2(REGRESSION_TARGETS[700:], predictions)
            if task == REGRESSION
            else np.mean(MULTICLASS_LABELS[700:] == predictions)
        )

    names = [name for name, family in MODEL_FAMILIES.items() if task in family.tasks]
    scores = dict(zip(names, map_concurrently(spark, compute_holdout_score, names)))
    assert {name: score for name, score in scores.items() if score < 0.75} == {}


def test_only_nonlinear_kernels_learn_circular_boundary(spark):
    is_outside = np.hypot(FEATURES[:, 0], FEATURES[:, 1]) > 1.2
    df = make_labelled_df(spark, FEATURES, is_outside, "boolean")

    def compute_accuracy(kernel: str) -> float:
        model = SupportVectorMachine(task=CLASSIFICATION, kernel=kernel, degree=2).fit(
            df.filter("id < 700")
        )
        return np.mean(
            by_id(model.transform(df.filter("id >= 700")), "prediction")
            == is_outside[700:]
        )

    linear_accuracy, rbf_accuracy, poly_accuracy = map_concurrently(
        spark, compute_accuracy, ["linear", "rbf", "poly"]
    )
    assert linear_accuracy < 0.7 and min(rbf_accuracy, poly_accuracy) > 0.9


def test_forest_is_independent_of_row_order_and_scores_in_session_with_observation(
    spark,
):
    spark.range(1).observe(Observation(), count("id")).collect()
    df = make_labelled_df(spark, FEATURES, BINARY_LABELS, "int")
    forest = RandomForest(task=CLASSIFICATION, trees=51, max_depth=2)
    models = [forest.fit(df), forest.fit(df.repartition(5))]
    assert [submodel.getNumTrees for submodel in models[0].models] == [26, 25]
    assert by_id(models[0].transform(df), "probability") == by_id(
        models[1].transform(df), "probability"
    )


@pytest.mark.parametrize(
    ("learner", "smaller"),
    [
        (
            GradientBoosting(rounds=4, max_depth=2, row_share=0.8, feature_share=0.7),
            {"rounds": 2},
        ),
        (GradientBoosting(task=CLASSIFICATION, rounds=3, max_depth=2), {"rounds": 2}),
        (RandomForest(trees=50, max_depth=2), {"trees": 25}),
    ],
)
def test_truncated_ensemble_matches_standalone_fit(spark, tmp_path, learner, smaller):
    is_classifier = learner.task == CLASSIFICATION
    df = (
        make_labelled_df(spark, FEATURES, MULTICLASS_LABELS, "string")
        if is_classifier
        else make_labelled_df(spark, FEATURES, REGRESSION_TARGETS)
    )
    trials = [Trial(learner.with_settings(**smaller)), Trial(learner)]
    with learner.trainer(df) as trainer:
        standalone = trainer.fit_one(trials[0])
        with patch.object(trainer, "fit_one", wraps=trainer.fit_one) as fit_one_spy:
            truncated, full = trainer.fit(trials)
    fit_one_spy.assert_called_once_with(trials[1])
    save_model(spark, truncated, str(tmp_path))

    def predict(model) -> list:
        return by_id(
            model.transform(df), "probabilities" if is_classifier else "prediction"
        )

    assert (
        predict(standalone)
        == predict(truncated)
        == predict(load_model(spark, str(tmp_path)))
        != predict(full)
    )


def test_network_trains_on_all_rows_with_requested_batch_size(spark):
    df = with_features(
        spark.range(25_001).selectExpr("id", "sin(id) AS x", "cos(id) AS label"), ["x"]
    )
    model = NeuralNetwork(hidden=[2], passes=2, batch_size=30, partitions=1).fit(df)
    assert (model.passes, model.rows_per_pass, model.steps) == (2, 25_001, 2 * 834)


def test_models_are_independent_of_cluster_size(spark, monkeypatch):
    df = with_features(
        spark.range(20_000).selectExpr("id", "sin(id) AS x", "sin(2 * id) AS label"),
        ["x"],
    )
    learners = [
        RandomForest(trees=50, max_depth=2),
        NeuralNetwork(hidden=[3], passes=2),
    ]
    predictions = []
    for parallelism in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        models = map_concurrently(spark, lambda learner: learner.fit(df), learners)
        predictions.append(
            [
                by_id(model.transform(df.filter("id < 50")), "prediction")
                for model in models
            ]
        )
    assert_allclose(*predictions, rtol=1e-9)


def test_trees_handle_unseen_categories_consistently_in_validation_and_serving(
    spark, tmp_path
):
    kind_expr = "IF(id < 160, string(id % 8), 'new') AS kind"
    df = spark.range(200).selectExpr(
        "id", kind_expr, "int(id >= 160) AS kfold", "IF(kind = '3', 100D, 0D) AS label"
    )
    preprocessor = Preprocessor.for_table(df, ["id", "kfold", "label"], "label").fit(
        df.filter("kfold = 0")
    )
    with DecisionTree().trainer(preprocessor.transform(df)) as trainer:
        model = trainer.fit_one(Trial(DecisionTree(), (0,)))
        (validation_scores,) = trainer.score([(model, 1)], ["mae"])
    save_model(spark, ModelBundle(preprocessor, model, DecisionTree()), str(tmp_path))
    served_predictions = by_id(
        load_model(spark, str(tmp_path)).transform(df.filter("kfold = 1")), "prediction"
    )
    assert np.abs(served_predictions).mean() == validation_scores["mae"]


def test_svm_margins_match_exact_hinge_loss_solution(spark):
    points = FEATURES[:300]
    signed_labels = 2.0 * BINARY_LABELS[:300] - 1
    df = make_labelled_df(spark, points, BINARY_LABELS[:300], "int")
    model = SupportVectorMachine(task=CLASSIFICATION, landmarks=40).fit(df)
    assert_allclose(
        by_id(model.transform(df), "margin"),
        reference_svm_margins(model.kernel_map(points), signed_labels),
        atol=0.05,
    )


def test_fit_requires_labelled_rows_and_two_classes(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        Ridge().fit(make_labelled_df(spark, FEATURES[:2], [np.nan, np.nan]))
    with pytest.raises(ValueError, match="at least two classes"):
        Logistic().fit(make_labelled_df(spark, FEATURES[:2], [1, 1], "int"))


def test_aliases_resolve_model_family_and_task():
    assert set(MODEL_ALIASES.values()) == set(MODEL_FAMILIES)
    presets = [
        get_model_family(name).learner
        for name in ("XGBRegressor", "LGBMClassifier", "CatBoostClassifier")
    ]
    assert [
        (preset.task, preset.rounds, preset.max_depth, preset.balanced)
        for preset in presets
    ] == [
        (REGRESSION, 100, 5, False),
        (CLASSIFICATION, 100, 7, False),
        (CLASSIFICATION, 1000, 6, True),
    ]
    assert get_model_family("SVR").learner.task == REGRESSION
    assert list(get_model_family("elastic_net", alpha=2.0).space) == ["l1_ratio"]


@pytest.mark.parametrize(
    "name, options, message",
    [
        ("tea_leaves", {}, "Unknown model"),
        ("forest", {}, "Name the task"),
        ("Ridge", {"task": CLASSIFICATION}, "cannot do"),
        ("LGBMRegressor", {"num_leaves": 31}, "no setting num_leaves"),
        ("SVC", {"kernel": "sigmoid"}, "Unknown kernel"),
    ],
)
def test_registry_rejects_invalid_model_config(name, options, message):
    with pytest.raises(ValueError, match=message):
        get_model_family(name, **options)
