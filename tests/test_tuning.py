from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import expr

from foldcraft.models.base import CLASSIFICATION, REGRESSION
from foldcraft.models.estimators import SparkEstimator
from foldcraft.models.knn import NearestNeighbours
from foldcraft.models.linear import Lasso, Ridge
from foldcraft.models.logistic import Logistic
from foldcraft.models.recipe import Recipe
from foldcraft.models.selection import (
    FeatureSelector,
    rank_by_score,
    select_by_importance,
    univariate_scores,
)
from foldcraft.models.spaces import LogUniform, sample_candidates
from foldcraft.models.tuning import (
    SearchResult,
    cross_validate,
    predict_out_of_fold,
    random_search,
    search_recipe,
    split_for_tuning,
    tune,
)
from foldcraft.operators.folds import split_fold
from foldcraft.operators.frames import with_features
from foldcraft.operators.metrics import Scorer, evaluate
from foldcraft.operators.preprocessing import Preprocessor
from tests.support import by_id, make_df

NUMERIC_COLUMNS = ["flat", "strong", "twin", "weak", "noise", "hum"]


@pytest.fixture(scope="module")
def table(spark):
    strong, weak, noise, extra_noise, error = np.random.default_rng(4).normal(
        size=(5, 400)
    )
    amount = 30 * strong + 10 * weak + 5 * error
    numeric_features = [
        noise / 100,
        strong,
        strong + extra_noise / 10,
        weak,
        noise,
        extra_noise,
    ]
    columns = [range(400), *numeric_features, list("abcd") * 100, amount, amount > 0]
    schema = f"id int, {', '.join(f'{name} double' for name in NUMERIC_COLUMNS)}, kind string, amount double, high boolean"
    return make_df(
        spark, zip(*(np.asarray(values).tolist() for values in columns)), schema
    )


def test_finite_search_space_is_sampled_without_replacement():
    candidates = sample_candidates({"a": [1, 2], "b": range(3)}, 10, seed=1)
    assert sorted(tuple(candidate.values()) for candidate in candidates) == [
        (a, b) for a in (1, 2) for b in range(3)
    ]
    assert sample_candidates({}, 10, seed=1) == [{}]


def test_distribution_sampling_is_deterministic_per_seed():
    search_space = {"c": LogUniform(0.001, 1000)}
    candidates = sample_candidates(search_space, 400, seed=1)
    assert (
        candidates
        == sample_candidates(search_space, 400, seed=1)
        != sample_candidates(search_space, 400, seed=2)
    )
    assert 0.3 < np.median([candidate["c"] for candidate in candidates]) < 3


def test_search_respects_metric_direction_and_picks_first_candidate_on_ties():
    scores = [[2.0, 2.0], [1.0, 1.0], [1.0, 3.0]]
    custom_scorers = [
        Scorer.of("own", "avg(predicted)", larger_is_better)
        for larger_is_better in (True, False)
    ]
    assert [
        SearchResult([{}] * 3, metric, scores).best
        for metric in ("r2", "rmse", *custom_scorers)
    ] == [0, 1, 0, 1]


def test_fold_with_undefined_score_is_excluded_for_all_candidates():
    with pytest.warns(UserWarning, match=r"undefined on folds \[1\]"):
        assert SearchResult(
            [{}] * 2, "rmse", [[2.0, None], [1.0, 9.0]]
        ).mean_scores == [2.0, 1.0]


def test_mllib_estimator_is_tuned_by_native_params_without_mutation(table):
    df = with_features(table, ["strong", "weak"]).withColumn("kfold", expr("id % 2"))
    regressor = SparkEstimator(estimator=LinearRegression(), label="amount")
    with regressor.trainer(df) as trainer:
        max_error_scorer = Scorer.of(
            "worst_error", "max(abs(actual - predicted))", larger_is_better=False
        )
        assert random_search(
            trainer, {"regParam": [1e3, 0.01]}, 2, 2, max_error_scorer
        ).best_settings == {"regParam": 0.01}
    assert not regressor.estimator.isSet("regParam") and not regressor.estimator.isSet(
        "featuresCol"
    )
    classifier = SparkEstimator(
        estimator=LinearSVC(maxIter=5), task=CLASSIFICATION, label="high"
    )
    assert (
        evaluate(classifier.fit(df).transform(df), ["accuracy"], "high")
        .first()
        .accuracy
        > 0.9
    )
    with pytest.raises(ValueError, match="no setting depth"):
        regressor.with_settings(depth=1)


def test_out_of_fold_predictions_have_no_label_leakage(table):
    df = with_features(table, ["weak", "noise"]).withColumn("kfold", expr("id % 3"))
    flipped_df = df.withColumn("high", expr("high <> (kfold = 0)"))
    before, after = (
        by_id(predict_out_of_fold(Logistic(label="high"), input_df, 3), "probability")
        for input_df in (df, flipped_df)
    )
    assert before[0::3] == after[0::3] and before[1::3] != after[1::3]


def test_holdout_labels_do_not_affect_search_or_fitted_model(table):
    learner = Ridge(label="amount")
    df = split_for_tuning(with_features(table, NUMERIC_COLUMNS), learner, folds=3)
    results = []
    for input_df in (df, df.withColumn("amount", expr("IF(kfold = -1, 1e6, amount)"))):
        with learner.trainer(input_df) as trainer:
            results.append(tune(trainer, {"alpha": [1e5, 0.1]}, folds=3))
    baseline, corrupted = results
    assert baseline.search == corrupted.search and baseline.search.best_settings == {
        "alpha": 0.1
    }
    assert (
        baseline.model.intercept == corrupted.model.intercept
        and baseline.holdout["rmse"] < 7 < corrupted.holdout["rmse"]
    )
    with pytest.raises(ValueError, match="Unknown tuning method"):
        tune(trainer, {}, method="annealing")
    with pytest.raises(ValueError, match="no metric for regression"):
        tune(trainer, {}, metric="accuracy")


def test_recipe_search_scores_match_individual_fits(table):
    recipe = Recipe(
        Preprocessor.for_table(table, ["id", "amount"]), Ridge(label="amount")
    )
    df = table.withColumn("kfold", expr("int(id % 5 < 2)"))
    search = search_recipe(
        recipe,
        df,
        {"max_one_hot": [3, 4], "max_correlation": [0.05, None]},
        4,
        2,
        "mae",
    )
    for candidate, scores in zip(search.candidates, search.fold_scores):
        train_df, validation_df = split_fold(df, 1)
        scored_df = (
            recipe.with_settings(**candidate).fit(train_df).transform(validation_df)
        )
        assert evaluate(scored_df, ["mae"], "amount").first().mae == pytest.approx(
            scores[1]
        )
    with pytest.raises(ValueError, match="no setting depth"):
        search_recipe(recipe, df, {"depth": [1]}, 1, 2, "mae")


def test_knn_scores_from_shared_join_match_individual_cross_validation(table):
    learner = NearestNeighbours(label="amount")
    df = with_features(table, ["strong", "weak"]).withColumn("kfold", expr("id % 2"))
    with learner.trainer(df) as trainer:
        search = random_search(trainer, {"k": [2, 9]}, draws=2, folds=2)
    individual_scores = cross_validate(learner.with_settings(k=2), df, ["r2"], folds=2)
    assert search.fold_scores[0] == pytest.approx(
        [fold_metrics["r2"] for fold_metrics in individual_scores]
    )


def test_each_selection_method_drops_expected_features(table):
    selection = FeatureSelector(
        NUMERIC_COLUMNS, "amount", REGRESSION, learner=Ridge()
    ).fit(table)
    expected = dict(
        zip(
            NUMERIC_COLUMNS,
            ["variance", None, "correlation", "importance", "rfe", "rfe"],
        )
    )
    assert (
        selection.dropped_by == expected
        and list(selection.importances) == NUMERIC_COLUMNS
    )
    selected_pdf = selection.transform(table).toPandas()
    assert list(selected_pdf) == ["id", "strong"] and selected_pdf.strong.std(
        ddof=0
    ) == pytest.approx(1)


@pytest.mark.parametrize("method", ["univariate", "rfe", "importance", "lasso"])
def test_selection_methods_keep_requested_number_of_features(table, method):
    selector = FeatureSelector(
        ["noise", "weak", "strong"],
        "amount",
        REGRESSION,
        [method],
        keep=2,
        learner=Lasso(),
    )
    assert selector.fit(table).kept == ["weak", "strong"]


def test_chi_squared_falls_back_to_anova_on_negative_values(spark):
    df = make_df(
        spark,
        [(0, 0, -1), (0, 9000, 1), (1, 9000, 1), (1, 90000, 1)],
        "y int, large int, signed int",
    )
    assert univariate_scores(df, ["large"], "y", CLASSIFICATION)[0] == "chi2"
    assert (
        univariate_scores(df, ["large", "signed"], "y", CLASSIFICATION)[0] == "anova_f"
    )


def test_feature_ranking_and_selection_tie_breaking():
    assert rank_by_score({"a": 1.0, "b": None, "c": 1.0, "d": 0.0}) == [
        "c",
        "a",
        "d",
        "b",
    ]
    assert select_by_importance({"a": 0.1, "b": 0.1, "c": 0.1}, at_most=2) == ["a", "b"]
