"""Validate queries whose models have a unique solution against NumPy references on the full tables."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldcraft.queries import linear_models as linear
from foldcraft.queries import neighbours, selection
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    HOUSE_NUMERIC_COLUMNS,
    HOUSE_NOMINAL_COLUMNS,
    LOAN_NUMERIC_COLUMNS,
)
from foldcraft.queries.streams import stream_score_listings
from tests.support import (
    QueryResults,
    assert_l1_optimal,
    inverse_distance_weighted_mean,
    indicators,
    logistic,
    brute_force_knn,
    r2,
    read,
    ridge,
    sigmoid,
    standardise,
)

QUERIES = [
    linear.least_squares_fit,
    linear.nonnegative_least_squares,
    linear.ridge_chain_scoring,
    linear.lasso_path,
    linear.elastic_net_fit,
    linear.ridge_cross_validation,
    linear.logistic_binary,
    linear.logistic_multinomial,
    neighbours.knn_classifier,
    neighbours.knn_regressor,
    neighbours.approx_nearest_neighbours,
    selection.recursive_elimination,
    selection.l1_select,
    selection.house_feature_selection,
    stream_score_listings,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return QueryResults(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def houses(data_dir):
    return read(data_dir, "house_train")


@pytest.fixture(scope="module")
def loans(data_dir):
    return read(data_dir, "loan_train")


@pytest.fixture(scope="module")
def complete_cars(data_dir):
    return read(data_dir, "car_train")[[*CAR_NUMERIC_COLUMNS, "price"]].dropna()


def find_correlated_columns(features, threshold: float) -> list[str]:
    return list(
        features.columns[
            (np.tril(features.corr().abs().fillna(0), -1) > threshold).any(axis=1)
        ]
    )


def test_least_squares_with_and_without_intercept(results, houses):
    actual = results.of(linear.least_squares_fit, "has_intercept", "term").coefficient
    features = houses[list(linear.PRICE_FEATURES)].fillna(0)
    for has_intercept, design in {
        True: features.assign(intercept=1.0),
        False: features,
    }.items():
        expected = np.linalg.lstsq(design, houses.saleprice)[0]
        assert_allclose(
            [actual[has_intercept, term] for term in design], expected, rtol=1e-7
        )
    assert len(actual) == 21


def test_nonnegative_least_squares_satisfies_kkt_conditions(results, houses):
    actual = results.of(linear.nonnegative_least_squares, "term").coefficient
    features = houses[list(linear.PRICE_FEATURES)].fillna(0)
    weights = actual[features.columns]
    residuals = houses.saleprice - features @ weights - actual["intercept"]
    neg_gradient = standardise(features).T @ residuals / len(houses)
    assert (weights >= 0).all() and abs(residuals.mean()) < 1e-5
    assert (neg_gradient[weights > 0].abs() < 1e-5).all() and (
        neg_gradient[weights == 0] < 0
    ).all()


def test_saved_ridge_pipeline_predictions_match_reference(results, houses, data_dir):
    numeric_cols = list(HOUSE_NUMERIC_COLUMNS)
    nominal_cols = list(HOUSE_NOMINAL_COLUMNS)

    def build_features(df):
        scaled = standardise(df[numeric_cols].fillna(0), houses[numeric_cols].fillna(0))
        return scaled.join(indicators(df[nominal_cols], houses))

    correlated_cols = find_correlated_columns(build_features(houses), 0.94)
    weights, intercept = ridge(
        build_features(houses).drop(columns=correlated_cols), houses.saleprice, 1.0
    )
    expected = (
        build_features(read(data_dir, "house_test")).drop(columns=correlated_cols)
        @ weights
        + intercept
    )
    assert_allclose(
        results.of(linear.ridge_chain_scoring).saleprice, expected, rtol=1e-8
    )


def test_lasso_path_is_optimal_at_every_penalty(results, houses):
    path = results.of(linear.lasso_path, "alpha", "term").coefficient
    features = standardise(houses[list(HOUSE_NUMERIC_COLUMNS)].fillna(0))
    for alpha in linear.LASSO_PENALTIES:
        weights = path[alpha][features.columns]
        residuals = houses.saleprice - features @ weights - path[alpha, "intercept"]
        assert_l1_optimal(weights, features.T @ residuals / len(houses), alpha, 1e-5)
        assert abs(residuals.mean()) < 1e-5 and weights[features.std() == 0].eq(0).all()


def test_elastic_net_is_optimal(results, complete_cars):
    actual = results.of(linear.elastic_net_fit, "term").coefficient
    features = complete_cars[list(CAR_NUMERIC_COLUMNS)]
    weights = actual[list(CAR_NUMERIC_COLUMNS)]
    residuals = complete_cars.price - features @ weights - actual["intercept"]
    neg_gradient = (features - features.mean()).T @ residuals / len(
        features
    ) - 0.5 * weights
    assert_l1_optimal(weights, neg_gradient, 0.5, 1e-3)
    assert abs(residuals.mean()) < 1e-6


def test_ridge_cross_validation_matches_reference_on_contiguous_folds(
    results, complete_cars
):
    actual = results.of(linear.ridge_cross_validation, "kfold")
    for fold, ids in enumerate(np.array_split(complete_cars.index, 5)):
        validation_df = complete_cars.loc[ids]
        train_df = complete_cars.drop(ids)
        weights, intercept = ridge(
            train_df[list(CAR_NUMERIC_COLUMNS)], train_df.price, 1.0
        )
        predicted = validation_df[list(CAR_NUMERIC_COLUMNS)] @ weights + intercept
        rmse = np.sqrt(np.mean((validation_df.price - predicted) ** 2))
        assert_allclose(
            actual.loc[fold],
            [len(ids), rmse, r2(validation_df.price, predicted), actual.r2.mean()],
            rtol=1e-9,
        )


def test_streaming_predictions_match_ridge_reference(results, data_dir):
    train_df = read(data_dir, "car_train").dropna(subset="price")
    numeric_cols = list(CAR_NUMERIC_COLUMNS)
    weights, intercept = ridge(standardise(train_df[numeric_cols]), train_df.price, 1.0)
    expected = (
        standardise(read(data_dir, "car_test")[numeric_cols], train_df[numeric_cols])
        @ weights
        + intercept
    )
    assert_allclose(
        results.of(stream_score_listings).price, expected, rtol=1e-8, atol=1e-6
    )


def test_binary_logistic_probabilities_match_reference(results, loans, data_dir):
    def build_features(df):
        scaled = standardise(
            df[list(LOAN_NUMERIC_COLUMNS)], loans[list(LOAN_NUMERIC_COLUMNS)]
        )
        return scaled.join(
            indicators(df[["home_ownership", "loan_grade", "prior_default"]], loans)
        )

    *weights, intercept = logistic(build_features(loans), loans.loan_status)
    actual = results.of(linear.logistic_binary)
    expected = sigmoid(
        build_features(read(data_dir, "loan_test")) @ weights + intercept
    )
    assert_allclose(actual.probability, expected, rtol=1e-8)
    assert actual.prediction.tolist() == (actual.probability > 0.5).tolist()


def test_multinomial_logistic_probabilities_match_reference(results, data_dir):
    flowers = read(data_dir, "flowers").dropna(subset="measures")
    flowers = flowers[
        [
            len(values) >= 4 and not np.isnan(values[:4]).any()
            for values in flowers.measures
        ]
    ]
    features = np.stack([values[:4] for values in flowers.measures])
    design = np.column_stack([features - features.mean(axis=0), np.ones(len(flowers))])
    n_train = len(flowers) - len(flowers) // 5
    penalty = np.diag([1.0, 1.0, 1.0, 1.0, 0.0])
    weights = np.zeros((5, 3))
    # Half the Gram matrix is an upper bound on the Hessian of the softmax loss, so each gradient step decreases the loss.
    preconditioner = np.linalg.inv(design[:n_train].T @ design[:n_train] / 2 + penalty)
    prev_weights = weights
    for iteration in range(6000):
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        exp_logits = np.exp(design @ lookahead)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (
            design[:n_train].T @ (probabilities - np.eye(3)[flowers.target])[:n_train]
            + penalty @ lookahead
        )
        prev_weights = weights
        weights = lookahead - preconditioner @ gradient
    actual = results.of(linear.logistic_multinomial)
    assert actual.index.equals(flowers.index[n_train:])
    assert_allclose(actual[["p0", "p1", "p2"]], probabilities[n_train:], atol=1e-3)
    assert (
        actual.prediction.tolist()
        == actual[["p0", "p1", "p2"]].to_numpy().argmax(axis=1).tolist()
    )


def test_knn_classifier_matches_brute_force(results, loans, data_dir):
    feature_cols = list(neighbours.LOAN_FEATURES)
    train_df = loans.dropna(subset=feature_cols)
    test_df = read(data_dir, "loan_test").dropna(subset=feature_cols)
    indices, distances = brute_force_knn(
        test_df[feature_cols], train_df[feature_cols], 5, 2
    )
    actual = results.of(neighbours.knn_classifier)
    assert np.array_equal(
        np.stack(actual.neighbour_ids), train_df.index.to_numpy()[indices]
    )
    assert_allclose(
        actual.probability,
        inverse_distance_weighted_mean(
            train_df.loan_status.to_numpy()[indices], distances
        ),
        atol=1e-12,
    )
    assert actual.prediction.tolist() == (actual.probability.round(9) > 0.5).tolist()


def test_knn_regressor_matches_brute_force(results, houses, data_dir):
    feature_cols = list(neighbours.HOUSE_FEATURES)
    train_df = houses.dropna(subset=feature_cols)
    test_df = read(data_dir, "house_test").dropna(subset=feature_cols)
    indices, distances = brute_force_knn(
        test_df[feature_cols], train_df[feature_cols], 5, 1
    )
    prices = train_df.saleprice.to_numpy()[indices]
    expected = np.column_stack(
        [
            distances[:, -1],
            prices.mean(axis=1),
            inverse_distance_weighted_mean(prices, distances),
        ]
    )
    assert_allclose(results.of(neighbours.knn_regressor), expected)


def test_approximate_nearest_neighbours_have_high_recall(results, houses, data_dir):
    features = houses[list(HOUSE_NUMERIC_COLUMNS)].fillna(0)
    train_df = standardise(features)
    test_df = standardise(
        read(data_dir, "house_test")[features.columns].fillna(0), features
    )
    actual = results.of(neighbours.approx_nearest_neighbours, "id", "place")
    diffs = (
        test_df.to_numpy().repeat(5, axis=0)
        - train_df.loc[actual.neighbour_id].to_numpy()
    )
    assert_allclose(actual.distance, np.linalg.norm(diffs, axis=1), atol=1e-9)
    assert actual.saleprice.tolist() == houses.saleprice[actual.neighbour_id].tolist()
    distances = actual.distance.to_numpy().reshape(-1, 5)
    assert (np.diff(distances) >= 0).all() and actual.groupby(
        "id"
    ).neighbour_id.nunique().eq(5).all()
    assert (
        distances <= brute_force_knn(test_df, train_df, 5, 2)[1][:, -1:] + 1e-9
    ).mean() >= 0.9


def test_recursive_elimination_drops_least_important_feature_first(results, loans):
    features = standardise(loans[list(LOAN_NUMERIC_COLUMNS)])
    expected = dict.fromkeys(features, 1)
    for rank in (5, 4, 3, 2):
        least_important = features.columns[
            np.abs(logistic(features, loans.loan_status)[:-1]).argmin()
        ]
        expected[least_important], features = rank, features.drop(
            columns=least_important
        )
    actual = results.of(selection.recursive_elimination, "feature")
    assert actual.ranking.to_dict() == expected and actual.kept.equals(
        actual.ranking == 1
    )


def test_l1_logistic_weights_are_optimal(results, loans):
    actual = results.of(selection.l1_select, "feature")
    features = standardise(loans[actual.index])
    intercept = 0.0
    for _ in range(200):
        residuals = loans.loan_status - sigmoid(features @ actual.weight + intercept)
        intercept += 4 * residuals.mean()
    assert_l1_optimal(actual.weight, features.T @ residuals, 1.0, 1e-4)
    assert set(actual.index[actual.kept]) == set(actual.weight.abs().nlargest(4).index)


def test_feature_selection_drops_features_at_expected_stage(results, houses):
    features = houses.select_dtypes("number").drop(columns="saleprice").fillna(0)
    expected = dict.fromkeys(features) | dict.fromkeys(
        features.columns[features.var(ddof=0) <= 0.1], "variance"
    )
    features = features[[name for name in features if not expected[name]]]
    expected |= dict.fromkeys(find_correlated_columns(features, 0.9), "correlation")
    features = standardise(features[[name for name in features if not expected[name]]])
    r_squared = features.corrwith(houses.saleprice) ** 2
    for _ in range(len(r_squared) - len(r_squared) // 2):
        gram, xty = (
            features.T.to_numpy() @ np.asarray(operand) / len(houses)
            for operand in (features, houses.saleprice)
        )
        weights = np.zeros(len(xty))
        for i in [*range(len(xty))] * 500:
            unpenalised = xty[i] - gram[i] @ weights + weights[i]
            weights[i] = np.sign(unpenalised) * max(abs(unpenalised) - 1, 0)
        least_important = features.columns[np.abs(weights).argmin()]
        expected[least_important], features = "rfe", features.drop(
            columns=least_important
        )
    actual = results.of(selection.house_feature_selection, "feature")
    assert actual.dropped_by.to_dict() == expected
    assert_allclose(
        actual.f_score.dropna(),
        ((len(houses) - 2) * r_squared / (1 - r_squared)).sort_index(),
        rtol=1e-7,
    )
