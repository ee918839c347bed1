"""Queries for linear and logistic regression models, whose optimum is determined by the data."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import Trial
from foldcraft.models.linear import ElasticNet, Lasso, LeastSquares, LinearModel, Ridge
from foldcraft.models.logistic import Logistic
from foldcraft.models.recipe import Recipe
from foldcraft.models.tuning import cross_validate
from foldcraft.operators.encoding import CategoricalEncoder
from foldcraft.operators.folds import holdout, kfold, split_fold
from foldcraft.operators.frames import numeric_columns, with_features
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    FLOWER_NUMERIC_COLUMNS,
    FOLDS,
    HOUSE_MAX_CORRELATION,
    HOUSE_NUMERIC_COLUMNS,
    HOUSE_NOMINAL_COLUMNS,
    LOAN_NON_FEATURE_COLUMNS,
    load_complete_flowers,
    table,
)
from foldcraft.runtime import new_run_dir, create_summary_df
from foldcraft.sources.bundles import load_model, save_model

PRICE_FEATURES = (
    "livingarea",
    "lotarea",
    "lotfrontage",
    "overallqual",
    "overallcond",
    "yearbuilt",
    "bsmtarea",
    "garagecars",
    "bedroomabvgr",
    "kitchenabvgr",
)
LASSO_PENALTIES = (0.01, 0.1, 1.0, 10.0, 100.0)


def _terms(model: LinearModel, feature_names: Sequence[str]) -> list[tuple[str, float]]:
    return [*zip(feature_names, model.weights), ("intercept", model.intercept)]


def _load_complete_cars(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_features(
        table(spark, sf_dir, "car_train")
        .select("id", "price", *CAR_NUMERIC_COLUMNS)
        .dropna(),
        CAR_NUMERIC_COLUMNS,
    )


def least_squares_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit house prices by ordinary least squares, with and without an intercept."""
    estimator = LeastSquares(label="saleprice")
    with estimator.trainer(
        with_features(table(spark, sf_dir, "house_train"), PRICE_FEATURES)
    ) as trainer:
        intercept_model, no_intercept_model = trainer.fit(
            [Trial(estimator), Trial(estimator.with_settings(fit_intercept=False))]
        )
    rows = [(True, *term) for term in _terms(intercept_model, PRICE_FEATURES)]
    rows += [(False, *term) for term in zip(PRICE_FEATURES, no_intercept_model.weights)]
    return create_summary_df(
        spark, rows, "has_intercept boolean, term string, coefficient double"
    )


def nonnegative_least_squares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit house prices by least squares with non-negative feature coefficients."""
    train_df = with_features(table(spark, sf_dir, "house_train"), PRICE_FEATURES)
    model = LeastSquares(label="saleprice", positive=True).fit(train_df)
    return create_summary_df(
        spark, _terms(model, PRICE_FEATURES), "term string, coefficient double"
    )


def ridge_chain_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a pipeline of scaling, one-hot encoding, correlation filter and ridge, then score the test set."""
    preprocessor = Preprocessor(
        scaled=HOUSE_NUMERIC_COLUMNS,
        encoder=CategoricalEncoder(one_hot=HOUSE_NOMINAL_COLUMNS),
        fill=dict.fromkeys(HOUSE_NUMERIC_COLUMNS, 0),
    )
    recipe = Recipe(preprocessor, Ridge(label="saleprice"), HOUSE_MAX_CORRELATION)
    path = new_run_dir(spark, "house-ridge")
    save_model(spark, recipe.fit(table(spark, sf_dir, "house_train")), path)
    predictions_df = load_model(spark, path).transform(
        table(spark, sf_dir, "house_test")
    )
    return predictions_df.selectExpr("id", "prediction AS saleprice")


def lasso_path(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the lasso regularisation path for house prices, showing which coefficients shrink to zero."""
    houses_df = table(spark, sf_dir, "house_train")
    train_df = (
        Preprocessor(
            scaled=HOUSE_NUMERIC_COLUMNS, fill=dict.fromkeys(HOUSE_NUMERIC_COLUMNS, 0)
        )
        .fit(houses_df)
        .transform(houses_df)
    )
    estimator = Lasso(label="saleprice")
    with estimator.trainer(train_df) as trainer:
        models = trainer.fit(
            [Trial(estimator.with_settings(alpha=alpha)) for alpha in LASSO_PENALTIES]
        )
    rows = [
        (alpha, *term)
        for alpha, model in zip(LASSO_PENALTIES, models)
        for term in _terms(model, HOUSE_NUMERIC_COLUMNS)
    ]
    return create_summary_df(
        spark, rows, "alpha double, term string, coefficient double"
    )


def elastic_net_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an elastic net on car prices with an equal mix of L1 and L2 penalties."""
    model = ElasticNet(label="price", alpha=1.0, l1_ratio=0.5).fit(
        _load_complete_cars(spark, sf_dir)
    )
    return create_summary_df(
        spark, _terms(model, CAR_NUMERIC_COLUMNS), "term string, coefficient double"
    )


def ridge_cross_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate ridge on car prices over five contiguous folds, returning per-fold metrics and the mean R2."""
    fold_metrics = cross_validate(
        Ridge(label="price"),
        kfold(_load_complete_cars(spark, sf_dir), FOLDS),
        ["rmse", "r2"],
        FOLDS,
    )
    nonempty_folds = {
        fold: metrics for fold, metrics in enumerate(fold_metrics) if metrics["n_rows"]
    }
    mean_r2 = fmean(metrics["r2"] for metrics in nonempty_folds.values())
    rows = [
        (fold, metrics["n_rows"], metrics["rmse"], metrics["r2"], mean_r2)
        for fold, metrics in nonempty_folds.items()
    ]
    return create_summary_df(
        spark, rows, "kfold int, n_rows bigint, rmse double, r2 double, mean_r2 double"
    )


def logistic_binary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a binary logistic regression on the loan training set and predict probabilities for the test set."""
    loans_df = table(spark, sf_dir, "loan_train")
    encoder = CategoricalEncoder(
        one_hot=["home_ownership", "loan_grade", "prior_default"]
    )
    preprocessor = Preprocessor(
        scaled=numeric_columns(loans_df, LOAN_NON_FEATURE_COLUMNS), encoder=encoder
    )
    model = Recipe(preprocessor, Logistic(label="loan_status")).fit(loans_df)
    return model.transform(table(spark, sf_dir, "loan_test")).select(
        "id", "probability", "prediction"
    )


def logistic_multinomial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a multinomial logistic regression on the flowers and predict class probabilities for the held-out last 20%."""
    train_df, holdout_df = split_fold(
        holdout(
            with_features(load_complete_flowers(spark, sf_dir), FLOWER_NUMERIC_COLUMNS),
            20,
        ),
        1,
    )
    model = Logistic(label="target").fit(train_df)
    probability_exprs = (
        f"coalesce(get(probabilities, int({model.classes.number_of(str(k))})), 0D) AS p{k}"
        for k in range(3)
    )
    return model.transform(holdout_df).selectExpr(
        "id", "target", *probability_exprs, "prediction"
    )
