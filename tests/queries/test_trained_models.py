"""Tests for model training, tuning and selection queries, evaluated on holdout data."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldcraft.models.trees import TreeTrainer
from foldcraft.queries import held_out_models as models
from foldcraft.queries.datasets import (
    HOUSE_ORDINAL_LEVELS,
    HOUSE_NUMERIC_COLUMNS,
    HOUSE_NOMINAL_COLUMNS,
)
from foldcraft.queries.selection import full_selection_chain, importance_select
from tests.support import QueryResults, auc, r2, read, standardise

# Maps each query to (table name, label column, minimum R2 or ROC AUC).
REGRESSORS = {
    models.boosted_regressor: ("car_train", "price", 0.68),
    models.tree_regressor: ("car_train", "price", 0.5),
    models.neural_regressor: ("car_train", "price", 0.6),
    models.forest_regressor: ("house_train", "saleprice", 0.58),
    models.extra_trees_regressor: ("house_train", "saleprice", 0.58),
    models.kernel_svm_regressor: ("house_train", "saleprice", 0.55),
}
CLASSIFIERS = {
    models.balanced_boosted_classifier: ("category_train", "target", 0.65),
    models.extra_trees_classifier: ("category_train", "target", 0.65),
    models.forest_classifier: ("loan_train", "loan_status", 0.73),
    models.kernel_svm_classifier: ("loan_train", "loan_status", 0.68),
    models.neural_classifier: ("loan_train", "loan_status", 0.7),
}
QUERIES = [
    full_selection_chain,
    models.multiclass_boosting,
    *REGRESSORS,
    *CLASSIFIERS,
    models.tree_classifier,
    importance_select,
]


@pytest.fixture(scope="module")
def grown() -> Counter:
    """Count tree model fits, keyed by (label, feature count, learner type, tree count, max depth)."""
    return Counter()


@pytest.fixture(scope="module")
def results(spark, data_dir, grown):
    original_fit_one = TreeTrainer.fit_one
    recorded_fits = []

    def fit_and_record(trainer, trial):
        model = original_fit_one(trainer, trial)
        learner = trial.learner
        n_trees = sum(getattr(submodel, "getNumTrees", 1) for submodel in model.models)
        recorded_fits.append(
            (
                learner.label,
                trainer.width,
                type(learner).__name__,
                n_trees,
                model.models[0].getMaxDepth(),
            )
        )
        return model

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TreeTrainer, "fit_one", fit_and_record)
        query_results = QueryResults(spark, data_dir, QUERIES)
    grown.update(recorded_fits)
    return query_results


def load_holdout_labels(data_dir: str, table_name: str, label_col: str):
    labels = read(data_dir, table_name)[label_col].dropna()
    return labels.iloc[len(labels) - len(labels) // 5 :]


def assert_plausible_house_prices(prices, data_dir: str) -> None:
    test_df = read(data_dir, "house_test")
    assert prices.index.equals(test_df.index) and np.isfinite(prices).all()
    assert prices.mean() == pytest.approx(
        read(data_dir, "house_train").saleprice.mean(), rel=0.1
    )
    assert (
        prices.corr(test_df.livingarea) > 0.5 and prices.corr(test_df.overallqual) > 0.5
    )


@pytest.mark.parametrize("query", REGRESSORS, ids=lambda query: query.__name__)
def test_regressor_meets_min_r2_on_holdout(query, results, data_dir):
    table_name, label_col, min_r2 = REGRESSORS[query]
    result = results.of(query)
    assert result[label_col].equals(
        load_holdout_labels(data_dir, table_name, label_col)
    )
    assert r2(result[label_col], result.prediction) >= min_r2


@pytest.mark.parametrize("query", CLASSIFIERS, ids=lambda query: query.__name__)
def test_classifier_meets_min_auc_on_holdout(query, results, data_dir):
    table_name, label_col, min_auc = CLASSIFIERS[query]
    result = results.of(query)
    assert result[label_col].equals(
        load_holdout_labels(data_dir, table_name, label_col)
    )
    assert (
        result.probability.between(0, 1).all()
        and auc(result[label_col], result.probability) >= min_auc
    )
    assert (
        result.prediction.tolist()
        == (
            result.margin > 0 if "margin" in result else result.probability > 0.5
        ).tolist()
    )


@pytest.mark.parametrize("query", [models.tree_classifier, models.multiclass_boosting])
def test_multiclass_tree_models_meet_min_accuracy(query, results):
    result = results.of(query)
    assert (result.target == result.prediction).mean() >= 0.9


def test_tree_regressor_predictions_have_bounded_cardinality_and_range(
    results, data_dir
):
    predictions = results.of(models.tree_regressor).prediction
    train_prices = read(data_dir, "car_train").price.drop(predictions.index)
    assert (
        predictions.nunique() <= 1024
        and predictions.between(train_prices.min(), train_prices.max()).all()
    )


def test_balanced_boosting_meets_min_recall_per_class(results):
    result = results.of(models.balanced_boosted_classifier)
    assert (result.target == result.prediction).groupby(
        result.target
    ).mean().min() >= 0.45


def test_svm_probabilities_are_calibrated_and_monotonic_in_margin(results):
    result = results.of(models.kernel_svm_classifier)
    assert result.sort_values("margin").probability.is_monotonic_increasing
    assert result.probability.mean() == pytest.approx(
        result.loan_status.mean(), abs=0.06
    )


def encode_houses(
    houses_df: pd.DataFrame, train_df: pd.DataFrame, max_one_hot_levels: int
) -> pd.DataFrame:
    def get_categoricals(df: pd.DataFrame) -> pd.DataFrame:
        years = df[["yearremodadd", "garageyrblt"]].astype(float)
        decades = (years // 10).where((years >= 1900) & (years < 2010)).astype(str)
        return df[list(HOUSE_NOMINAL_COLUMNS)].fillna("nan").join(decades)

    features = standardise(
        *(df[list(HOUSE_NUMERIC_COLUMNS)].fillna(0) for df in (houses_df, train_df))
    )
    for column, levels in HOUSE_ORDINAL_LEVELS.items():
        features[column] = pd.Index(levels).get_indexer(houses_df[column].fillna("nan"))
    train_categoricals = get_categoricals(train_df)
    for column, values in get_categoricals(houses_df).items():
        levels = pd.Index(train_categoricals[column].unique())
        codes = levels.get_indexer(values) + 1
        use_one_hot = len(levels) <= max_one_hot_levels
        for i in range(len(levels) if use_one_hot else len(levels).bit_length()):
            features[f"{column}_{i}"] = (
                codes == i + 1 if use_one_hot else codes >> i & 1
            )
    return features.astype(float)


def test_importance_select_keeps_predictive_features(results):
    result = results.of(importance_select, "feature")
    assert result.importance.sum() == pytest.approx(1) and result.kept.equals(
        result.importance >= result.importance.mean()
    )
    assert (
        result.kept[["overallqual", "livingarea"]].all()
        and not result.kept[["mosold", "miscval"]].any()
    )


def test_selection_chain_keeps_a_predictive_feature(results):
    dropped_by = results.of(full_selection_chain, "feature").dropped_by
    n_rfe_inputs = (~dropped_by.isin(["variance", "correlation"])).sum()
    assert (
        dropped_by["income_share"] == "variance"
        and (dropped_by == "rfe").sum() == n_rfe_inputs - n_rfe_inputs // 2
    )
    assert (
        dropped_by[["income", "loan_amount", "loan_grade", "interest_rate"]]
        .isna()
        .any()
    )
