"""Naive reference implementations of the library's algorithms, and helpers to build and read small test tables."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from foldcraft.runtime import map_concurrently, create_summary_df

NAN = float("nan")


def make_df(spark, rows, schema: str, partitions: int = 3) -> DataFrame:
    return create_summary_df(spark, rows, schema).coalesce(partitions)


def make_column_df(spark, values, data_type: str, column: str = "x") -> DataFrame:
    """Create a DataFrame with sequential ids from 0 and a single value column."""
    return make_df(spark, enumerate(values), f"id bigint, {column} {data_type}")


def make_labelled_df(
    spark, features: np.ndarray, labels, label_type: str = "double"
) -> DataFrame:
    rows = zip(range(len(features)), features.tolist(), np.asarray(labels).tolist())
    return make_df(
        spark, rows, f"id bigint, features array<double>, label {label_type}"
    )


def by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.id)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(plan: str) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or single-partition window."""
    assert not re.search(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, deduplicated, indexed and sorted by id."""
    return (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet")
        .drop_duplicates("id")
        .set_index("id")
        .sort_index()
    )


def with_plan_check(action):
    def wrapper(df: DataFrame, *args):
        assert_scalable_plan(get_executed_plan(df))
        return action(df, *args)

    return wrapper


class QueryResults:
    """Runs queries concurrently, checking the plan of each result and of every DataFrame they collect or checkpoint.

    If a query fails, its exception is re-raised in the test that requests its result.
    """

    def __init__(self, spark, data_dir: str, queries) -> None:
        def run_query(query):
            try:
                return query(spark, data_dir).toArrow()
            except Exception as exc:
                return exc

        with pytest.MonkeyPatch.context() as patch:
            df_class = type(spark.range(0))
            for action in ("checkpoint", "collect", "toArrow"):
                patch.setattr(
                    df_class, action, with_plan_check(getattr(df_class, action))
                )
            self._outcomes = dict(
                zip(queries, map_concurrently(spark, run_query, queries))
            )

    def arrow(self, query):
        if isinstance(self._outcomes[query], Exception):
            raise self._outcomes[query]
        return self._outcomes[query]

    def of(self, query, *key_cols: str) -> pd.DataFrame:
        return (
            self.arrow(query)
            .to_pandas()
            .set_index(list(key_cols or ["id"]), verify_integrity=True)
            .sort_index()
        )


def standardise(df: pd.DataFrame, train_df: pd.DataFrame | None = None) -> pd.DataFrame:
    fit_df = df if train_df is None else train_df
    return ((df - fit_df.mean()) / fit_df.std(ddof=0).replace(0, 1)).fillna(0)


def indicators(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        {
            f"{column}_{level}": (df[column].fillna("nan") == level).astype(float)
            for column in df
            for level in sorted(set(train_df[column].fillna("nan")))
        }
    )


def ridge(features, labels, alpha: float) -> tuple[np.ndarray, float]:
    features = np.asarray(features, float)
    labels = np.asarray(labels, float)
    augmented = np.vstack(
        [features - features.mean(axis=0), np.sqrt(alpha) * np.eye(features.shape[1])]
    )
    weights = np.linalg.lstsq(
        augmented, np.append(labels - labels.mean(), np.zeros(features.shape[1]))
    )[0]
    return weights, labels.mean() - features.mean(axis=0) @ weights


def sigmoid(margins):
    return 1 / (1 + np.exp(-margins))


def logistic(features, labels, c: float = 1.0) -> np.ndarray:
    """Fit L2 logistic regression by iteratively reweighted least squares and return the weights, intercept last."""
    design = np.column_stack([np.asarray(features, float), np.ones(len(features))])
    penalty = np.diag([1 / c] * (design.shape[1] - 1) + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - np.asarray(labels)) + penalty @ weights
        weights -= np.linalg.solve(
            design.T * (probs * (1 - probs)) @ design + penalty, gradient
        )
    return weights


def reference_svm_margins(
    features: np.ndarray, signed_labels: np.ndarray
) -> np.ndarray:
    """Return the margins of an exact SVM classifier with C = 1, solving the dual by sequential minimal optimisation."""
    gram = features @ features.T
    dual_coef = np.zeros(len(signed_labels))
    upper = np.maximum(signed_labels, 0)
    lower = np.minimum(signed_labels, 0)
    while True:
        gradient = signed_labels - gram @ dual_coef
        i = np.where(dual_coef < upper, gradient, -np.inf).argmax()
        j = np.where(dual_coef > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-5:
            return gram @ dual_coef + gradient[i]
        unclipped_step = (gradient[i] - gradient[j]) / (
            (features[i] - features[j]) ** 2
        ).sum()
        dual_coef[[i, j]] += min(
            unclipped_step, upper[i] - dual_coef[i], dual_coef[j] - lower[j]
        ) * np.array([1, -1])


def assert_l1_optimal(weights, neg_gradient, l1: float, tolerance: float) -> None:
    """Assert the KKT conditions: the negative gradient of the smooth loss is a subgradient of the L1 penalty."""
    weights = np.asarray(weights)
    neg_gradient = np.asarray(neg_gradient)
    assert (
        np.abs(neg_gradient - l1 * np.sign(weights))[weights != 0].max(initial=0)
        <= tolerance
    )
    assert np.abs(neg_gradient)[weights == 0].max(initial=0) <= l1 + tolerance


def r2(actual, predicted) -> float:
    actual = np.asarray(actual, float)
    predicted = np.asarray(predicted, float)
    return 1 - np.mean((actual - predicted) ** 2) / np.var(actual)


def auc(actual, scores) -> float:
    is_positive = np.asarray(actual) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def ks(actual, scores) -> float:
    actual, scores = np.asarray(actual), np.asarray(scores)
    cdfs = [
        np.searchsorted(np.sort(scores[actual == k]), scores, "right")
        / (actual == k).sum()
        for k in (0, 1)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def brute_force_knn(
    queries, points, k: int, power: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and Minkowski distances of each query's k nearest points, breaking ties by lowest index."""
    points = np.asarray(points, float)
    indices = []
    distances = []
    for query in np.asarray(queries, float):
        power_sums = (np.abs(points - query) ** power).sum(axis=1)
        indices.append(np.argsort(power_sums, kind="stable")[:k])
        distances.append(power_sums[indices[-1]] ** (1 / power))
    return np.array(indices), np.array(distances)


def inverse_distance_weighted_mean(
    values: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    is_match = distances == 0
    weights = np.where(
        is_match.any(axis=1, keepdims=True),
        is_match,
        1 / np.where(is_match, 1, distances),
    )
    return (weights * values).sum(axis=1) / weights.sum(axis=1)


def assert_balanced_folds(folds, strata=None, n_folds: int = 5) -> None:
    """Assert that fold sizes differ by at most one, both overall and within each stratum."""
    folds = np.asarray(folds)
    strata = np.zeros(len(folds)) if strata is None else np.asarray(strata)
    for subset in (folds, *(folds[strata == stratum] for stratum in np.unique(strata))):
        sizes = np.bincount(subset, minlength=n_folds)
        assert len(sizes) == n_folds and np.ptp(sizes) <= 1
