from __future__ import annotations

import numpy as np
import pytest

from foldcraft.operators.class_reports import (
    classification_report,
    confusion_matrix,
    filter_misclassified,
)
from foldcraft.operators.metrics import evaluate
from foldcraft.operators.separation import approx_auc_ks, compute_auc_ks
from tests.support import NAN, auc, ks, get_executed_plan, make_df


def test_binary_classification_metrics_match_known_values(spark):
    df = make_df(
        spark,
        zip([0, 0, 1, 1], [0, 1, 1, 1], [0.2, 0.6, 0.6, 0.9]),
        "y int, prediction int, p double",
    )
    expected = {
        "accuracy": 0.75,
        "precision": 2 / 3,
        "recall": 1,
        "f1": 0.8,
        "auc": 0.875,
        "ks": 0.5,
    }
    expected |= {"log_loss": 0.4389051, "weighted_f1": (2 / 3 + 0.8) / 2}
    actual = evaluate(df, list(expected), "y", probability="p").first().asDict()
    assert actual == pytest.approx(expected | {"n_rows": 4, "n_bad": 0})


def test_regression_metrics_match_known_values(spark):
    df = make_df(
        spark, zip([1.0, 2.0, 3.0], [-1.0, 2.0, 4.0]), "y double, prediction double"
    )
    expected = {"mae": 1, "mse": 5 / 3, "rmse": (5 / 3) ** 0.5, "r2": -1.5}
    expected |= {"msle": None, "rmsle": 0.420415, "unclipped_rmsle": None}
    with pytest.warns(UserWarning, match="msle, unclipped_rmsle undefined"):
        assert evaluate(df, list(expected), "y").select(
            *expected
        ).first().asDict() == pytest.approx(expected)


def test_invalid_rows_raise_by_default_and_are_counted_when_allowed(spark):
    rows = [
        ("exact", 0.1, 0.1),
        ("exact", 0.1, NAN),
        ("off", 0.1, 0.2),
        ("nothing", None, 1.0),
    ]
    df = make_df(spark, rows, "g string, y double, prediction double")
    with pytest.raises(ValueError, match="2 rows lack"):
        evaluate(df, ["r2"], "y")
    actual = sorted(evaluate(df, ["r2"], "y", by=["g"], allow_bad=True).collect())
    assert actual == [("exact", 1, 1, 1), ("nothing", 0, 1, None), ("off", 1, 0, 0)]


def test_accuracy_on_string_labels_does_not_require_positive_class(spark):
    df = make_df(spark, [("no", "no"), ("yes", "no")], "y string, prediction string")
    assert evaluate(df, ["accuracy"], "y").first().accuracy == 0.5
    assert evaluate(df, ["precision"], "y", positive="yes").first().precision == 0


@pytest.mark.parametrize(
    "name, message", [("gini", "Unknown metric"), ("log_loss", "probability column")]
)
def test_rejects_unknown_metric_or_missing_probability_column(spark, name, message):
    with pytest.raises(ValueError, match=message):
        evaluate(spark.range(1), [name], "id", "id")


def test_auc_ks_with_many_ties_and_missing_class(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 3000)
    scores = np.where(rng.random(3000) < 1 / 3, 0.5, rng.normal(labels))
    rows = [("both", *row) for row in zip(labels, scores)] + [
        ("one", 1, 0.3),
        ("one", 0, NAN),
    ]
    result_df = compute_auc_ks(
        make_df(spark, rows, "g string, y int, p double"), "y", "p", by=["g"]
    )
    two_class_row, single_class_row = sorted(result_df.collect())
    assert two_class_row[3:] == pytest.approx(
        (auc(labels, scores), ks(labels, scores)), rel=1e-12
    )
    assert single_class_row == (
        "one",
        1,
        0,
        None,
        None,
    ) and "SinglePartition" not in get_executed_plan(result_df)


def test_approx_auc_ks_is_exact_when_scores_fall_in_one_bin(spark):
    df = spark.range(200).selectExpr("int(id >= 100) AS y", "0.5 + id * 1e-9 AS p")
    assert approx_auc_ks(df, "y", "p").first() == (100, 100, 1, 1)


def test_reports_include_classes_seen_only_in_predictions(spark):
    df = make_df(
        spark,
        [("a", "a"), ("a", "c"), ("b", "a"), ("b", None)],
        "y string, prediction string",
    )
    report = {
        label: scores for label, *scores in classification_report(df, "y").collect()
    }
    assert (
        report["a"] == [0.5, 0.5, 0.5, 2]
        and report["b"] == [0, 0, 0, 1]
        and report["c"] == [0, 0, 0, 0]
    )
    assert report["macro avg"] == pytest.approx([1 / 6] * 3 + [3])
    assert (
        report["accuracy"] == report["weighted avg"] == pytest.approx([1 / 3] * 3 + [3])
    )
    assert [
        row.n_rows for row in sorted(confusion_matrix(df, "y", "abc").collect())
    ] == [1, 0, 1, 1, 0, 0, 0, 0, 0]
    assert filter_misclassified(df, "y").count() == 2
