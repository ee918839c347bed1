from __future__ import annotations

import pytest

from foldcraft.operators.folds import (
    assign_folds,
    fold_sizes,
    holdout,
    kfold,
    multilabel_kfold,
    regression_kfold,
    split_fold,
    stratified_kfold,
    train_test_split,
)
from tests.support import (
    NAN,
    assert_balanced_folds,
    by_id,
    make_column_df,
    get_executed_plan,
)


def reference_fold_assignments(strata: list, folds: int) -> list[int]:
    assignments, n_assigned = [-1] * len(strata), 0
    for stratum in dict.fromkeys(value for value in strata if value is not None):
        indices = [i for i, value in enumerate(strata) if value == stratum]
        for index, fold in zip(
            indices,
            sorted((n_assigned + offset) % folds for offset in range(len(indices))),
        ):
            assignments[index] = fold
        n_assigned += len(indices)
    return assignments


@pytest.mark.parametrize(
    "count, expected", [(7, [0, 0, 0, 1, 1, 2, 2]), (2, [0, 1]), (1, [0]), (0, [])]
)
def test_kfold_assigns_remainder_rows_to_first_folds(spark, count, expected):
    assert by_id(kfold(spark.range(count), 3), "kfold") == expected


def test_folds_are_added_without_a_shuffle(spark):
    folds_df = stratified_kfold(
        spark.range(500).selectExpr("id", "id % 2 AS y"), "y", seed=1
    )
    assert "Exchange" not in get_executed_plan(folds_df)


@pytest.mark.parametrize("classes", [3, 40])
def test_strata_are_assigned_in_order_of_first_appearance(spark, classes):
    labels = [
        None if i % 11 == 0 else f"c{(i * i + i // 7) % classes}" for i in range(200)
    ] + ["rare", "rarer", "rare"]
    assert by_id(
        stratified_kfold(make_column_df(spark, labels, "string"), "x", 5), "kfold"
    ) == reference_fold_assignments(labels, 5)


def test_seeded_stratified_folds_are_balanced_and_independent_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id", "id % 10 = 0 AS y")
    folds = by_id(stratified_kfold(df, "y", seed=3), "kfold")
    assert_balanced_folds(folds, [i % 10 == 0 for i in range(1003)])
    assert folds == by_id(stratified_kfold(df.repartition(7), "y", seed=3), "kfold")


@pytest.mark.parametrize(
    "labels, strata",
    [
        ([4.0] * 6, [0] * 6),
        ([1.0, 1.0, 1.0, 9.0, 9.0, 9.0, NAN], [0, 0, 0, 1, 1, 1, None]),
        ([None, NAN], [None, None]),
    ],
)
def test_regression_kfold_uses_fewer_strata_for_low_cardinality_labels(
    spark, labels, strata
):
    folds_df = regression_kfold(
        make_column_df(spark, labels, "double"), "x", 2, stratum_col="s"
    )
    assert by_id(folds_df, "s") == strata and by_id(
        folds_df, "kfold"
    ) == reference_fold_assignments(strata, 2)


def test_multilabel_delimiter_is_not_treated_as_regex(spark):
    tags_df = make_column_df(spark, ["a.|b", "a|b", None, "", ".|.|"], "string")
    assert by_id(
        multilabel_kfold(tags_df, "x", 2, delimiter=".|", stratum_col="n"), "n"
    ) == [2, 1, 1, 1, 3]


def test_holdout_size_rounds_down_and_test_size_rounds_up(spark):
    assert (
        by_id(assign_folds(spark.range(10), [], "holdout_25", shuffle=False), "kfold")
        == [0] * 8 + [1] * 2
    )
    assert by_id(holdout(spark.range(2), 100), "kfold") == [1, 1]
    assert sum(by_id(train_test_split(spark.range(11), 0.2), "is_test")) == 3
    assert sum(by_id(train_test_split(spark.range(100), 0.07), "is_test")) == 7


def test_held_out_test_rows_are_excluded_from_folds(spark):
    df = spark.range(101).selectExpr("id", "id % 2 AS y")
    is_test = by_id(train_test_split(df, 0.2, seed=5), "is_test")
    for folds_df in (
        kfold(df, 4, seed=5, test_share=0.2),
        stratified_kfold(df, "y", 4, seed=5, test_share=0.2),
    ):
        assert [fold == -1 for fold in by_id(folds_df, "kfold")] == is_test
        assert fold_sizes(folds_df) == {0: 20, 1: 20, 2: 20, 3: 20}
        assert [split_df.count() for split_df in split_fold(folds_df, 2)] == [60, 20]


@pytest.mark.parametrize(
    "labels, problem_type, message",
    [
        (["x"], "ranking", "Unknown problem type"),
        (["x"], "multi_col_regression", "at least two labels"),
        (["x", "id"], "single_col_regression", "exactly one label"),
        (["x", "id"], "multilabel_classification", "exactly one label"),
        (["x"], "binary_classification", "at least two values"),
        ([], "holdout_150", "between 0 and 100"),
    ],
)
def test_assign_folds_rejects_invalid_arguments(spark, labels, problem_type, message):
    with pytest.raises(ValueError, match=message):
        assign_folds(make_column_df(spark, [1, 1, 1], "int"), labels, problem_type)
