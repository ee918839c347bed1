"""Tests for randomised and approximate queries, using invariants and error bounds instead of exact results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from foldcraft.queries.evaluation import approx_auc_and_ks
from foldcraft.queries.profiling import (
    DESCRIBED_CAR_COLUMNS,
    approx_column_profile,
    approx_quantile_bins,
)
from foldcraft.queries.splitting import (
    car_create_folds,
    category_create_folds,
    house_create_folds,
    seeded_shuffle,
    train_test_split,
)
from tests.support import QueryResults, assert_balanced_folds, auc, ks, read


@pytest.fixture(scope="module")
def results(spark, data_dir):
    split_queries = [
        house_create_folds,
        car_create_folds,
        category_create_folds,
        seeded_shuffle,
        train_test_split,
    ]
    return QueryResults(
        spark,
        data_dir,
        [
            *split_queries,
            approx_column_profile,
            approx_quantile_bins,
            approx_auc_and_ks,
        ],
    )


def assert_no_autocorrelation(values: pd.Series) -> None:
    values, tolerance = values.to_numpy(float), 5 / math.sqrt(len(values))
    assert abs(np.corrcoef(values, np.arange(len(values)))[0, 1]) < tolerance
    for lag in (1, 5):
        assert abs(np.corrcoef(values[lag:], values[:-lag])[0, 1]) < tolerance


def assert_near_quantile(values: pd.Series, estimate: float, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_house_folds_are_stratified_by_price_decile(results, data_dir):
    folds_df = results.of(house_create_folds)
    prices = read(data_dir, "house_train").saleprice
    assert (
        folds_df.price_bin.tolist()
        == pd.qcut(prices, 10, labels=False, duplicates="drop").tolist()
    )
    assert_balanced_folds(folds_df.kfold, folds_df.price_bin)
    assert_no_autocorrelation(folds_df.kfold)


def test_car_folds_have_exact_sizes_and_preserve_note_lengths(results, data_dir):
    folds_df = results.of(car_create_folds)
    notes = read(data_dir, "car_train").seller_note
    assert np.bincount(folds_df.kfold).tolist() == [
        len(fold_ids) for fold_ids in np.array_split(notes.index, 5)
    ]
    assert folds_df.note_length.tolist() == notes.fillna("").str.len().tolist()
    assert_no_autocorrelation(folds_df.kfold)


def test_category_folds_preserve_class_balance(results, data_dir):
    folds_df = results.of(category_create_folds)
    assert folds_df.target.equals(read(data_dir, "category_train").target)
    assert_balanced_folds(folds_df.kfold, folds_df.target)
    assert_no_autocorrelation(folds_df.kfold[folds_df.target == 1])


def test_shuffle_is_a_permutation_uncorrelated_with_ids(results, data_dir):
    shuffled_df = results.of(seeded_shuffle)
    assert sorted(shuffled_df.pos) == list(range(len(read(data_dir, "car_train"))))
    assert_no_autocorrelation(shuffled_df.pos)


def test_train_test_split_holds_out_random_20_percent(results, data_dir):
    split_df = results.of(train_test_split)
    assert split_df.loan_status.equals(read(data_dir, "loan_train").loan_status)
    assert split_df.is_test.sum() == math.ceil(len(split_df) / 5)
    assert_no_autocorrelation(split_df.is_test)


def test_approx_column_profile_is_within_error_bounds(results, data_dir):
    profile_df = results.of(approx_column_profile, "column_name")
    cars_df = read(data_dir, "car_train")
    assert set(profile_df.index) == set(cars_df.columns)
    for column, row in profile_df.iterrows():
        values = cars_df[column].dropna()
        assert row.n_values == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            if column in DESCRIBED_CAR_COLUMNS:
                assert_near_quantile(values, estimate, quantile)
            else:
                assert pd.isna(estimate)


def test_approx_quantile_bins_have_exact_row_counts(results, data_dir):
    deciles_df = results.of(approx_quantile_bins, "decile")
    prices = read(data_dir, "car_train").price.dropna()
    assert [*deciles_df.lo, prices.max()] == [prices.min(), *deciles_df.hi]
    assert deciles_df.n_rows.cumsum().tolist() == [
        (prices <= edge).sum() for edge in deciles_df.hi
    ]
    for decile, edge in deciles_df.hi.items():
        assert_near_quantile(prices, edge, decile / 10)


def test_approx_auc_and_ks_are_within_error_bounds(results, data_dir):
    estimates_df = results.of(approx_auc_and_ks, "model_name")
    scores_df = (
        pd.read_parquet(f"{data_dir}/loan_scores.parquet")
        .drop_duplicates()
        .query("0 <= probability <= 1")
    )
    for name, group in scores_df.join(
        read(data_dir, "loan_train").loan_status, on="id", how="inner"
    ).groupby("model_name"):
        estimate = estimates_df.loc[name]
        assert [estimate.n_neg, estimate.n_pos] == np.bincount(
            group.loan_status
        ).tolist()
        assert estimate.auc == pytest.approx(
            auc(group.loan_status, group.probability), abs=0.002
        )
        assert estimate.ks == pytest.approx(
            ks(group.loan_status, group.probability), abs=0.01
        )
