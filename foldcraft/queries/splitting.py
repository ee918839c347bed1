"""Queries for shuffling, train/test splitting and cross-validation fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators import folds
from foldcraft.operators.distributions import histogram
from foldcraft.operators.ordering import with_row_index
from foldcraft.plans.folding import create_folds
from foldcraft.queries.datasets import FOLDS, SEED, table, table_path
from foldcraft.queries.sql_parts import (
    contiguous_folds_sql,
    stratified_folds_sql,
    histogram_sql,
    as_double_sql,
    quantile_bins_sql,
)
from foldcraft.runtime import new_run_dir
from foldcraft.sources.tables import read_table


def house_create_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the house sales to five shuffled folds stratified by price, and write the result."""
    paths = (
        table_path(sf_dir, "house_train"),
        f"{new_run_dir(spark, 'house-folds')}/folds.csv",
    )
    folds_df = create_folds(
        spark, *paths, ["saleprice"], "single_col_regression", stratum_col="price_bin"
    )
    return folds_df.select("id", "price_bin", "kfold")


def car_create_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the car listings with five shuffled folds. ``note_length`` verifies that notes round-trip through CSV."""
    output_path = f"{new_run_dir(spark, 'car-folds')}/folds.csv"
    create_folds(spark, table_path(sf_dir, "car_train"), output_path)
    return read_table(spark, output_path).selectExpr(
        "id", "kfold", "coalesce(length(seller_note), 0) AS note_length"
    )


def category_create_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the categorical table's rows to five shuffled folds stratified by class, and write the result."""
    paths = (
        table_path(sf_dir, "category_train"),
        f"{new_run_dir(spark, 'category-folds')}/folds.csv",
    )
    return create_folds(spark, *paths, ["target"], "binary_classification").select(
        "id", "target", "kfold"
    )


def _regression_folds_sql(column: str, source: str) -> str:
    values_sql = f"(SELECT id, 0 AS g, {as_double_sql(column)} AS x FROM {source} WHERE x IS NOT NULL)"
    return stratified_folds_sql(
        f"(SELECT id, x, bin AS stratum FROM {quantile_bins_sql(values_sql, 'least(10, count(DISTINCT x))')})"
    )


def fold_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the houses into five unshuffled folds stratified by price, and return per-fold price statistics."""
    folds_df = folds.regression_kfold(
        table(spark, sf_dir, "house_train"), "saleprice", FOLDS
    )
    return folds.fold_statistics(folds_df, "saleprice").toDF(
        "kfold", "n_rows", "mean_price", "std_price"
    )


FOLD_BALANCE_SQL = f"""
    SELECT kfold, count(*) AS n_rows, avg(x) AS mean_price, stddev_samp(x) AS std_price
    FROM {_regression_folds_sql("saleprice", "house_train")} GROUP BY kfold"""


def fold_price_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the car listings into five contiguous folds and return a 20-bin price density histogram per fold."""
    return histogram(
        folds.kfold(table(spark, sf_dir, "car_train"), FOLDS),
        "price",
        by="kfold",
        bins=20,
    )


FOLD_PRICE_DENSITY_SQL = f"""
    SELECT g AS kfold, * EXCLUDE g
    FROM {histogram_sql(f"(SELECT kfold AS g, {as_double_sql('price')} AS x FROM {contiguous_folds_sql('car_train')})", 20)}"""


def seeded_shuffle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive row indices to the car listings in a reproducible random order."""
    return with_row_index(table(spark, sf_dir, "car_train").select("id"), seed=SEED)


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the car listings in file order and hold out the last 20%."""
    return folds.holdout(
        table(spark, sf_dir, "car_train").select("id"), 20, position_col="pos"
    )


HOLDOUT_SPLIT_SQL = """
    SELECT id, pos, (pos >= n - n * 20 // 100)::INT AS kfold
    FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS pos, count(*) OVER () AS n FROM car_train)"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a random 20% of the labelled loans, rounded up, to the test set."""
    return folds.train_test_split(
        table(spark, sf_dir, "loan_train").select("id", "loan_status"), 0.2, seed=SEED
    )


def multi_target_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign loan folds for multi-target regression on interest rate and amount, stratified by interest rate."""
    loans = table(spark, sf_dir, "loan_train")
    targets = ["interest_rate", "loan_amount"]
    folds_df = folds.assign_folds(
        loans,
        targets,
        "multi_col_regression",
        FOLDS,
        shuffle=False,
        stratum_col="stratum",
    )
    return folds_df.select("id", "stratum", "kfold")


MULTI_TARGET_FOLDS_SQL = f"""
    SELECT id, stratum, coalesce(kfold, -1) AS kfold
    FROM loan_train LEFT JOIN {_regression_folds_sql("interest_rate", "loan_train")} USING (id)"""


def multilabel_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign folds for multilabel classification of flower tags, stratified by the number of tags per row."""
    flowers = table(spark, sf_dir, "flowers")
    folds_df = folds.assign_folds(
        flowers,
        ["tags"],
        "multilabel_classification",
        FOLDS,
        shuffle=False,
        delimiter=" ",
        stratum_col="n_labels",
    )
    return folds_df.select("id", "n_labels", "kfold")


MULTILABEL_FOLDS_SQL = f"""
    SELECT id, stratum::INT AS n_labels, kfold
    FROM {stratified_folds_sql("(SELECT id, len(string_split(coalesce(tags, ''), ' ')) AS stratum FROM flowers)")}"""
