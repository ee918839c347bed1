"""Queries for k-nearest-neighbour search, classification and regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from foldcraft.models.knn import neighbour_mean
from foldcraft.operators.frames import with_features
from foldcraft.operators.neighbours import nearest_neighbours
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.queries.datasets import HOUSE_NUMERIC_COLUMNS, table

LOAN_FEATURES = ("income", "loan_amount", "age")
HOUSE_FEATURES = ("livingarea", "floor1area", "lotarea", "yearbuilt")
N_NEIGHBOURS = 5


def _load_points(
    spark: SparkSession, sf_dir: str, table_name: str, feature_cols: Sequence[str]
) -> DataFrame:
    return with_features(
        table(spark, sf_dir, table_name).dropna(subset=list(feature_cols)), feature_cols
    )


def knn_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each test loan by a distance-weighted vote of its five nearest neighbours in the training set."""
    test_df, train_df = (
        _load_points(spark, sf_dir, name, LOAN_FEATURES)
        for name in ("loan_test", "loan_train")
    )
    scored_df = (
        nearest_neighbours(test_df, train_df, "loan_status", N_NEIGHBOURS)
        .groupBy("id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, neighbour_id))).neighbour_id AS neighbour_ids"
            ),
            expr(
                f"{neighbour_mean('double(loan_status = 1)', 'distance')} AS probability"
            ),
        )
    )
    return scored_df.selectExpr("*", "int(round(probability, 9) > 0.5) AS prediction")


def knn_regressor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict house prices from the five nearest neighbours by Manhattan distance, with uniform and distance weights."""
    test_df, train_df = (
        _load_points(spark, sf_dir, name, HOUSE_FEATURES)
        for name in ("house_test", "house_train")
    )
    return (
        nearest_neighbours(test_df, train_df, "saleprice", N_NEIGHBOURS, power=1)
        .groupBy("id")
        .agg(
            expr("bigint(max(distance)) AS max_distance"),
            expr(f"{neighbour_mean('saleprice', 'uniform')} AS uniform_price"),
            expr(f"{neighbour_mean('saleprice', 'distance')} AS weighted_price"),
        )
    )


def approx_nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each test house, using all fourteen standardised numeric features."""
    train_df = table(spark, sf_dir, "house_train")
    test_df = table(spark, sf_dir, "house_test")
    scale = (
        Preprocessor(
            scaled=HOUSE_NUMERIC_COLUMNS, fill=dict.fromkeys(HOUSE_NUMERIC_COLUMNS, 0)
        )
        .fit(train_df)
        .transform
    )
    return nearest_neighbours(
        scale(test_df), scale(train_df), "saleprice", N_NEIGHBOURS, slack=1.0
    )
