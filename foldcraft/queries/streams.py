"""Streaming queries that process all available rows of a table and then stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.linear import Ridge
from foldcraft.models.recipe import Recipe
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    load_labelled_cars,
    table,
    table_path,
)
from foldcraft.queries.evaluation import JUDGED_LOANS_SQL, MODEL_PRICES_SQL
from foldcraft.runtime import new_run_dir
from foldcraft.sources.bundles import save_model
from foldcraft.streaming.running import stream_table
from foldcraft.streaming.scoring import score_stream
from foldcraft.streaming.validation import read_current_metrics, track_metrics
from foldcraft.streaming.voting import (
    PREDICTION_LOG_SCHEMA,
    read_current_votes,
    track_votes,
)

LISTING_SCHEMA = (
    "id bigint, model_year bigint, mileage bigint, horsepower double, litres double"
)
SCORE_SCHEMA = "id bigint, model_name string, fold int, probability double"


def stream_score_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a ridge model of car prices, then score each streamed listing exactly once."""
    run_dir = new_run_dir(spark, "listing-stream")
    recipe = Recipe(Preprocessor(scaled=CAR_NUMERIC_COLUMNS), Ridge(label="price"))
    save_model(spark, recipe.fit(load_labelled_cars(spark, sf_dir)), f"{run_dir}/model")
    listings = stream_table(spark, table_path(sf_dir, "car_test"), LISTING_SCHEMA)
    score_stream(
        listings, f"{run_dir}/model", f"{run_dir}/prices", f"{run_dir}/progress"
    ).awaitTermination()
    return spark.read.schema("id bigint, price double").parquet(f"{run_dir}/prices")


def stream_validation_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each loan classifier's confusion matrix, accuracy and F1 from a stream of scores."""
    run_dir = new_run_dir(spark, "score-stream")
    scores = stream_table(spark, table_path(sf_dir, "loan_scores"), SCORE_SCHEMA)
    loans = table(spark, sf_dir, "loan_train")
    track_metrics(
        scores, loans, "loan_status", f"{run_dir}/metrics", f"{run_dir}/progress"
    ).awaitTermination()
    return read_current_metrics(spark, f"{run_dir}/metrics")


STREAM_VALIDATION_METRICS_SQL = f"""
    SELECT model_name, fold, sum(y * called)::BIGINT AS tp, sum((1 - y) * called)::BIGINT AS fp,
           sum(y * (1 - called))::BIGINT AS fn, sum((1 - y) * (1 - called))::BIGINT AS tn,
           (tp + tn) / count(*) AS accuracy, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
    FROM {JUDGED_LOANS_SQL} WHERE p IS NOT NULL GROUP BY model_name, fold"""


def stream_vote_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the median price per listing from a stream of new, duplicate and revised fold predictions."""
    run_dir = new_run_dir(spark, "vote-stream")
    predictions = stream_table(
        spark, table_path(sf_dir, "car_predictions"), PREDICTION_LOG_SCHEMA
    )
    track_votes(
        predictions, f"{run_dir}/votes", f"{run_dir}/progress"
    ).awaitTermination()
    return read_current_votes(spark, f"{run_dir}/votes").withColumnRenamed(
        "vote", "price"
    )


STREAM_VOTE_UPSERT_SQL = f"SELECT id, count(v)::INT AS n_models, median(v) AS price FROM {MODEL_PRICES_SQL} GROUP BY id"
