"""Incremental ensemble voting per id over a stream of new, duplicate or rescored fold predictions.

Predictions are kept per id in the state store, so the cost of a micro-batch depends only on its own size. Each batch
writes just the updated ids as a new output version, and the latest record for an id is its current vote.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from foldcraft.functions.values import number
from foldcraft.operators.voting import vote_of
from foldcraft.runtime import create_summary_df
from foldcraft.streaming.running import start
from foldcraft.streaming.versions import (
    CHANGES,
    SNAPSHOT,
    check_output_ownership,
    list_active_versions,
    publish_batch,
    write_version,
)

PREDICTION_LOG_SCHEMA = (
    "id bigint, model_name string, fold int, prediction double, scored_at timestamp"
)
VOTE_TABLE_SCHEMA = "id bigint, n_models int, vote double, version bigint"


def _read_latest_records(
    spark: SparkSession, version_paths: Collection[str]
) -> DataFrame:
    if not version_paths:
        return create_summary_df(spark, [], VOTE_TABLE_SCHEMA)
    df = spark.read.schema(VOTE_TABLE_SCHEMA).parquet(*version_paths)
    version_rank = expr("row_number() OVER (PARTITION BY id ORDER BY version DESC)")
    return (
        df
        if len(version_paths) == 1
        else df.withColumn("age", version_rank).filter("age = 1").drop("age")
    )


def read_current_votes(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest ``n_models`` and ``vote`` for each ``id``. The vote is null if no model has a prediction."""
    return _read_latest_records(spark, list_active_versions(spark, path).values()).drop(
        "version"
    )


def compact_votes(spark: SparkSession, path: str) -> None:
    """Compact the active versions into one snapshot to speed up reads. Safe to call while the stream is running."""
    active_versions = list_active_versions(spark, path)
    if len(active_versions) > 1:
        write_version(
            _read_latest_records(spark, active_versions.values()),
            path,
            max(active_versions),
            SNAPSHOT,
        )


def _with_vote(df: DataFrame, voting: str) -> DataFrame:
    """Average each model's latest prediction per fold, then vote. ``log`` must be sorted by model, fold and time."""
    is_latest = "NOT get(log, _i + 1).slot <=> _entry.slot"
    model_predictions = "array_compact(filter(folds, _fold -> _fold.slot.model_name = _model).prediction)"
    model_means = f"array_compact(transform(array_distinct(folds.slot.model_name), _model -> {vote_of(model_predictions, 'soft')}))"
    return (
        df.selectExpr("id", f"filter(log, (_entry, _i) -> {is_latest}) AS folds")
        .selectExpr("id", f"{model_means} AS means")
        .selectExpr(
            "id", "size(means) AS n_models", f"{vote_of('means', voting)} AS vote"
        )
    )


def track_votes(
    predictions_df: DataFrame,
    output_path: str,
    checkpoint_path: str,
    voting: str = "hard",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert votes into the table at ``output_path`` from a stream with the ``PREDICTION_LOG_SCHEMA``.

    The state for each id is its set of distinct log entries, so arrival order and duplicates do not affect the result.
    """
    check_output_ownership(predictions_df.sparkSession, output_path, checkpoint_path)
    log_entry = f"struct(struct(model_name, fold) AS slot, scored_at, {number('prediction')} AS prediction)"
    votes_df = _with_vote(
        predictions_df.groupBy("id").agg(
            expr(f"sort_array(collect_set({log_entry})) AS log")
        ),
        voting,
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        publish_batch(
            batch_df.selectExpr("*", f"{batch_id}L AS version"),
            output_path,
            batch_id,
            CHANGES,
        )

    writer = votes_df.writeStream.outputMode("update").foreachBatch(upsert)
    return start(predictions_df.sparkSession, writer, checkpoint_path, trigger_interval)
