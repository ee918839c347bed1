"""Incremental classification metrics over a stream of scores."""

from __future__ import annotations

import contextlib
import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from foldcraft.functions.sqltext import quoted
from foldcraft.functions.values import above_threshold
from foldcraft.operators.frames import join_columns
from foldcraft.runtime import create_summary_df
from foldcraft.streaming.running import deduplicate_stream, start
from foldcraft.streaming.versions import (
    SNAPSHOT,
    check_output_ownership,
    list_active_versions,
    publish_batch,
)

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
METRICS_SCHEMA = "model_name string, fold int, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1_score double"


def track_metrics(
    scores_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    id_col: str = "id",
) -> StreamingQuery:
    """Maintain confusion counts, accuracy and F1 per ``model_name`` and ``fold`` for :func:`read_current_metrics`.

    ``scores_df`` is a stream with the ``probability`` of class 1, and ``labels_df`` is a static table with unique
    ids and a 0/1 label. Each score is counted once, even if it is late or duplicated. Counts are kept in the state
    store and each micro-batch publishes a full snapshot, so replaying a batch is idempotent. The labels are read,
    partitioned and sorted once, and stay cached until the query terminates.
    """
    spark = scores_df.sparkSession
    check_output_ownership(spark, output_path, checkpoint_path)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    join_key = quoted(id_col)
    labels_df = (
        labels_df.select(join_key, quoted(label_col))
        .repartition(num_partitions, join_key)
        .sortWithinPartitions(join_key)
        .persist()
    )
    predictions_df = scores_df.selectExpr(
        quoted(id_col),
        "model_name",
        "fold",
        f"{above_threshold('probability')} AS predicted",
    )
    deduplicated_df = deduplicate_stream(
        predictions_df.filter("predicted IS NOT NULL"), [id_col, "model_name", "fold"]
    )
    count_exprs = (
        expr(
            f"count_if({quoted(label_col)} = {actual} AND predicted = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts_df = (
        join_columns(deduplicated_df, labels_df, [label_col], id_col)
        .groupBy("model_name", "fold")
        .agg(*count_exprs)
    )
    metrics_df = counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0D) AS f1_score",
    )
    writer = metrics_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: publish_batch(
            batch_df, output_path, batch_id, SNAPSHOT
        )
    )
    query = start(spark, writer, checkpoint_path, trigger_interval)
    threading.Thread(
        target=_unpersist_on_termination, args=(query, labels_df), daemon=True
    ).start()
    return query


def _unpersist_on_termination(query: StreamingQuery, cached: DataFrame) -> None:
    """Unpersist ``cached`` once the query terminates. Query failures are left for the query's owner to handle."""
    with contextlib.suppress(StreamingQueryException):
        query.awaitTermination()
    cached.unpersist()


def read_current_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot committed by :func:`track_metrics`. The result is empty before the first batch."""
    version_paths = list_active_versions(spark, path).values()
    return (
        spark.read.parquet(*version_paths)
        if version_paths
        else create_summary_df(spark, [], METRICS_SCHEMA)
    )
