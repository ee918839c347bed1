"""Streaming inference with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from foldcraft.functions.sqltext import quoted
from foldcraft.sources.bundles import load_model
from foldcraft.streaming.running import deduplicate_stream, start


def score_stream(
    df: DataFrame,
    model_path: str,
    output_path: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one prediction per id to a Parquet table, using the bundle saved at ``model_path``.

    Scored ids are tracked in the state store and the file sink commits each micro-batch once, so each id
    is written exactly once, even with duplicate input or a restart. Nearest-neighbour models search a
    whole table at a time and do not support streaming.
    """
    bundle = load_model(df.sparkSession, model_path)
    id_col = bundle.learner.id_col
    label_col = bundle.learner.label
    scored_df = bundle.transform(deduplicate_stream(df, [id_col])).selectExpr(
        quoted(id_col), f"prediction AS {quoted(label_col)}"
    )
    writer = scored_df.writeStream.format("parquet").option("path", output_path)
    return start(df.sparkSession, writer, checkpoint_path, trigger_interval)
