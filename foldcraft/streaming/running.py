"""Helpers for reading tables as streams and starting stateful streaming queries."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from foldcraft.functions.sqltext import quoted
from foldcraft.runtime import get_parallelism

BATCH_BYTES_PER_TASK = 128 << 20
# These jobs have no watermark, so state grows with the number of keys. Store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory, with an explicit schema.

    Each micro-batch reads up to ``files_per_batch`` files. By default it is sized for about one wave of tasks.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(spark)
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob. A glob that matches a directory also covers its files.
    return reader.parquet(re.sub(r"([^/]+)/*$", r"{\1}", path))


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``.

    Spark shuffles every duplicate to the task that holds the key's state. Deduplicating within each Arrow
    batch first prevents a hot key with millions of duplicates from overloading that task.
    """

    def is_first_in_batch(*columns: pa.Array) -> pa.Array:
        row_indices = np.arange(len(columns[0]))
        groups = pa.table([*columns, row_indices], [*keys, "_row"]).group_by(
            keys, use_threads=False
        )
        return pa.array(
            np.isin(row_indices, groups.aggregate([("_row", "min")])["_row_min"])
        )

    is_first_udf = arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    return df.filter(is_first_udf(*map(quoted, keys))).dropDuplicates(list(keys))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a streaming query. Without a ``trigger_interval``, process the available data and stop.

    State store settings that are not already set on the session are applied to this query only.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
