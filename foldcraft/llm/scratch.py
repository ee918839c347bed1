"""Temporary tables on shared storage that survive executor loss and are cleaned up eagerly."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldcraft.runtime import new_run_dir

Store = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be megabytes in size, so keep row groups small and check their size often.
# Dictionary encoding is disabled because it is ineffective on hashes.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action finishes instead of waiting for garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, False)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a scratch directory and reads it back.

    The directory is deleted when the context exits.
    """
    scratch_dir = new_run_dir(spark, job)
    table_ids = itertools.count()

    def store(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        with _shuffle_cleanup_enabled(spark):
            df.write.options(**PARQUET_OPTIONS).parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
