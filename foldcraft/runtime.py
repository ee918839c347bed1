"""Spark session utilities for shared storage, checkpointing and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Condition
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="foldcraft-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_dir(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path under the shared directory for one run of a job."""
    return f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a DataFrame with :func:`materialize` and delete only that checkpoint on exit."""
    spark = df.sparkSession
    checkpointed_df = materialize(df)
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


@contextmanager
def checkpointed(rows: RDD) -> Iterator[RDD]:
    """Mark a new RDD for checkpointing on its first action, and delete the checkpoint on exit."""
    if rows.isCheckpointed():
        raise ValueError("These rows have a checkpoint already.")
    rows.checkpoint()
    try:
        yield rows
    finally:
        if checkpoint_dir := rows.getCheckpointFile():
            checkpoint_path = rows.context._jvm.org.apache.hadoop.fs.Path(
                checkpoint_dir
            )
            checkpoint_path.getFileSystem(
                rows.context._jsc.hadoopConfiguration()
            ).delete(checkpoint_path, True)


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a large stage: the greater of default parallelism and shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def storage_bytes(spark: SparkSession) -> int:
    """Return the cluster's total storage memory for caching, in bytes."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    return sum(memory_statuses.apply(i)._1() for i in range(memory_statuses.size()))


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of summary rows, such as coefficients, via Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool. A failure propagates and cancels pending actions."""
    items = list(items)
    if min(len(items), max_workers) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run zero-argument actions with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class WeightedSemaphore:
    """A semaphore that limits the total weight of concurrent holders to 1. A weight above 1 is held exclusively."""

    def __init__(self) -> None:
        self._held: list[float] = []
        self._changed = Condition()

    @contextmanager
    def holding(self, weight: float) -> Iterator[None]:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._held or sum(self._held) + weight <= 1
            )
            self._held.append(weight)
        try:
            yield
        finally:
            with self._changed:
                self._held.remove(weight)
                self._changed.notify_all()
