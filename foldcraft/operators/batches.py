"""Aggregates that are matrix products, which NumPy computes on Arrow batches far faster than SQL can."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

import foldcraft
from foldcraft.runtime import get_parallelism

# Functions that run in tasks travel with the job, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(foldcraft)

Summary = TypeVar("Summary")

# Up to this many partial summaries are fetched directly; more are first merged by other tasks, down to a few.
MAX_DIRECT_SUMMARIES = 32
MAX_MERGED_SUMMARIES = 3
# Summaries that take more than this together are merged into one before they are fetched.
MAX_FETCHED_BYTES = 2 << 20
SUMMARY_SCHEMA = "task int, summary binary"


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as a rows-by-columns matrix, with null as NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def as_lists(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists of doubles."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.astype(np.float64).ravel()
    )


def aggregate_partition_summaries(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterator[Summary]],
    merge: Callable[[Summary, Summary], Summary],
    tasks: int | None = None,
    summary_bytes: int = 0,
) -> Summary | None:
    """Merge the summaries that ``summarise`` yields for each partition into one; ``None`` if there are none.

    Summaries are plain containers of arrays whose size does not depend on the number of rows. Unless the
    number of ``tasks`` is known to be small, they are merged in a tree. If ``summary_bytes`` says that
    each is large, the last merge runs in a task too, in the same order, and only its result is fetched.
    """

    def emit(summaries: Iterator[Summary]) -> Iterator[pa.RecordBatch]:
        first = next(summaries, None)
        if first is not None:
            task = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {
                    "task": task,
                    "summary": [pickle.dumps(reduce(merge, summaries, first))],
                }
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return emit(
            pickle.loads(cell.as_buffer())
            for batch in batches
            for cell in batch["summary"]
        )

    def merged(partials: DataFrame, count: int) -> DataFrame:
        in_order = partials.repartition(count, "task").sortWithinPartitions("task")
        return in_order.mapInArrow(merge_partials, SUMMARY_SCHEMA)

    partials = df.mapInArrow(lambda batches: emit(summarise(batches)), SUMMARY_SCHEMA)
    remaining = tasks or get_parallelism(df.sparkSession)
    is_few = tasks is not None and tasks <= MAX_DIRECT_SUMMARIES
    while not is_few:
        remaining = math.isqrt(remaining)
        partials, is_few = (
            merged(partials, remaining),
            remaining <= MAX_MERGED_SUMMARIES,
        )
    if remaining > 1 and remaining * summary_bytes > MAX_FETCHED_BYTES:
        partials = merged(partials, 1)
    rows = sorted(partials.collect())
    return reduce(merge, (pickle.loads(row.summary) for row in rows)) if rows else None
