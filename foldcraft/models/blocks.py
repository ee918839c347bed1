"""Training data cached as small dense matrix blocks, for iterative learners that make many passes over it."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from foldcraft.models.base import CountingTrainer, Learner, Trial, select_features_expr
from foldcraft.operators.batches import (
    Summary,
    aggregate_partition_summaries,
    as_lists,
    as_matrix,
)
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import FEATURES_COL

MIN_ROWS_PER_TASK = 4096
BLOCK_SCHEMA = "is_small binary, small binary, other binary"

Blocks = Iterator[np.ndarray]
FeaturesAndLabels = tuple[np.ndarray, np.ndarray]
BlockReader = Callable[[np.ndarray], FeaturesAndLabels]


def _encode_block(block: np.ndarray) -> pa.RecordBatch:
    """Serialize a block, losslessly storing small-integer columns (e.g. indicators and binary digits) as int8."""
    with np.errstate(invalid="ignore"):
        int8_block = block.astype(np.int8)
    is_small = (int8_block == block).all(axis=0)
    arrays = {
        "is_small": is_small,
        "small": int8_block * is_small,
        "other": block[:, ~is_small],
    }
    return pa.record_batch({name: [array.tobytes()] for name, array in arrays.items()})


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode the whole partition, whose size is bounded, before returning any output.

    Heavy traffic in both directions at once can deadlock the socket between a Python worker and the JVM.
    """
    return iter([_encode_block(as_matrix(batch["values"])) for batch in batches])


def _unpack_blocks(batches: Iterator[pa.RecordBatch], width: int) -> Blocks:
    for batch in batches:
        for record in zip(*batch.columns):
            is_small, small, other = (value.as_buffer() for value in record)
            block = np.frombuffer(small, np.int8).reshape(-1, width + 2).astype(float)
            block[:, ~np.frombuffer(is_small, bool)] = np.frombuffer(other).reshape(
                len(block), -1
            )
            yield block


def _read_block(
    block: np.ndarray, folds: Sequence[int] | None, columns: Sequence[int] | None
) -> FeaturesAndLabels:
    rows = block if folds is None else block[np.isin(block[:, -1], folds)]
    return rows[:, :-2] if columns is None else rows[:, list(columns)], rows[:, -2]


def reader(folds: Sequence[int] | None, columns: Sequence[int] | None) -> BlockReader:
    """Return a function that extracts features and labels from a block for the given folds and columns."""
    return partial(_read_block, folds=folds, columns=columns)


def add_up(left, right):
    """Sum two summaries element-wise. Both must be identically nested tuples or lists of arrays."""
    if isinstance(left, (tuple, list)):
        return [add_up(a, b) for a, b in zip(left, right)]
    return left + right


def power_sums(values: np.ndarray) -> np.ndarray:
    """Return the count, sum and sum of squares of the values. These are additive across blocks."""
    return np.array([values.size, values.sum(), (values**2).sum()])


def mean_and_std(sums: np.ndarray) -> tuple[float, float]:
    """Compute the mean and population standard deviation from :func:`power_sums`, replacing a deviation of 0 with 1."""
    _, mean, mean_square = (sums / sums[0]).tolist()
    return mean, math.sqrt(max(mean_square - mean**2, 0.0)) or 1.0


def apply_matrix_udf(
    func: Callable[[np.ndarray], np.ndarray], columns: Sequence[int] | None
) -> Column:
    """Return an Arrow UDF column that applies ``func`` to each batch's feature matrix to get an output matrix."""

    def apply(features: pa.Array) -> pa.Array:
        return as_lists(func(as_matrix(features)))

    return arrow_udf(apply, "array<double>")(expr(select_features_expr(columns)))


class BlockTrainer(CountingTrainer):
    """A trainer that caches its data as blocks. Each block row holds the features, label or class index, and fold."""

    def __init__(self, learner: Learner, rows: DataFrame) -> None:
        super().__init__(learner, rows)
        self.all_classes = self.classes_of(Trial(learner))
        label = self.all_classes.number_of("label") if self.all_classes else "label"
        partitioned_df, self.tasks = self._spread(MIN_ROWS_PER_TASK)
        values_df = partitioned_df.selectExpr(
            f"concat({FEATURES_COL}, array(double({label}), double({FOLD_COL}))) AS `values`"
        )
        # Each pass reads from the cache. After executor loss, the checkpoint avoids repeating the shuffle.
        self._blocks = self._keep(
            values_df.mapInArrow(_pack_blocks, BLOCK_SCHEMA)
        ).persist()
        self._resources.callback(self._blocks.unpersist)

    def class_numbers(self, labels: Sequence) -> np.ndarray:
        """Map labels to the class indices stored in the blocks."""
        return np.array([self.all_classes.labels.index(label) for label in labels])

    def aggregate(
        self,
        summarise: Callable[[Blocks], Iterator[Summary]],
        merge: Callable[[Summary, Summary], Summary] = add_up,
        summary_bytes: int = 0,
    ) -> Summary:
        """Summarise each partition's blocks and merge the results, in a single pass over the data."""
        unpack = partial(_unpack_blocks, width=self.width)
        return aggregate_partition_summaries(
            self._blocks,
            lambda batches: summarise(unpack(batches)),
            merge,
            self.tasks,
            summary_bytes,
        )

    def map_blocks(
        self, func: Callable[[Blocks], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        unpack = partial(_unpack_blocks, width=self.width)
        return self._blocks.mapInArrow(lambda batches: func(unpack(batches)), schema)
