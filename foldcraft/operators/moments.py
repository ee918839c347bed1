"""Means and centred cross-product sums: the sufficient statistics for correlations and least-squares models.

Batches are centred independently and merged with the pairwise update of Chan, Golub and LeVeque (1979), which
is numerically stable for columns with a large mean and gives exactly 0 for constant columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldcraft.functions.sqltext import wide_array_expr
from foldcraft.functions.values import number
from foldcraft.operators.batches import aggregate_partition_summaries, as_matrix

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation and is recomputed.
CANCELLATION_LIMIT = 1e-4


class Moments(NamedTuple):
    """The row ``count``, column ``means`` and centred cross-product matrix (``products``) of complete rows."""

    count: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def pooled(cls, partials: Iterable[Moments]) -> Moments:
        return cls(*reduce(_merge_moments, partials))

    def of_columns(self, indices: Sequence[int]) -> Moments:
        return Moments(
            self.count,
            self.means[list(indices)],
            self.products[np.ix_(indices, indices)],
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        return _pearson(self.products, np.diag(self.products)[:, None])


def _pearson(products: np.ndarray, squares: np.ndarray) -> np.ndarray:
    norms = np.sqrt(squares * squares.T)
    return np.divide(
        products, norms, out=np.full(products.shape, np.nan), where=norms > 0
    ).clip(-1, 1)


def _compute_moments(matrix: np.ndarray) -> tuple:
    shifted = matrix - matrix[0]
    offsets = shifted.mean(axis=0)
    shifted -= offsets
    return len(matrix), matrix[0] + offsets, shifted.T @ shifted


def _merge_moments(left: tuple, right: tuple) -> tuple:
    (n_left, left_means, left_products), (n_right, right_means, right_products) = (
        left,
        right,
    )
    delta = right_means - left_means
    right_weight = n_right / (n_left + n_right)
    products = (
        left_products
        + right_products
        + np.outer(delta, delta) * (n_left * right_weight)
    )
    return n_left + n_right, left_means + delta * right_weight, products


def _merge_group_moments(left: dict, right: dict) -> dict:
    return left | {
        group: _merge_moments(left[group], moments) if group in left else moments
        for group, moments in right.items()
    }


def _one_hot_expand(matrix: np.ndarray, level_counts: Sequence[int]) -> np.ndarray:
    if not any(level_counts):
        return matrix
    columns = zip(matrix.T, level_counts)
    return np.column_stack(
        [
            values[:, None] == np.arange(-1, count) if count else values
            for values, count in columns
        ]
    )


def _summarise_groups(
    batches: Iterator[pa.RecordBatch], level_counts: Sequence[int]
) -> Iterator[dict]:
    """Yield per-group moments, chunking each batch so that one-hot encoded chunks are no larger than the batch."""
    expansion_factor = 1 + sum(level_counts) / max(len(level_counts), 1)
    for batch in batches:
        chunk_size = max(int(len(batch) / expansion_factor), 1)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            matrix, groups = (
                _one_hot_expand(as_matrix(chunk["values"]), level_counts),
                chunk["part"].to_numpy(),
            )
            yield {
                int(group): _compute_moments(matrix[groups == group])
                for group in np.unique(groups)
            }


def grouped_moments(
    df: DataFrame, values: str, group: str = "0", level_counts: Sequence[int] = ()
) -> dict[int, Moments]:
    """Compute the moments of an array of doubles for each group in a single pass.

    ``values`` must have no missing elements and ``group`` must be a low-cardinality integer expression. Elements
    with a positive entry in ``level_counts`` are label codes and are one-hot encoded, starting from code -1.
    """
    input_df = df.selectExpr(f"{values} AS `values`", f"int({group}) AS part")
    by_group = (
        aggregate_partition_summaries(
            input_df,
            partial(_summarise_groups, level_counts=level_counts),
            _merge_group_moments,
        )
        or {}
    )
    return {
        group_id: Moments(*moments) for group_id, moments in sorted(by_group.items())
    }


def _summarise_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield pairwise statistics per batch. Entry (i, j) describes column i over rows where j is also present."""
    for batch in batches:
        matrix = as_matrix(batch["values"])
        present = ~np.isnan(matrix)
        shifts = np.nan_to_num(
            matrix[present.argmax(axis=0), np.arange(matrix.shape[1])]
        )
        shifted = np.where(present, matrix - shifts, 0.0)
        mask = present.astype(float)
        counts = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = (shifted**2).T @ mask
        offsets = sums / np.maximum(counts, 1)
        means = shifts[:, None] + offsets
        squares = raw_squares - sums * offsets
        products = shifted.T @ shifted - sums * offsets.T
        for i, j in np.argwhere(squares < CANCELLATION_LIMIT * raw_squares):
            _, pair_means, pair_products = _compute_moments(
                matrix[:, [i, j]][present[:, i] & present[:, j]]
            )
            means[i, j], squares[i, j] = pair_means[0], pair_products[0, 0]
            products[i, j] = products[j, i] = pair_products[0, 1]
        yield counts, means, squares, products


def _merge_pairs(left: tuple, right: tuple) -> tuple:
    n_left, left_means, left_squares, left_products = left
    n_right, right_means, right_squares, right_products = right
    delta = right_means - left_means
    right_weight = n_right / np.maximum(n_left + n_right, 1)
    return (
        n_left + n_right,
        np.where(n_left > 0, left_means + delta * right_weight, right_means),
        left_squares + right_squares + delta * delta * (n_left * right_weight),
        left_products + right_products + delta * delta.T * (n_left * right_weight),
    )


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and Pearson correlations for all column pairs, using the rows where both are present.

    A correlation is NaN where either column is constant on those rows.
    """
    input_df = df.selectExpr(
        f"{wide_array_expr([number(name) for name in columns])} AS `values`"
    )
    zeros = np.zeros((len(columns), len(columns)))
    counts, _, squares, products = (
        aggregate_partition_summaries(input_df, _summarise_pairs, _merge_pairs)
        or (zeros,) * 4
    )
    correlations = _pearson((products + products.T) / 2, squares)
    np.fill_diagonal(correlations, np.where(np.diag(squares) > 0, 1.0, np.nan))
    return counts.astype(np.int64), correlations
