"""Pearson correlation tables and a filter that drops highly correlated features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.values import number
from foldcraft.operators.frames import aggregate_per_column
from foldcraft.operators.moments import pairwise_correlations
from foldcraft.runtime import create_summary_df
from foldcraft.stages import FittedStage, Stage


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair, using pairwise-complete rows. Undefined correlations are null."""
    counts, correlations = pairwise_correlations(df, columns)
    return create_summary_df(
        df.sparkSession,
        [
            (columns[i], columns[j], int(counts[i, j]), _nan_to_none(r))
            for (i, j), r in np.ndenumerate(correlations)
        ],
        "column_a string, column_b string, n_pairs bigint, pearson double",
    )


def label_correlations(
    df: DataFrame, columns: Sequence[str], label: str
) -> dict[str, tuple[int, float | None]]:
    """Return each column's row count and correlation with the label, over the rows where neither is missing."""
    x = "IF(y IS NULL, NULL, x)"
    y = "IF(x IS NULL, NULL, y)"
    pearson = f"try_divide(covar_pop(x, y), stddev_pop({x}) * stddev_pop({y}))"
    aggregates = [
        f"count({x})",
        f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {pearson}, NULL)",
    ]
    stats = aggregate_per_column(df, columns, aggregates, f"{number(label)} AS y")
    return {
        name: (count or 0, r if r is None else max(-1.0, min(r, 1.0)))
        for name, (count, r) in stats.items()
    }


def rank_by_label_correlation(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Rank columns by signed correlation with the label, descending with nulls last. Ties keep the input order."""
    stats = label_correlations(df, columns, label)
    ranked_columns = sorted(
        columns, key=lambda name: np.inf if stats[name][1] is None else -stats[name][1]
    )
    return create_summary_df(
        df.sparkSession,
        [(name, *stats[name], rank) for rank, name in enumerate(ranked_columns, 1)],
        "feature string, n_pairs bigint, pearson double, place int",
    )


def strongest_earlier(correlations: np.ndarray) -> list[float | None]:
    """Return each feature's maximum absolute correlation with any preceding feature, or ``None`` if undefined."""
    return [
        _nan_to_none(np.fmax.reduce(np.abs(row[:i]), initial=np.nan))
        for i, row in enumerate(correlations)
    ]


def non_redundant_indices(
    max_correlations: Sequence[float | None], threshold: float
) -> list[int]:
    """Return the indices of features whose :func:`strongest_earlier` value is ``None`` or at most the threshold."""
    return [
        i
        for i, value in enumerate(max_correlations)
        if value is None or value <= threshold
    ]


@dataclass(eq=False)
class CorrelationFilter(Stage):
    """Drops columns whose absolute correlation with any preceding column, dropped or not, exceeds the threshold."""

    columns: Sequence[str] = ()
    threshold: float = 0.91

    def _fit(self, dataset: DataFrame) -> CorrelationFilterModel:
        max_correlations = strongest_earlier(
            pairwise_correlations(dataset, self.columns)[1]
        )
        selected_columns = [
            self.columns[i]
            for i in non_redundant_indices(max_correlations, self.threshold)
        ]
        return CorrelationFilterModel(
            dict(zip(self.columns, max_correlations)), selected_columns
        )


@dataclass(eq=False)
class CorrelationFilterModel(FittedStage):
    """Fitted correlation filter that drops the evaluated columns not listed in ``kept``.

    ``strongest`` maps each column to its maximum absolute correlation with any preceding column.
    """

    strongest: dict[str, float | None]
    kept: Sequence[str]

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, value, name in self.kept) for name, value in self.strongest.items()
        ]
        return create_summary_df(
            spark, rows, "feature string, max_abs_corr double, kept boolean"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*(name for name in self.strongest if name not in self.kept))
