"""Standardise numeric columns to zero mean and unit population variance."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import literal
from foldcraft.functions.values import number
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import unpivot_numeric
from foldcraft.stages import FittedStage, Stage

_SUMMARY_AGGREGATES = (
    "count(x) AS n",
    "avg(x) AS mean",
    "var_pop(x) AS variance",
    "min(x) AS low",
    "max(x) AS high",
)


def _pooled_mean_std(partial_stats: Sequence[Row]) -> list[float | None]:
    """Combine a column's partial statistics into its overall mean and standard deviation.

    For a constant column, return its exact value and 1 to avoid floating-point error.
    """
    if not partial_stats:
        return [None, 1.0]
    if min(stats.low for stats in partial_stats) == max(
        stats.high for stats in partial_stats
    ):
        return [partial_stats[0].low, 1.0]
    count = sum(stats.n for stats in partial_stats)
    mean = math.fsum(stats.mean * (stats.n / count) for stats in partial_stats)
    variance = math.fsum(
        (stats.variance + (stats.mean - mean) ** 2) * (stats.n / count)
        for stats in partial_stats
    )
    return [mean, math.sqrt(variance) or 1.0]


@dataclass(eq=False)
class Standardizer(Stage):
    """Computes each column's mean and population standard deviation in one pass, ignoring missing values."""

    columns: Sequence[str] = ()

    def _summarise(self, df: DataFrame, *group_cols: str) -> list[Row]:
        if not self.columns:
            return []
        long_df = unpivot_numeric(df, self.columns, *group_cols).filter("x IS NOT NULL")
        return (
            long_df.groupBy("slot", *group_cols)
            .agg(*map(expr, _SUMMARY_AGGREGATES))
            .collect()
        )

    def _model(self, partial_stats: Sequence[Row]) -> StandardizerModel:
        scales = (
            _pooled_mean_std([stats for stats in partial_stats if stats.slot == slot])
            for slot in range(len(self.columns))
        )
        return StandardizerModel(dict(zip(self.columns, scales)))

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return self._model(self._summarise(dataset))

    def fit_per_fold(
        self, folded_df: DataFrame, folds: Sequence[int]
    ) -> list[StandardizerModel]:
        fold_stats = self._summarise(folded_df.filter(f"{FOLD_COL} >= 0"), FOLD_COL)
        return [
            self._model([stats for stats in fold_stats if stats[FOLD_COL] != fold])
            for fold in folds
        ]


@dataclass(eq=False)
class StandardizerModel(FittedStage):
    """Standardises columns using the mean and standard deviation in ``scales``. Missing values remain null."""

    scales: Mapping[str, Sequence[float]]

    def scaled(self, column: str) -> str:
        mean, std = self.scales[column]
        return f"({number(column)} - {literal(mean)}) / {literal(std)}"

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {name: expr(self.scaled(name)) for name in self.scales}
        )
