"""Rule-based row transformations: imputation, labelled binning, threshold classification and class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import literal, quoted
from foldcraft.functions.values import bin_index_expr, number, nan_to_null
from foldcraft.operators.lookup import TABLE_BYTES, lookup_join
from foldcraft.runtime import materialize


@dataclass(frozen=True)
class LabelledBins:
    """Labelled [lo, hi) bins defined by ascending ``edges``. Missing and out-of-range values map to ``fill``."""

    edges: Sequence[float]
    labels: Sequence[str]
    fill: str = "missing"

    def __post_init__(self) -> None:
        if not self.labels or len(self.labels) != len(self.edges) - 1:
            raise ValueError(
                "There must be one label for each pair of neighbouring edges."
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("Bin edges must be strictly ascending.")

    @classmethod
    def decades(cls, start: int, stop: int, fill: str = "missing") -> LabelledBins:
        """Create one bin per decade from ``start`` to ``stop``, with labels such as ``1990-99``."""
        edges = list(range(start, stop + 1, 10))
        return cls(
            edges, [f"{year}-{(year + 9) % 100:02d}" for year in edges[:-1]], fill
        )

    def label_of(self, column: str) -> str:
        value_sql = number(column)
        fill_sql = literal(self.fill)
        edge_labels = zip(self.edges, [self.fill, *self.labels])
        branches = " ".join(
            f"WHEN {value_sql} < {literal(edge)} THEN {literal(label)}"
            for edge, label in edge_labels
        )
        return f"CASE {branches} ELSE {fill_sql} END"


def fill_missing(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN with a constant per column. Columns not in ``df`` are ignored."""
    return df.withColumns(
        {
            field.name: expr(
                f"coalesce({nan_to_null(field.name, field.dataType)}, {literal(fill_values[field.name])})"
            )
            for field in df.schema
            if field.name in fill_values
        }
    )


def apply_bins(df: DataFrame, rules: Mapping[str, LabelledBins]) -> DataFrame:
    """Replace each column in ``rules`` with its bin label, ``<column>_binned``. Columns not in ``df`` are ignored."""
    columns = [name for name in rules if name in df.columns]
    return df.withColumns(
        {f"{name}_binned": expr(rules[name].label_of(name)) for name in columns}
    ).drop(*columns)


def classify_by_thresholds(
    df: DataFrame, column: str, thresholds: Sequence[float], output: str = "prediction"
) -> DataFrame:
    """Add a rule-based baseline prediction: class 0 up to and including the first threshold, then class 1, etc."""
    return df.withColumn(output, expr(bin_index_expr(column, thresholds)))


def with_class_weights(
    df: DataFrame, label: str, output: str = "weight", id_col: str = "id"
) -> DataFrame:
    """Add a weight column that balances the classes: the majority class count divided by the row's class count."""
    key = quoted(label)
    class_counts_df = materialize(
        df.dropna(subset=[key]).groupBy(key).agg(expr("count(*) AS _n"))
    )
    max_count, table_bytes = class_counts_df.selectExpr(
        "coalesce(max(_n), 0)", TABLE_BYTES
    ).first()
    weights_df = class_counts_df.selectExpr(
        key, f"{literal(max_count)} / _n AS {quoted(output)}"
    )
    base_df = df.drop(output)
    return lookup_join(base_df, weights_df, label, id_col, table_bytes).select(
        *map(quoted, [*base_df.columns, output])
    )
