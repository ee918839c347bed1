"""Exact interpolated quantiles over multiple columns, plus quantile and equal-width binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foldcraft.functions.sqltext import literal, stack_expr
from foldcraft.functions.values import bin_index_expr, number
from foldcraft.operators.ordering import RowOrder

# Sketches are first merged within SKETCH_GROUPS partition groups, each emitting SKETCH_POINTS evenly spaced quantiles.
SKETCH_GROUPS = 64
SKETCH_POINTS = 1000
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY + 0.5 / SKETCH_POINTS.
SKETCH_ACCURACY = 10_000


def quantile_edges(
    df: DataFrame, value_exprs: Sequence[str], n_bins: int, n_rows: int | None = None
) -> list[list[float]]:
    """Return ``n_bins + 1`` exact quantiles, from minimum to maximum, for each SQL expression.

    Nulls are ignored, and an all-null expression yields no edges. Spark's exact ``percentile`` holds all
    distinct values of a column in one task; this function ranks only the values near each quantile.
    """
    long_df = df.selectExpr(
        stack_expr(
            [(str(slot), expr) for slot, expr in enumerate(value_exprs)],
            ("slot", "value"),
        )
    )
    n_values = len(value_exprs) * (df.count() if n_rows is None else n_rows)
    order = RowOrder(
        long_df.filter("value IS NOT NULL"), "value + 0D", "slot", n_values
    )
    ranks_by_slot = {
        slot: [divmod(j * (n - 1), n_bins) for j in range(n_bins + 1)]
        for slot, n in order.sizes.items()
    }
    neighbours = order.keys_at(
        {
            slot: [
                i + offset
                for i, remainder in ranks
                for offset in (0, min(remainder, 1))
            ]
            for slot, ranks in ranks_by_slot.items()
        }
    )
    edges = [[] for _ in value_exprs]
    for slot, ranks in ranks_by_slot.items():
        lows, highs = neighbours[slot][0::2], neighbours[slot][1::2]
        edges[slot] = [
            low + (high - low) * (remainder / n_bins)
            for low, high, (_, remainder) in zip(lows, highs, ranks)
        ]
    return edges


def partial_sketches(df: DataFrame, agg_exprs: Sequence[str]) -> DataFrame:
    """Evaluate ``agg_exprs`` per partition group, so that no single task has to merge every partition's sketch."""
    return df.groupBy(spark_partition_id() % SKETCH_GROUPS).agg(*map(F.expr, agg_exprs))


def quantile_sketch(value_expr: str) -> str:
    """Return a SQL aggregate for :func:`partial_sketches`: the non-null count and equally weighted quantile points."""
    midpoints = literal([(j + 0.5) / SKETCH_POINTS for j in range(SKETCH_POINTS)])
    return f"struct(count({value_expr}) AS n, percentile_approx({value_expr}, {midpoints}, {SKETCH_ACCURACY}) AS points)"


def merge_quantile_sketches(sketch_col: str, probabilities: Sequence[float]) -> str:
    """Return a SQL aggregate that merges a :func:`quantile_sketch` column into quantiles at ``probabilities``.

    Probabilities must be positive. The quantiles are null if the sketches are empty.
    """
    points_expr = f"sort_array(flatten(collect_list(transform({sketch_col}.points, _x -> struct(_x AS x, {sketch_col}.n AS n)))))"
    initial_expr = "struct(double(NULL) AS x, _share * aggregate(_points.n, 0L, (_sum, _n) -> _sum + _n) AS rest)"
    merge_expr = (
        "IF(_at.rest > 0, struct(_point.x AS x, _at.rest - _point.n AS rest), _at)"
    )
    quantile_expr = (
        f"aggregate(_points, {initial_expr}, (_at, _point) -> {merge_expr}).x"
    )
    return f"transform(array({points_expr}), _points -> transform({literal(list(probabilities))}, _share -> {quantile_expr}))[0]"


def approx_quantile_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Return approximate quantile edges from a single-pass sketch. The minimum and maximum are exact."""
    value_expr = number(column)
    sketches_df = partial_sketches(
        df,
        [
            f"min({value_expr}) AS low",
            f"{quantile_sketch(value_expr)} AS q",
            f"max({value_expr}) AS high",
        ],
    )
    upper_edges_expr = merge_quantile_sketches(
        "q", [j / n_bins for j in range(1, n_bins + 1)]
    )
    low, upper_edges, high = sketches_df.selectExpr(
        "min(low)", upper_edges_expr, "max(high)"
    ).first()
    return [] if low is None else [low, *upper_edges[:-1], high]


def bin_by_edges(
    df: DataFrame, column: str, edges: Sequence[float], output_col: str = "bin"
) -> DataFrame:
    """Add a 0-based (lo, hi] bin index. The first bin includes its lower edge, and missing values map to null."""
    return df.withColumn(output_col, F.expr(bin_index_expr(column, edges[1:-1])))


def quantile_bins(
    df: DataFrame,
    column: str,
    n_bins: int,
    output_col: str = "bin",
    n_rows: int | None = None,
) -> DataFrame:
    """Add a bin index from exact quantiles. Edges are deduplicated, so there may be fewer than ``n_bins`` bins."""
    (edges,) = quantile_edges(df, [number(column)], n_bins, n_rows)
    return bin_by_edges(df, column, sorted(set(edges)), output_col)


def equal_width_bins(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Add ``bin``, ``lo`` and ``hi`` columns for equal-width (lo, hi] bins over the column's range.

    The lowest edge is extended by 0.1% of the range so that the first bin includes the minimum.
    """
    value_expr = number(column)
    low, high = df.selectExpr(
        f"coalesce(min({value_expr}), 0D)", f"coalesce(max({value_expr}), 0D)"
    ).first()
    start, span = literal(low), literal(high - low)
    bin_expr = (
        f"least(greatest(ceil(({value_expr} - {start}) * {bins} / {span}) - 1, 0), {bins - 1})"
        if high > low
        else "0"
    )
    return df.selectExpr(
        "*", f"int(IF({value_expr} IS NULL, NULL, {bin_expr})) AS bin"
    ).selectExpr(
        "*",
        f"{start} + bin * {span} / {bins} - IF(bin = 0, 0.001D * {span}, 0D) AS lo",
        f"{start} + (bin + 1) * {span} / {bins} AS hi",
    )
