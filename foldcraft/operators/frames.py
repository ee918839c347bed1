"""DataFrame utilities for column selection, unions, joins and conversion between wide, array and long formats."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StringType

from foldcraft.functions.sqltext import literal, quoted, stack_expr, wide_array_expr
from foldcraft.functions.values import number

FEATURES_COL = "features"
ORIGIN_COL = "origin"
ORIGIN_INDEX_COL = "origin_no"


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns with the given Spark types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, NumericType, exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    return columns_of_type(df, StringType, exclude)


def feature_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric and string column names, except those in ``exclude`` (e.g. id, label and fold)."""
    return columns_of_type(df, (NumericType, StringType), exclude)


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot numeric columns into rows of column index (``slot``), value (``x``) and ``extra_exprs``.

    Aggregating in long format keeps the query plan small regardless of the number of columns.
    """
    values = [(str(slot), number(name)) for slot, name in enumerate(columns)]
    return df.selectExpr(stack_expr(values, ("slot", "x")), *extra_exprs)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_exprs: Sequence[str], *extra_exprs: str
) -> dict[str, list]:
    """Aggregate each column in a single pass over :func:`unpivot_numeric`. Results are all null for empty input."""
    results_by_slot = {}
    if columns:
        agg_df = (
            unpivot_numeric(df, columns, *extra_exprs)
            .groupBy("slot")
            .agg(*map(F.expr, agg_exprs))
        )
        results_by_slot = {slot: results for slot, *results in agg_df.collect()}
    return {
        name: results_by_slot.get(slot, [None] * len(agg_exprs))
        for slot, name in enumerate(columns)
    }


def first_rows_by_id(df: DataFrame, count: int, id_col: str = "id") -> DataFrame:
    """Return the ``count`` rows with the lowest ids. Each task emits only its local top N."""
    return df.orderBy(quoted(id_col)).limit(count)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, tagging each row with its source name (``origin``) and index (``origin_no``)."""
    return union_all(
        df.selectExpr(
            f"{literal(name)} AS {ORIGIN_COL}", f"{index} AS {ORIGIN_INDEX_COL}", "*"
        )
        for index, (name, df) in enumerate(sources.items())
    )


def filter_by_source(
    union_df: DataFrame, origin: str, drop: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of one source in a union. Spark prunes the other sources from the plan."""
    return union_df.filter(f"{ORIGIN_COL} = {literal(origin)}").drop(
        ORIGIN_COL, ORIGIN_INDEX_COL, *drop
    )


def with_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set columns to constants, such as the placeholder label and fold of unlabelled rows."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str = "id") -> DataFrame:
    """Keep the rows whose id appears in ``ids_df``, which is deduplicated before the shuffle."""
    return df.join(ids_df.select(quoted(id_col)).distinct(), id_col, "left_semi")


def join_columns(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str], id_col: str = "id"
) -> DataFrame:
    """Inner-join ``columns`` from ``other_df``, which must have unique ids. Unmatched rows are dropped."""
    return df.join(other_df.select(*map(quoted, [id_col, *columns])), id_col)


def with_mapped_column(
    df: DataFrame, column: str, mapping: Mapping, output_col: str
) -> DataFrame:
    """Add a column by looking up ``column`` in a small mapping (e.g. class index to name). Missing keys give null."""
    map_expr = (
        f"map_from_arrays({literal(list(mapping))}, {literal(list(mapping.values()))})"
    )
    return df.withColumn(
        output_col, F.expr(f"try_element_at({map_expr}, {quoted(column)})")
    )


def array_to_columns(
    df: DataFrame, column: str, names: Sequence[str] | int
) -> DataFrame:
    """Replace a numeric array with one column per element. Missing elements and NaN become null.

    ``names`` is either the output column names or the number of ``feat_<i>`` columns to create.
    """
    names = [f"feat_{i}" for i in range(names)] if isinstance(names, int) else names
    elements = [
        f"nanvl(get({quoted(column)}, {i}), NULL) AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
    index = df.columns.index(column)
    return df.selectExpr(
        *map(quoted, df.columns[:index]),
        *elements,
        *map(quoted, df.columns[index + 1 :]),
    )


def feature_array(
    exprs: Sequence[str], level_counts: Sequence[int] | None = None
) -> Column:
    """Build the ``features`` column for estimators from SQL expressions, casting to double and filling nulls with 0.

    The column metadata stores ``level_counts``: the cardinality of each label-encoded feature, and 0 for the rest.
    """
    array = wide_array_expr([f"coalesce(double({expr}), 0D)" for expr in exprs])
    return F.expr(array).alias(
        FEATURES_COL, metadata={"level_counts": list(level_counts or [0] * len(exprs))}
    )


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assemble numeric columns into the ``features`` array."""
    return df.drop(FEATURES_COL).select(
        "*", feature_array([number(name) for name in columns])
    )


def feature_level_counts(df: DataFrame) -> list[int]:
    """Return the cardinality of each element of ``features``, or 0 if it is not known to be label-encoded."""
    level_counts = df.schema[FEATURES_COL].metadata.get("level_counts")
    return (
        level_counts
        if level_counts is not None
        else [0] * sum(df.selectExpr(f"size({FEATURES_COL})").first() or ())
    )
