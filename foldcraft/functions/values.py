"""Scalar SQL expressions for missing values, category levels and binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from foldcraft.functions.sqltext import count_cuts_below, literal, quoted

# Sentinel category levels for missing numeric and string values.
MISSING_NUMBER = -9999999
MISSING_TEXT = "nan"


def number(column: str) -> str:
    """Cast the column to double and replace NaN with null."""
    return f"nanvl(double({quoted(column)}), NULL)"


def nan_to_null(column: str, data_type: DataType) -> str:
    """Replace NaN with null, preserving the column's type."""
    identifier = quoted(column)
    return (
        f"IF(isnan({identifier}), NULL, {identifier})"
        if isinstance(data_type, (FloatType, DoubleType))
        else identifier
    )


def level(column: str, data_type: DataType, is_numeric: bool | None = None) -> str:
    """Convert the column to a category level, using a sentinel level for missing values.

    Numbers are truncated toward zero and other types are cast to string. ``is_numeric`` overrides that choice, for
    columns that had a different type at fit time.
    """
    value = nan_to_null(column, data_type)
    if isinstance(data_type, NumericType) if is_numeric is None else is_numeric:
        return f"coalesce(bigint({value}), {literal(MISSING_NUMBER)})"
    return f"coalesce(string({value}), {literal(MISSING_TEXT)})"


def index_in_levels(value: str, levels: Sequence) -> str:
    """Look up the 0-based index of a value in a short list of levels, or -1 if it is not found."""
    return (
        f"(array_position({literal(list(levels))}, {value}) - 1)" if levels else "-1L"
    )


def label_count(column: str, delimiter: str) -> str:
    """Count the labels in a delimited string. The delimiter is matched literally; null and empty count as 1."""
    if not delimiter:
        raise ValueError("The label delimiter must not be empty.")
    text = f"coalesce(string({quoted(column)}), '')"
    delimiter_chars = f"length({text}) - length(replace({text}, {literal(delimiter)}))"
    return f"int(({delimiter_chars}) DIV {len(delimiter)} + 1)"


def bin_index_expr(column: str, inner_edges: Sequence[float]) -> str:
    """Compute the 0-based index of a value's (lo, hi] bin from ascending edges, or null if the value is missing."""
    if list(inner_edges) != sorted(inner_edges):
        raise ValueError("Cut points must be in ascending order.")
    return f"IF({number(column)} IS NULL, NULL, {count_cuts_below(quoted(column), inner_edges)})"


def above_threshold(column: str, threshold: float = 0.5) -> str:
    """Binarise a score: 1 if strictly above the threshold, otherwise 0, and null if the score is missing."""
    return f"int({number(column)} > {literal(float(threshold))})"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """Compute the 0-based equal-width [lo, hi) bin index. The last bin is closed; a zero-width range gives 0."""
    bin_index = (
        f"least(floor(({value} - {low}) * {bins} / ({high} - {low})), {bins - 1})"
    )
    return f"int(CASE WHEN {value} IS NULL THEN NULL WHEN {high} > {low} THEN {bin_index} ELSE 0 END)"
