"""Parsing of CSV uploads stored as one row per line: ``file_id``, ``line_no`` (0 is the header) and ``line_text``.

Each file has its own header, so lines are joined to their header on ``file_id``. A file is never collected
into a single task, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.csvtext import (
    inferred_type,
    parse_field,
    split_csv_fields,
    null_if_missing,
)
from foldcraft.functions.sqltext import array_expr, literal, quoted
from foldcraft.operators.lookup import lookup_join

LINE_COLUMNS = ("file_id", "line_no", "line_text")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return ``file_id`` and column ``names`` for each file with a header. ``names`` is null if quoting is malformed."""
    header_lines = (
        lines.filter("line_no = 0 AND line_text <> ''")
        .select("file_id", "line_text")
        .distinct()
    )
    return header_lines.selectExpr(
        "file_id", f"{split_csv_fields('line_text')} AS names"
    )


def _split_records(lines: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Deduplicate the non-empty data lines, join them to their file's layout and split them into ``fields``."""
    data_lines = (
        lines.filter("line_no <> 0 AND line_text <> ''")
        .select(*LINE_COLUMNS)
        .distinct()
    )
    joined_df = lookup_join(data_lines, layouts_df, "file_id", spread_by="line_no")
    return joined_df.withColumn("fields", expr(split_csv_fields("line_text")))


def header_report(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Report the missing and extra columns in each file's header, relative to the expected ``columns``."""
    expected_names = literal(list(columns))
    headers_df = (
        lines.select("file_id").distinct().join(parse_headers(lines), "file_id", "left")
    )
    return headers_df.selectExpr(
        "file_id",
        "names IS NOT NULL AS has_header",
        f"array_except({expected_names}, coalesce(names, array())) AS missing_columns",
        f"array_except(coalesce(names, array()), {expected_names}) AS extra_columns",
    )


def parse_uploads(
    lines: DataFrame, columns: Mapping[str, str], id_col: str = "id"
) -> DataFrame:
    """Parse and validate uploads, returning one row per record with its ``status`` and typed values.

    ``columns`` maps column names to types. Values are null unless the status is ``ok``. The other statuses are
    ``no_id`` (the file has no valid header containing the id column), ``malformed`` (invalid quoting or more
    fields than the header) and ``bad_value`` (a missing id, or a field that cannot be parsed as its type).
    """
    column_indices = {name: i for i, name in enumerate(columns)}
    if id_col not in column_indices:
        raise ValueError(f"The expected columns must include {id_col}.")
    header_positions = array_expr(
        f"int(array_position(names, {literal(name)})) - 1" for name in columns
    )
    layouts_df = parse_headers(lines).selectExpr(
        "file_id", "size(names) AS width", f"{header_positions} AS places"
    )
    raw_df = _split_records(lines, layouts_df).selectExpr(
        *LINE_COLUMNS,
        f"""CASE WHEN coalesce(places[{column_indices[id_col]}], -1) < 0 THEN 'no_id'
                 WHEN fields IS NULL OR size(fields) > width THEN 'malformed' END AS fault""",
        *(
            f"{null_if_missing(f'get(fields, places[{i}])')} AS text_{i}"
            for i in column_indices.values()
        ),
    )
    typed_df = raw_df.selectExpr(
        "*",
        *(
            f"{parse_field(f'text_{i}', columns[name])} AS value_{i}"
            for name, i in column_indices.items()
        ),
    )
    parse_error_exprs = [
        f"(text_{i} IS NOT NULL AND value_{i} IS NULL)" for i in column_indices.values()
    ]
    has_bad_value = " OR ".join(
        [f"value_{column_indices[id_col]} IS NULL", *parse_error_exprs]
    )
    validated_df = typed_df.selectExpr(
        "*", f"coalesce(fault, IF({has_bad_value}, 'bad_value', 'ok')) AS status"
    )
    value_exprs = (
        f"IF(status = 'ok', value_{i}, NULL) AS {quoted(name)}"
        for name, i in column_indices.items()
    )
    return validated_df.selectExpr(*LINE_COLUMNS, "status", *value_exprs)


def infer_upload_types(lines: DataFrame) -> DataFrame:
    """Return the record count, missing-value count and narrowest inferred type for each column of each file."""
    headers_df = parse_headers(lines)
    records_df = _split_records(
        lines, headers_df.selectExpr("file_id", "size(names) AS width")
    )
    padded_fields = "concat(fields, array_repeat('', width - size(fields)))"
    exploded_df = records_df.selectExpr(
        "file_id",
        f"posexplode(IF(size(fields) <= width, {padded_fields}, NULL)) AS (pos, field)",
    )
    column_stats_df = (
        exploded_df.selectExpr("file_id", "pos", f"{null_if_missing('field')} AS field")
        .groupBy("file_id", "pos")
        .agg(
            expr("count(*) AS n_records"),
            expr("count_if(field IS NULL) AS n_missing"),
            expr(f"{inferred_type('field')} AS inferred_type"),
        )
    )
    header_columns_df = headers_df.selectExpr(
        "file_id", "posexplode(names) AS (pos, column_name)"
    )
    return header_columns_df.join(column_stats_df, ["file_id", "pos"], "left").fillna(
        {"n_records": 0, "n_missing": 0, "inferred_type": "string"}
    )
