"""Reading and writing tables as Parquet or as CSV with a header."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from foldcraft.functions.csvtext import (
    OPEN_LINE_PATTERN,
    inferred_type,
    null_if_missing,
)
from foldcraft.functions.sqltext import quoted
from foldcraft.sources import files

SCHEMA_FILE = "_schema.json"
# Marks a directory as written by this library, so a later run may overwrite it.
OUTPUT_MARKER = "_foldcraft_output"
CSV_DIALECT = {"header": True, "escape": '"'}
# A nullValue that never matches real data, so only unquoted empty fields read as null and "" stays an empty string.
UNUSED_NULL_MARKER = "\x00null\x00"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet or CSV file or directory, detecting the format from the file extension."""
    is_parquet = path.rstrip("/").endswith(".parquet")
    if not is_parquet and not path.endswith(".csv"):
        is_parquet = (files.first_data_file(spark, path) or "").endswith(".parquet")
    if not is_parquet:
        return read_csv(spark, path, schema)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def _has_multi_line_records(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines, detected as a line that ends inside a quoted field."""
    lines = spark.read.text(path)
    return not lines.filter(
        lines.value.contains('"') & lines.value.rlike(OPEN_LINE_PATTERN)
    ).isEmpty()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV with a header.

    Output from :func:`write_csv` round-trips exactly. Other files must have matching headers. Their common
    missing-value tokens become null, and columns are cast by name to the types in ``schema``, or to types
    inferred from all rows if no schema is given.

    Spark can split a large file across tasks only if no field contains a line break. If ``multi_line`` is
    not set, a parallel scan detects this. A record with more or fewer fields than the header fails the job
    that reads it, regardless of which columns that job selects.
    """
    reader = spark.read.options(**CSV_DIALECT, columnPruning=False)
    if files.exists(spark, f"{path}/{SCHEMA_FILE}"):
        saved_schema = StructType.fromJson(
            files.read_json(spark, f"{path}/{SCHEMA_FILE}")
        )
        df = reader.csv(
            path,
            saved_schema,
            multiLine=True,
            lineSep="\n",
            nullValue=UNUSED_NULL_MARKER,
            mode="FAILFAST",
        )
        if schema is None:
            return df
    else:
        multi_line = (
            _has_multi_line_records(spark, path) if multi_line is None else multi_line
        )
        raw_df = reader.csv(
            path, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
        )
        df = raw_df.selectExpr(
            *(
                f"{null_if_missing(quoted(name))} AS {quoted(name)}"
                for name in raw_df.columns
            )
        )
    if schema is None:
        inferred_types = df.selectExpr(
            *(inferred_type(quoted(name)) for name in df.columns)
        ).first()
        column_types = dict(zip(df.columns, inferred_types))
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        column_types = {
            field.name: field.dataType.simpleString() for field in declared_schema
        }
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in column_types.items()
        )
    )


@contextmanager
def _overwrite_writer(df: DataFrame, path: str) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``path`` and add the output marker after a successful write.

    The path must be new, empty or contain only a previous marked output, and must not be an input of ``df``.
    """
    spark = df.sparkSession
    existing_names = [
        name for name in files.list_names(spark, path) if name != "_temporary"
    ]
    has_only_output_files = all(
        name.startswith(("part-", "_", ".part-", "._")) or "=" in name
        for name in existing_names
    )
    if existing_names and not (
        OUTPUT_MARKER in existing_names and has_only_output_files
    ):
        raise FileExistsError(
            f"{path} holds files that are not part of an earlier output."
        )
    output_dir = files.absolute_path(spark, path) + "/"
    if existing_names and any(
        (unquote(urlparse(input_file).path) + "/").startswith(output_dir)
        for input_file in df.inputFiles()
    ):
        raise ValueError(f"{path} is an input of the table that would replace it.")
    yield df.write.mode("overwrite" if existing_names else "append").option(
        "partitionOverwriteMode", "static"
    )
    files.write_json(spark, f"{path}/{OUTPUT_MARKER}", {})


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per task plus a schema sidecar file, preserving whitespace, quotes and line breaks."""
    with _overwrite_writer(df, path) as writer:
        writer.csv(
            path,
            lineSep="\n",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **CSV_DIALECT,
        )
    files.write_json(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue())


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, overwriting any previous output."""
    with _overwrite_writer(df, path) as writer:
        writer.parquet(path, partitionBy=list(partition_by) or None)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, overwriting any previous output."""
    with _overwrite_writer(df, path) as writer:
        writer.json(path)


def write_predictions(
    df: DataFrame, output_dir: str, name: str, label: str, id_col: str = "id"
) -> str:
    """Write the id and predicted label columns to ``<output_dir>/<name>.csv`` and return that path."""
    path = f"{output_dir}/{name}.csv"
    write_csv(df.select(quoted(id_col), quoted(label)), path)
    return path
