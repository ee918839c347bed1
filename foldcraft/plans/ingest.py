"""Ingestion job: load uploaded CSV files into one typed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foldcraft.runtime import materialize, run_concurrently
from foldcraft.sources.tables import read_table, write_json_lines, write_parquet
from foldcraft.sources.uploads import LINE_COLUMNS, header_report, parse_uploads


def ingest_uploads(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    columns: Mapping[str, str],
    id_col: str = "id",
) -> DataFrame:
    """Parse a table of CSV lines using the ``columns`` schema (name to type) and quarantine invalid lines.

    Writes valid rows to ``accepted``, other lines with their raw text and status to ``quarantine``, and each
    file's missing and extra columns to ``headers``. Reruns overwrite all three outputs, so the job is idempotent.
    """
    lines_df = read_table(spark, lines_path)
    is_accepted = col("status") == "ok"
    rejected_text = when(~is_accepted, col("line_text"))
    parsed_df = materialize(
        parse_uploads(lines_df, columns, id_col).withColumn("line_text", rejected_text)
    )
    run_concurrently(
        spark,
        lambda: write_parquet(
            parsed_df.filter(is_accepted).drop("line_text", "status"),
            f"{output_dir}/accepted",
        ),
        lambda: write_parquet(
            parsed_df.filter(~is_accepted).select(*LINE_COLUMNS, "status"),
            f"{output_dir}/quarantine",
        ),
        lambda: write_json_lines(
            header_report(lines_df, columns), f"{output_dir}/headers"
        ),
    )
    return parsed_df.drop("line_text")
