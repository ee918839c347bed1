"""Exploratory analysis and profiling jobs for new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import IntegralType, StringType

from foldcraft.operators.frames import (
    ORIGIN_INDEX_COL,
    columns_of_type,
    first_rows_by_id,
    union_sources,
    with_mapped_column,
)
from foldcraft.operators.profile import (
    column_profile,
    missing_counts,
    ranked_value_counts,
    value_counts,
)
from foldcraft.plans.reports import log, show
from foldcraft.runtime import run_concurrently
from foldcraft.sources.tables import read_table, write_csv


def explore_categories(
    spark: SparkSession, input_path: str, id_col: str = "id"
) -> DataFrame:
    """Rank each string and integer column's values by frequency, and log the first rows and missing-value counts."""
    df = read_table(spark, input_path)
    _, missing_by_column, counts_df = run_concurrently(
        spark,
        lambda: show("First rows", first_rows_by_id(df, 10, id_col)),
        lambda: missing_counts(df, df.columns),
        lambda: ranked_value_counts(
            df, columns_of_type(df, (StringType, IntegralType), exclude=[id_col])
        ),
    )
    log.info("Missing values per column: %s", missing_by_column)
    return with_mapped_column(counts_df, "column_name", missing_by_column, "n_missing")


def profile_tables(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    report_path: str,
    label: str,
    id_col: str = "id",
) -> DataFrame:
    """Profile the columns of the train and test tables, and write the profile as CSV."""
    train_df = read_table(spark, train_path)
    test_df = read_table(spark, test_path)
    train_profile, test_profile, *_ = run_concurrently(
        spark,
        lambda: column_profile(train_df, train_df.drop(id_col).columns),
        lambda: column_profile(test_df, test_df.drop(id_col).columns),
        lambda: show("First labelled rows", first_rows_by_id(train_df, 5, id_col)),
        lambda: show("First unlabelled rows", first_rows_by_id(test_df, 5, id_col)),
        lambda: show(
            f"Rows per {label}", value_counts(train_df, [label]).orderBy(desc("n_rows"))
        ),
    )
    profile = union_sources({"train": train_profile, "test": test_profile}).drop(
        ORIGIN_INDEX_COL
    )
    write_csv(profile.coalesce(1), report_path)
    return profile
