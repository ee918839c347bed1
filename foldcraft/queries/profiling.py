"""Queries for column profiles, distributions and correlations of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.operators import correlation, distributions
from foldcraft.operators.frames import numeric_columns
from foldcraft.operators.profile import approx_profile, describe, missing_counts
from foldcraft.operators.quantiles import approx_quantile_edges, bin_by_edges
from foldcraft.plans.exploration import explore_categories, profile_tables
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    FLOWER_NUMERIC_COLUMNS,
    LOAN_NON_FEATURE_COLUMNS,
    flowers,
    table,
    table_path,
)
from foldcraft.queries.sql_parts import (
    unpivot_sql,
    render_per_column,
    equal_width_bin_sql,
    histogram_sql,
    as_double_sql,
)
from foldcraft.runtime import new_run_dir, create_summary_df

DESCRIBED_CAR_COLUMNS = (*CAR_NUMERIC_COLUMNS, "price")


def category_exploration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the values of each categorical column by frequency, and include the column's missing value count."""
    return explore_categories(spark, table_path(sf_dir, "category_train"))


CATEGORY_EXPLORATION_SQL = f"""
    WITH counts AS (SELECT column_name, text, count(*) AS n_rows FROM {unpivot_sql("category_train")}
                    WHERE data_type <> 'double' GROUP BY ALL)
    SELECT column_name, text AS level_text, n_rows,
           row_number() OVER (PARTITION BY column_name, text IS NULL ORDER BY n_rows DESC, text) AS place,
           sum(CASE WHEN text IS NULL THEN n_rows ELSE 0 END) OVER (PARTITION BY column_name)::BIGINT AS n_missing
    FROM counts QUALIFY text IS NOT NULL"""


def loan_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the loan training and test sets: shape, column types, missing values and exact distinct counts."""
    paths = table_path(sf_dir, "loan_train"), table_path(sf_dir, "loan_test")
    return profile_tables(
        spark,
        *paths,
        f"{new_run_dir(spark, 'loan-profile')}/profile.csv",
        "loan_status",
    )


LOAN_PROFILE_SQL = f"""
    WITH cells AS (SELECT 'train' AS origin, * FROM {unpivot_sql("loan_train")}
                   UNION ALL SELECT 'test', * FROM {unpivot_sql("loan_test")})
    SELECT origin, column_name,
           CASE data_type WHEN 'double' THEN 'float' WHEN 'string' THEN 'string' ELSE 'integer' END AS kind,
           count(*) AS n_rows, count(*) OVER (PARTITION BY origin)::INT AS n_columns,
           count(*) OVER (PARTITION BY origin, kind)::INT AS n_same_kind, count(*) - count(text) AS n_missing,
           count(DISTINCT CASE WHEN x = 0 THEN '0' ELSE text END) AS n_distinct
    FROM cells GROUP BY origin, column_name, kind"""


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the null or NaN values in each house column, omitting columns that have none."""
    houses_df = table(spark, sf_dir, "house_train")
    rows = [
        (name, count)
        for name, count in missing_counts(houses_df, houses_df.columns).items()
        if count
    ]
    return create_summary_df(spark, rows, "column_name string, n_missing bigint")


NULL_COUNTS_SQL = f"""
    SELECT column_name, count(*) AS n_missing FROM {unpivot_sql("house_train")} WHERE text IS NULL GROUP BY column_name"""


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of the numeric car columns."""
    return describe(table(spark, sf_dir, "car_train"), DESCRIBED_CAR_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"""
    SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM {unpivot_sql("car_train")} WHERE column_name IN {DESCRIBED_CAR_COLUMNS} GROUP BY column_name"""


def approx_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the car columns in a single pass, with approximate distinct counts and quartiles."""
    cars_df = table(spark, sf_dir, "car_train").drop("id")
    return approx_profile(cars_df, cars_df.columns, DESCRIBED_CAR_COLUMNS)


def approx_quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin car prices into approximate deciles and return the exact row count of each bin."""
    cars_df = table(spark, sf_dir, "car_train")
    edges = approx_quantile_edges(cars_df, "price", 10)
    bin_counts = dict(
        bin_by_edges(cars_df, "price", edges).groupBy("bin").count().collect()
    )
    rows = [
        (i + 1, edges[i], edges[i + 1], bin_counts.get(i, 0))
        for i in range(len(edges) - 1)
    ]
    return create_summary_df(
        spark, rows, "decile int, lo double, hi double, n_rows bigint"
    )


_MEASURES = render_per_column(
    "SELECT id, target, {i} AS i, '{c}' AS g, "
    + as_double_sql("measures[{i} + 1]")
    + " AS x FROM flowers",
    FLOWER_NUMERIC_COLUMNS,
)


def measure_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each flower measurement."""
    histograms_df = distributions.column_histograms(
        flowers(spark, sf_dir), FLOWER_NUMERIC_COLUMNS
    )
    return histograms_df.withColumnRenamed("column_name", "measure_name").drop(
        "density"
    )


MEASURE_HISTOGRAMS_SQL = f"SELECT g AS measure_name, bin, lo, hi, n_rows FROM {histogram_sql(f'({_MEASURES})', 10)}"


def pair_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a 2D histogram per species for each pair of measurements, as a bounded-size alternative to a scatter plot."""
    return distributions.pair_density(
        flowers(spark, sf_dir), FLOWER_NUMERIC_COLUMNS, "target"
    )


PAIR_DENSITY_SQL = f"""
    WITH ranged AS (SELECT *, min(x) OVER (PARTITION BY g) AS low, max(x) OVER (PARTITION BY g) AS high
                    FROM ({_MEASURES}) WHERE x IS NOT NULL),
    binned AS (SELECT *, {equal_width_bin_sql(10)} AS bin FROM ranged)
    SELECT a.g AS x_measure, b.g AS y_measure, a.target, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n_rows
    FROM binned a JOIN binned b ON a.id = b.id AND a.i < b.i GROUP BY ALL"""

_PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of numeric house columns, using rows where both are present."""
    houses_df = table(spark, sf_dir, "house_train")
    return correlation.correlation_matrix(
        houses_df, numeric_columns(houses_df, exclude=["id"])
    )


CORRELATION_MATRIX_SQL = f"""
    WITH cells AS (SELECT id, column_name, x FROM {unpivot_sql("house_train")} WHERE data_type <> 'string'),
    pairs AS (SELECT a.column_name AS column_a, b.column_name AS column_b, a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
              FROM cells a JOIN cells b USING (id))
    SELECT column_a, column_b, count(x) AS n_pairs, {_PEARSON} AS pearson FROM pairs GROUP BY ALL"""


def target_correlation_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the numeric loan features by their signed correlation with the ``loan_status`` label."""
    loans_df = table(spark, sf_dir, "loan_train")
    return correlation.rank_by_label_correlation(
        loans_df, numeric_columns(loans_df, LOAN_NON_FEATURE_COLUMNS), "loan_status"
    )


TARGET_CORRELATION_RANK_SQL = f"""
    WITH pairs AS (SELECT column_name, i, x, loan_status + 0 * x AS y
                   FROM {unpivot_sql("loan_train")} JOIN loan_train USING (id)
                   WHERE data_type <> 'string' AND column_name <> 'loan_status')
    SELECT column_name AS feature, count(x) AS n_pairs, {_PEARSON} AS pearson,
           row_number() OVER (ORDER BY pearson DESC NULLS LAST, i)::INT AS place
    FROM pairs GROUP BY column_name, i"""
