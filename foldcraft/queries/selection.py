"""Feature scoring and feature selection queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import CLASSIFICATION, REGRESSION
from foldcraft.models.logistic import Logistic
from foldcraft.models.selection import (
    MIN_SPARSE_WEIGHT,
    rank_by_score,
    eliminate_features,
    select_by_importance,
    univariate_scores,
    write_importances,
)
from foldcraft.models.trees import RandomForest
from foldcraft.operators.cleaning import fill_missing
from foldcraft.operators.correlation import CorrelationFilter
from foldcraft.operators.feature_scores import (
    classification_feature_scores,
    feature_variances,
    linear_f_scores,
    mutual_information,
)
from foldcraft.operators.frames import numeric_columns, string_columns, with_features
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.plans.features import select_features
from foldcraft.queries.datasets import (
    CAR_NUMERIC_COLUMNS,
    HOUSE_MAX_CORRELATION,
    LOAN_NUMERIC_COLUMNS,
    LOAN_NON_FEATURE_COLUMNS,
    table,
    table_path,
)
from foldcraft.queries.profiling import CORRELATION_MATRIX_SQL
from foldcraft.queries.sql_parts import (
    unpivot_sql,
    table_columns_sql,
    render_per_column,
    as_double_sql,
    quantile_bins_sql,
)
from foldcraft.runtime import new_run_dir, create_summary_df, run_concurrently

MIN_VARIANCE = 0.1
BEST_FEATURES = 4


def variance_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag low-variance features in the categorical table, including one-hot indicators of rare categories."""
    features_df = table(spark, sf_dir, "category_train").drop("id", "target")
    variances = feature_variances(
        features_df, numeric_columns(features_df), string_columns(features_df)
    )
    return variances.selectExpr(
        "*", f"coalesce(pop_variance > {MIN_VARIANCE}D, false) AS kept"
    )


VARIANCE_FILTER_SQL = f"""
    WITH cells AS (SELECT * FROM {unpivot_sql("category_train")} WHERE column_name <> 'target'),
    shares AS (SELECT column_name || '_' || coalesce(text, 'nan') AS feature,
                      count(*) / (SELECT count(*) FROM category_train) AS p
               FROM cells WHERE data_type = 'string' GROUP BY feature)
    SELECT *, coalesce(pop_variance > 0.1, false) AS kept
    FROM (SELECT column_name AS feature, var_pop(x) AS pop_variance
          FROM cells WHERE data_type <> 'string' GROUP BY feature
          UNION ALL SELECT feature, p * (1 - p) FROM shares)"""


def correlation_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag numeric house features that are highly correlated with an earlier column."""
    houses = table(spark, sf_dir, "house_train")
    columns = numeric_columns(houses, exclude=["id", "saleprice"])
    return CorrelationFilter(columns, HOUSE_MAX_CORRELATION).fit(houses).report(spark)


CORRELATION_FILTER_SQL = f"""
    SELECT column_a AS feature, max(abs(pearson)) FILTER (WHERE b.i < a.i) AS max_abs_corr,
           coalesce(max_abs_corr <= 0.94, true) AS kept
    FROM ({CORRELATION_MATRIX_SQL})
    JOIN {table_columns_sql("house_train")} a ON a.column_name = column_a
    JOIN {table_columns_sql("house_train")} b ON b.column_name = column_b
    WHERE 'saleprice' NOT IN (column_a, column_b) GROUP BY column_a"""

_LOAN_VALUES = render_per_column(
    "SELECT '{c}' AS g, {i} AS i, "
    + as_double_sql("{c}")
    + " AS x, loan_status AS y FROM loan_train",
    LOAN_NUMERIC_COLUMNS,
)


def _classification_scores_sql(source: str) -> str:
    return f"""(WITH v AS (SELECT *, avg(x) OVER (PARTITION BY g) AS overall, avg(x) OVER (PARTITION BY g, y) AS own
                         FROM {source} WHERE x IS NOT NULL)
                SELECT g, count(*) AS n_rows,
                       sum((own - overall) ** 2) / nullif(count(DISTINCT y) - 1, 0)
                           / nullif(sum((x - own) ** 2) / nullif(count(*) - count(DISTINCT y), 0), 0) AS f_score,
                       CASE WHEN min(x) >= 0 AND sum(x) > 0 THEN sum((own - overall) ** 2 / overall) END AS chi2_score
                FROM v GROUP BY g)"""


def _mutual_information_sql(source: str) -> str:
    return f"""(SELECT g, count(*) AS n_rows, count(DISTINCT bin)::INT AS n_bins, avg(ln(lift)) AS mutual_info
                FROM (SELECT g, bin, count(*) OVER (PARTITION BY g, bin, y) / count(*) OVER (PARTITION BY g, bin)
                                     * count(*) OVER (PARTITION BY g) / count(*) OVER (PARTITION BY g, y) AS lift
                      FROM {source}) GROUP BY g)"""


def class_feature_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ANOVA F and chi-squared scores for the numeric loan features against loan status."""
    loans = table(spark, sf_dir, "loan_train")
    return classification_feature_scores(
        loans, numeric_columns(loans, LOAN_NON_FEATURE_COLUMNS), "loan_status"
    ).drop("has_negative")


CLASS_FEATURE_SCORES_SQL = f"""
    SELECT g AS feature, coalesce(n_rows, 0) AS n_rows, f_score, chi2_score
    FROM (SELECT unnest({list(LOAN_NUMERIC_COLUMNS)}) AS g) LEFT JOIN {_classification_scores_sql(f"({_LOAN_VALUES})")} USING (g)"""


def class_mutual_information(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mutual information between each decile-binned numeric loan feature and loan status."""
    loans = table(spark, sf_dir, "loan_train")
    return mutual_information(
        loans, numeric_columns(loans, LOAN_NON_FEATURE_COLUMNS), "loan_status"
    )


CLASS_MUTUAL_INFORMATION_SQL = f"""
    SELECT g AS feature, coalesce(n_rows, 0) AS n_rows, coalesce(n_bins, 0) AS n_bins, mutual_info
    FROM (SELECT unnest({list(LOAN_NUMERIC_COLUMNS)}) AS g)
    LEFT JOIN {_mutual_information_sql(quantile_bins_sql(f"(SELECT * FROM ({_LOAN_VALUES}) WHERE x IS NOT NULL)"))} USING (g)"""


def regression_feature_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the linear F statistic and mutual information of each numeric car feature against price."""
    cars = table(spark, sf_dir, "car_train")
    f_scores_df, mutual_info_df = run_concurrently(
        spark,
        lambda: linear_f_scores(cars, CAR_NUMERIC_COLUMNS, "price"),
        lambda: mutual_information(
            cars, CAR_NUMERIC_COLUMNS, "price", continuous_label=True
        ),
    )
    return f_scores_df.join(mutual_info_df.select("feature", "mutual_info"), "feature")


_CAR_VALUES = render_per_column(
    "SELECT id, '{c}' AS g, "
    + as_double_sql("{c}")
    + " AS x, "
    + as_double_sql("price")
    + " AS y FROM car_train",
    CAR_NUMERIC_COLUMNS,
)
REGRESSION_FEATURE_SCORES_SQL = f"""
    WITH v AS (SELECT * FROM ({_CAR_VALUES}) WHERE x + y IS NOT NULL),
    binned AS (SELECT g, a.bin, b.bin AS y FROM {quantile_bins_sql("(SELECT * FROM v)")} a
               JOIN {quantile_bins_sql("(SELECT id, g, y AS x FROM v)")} b USING (id, g))
    SELECT g AS feature, coalesce(n_rows, 0) AS n_rows,
           (n_rows - 2) * r * r / nullif(1 - r * r, 0) AS f_score, mutual_info
    FROM (SELECT unnest({list(CAR_NUMERIC_COLUMNS)}) AS g) LEFT JOIN {_mutual_information_sql("binned")} USING (g)
    LEFT JOIN (SELECT g, {as_double_sql("corr(x, y)")} AS r FROM v GROUP BY g) USING (g)"""


def select_k_best(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the loan features using the scorer that yields the highest score, and select the top four."""
    loans = table(spark, sf_dir, "loan_train")
    columns = numeric_columns(loans, exclude=[*LOAN_NON_FEATURE_COLUMNS, "balance"])
    imputed_df = fill_missing(loans, dict.fromkeys(columns, 0))
    scorer, scores = univariate_scores(
        imputed_df, columns, "loan_status", CLASSIFICATION
    )
    ranking = enumerate(rank_by_score(scores), 1)
    rows = [
        (name, scorer, scores[name], rank, rank <= BEST_FEATURES)
        for rank, name in ranking
    ]
    return create_summary_df(
        spark,
        rows,
        "feature string, scorer string, score double, place int, kept boolean",
    )


SELECT_K_BEST_SQL = f"""
    WITH filled AS (SELECT * REPLACE (coalesce(x, 0) AS x) FROM ({_LOAN_VALUES}) WHERE g <> 'balance'),
    moments AS {_classification_scores_sql("filled")},
    scores AS (SELECT g, 'anova_f' AS scorer, f_score AS score FROM moments
               UNION ALL SELECT g, 'chi2', chi2_score FROM moments WHERE (SELECT min(x) FROM filled) >= 0
               UNION ALL SELECT g, 'mutual_info', mutual_info
               FROM {_mutual_information_sql(quantile_bins_sql("(SELECT * FROM filled)"))})
    SELECT g AS feature, scorer, score, row_number() OVER (ORDER BY score DESC NULLS LAST, i DESC)::INT AS place,
           place <= 4 AS kept
    FROM scores JOIN (SELECT DISTINCT g, i FROM filled) USING (g)
    WHERE scorer = (SELECT scorer FROM scores ORDER BY score DESC NULLS LAST, scorer LIMIT 1)"""


def _load_standardised_loans(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, list[str]]:
    loans = table(spark, sf_dir, "loan_train")
    columns = numeric_columns(loans, LOAN_NON_FEATURE_COLUMNS)
    return Preprocessor(scaled=columns).fit(loans).transform(loans), columns


def recursive_elimination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the loan features by recursive feature elimination (RFE) with logistic regression, keeping half."""
    scaled_df, columns = _load_standardised_loans(spark, sf_dir)
    with Logistic(label="loan_status").trainer(scaled_df) as trainer:
        eliminated = eliminate_features(trainer, columns)
    ranks = dict.fromkeys(columns, 1) | {
        name: rank for rank, name in enumerate(reversed(eliminated), 2)
    }
    rows = [(name, rank, rank == 1) for name, rank in ranks.items()]
    return create_summary_df(spark, rows, "feature string, ranking int, kept boolean")


def l1_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the four loan features with the largest weights in an L1-regularised logistic regression."""
    scaled_df, columns = _load_standardised_loans(spark, sf_dir)
    model = Logistic(label="loan_status", penalty="l1").fit(scaled_df)
    selected = select_by_importance(
        dict(zip(columns, model.importances)), MIN_SPARSE_WEIGHT, BEST_FEATURES
    )
    rows = [
        (name, weight, name in selected)
        for name, weight in zip(columns, model.weights[0])
    ]
    return create_summary_df(spark, rows, "feature string, weight double, kept boolean")


def importance_select(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the numeric house features whose random forest importance is at or above the mean."""
    houses = table(spark, sf_dir, "house_train")
    columns = numeric_columns(houses, exclude=["id", "saleprice"])
    forest = RandomForest(
        label="saleprice", trees=100, max_depth=7, max_features=1 / 3
    ).fit(with_features(houses, columns))
    importances = dict(zip(columns, forest.importances.tolist()))
    write_importances(
        spark, importances, f"{new_run_dir(spark, 'house-importances')}/importances.csv"
    )
    selected = select_by_importance(importances)
    rows = [
        (name, importance, name in selected) for name, importance in importances.items()
    ]
    return create_summary_df(
        spark, rows, "feature string, importance double, kept boolean"
    )


def house_feature_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select house price features by variance, correlation, F score and lasso RFE, and save the result."""
    report = select_features(
        spark,
        table_path(sf_dir, "house_train"),
        new_run_dir(spark, "house-features"),
        "saleprice",
        REGRESSION,
        methods=["variance", "correlation", "univariate", "rfe"],
        scorers=["linear_f"],
        model="lasso",
        encode_strings=False,
    )
    return report.withColumnRenamed("score", "f_score")


def full_selection_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all six selection methods on the loan features and report which method dropped each feature."""
    paths = table_path(sf_dir, "loan_train"), new_run_dir(spark, "loan-features")
    return select_features(spark, *paths, "loan_status").drop("score")
