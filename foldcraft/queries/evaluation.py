"""Queries that evaluate and ensemble the scores and price predictions logged by external models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from foldcraft.functions.sqltext import literal, stack_expr
from foldcraft.functions.values import above_threshold
from foldcraft.operators import class_reports
from foldcraft.operators.cleaning import classify_by_thresholds
from foldcraft.operators.distributions import histogram, kernel_density
from foldcraft.operators.frames import join_columns, filter_by_ids
from foldcraft.operators.metrics import evaluate, metric_table
from foldcraft.operators.separation import approx_auc_ks, compute_auc_ks
from foldcraft.operators.voting import fold_averages, latest_predictions, votes
from foldcraft.plans.scoring import submit_votes
from foldcraft.plans.training import REGRESSION_METRICS
from foldcraft.queries.datasets import (
    LOGGED_CAR_MODELS,
    PETAL_THRESHOLDS,
    flowers,
    load_labelled_cars,
    table,
)
from foldcraft.queries.ingestion import FLOWER_FEATURE_TABLE_SQL
from foldcraft.queries.sql_parts import histogram_sql, as_double_sql
from foldcraft.runtime import materialize, new_run_dir

MODEL_AND_FOLD = ("model_name", "fold")


def _load_loan_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the deduplicated loan scores with their predicted class and true label."""
    scores_df = (
        table(spark, sf_dir, "loan_scores")
        .select("id", *MODEL_AND_FOLD, "probability")
        .distinct()
    )
    labelled_df = join_columns(
        scores_df, table(spark, sf_dir, "loan_train"), ["loan_status"]
    )
    return labelled_df.withColumn("prediction", expr(above_threshold("probability")))


JUDGED_LOANS_SQL = f"""(
    SELECT model_name, fold, loan_status AS y, {as_double_sql("probability")} AS p, (p > 0.5)::INT AS called
    FROM (SELECT DISTINCT * FROM loan_scores) JOIN loan_train USING (id))"""


def classification_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and log loss for each logged classifier and fold."""
    predictions_df = _load_loan_predictions(spark, sf_dir)
    metric_names = ["accuracy", "precision", "recall", "f1", "log_loss"]
    metrics_df = metric_table(
        predictions_df,
        metric_names,
        "loan_status",
        probability="probability",
        by=MODEL_AND_FOLD,
    )
    return metrics_df.withColumnsRenamed(
        {name: f"{name}_score" for name in ("precision", "recall", "f1")}
    )


CLASSIFICATION_METRICS_SQL = f"""
    WITH good AS (
        SELECT model_name, fold, count(*) AS n_rows, avg((y = called)::INT) AS accuracy,
               coalesce(sum(y * called) / nullif(sum(called), 0), 0) AS precision_score,
               coalesce(sum(y * called) / nullif(sum(y), 0), 0) AS recall_score,
               coalesce(2 * sum(y * called) / nullif(sum(y + called), 0), 0) AS f1_score,
               avg(-ln(least(greatest(CASE y WHEN 1 THEN p ELSE 1 - p END, 1e-15), 1 - 1e-15))) AS log_loss
        FROM {JUDGED_LOANS_SQL} WHERE p BETWEEN 0 AND 1 GROUP BY model_name, fold)
    SELECT model_name, fold, coalesce(n_rows, 0) AS n_rows, n_all - coalesce(n_rows, 0) AS n_bad,
           good.* EXCLUDE (model_name, fold, n_rows)
    FROM (SELECT model_name, fold, count(*) AS n_all FROM {JUDGED_LOANS_SQL} GROUP BY ALL)
    LEFT JOIN good USING (model_name, fold)"""


def auc_and_ks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for each logged classifier and fold."""
    return compute_auc_ks(
        _load_loan_predictions(spark, sf_dir),
        "loan_status",
        "probability",
        by=MODEL_AND_FOLD,
    )


AUC_AND_KS_SQL = f"""
    WITH ranked AS (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
               sum(y) OVER by_score / nullif(sum(y) OVER whole, 0)
                   - sum(1 - y) OVER by_score / nullif(sum(1 - y) OVER whole, 0) AS gap
        FROM {JUDGED_LOANS_SQL} WHERE p IS NOT NULL
        WINDOW whole AS (PARTITION BY model_name, fold), by_score AS (PARTITION BY model_name, fold ORDER BY p))
    SELECT model_name, fold, sum(y)::BIGINT AS n_pos, sum(1 - y)::BIGINT AS n_neg,
           (sum(y * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc, max(abs(gap)) AS ks
    FROM ranked GROUP BY model_name, fold"""


def approx_auc_and_ks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.002 and its Kolmogorov-Smirnov statistic to within 0.01."""
    return approx_auc_ks(
        _load_loan_predictions(spark, sf_dir),
        "loan_status",
        "probability",
        by=["model_name"],
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix for each logged classifier, including zero-count cells."""
    return class_reports.confusion_matrix(
        _load_loan_predictions(spark, sf_dir), "loan_status", [0, 1], by=["model_name"]
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, actual, predicted, count(*) FILTER (WHERE y = actual AND called = predicted) AS n_rows
    FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
          FROM {JUDGED_LOANS_SQL} WHERE p IS NOT NULL)
    GROUP BY model_name, actual, predicted"""


def _classification_report_sql(source: str) -> str:
    return f"""(
        WITH tallies AS (SELECT g, k, count(*) FILTER (WHERE y = k AND called = k) AS hits,
                                count(*) FILTER (WHERE y = k) AS n, count(*) FILTER (WHERE called = k) AS calls
                         FROM (SELECT *, unnest([0, 1, 2]) AS k FROM {source} WHERE called IS NOT NULL)
                         GROUP BY g, k HAVING n + calls > 0),
        classes AS (SELECT *, hits / greatest(calls, 1) AS p, hits / greatest(n, 1) AS r, 2 * hits / (n + calls) AS f,
                           n / sum(n) OVER (PARTITION BY g) AS w FROM tallies)
        SELECT g, k::VARCHAR AS report_line, p AS precision_score, r AS recall_score, f AS f1_score, n AS support
        FROM classes
        UNION ALL SELECT g, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY g
        UNION ALL SELECT g, 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(n)::BIGINT FROM classes GROUP BY g
        UNION ALL SELECT g, 'accuracy', sum(hits) / sum(n) AS a, a, a, sum(n)::BIGINT FROM classes GROUP BY g)"""


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-class precision, recall and F1 for each logged classifier, with macro and weighted averages."""
    return class_reports.classification_report(
        _load_loan_predictions(spark, sf_dir), "loan_status", by=["model_name"]
    )


CLASSIFICATION_REPORT_SQL = f"""
    SELECT g AS model_name, * EXCLUDE g
    FROM {_classification_report_sql(f"(SELECT model_name AS g, y, called FROM {JUDGED_LOANS_SQL})")}"""


def _predict_flower_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return classify_by_thresholds(
        flowers(spark, sf_dir), "petal_length", PETAL_THRESHOLDS
    )


_GUESSED_FLOWERS = f"""(
    SELECT * EXCLUDE target_name, (petal_length > 2.5)::INT + (petal_length > 4.8)::INT AS prediction
    FROM ({FLOWER_FEATURE_TABLE_SQL}))"""


def rule_baseline_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per-class metrics for a rule-based baseline that classifies flowers by two petal length thresholds."""
    return class_reports.classification_report(
        _predict_flower_baseline(spark, sf_dir), "target"
    )


RULE_BASELINE_REPORT_SQL = f"""
    SELECT * EXCLUDE g
    FROM {_classification_report_sql(f"(SELECT 0 AS g, target AS y, prediction AS called FROM {_GUESSED_FLOWERS})")}"""


def misclassified_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the flowers misclassified by the petal length baseline, with their measurements."""
    return class_reports.filter_misclassified(
        _predict_flower_baseline(spark, sf_dir), "target"
    )


MISCLASSIFIED_ROWS_SQL = f"SELECT * FROM {_GUESSED_FLOWERS} WHERE target <> prediction"

LATEST_PRICES_SQL = f"""(
    SELECT id, model_name, fold, {as_double_sql("prediction")} AS p FROM car_predictions
    QUALIFY row_number() OVER (PARTITION BY id, model_name, fold ORDER BY scored_at DESC) = 1)"""
MODEL_PRICES_SQL = f"(SELECT id, model_name, avg(p) AS v, count(p) AS n FROM {LATEST_PRICES_SQL} GROUP BY ALL)"
_JUDGED_PRICES = f"(SELECT model_name, fold, p, {as_double_sql('price')} AS y FROM {LATEST_PRICES_SQL} JOIN car_train USING (id))"
_RESIDUALS = (
    f"(SELECT model_name AS g, y - p AS x FROM {_JUDGED_PRICES} WHERE x IS NOT NULL)"
)


def _load_price_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    latest_df = latest_predictions(table(spark, sf_dir, "car_predictions"))
    return join_columns(latest_df, table(spark, sf_dir, "car_train"), ["price"])


def _compute_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute price residuals, materialized because distributions scan them twice: for the range, then the bins."""
    return materialize(
        _load_price_predictions(spark, sf_dir).selectExpr(
            "id", "model_name", "price - prediction AS residual"
        )
    )


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute six regression metrics for each logged price model and fold."""
    return evaluate(
        _load_price_predictions(spark, sf_dir),
        REGRESSION_METRICS,
        "price",
        by=MODEL_AND_FOLD,
        allow_bad=True,
    )


REGRESSION_METRICS_SQL = f"""
    SELECT model_name, fold, count(y) AS n_rows, count(*) - count(y) AS n_bad,
           avg(abs(y - p)) AS mae, avg((y - p) ** 2) AS mse, sqrt(mse) AS rmse,
           CASE WHEN min(y) >= 0 AND min(p) >= 0 THEN avg(log_error) END AS msle,
           CASE WHEN min(y) >= 0 THEN sqrt(avg(log_error)) END AS rmsle,
           CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) ELSE (mse = 0)::DOUBLE END AS r2
    FROM (SELECT model_name, fold, y + 0 * p AS y, p + 0 * y AS p,
                 ln((1 + (y + abs(y)) / 2) / (1 + (p + abs(p)) / 2)) ** 2 AS log_error FROM {_JUDGED_PRICES})
    GROUP BY model_name, fold"""


def residual_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of each price model's residuals with 30 equal-width bins."""
    return histogram(
        _compute_residuals(spark, sf_dir), "residual", by="model_name", bins=30
    ).drop("density")


RESIDUAL_HISTOGRAM_SQL = (
    f"SELECT g AS model_name, bin, lo, hi, n_rows FROM {histogram_sql(_RESIDUALS, 30)}"
)


def residual_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of each price model's residuals."""
    return kernel_density(
        _compute_residuals(spark, sf_dir), "residual", by="model_name"
    )


RESIDUAL_DENSITY_SQL = f"""
    WITH models AS (SELECT g, min(x) AS low, max(x) AS high, stddev_samp(x) * pow(count(*), -0.2) AS h
                    FROM {_RESIDUALS} GROUP BY g HAVING high > low),
    grid AS (SELECT g, h, i::INT AS point_no, low + i * (high - low) / 199 AS residual
             FROM (SELECT *, unnest(range(200)) AS i FROM models)),
    curve AS (SELECT g, point_no, residual, avg(exp(-(((residual - x) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS d
              FROM grid JOIN {_RESIDUALS} USING (g) GROUP BY ALL)
    SELECT g AS model_name, point_no, residual, CASE WHEN d < 1e-15 THEN 0 ELSE d END AS density FROM curve"""


def ensemble_vote(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average each model's test predictions across folds, then ensemble the models by mean and by median."""
    latest_df = latest_predictions(table(spark, sf_dir, "car_predictions"))
    test_predictions_df = filter_by_ids(latest_df, table(spark, sf_dir, "car_test"))
    votes_df = submit_votes(
        test_predictions_df, new_run_dir(spark, "car-votes"), LOGGED_CAR_MODELS, "price"
    )
    return votes_df.selectExpr(
        "id", "n_models", "n_predictions", "soft AS soft_price", "hard AS hard_price"
    )


ENSEMBLE_VOTE_SQL = f"""
    SELECT id, count(v)::INT AS n_models, sum(n)::INT AS n_predictions, avg(v) AS soft_price, median(v) AS hard_price
    FROM {MODEL_PRICES_SQL} WHERE n > 0 AND id IN (SELECT id FROM car_test) GROUP BY id"""


def ensemble_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the MAE and RMSE of individual models and their ensembles on labelled listings scored by every model."""
    predictions_df = table(spark, sf_dir, "car_predictions").filter(
        col("model_name").isin(*LOGGED_CAR_MODELS)
    )
    votes_df = votes(fold_averages(latest_predictions(predictions_df))).filter(
        f"n_models = {len(LOGGED_CAR_MODELS)}"
    )
    predictors = [
        (literal(name), f"by_model[{literal(name)}]") for name in LOGGED_CAR_MODELS
    ]
    predictors += [("'soft'", "soft"), ("'hard'", "hard")]
    labelled_df = join_columns(votes_df, load_labelled_cars(spark, sf_dir), ["price"])
    long_df = labelled_df.selectExpr(
        "price", stack_expr(predictors, ("predictor", "prediction"))
    )
    return metric_table(long_df, ["mae", "rmse"], "price", by=["predictor"]).drop(
        "n_bad"
    )


ENSEMBLE_VALIDATION_SQL = f"""
    WITH complete AS (SELECT * FROM {MODEL_PRICES_SQL} WHERE n > 0 AND model_name IN {LOGGED_CAR_MODELS}
                      QUALIFY count(*) OVER (PARTITION BY id) = 4),
    predictors AS (SELECT id, model_name AS predictor, v FROM complete
                   UNION ALL SELECT id, 'soft', avg(v) FROM complete GROUP BY id
                   UNION ALL SELECT id, 'hard', median(v) FROM complete GROUP BY id)
    SELECT predictor, count(*) AS n_rows, avg(abs(price - v)) AS mae, sqrt(avg((price - v) ** 2)) AS rmse
    FROM predictors JOIN car_train USING (id) WHERE {as_double_sql("price")} IS NOT NULL GROUP BY predictor"""
