"""Confusion matrices, classification reports and misclassified rows, for any number of classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from foldcraft.functions.sqltext import literal, quoted, stack_expr

SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def _confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    pairs_df = df.selectExpr(
        *map(quoted, by),
        f"{quoted(label)} AS actual",
        f"{quoted(prediction)} AS predicted",
    )
    non_null_df = pairs_df.dropna(subset=["actual", "predicted"])
    return non_null_df.groupBy(*map(quoted, by), "actual", "predicted").agg(
        expr("count(*) AS n_rows")
    )


def confusion_matrix(
    df: DataFrame,
    label: str,
    classes: Sequence,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_rows`` per group and (``actual``, ``predicted``) pair, zero-filling missing pairs of ``classes``."""
    keys = list(map(quoted, by))
    counts_df = _confusion_counts(df, label, prediction, by)
    classes_sql = f"CAST({literal(list(classes))} AS array<{counts_df.schema['actual'].dataType.simpleString()}>)"
    # Derive the groups from the counts so that both branches of the union reuse one shuffle of the input.
    groups_df = counts_df.groupBy(*keys).agg(
        expr("coalesce(sum(n_rows), 0) * 0 AS n_rows")
    )
    zeros_df = groups_df.selectExpr(
        "*", f"explode({classes_sql}) AS actual"
    ).selectExpr("*", f"explode({classes_sql}) AS predicted")
    return (
        counts_df.unionByName(zeros_df)
        .groupBy(*keys, "actual", "predicted")
        .agg(expr("sum(n_rows) AS n_rows"))
    )


def per_class_scores(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and ``support`` for each actual or predicted ``class``. Undefined scores are 0."""
    stack_rows = [
        ("actual", "n_rows", "0L", "IF(actual = predicted, n_rows, 0L)"),
        ("predicted", "0L", "n_rows", "0L"),
    ]
    counts_df = _confusion_counts(df, label, prediction, by)
    counts_df = counts_df.withColumn(
        "predicted", col("predicted").cast(counts_df.schema["actual"].dataType)
    )
    unpivoted_df = counts_df.selectExpr(
        *map(quoted, by), stack_expr(stack_rows, ("class", "truly", "called", "hits"))
    )
    return unpivoted_df.groupBy(*map(quoted, by), "class").agg(
        expr("coalesce(try_divide(sum(hits), sum(called)), 0D) AS precision_score"),
        expr("coalesce(try_divide(sum(hits), sum(truly)), 0D) AS recall_score"),
        expr("2 * sum(hits) / (sum(truly) + sum(called)) AS f1_score"),
        expr("sum(truly) AS support"),
    )


def classification_report(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return one ``report_line`` per class, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows."""
    keys = list(map(quoted, by))
    class_scores_df = per_class_scores(df, label, prediction, by)
    rollup_df = class_scores_df.groupingSets(
        [[*keys, "class"], keys], *keys, "class"
    ).agg(
        expr("sum(support) AS support"),
        *(expr(f"avg({name}) AS {name}") for name in SCORE_COLUMNS),
        *(
            expr(f"try_divide(sum({name} * support), sum(support)) AS weighted_{name}")
            for name in SCORE_COLUMNS
        ),
    )
    stack_rows = [
        ("coalesce(string(class), 'macro avg')", *SCORE_COLUMNS),
        (
            "IF(class IS NULL, 'weighted avg', NULL)",
            *(f"weighted_{name}" for name in SCORE_COLUMNS),
        ),
        ("IF(class IS NULL, 'accuracy', NULL)", *["weighted_recall_score"] * 3),
    ]
    report_df = rollup_df.filter("support IS NOT NULL").selectExpr(
        *keys, stack_expr(stack_rows, ("report_line", *SCORE_COLUMNS)), "support"
    )
    return report_df.filter("report_line IS NOT NULL")


def with_correctness(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Add an ``is_correct`` column indicating whether the prediction equals the label."""
    return df.withColumn("is_correct", expr(f"{quoted(label)} = {quoted(prediction)}"))


def filter_misclassified(
    df: DataFrame, label: str, prediction: str = "prediction"
) -> DataFrame:
    """Return the rows where the label and prediction are both non-null and differ."""
    return df.filter(f"{quoted(label)} <> {quoted(prediction)}")
