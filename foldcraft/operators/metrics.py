"""Evaluation metrics as aggregates, so that one job scores every model and fold in a table of predictions."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import literal, quoted
from foldcraft.functions.values import number, nan_to_null
from foldcraft.operators.class_reports import per_class_scores
from foldcraft.operators.frames import union_all
from foldcraft.operators.separation import compute_auc_ks
from foldcraft.runtime import materialize

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-15


@dataclass(frozen=True)
class Metric:
    """An evaluation metric definition.

    ``sql`` is an aggregate over ``actual``, ``predicted`` and ``score``. Metrics without it need a separate job.
    """

    task: str
    larger_is_better: bool
    sql: str | None = None
    needs_probability: bool = False


def _safe_ratio_sql(numerator: str, denominator: str) -> str:
    return f"IF(count(actual) > 0, coalesce(try_divide({numerator}, {denominator}), 0D), NULL)"


def _msle_sql(predicted: str) -> str:
    return f"IF(min(least(actual, {predicted})) >= 0, avg(pow(log1p(actual) - log1p({predicted}), 2)), NULL)"


_TRUE_POSITIVES = "count_if(is_positive AND called_positive)"
_MSE = "avg(pow(double(actual) - predicted, 2))"
_R2 = f"IF(min(actual) < max(actual), 1 - {_MSE} / var_pop(actual), double({_MSE} = 0))"
_LIKELIHOOD = (
    f"least(greatest(IF(is_positive, score, 1 - score), {literal(PROBABILITY_EPSILON)}), "
    f"{literal(1 - PROBABILITY_EPSILON)})"
)

METRICS = {
    "accuracy": Metric("classification", True, "avg(double(actual = predicted))"),
    "precision": Metric(
        "classification",
        True,
        _safe_ratio_sql(_TRUE_POSITIVES, "count_if(called_positive)"),
    ),
    "recall": Metric(
        "classification",
        True,
        _safe_ratio_sql(_TRUE_POSITIVES, "count_if(is_positive)"),
    ),
    "f1": Metric(
        "classification",
        True,
        _safe_ratio_sql(
            f"2 * {_TRUE_POSITIVES}",
            "count_if(is_positive) + count_if(called_positive)",
        ),
    ),
    "weighted_f1": Metric("classification", True),
    "auc": Metric("classification", True, needs_probability=True),
    "ks": Metric("classification", True, needs_probability=True),
    "log_loss": Metric(
        "classification",
        False,
        f"avg(-ln({_LIKELIHOOD})) FILTER (WHERE actual IS NOT NULL)",
        True,
    ),
    "mae": Metric("regression", False, "avg(abs(double(actual) - predicted))"),
    "mse": Metric("regression", False, _MSE),
    "rmse": Metric("regression", False, f"sqrt({_MSE})"),
    "msle": Metric("regression", False, _msle_sql("predicted")),
    "rmsle": Metric(
        "regression", False, f"sqrt({_msle_sql('greatest(predicted, 0)')})"
    ),
    "unclipped_rmsle": Metric("regression", False, f"sqrt({_msle_sql('predicted')})"),
    "r2": Metric("regression", True, _R2),
}
LOGARITHMIC_METRICS = ("msle", "rmsle", "unclipped_rmsle")


class Scorer(str):
    """A custom metric that can be passed anywhere a metric name is accepted.

    ``sql`` is an aggregate over ``actual``, ``predicted`` and, for classifiers, ``score`` and ``is_positive``.
    """

    metric: Metric

    @classmethod
    def of(
        cls, name: str, sql: str, larger_is_better: bool, task: str = "regression"
    ) -> Scorer:
        if name in METRICS or not name.isidentifier():
            raise ValueError(
                f"A scorer needs a plain name that no built-in metric has, not {name!r}."
            )
        scorer = cls(name)
        scorer.metric = Metric(task, larger_is_better, f"double({sql})")
        return scorer


def get_metric(name: str) -> Metric:
    if isinstance(name, Scorer):
        return name.metric
    if name not in METRICS:
        raise ValueError(f"Unknown metric {name!r}; choose from {', '.join(METRICS)}.")
    return METRICS[name]


def metric_table(
    scored: DataFrame,
    metrics: Sequence[str],
    label: str,
    prediction: str = "prediction",
    probability: str | None = None,
    by: Sequence[str] = (),
    positive: object = 1,
) -> DataFrame:
    """Lazily compute ``n_rows``, ``n_bad`` and the requested ``metrics`` for each group.

    A row is invalid, and counted in ``n_bad``, if its label or prediction is missing, or its ``probability``
    (of the ``positive`` class) is missing or outside [0, 1]. Metrics use the ``n_rows`` valid rows and are null
    if there are none.
    """
    metric_defs = {name: get_metric(name) for name in metrics}
    if probability is None and (
        prob_metrics := [
            name for name, metric in metric_defs.items() if metric.needs_probability
        ]
    ):
        raise ValueError(
            f"A probability column is needed for {', '.join(prob_metrics)}."
        )
    actual, predicted = (
        nan_to_null(name, scored.schema[name].dataType) for name in (label, prediction)
    )
    score = "0D" if probability is None else number(probability)
    is_valid = (
        f"{actual} IS NOT NULL AND {predicted} IS NOT NULL AND {score} BETWEEN 0 AND 1"
    )
    eval_df = scored.selectExpr(
        *map(quoted, by),
        f"IF({is_valid}, {actual}, NULL) AS actual",
        f"IF({is_valid}, {predicted}, NULL) AS predicted",
        f"{score} AS score",
    )
    if any("_positive" in (metric.sql or "") for metric in metric_defs.values()):
        pos_label = literal(positive)
        eval_df = eval_df.selectExpr(
            "*",
            f"actual = {pos_label} AS is_positive",
            f"predicted = {pos_label} AS called_positive",
        )

    agg_exprs = ["count(actual) AS n_rows", "count_if(actual IS NULL) AS n_bad"]
    agg_exprs += [
        f"{metric.sql} AS {name}" for name, metric in metric_defs.items() if metric.sql
    ]
    partial_dfs = [eval_df.groupBy(*map(quoted, by)).agg(*map(expr, agg_exprs))]
    if "auc" in metric_defs or "ks" in metric_defs:
        partial_dfs.append(compute_auc_ks(eval_df, "actual", "score", by, positive))
    if "weighted_f1" in metric_defs:
        class_scores = per_class_scores(eval_df, "actual", "predicted", by).groupBy(
            *map(quoted, by)
        )
        partial_dfs.append(
            class_scores.agg(
                expr("try_divide(sum(f1_score * support), sum(support)) AS weighted_f1")
            )
        )
    metrics_df = union_all(partial_dfs)
    output_cols = ("n_rows", "n_bad", *metrics)
    if len(partial_dfs) > 1:
        # Each partial result is null outside its own columns, so max() merges them into one row per group.
        metrics_df = metrics_df.groupBy(*map(quoted, by)).agg(
            *(F.max(name).alias(name) for name in output_cols)
        )
    return metrics_df.select(*map(quoted, by), *output_cols)


def evaluate(
    scored: DataFrame,
    metrics: Sequence[str],
    label: str,
    prediction: str = "prediction",
    probability: str | None = None,
    by: Sequence[str] = (),
    positive: object = 1,
    allow_bad: bool = False,
) -> DataFrame:
    """Materialize and validate :func:`metric_table`.

    Raises on invalid rows unless ``allow_bad`` is set, and warns if a logarithmic metric is undefined.
    """
    metrics_df = materialize(
        metric_table(scored, metrics, label, prediction, probability, by, positive)
    )
    log_metrics = [name for name in metrics if name in LOGARITHMIC_METRICS]
    undefined_exprs = (
        f"bool_or(n_rows > 0 AND {name} IS NULL)" for name in log_metrics
    )
    n_bad, *undefined_flags = metrics_df.selectExpr(
        "sum(n_bad)", *undefined_exprs
    ).first()
    if n_bad and not allow_bad:
        raise ValueError(
            f"{n_bad} rows lack a usable label, prediction or probability."
        )
    if any(undefined_flags):
        names = ", ".join(
            name
            for name, is_undefined in zip(log_metrics, undefined_flags)
            if is_undefined
        )
        warnings.warn(f"Negative values leave {names} undefined.", stacklevel=2)
    return metrics_df
