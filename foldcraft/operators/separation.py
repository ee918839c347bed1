"""Binary classification metrics: area under the ROC curve (AUC) and the Kolmogorov-Smirnov (KS) statistic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import literal, quoted
from foldcraft.functions.values import number, nan_to_null
from foldcraft.operators.ordering import running_totals
from foldcraft.runtime import materialize

PROBABILITY_BINS = 4096
_CLASS_COUNT_AGGREGATES = (
    "count_if(is_positive) AS pos",
    "count_if(NOT is_positive) AS neg",
)
_PAIR_COUNT = "double(sum(pos)) * sum(neg)"
_ROC_AGGREGATES = (
    "coalesce(sum(pos), 0) AS n_pos",
    "coalesce(sum(neg), 0) AS n_neg",
    f"try_divide(sum(pos * (neg_so_far - neg / 2)), {_PAIR_COUNT}) AS auc",
    "max(abs(try_divide(pos_so_far, pos_total) - try_divide(neg_so_far, neg_total))) AS ks",
)


def _select_labelled_scores(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str], positive: object
) -> DataFrame:
    is_positive_expr = (
        f"{nan_to_null(label_col, df.schema[label_col].dataType)} = {literal(positive)}"
    )
    scores_df = df.selectExpr(
        *map(quoted, by),
        f"{is_positive_expr} AS is_positive",
        f"{number(score_col)} AS score",
    )
    return scores_df.filter("is_positive IS NOT NULL AND score IS NOT NULL")


def compute_auc_ks(
    df: DataFrame,
    label_col: str,
    score_col: str,
    by: Sequence[str] = (),
    positive: object = 1,
) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and exact ``auc`` and ``ks`` per group. Both metrics are null if a class is absent.

    Tied scores are aggregated before the shuffle, and tied pairs contribute 0.5 to the AUC numerator.
    Each group's ROC curve is computed across multiple tasks.
    """
    group_cols = list(map(quoted, by))
    counts_df = materialize(
        _select_labelled_scores(df, label_col, score_col, by, positive)
        .groupBy(*group_cols, "score")
        .agg(*map(expr, _CLASS_COUNT_AGGREGATES))
    )
    curve_df = running_totals(
        counts_df, "score", {"pos": "pos", "neg": "neg"}, within=by
    )
    return curve_df.groupBy(*group_cols).agg(*map(expr, _ROC_AGGREGATES))


def approx_auc_ks(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    by: Sequence[str] = (),
    positive: object = 1,
    auc_tolerance: float = 0.002,
    ks_tolerance: float = 0.01,
) -> DataFrame:
    """Approximate :func:`compute_auc_ks` within the given absolute tolerances using a single-pass histogram.

    Binning loses only the order within each bin, so the bin counts also bound the error. Falls back to the exact
    method if scores are so concentrated that a bound exceeds its tolerance. Probabilities outside [0, 1] are ignored.
    """
    group_cols = list(map(quoted, by))
    scores_df = _select_labelled_scores(
        df, label_col, probability_col, by, positive
    ).filter("score BETWEEN 0 AND 1")
    histogram_df = scores_df.groupBy(
        *group_cols, expr(f"floor(score * {PROBABILITY_BINS}) AS bin")
    ).agg(
        *map(expr, _CLASS_COUNT_AGGREGATES), expr("min(score) < max(score) AS is_mixed")
    )
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    curve_df = histogram_df.selectExpr(
        "*",
        *(
            f"sum({count_col}) OVER ({partition_clause} ORDER BY bin) AS {count_col}_so_far"
            for count_col in ("pos", "neg")
        ),
        *(
            f"sum({count_col}) OVER ({partition_clause}) AS {count_col}_total"
            for count_col in ("pos", "neg")
        ),
    )
    error_bound_exprs = (
        f"try_divide(sum(IF(is_mixed, double(pos) * neg / 2, 0D)), {_PAIR_COUNT}) AS auc_doubt",
        "max(IF(is_mixed AND pos > 0 AND neg > 0, least(pos / pos_total, neg / neg_total), 0D)) AS ks_doubt",
    )
    estimates_df = materialize(
        curve_df.groupBy(*group_cols).agg(
            *map(expr, _ROC_AGGREGATES + error_bound_exprs)
        )
    )
    if estimates_df.filter(
        f"auc_doubt > {literal(auc_tolerance)} OR ks_doubt > {literal(ks_tolerance)}"
    ).isEmpty():
        return estimates_df.drop("auc_doubt", "ks_doubt")
    return compute_auc_ks(scores_df, "is_positive", "score", by, positive=True)
