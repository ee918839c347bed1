"""Univariate feature scores. Each feature is scored on the rows where neither it nor the label is missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import count_cuts_below, literal, stack_expr
from foldcraft.functions.values import number, nan_to_null
from foldcraft.operators.correlation import label_correlations
from foldcraft.operators.frames import unpivot_numeric, aggregate_per_column
from foldcraft.operators.quantiles import quantile_edges
from foldcraft.operators.vocabulary import LEVEL_KEY, unpivot_levels
from foldcraft.runtime import create_summary_df

MUTUAL_INFO_BINS = 10
# An unexplained variance fraction below this is treated as a perfect fit with floating-point error.
PERFECT_FIT_TOLERANCE = 1e-14


def feature_variances(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``feature`` and ``pop_variance`` for numeric columns and ``<column>_<level>`` indicators of strings.

    Indicator variances are derived from level counts, so the one-hot columns are never materialized.
    """
    variances = [
        (name, *stats)
        for name, stats in aggregate_per_column(
            df, numeric_cols, ["var_pop(x)"]
        ).items()
    ]
    variances_df = create_summary_df(
        df.sparkSession, variances, "feature string, pop_variance double"
    )
    if not categorical_cols:
        return variances_df
    counts_df = unpivot_levels(df, categorical_cols).groupBy(*LEVEL_KEY).count()
    total = literal(max(df.count(), 1))
    name_sql = f"concat({literal(list(categorical_cols))}[slot], '_', text)"
    return variances_df.union(
        counts_df.selectExpr(
            name_sql, f"(count / {total}) * (({total} - count) / {total})"
        )
    )


def _attach_feature_names(
    scores_df: DataFrame, columns: Sequence[str], defaults: tuple
) -> DataFrame:
    """Replace each ``slot`` index with its feature name, using ``defaults`` for features that have no score row."""
    scores_by_slot = {slot: values for slot, *values in scores_df.collect()}
    schema = ", ".join(
        ["feature string", *(f"{name} {dtype}" for name, dtype in scores_df.dtypes[1:])]
    )
    rows = [
        (name, *scores_by_slot.get(slot, defaults)) for slot, name in enumerate(columns)
    ]
    return create_summary_df(scores_df.sparkSession, rows, schema)


def classification_feature_scores(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Compute ``n_rows``, the one-way ANOVA ``f_score`` and the ``chi2_score`` for each feature.

    Chi-squared compares the feature's per-class sums with the class frequencies, so it is null for
    features with negative values, which are flagged by ``has_negative``.
    """
    unpivoted_df = unpivot_numeric(
        df, columns, f"{nan_to_null(label, df.schema[label].dataType)} AS y"
    ).dropna()
    class_stats_df = unpivoted_df.groupBy("slot", "y").agg(
        expr("count(*) AS n"),
        expr("sum(x) AS observed"),
        expr("min(x) AS low"),
        expr("IF(min(x) < max(x), var_pop(x) * count(*), 0D) AS spread"),
    )
    overall_mean = (
        "sum(observed) OVER (PARTITION BY slot) / sum(n) OVER (PARTITION BY slot)"
    )
    mean_sq_between = "try_divide(sum(pow(observed - expected, 2) / n), count(*) - 1)"
    mean_sq_within = "try_divide(sum(spread), sum(n) - count(*))"
    scores_df = (
        class_stats_df.withColumn("expected", expr(f"n * ({overall_mean})"))
        .groupBy("slot")
        .agg(
            expr("sum(n) AS n_rows"),
            expr(f"try_divide({mean_sq_between}, {mean_sq_within}) AS f_score"),
            expr(
                "IF(min(low) >= 0, sum(try_divide(pow(observed - expected, 2), expected)), NULL) AS chi2_score"
            ),
            expr("min(low) < 0 AS has_negative"),
        )
    )
    return _attach_feature_names(scores_df, columns, (0, None, None, False))


def linear_f_scores(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Compute ``n_rows`` and the univariate linear regression ``f_score`` of each feature against a numeric label."""
    rows = []
    for name, (count, r) in label_correlations(df, columns, label).items():
        is_defined = count > 2 and r is not None and 1 - r * r > PERFECT_FIT_TOLERANCE
        rows.append(
            (name, count, (count - 2) * r * r / (1 - r * r) if is_defined else None)
        )
    return create_summary_df(
        df.sparkSession, rows, "feature string, n_rows bigint, f_score double"
    )


def mutual_information(
    df: DataFrame, columns: Sequence[str], label: str, continuous_label: bool = False
) -> DataFrame:
    """Compute ``n_rows``, non-empty ``n_bins`` and ``mutual_info`` with the label, in nats, for each feature.

    Features are binned at their exact deciles. A continuous label is binned the same way, separately for each
    feature, using the rows where that feature is present.
    """
    y = (
        number(label)
        if continuous_label
        else nan_to_null(label, df.schema[label].dataType)
    )
    value_exprs = [f"IF({y} IS NULL, NULL, {number(name)})" for name in columns]
    if continuous_label:
        value_exprs += [f"IF({number(name)} IS NULL, NULL, {y})" for name in columns]
    inner_edges = [
        sorted(set(edges))[1:-1]
        for edges in quantile_edges(df, value_exprs, MUTUAL_INFO_BINS)
    ]
    stack_rows = []
    for slot in range(len(columns)):
        x_bin = f"IF(_x{slot} IS NULL, NULL, {count_cuts_below(f'_x{slot}', inner_edges[slot])})"
        y_bin = (
            count_cuts_below("_y", inner_edges[len(columns) + slot])
            if continuous_label
            else "_y"
        )
        stack_rows.append((str(slot), x_bin, y_bin))
    aliased_df = df.selectExpr(
        f"{y} AS _y",
        *(f"{value_exprs[slot]} AS _x{slot}" for slot in range(len(columns))),
    )
    joint_counts_df = (
        aliased_df.selectExpr(stack_expr(stack_rows, ("slot", "x", "y")))
        .filter("x IS NOT NULL")
        .groupBy("slot", "x", "y")
        .count()
    )
    marginals_df = joint_counts_df.repartition("slot").selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY slot) AS n",
        "sum(count) OVER (PARTITION BY slot, x) AS n_x",
        "sum(count) OVER (PARTITION BY slot, y) AS n_y",
    )
    scores_df = marginals_df.groupBy("slot").agg(
        expr("sum(count) AS n_rows"),
        expr("int(count(DISTINCT x)) AS n_bins"),
        expr(
            "greatest(sum(count / n * ln((count / n_x) / (n_y / n))), 0D) AS mutual_info"
        ),
    )
    return _attach_feature_names(scores_df, columns, (0, 0, None))
