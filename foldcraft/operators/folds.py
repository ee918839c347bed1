"""Cross-validation folds and train/test splits with exact sizes, independent of storage layout and partitioning.

Rows must have a unique id. They are ordered by id, or pseudo-randomly if a ``seed`` is given. Each function
finds the boundary keys between folds and adds the fold as a plain column expression. This avoids shuffling
the table and preserves predicate pushdown and column pruning.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from foldcraft.functions.sqltext import quoted
from foldcraft.functions.values import label_count, number, nan_to_null
from foldcraft.operators.ordering import RowOrder
from foldcraft.operators.quantiles import quantile_bins

FOLD_COL = "kfold"
NO_FOLD = -1
MAX_LABEL_BINS = 10
PROBLEM_TYPES = (
    "plain",
    "binary_classification",
    "multiclass_classification",
    "multilabel_classification",
    "single_col_regression",
    "multi_col_regression",
    "holdout_<percent>",
)


def round_robin_fold_sizes(n_rows: int, folds: int, offset: int = 0) -> list[int]:
    """Return the fold sizes for a round-robin assignment that continues after ``offset`` already assigned rows."""
    if folds < 2:
        raise ValueError("There must be at least two folds.")
    base_size, remainder = divmod(n_rows, folds)
    return [base_size + ((fold - offset) % folds < remainder) for fold in range(folds)]


def _test_row_count(n_rows: int, test_share: float) -> int:
    if not 0 <= test_share < 1:
        raise ValueError("The share of test rows must be at least 0 and below 1.")
    return math.ceil(n_rows * Fraction(str(test_share)))


def kfold(
    df: DataFrame,
    folds: int = 5,
    *,
    seed: int | None = None,
    id_col: str = "id",
    test_share: float = 0.0,
) -> DataFrame:
    """Add a ``kfold`` column of contiguous folds. The first ``n mod folds`` folds get one extra row.

    If ``test_share`` is set, the rows that :func:`train_test_split` would hold out are assigned ``NO_FOLD``.
    """
    order = RowOrder.by_id(df, id_col, seed)
    n_test = _test_row_count(order.n_rows, test_share)
    fold_sql = order.run_number(
        {0: [*round_robin_fold_sizes(order.n_rows - n_test, folds), n_test]}
    )
    return df.withColumn(
        FOLD_COL, expr(f"({fold_sql} + 1) % {folds + 1} - 1" if n_test else fold_sql)
    )


def _assign_stratified_folds(
    df: DataFrame,
    stratum_sql: str,
    folds: int,
    seed: int | None,
    id_col: str,
    n_rows: int | None = None,
) -> tuple[DataFrame, int]:
    """Return ``df`` with folds and the number of strata. Fold sizes differ by at most one, overall and per stratum."""
    order = RowOrder.by_id(
        df.filter(f"{stratum_sql} IS NOT NULL"), id_col, seed, stratum_sql, n_rows
    )
    sizes_by_stratum, n_assigned = {}, 0
    for stratum, size in order.sizes.items():
        sizes_by_stratum[stratum] = round_robin_fold_sizes(size, folds, n_assigned)
        n_assigned += size
    fold_sql = f"coalesce({order.run_number(sizes_by_stratum)}, {NO_FOLD})"
    return df.withColumn(FOLD_COL, expr(fold_sql)), len(sizes_by_stratum)


def stratified_kfold(
    df: DataFrame,
    label: str,
    folds: int = 5,
    *,
    seed: int | None = None,
    id_col: str = "id",
    test_share: float = 0.0,
) -> DataFrame:
    """Add a ``kfold`` column stratified by class. Unlabelled rows and test rows are assigned ``NO_FOLD``."""
    stratum_sql = nan_to_null(label, df.schema[label].dataType)
    if test_share:
        stratum_sql = (
            f"IF({_is_test_sql(df, test_share, seed, id_col)}, NULL, {stratum_sql})"
        )
    folded_df, n_classes = _assign_stratified_folds(
        df, stratum_sql, folds, seed, id_col
    )
    if n_classes < 2:
        raise ValueError(f"{label} must have at least two values to stratify on.")
    return folded_df


def regression_kfold(
    df: DataFrame,
    label: str,
    folds: int = 5,
    *,
    seed: int | None = None,
    id_col: str = "id",
    stratum_col: str | None = None,
) -> DataFrame:
    """Add a ``kfold`` column stratified by numeric label decile. If set, ``stratum_col`` stores the decile."""
    values_df = df.selectExpr(f"{number(label)} AS value").filter("value IS NOT NULL")
    n_rows, approx_distinct = values_df.selectExpr(
        "count(*)", "approx_count_distinct(value, 0.1)"
    ).first()
    n_bins = MAX_LABEL_BINS
    # An exact distinct count shuffles every distinct value, so only run it for low-cardinality labels.
    if approx_distinct < 10 * MAX_LABEL_BINS:
        n_bins = min(n_bins, max(values_df.distinct().count(), 1))
    stratum = stratum_col or "_stratum"
    binned_df = quantile_bins(df, label, n_bins, stratum, n_rows)
    folded_df, _ = _assign_stratified_folds(
        binned_df, quoted(stratum), folds, seed, id_col, n_rows
    )
    return folded_df.drop("_stratum")


def multilabel_kfold(
    df: DataFrame,
    label: str,
    folds: int = 5,
    *,
    delimiter: str = ",",
    seed: int | None = None,
    id_col: str = "id",
    stratum_col: str | None = None,
) -> DataFrame:
    """Add a ``kfold`` column stratified by the number of labels per row. If set, ``stratum_col`` stores that count."""
    stratum = stratum_col or "_stratum"
    label_count_df = df.withColumn(stratum, expr(label_count(label, delimiter)))
    folded_df, _ = _assign_stratified_folds(
        label_count_df, quoted(stratum), folds, seed, id_col
    )
    return folded_df.drop("_stratum")


def holdout(
    df: DataFrame,
    percent: int,
    *,
    seed: int | None = None,
    id_col: str = "id",
    position_col: str | None = None,
) -> DataFrame:
    """Add a ``kfold`` column that is 1 for the last ``percent`` of rows (rounded down) and 0 otherwise.

    If set, ``position_col`` stores each row's position in the ordering.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The percentage to hold out must lie between 0 and 100.")
    order = RowOrder.by_id(df, id_col, seed)
    n_holdout = order.n_rows * percent // 100
    n_train = order.n_rows - n_holdout
    if position_col is not None:
        return order.numbered(position_col).withColumn(
            FOLD_COL, expr(f"int({quoted(position_col)} >= {n_train})")
        )
    return df.withColumn(FOLD_COL, expr(order.run_number({0: [n_train, n_holdout]})))


def _is_test_sql(
    df: DataFrame, test_share: float, seed: int | None, id_col: str
) -> str:
    order = RowOrder.by_id(df, id_col, seed)
    n_test = _test_row_count(order.n_rows, test_share)
    return f"({order.run_number({0: [order.n_rows - n_test, n_test]})} = 1)"


def train_test_split(
    df: DataFrame, test_share: float = 0.2, *, seed: int = 42, id_col: str = "id"
) -> DataFrame:
    """Add an ``is_test`` column that is true for a random ``test_share`` fraction of rows (rounded up)."""
    return df.withColumn("is_test", expr(_is_test_sql(df, test_share, seed, id_col)))


def assign_folds(
    df: DataFrame,
    labels: Sequence[str],
    problem_type: str,
    folds: int = 5,
    *,
    shuffle: bool = True,
    seed: int = 42,
    delimiter: str = ",",
    id_col: str = "id",
    stratum_col: str | None = None,
) -> DataFrame:
    """Add a ``kfold`` column using the splitting strategy for ``problem_type``, one of ``PROBLEM_TYPES``.

    ``plain`` ignores the labels. ``multi_col_regression`` takes multiple labels and stratifies on the first.
    """
    order_kwargs = {"seed": seed if shuffle else None, "id_col": id_col}
    if holdout_match := re.fullmatch(r"holdout_(\d+)", problem_type):
        return holdout(df, int(holdout_match[1]), **order_kwargs)
    match problem_type, list(labels):
        case "plain", _:
            return kfold(df, folds, **order_kwargs)
        case (("binary_classification" | "multiclass_classification"), [label]):
            return stratified_kfold(df, label, folds, **order_kwargs)
        case "multilabel_classification", [label]:
            return multilabel_kfold(
                df,
                label,
                folds,
                delimiter=delimiter,
                stratum_col=stratum_col,
                **order_kwargs,
            )
        case ("single_col_regression", [label]) | (
            "multi_col_regression",
            [label, _, *_],
        ):
            return regression_kfold(
                df, label, folds, stratum_col=stratum_col, **order_kwargs
            )
    if problem_type not in PROBLEM_TYPES:
        raise ValueError(
            f"Unknown problem type {problem_type!r}; choose from {', '.join(PROBLEM_TYPES)}."
        )
    expected_labels = (
        "at least two labels"
        if problem_type == "multi_col_regression"
        else "exactly one label"
    )
    raise ValueError(f"{problem_type} takes {expected_labels}, not {len(labels)}.")


def split_fold(folded_df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for a fold. Rows assigned ``NO_FOLD`` are excluded from both."""
    return folded_df.filter(
        f"{FOLD_COL} >= 0 AND {FOLD_COL} <> {fold}"
    ), folded_df.filter(f"{FOLD_COL} = {fold}")


def fold_sizes(folded_df: DataFrame) -> dict[int, int]:
    """Return the row count of each fold."""
    return dict(
        sorted(folded_df.filter(f"{FOLD_COL} >= 0").groupBy(FOLD_COL).count().collect())
    )


def fold_statistics(folded_df: DataFrame, label: str) -> DataFrame:
    """Compute ``n_rows`` and the label's ``mean_value`` and sample standard deviation (``std_value``) per fold."""
    label_sql = number(label)
    return folded_df.groupBy(FOLD_COL).agg(
        expr("count(*) AS n_rows"),
        expr(f"avg({label_sql}) AS mean_value"),
        expr(f"stddev_samp({label_sql}) AS std_value"),
    )
