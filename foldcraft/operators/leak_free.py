"""Out-of-fold encoding and scaling: each row is transformed using statistics from the other folds only.

Fitting a stage per fold would scan the table once per fold, so a single aggregation covers all folds instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldcraft.functions.sqltext import array_expr, quoted
from foldcraft.functions.values import level
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.lookup import ROW_OVERHEAD_BYTES, lookup_join
from foldcraft.operators.ordering import running_totals
from foldcraft.operators.scaling import Standardizer
from foldcraft.operators.vocabulary import LEVEL_KEY, SORTED_ORDER, unpivot_levels
from foldcraft.runtime import materialize


def with_out_of_fold_codes(
    df: DataFrame, output_cols: Mapping[str, str], folds: int, id_col: str = "id"
) -> DataFrame:
    """Label-encode each column in ``output_cols`` using the other folds' vocabulary, with -1 for unseen levels.

    A level is unseen only if it occurs in a single fold. Its code for a given fold is therefore its rank
    among all levels, minus the number of preceding levels exclusive to that fold.
    """
    long_df = unpivot_levels(df.filter(f"{FOLD_COL} >= 0"), list(output_cols), FOLD_COL)
    sole_fold = F.expr(
        f"IF(min({FOLD_COL}) = max({FOLD_COL}), min({FOLD_COL}), -1) AS sole_fold"
    )
    levels_df = materialize(long_df.groupBy(*LEVEL_KEY).agg(sole_fold))
    is_known_exprs = {
        f"known{fold}": f"int(sole_fold <> {fold})" for fold in range(folds)
    }
    codes_expr = array_expr(
        f"IF(sole_fold = {fold}, -1L, known{fold}_so_far - 1)" for fold in range(folds)
    )
    ranked_df = running_totals(levels_df, SORTED_ORDER, is_known_exprs, within=["slot"])
    codes_df = materialize(ranked_df.selectExpr(*LEVEL_KEY, f"{codes_expr} AS _codes"))
    size_expr = F.expr(f"sum(octet_length(text) + {8 * folds + ROW_OVERHEAD_BYTES})")
    bytes_by_slot = dict(codes_df.groupBy("slot").agg(size_expr).collect())

    for slot, (column, output_col) in enumerate(output_cols.items()):
        data_type = df.schema[column].dataType
        level_col = "number" if isinstance(data_type, NumericType) else "text"
        lookup_df = codes_df.filter(f"slot = {slot}").selectExpr(
            f"{level_col} AS _level", "_codes"
        )
        keyed_df = df.withColumn("_level", F.expr(level(column, data_type)))
        joined_df = lookup_join(
            keyed_df, lookup_df, "_level", id_col, bytes_by_slot.get(slot, 0)
        )
        df = joined_df.selectExpr(
            *map(quoted, df.columns), f"get(_codes, {FOLD_COL}) AS {quoted(output_col)}"
        )
    return df


def with_out_of_fold_scaling(
    df: DataFrame, output_cols: Mapping[str, str], folds: int
) -> DataFrame:
    """Standardise each column in ``output_cols`` using the mean and standard deviation of the other folds."""
    scalers = Standardizer(list(output_cols)).fit_per_fold(df, range(folds))
    scaled_exprs = {
        name: array_expr(scaler.scaled(column) for scaler in scalers)
        for column, name in output_cols.items()
    }
    return df.withColumns(
        {
            name: F.expr(f"get({expr}, {FOLD_COL})")
            for name, expr in scaled_exprs.items()
        }
    )
