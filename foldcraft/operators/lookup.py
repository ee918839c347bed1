"""Join a large table to a lookup table, handling skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from foldcraft.functions.sqltext import literal, quoted
from foldcraft.runtime import get_parallelism, materialize

MAX_BROADCAST_BYTES = 64 << 20
# Per-row memory overhead of a broadcast hash table.
ROW_OVERHEAD_BYTES = 64
# SQL aggregate that estimates a table's broadcast size.
TABLE_BYTES = (
    f"coalesce(sum(octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}), 0)"
)
MAX_SALTS = 1024


def should_broadcast(table_bytes: int) -> bool:
    """Return whether :func:`lookup_join` uses a broadcast join for a lookup table of this size."""
    return table_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str,
    spread_by: str,
    table_bytes: int | None = None,
    frequent: Sequence[int] | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup_df``, which must have at most one row per join key.

    A small lookup table is broadcast; its size is estimated unless ``table_bytes`` is given. A larger one uses
    a salted shuffle join: rows with hot keys are distributed across tasks by a hash of the ``spread_by`` column,
    and only the lookup rows for those keys are replicated. ``frequent`` holds the ``xxhash64`` of the hot keys.
    If omitted, they are detected with an extra pass over ``rows``, which is not supported for streaming input.
    """
    if table_bytes is None:
        lookup_df = materialize(lookup_df)
        table_bytes = lookup_df.selectExpr(TABLE_BYTES).first()[0]
    if should_broadcast(table_bytes):
        return rows.join(broadcast(lookup_df), on, "left")

    n_salts = min(4 * get_parallelism(rows.sparkSession), MAX_SALTS)
    key_hash = f"xxhash64({quoted(on)})"
    if frequent is None:
        frequent = (
            rows.selectExpr(f"{key_hash} AS k").freqItems(["k"], 1 / n_salts).first()[0]
        )
    salt_count_expr = (
        f"IF({key_hash} IN ({', '.join(map(literal, frequent))}), {n_salts}, 1)"
        if frequent
        else "1"
    )
    salted_df = rows.selectExpr(
        "*", f"pmod(hash({quoted(spread_by)}), {salt_count_expr}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [on, "_salt"], "left").drop("_salt")
