"""Row keys for documents, and joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from foldcraft.operators.lookup import MAX_SALTS, TABLE_BYTES, lookup_join
from foldcraft.runtime import get_parallelism, materialize

# Keys with at least this many rows are salted across tasks in a join.
HOT_KEY_THRESHOLD = 1000


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a string, and any ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def row_key(text_hash_col: Column) -> Column:
    """Build a null-safe composite join key that identifies documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash_col.alias("text_hash")
    ).alias("row_key")


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a pseudo-random number in [0, 1). It is deterministic, so task retries get the same value."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def join_on_row_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join to a materialized lookup table with one row per ``row_key`` and its count in ``df`` as ``repeats``.

    The lookup table is broadcast if its measured size is small enough, which avoids shuffling ``df``. Otherwise hot
    keys are salted by source partition id, since duplicate rows differ in nothing else.
    """
    hot_keys_df = (
        lookup_df.filter(col("repeats") >= HOT_KEY_THRESHOLD)
        .orderBy(desc("repeats"))
        .limit(MAX_SALTS)
    )
    hot_key_hashes = [
        key_hash for (key_hash,) in hot_keys_df.select(xxhash64("row_key")).collect()
    ]
    left_df = df.withColumn("origin", spark_partition_id())
    lookup_bytes = lookup_df.selectExpr(TABLE_BYTES).first()[0]
    return lookup_join(
        left_df, lookup_df, "row_key", "origin", lookup_bytes, hot_key_hashes
    ).drop("origin")


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the kept documents, deduplicated, given a verdict (``doc_id``, ``text_hash``, ``kept``) for every row.

    Only verdicts that drop or deduplicate rows are joined to the texts. Duplicates are combined map-side before
    the shuffle.
    """
    aggs = bool_or("kept").alias("kept"), count("*").alias("repeats")
    changes_df = materialize(
        verdicts.groupBy(row_key(col("text_hash")))
        .agg(*aggs)
        .filter("NOT kept OR repeats > 1")
    )
    joined_df = join_on_row_key(
        docs.select(row_key(text_hash()), struct("*").alias("row")), changes_df
    )
    unchanged_df = joined_df.filter("kept IS NULL").select("row.*")
    if changes_df.filter("kept").isEmpty():
        return unchanged_df
    first_row = min_by("row", col("row").dropFields("text").cast("string")).alias("row")
    return unchanged_df.union(
        joined_df.filter("kept").groupBy("row_key").agg(first_row).select("row.*")
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample at most ``max_rows`` labels by a hash of ``doc_id`` and join them to their texts."""
    sampled_labels = (
        labels.dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), *labels.columns)
        .limit(max_rows)
    )
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_parallelism(df.sparkSession)))
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_by: str
) -> DataFrame:
    """Left-join to a lookup table of any size with one row per key, salting the join key by ``salt_by``.

    Each lookup row is replicated only for the salt values that actually occur with its key.
    """
    salted_df = _with_salt(df, salt_by)
    return salted_df.join(
        salted_df.select(on, "salt").distinct().join(lookup_df, on),
        [on, "salt"],
        "left",
    ).drop("salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, *aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a whole group to one task."""
    salted_df = _with_salt(df, salt_by)
    totals_df = salted_df.groupBy(*keys).agg(*aggs, collect_set("salt").alias("salt"))
    return salted_df.join(
        totals_df.withColumn("salt", explode("salt")), [*keys, "salt"]
    ).drop("salt")
