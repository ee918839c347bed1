"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from foldcraft.llm.rows import select_texts, uniform
from foldcraft.llm.words import WORD_PATTERN
from foldcraft.operators.lookup import lookup_join
from foldcraft.operators.ordering import with_row_index
from foldcraft.runtime import materialize


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _gets_extra_copy(doc_id: Column, seed: Column) -> Column:
    return uniform(seed.cast("long"), doc_id.cast("long")) < col("rate") % 1


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id``, ``source`` and ``size`` (word count, 0 for null text)."""
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    texts_df = select_texts(docs, col("source").cast("string"))
    return materialize(texts_df.select("doc_id", "source", word_count.alias("size")))


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning ``weight_cycle`` round-robin in code point order, nulls last."""
    sources_df = materialize(sizes_df.select("source").distinct())
    keyed_df = sources_df.withColumn(
        "sort_key", coalesce(concat(lit("0"), "source"), lit("1"))
    )
    weight = get(
        lit([float(weight) for weight in weight_cycle]),
        (col("pos") % len(weight_cycle)).cast("int"),
    )
    return with_row_index(keyed_df, id_col="sort_key").select(
        "source", weight.alias("weight")
    )


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Return the words allocated per unit of weight, redistributing any excess until no source exceeds its limit."""
    words_per_weight = 0.0
    while True:
        is_capped = col("limit") <= words_per_weight * col("weight")
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        next_estimate = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight * (1 + 1e-12):
            return words_per_weight
        words_per_weight = next_estimate


def plan_mix(
    sizes_df: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_rate: float = 4.0,
    seeds: Sequence[int] = range(16),
) -> DataFrame:
    """Compute the ``source_size``, ``target``, sampling ``rate`` and ``seed`` for each source.

    The word budget is ``share`` times the total size from :func:`compute_document_sizes`. It is allocated in
    proportion to ``weights`` (``source``, ``weight``), with each target capped at ``max_rate`` times the source size.
    A source with no words or no positive weight gets a target of 0.

    A few long documents can skew the sample of a small source, so each source uses the seed from ``seeds`` whose
    sample size is closest to its target. With a single seed, documents are sampled independently.
    """
    if share < 0 or max_rate <= 0 or not seeds:
        raise ValueError(
            "A mix needs a share of at least 0, a positive highest rate and a seed."
        )
    keyed_df = sizes_df.select(_source_key(), "doc_id", "size")
    source_weights_df = weights.groupBy(_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources_df = (
        keyed_df.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights_df, "source_key", "left")
    )
    bounds = {
        "weight": greatest("weight", lit(0.0)),
        "limit": float(max_rate) * col("source_size"),
    }
    sources_df = materialize(sources_df.withColumns(bounds))
    target = least("limit", _solve_words_per_weight(sources_df, share) * col("weight"))
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rates_df = sources_df.select(
        "source_key", "source_size", target.alias("target"), rate.alias("rate")
    )

    def sampling_error(seed: int) -> Column:
        extra_words = _gets_extra_copy(col("doc_id"), lit(seed)).cast("long") * col(
            "size"
        )
        expected_extra_words = col("rate") % 1 * col("source_size")
        return struct(
            F.abs(F.sum(extra_words) - expected_extra_words).alias("miss"),
            lit(seed).cast("long").alias("seed"),
        )

    docs_by_source = lookup_join(keyed_df, rates_df, "source_key", "doc_id").groupBy(
        *rates_df.columns
    )
    plan_df = docs_by_source.agg(
        array_min(array(*map(sampling_error, seeds)))["seed"].alias("seed")
    )
    return materialize(
        plan_df.select("source_key.source", "source_size", "target", "rate", "seed")
    )


def resample_rows(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the fractional part of ``rate``.

    Returns the input as the struct ``row``, its source's ``source_size``, ``target`` and ``rate``, and a zero-based
    ``copy`` index. A row that is not sampled appears once with a null ``copy``.
    """
    keyed_df = df.select(_source_key(), "doc_id", struct("*").alias("row"))
    joined_df = lookup_join(
        keyed_df,
        plan_df.select(_source_key(), "*").drop("source"),
        "source_key",
        "doc_id",
    )
    n_copies = floor("rate").cast("int") + _gets_extra_copy(
        col("doc_id"), col("seed")
    ).cast("int")
    copy_index = explode_outer(when(n_copies > 0, sequence(lit(0), n_copies - 1)))
    return joined_df.select(
        "row", "source_size", "target", "rate", copy_index.alias("copy")
    )


def mix_sources(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Resample documents according to a plan from :func:`plan_mix`, preserving the input columns.

    Sampling uses a hash of the seed and ``doc_id``, so it is deterministic. Within a source, rows with the same id
    (including null) get the same number of copies. Null is treated as a separate source, and sources missing from
    the plan are dropped. Texts without words are sampled like any other. Empty input produces empty output. Texts
    are shuffled only if the plan is too large to broadcast.
    """
    return resample_rows(docs, plan_df).filter("copy IS NOT NULL").select("row.*")
