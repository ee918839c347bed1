"""Exact deduplication: quotient filters detect duplicate fingerprints, so only candidate texts are compared."""

from __future__ import annotations

import hashlib
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    first,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
)

from foldcraft.llm.arrays import from_binary_array
from foldcraft.llm.quotient_filter import find_duplicate_fingerprints
from foldcraft.llm.rows import (
    join_on_row_key,
    filter_by_verdicts,
    row_key,
    salted_join,
    text_hash,
    select_texts,
    with_group_totals,
)
from foldcraft.llm.scratch import scratch_tables
from foldcraft.llm.words import map_texts
from foldcraft.runtime import materialize


def _compute_digests(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> dict:
        data, offsets = from_binary_array(batch["text"])
        lowercased = memoryview(data.tobytes().lower())
        digests = [
            hashlib.sha256(lowercased[start:end]).digest()
            for start, end in pairwise(offsets.tolist())
        ]
        prefixes = np.frombuffer(b"".join(digest[:8] for digest in digests), "<u8")
        fingerprints = (prefixes >> (64 - fingerprint_bits)).view(np.int64)
        return {
            "row_key": batch["row_key"],
            "digest": digests,
            "fingerprint": fingerprints,
        }

    schema = (
        "row_key struct<doc_id: long, text_hash: long>, digest binary, fingerprint long"
    )
    return map_texts(select_texts(docs, row_key(text_hash())), hash_batch, schema)


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row`` ID that is unique even across duplicate rows. It is only stable once the result is stored."""
    return df.withColumn("row", monotonically_increasing_id())


def _verify_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Group candidate rows by the exact bytes of their normalised text and flag one row to keep per group."""
    agg_exprs = F.max(struct("row_key", "row")).alias("last"), count("*").alias(
        "group_size"
    )
    grouped_df = with_group_totals(
        candidates_df, ["digest", "normalised"], "row", *agg_exprs
    )
    return grouped_df.selectExpr(
        "row_key",
        "digest",
        "last.row_key AS keeper",
        "group_size",
        "row = last.row AS kept",
    )


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z, and flag the row with the largest ID in each group as kept.

    Rows whose fingerprint occurs once are unique. The rest are verified byte by byte, so lowering
    ``fingerprint_bits`` trades smaller filters for more verification without changing the result.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and
    ``text_hash`` for every input row. Null text is treated as empty. Exactly one row per group is kept, even among
    fully duplicate rows, and null IDs rank lowest. Other columns are ignored, and empty input produces empty output.
    """
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("A fingerprint has from 1 to 64 bits.")
    with scratch_tables(docs.sparkSession, "exact-dedup") as store:
        digests_df = store(_with_row_id(_compute_digests(docs, fingerprint_bits)))
        counts_df = store(
            salted_join(
                digests_df,
                find_duplicate_fingerprints(digests_df, fingerprint_bits),
                "fingerprint",
                "row",
            )
        )
        agg_exprs = first("digest").alias("digest"), count("*").alias("repeats")
        candidate_keys_df = store(
            counts_df.filter("count > 1").groupBy("row_key").agg(*agg_exprs)
        )
        normalised = translate(
            coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
        )
        candidates_df = join_on_row_key(
            select_texts(docs, row_key(text_hash())), candidate_keys_df
        ).filter("digest IS NOT NULL")
        candidates_df = store(
            _with_row_id(
                candidates_df.select(
                    "row_key", "digest", normalised.cast("binary").alias("normalised")
                )
            )
        )
        unique_df = counts_df.filter("count IS NULL").selectExpr(
            "row_key", "digest", "row_key", "1L", "true"
        )
        result_df = _verify_duplicates(candidates_df).union(unique_df)
        output_exprs = (
            "keeper.doc_id AS keep_id",
            "group_size",
            "kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return materialize(
            result_df.selectExpr("row_key.doc_id", *output_exprs, "row_key.text_hash")
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the one row per distinct text that :func:`find_exact_duplicates` keeps, with all its columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))
