"""Exact Jaccard self-join on word shingles that uses set relations to skip comparisons (Wang et al., 2017).

This module implements index-level skipping by position. Answer-level skipping, which derives overlaps from those of a
highly similar set, is implemented in :mod:`foldcraft.llm.families`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from foldcraft.llm.arrays import run_offsets, sort_and_deduplicate_lists
from foldcraft.llm.crowds import join_across_clusters
from foldcraft.llm.families import (
    SET_SCHEMA,
    ShingleSet,
    threshold_to_fraction,
    cluster_similar_sets,
    build_set_columns,
)
from foldcraft.llm.rows import (
    filter_by_verdicts,
    text_hash,
    select_texts,
    with_group_totals,
)
from foldcraft.llm.scratch import scratch_tables
from foldcraft.llm.totals import TotalsLookup, map_with_totals
from foldcraft.llm.words import WordSpans, shingles
from foldcraft.runtime import materialize

ENTRIES_PER_BLOCK = 63
# Frequencies only order and prefilter shingles. A key collision can inflate a count, which costs time but loses no link.
FREQUENCY_KEY_BYTES = 4


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index of each set's rarest shingles, split into blocks by set size and sorted by position.

    Two sets can only overlap from the position of their first shared shingle onward. This gives an upper bound on the
    size of the other set, stored as the entry's ``reach``, which decreases as the position increases. A probe therefore
    stops reading a block at the first entry whose ``reach`` is below the probing set's size.
    """

    threshold: Fraction
    fields = ("shingle", "size", "reach")

    def entries(self, members: Sequence[ShingleSet]) -> Sequence[np.ndarray]:
        prefixes = np.concatenate([self._prefix(member) for member in members], axis=1)
        shingle, size, max_size = prefixes[:, prefixes[0].argsort()]
        run_starts = run_offsets(shingle)[:-1]
        return (
            shingle[run_starts],
            np.minimum.reduceat(size, run_starts),
            np.maximum.reduceat(max_size, run_starts),
        )

    def _prefix(self, member: ShingleSet) -> np.ndarray:
        num = self.threshold.numerator
        denom = self.threshold.denominator
        min_overlap = -(-member.size * num // denom)
        remaining = np.arange(len(member.shingles), min_overlap - 1, -1)
        max_size = remaining * (num + denom) // num - member.size
        return np.array(
            [
                member.shingles[: len(max_size)],
                np.full(len(max_size), member.size),
                max_size,
            ]
        )

    def candidates(self, entries_df: DataFrame) -> DataFrame:
        sort_cols = ["shingle", "crowd", "size", desc("reach"), "family"]
        indexed_df = (
            entries_df.filter("reach >= size")
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        blocks_df = (
            indexed_df.withColumn(
                "block", expr(f"monotonically_increasing_id() div {ENTRIES_PER_BLOCK}")
            )
            .groupBy("shingle", "crowd", col("size").alias("block_size"), "block")
            .agg(
                sort_array(collect_list(struct("reach", "family")), asc=False).alias(
                    "entries"
                )
            )
        )
        joined_df = join_across_clusters(entries_df, blocks_df, "shingle")
        probes_df = joined_df.filter(
            "block_size <= least(size, reach) AND entries[0].reach >= size"
        )
        strides = ", ".join(
            str(1 << bit) for bit in reversed(range(ENTRIES_PER_BLOCK.bit_length()))
        )
        search_step = "IF(get(entries, passed + stride - 1).reach >= size, passed + stride, passed)"
        matching_entries = f"slice(entries, 1, aggregate(array({strides}), 0, (passed, stride) -> {search_step}))"
        return probes_df.selectExpr(
            "family", f"explode({matching_entries}.family) AS other"
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link documents with a Jaccard similarity of at least ``threshold`` and find the connected components.

    Text is tokenized on ASCII whitespace, with A-Z lower-cased. Each document is represented by the 64-bit hashes of
    its distinct shingles of ``shingle_words`` words; a shorter text forms one shingle. There are no false negatives.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component),
    ``n_links``, ``kept`` (true for exactly one row per component, which has that id) and ``text_hash``. If
    ``count_links`` is false, ``n_links`` is omitted and more comparisons can be skipped in very large groups.

    Null texts and texts without words have no shingles and no links. Repeated rows count as duplicates of each other.
    Null ids are included but sort last. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    spark = docs.sparkSession
    exact_threshold = threshold_to_fraction(threshold)

    def build_shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(batch["text"])
        return sort_and_deduplicate_lists(
            *shingles(words.hashes(), words.offsets, shingle_words)
        )

    def explode_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        values, _ = build_shingle_sets(batch)
        return values, np.ones(len(values), np.uint8)

    def build_columns(batch: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        values, offsets = build_shingle_sets(batch)
        key_columns = {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]}
        return key_columns | build_set_columns(
            values, offsets, lookup_totals(values), exact_threshold
        )

    texts_df = select_texts(docs, text_hash())
    schema = f"doc_id long, text_hash long, {SET_SCHEMA}"
    with scratch_tables(spark, "jaccard-join") as store:
        with scratch_tables(spark, "shingle-counts") as store_counts:
            sets_df = map_with_totals(
                texts_df,
                explode_shingles,
                build_columns,
                schema,
                store_counts,
                FREQUENCY_KEY_BYTES,
            )
            sets_df = store(sets_df.withColumn("row", monotonically_increasing_id()))
        first_row = expr("min(struct(doc_id IS NULL, doc_id, text_hash, row)) AS first")
        components_df = cluster_similar_sets(
            sets_df, PrefixIndex(exact_threshold), exact_threshold, store, count_links
        )
        grouped_df = with_group_totals(components_df, ["component"], "row", first_row)
        link_cols = ["n_links"] if count_links else []
        output_cols = (
            "size AS n_shingles",
            "first.doc_id AS component_id",
            *link_cols,
            "row = first.row AS kept",
        )
        return materialize(grouped_df.selectExpr("doc_id", *output_cols, "text_hash"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`jaccard_components`, preserving all columns.

    Texts without words are deduplicated only when both id and text match.
    """
    return filter_by_verdicts(
        docs, jaccard_components(docs, shingle_words, threshold, count_links=False)
    )
