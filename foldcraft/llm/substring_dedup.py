"""Substring deduplication across documents: near-duplicate paragraphs by MinHash, then exact duplicate passages."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from foldcraft.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sort_and_deduplicate_lists,
    find_true_runs,
)
from foldcraft.llm.crowds import join_across_clusters
from foldcraft.llm.families import (
    SET_SCHEMA,
    ShingleSet,
    threshold_to_fraction,
    cluster_similar_sets,
    build_set_columns,
)
from foldcraft.llm.rows import row_key, text_hash, select_texts, with_group_totals
from foldcraft.llm.scratch import Store, scratch_tables
from foldcraft.llm.totals import TotalsLookup, map_with_totals
from foldcraft.llm.words import WordSpans, hash_windows
from foldcraft.llm.words import shingles as padded_shingles
from foldcraft.operators.lookup import lookup_join
from foldcraft.runtime import materialize

MAX_PERMUTATIONS = 128
SHINGLES_PER_PRODUCT = 4096
# Shingle counts are only used to prune text with no possible match, so a hash collision just adds candidates.
FREQUENCY_KEY_BYTES = 4
SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
LINES_SCHEMA = "lines array<struct<start: long, end: long, place: long, words: long>>"


@dataclass(frozen=True)
class MinHashLSHIndex:
    """MinHash LSH banding: two sets collide if all ``rows`` min-hashes match in at least one of the ``bands``."""

    bands: int
    rows: int
    fields = ("band",)

    @classmethod
    def tuned(cls, threshold: float, recall: float) -> MinHashLSHIndex:
        """Return the most selective banding in which a pair at ``threshold`` collides with probability >= ``recall``."""
        for rows in range(MAX_PERMUTATIONS, 0, -1):
            if (1 - threshold**rows) ** (MAX_PERMUTATIONS // rows) <= 1 - recall:
                return cls(MAX_PERMUTATIONS // rows, rows)
        raise ValueError(
            f"{MAX_PERMUTATIONS} min-hashes cannot reach a recall of {recall} at {threshold}."
        )

    def entries(self, members: Sequence[ShingleSet]) -> Sequence[np.ndarray]:
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            | 1
        )

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            num_chunks = math.ceil(len(shingles) / SHINGLES_PER_PRODUCT)
            return np.minimum.reduce(
                [
                    (shingles[i::num_chunks, None] * multipliers).min(axis=0)
                    for i in range(num_chunks)
                ]
            )

        signatures = np.array(
            [compute_signature(member.shingles.view(np.uint64)) for member in members]
        )
        return [
            np.unique(mix64(signatures).reshape(-1, self.rows).sum(axis=1)).view(
                np.int64
            )
        ]

    def candidates(self, entries: DataFrame) -> DataFrame:
        return join_across_clusters(
            entries, entries.withColumnRenamed("family", "other"), "band"
        ).filter("family < other")


class _Windows:
    """Sliding windows of ``width`` words over a batch of texts.

    ``hashes`` has one entry per word. ``places`` indexes the valid ones, whose window fits within a single text.
    """

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.words = WordSpans.of(batch["text"])
        self._batch = batch
        self._width = width
        self.word_hashes = self.words.hashes()
        self.hashes = hash_windows(self.word_hashes, width)
        self.per_text = np.maximum(np.diff(self.words.offsets) - width + 1, 0)
        self.places = concat_ranges(self.words.offsets[:-1], self.per_text)

    def totals(self, lookup_totals: TotalsLookup) -> np.ndarray:
        totals = np.zeros(len(self.hashes), np.uint64)
        totals[self.places] = lookup_totals(self.hashes[self.places])
        return totals

    def bytes_of(
        self, window_starts: np.ndarray, window_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets covered by each half-open range of windows."""
        return (
            self.words.starts[window_starts],
            self.words.ends[window_stops + self._width - 2],
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> dict:
        """Build the ``SPAN_SCHEMA`` columns. Each text begins at byte offset ``start`` of its document."""
        text_indices = self.words.text_offsets.searchsorted(starts, "right") - 1
        shift = (
            self._batch["start"].to_numpy()[text_indices]
            - self.words.text_offsets[text_indices]
        )
        key_columns = {
            name: self._batch[name].take(text_indices)
            for name in ("doc_id", "text_hash")
        }
        return key_columns | {"start": starts + shift, "end": ends + shift}


class _Lines:
    """The non-blank lines in a batch of texts.

    ``keys`` holds the shingle hashes of the texts, followed by one hash for each line shorter than a shingle.
    """

    def __init__(self, batch: pa.RecordBatch, width: int) -> None:
        self.windows = windows = _Windows(batch, width)
        byte_offsets, word_offsets = windows.words.lines()
        non_blank = np.flatnonzero(np.diff(word_offsets))
        self._starts = byte_offsets[non_blank]
        self._ends = byte_offsets[non_blank + 1]
        self._width = width
        self._lengths = np.diff(word_offsets)[non_blank]
        self._offsets = lengths_to_offsets(self._lengths)
        self._texts = windows.words.text_offsets.searchsorted(self._starts, "right") - 1
        self._tiny = np.flatnonzero(self._lengths < width)
        short_line_words = windows.word_hashes[
            concat_ranges(self._offsets[self._tiny], self._lengths[self._tiny])
        ]
        self._tiny_keys, _ = padded_shingles(
            short_line_words, lengths_to_offsets(self._lengths[self._tiny]), width
        )
        self.keys = np.concatenate([windows.hashes[windows.places], self._tiny_keys])

    def counts(self, lookup_totals: TotalsLookup) -> np.ndarray:
        """Return the corpus frequency of each window, followed by that of each line shorter than a window."""
        counts = np.zeros(len(self.windows.hashes), np.uint64)
        counts[self.windows.places], short_line_counts = np.split(
            lookup_totals(self.keys), [len(self.windows.places)]
        )
        return np.concatenate([counts, short_line_counts])

    def _paragraphs(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each paragraph's start line, its exclusive stop line, and whether it is an excerpt of a block."""
        line_indices = np.arange(len(self._lengths))
        is_long = self._lengths >= min_words
        boundaries = run_offsets(2 * (self._texts + np.cumsum(is_long)) - is_long)
        is_block = (np.diff(boundaries) > 1) & (
            np.diff(self._offsets[boundaries]) >= min_words
        )
        excerpt_stops = self._offsets.searchsorted(self._offsets[:-1] + min_words)
        has_excerpt = ~is_long & (
            excerpt_stops <= np.repeat(boundaries[1:], np.diff(boundaries))
        )
        line_starts = np.concatenate(
            [line_indices, boundaries[:-1][is_block], line_indices[has_excerpt]]
        )
        line_stops = np.concatenate(
            [line_indices + 1, boundaries[1:][is_block], excerpt_stops[has_excerpt]]
        )
        return (
            line_starts,
            line_stops,
            np.arange(len(line_starts)) >= len(line_starts) - has_excerpt.sum(),
        )

    def _listed(self, line_starts: np.ndarray, line_stops: np.ndarray) -> pa.Array:
        """Build the ``LINES_SCHEMA`` column. ``place`` is a line's index among the non-blank lines of its text."""
        line_indices = concat_ranges(line_starts, line_stops - line_starts)
        spans = self.windows.spans(self._starts[line_indices], self._ends[line_indices])
        positions = line_indices - self._texts.searchsorted(self._texts[line_indices])
        fields = {
            "start": spans["start"],
            "end": spans["end"],
            "place": positions,
            "words": self._lengths[line_indices],
        }
        return pa.ListArray.from_arrays(
            lengths_to_offsets(line_stops - line_starts),
            pa.record_batch(fields).to_struct_array(),
        )

    def sets(self, counts: np.ndarray, min_words: int, threshold: Fraction) -> pa.Table:
        """Return the shingle sets of paragraphs with enough duplicate shingles to reach the threshold."""
        line_starts, line_stops, is_excerpt = self._paragraphs(min_words)
        sizes = self._offsets[line_stops] - self._offsets[line_starts] - self._width + 1
        starts = np.where(
            sizes > 0,
            self._offsets[line_starts],
            len(self.windows.hashes) + self._tiny.searchsorted(line_starts),
        )
        sizes, duplicate_cumsum = np.maximum(sizes, 1), lengths_to_offsets(counts > 1)
        is_candidate = (
            duplicate_cumsum[starts + sizes] - duplicate_cumsum[starts]
        ) * threshold.denominator >= sizes * threshold.numerator
        line_starts, line_stops, starts, sizes = (
            values[is_candidate] for values in (line_starts, line_stops, starts, sizes)
        )

        shingle_indices = concat_ranges(starts, sizes)
        hashes = np.concatenate([self.windows.hashes, self._tiny_keys])[shingle_indices]
        # Salt excerpt shingles by line number, or overlapping excerpts would chain a block into one connected component.
        line_numbers = self._offsets.searchsorted(shingle_indices, "right") - np.repeat(
            line_starts, sizes
        )
        hashes += (line_numbers * np.repeat(is_excerpt[is_candidate], sizes)).astype(
            np.uint64
        ) * GOLDEN_GAMMA
        set_columns = build_set_columns(
            *sort_and_deduplicate_lists(
                hashes, lengths_to_offsets(sizes), counts[shingle_indices]
            ),
            threshold,
        )
        spans = self.windows.spans(
            self._starts[line_starts], self._ends[line_stops - 1]
        )
        table = pa.table(
            spans | set_columns | {"lines": self._listed(line_starts, line_stops)}
        )
        return table.filter(table["signature"].is_valid())


def _find_candidate_spans(
    docs: DataFrame,
    min_words: int,
    shingle_words: int,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return the paragraphs (as shingle sets) and passages (as ``text``) with enough duplicate shingles to match."""

    def extract_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = _Lines(batch, shingle_words).keys
        return keys, np.ones(len(keys), np.uint8)

    def find_candidate_passages(windows: _Windows, counts: np.ndarray) -> pa.Table:
        run_starts, run_stops = find_true_runs(counts > 1)
        is_long = run_stops - run_starts + shingle_words - 1 >= min_words
        starts, ends = windows.bytes_of(run_starts[is_long], run_stops[is_long])
        texts = pa.array(
            [windows.words.data[start:end] for start, end in zip(starts, ends)],
            pa.binary(),
        )
        return pa.table(windows.spans(starts, ends) | {"text": texts})

    def select_candidates(batch: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        lines = _Lines(batch, shingle_words)
        windows = lines.windows
        counts = lines.counts(lookup_totals)
        tables = lines.sets(counts, min_words, threshold), find_candidate_passages(
            windows, counts[: len(windows.hashes)]
        )
        candidates = pa.concat_tables(tables, promote_options="default")
        return dict(zip(candidates.column_names, candidates.columns))

    texts_df = select_texts(docs, text_hash(), lit(0).alias("start"))
    schema = f"{SPAN_SCHEMA}, {SET_SCHEMA}, {LINES_SCHEMA}, text binary"
    return map_with_totals(
        texts_df,
        extract_shingles,
        select_candidates,
        schema,
        store,
        FREQUENCY_KEY_BYTES,
    )


def _find_duplicate_paragraphs(
    paragraphs_df: DataFrame,
    min_words: int,
    index: MinHashLSHIndex,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return the lines of paragraphs duplicated from an earlier document, in runs of at least ``min_words`` words."""
    clustered_df = cluster_similar_sets(paragraphs_df, index, threshold, store)
    with_min_id_df = with_group_totals(
        clustered_df, ["component"], "row", F.min("doc_id").alias("kept_in")
    )
    duplicates_df = with_min_id_df.filter("NOT doc_id <=> kept_in").select(
        "doc_id", "text_hash", inline("lines"), "kept_in"
    )
    lines_df = duplicates_df.groupBy(duplicates_df.columns[:-1]).agg(
        F.min("kept_in").alias("kept_in")
    )
    runs_df = lines_df.withColumn(
        "run",
        expr(
            "place - row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY place)"
        ),
    )
    run_lengths_df = runs_df.withColumn(
        "run_words", expr("sum(words) OVER (PARTITION BY doc_id, text_hash, run)")
    )
    return run_lengths_df.filter(col("run_words") >= min_words).select(
        "doc_id", "text_hash", "start", "end", "kept_in"
    )


def _find_duplicate_passages(
    candidates_df: DataFrame, min_words: int, store: Store
) -> DataFrame:
    """Return the runs of overlapping ``min_words``-word windows that occur verbatim in a document with a smaller id."""
    sign_bit = np.uint64(1 << 63)

    def get_doc_ranks(batch: pa.RecordBatch, windows: _Windows) -> np.ndarray:
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return np.repeat(doc_ids.view(np.uint64) ^ sign_bit, windows.per_text)

    def extract_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(batch, min_words)
        return windows.hashes[windows.places], get_doc_ranks(batch, windows)

    def select_duplicates(batch: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        windows = _Windows(batch, min_words)
        min_ranks = windows.totals(lookup_totals)
        is_duplicate = np.zeros(len(windows.hashes), bool)
        is_duplicate[windows.places] = min_ranks[windows.places] < get_doc_ranks(
            batch, windows
        )
        run_starts, run_stops = find_true_runs(is_duplicate)
        original_ids = (min_ranks[run_starts] ^ sign_bit).view(np.int64)
        return windows.spans(*windows.bytes_of(run_starts, run_stops)) | {
            "kept_in": original_ids
        }

    return map_with_totals(
        candidates_df,
        extract_windows,
        select_duplicates,
        f"{SPAN_SCHEMA}, kept_in long",
        store,
        merge=np.minimum,
    )


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Find text of at least ``min_words`` words that also occurs in a document with a smaller id.

    A *paragraph* is a line of any length, a whole block of adjacent lines that are each shorter than ``min_words``, or
    an excerpt of a block: the fewest consecutive lines, starting at any line, that total ``min_words``. Excerpts are
    compared line by line. Paragraphs are candidate pairs if their MinHash bands collide, which happens with probability
    ``recall`` at the ``threshold``, and are linked if the exact Jaccard similarity of their shingles reaches that
    threshold. In each connected component, the paragraphs with the smallest id are kept. The lines of the others are
    reported, one span per line, where adjacent duplicate lines total at least ``min_words``. Blank lines are kept and
    do not break adjacency.

    Paragraph similarity misses a *passage* that is quoted inside a longer paragraph or crosses several paragraphs, so
    a second, exact pass finds windows of ``min_words`` words that repeat verbatim anywhere. Both passes ignore ASCII
    case and the type of whitespace.

    Returns ``doc_id``, ``text_hash``, the UTF-8 byte range [``start``, ``end``), ``kept_in`` (the earlier document's
    id) and ``kind``. Spans may overlap. Each such earlier document is marked by one empty span of kind ``original``.

    Rows that share an id are not deduplicated against each other, and null ids sort last. Null, empty and short texts
    have no spans. Other columns are ignored.
    """
    if not 2 <= shingle_words <= min_words:
        raise ValueError(
            "A shingle needs at least two words, and no more than the shortest span."
        )
    spark = docs.sparkSession
    exact_threshold = threshold_to_fraction(threshold)
    index = MinHashLSHIndex.tuned(threshold, recall)
    with scratch_tables(spark, "substring-dedup") as store:
        with scratch_tables(spark, "shingle-counts") as stage_store:
            candidates_df = _find_candidate_spans(
                docs, min_words, shingle_words, exact_threshold, stage_store
            )
            candidates_df = store(
                candidates_df.withColumn("row", monotonically_increasing_id())
            )
        with scratch_tables(spark, "paragraph-links") as stage_store:
            paragraphs_df = candidates_df.filter("signature IS NOT NULL").drop("text")
            paragraphs_df = store(
                _find_duplicate_paragraphs(
                    paragraphs_df, min_words, index, exact_threshold, stage_store
                )
            )
        passage_candidates_df = candidates_df.filter("text IS NOT NULL").select(
            "doc_id", "text_hash", "start", "text"
        )
        passages_df = _find_duplicate_passages(
            passage_candidates_df, min_words, store
        ).withColumn("kind", lit("passage"))
        duplicates_df = store(
            paragraphs_df.withColumn("kind", lit("paragraph")).union(passages_df)
        )
        originals_df = candidates_df.join(
            duplicates_df.selectExpr("kept_in AS doc_id").distinct(),
            "doc_id",
            "left_semi",
        )
        markers_df = originals_df.selectExpr(
            "doc_id", "text_hash", "0L", "0L", "doc_id", "'original'"
        )
        return materialize(duplicates_df.union(markers_df).distinct())


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from their texts.

    Returns, for each input row, ``doc_id``, the remaining ``text``, ``n_removed_paragraphs``, ``n_removed_passages``,
    ``removed_bytes`` and ``has_repeats``, which is also true for documents that keep the original copy. Texts without
    spans, including nulls, are unchanged. Empty input produces empty output.

    Texts are shuffled only if the aggregated spans are too large to broadcast. In that case, heavily duplicated rows
    are salted by source partition id.
    """
    preceding_window = (
        Window.partitionBy("row_key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keyed_spans_df = spans.select(row_key(col("text_hash")), "start", "end", "kind")
    removals_df = (
        keyed_spans_df.withColumn(
            "resume", coalesce(F.max("end").over(preceding_window), lit(0))
        )
        .groupBy("row_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(resume, start)) FILTER (WHERE resume < start)) AS gaps"
            ),
            F.max("end").alias("tail"),
            expr("count_if(kind = 'paragraph') AS paragraphs"),
            expr("count_if(kind = 'passage') AS passages"),
        )
    )
    gap_texts_sql = "transform(gaps, gap -> string(substring(bytes, gap.resume + 1, gap.start - gap.resume)))"
    remaining_text_sql = f"transform(array(binary(text)), bytes -> concat_ws('', {gap_texts_sql}, string(substring(bytes, tail + 1))))[0]"
    keyed_docs_df = select_texts(
        docs, row_key(text_hash()), spark_partition_id().alias("origin")
    )
    joined_df = lookup_join(keyed_docs_df, removals_df, "row_key", "origin")
    return joined_df.selectExpr(
        "*", f"IF(tail IS NULL, text, {remaining_text_sql}) AS rest"
    ).selectExpr(
        "doc_id",
        "rest AS text",
        "coalesce(paragraphs, 0) AS n_removed_paragraphs",
        "coalesce(passages, 0) AS n_removed_passages",
        "coalesce(octet_length(text) - octet_length(rest), 0L) AS removed_bytes",
        "tail IS NOT NULL AS has_repeats",
    )
