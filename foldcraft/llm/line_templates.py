"""Remove boilerplate lines by mining recurring templates with a fixed-depth parse tree (He et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from foldcraft.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    sum_per_list,
    mix64,
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
    sort_and_deduplicate_lists,
)
from foldcraft.llm.leaf_search import find_shared_templates, hash_tokens
from foldcraft.llm.rows import row_key, text_hash, select_texts
from foldcraft.llm.scratch import Store, scratch_tables
from foldcraft.llm.totals import TotalsLookup, map_with_totals
from foldcraft.llm.words import WordSpans, map_texts
from foldcraft.operators.lookup import lookup_join
from foldcraft.runtime import materialize

WILDCARD = b"<*>"


@dataclass(frozen=True)
class ParseTreeSettings:
    """Settings for parsing lines into templates.

    The tree groups lines by token count, then by their ``leading_tokens``. A token containing a digit is a variable
    at any position. Within a leaf, other tokens at any position may also become wildcards, provided that at least a
    ``similarity`` fraction of the digit-free tokens stays constant. A line with no digit-free tokens only matches
    exact duplicates.

    A log parser compares each line with the templates seen so far in its leaf. This implementation compares it with
    all lines in the leaf, so the result is independent of input order.
    """

    leading_tokens: int = 2
    similarity: float = 0.6

    def __post_init__(self) -> None:
        if self.leading_tokens < 0 or not 0 < self.similarity <= 1:
            raise ValueError(
                "A tree needs zero or more leading tokens, and a similarity above 0 and at most 1."
            )

    @property
    def exact_similarity(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)


class _ParsedLines:
    """A batch of texts split into lines. Text ``i`` starts at line ``text_offsets[i]``; ``lengths`` are token counts."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = words = WordSpans.of(texts, lower=False)
        self._byte_offsets, self._offsets = words.lines()
        self.text_offsets = self._byte_offsets.searchsorted(words.text_offsets)
        self.lengths = np.diff(self._offsets)

    def texts(self) -> pa.Array:
        """Return each line, including its line break."""
        return to_binary_array(self._words.data, self._byte_offsets)

    def template(self, line_idx: int, constant_mask: bytes | None) -> bytes:
        """Return the line with wildcards for tokens not set in ``constant_mask``. Without a mask, keep all tokens."""
        tokens = self._words.data[
            self._byte_offsets[line_idx] : self._byte_offsets[line_idx + 1]
        ].split()
        if constant_mask:
            is_constant = np.unpackbits(
                np.frombuffer(constant_mask, np.uint8),
                count=len(tokens),
                bitorder="little",
            )
            tokens = [
                token if constant else WILDCARD
                for token, constant in zip(tokens, is_constant)
            ]
        return b" ".join(tokens)

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by ``keep_mask``."""
        line_sizes = np.diff(self._byte_offsets)
        data = np.frombuffer(self._words.data, np.uint8)[
            np.repeat(keep_mask, line_sizes)
        ]
        text_sizes = sum_per_list(line_sizes * keep_mask, self.text_offsets)
        trailing_newlines = np.cumsum(text_sizes)[text_sizes > 0] - 1
        return to_binary_array(
            np.delete(data, trailing_newlines),
            lengths_to_offsets(np.maximum(text_sizes - 1, 0)),
        )


class _HashedLines(_ParsedLines):
    """Parsed lines with hash keys for the non-blank lines, whose indices are in ``filled``.

    The three rows of ``keys`` hash the exact line, its pattern with digit tokens masked, and its parse tree leaf.
    """

    def __init__(self, texts: pa.Array, tree: ParseTreeSettings) -> None:
        super().__init__(texts)
        hashes, self._is_word = hash_tokens(self._words)
        positions = concat_ranges(1, self.lengths)
        positional_hashes = mix64(hashes + positions.view(np.uint64))
        masked_hashes = positional_hashes * self._is_word
        key_parts = (
            positional_hashes,
            masked_hashes,
            masked_hashes * (positions <= tree.leading_tokens),
        )
        hash_sums = np.array([sum_per_list(part, self._offsets) for part in key_parts])
        self.filled = np.flatnonzero(self.lengths)
        salts = (3 * self.lengths + np.arange(3)[:, None]).astype(np.uint64)
        self.keys = mix64(hash_sums + salts * GOLDEN_GAMMA)[:, self.filled]
        self.has_pattern = sum_per_list(self._is_word, self._offsets)[self.filled] > 0

    def keys_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys, deduplicated within each text, with a count of 1 for each."""
        keys, _ = sort_and_deduplicate_lists(
            self.keys.T.ravel(), 3 * self.filled.searchsorted(self.text_offsets)
        )
        return keys, np.ones(len(keys), np.uint8)

    def word_places(self, line_idx: int) -> bytes:
        return np.packbits(
            self._is_word[self._offsets[line_idx] : self._offsets[line_idx + 1]],
            bitorder="little",
        ).tobytes()


def _find_candidate_lines(
    docs: DataFrame, min_documents: int, tree: ParseTreeSettings, store: Store
) -> DataFrame:
    """Return candidate lines from the leaves that occur in at least ``min_documents`` rows.

    Lines that recur exactly or after masking digit tokens have a null ``row`` and that template's constant-token
    bitmask in ``places`` (null for an exact match). All other lines have their source row id in ``row``.
    """

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _HashedLines(batch["text"], tree).keys_by_text()

    def select_candidates(batch: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        lines = _HashedLines(batch["text"], tree)
        exact_match, pattern_match, frequent_leaf = (
            lookup_totals(lines.keys.ravel()).reshape(lines.keys.shape) >= min_documents
        )
        is_candidate = exact_match | frequent_leaf & lines.has_pattern
        line_indices, (_, patterns, leaves) = (
            lines.filled[is_candidate],
            lines.keys.view(np.int64)[:, is_candidate],
        )
        text_indices = offsets_to_list_indices(lines.text_offsets)[line_indices]
        needs_mask = (pattern_match & ~exact_match)[is_candidate]
        constant_masks = [
            lines.word_places(idx) if needed else None
            for idx, needed in zip(line_indices, needs_mask)
        ]
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "text_hash": batch["text_hash"].take(text_indices),
            "row": pa.array(
                batch["row"].to_numpy()[text_indices], mask=pattern_match[is_candidate]
            ),
            "line": line_indices - lines.text_offsets[text_indices],
            "leaf": leaves,
            "pattern": patterns,
            "places": pa.array(constant_masks, pa.binary()),
            "text": lines.texts().take(line_indices),
        }

    texts_df = select_texts(
        docs, text_hash(), monotonically_increasing_id().alias("row")
    )
    schema = "doc_id long, text_hash long, row long, line long, leaf long, pattern long, places binary, text binary"
    return map_with_totals(
        texts_df, extract_keys, select_candidates, schema, store
    ).withColumn("text", expr("string(text)"))


def _find_template_lines(
    docs: DataFrame, min_documents: int, tree: ParseTreeSettings
) -> DataFrame:
    """Return ``drops`` for each ``row_key`` with lines to remove: their line numbers and constant-token bitmasks."""
    with scratch_tables(docs.sparkSession, "line-templates") as store:
        with scratch_tables(docs.sparkSession, "line-counts") as counts_store:
            candidates_df = store(
                _find_candidate_lines(docs, min_documents, tree, counts_store)
            )
        templates_df = find_shared_templates(
            candidates_df, min_documents, tree.exact_similarity, store
        )
        variants_df = (
            candidates_df.filter("row IS NOT NULL")
            .drop("places")
            .join(templates_df, "pattern")
        )
        drops_by_row = (
            candidates_df.filter("row IS NULL")
            .unionByName(variants_df)
            .groupBy(row_key(col("text_hash")))
        )
        return materialize(
            drops_by_row.agg(expr("collect_set(struct(line, places)) AS drops"))
        )


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    tree: ParseTreeSettings = ParseTreeSettings(),
) -> DataFrame:
    """Remove all lines that match a template shared by at least ``min_documents`` rows.

    Lines are split on line feeds and tokens on ASCII whitespace. Returns one row per input row with ``doc_id``, the
    remaining ``text``, ``n_lines`` (non-blank lines), ``n_dropped_lines`` and ``templates``. The latter holds one
    recurring template per dropped line, in order of preference: the exact line, the line with digit tokens masked,
    or the tokens it shares with similar lines. Blank lines are kept, and a line repeated within a text counts once.

    Null text is treated as empty. Duplicate rows count as separate documents, and null ids are passed through. Other
    columns are ignored. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A template recurs in two documents or more.")

    def drop_lines(batch: pa.RecordBatch) -> dict:
        lines = _ParsedLines(batch["text"])
        drop_counts = (
            batch["drops"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
        )
        line_numbers, constant_masks = batch["drops"].flatten().flatten()
        drop_indices = line_numbers.to_numpy() + np.repeat(
            lines.text_offsets[:-1], drop_counts
        )
        keep_mask = np.ones(len(lines.lengths), bool)
        keep_mask[drop_indices] = False
        templates = pa.array(
            map(lines.template, drop_indices, constant_masks.to_pylist()), pa.binary()
        )
        return {
            "doc_id": batch["doc_id"],
            "text": lines.joined(keep_mask),
            "n_lines": sum_per_list(lines.lengths > 0, lines.text_offsets),
            "n_dropped_lines": drop_counts,
            "templates": pa.ListArray.from_arrays(
                lengths_to_offsets(drop_counts), templates
            ),
        }

    keyed_df = select_texts(
        docs, row_key(text_hash()), spark_partition_id().alias("origin")
    )
    joined_df = lookup_join(
        keyed_df, _find_template_lines(docs, min_documents, tree), "row_key", "origin"
    )
    schema = "doc_id long, text binary, n_lines long, n_dropped_lines long, templates array<binary>"
    cleaned_df = map_texts(
        joined_df.selectExpr("doc_id", "text", "sort_array(drops) AS drops"),
        drop_lines,
        schema,
    )
    return cleaned_df.withColumns(
        {
            "text": expr("string(text)"),
            "templates": col("templates").cast("array<string>"),
        }
    )
