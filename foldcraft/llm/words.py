"""Vectorized tokenization and word hashing over Arrow batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foldcraft.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary_array,
    sum_per_list,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    find_true_runs,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Intermediate arrays are tens of times larger than the input text, so tasks process this many bytes at a time.
SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 32
BYTE_MASKS = np.array([(1 << 8 * width) - 1 for width in range(9)], np.uint64)
# Translation tables that map word bytes to 1 and delimiter bytes to 0.
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
# Two-byte UTF-8 prefixes of Latin-1, general and CJK punctuation, as (min prefix, max prefix, bytes per character).
MULTIBYTE_PUNCTUATION_RANGES = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE281, 3),
    (0xE380, 0xE380, 3),
)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``slice_bytes`` of ``text``. A single row is never split, even if larger."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a ``text`` column and return the columns it produces."""
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in iter_text_slices(batches)
        ),
        schema,
    )


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries as byte spans of ``data``, a buffer of newline-terminated texts.

    Text ``i`` starts at byte ``text_offsets[i]`` and at word ``offsets[i]``. Nulls are treated as empty strings.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lower: bool = True, punctuation: bool = True
    ) -> WordSpans:
        """Tokenize on ASCII whitespace, and also on punctuation if ``punctuation`` is false.

        ``lower`` lowercases A-Z only.
        """
        raw_bytes, text_offsets = from_binary_array(texts)
        data = np.insert(raw_bytes, text_offsets[1:], ord("\n")).tobytes()
        text_offsets = text_offsets + np.arange(len(text_offsets))
        starts, ends = find_true_runs(
            np.frombuffer(data.translate(NON_WHITESPACE_TABLE), bool)
            if punctuation
            else _term_byte_mask(data)
        )
        return cls(
            data.lower() if lower else data,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets and word offsets of all lines. Each line includes its trailing newline."""
        byte_offsets = np.concatenate(
            [[0], np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n")) + 1]
        )
        return byte_offsets, np.searchsorted(self.starts, byte_offsets)


def _term_byte_mask(data: bytes) -> np.ndarray:
    mask = np.frombuffer(data.translate(ALPHANUMERIC_TABLE), bool).copy()
    raw_bytes = np.frombuffer(data, np.uint8)
    lead_indices = np.flatnonzero(raw_bytes >= 0xC2)
    prefixes = (
        raw_bytes[lead_indices].astype(np.int32) << 8 | raw_bytes[lead_indices + 1]
    )
    for min_prefix, max_prefix, width in MULTIBYTE_PUNCTUATION_RANGES:
        mask[
            lead_indices[(min_prefix <= prefixes) & (prefixes <= max_prefix), None]
            + np.arange(width)
        ] = False
    return mask


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each variable-length byte span, reading it in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    span_ids = np.repeat(long_spans, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + chunk_offsets]
        & BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
    )
    hashes[long_spans] += sum_per_list(
        mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_extra_chunks),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values. The result is indexed by the window's start position."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for i in range(width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += hashes[i : i + n_windows]
    return mix64(window_hashes)


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``width``-word shingles and their per-text offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    lengths = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(lengths)) * width
    padded = np.zeros(len(hashes) + len(lengths) * width, np.uint64)
    padded[concat_ranges(starts, lengths)] = hashes
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return hash_windows(padded, width)[
        concat_ranges(starts, counts)
    ], lengths_to_offsets(counts)
