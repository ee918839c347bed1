"""NumPy and Arrow helpers for hashing, integer encoding and ragged arrays (flat values plus list offsets)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= SPLITMIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= SPLITMIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list. Booleans are summed as integers."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sort_and_deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray, *payloads: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate each list. Return the values, the new offsets and ``payloads`` reindexed to match."""
    order = np.repeat(offsets[:-1], np.diff(offsets))
    for start, end in pairwise(offsets.tolist()):
        order[start:end] += values[start:end].argsort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = np.diff(values[order]) != 0
    is_first[offsets] = True
    indices = order[is_first[:-1]]
    return (
        values[indices],
        lengths_to_offsets(sum_per_list(is_first[:-1], offsets)),
        *(array[indices] for array in payloads),
    )


def find_in_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(sorted_values.searchsorted(keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def list_column(lists: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list column with one row per NumPy array. Requires at least one array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(values) for values in lists]), np.concatenate(lists)
    )


def list_rows(column: pa.Array) -> list[np.ndarray]:
    """Convert a numeric Arrow list column to one NumPy array per row."""
    values = column.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(column.offsets.to_numpy().tolist())
    ]


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from a contiguous byte buffer and row offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_low_bytes(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` least significant bytes of each uint64 value, in little-endian order."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].ravel()


def from_low_bytes(data: np.ndarray, width: int) -> np.ndarray:
    """Unpack the output of :func:`to_low_bytes` into uint64 values."""
    padded = np.zeros((len(data) // width, 8), np.uint8)
    padded[:, :width] = data.reshape(-1, width)
    return padded.view("<u8").ravel()


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as LEB128 varints and return the bytes and their offsets.

    Each byte holds seven bits, least significant group first. The high bit is the continuation bit.
    """
    lengths = np.ones(len(values), np.int64)
    multibyte = np.flatnonzero(values > 127)
    lengths[multibyte] += np.searchsorted(
        np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64), values[multibyte], "right"
    )
    offsets = lengths_to_offsets(lengths)
    data = np.repeat(values.astype(np.uint8), lengths)
    shifted = np.repeat(values[multibyte], lengths[multibyte]) >> (
        7 * concat_ranges(0, lengths[multibyte])
    ).astype(np.uint64)
    data[concat_ranges(offsets[multibyte], lengths[multibyte])] = np.where(
        shifted > 127, shifted & 127 | 128, shifted
    )
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`encode_varints` into uint64 values."""
    last_byte_idx = np.flatnonzero(data < 128)
    values = data[last_byte_idx].astype(np.uint64)
    pending = np.flatnonzero(np.diff(last_byte_idx, prepend=-1) > 1)
    lookback = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[last_byte_idx[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[last_byte_idx[pending] - lookback] > 127]
    return values
