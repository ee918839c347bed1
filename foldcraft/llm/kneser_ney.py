"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted arrays of hashes."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from foldcraft.llm.arrays import (
    GOLDEN_GAMMA,
    sum_per_list,
    find_in_sorted,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from foldcraft.llm.words import hash_windows

BEGIN, BREAK = 1, ord(" ")


class CharacterNgrams(NamedTuple):
    """Dictionary-encoded character n-grams for a batch of texts.

    ``distinct`` has one row of code points per n-gram, and ``which`` indexes the n-gram ending at each character.
    Letters are lower-cased, and each run of other characters collapses to one ``BREAK``. A text without letters has
    no n-grams.
    """

    distinct: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, order: int) -> CharacterNgrams:
        texts = [
            " " * order + (raw or b"").decode(errors="replace") + " "
            for raw in column.cast("binary").to_pylist()
        ]
        offsets = lengths_to_offsets(list(map(len, texts)))
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<i4").astype(np.intp)
        normalized, is_letter = _build_char_tables(np.bincount(codes))
        has_letter = sum_per_list(is_letter[codes], offsets) > 0
        codes = normalized[codes]
        keep_mask = (codes != BREAK) | (np.roll(codes, 1) != BREAK)
        padding = concat_ranges(offsets[:-1], np.full(len(texts), order - 1))
        codes[padding], keep_mask[padding] = BEGIN, True
        codes = codes[keep_mask]
        offsets = lengths_to_offsets(sum_per_list(keep_mask, offsets))
        counts = (np.diff(offsets) - order + 1) * has_letter
        starts = concat_ranges(offsets[:-1], counts)
        ngrams = pa.array(
            hash_windows(mix64(codes.astype(np.uint64)), order)[starts]
        ).dictionary_encode()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        ngram_starts = np.zeros(len(ngrams.dictionary), np.int64)
        ngram_starts[indices] = starts
        return cls(
            codes[ngram_starts[:, None] + np.arange(order)],
            indices,
            lengths_to_offsets(counts),
        )


def _build_char_tables(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the normalized form and is-letter flag for each observed code point.

    Combining marks are kept as part of words.
    """
    normalized = np.full(len(frequencies), BREAK, "<u4")
    is_letter = np.zeros(len(frequencies), bool)
    for code in np.flatnonzero(frequencies).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            normalized[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return normalized, is_letter


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for codes in ngrams.T:
        hashes = mix64(hashes * GOLDEN_GAMMA + codes)
    return hashes


class _LookupTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = find_in_sorted(self.hashes, hashes)
        return np.where(indices >= 0, self.values[indices], default)


@dataclass(frozen=True)
class KneserNeyModel:
    """Discounted n-gram probabilities and per-context backoff weights for each order, starting with unigrams."""

    levels: tuple[tuple[_LookupTable, _LookupTable], ...]

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNeyModel:
        """Build a model from the counts of distinct highest-order n-grams. Lower orders use continuation counts."""
        levels = []
        while ngrams.shape[1]:
            n_singletons = np.count_nonzero(counts == 1)
            n_doubletons = np.count_nonzero(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_idx = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            hashes = _hash_ngrams(ngrams)
            sort_idx = hashes.argsort()
            discounted = _LookupTable(
                hashes[sort_idx], ((counts - discount) / totals[context_idx])[sort_idx]
            )
            levels.append(
                (
                    discounted,
                    _LookupTable(
                        contexts, discount * np.bincount(context_idx) / totals
                    ),
                )
            )
            _, first_idx, counts = np.unique(
                _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx, 1:]
        return cls(tuple(reversed(levels)))


def probabilities(models: list[KneserNeyModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, with one row per model."""
    result = np.full((len(models), len(ngrams)), 1 / (sys.maxunicode + 1))
    for level in range(ngrams.shape[1]):
        suffixes, suffix_idx = np.unique(
            _hash_ngrams(ngrams[:, -1 - level :]), return_inverse=True
        )
        contexts, context_idx = np.unique(
            _hash_ngrams(ngrams[:, -1 - level : -1]), return_inverse=True
        )
        for probs, model in zip(result, models):
            discounted, backoff = model.levels[level]
            probs[:] = (
                discounted.get(suffixes, 0.0)[suffix_idx]
                + backoff.get(contexts, 1.0)[context_idx] * probs
            )
    return result


def compute_cross_entropies(
    models: list[KneserNeyModel], ngrams: CharacterNgrams
) -> np.ndarray:
    """Return bits per character under each model, with one row per text. Texts without n-grams get 0."""
    bits = [
        sum_per_list(row[ngrams.which], ngrams.offsets)
        for row in -np.log2(probabilities(models, ngrams.distinct))
    ]
    return np.transpose(bits) / np.maximum(np.diff(ngrams.offsets), 1)[:, None]
