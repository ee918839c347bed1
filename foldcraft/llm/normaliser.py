"""SentencePiece normalisation that tracks the source offset of every normalised byte."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from foldcraft.llm.arrays import sum_per_list, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
SPACE_SYMBOL = "▁".encode()
REPLACEMENT_CHARACTER = "�".encode()


class AlignedTexts(NamedTuple):
    """Texts stored as a ``data`` buffer delimited by ``offsets``, with each byte's source offset in ``origins``.

    For each text, ``ends`` is its end offset in the source. ``first_gaps`` is the source offset of its first deleted
    character, and is only meaningful if it is before that end.
    """

    data: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    ends: np.ndarray
    first_gaps: np.ndarray

    def repeated(self, counts: np.ndarray) -> AlignedTexts:
        """Repeat each byte according to ``counts``. A count of 0 removes the byte."""
        offsets = lengths_to_offsets(sum_per_list(counts, self.offsets))
        return self._replace(
            data=np.repeat(self.data, counts),
            offsets=offsets,
            origins=np.repeat(self.origins, counts),
        )


class CharacterMap:
    """A model's compiled rewriting rules: a double-array trie of source strings, and their replacements."""

    def __init__(self, precompiled_charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(precompiled_charsmap[:4], "little")
        self._units = np.frombuffer(precompiled_charsmap[4:trie_end], "<u4")
        self._replacements = np.frombuffer(
            precompiled_charsmap[trie_end:] + REPLACEMENT_CHARACTER + b"\0", np.uint8
        )

    def _longest_prefixes(self, source: AlignedTexts, starts: np.ndarray) -> np.ndarray:
        """Find the longest trie match at all ``starts`` at once. Returns rows of start, length and replacement offset."""
        lengths, replacements = np.zeros((2, len(starts)), np.int64)
        text_ends = source.offsets[source.offsets.searchsorted(starts, "right")]
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offset(self._units[0]))
        depth = 0
        while len(active):
            labels = source.data[starts[active] + depth]
            units = self._units[nodes ^ labels]
            nodes = nodes ^ labels ^ self._offset(units)
            depth = depth + 1
            is_match = units & 0x800000FF == labels
            has_leaf = is_match & (units & 0x100 > 0)
            lengths[active[has_leaf]] = depth
            replacements[active[has_leaf]] = self._units[nodes[has_leaf]] & 0x7FFFFFFF
            can_advance = is_match & (starts[active] + depth < text_ends[active])
            active = active[can_advance]
            nodes = nodes[can_advance]
        return np.array([starts, lengths, replacements])[:, lengths > 0]

    @staticmethod
    def _offset(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)

    def rewrite(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        """Apply the rules left to right using longest-prefix matching. Invalid UTF-8 bytes become U+FFFD."""
        invalid_positions = _find_invalid_utf8_bytes(data, offsets)
        is_char_start = data & 0xC0 != 0x80
        is_char_start[invalid_positions] = True
        origins = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        source = AlignedTexts(data, offsets, origins, offsets[1:], offsets[1:])
        matches = np.array(
            [
                invalid_positions,
                np.ones_like(invalid_positions),
                np.full_like(invalid_positions, len(self._replacements) - 4),
            ]
        )
        if len(self._units):
            matches = np.hstack(
                [
                    matches,
                    _drop_overlapping_matches(
                        self._longest_prefixes(source, np.flatnonzero(is_char_start))
                    ),
                ]
            )
        if not matches.size:
            return source
        starts, lengths, replacements = matches
        terminators = np.flatnonzero(self._replacements == 0)
        output_lengths = np.ones(len(data), np.int64)
        read_offsets = np.arange(len(data))
        output_lengths[concat_ranges(starts, lengths)] = 0
        output_lengths[starts] = (
            terminators[terminators.searchsorted(replacements)] - replacements
        )
        read_offsets[starts] = len(data) + replacements
        rewritten = np.append(data, self._replacements)[
            concat_ranges(read_offsets, output_lengths)
        ]
        deletions = np.append(starts[output_lengths[starts] == 0], len(data))
        return source.repeated(output_lengths)._replace(
            data=rewritten, first_gaps=deletions[deletions.searchsorted(offsets[:-1])]
        )


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches that start inside an earlier retained match."""
    starts, lengths, _ = matches
    next_disjoint = starts.searchsorted(starts + lengths)
    keep_mask = np.ones(len(starts), bool)
    for idx in np.flatnonzero(next_disjoint > np.arange(1, len(starts) + 1)).tolist():
        if keep_mask[idx]:
            keep_mask[idx + 1 : next_disjoint[idx]] = False
    return matches[:, keep_mask]


def _find_invalid_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    texts = (data[start:end].tobytes() for start, end in pairwise(offsets.tolist()))
    sanitised = b"".join(
        text.decode(errors="surrogateescape").encode(errors="replace") for text in texts
    )
    return np.flatnonzero(np.frombuffer(sanitised, np.uint8) != data)


def _collapse_spaces(texts: AlignedTexts) -> AlignedTexts:
    is_space = texts.data == SPACE
    follows_space = np.append(True, is_space)
    follows_space[texts.offsets] = True
    return texts.repeated(~(is_space & follows_space[:-1]))


def _add_leading_space(texts: AlignedTexts) -> AlignedTexts:
    is_non_empty = np.diff(texts.offsets) > 0
    starts = texts.offsets[:-1][is_non_empty]
    return texts._replace(
        data=np.insert(texts.data, starts, SPACE),
        offsets=texts.offsets + lengths_to_offsets(is_non_empty),
        origins=np.insert(
            texts.origins,
            starts,
            np.minimum(texts.origins[starts], texts.first_gaps[is_non_empty]),
        ),
    )


def _escape_spaces(texts: AlignedTexts) -> AlignedTexts:
    expanded = texts.repeated(np.where(texts.data == SPACE, len(SPACE_SYMBOL), 1))
    return expanded._replace(
        data=np.frombuffer(texts.data.tobytes().replace(b" ", SPACE_SYMBOL), np.uint8)
    )


def _strip_trailing_spaces(texts: AlignedTexts, space: bytes) -> AlignedTexts:
    data = texts.data.tobytes()
    keep_mask = np.ones(len(texts.data), bool)
    ends = texts.ends.copy()
    for text_idx, (start, end) in enumerate(pairwise(texts.offsets.tolist())):
        while data.endswith(space, start, end):
            end -= len(space)
            keep_mask[end : end + len(space)], ends[text_idx] = (
                False,
                texts.origins[end],
            )
    return texts.repeated(keep_mask)._replace(ends=ends)


@dataclass(frozen=True)
class Normaliser:
    """A model's normalisation settings, with flags named as in its SentencePiece ``NormalizerSpec``."""

    character_map: CharacterMap
    add_dummy_prefix: bool
    remove_extra_whitespaces: bool
    escape_whitespaces: bool

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> AlignedTexts:
        texts = self.character_map.rewrite(data, offsets)
        if self.remove_extra_whitespaces:
            texts = _collapse_spaces(texts)
        if self.add_dummy_prefix:
            texts = _add_leading_space(texts)
        if self.escape_whitespaces:
            texts = _escape_spaces(texts)
        if self.remove_extra_whitespaces:
            texts = _strip_trailing_spaces(
                texts, SPACE_SYMBOL if self.escape_whitespaces else b" "
            )
        return texts
