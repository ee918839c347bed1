"""Token-level comparison of the lines in a parse tree leaf, to find templates shared by enough rows.

A *pattern* is a line with its digit-containing tokens removed. The distinct patterns of a leaf are hash-partitioned
into tiles, so a large leaf is never collected in a single task. Most lines of a large group find a template in their
own tile. The rest are compared with every tile of their leaf, which makes the search exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    expr,
    first,
    pmod,
)

from foldcraft.llm.rows import with_group_totals
from foldcraft.llm.scratch import Store
from foldcraft.llm.words import WordSpans, map_texts
from foldcraft.runtime import get_parallelism

# Tile size affects performance, but never which lines have a recurring template.
TILE_PATTERNS = 128


def hash_tokens(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each token and a mask of the tokens that contain no digits."""
    digit_positions = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) - ord("0") < 10
    )
    is_word = np.ones(len(words.starts), bool)
    is_word[words.starts.searchsorted(digit_positions, "right") - 1] = False
    return words.hashes(), is_word


def _min_constant_tokens(word_counts: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return how many digit-free tokens a template must keep: ``ceil(word_counts * similarity)``, and at least 1."""
    return np.maximum(
        -(-word_counts * similarity.numerator // similarity.denominator), 1
    )


class _Match(NamedTuple):
    """Lines in ``rows`` match a query line at the positions in the bitmask ``places``; ``needed`` bits must stay set."""

    places: int
    needed: int
    rows: set[int]


def _find_template_mask(matches: Iterable[_Match], min_rows: int) -> int:
    """Return the constant-position bitmask of a template matching at least ``min_rows`` rows, or 0 if there is none.

    The most similar lines are tried first.
    """
    merged = defaultdict(set)
    for mask, min_tokens, rows in matches:
        if rows and mask.bit_count() >= min_tokens:
            merged[mask, min_tokens] |= rows
    if len(set().union(*merged.values())) < min_rows:
        return 0
    candidates = sorted(
        merged.items(), key=lambda match: (match[0][0].bit_count(), match[0])
    )
    while candidates:
        (mask, min_tokens), rows = candidates.pop()
        if len(rows) >= min_rows:
            return mask
        narrowed = (
            _Match(mask & other_mask, max(min_tokens, other_min), other_rows - rows)
            for (other_mask, other_min), other_rows in candidates
        )
        if template_mask := _find_template_mask(narrowed, min_rows - len(rows)):
            return template_mask
    return 0


def _mask_to_bytes(places: int) -> bytes:
    return places.to_bytes((places.bit_length() + 7) // 8, "little")


class _Tile(NamedTuple):
    """Patterns from one leaf, one per row of ``tokens``. Empty ``holders`` marks a pattern that is already frequent."""

    tokens: np.ndarray
    is_word: np.ndarray
    needed: np.ndarray
    holders: list[list[int]]

    def matches(self, line: int, other: _Tile, min_documents: int) -> Iterator[_Match]:
        """Yield a match for each pattern in ``other`` that could share a template with this tile's pattern ``line``."""
        is_match = (other.tokens == self.tokens[line]) & self.is_word[line]
        min_tokens = np.maximum(other.needed, self.needed[line])
        candidates = np.flatnonzero(is_match.sum(axis=1) >= min_tokens)
        packed_masks = np.packbits(is_match[candidates], axis=1, bitorder="little")
        for candidate, required, mask in zip(
            candidates.tolist(), min_tokens[candidates].tolist(), packed_masks
        ):
            rows = other.holders[candidate] or range(-min_documents, 0)
            yield _Match(int.from_bytes(mask, "little"), required, set(rows))


def _iter_tiles(
    texts: pa.Array, holders: pa.Array, similarity: Fraction
) -> Iterator[_Tile]:
    words = WordSpans.of(texts, lower=False)
    columns = hash_tokens(words)
    for start, end, rows in zip(words.offsets, words.offsets[1:], holders.to_pylist()):
        tokens, is_word = (
            column[start:end].reshape(len(rows), -1) for column in columns
        )
        yield _Tile(
            tokens, is_word, _min_constant_tokens(is_word.sum(axis=1), similarity), rows
        )


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition by tile with an explicit count, since the search is CPU-heavy and AQE coalesces by data size."""
    return rows.repartition(get_parallelism(rows.sparkSession), "leaf", "tile")


def _build_tiles(lines: DataFrame) -> DataFrame:
    """Return one row per tile: its ``patterns``, the rows containing each, and a ``text`` with one line per pattern."""
    pattern_aggs = first("text").alias("text"), collect_set("row").alias("holders")
    patterns_df = lines.groupBy("leaf", "pattern").agg(*pattern_aggs)
    sized_df = with_group_totals(
        patterns_df, ["leaf"], "pattern", count("*").alias("size")
    ).filter("size > 1")
    partitioned_df = sized_df.withColumn("tiles", ceil(col("size") / TILE_PATTERNS))
    partitioned_df = _repartition_by_tile(
        partitioned_df.withColumn("tile", pmod("pattern", "tiles"))
    )
    members_agg = expr(
        "sort_array(collect_list(struct(pattern, holders, text))) AS members"
    )
    tiles_df = partitioned_df.groupBy("leaf", "tiles", "tile").agg(members_agg)
    member_exprs = (
        "members.pattern AS patterns",
        "members.holders AS holders",
        "array_join(members.text, '') AS text",
    )
    return tiles_df.selectExpr("leaf", "tiles", "tile", *member_exprs)


def find_shared_templates(
    lines: DataFrame, min_documents: int, similarity: Fraction, store: Store
) -> DataFrame:
    """Return each rare ``pattern`` that matches a recurring template, with a ``places`` bitmask of its constant tokens.

    ``lines`` must have the columns ``leaf``, ``pattern``, ``text`` (including its line break) and ``row`` (the source
    row number, or null if the pattern itself occurs in at least ``min_documents`` rows).
    """

    def search_within_tiles(batch: pa.RecordBatch) -> dict:
        def search(tile: _Tile, line: int) -> bytes:
            return _mask_to_bytes(
                _find_template_mask(
                    tile.matches(line, tile, min_documents), min_documents
                )
            )

        masks = [
            [
                search(tile, line) if rows else None
                for line, rows in enumerate(tile.holders)
            ]
            for tile in _iter_tiles(batch["text"], batch["holders"], similarity)
        ]
        return dict(zip(batch.column_names, batch.columns)) | {
            "found": pa.array(masks, pa.list_(pa.binary()))
        }

    def compare_tiles(batch: pa.RecordBatch) -> dict:
        query_tiles = _iter_tiles(
            batch["asking_text"], batch["asking_holders"], similarity
        )
        target_tiles = _iter_tiles(batch["text"], batch["holders"], similarity)
        matches = [
            (pattern, _mask_to_bytes(match.places), match.needed, list(match.rows))
            for tile, other, patterns, masks in zip(
                query_tiles, target_tiles, batch["patterns"], batch["found"]
            )
            for line, (pattern, mask) in enumerate(zip(patterns.as_py(), masks.as_py()))
            if mask == b""
            for match in tile.matches(line, other, min_documents)
        ]
        types = {
            "pattern": pa.int64(),
            "places": pa.binary(),
            "needed": pa.int64(),
            "holders": pa.list_(pa.int64()),
        }
        return {
            name: pa.array([match[i] for match in matches], types[name])
            for i, name in enumerate(types)
        }

    def search_across_tiles(match_lists: pa.Array) -> pa.Array:
        def search(match_list: pa.Scalar) -> bytes:
            fields = (match.values() for match in match_list.as_py())
            matches = (
                _Match(int.from_bytes(mask, "little"), min_tokens, set(rows))
                for mask, min_tokens, rows in fields
            )
            return _mask_to_bytes(_find_template_mask(matches, min_documents))

        return pa.array(map(search, match_lists), pa.binary())

    schema = "leaf long, tiles long, tile long, patterns array<long>, holders array<array<long>>, text string"
    tiles_df = store(
        map_texts(
            _build_tiles(lines), search_within_tiles, f"{schema}, found array<binary>"
        )
    )
    unresolved_df = tiles_df.filter(
        "tiles > 1 AND array_contains(found, X'')"
    ).withColumnsRenamed({"text": "asking_text", "holders": "asking_holders"})
    queries_df = unresolved_df.withColumn(
        "tile", expr("explode(sequence(0L, tiles - 1))")
    )
    pairs_df = _repartition_by_tile(queries_df).join(
        _repartition_by_tile(tiles_df.select("leaf", "tile", "holders", "text")),
        ["leaf", "tile"],
    )
    matches_df = map_texts(
        pairs_df,
        compare_tiles,
        "pattern long, places binary, needed long, holders array<long>",
    )
    grouped_df = matches_df.groupBy("pattern").agg(
        expr("collect_list(struct(places, needed, holders)) AS matches")
    )
    cross_tile_df = grouped_df.select(
        "pattern", arrow_udf(search_across_tiles, "binary")("matches").alias("places")
    )
    within_tile_df = tiles_df.selectExpr(
        "inline(arrays_zip(patterns, found)) AS (pattern, places)"
    )
    return within_tile_df.union(store(cross_tile_df)).filter("length(places) > 0")
