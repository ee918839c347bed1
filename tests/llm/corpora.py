"""Small synthetic test corpora and naive reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import combinations

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DETERMINISTIC_SETTINGS = settings(
    max_examples=300,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_key kept size count salt text_hash rate copy place block log_ratio n_words ids score".split()


def random_words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join("aeioulmnst"[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = rng.choice(
            [[], ["zig"], ["zag"]]
        )
    return words


LONG_TEXT = "\n".join(" ".join(random_words(seed, 60)) for seed in range(2000))
PLAIN_TEXT = " ".join(random_words(-5000, 80))
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "Été À Zürich 𝔘 \x00 ▁ 日本語", "fr", "b"),
    (5, PLAIN_TEXT, "en", "a"),
    (5, PLAIN_TEXT, "en", "a"),
    (None, PLAIN_TEXT.upper(), "en", None),
    (None, None, None, None),
    (-7, LONG_TEXT, "en", "b"),
    (2**40, "x" * 300_000, "en", ""),
    (2**40, " ".join(random_words(-5001, 70)), "en", ""),
]


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        SCHEMA,
    )


def make_edge_case_documents(spark) -> DataFrame:
    """Build documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    return make_df(spark, EDGE_CASE_ROWS, SCHEMA).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def rows_of(df: DataFrame) -> list:
    """Collect the rows sorted by ``doc_id``, nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0, str(row))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None, width: int) -> set:
    words = words_of(lowered(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def similar_pairs(sets: list[set], threshold_percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
