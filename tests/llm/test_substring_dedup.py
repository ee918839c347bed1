from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
from pyspark.sql.functions import spark_partition_id

from foldcraft.llm import crowds, families, totals
from foldcraft.llm.families import ShingleSet
from foldcraft.llm.rows import text_hash
from foldcraft.llm.substring_dedup import (
    MinHashLSHIndex,
    remove_spans,
    find_duplicate_spans,
)
from foldcraft.operators import lookup
from foldcraft.runtime import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    make_documents,
    apply_random_edits,
    lowered,
    make_edge_case_documents,
    random_words,
    rows_of,
    shingle_set,
    similar_pairs,
    reference_connected_components,
    words_of,
)
from tests.support import get_executed_plan


def word_count(lines: list[re.Match]) -> int:
    return sum(len(words_of(line[0])) for line in lines)


def iter_paragraphs(lines: list[re.Match]):
    yield from (([line], shingle_set(line[0], 5)) for line in lines)
    for is_short, block in groupby(lines, lambda line: word_count([line]) < 50):
        block = list(block)
        if is_short and word_count(block) >= 50:
            yield block, shingle_set("".join(line[0] for line in block), 5)
            for window in (
                block[start:stop]
                for stop in range(len(block) + 1)
                for start in range(stop)
            ):
                if word_count(window[:-1]) < 50 <= word_count(window):
                    indexed_words = [
                        (i, word)
                        for i, line in enumerate(window)
                        for word in words_of(lowered(line[0]))
                    ]
                    line_numbers, words = zip(*indexed_words)
                    yield window, {
                        (line_numbers[i], *words[i : i + 5])
                        for i in range(len(words) - 4)
                    }


def reference_substring_dedup(texts: list[str]) -> list[str]:
    removed_offsets = [set() for _ in texts]
    duplicate_lines = set()
    lines = [
        [line for line in re.finditer(r"[^\n]*\n?", text) if words_of(line[0])]
        for text in texts
    ]
    paragraphs = [
        (doc_id, *paragraph)
        for doc_id, doc_lines in enumerate(lines)
        for paragraph in iter_paragraphs(doc_lines)
    ]
    edges = similar_pairs([shingles for *_, shingles in paragraphs], 80)
    for (doc_id, paragraph_lines, _), root in zip(
        paragraphs, reference_connected_components(len(paragraphs), edges)
    ):
        if paragraphs[root][0] < doc_id:
            duplicate_lines.update(paragraph_lines)
    for doc_id, doc_lines in enumerate(lines):
        for run in (
            list(run)
            for is_duplicate, run in groupby(doc_lines, duplicate_lines.__contains__)
            if is_duplicate
        ):
            if word_count(run) >= 50:
                removed_offsets[doc_id].update(*(range(*line.span()) for line in run))
    first_seen = {}
    for doc_id, text in enumerate(texts):
        words = list(re.finditer(r"\S+", lowered(text)))
        for window in zip(*(words[start:] for start in range(50))):
            if (
                first_seen.setdefault(tuple(word[0] for word in window), doc_id)
                < doc_id
            ):
                removed_offsets[doc_id].update(
                    range(window[0].start(), window[-1].end())
                )
    return [
        "".join(char for i, char in enumerate(text) if i not in offsets)
        for text, offsets in zip(texts, removed_offsets)
    ]


def test_deduplicated_texts_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(crowds, "MIN_CROWD", 6)
    monkeypatch.setattr(families, "MAX_MEMBERS", 4)
    monkeypatch.setattr(totals, "BLOCK_BYTES", 8000)
    lines = [
        apply_random_edits(random_words(size, size), seed, seed % 5)
        for size in (50, 70, 140)
        for seed in range(40)
    ]
    lines += [
        random_words(1000 + seed, 40) + random_words(size, size) + ["né"] * seed
        for size in (48, 55)
        for seed in range(8)
    ]
    lines += [
        random_words(5, 60)[:split_at] + ["\n"] + random_words(5, 60)[split_at:]
        for split_at in (15, 30, 45)
    ]
    lines += [["é", *random_words(2000 + seed, seed)] for seed in range(100)]
    random.Random(0).shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 3]))
        for start in range(0, len(lines), 3)
    ]
    docs = make_documents(spark, texts)
    spans = find_duplicate_spans(docs)
    assert {row.kind for row in spans.collect() if row.kept_in < row.doc_id} == {
        "paragraph",
        "passage",
    }
    actual = rows_of(remove_spans(docs, spans))
    assert [row.text for row in actual] == reference_substring_dedup(texts)
    assert [row.removed_bytes + len(row.text.encode()) for row in actual] == [
        len(text.encode()) for text in texts
    ]


def test_removes_near_duplicate_blocks_of_short_lines(spark):
    def wrap_lines(words: list[str], *lengths: int) -> str:
        return "".join(
            " ".join(line) + "\n"
            for line in np.split(np.array(words), np.cumsum(lengths)[:-1])
        )

    def replace_words(words: list[str], *positions: int) -> list[str]:
        return ["zig" if i in positions else word for i, word in enumerate(words)]

    block, quoted, long_line, adjacent, isolated = (
        random_words(seed, size) for seed, size in enumerate((96, 80, 60, 30, 30))
    )
    prefix = wrap_lines(random_words(10, 40), 40)
    suffix = wrap_lines(random_words(11, 40), 40)
    originals = [
        wrap_lines(block, 25, 48, 2, 21),
        wrap_lines(quoted, *[10] * 8),
        wrap_lines(long_line, 60) + wrap_lines(adjacent, 27, 3),
        wrap_lines(isolated, 30),
    ]
    expected_by_duplicate = {
        wrap_lines(replace_words(block, 25, 47), 25, 48, 2, 21): "",
        wrap_lines(replace_words(block, 30, 70), *[12] * 8): "",
        prefix
        + wrap_lines(replace_words(quoted, 44), *[10] * 8)
        + suffix: prefix
        + suffix,
        wrap_lines(replace_words(long_line, 30), 60)
        + "\n"
        + wrap_lines(replace_words(adjacent, 0), 27, 3): "\n",
        wrap_lines(isolated, 30): wrap_lines(isolated, 30),
    }
    docs = make_documents(spark, [*originals, *expected_by_duplicate])
    assert [
        row.text for row in rows_of(remove_spans(docs, find_duplicate_spans(docs)))
    ] == [*originals, *expected_by_duplicate.values()]


def test_lsh_has_high_recall_at_threshold_and_few_false_positives():
    index = MinHashLSHIndex.tuned(0.8, 0.9999)
    rng = np.random.default_rng(0)

    def has_band_collision(overlap: int) -> bool:
        hashes = rng.integers(-(2**63), 2**63, 180 - overlap)
        bands = (
            set(index.entries([ShingleSet(0, 1, 90, shingles)])[0])
            for shingles in (hashes[:90], hashes[-90:])
        )
        return bool(set.intersection(*bands))

    assert sum(has_band_collision(80) for _ in range(1000)) >= 999
    assert sum(has_band_collision(30) for _ in range(1000)) <= 30


def make_first_word_span(docs):
    spans = docs.select("doc_id", text_hash()).filter("doc_id = 7").distinct()
    return spans.selectExpr("*", "0L AS start", "4L AS end", "'passage' AS kind")


def test_remove_spans_avoids_shuffle_for_small_span_table(spark):
    docs = spark.range(10).selectExpr("id AS doc_id", "concat('cut ', id) AS text")
    cleaned = remove_spans(docs, make_first_word_span(docs))
    assert [row.text for row in rows_of(cleaned)][6:9] == ["cut 6", "7", "cut 8"]
    assert "hashpartitioning" not in get_executed_plan(cleaned)


def test_remove_spans_spreads_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = materialize(
        session.range(0, 3200, 1, 32).selectExpr("7L AS doc_id", "'cut hot' AS text")
    )
    cleaned = remove_spans(docs, make_first_word_span(docs)).withColumn(
        "task", spark_partition_id()
    )
    texts, partition_sizes = zip(
        *cleaned.groupBy("task", "text").count().select("text", "count").collect()
    )
    assert (
        set(texts) == {"hot"}
        and sum(partition_sizes) == 3200
        and max(partition_sizes) < 1600
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    actual = rows_of(remove_spans(docs, find_duplicate_spans(docs)))
    assert [row for row in actual if row.removed_bytes] == [
        (None, "", 1, 1, len(PLAIN_TEXT), True)
    ]
    assert [row.doc_id for row in actual if row.has_repeats] == [5, 5, None]
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert {row[:2] for row in actual if not row.removed_bytes} < {
        row[:2] for row in EDGE_CASE_ROWS
    }


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert remove_spans(docs, find_duplicate_spans(docs)).count() == 0
