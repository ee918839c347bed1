from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import pytest

from foldcraft.llm import crowds, families, jaccard_join, totals
from foldcraft.llm.jaccard_join import (
    PrefixIndex,
    drop_near_duplicates,
    jaccard_components,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_words,
    rows_of,
    shingle_set,
    similar_pairs,
    reference_connected_components,
)
from tests.support import make_df


def make_near_duplicate_texts() -> list[str]:
    """Build near-duplicates around the threshold, sliding windows, a template, shared boilerplate and short texts."""
    texts = [
        apply_random_edits(random_words(size, size), seed, seed % 6)
        for size in (12, 40, 90, 200)
        for seed in range(45)
    ]
    texts += [random_words(7, 400)[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        random_words(8, size) + [f"serial{i}"]
        for size in (10, 60)
        for i in range(size, size + 8)
    ]
    texts += [random_words(9, 30) + random_words(100 + i, i) for i in range(30)]
    texts += [random_words(10, size) for size in (20, 23, 24)]
    texts += [random_words(seed, seed % 9, vocabulary=2) for seed in range(60)]
    random.Random(0).shuffle(texts)
    return [
        " ".join(words).title() if i % 5 else "\n\t".join(words)
        for i, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("width", "percent", "tiny_parts"), [(4, 85, False), (5, 80, True), (2, 50, True)]
)
def test_edges_and_components_match_all_pairs_reference(
    spark, monkeypatch, width, percent, tiny_parts
):
    if tiny_parts:
        monkeypatch.setattr(crowds, "MIN_CROWD", 4)
        monkeypatch.setattr(families, "MAX_MEMBERS", 3)
        monkeypatch.setattr(families, "CHANGES_PER_PRODUCT", 4)
        monkeypatch.setattr(jaccard_join, "ENTRIES_PER_BLOCK", 3)
        monkeypatch.setattr(totals, "BLOCK_BYTES", 5000)
    texts = make_near_duplicate_texts()
    shingles = [shingle_set(text, width) for text in texts]
    edges = similar_pairs(shingles, percent)
    roots = reference_connected_components(len(texts), edges)
    degrees = Counter(chain(*edges))
    result = rows_of(
        jaccard_components(make_documents(spark, texts), width, percent / 100).drop(
            "text_hash"
        )
    )
    assert result == [
        (
            doc_id,
            len(shingles[doc_id]),
            roots[doc_id],
            degrees[doc_id],
            roots[doc_id] == doc_id,
        )
        for doc_id in range(len(texts))
    ]
    assert any(
        100 * len(shingles[a] & shingles[b]) == percent * len(shingles[a] | shingles[b])
        for a, b in edges
    )


def test_candidates_respect_size_bounds_and_exclude_same_cluster_pairs(spark):
    choices = ([0, 1], [20, 21], range(17, 25), [None, None, 1, 2])
    rng = random.Random(3)
    entries = [(family_id, *map(rng.choice, choices)) for family_id in range(900)]
    entries_df = make_df(
        spark, entries, "family long, shingle long, size long, reach long, crowd long"
    )
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in PrefixIndex(Fraction(4, 5)).candidates(entries_df).collect()
    }
    assert {pair for pair in candidate_pairs if pair[0] != pair[1]} == {
        (a[0], b[0])
        for a, b in combinations(entries, 2)
        if a[1] == b[1]
        and a[2] <= b[3]
        and b[2] <= a[3]
        and (a[4] is None or a[4] != b[4])
    }


def test_large_near_duplicate_cluster_is_linked_without_candidate_pairs(
    spark, monkeypatch
):
    original_candidates = PrefixIndex.candidates
    candidate_counts = []

    def spy_candidates(index, entries_df):
        candidate_counts.append(original_candidates(index, entries_df).count())
        return original_candidates(index, entries_df)

    monkeypatch.setattr(PrefixIndex, "candidates", spy_candidates)
    base_words = random_words(1, 300)
    result_df = jaccard_components(
        make_documents(
            spark,
            (" ".join(apply_random_edits(base_words, seed, 2)) for seed in range(3000)),
        )
    )
    assert result_df.groupBy("component_id", "n_links").count().collect() == [
        (0, 2999, 3000)
    ] and candidate_counts == [0]


def test_edge_case_rows(spark):
    result = rows_of(jaccard_components(make_edge_case_documents(spark)))
    assert sorted(row.n_shingles for row in result) == sorted(
        len(shingle_set(row[1], 5)) for row in EDGE_CASE_ROWS
    )
    linked_rows = [
        (row.doc_id, row.component_id, row.n_links, row.kept)
        for row in result
        if row.n_links
    ]
    assert linked_rows == [(5, 5, 2, False), (5, 5, 2, True), (None, 5, 2, False)]
    assert all(
        row.kept and row.component_id == row.doc_id for row in result if not row.n_links
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
