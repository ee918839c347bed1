from __future__ import annotations

import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldcraft.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    DETERMINISTIC_SETTINGS,
    make_documents,
    apply_random_edits,
    make_edge_case_documents,
    random_words,
    rows_of,
)
from tests.support import make_df

# Synthetic placeholders for toxic terms.
INSULTS = ["grubworf", "plonkhead", "zarfbag"]


def reference_max_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int]]:
    """Find the highest-scoring positive segment (shortest on ties), then recurse to its left and right."""
    spans = [
        (-sum(scores[a:b]), b - a, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    neg_score, _, a, b = min(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_max_segments(scores, start, a),
            (a, b),
            *reference_max_segments(scores, b, stop),
        ]
        if neg_score < 0
        else []
    )


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force_reference(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[segment.first], positive_indices[segment.last] + 1)
        for segment in actual
    ] == reference_max_segments(scores, 0, len(scores))


def make_words(seed: int, toxic: bool) -> list[str]:
    words = random_words(seed, 60)
    rng = random.Random(seed)
    for _ in range(3 * toxic):
        words[rng.randrange(60)] = rng.choice(INSULTS)
    return words


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where a third of the rows are near-duplicates of one toxic text."""
    rows = [(make_words(seed, seed % 5 == 0), seed % 5 == 0) for seed in range(400)]
    rows += [
        (apply_random_edits(make_words(0, True), seed, 1), True) for seed in range(200)
    ]
    labels = [(doc_id, int(toxic)) for doc_id, (_, toxic) in enumerate(rows)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_documents(spark, (" ".join(words) for words, _ in rows))
    return fit_toxicity_model(docs, make_df(spark, labels, "doc_id long, toxic int"))


def test_classifies_unseen_texts(spark, model):
    texts = [" ".join(make_words(1000 + i, i % 2)) for i in range(200)] + [
        " ".join(make_words(0, False))
    ]
    actual = rows_of(score_toxicity(make_documents(spark, texts), model))
    assert [row.score >= 0.7 for row in actual] == [i % 2 == 1 for i in range(201)]


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = [
        "Grubworf, é plonkhead zarfbag; grubworf",
        "ZARFBAG zarfbag plonkhead and grubworf",
    ]
    text = f"{LONG_TEXT} {passages[0]} {LONG_TEXT} {passages[1]}!"
    (row,) = score_toxicity(make_documents(spark, [text]), model).collect()
    assert [
        text.encode()[span.start : span.end].decode() for span in row.passages
    ] == passages
    assert row.score > 0.9


def test_duplicate_training_rows_do_not_change_model(spark):
    docs = make_documents(
        spark, (" ".join(make_words(seed, seed % 5 == 0)) for seed in range(100))
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    duplicates = (
        docs.filter("doc_id = 0")
        .selectExpr("*", "explode(sequence(1, 50)) AS copy")
        .drop("copy")
    )
    settings = ToxicitySettings(evidence_bars=(7.0,))
    baseline, with_duplicates = (
        fit_toxicity_model(df, labels, settings)
        for df in (docs, docs.union(duplicates))
    )
    assert (
        with_duplicates.lexicon.terms.tolist() == baseline.lexicon.terms.tolist() != []
    )
    assert (with_duplicates.intercept, with_duplicates.slope) == pytest.approx(
        (baseline.intercept, baseline.slope)
    )


def test_handles_edge_case_rows(spark, model):
    actual = score_toxicity(make_edge_case_documents(spark), model).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.1 and not row.passages for row in actual
    )


def test_handles_empty_input(spark):
    empty_model = fit_toxicity_model(
        make_documents(spark, []), make_df(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(make_documents(spark, []), empty_model).count() == 0
    assert {
        row.score
        for row in score_toxicity(
            make_documents(spark, [None, "word"]), empty_model
        ).collect()
    } == {0.5}
