from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from foldcraft.llm.quality import drop_low_quality, fit_quality_model, evaluate_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_words,
    rows_of,
    words_of,
)
from tests.support import get_executed_plan


def plain_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    windows = list(zip(*(words[start:] for start in range(8))))
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def measures_of(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


@pytest.fixture(scope="module")
def neutral(spark):
    return fit_quality_model(make_documents(spark, []), make_documents(spark, []))


def test_quality_metrics_match_reference(spark, neutral):
    texts = [
        " ".join(random_words(seed, seed, vocabulary=2)).replace("e a a ", "<𝔘>\n")
        for seed in range(120)
    ]
    text_at_threshold = " ".join(
        random_words(1, 15) + random_words(2, 70) + random_words(1, 15)
    )
    texts += [text_at_threshold, "a\n \n \na\r\na\n\na", "w " * 8, "w " * 9]
    actual = rows_of(evaluate_quality(make_documents(spark, texts), neutral))
    assert list(map(measures_of, actual)) == list(map(plain_measures, texts))
    assert (
        all(row.kept != row.base_failed for row in actual)
        and actual[120].kept
        and actual[120].n_repeat_words == 30
    )


def test_log_ratios_match_unhashed_ngram_counts(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(pairwise(tokens))

    texts = ["the cat, the dog.", "the dog sat", "buy!!! NOW!!! the"]
    raw_counts = Counter(sum(map(extract_ngrams, texts), []))
    trusted_counts = Counter(sum(map(extract_ngrams, texts[:2]), []))
    raw_probs = {
        ngram: (count + 1) / (raw_counts.total() + 4096)
        for ngram, count in raw_counts.items()
    }
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] + 5 * raw_probs[ngram])
            / (trusted_counts.total() + 5)
            / raw_probs[ngram]
        )
        for ngram in raw_counts
    }
    docs = make_documents(spark, texts)
    model = fit_quality_model(
        docs, docs.filter("doc_id < 2"), buckets=4096, prior=5 / 4096
    )
    actual = rows_of(evaluate_quality(docs, model))
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
        for text in texts
    ]
    assert [row.log_ratio for row in actual] == pytest.approx(expected, abs=1e-5)


def test_drops_spam_and_keeps_unlabelled_prose_without_udfs_or_shuffles(spark):
    texts = [
        ("$$$ " if seed % 10 == 9 else " ").join(random_words(seed, 100, vocabulary=60))
        for seed in range(600)
    ]
    docs = make_documents(spark, texts)
    filtered_df = drop_low_quality(
        docs, fit_quality_model(docs, docs.filter("doc_id % 2 = 0"))
    )
    assert [row.doc_id for row in rows_of(filtered_df)] == [
        doc_id for doc_id in range(600) if doc_id % 10 != 9
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered_df))


def test_handles_edge_case_rows_and_empty_input(spark, neutral):
    docs = make_edge_case_documents(spark)
    actual = evaluate_quality(docs, fit_quality_model(docs, docs)).collect()
    assert sorted(map(measures_of, actual)) == sorted(
        plain_measures(row[1]) for row in EDGE_CASE_ROWS
    )
    assert rows_of(drop_low_quality(docs, neutral)) == [
        row for row in rows_of(docs) if len(words_of(row.text)) >= 20
    ]
    assert evaluate_quality(make_documents(spark, []), neutral).count() == 0
