from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from foldcraft.llm import totals
from foldcraft.llm.backoff import compute_backoff_scores
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    lowered,
    make_edge_case_documents,
    random_words,
    rows_of,
)


def reference_scores(texts: list, order: int, train_mask: list[bool]) -> list[tuple]:
    sequences = [re.findall(r"\w+", lowered(text)) for text in texts]
    sequences = [["<s>", *words, "</s>"] if words else [] for words in sequences]
    counts_per_doc = [
        Counter(
            tuple(tokens[start : start + n])
            for n in range(1, order + 1)
            for start in range(len(tokens) - n + 1)
            if is_train
        )
        + Counter({(): (len(tokens) - 1) * is_train})
        for tokens, is_train in zip(sequences, train_mask)
    ]
    corpus_counts = sum(counts_per_doc, Counter())
    results = []
    for tokens, doc_counts in zip(sequences, counts_per_doc):
        other_counts = corpus_counts - doc_counts
        num_unseen = 0
        log_score = 0.0
        for end in range(2, len(tokens) + 1):
            ngram = tuple(tokens[max(end - order, 0) : end])
            while ngram and not other_counts[ngram]:
                ngram = ngram[1:]
                log_score = log_score + math.log(0.4)
            num_unseen += not ngram
            log_score += math.log(
                other_counts[ngram] / other_counts[ngram[:-1]]
                if ngram
                else 1 / max(other_counts[()], 1)
            )
        results.append((max(len(tokens) - 1, 0), num_unseen, pytest.approx(log_score)))
    return results


@pytest.mark.parametrize(("order", "every"), [(1, 1), (3, 1), (5, 2)])
def test_scores_match_leave_one_out_backoff_reference(spark, monkeypatch, order, every):
    monkeypatch.setattr(totals, "BLOCK_BYTES", 600)
    texts = [
        ", ".join(random_words(seed, seed % 40, vocabulary=3 + seed)).title()
        for seed in range(90)
    ]
    texts += [texts[30], "a " * 400, *[None] * 60, "", "?!"]
    result = rows_of(
        compute_backoff_scores(
            make_documents(spark, texts), order, learn_from=col("doc_id") % every == 0
        )
    )
    assert [row[1:4] for row in result] == reference_scores(
        texts, order, [doc_id % every == 0 for doc_id in range(len(texts))]
    )
    assert result[5].perplexity == pytest.approx(
        math.exp(-result[5].log_score / result[5].n_tokens)
    )


def test_edge_case_rows(spark):
    result = rows_of(compute_backoff_scores(make_edge_case_documents(spark)))
    assert len(result) == len(EDGE_CASE_ROWS) and result[0].n_tokens == 120_001
    assert [row[1:] for row in result if row.doc_id in (1, 2, 3)] == [
        (0, 0, 0.0, None)
    ] * 3
    assert all(row.perplexity < 1.1 for row in result if row.doc_id == 5)


def test_empty_input(spark):
    assert compute_backoff_scores(make_documents(spark, [])).count() == 0
