from __future__ import annotations

import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from foldcraft.llm.kneser_ney import (
    CharacterNgrams,
    KneserNeyModel,
    compute_cross_entropies,
)
from foldcraft.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents,
    make_edge_case_documents,
    random_words,
    rows_of,
)
from tests.support import make_df

# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {
    "aa": "aeioulmnst",
    "bb": "aeiöükrzst",
    "cc": "aéèoulmpqv",
    "unknown": "абвгдежзик",
}


def make_language_text(language: str, seed: int, num_words: int = 40) -> str:
    return " ".join(random_words(seed, num_words)).translate(
        str.maketrans(ALPHABETS["aa"], ALPHABETS[language])
    )


def trigrams(text: str) -> list[str]:
    padded = f"\x01\x01{text} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / (sys.maxunicode + 1)
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_cross_entropy_matches_recursive_kneser_ney_reference():
    train_text = make_language_text("aa", 1, 200)
    test_texts = [make_language_text("aa", 2, 9), make_language_text("bb", 3, 9)]
    ngrams = CharacterNgrams.of(pa.array([train_text]), 3)
    model = KneserNeyModel.of_counts(ngrams.distinct, np.bincount(ngrams.which))
    result = compute_cross_entropies(
        [model],
        CharacterNgrams.of(
            pa.array([f"12, {text.upper()}!? " for text in test_texts]), 3
        ),
    )
    counts = Counter(trigrams(train_text))
    surprisals = [
        [-math.log2(reference_probability(counts, ngram)) for ngram in trigrams(text)]
        for text in test_texts
    ]
    assert result[:, 0] == pytest.approx(list(map(np.mean, surprisals)))


def test_identifies_known_languages_and_rejects_unknown(spark):
    train_languages = ["aa"] * 600 + ["bb"] * 100 + ["cc"] * 60
    rows = [
        (doc_id, make_language_text(language, doc_id), language, "web")
        for doc_id, language in enumerate(train_languages)
    ]
    model = fit_language_model(
        make_df(spark, rows, SCHEMA), LanguageSettings(max_documents=100)
    )
    test_languages = list(ALPHABETS) * 25
    texts = [
        make_language_text(language, 5000 + doc_id)
        for doc_id, language in enumerate(test_languages)
    ]
    mixed_text = (
        make_language_text("aa", 1, 2000) + " " + make_language_text("bb", 2, 9000)
    )
    *result, mixed_row = rows_of(
        identify_languages(make_documents(spark, [*texts, mixed_text]), model)
    )
    assert [row.lang for row in result] == [
        "und" if language == "unknown" else language for language in test_languages
    ]
    assert (
        all(row.best_lang in model.languages and 0 < row.score <= 1 for row in result)
        and mixed_row.best_lang == "bb"
    )


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result = rows_of(identify_languages(docs_df, fit_language_model(docs_df)))
    assert len(result) == len(EDGE_CASE_ROWS)
    assert [row[1:] for row in result if row.doc_id in (1, 2, 3)] == [
        ("und", None, 0.0, True, "und")
    ] * 3
    assert [row.best_lang for row in result if row.doc_id in (-7, 4, 5)] == [
        "en",
        "fr",
        "en",
        "en",
    ]


def test_empty_input(spark):
    empty_model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), empty_model).count() == 0
    assert (
        identify_languages(make_documents(spark, ["word"]), empty_model).first().lang
        == "und"
    )
