"""Validate each built-in query on full tables against SQL, a reference implementation or held-out labels."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from foldcraft.llm import queries
from tests.llm.corpora import words_of
from tests.llm.test_quality import measures_of, plain_measures
from tests.support import QueryResults, auc

ALL_QUERIES = [
    queries.near_copy_components,
    queries.exact_copy_groups,
    queries.source_mix,
    queries.piece_round_trip,
    queries.toxicity_scores,
    queries.trigram_perplexities,
    queries.texts_without_boilerplate,
    queries.texts_without_repeats,
    queries.quality_verdicts,
    queries.predicted_languages,
]


@pytest.fixture(scope="module")
def result(spark, data_dir):
    results = QueryResults(spark, data_dir, ALL_QUERIES)
    return lambda query: results.of(query, "doc_id")


@pytest.fixture(scope="module")
def docs(data_dir) -> pd.DataFrame:
    tables = (
        pd.read_parquet(f"{data_dir}/{name}.parquet").set_index("doc_id")
        for name in ("documents", "labels")
    )
    return pd.DataFrame.join(*tables).fillna({"text": ""}).sort_index()


def hash_buckets(docs: pd.DataFrame, num_buckets: int) -> np.ndarray:
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_buckets for doc_id in docs.index]
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_returns_one_row_per_document(result, docs, query):
    assert result(query).index.equals(docs.index)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_copy_components, queries.NEAR_COPY_COMPONENTS_SQL, id="near"
        ),
        pytest.param(
            queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL, id="exact"
        ),
    ],
)
def test_duplicate_groups_match_reference_sql(result, data_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        pd.testing.assert_frame_equal(
            result(query), connection.execute(sql).df().set_index("doc_id").sort_index()
        )


def test_source_mix_meets_target_sizes(result, docs):
    actual = result(queries.source_mix)
    assert actual["size"].tolist() == [len(words_of(text)) for text in docs.text]
    sources = actual.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    weights = np.resize([3, 1, 2], len(sources))
    limits = 2 * sources["size"]
    assert sources.target.tolist() == pytest.approx(
        np.minimum(limits, weights * (sources.target / weights).max())
    )
    assert sources.target.sum() == pytest.approx(1.5 * actual["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.1)
    assert (actual.taken <= 2 * actual["size"]).all()


def test_round_trip_digests_match_sentencepiece(result, docs):
    reference = SentencePieceProcessor(
        model_proto=queries.load_piece_model().serialised
    )
    encoded = reference.encode(docs.text.tolist(), add_bos=True, add_eos=True)
    for row, ids in zip(result(queries.piece_round_trip).itertuples(), encoded):
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids).encode()
        assert row[1:4] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_toxicity_accuracy_on_held_out_documents(result, docs):
    actual = result(queries.toxicity_scores)
    assert (actual.held_out == (hash_buckets(docs, 3) == 1)).all() and (
        actual.predicted == (actual.score >= 0.7)
    ).all()
    eval_mask = actual.held_out & docs.toxic.notna()
    assert auc(docs.toxic[eval_mask], actual.score[eval_mask]) > 0.8
    assert (actual.predicted == docs.toxic)[eval_mask].mean() > 0.93


def test_duplicates_have_low_perplexity(result, docs):
    perplexity = result(queries.trigram_perplexities).perplexity
    is_duplicate = docs.text.duplicated(keep=False)
    assert (
        perplexity[is_duplicate].median() < 3
        and perplexity[~is_duplicate].median() > 100
    )


def test_cleaning_removes_duplicate_text_and_preserves_most_content(result, docs):
    lines = result(queries.texts_without_boilerplate).text.map(
        lambda text: set(text.split("\n")) - {""}
    )
    assert lines.explode().value_counts().max() < 5
    assert (
        result(queries.texts_without_boilerplate).text.str.len().sum()
        > 0.9 * docs.text.str.len().sum()
    )
    cleaned = result(queries.texts_without_repeats)
    assert (
        not cleaned.text[
            docs.text.duplicated() & (docs.text.map(words_of).map(len) >= 50)
        ]
        .str.strip()
        .any()
    )
    assert (cleaned.text.fillna("") == docs.text).mean() > 0.75


def test_quality_filter_agrees_with_rules_and_labels(result, docs):
    actual = result(queries.quality_verdicts)
    assert list(map(measures_of, actual.itertuples())) == list(
        map(plain_measures, docs.text)
    )
    assert not actual.kept[actual.base_failed].any()
    assert actual.kept[(docs.quality == 1) & ~actual.base_failed].mean() > 0.99
    assert (
        actual.kept[docs.quality == 0].mean() < 0.1
        and actual.kept[docs.quality.isna()].mean() > 0.75
    )


def test_language_accuracy_on_held_out_documents(result, docs):
    actual = result(queries.predicted_languages)
    assert (
        actual.held_out == (hash_buckets(docs, 4) == 2)
    ).all() and actual.score.between(0, 1).all()
    assert ((actual.lang_pred == "und") == (docs.text == "")).all()
    eval_mask = actual.held_out & docs.lang.notna() & (docs.text != "")
    assert (actual.lang_pred == docs.lang)[eval_mask].mean() > 0.97 and actual.rejected[
        eval_mask
    ].mean() < 0.05
