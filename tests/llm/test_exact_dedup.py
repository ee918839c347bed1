from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldcraft.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from foldcraft.llm.quotient_filter import CountingQuotientFilter
from foldcraft.operators import lookup
from tests.llm.corpora import (
    DETERMINISTIC_SETTINGS,
    SCHEMA,
    make_documents,
    lowered,
    make_edge_case_documents,
    random_words,
    rows_of,
)
from tests.support import make_df


@DETERMINISTIC_SETTINGS
@given(
    st.integers(0, 64),
    st.lists(st.lists(st.integers(0, 2**64 - 1)), min_size=1, max_size=4),
)
def test_quotient_filters_of_any_size_merge_losslessly(bits, partitions):
    partitions = [
        [value % 2**bits for value in partition * 2][1:] for partition in partitions
    ]
    partition_counts = (
        np.unique(np.array(partition, np.uint64), return_counts=True)
        for partition in partitions
    )
    merged = CountingQuotientFilter.merged(
        (
            CountingQuotientFilter.of_sorted(*value_counts, bits)
            for value_counts in partition_counts
        ),
        bits,
    )
    assert list(zip(*merged.items())) == sorted(Counter(sum(partitions, [])).items())


@pytest.mark.parametrize("fingerprint_bits", [64, 6])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    texts = (
        ["Hot text", "hot TEXT", "hot text "] * 60
        + ["É", "é", None, "", " "]
        + random_words(1, 300, vocabulary=400)
    )
    keys = list(map(lowered, texts))
    last_id_by_key = {key: doc_id for doc_id, key in enumerate(keys)}
    assert rows_of(
        find_exact_duplicates(make_documents(spark, texts), fingerprint_bits).drop(
            "text_hash"
        )
    ) == [
        (
            doc_id,
            last_id_by_key[key],
            keys.count(key),
            doc_id == last_id_by_key[key],
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for doc_id, key in enumerate(keys)
    ]


def test_edge_case_rows(spark):
    result = rows_of(find_exact_duplicates(make_edge_case_documents(spark)))
    assert [row[:4] for row in result if row.group_size > 1] == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (5, 5, 3, False),
        (5, 5, 3, True),
        (None, 2, 3, False),
        (None, 5, 3, False),
    ]
    assert [row.keep_id for row in result if row.group_size == 1 and row.kept] == [
        -7,
        3,
        4,
        2**40,
        2**40,
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.MAX_BROADCAST_BYTES, 0])
def test_keeps_one_copy_of_heavily_duplicated_row(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    expected_rows = [
        (1, "alone", "en", "a"),
        (7, "hot", "de", "a"),
        (None, "no id", None, None),
    ]
    duplicate_rows = (
        [(7, "hot", "en", "b")] * 1500
        + [(2, "HOT", "en", "a")] * 2
        + [(None, "no id", None, None)]
    )
    assert (
        rows_of(
            drop_exact_duplicates(
                make_df(spark, duplicate_rows + expected_rows, SCHEMA)
            )
        )
        == expected_rows
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0
