from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from foldcraft.llm import components
from foldcraft.llm.arrays import decode_varints, encode_varints
from foldcraft.llm.rows import (
    join_on_row_key,
    filter_by_verdicts,
    row_key,
    salted_join,
    text_hash,
    with_group_totals,
)
from foldcraft.llm.scratch import SHUFFLE_CLEANUP, scratch_tables
from foldcraft.llm.words import WordSpans, iter_text_slices
from foldcraft.operators import lookup
from foldcraft.runtime import materialize, get_shared_dir
from foldcraft.sources import files
from tests.llm.corpora import (
    DETERMINISTIC_SETTINGS,
    lowered,
    reference_connected_components,
    words_of,
)
from tests.support import get_executed_plan, make_df


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    data, offsets = encode_varints(np.array(values, np.uint64))
    assert decode_varints(data).tolist() == values
    assert np.diff(offsets).tolist() == [
        max(-(-value.bit_length() // 7), 1) for value in values
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.none() | st.text("aAbÉ\x00\x1c \n\x0b ", max_size=40), min_size=1))
def test_word_hashes_match_only_for_equal_words(texts):
    words = WordSpans.of(pa.array(["skipped", *texts]).slice(1))
    expected = [words_of(lowered(text)) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_tokenization_excludes_ascii_and_multibyte_punctuation():
    words = WordSpans.of(pa.array(["«Déjà»—vu, 42!"]), punctuation=False)
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == ["déjà", "vu", "42"]


def test_text_slices_do_not_split_rows():
    texts = ["a" * 500, None, "", "b" * 90, "c" * 90, "d"]
    slices = [
        batch["text"].to_pylist()
        for batch in iter_text_slices([pa.record_batch({"text": texts})], 200)
    ]
    assert sum(slices, []) == texts and slices[0] == texts[:1]


def test_salted_joins_match_unsalted_results(spark):
    skewed_df = spark.range(300).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    assert set(salted_join(skewed_df, lookup_df, "key", "id").collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    totals_df = with_group_totals(skewed_df, ["key"], "id", F.max("id").alias("top"))
    assert sorted(totals_df.collect()) == sorted(
        skewed_df.selectExpr("key", "id", "max(id) OVER (PARTITION BY key)").collect()
    )


def test_dropping_few_rows_does_not_shuffle_texts(spark):
    docs_df = spark.range(100).selectExpr(
        "id AS doc_id", "string(id) AS text", "map('key', id) AS origin"
    )
    filtered_df = filter_by_verdicts(
        docs_df, docs_df.select("doc_id", text_hash(), expr("doc_id >= 10 AS kept"))
    )
    assert filtered_df.collect() == docs_df.collect()[
        10:
    ] and "hashpartitioning" not in get_executed_plan(filtered_df)


def test_shuffle_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = session.range(0, 3200, 1, 32).selectExpr("7L AS doc_id", "'hot' AS text")
    keys_df = materialize(docs_df.select(row_key(text_hash())))
    joined_df = join_on_row_key(
        keys_df,
        materialize(keys_df.groupBy("row_key").agg(count("*").alias("repeats"))),
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task"), "repeats")
        .groupBy("task", "repeats")
        .count()
    )
    key_counts, partition_sizes = zip(
        *partition_counts_df.select("repeats", "count").collect()
    )
    assert (
        set(key_counts) == {3200}
        and sum(partition_sizes) == 3200
        and max(partition_sizes) < 1600
    )


def test_star_steps_merge_chains_and_hubs_without_local_contraction(spark, monkeypatch):
    def orient_edges(edges_df):
        return (
            edges_df.filter("node != root")
            .selectExpr("greatest(node, root) node", "least(node, root) root")
            .distinct()
        )

    monkeypatch.setattr(components, "_contracted", orient_edges)
    chain = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((60, leaf) for leaf in range(30, 60)),
        (61, 62),
        (62, 61),
        (63, 63),
    ]
    with scratch_tables(spark, "test") as store:
        result = components.connected_components(
            make_df(spark, edges, "node long, root long"), store
        ).collect()
    assert sorted(result) == [
        (node, root)
        for node, root in enumerate(reference_connected_components(64, edges))
        if node != root
    ]


@DETERMINISTIC_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1))
def test_local_component_root_is_smallest_reachable_node(edges):
    nodes, roots = components.local_connected_components(*np.array(edges).T)
    assert (
        roots.tolist()
        == np.array(reference_connected_components(31, edges))[nodes].tolist()
    )


def test_scratch_tables_use_shared_dir_and_clean_up(spark):
    shared_dir = get_shared_dir(spark)
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    original_names = files.list_names(spark, shared_dir)
    with scratch_tables(spark, "test") as store:
        assert store(spark.range(5)).count() == 5
        assert len(files.list_names(spark, shared_dir)) == len(original_names) + 1
    assert (files.list_names(spark, shared_dir), spark.conf.get(SHUFFLE_CLEANUP)) == (
        original_names,
        original_setting,
    )
