from __future__ import annotations

from collections import Counter

import pytest

from foldcraft.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    mix_sources,
    plan_mix,
)
from foldcraft.llm.queries import source_mix
from foldcraft.operators import lookup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SCHEMA,
    make_documents,
    make_edge_case_documents,
    words_of,
)
from tests.support import get_executed_plan, make_df


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "é", "\uffff", "𝔘", None]
    sizes_df = make_df(
        spark, [(source,) for source in sources[::-1] * 2], "source string"
    )
    assert dict(assign_cyclic_weights(sizes_df, (3, 1, 2)).collect()) == dict(
        zip(sources, (3, 1, 2, 3, 1, 2, 3))
    )


def test_excess_budget_is_redistributed_and_sources_meet_targets(spark, monkeypatch):
    doc_counts = {"tiny": 20, "small": 200, "hot": 1500, None: 280, "unweighted": 40}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (1 + doc_id % 2 * 8), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = make_df(spark, rows, SCHEMA)
    weights_df = make_df(
        spark,
        [("tiny", 4), ("small", 1), ("hot", 2), (None, 1)],
        "source string, weight int",
    )
    plan_df = plan_mix(
        compute_document_sizes(docs_df), weights_df, share=1.0, max_rate=2
    )
    targets = {
        "tiny": 200,
        "small": 2000,
        "hot": 8000 * 2 / 3,
        None: 8000 / 3,
        "unweighted": 0,
    }
    assert {row.source: row.target for row in plan_df.collect()} == pytest.approx(
        targets
    )

    mixed_df = mix_sources(docs_df, plan_df)
    assert (
        "Python" not in get_executed_plan(mixed_df)
        and "Arrow" not in get_executed_plan(mixed_df)
        and "hashpartitioning" not in get_executed_plan(mixed_df)
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    sampled_words = Counter()
    for doc_id, source in enumerate(sources):
        sampled_words[source] += copy_counts[doc_id] * (1 + doc_id % 2 * 8)
        assert abs(copy_counts[doc_id] - targets[source] / (5 * doc_counts[source])) < 1
    assert sampled_words == pytest.approx(targets, rel=0.02)

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert (
        Counter(
            row.doc_id for row in mix_sources(docs_df.repartition(5), plan_df).collect()
        )
        == copy_counts
    )


def test_edge_case_rows_with_all_sources_at_max_rate(spark):
    docs_df = make_edge_case_documents(spark)
    sizes_df = compute_document_sizes(docs_df)
    assert sorted(row.size for row in sizes_df.collect()) == sorted(
        len(words_of(row[1])) for row in EDGE_CASE_ROWS
    )
    mixed_df = mix_sources(
        docs_df,
        plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]), share=5, max_rate=2),
    )
    assert mixed_df.columns == docs_df.columns and Counter(
        mixed_df.collect()
    ) == Counter(docs_df.collect() * 2)


def test_report_preserves_duplicate_rows_and_respects_max_rate(spark, tmp_path):
    rows = (
        [(1, "one two", "en", "a")] * 3
        + [(None, "one", "en", "a")] * 2
        + [(2, "w " * 40, "en", "b")]
    )
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = (
        source_mix(spark, str(tmp_path))
        .filter("source = 'a'")
        .select("doc_id", "size", "taken")
    )
    assert Counter(report_df.collect()) == {(1, 2, 4): 3, (None, 1, 2): 2}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_yields_empty_mix(spark, texts):
    docs_df = make_documents(spark, texts)
    sizes_df = compute_document_sizes(docs_df)
    assert (
        mix_sources(
            docs_df, plan_mix(sizes_df, assign_cyclic_weights(sizes_df, [1]))
        ).count()
        == 0
    )
