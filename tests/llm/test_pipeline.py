from __future__ import annotations

from collections import Counter

from pyspark import TaskContext

import corpus_pipeline
from foldcraft.llm.queries import documents
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents,
    lowered,
    make_edge_case_documents,
    rows_of,
    shingle_set,
    similar_pairs,
    reference_connected_components,
)
from tests.support import make_df


def run_stages_sequentially(spark, docs, data_dir: str, output_dir) -> list[list]:
    """Run each stage on the previous stage's output and return the output rows of every stage."""
    stage_outputs, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        stage_outputs.append(rows_of(docs.drop("ids", "starts", "ends")))
    return stage_outputs


def test_stages_chain_correctly_despite_task_failures(spark, data_dir, tmp_path):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A failure made up for the test.")
        yield from batches

    docs = documents(spark, data_dir)
    flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
    filtered, exact_deduped, near_deduped, mixed, encoded = run_stages_sequentially(
        spark, flaky_docs, data_dir, tmp_path
    )
    assert set(filtered) < set(docs.collect()) and len(filtered) > 0.75 * docs.count()
    assert (
        set(exact_deduped)
        == set({lowered(row.text): row for row in filtered}.values())
        != set(filtered)
    )
    roots = reference_connected_components(
        len(exact_deduped),
        similar_pairs([shingle_set(row.text, 5) for row in exact_deduped], 80),
    )
    assert (
        near_deduped
        == [exact_deduped[root] for root in sorted(set(roots))]
        != exact_deduped
    )
    assert set(mixed) <= set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert [(row.doc_id, row.decoded) for row in encoded] == [
        (row.doc_id, row.text) for row in mixed
    ]


def test_edge_case_rows_preserve_input_columns(spark, tmp_path):
    make_df(spark, [(None, 1), (5, None)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = run_stages_sequentially(
        spark, make_edge_case_documents(spark), str(tmp_path), tmp_path
    )
    assert [row.doc_id for row in filtered] == [-7, 5, 5, 2**40, None]
    assert (
        [row.doc_id for row in exact_deduped]
        == [row.doc_id for row in near_deduped]
        == [-7, 5, 2**40]
    )
    assert {
        row[name] for row in mixed for name in CONFLICTING_COLUMN_NAMES if name in row
    } == {"mine"}
    assert len(encoded) == len(mixed)


def test_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
