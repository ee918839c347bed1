"""Corpus pipeline from raw documents to token IDs: quality filter, exact and near dedup, source mixing, tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names. Every stage accepts nulls, duplicate rows and empty
input; see the underlying operator for how each case is handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldcraft.llm.exact_dedup import drop_exact_duplicates
from foldcraft.llm.jaccard_join import drop_near_duplicates
from foldcraft.llm.mixing import compute_document_sizes, mix_sources
from foldcraft.llm.pieces import encode_pieces
from foldcraft.llm.quality import drop_low_quality
from foldcraft.llm.queries import (
    documents,
    fit_quality_model_from_labels,
    labels,
    load_piece_model,
    plan_default_mix,
)
from foldcraft.runtime import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or rejected by a quality model trained on ``labels``."""
    return drop_low_quality(
        docs, fit_quality_model_from_labels(docs, labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and treating null as empty. Keep one row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at Jaccard similarity >= 0.8 on 5-word shingles. Keep one row per cluster with the smallest ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Repeated rows keep their ID."""
    return mix_sources(docs, plan_default_mix(compute_document_sizes(docs)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs, their byte spans and the decoded text for each row. Null text is treated as empty."""
    encoded_df = encode_pieces(
        docs, load_piece_model(), carry=("doc_id", "lang", "source"), decode=True
    )
    return encoded_df.selectExpr("*", "bigint(size(ids)) AS n_tokens")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, writing each stage's output to shared storage as Parquet and reading it back."""
    run_dir = new_run_dir(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{stage_name}")
        docs = spark.read.parquet(f"{run_dir}/{stage_name}")
    return docs
