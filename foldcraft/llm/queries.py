"""Predefined queries on the ``documents`` and ``labels`` tables in a directory, with DuckDB SQL for the exact ones."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, crc32, monotonically_increasing_id, size

from foldcraft.llm.backoff import compute_backoff_scores
from foldcraft.llm.exact_dedup import find_exact_duplicates
from foldcraft.llm.jaccard_join import jaccard_components
from foldcraft.llm.language_id import fit_language_model, identify_languages
from foldcraft.llm.line_templates import drop_template_lines
from foldcraft.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    resample_rows,
    plan_mix,
)
from foldcraft.llm.pieces import PieceModel, encode_pieces
from foldcraft.llm.quality import QualityModel, fit_quality_model, evaluate_quality
from foldcraft.llm.rows import sample_labelled_texts
from foldcraft.llm.substring_dedup import remove_spans, find_duplicate_spans
from foldcraft.llm.toxicity import fit_toxicity_model, score_toxicity

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.7


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``model_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def fit_quality_model_from_labels(
    docs: DataFrame, labels_df: DataFrame, max_trusted: int = 50_000
) -> QualityModel:
    """Fit a quality model on all documents, using up to ``max_trusted`` with ``quality = 1`` as the trusted sample."""
    return fit_quality_model(
        docs,
        sample_labelled_texts(
            docs, labels_df.filter("quality = 1").select("doc_id"), max_trusted
        ),
    )


def plan_default_mix(sizes_df: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights of 3, 1, 2, a budget of 150% of all words and a maximum rate of 2."""
    return plan_mix(
        sizes_df, assign_cyclic_weights(sizes_df, (3, 1, 2)), share=1.5, max_rate=2
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count (Jaccard >= 0.85 on 4-word shingles)."""
    components_df = jaccard_components(
        documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which member is kept."""
    return find_exact_duplicates(documents(spark, data_dir)).drop("text_hash")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document under :func:`plan_default_mix`, with its source's size and target.

    Each input row produces one output row, including duplicates and null ids.
    """
    sizes_df = compute_document_sizes(documents(spark, data_dir))
    indexed_df = sizes_df.withColumn("number", monotonically_increasing_id())
    copies_by_row = resample_rows(indexed_df, plan_default_mix(sizes_df)).groupBy(
        "row", "source_size", "target", "rate"
    )
    counts_df = copies_by_row.agg(count("copy").alias("copies")).select("row.*", "*")
    return counts_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its SentencePiece ids, decoded text and byte spans."""
    return encode_pieces(
        documents(spark, data_dir), load_piece_model(), decode=True, packed=True
    ).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "sha2(concat(starts, ends), 256) AS spans_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained with one third of the labels held out."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(3, 1)
    scores_df = score_toxicity(
        docs, fit_toxicity_model(docs, labels(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out, "score", predicted, size("passages").alias("n_passages")
    )


def trigram_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word trigram model built from all other documents (leave-one-out)."""
    return compute_backoff_scores(documents(spark, data_dir))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents."""
    return drop_template_lines(documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50 or more words that already occur in an earlier document."""
    docs = documents(spark, data_dir)
    return remove_spans(docs, find_duplicate_spans(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it passes the rules and resembles the trusted documents."""
    docs = documents(spark, data_dir)
    return evaluate_quality(
        docs, fit_quality_model_from_labels(docs, labels(spark, data_dir))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one quarter of the documents held out."""
    docs = documents(spark, data_dir)
    held_out = _is_held_out(4, 2)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out,
        col("best_lang").alias("lang_pred"),
        "score",
        "cross_entropy",
        "rejected",
    )


_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

NEAR_COPY_COMPONENTS_SQL = f"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS w FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))
                                  IF len(w) > 0]) AS shingles
    FROM words
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

EXACT_COPY_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""
