"""Detect toxic passages as maximal scoring segments of token log-odds, calibrated with extreme value statistics.

Log-odds with Dirichlet priors follow Monroe et al. (2008), the segment scan follows Ruzzo and Tompa (1999), and the
segment score statistics follow Karlin and Altschul (1990, 1993).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    exp,
    expr,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    struct,
    transform,
)

from foldcraft.llm.arrays import (
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
    run_offsets,
    sort_and_deduplicate_lists,
)
from foldcraft.llm.rows import sample_labelled_texts, text_hash, select_texts
from foldcraft.llm.scratch import scratch_tables
from foldcraft.llm.words import (
    WordSpans,
    map_texts,
    shingles,
    hash_spans,
    iter_text_slices,
)

SKETCH_SIZE, SKETCH_SHINGLE_WORDS = 8, 5
# Scores are quantized to this step so that their sums are exact regardless of a text's position in the batch.
SCORE_STEP = 2.0**-16
# A weak ridge penalty keeps the logistic regression weights finite when the classes are perfectly separable.
RIDGE, NEWTON_STEPS = 0.1, 50
SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)
SEGMENTS_SCHEMA = (
    "n_tokens long, segments array<struct<start: long, end: long, log_odds: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The model is fit on at most ``max_labelled`` rows and keeps at most ``max_terms`` terms.

    A token's terms are its word and its prefixes of length ``stem_bytes``, which lets rare forms share evidence.
    ``prior`` is each term's Dirichlet pseudo-count, split between the classes in proportion to their sizes. A term gets
    its own log-odds if they reach ``min_log_odds`` and its log-likelihood ratio reaches a threshold. All other tokens
    share a pooled, slightly negative log-odds. The threshold is selected from ``evidence_bars`` by leave-one-out
    cross-validation.
    """

    max_labelled: int = 50_000
    max_terms: int = 100_000
    stem_bytes: tuple[int, ...] = (4, 6)
    prior: float = 2.0
    min_log_odds: float = 2.0
    evidence_bars: tuple[float, ...] = (3.0, 5.0, 7.0, 10.0, 14.0)


class Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower: int


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[Segment]:
    """Find all maximal scoring segments in linear time, given the prefix sums before and after each positive score.

    ``lower`` is the index of the nearest earlier segment with a smaller ``low``, which lets the scan skip those between.
    """
    segments: list[Segment] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].low >= low:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].high >= high:
                break
            merged = segments[lower]
            del segments[lower:]
            first = merged.first
            low = merged.low
            lower = merged.lower
        segments.append(Segment(first, last, low, high, lower))
    return segments


def _terms(words: WordSpans, stem_bytes: Sequence[int]) -> np.ndarray:
    """Return one row per token, containing the hash of its word followed by the hash of each stem."""
    stems = (
        hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + n))
        + n
        for n in stem_bytes
    )
    return np.column_stack([words.hashes(), *stems]).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Term scores. A token gets the highest ``log_odds`` among its ``terms``, or ``background`` if none match."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float
    stem_bytes: tuple[int, ...]

    def scan(self, words: WordSpans, terms: np.ndarray) -> dict:
        """Find each text's maximal scoring segments and return the ``SEGMENTS_SCHEMA`` columns, with byte offsets."""
        term_indices = (
            pc.index_in(terms.T.ravel(), pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        scores = (
            np.append(self.log_odds, self.background)[term_indices]
            .reshape(terms.T.shape)
            .max(axis=0)
        )
        prefix_sums = np.append(0, np.cumsum(scores))
        positive_tokens = np.flatnonzero(scores > 0)
        text_indices = words.offsets.searchsorted(positive_tokens, "right") - 1
        segments = [[] for _ in words.offsets[1:]]
        for start, end in pairwise(run_offsets(text_indices)):
            tokens, text_offset = (
                positive_tokens[start:end],
                words.text_offsets[text_indices[start]],
            )
            segments[text_indices[start]] = [
                (
                    words.starts[tokens[first]] - text_offset,
                    words.ends[tokens[last]] - text_offset,
                    high - low,
                )
                for first, last, low, high, _ in find_maximal_segments(
                    prefix_sums[tokens].tolist(), prefix_sums[tokens + 1].tolist()
                )
            ]
        return {
            "n_tokens": np.diff(words.offsets),
            "segments": pa.array(segments, pa.list_(SEGMENT_TYPE)),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the calibration parameters that convert its segment scores to probabilities.

    A clean text of n tokens is expected to contain ``n * exp(log_rate - s)`` segments that score s or more. This
    follows the Gumbel distribution, whose scale is 1 for log-odds scores. A segment is significant if this E-value is
    below 1. A text's evidence is the sum of the negative log E-values of its significant segments, and a logistic
    regression on ``log(1 + evidence)`` converts that to a probability.
    """

    lexicon: Lexicon
    log_rate: float
    intercept: float
    slope: float


def _significant_passages(log_rate: float) -> Column:
    score_threshold = log(greatest("n_tokens", lit(1))) + log_rate
    with_evidence = transform(
        "segments",
        lambda segment: segment.withField(
            "evidence", segment["log_odds"] - score_threshold
        ),
    )
    return F.filter(with_evidence, lambda segment: segment["evidence"] > 0)


def _total_log_evidence(passages: Column) -> Column:
    return log1p(
        aggregate(passages, lit(0.0), lambda acc, passage: acc + passage["evidence"])
    )


def _deduplicate_by_doc_id(sample_df: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id`` and label, so that duplicate ids cannot push the sample over its size limit.

    The sample must be materialized and have a unique ``row`` column.
    """
    first_rows_df = sample_df.groupBy("doc_id", "toxic").agg(
        F.min(struct(text_hash(), "row"))["row"].alias("row")
    )
    return sample_df.join(
        broadcast(first_rows_df.select("row")), "row", "left_semi"
    ).drop("row")


def _drop_sample_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Drop rows whose min-hashes mostly occur in earlier rows, so that one duplicated text cannot dominate training."""

    def compute_sketches(batch: pa.RecordBatch) -> dict:
        words = WordSpans.of(batch["text"])
        hashes, offsets = sort_and_deduplicate_lists(
            *shingles(words.hashes(), words.offsets, SKETCH_SHINGLE_WORDS)
        )
        sizes = np.minimum(np.diff(offsets), SKETCH_SIZE)
        min_hashes = hashes[concat_ranges(offsets[:-1], sizes)].view(np.int64)
        return {
            "doc_id": batch["doc_id"].take(
                offsets_to_list_indices(lengths_to_offsets(sizes))
            ),
            "shingle": min_hashes,
        }

    is_seen = col("doc_id") > F.min("doc_id").over(Window.partitionBy("shingle"))
    sketches_df = map_texts(
        sample_df, compute_sketches, "doc_id long, shingle long"
    ).withColumn("known", is_seen.cast("int"))
    duplicates_df = (
        sketches_df.groupBy("doc_id")
        .agg(avg("known").alias("known"))
        .filter("known > 0.5")
    )
    return sample_df.join(broadcast(duplicates_df), "doc_id", "left_anti")


@dataclass(frozen=True)
class _TermCounts:
    """Document frequencies of the most discriminative terms, and totals over all terms, as two rows (clean, toxic)."""

    terms: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, max_terms: int) -> _TermCounts:
        clean_total, toxic_total = (
            (total or 0) + 1
            for total in counts_df.selectExpr("sum(clean)", "sum(toxic)").first()
        )
        association = (col("toxic") / toxic_total - col("clean") / clean_total) / expr(
            "sqrt(toxic + clean)"
        )
        table = (
            counts_df.filter(association > 0)
            .orderBy(association.desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        return cls(
            table["term"].to_numpy(),
            np.array([table["clean"], table["toxic"]]),
            np.array([[clean_total], [toxic_total]]),
        )

    def lexicon(
        self,
        settings: ToxicitySettings,
        min_evidence: float,
        held_out_label: int | None = None,
    ) -> Lexicon:
        """Build the lexicon or, given ``held_out_label``, the leave-one-out lexicon for a text with that label."""
        counts = np.maximum(
            self.counts - [[held_out_label == 0], [held_out_label == 1]], 0
        )
        class_proportions = self.totals / self.totals.sum()
        (log_odds,) = np.diff(
            np.log(counts / class_proportions + settings.prior), axis=0
        )
        evidence = (
            counts
            * np.log(
                counts.clip(min=1)
                / (counts.sum(axis=0).clip(min=1) * class_proportions)
            )
        ).sum(axis=0)
        is_selected = (log_odds >= settings.min_log_odds) & (evidence >= min_evidence)
        (pooled_log_odds,) = np.diff(
            np.log1p(-counts[:, is_selected].sum(axis=1) / self.totals[:, 0])
        )
        scores = (
            np.floor(
                np.append(log_odds[is_selected], min(pooled_log_odds, -SCORE_STEP))
                / SCORE_STEP
            )
            * SCORE_STEP
        )
        return Lexicon(
            self.terms[is_selected], scores[:-1], scores[-1], settings.stem_bytes
        )


def _count_terms(sample_df: DataFrame, stem_bytes: Sequence[int]) -> DataFrame:
    def count_batch_terms(batch: pa.RecordBatch) -> dict:
        words = WordSpans.of(batch["text"], punctuation=False)
        terms, offsets = sort_and_deduplicate_lists(
            _terms(words, stem_bytes).ravel(), words.offsets * (1 + len(stem_bytes))
        )
        unique_terms, term_indices, doc_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        toxic_counts = np.bincount(
            term_indices[
                batch["toxic"].to_numpy()[offsets_to_list_indices(offsets)] == 1
            ],
            minlength=len(unique_terms),
        )
        return {
            "term": unique_terms,
            "toxic": toxic_counts,
            "clean": doc_counts - toxic_counts,
        }

    partial_counts_df = map_texts(
        sample_df, count_batch_terms, "term long, toxic long, clean long"
    )
    return partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _leave_one_out_segments(
    sample_df: DataFrame, counts: _TermCounts, settings: ToxicitySettings
) -> DataFrame:
    """Return each training text's segments for each evidence threshold (``bar``), using leave-one-out log-odds."""
    lexicons = [
        {
            threshold: counts.lexicon(settings, threshold, label)
            for threshold in settings.evidence_bars
        }
        for label in (0, 1)
    ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            for label in batch["toxic"].unique().to_pylist():
                texts = batch.filter(pc.field("toxic") == label)["text"]
                words = WordSpans.of(texts, punctuation=False)
                terms = _terms(words, settings.stem_bytes)
                for threshold, lexicon in lexicons[label].items():
                    group_columns = {
                        "bar": np.full(len(texts), float(threshold)),
                        "toxic": np.full(len(texts), label),
                    }
                    yield pa.record_batch(group_columns | lexicon.scan(words, terms))

    return sample_df.mapInArrow(
        scan_batches, f"bar double, toxic long, {SEGMENTS_SCHEMA}"
    )


def _calibrated(
    lexicon: Lexicon, segments_df: DataFrame, min_score: float
) -> tuple[float, ToxicityModel]:
    """Calibrate a model on leave-one-out segments and return its log loss and the model.

    The segment rate is estimated from clean texts only.
    """
    segment_rate_sql = (
        "(coalesce(sum(size(segments)), 0) + 1) / (coalesce(sum(n_tokens), 0) + 1)"
    )
    log_rate = (
        math.log(
            segments_df.filter("toxic = 0").selectExpr(segment_rate_sql).first()[0]
        )
        + min_score
    )
    examples = segments_df.select(
        _total_log_evidence(_significant_passages(log_rate)).alias("strength"), "toxic"
    ).toArrow()
    log_evidence, labels = map(
        np.array,
        examples.sort_by([("strength", "ascending"), ("toxic", "ascending")]).columns,
    )
    design_matrix = np.column_stack([np.ones(len(log_evidence)), log_evidence])
    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design_matrix @ weights / 2)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + RIDGE * np.eye(2)
        weights -= np.clip(
            np.linalg.solve(
                hessian, design_matrix.T @ (probs - labels) + RIDGE * weights
            ),
            -1,
            1,
        )
    log_loss = np.logaddexp(0, (1 - 2 * labels) * (design_matrix @ weights)).sum()
    return log_loss, ToxicityModel(lexicon, log_rate, *weights.tolist())


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1. Other and null labels are ignored.

    Rows that share an id are deduplicated. With no labelled texts, the model scores everything 0.5.
    """
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        labelled_df = sample_labelled_texts(
            docs, valid_labels_df, settings.max_labelled
        )
        labelled_df = store(
            labelled_df.withColumn("row", monotonically_increasing_id())
        )
        sample_df = store(
            _drop_sample_near_duplicates(_deduplicate_by_doc_id(labelled_df))
        )
        counts = _TermCounts.of(
            store(_count_terms(sample_df, settings.stem_bytes)), settings.max_terms
        )
        segments_df = store(_leave_one_out_segments(sample_df, counts, settings))
        candidates = [
            _calibrated(
                counts.lexicon(settings, threshold),
                segments_df.filter(col("bar") == threshold),
                settings.min_log_odds,
            )
            for threshold in settings.evidence_bars
        ]
    return min(candidates, key=lambda candidate: candidate[0])[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each document independently, without a shuffle.

    Returns ``doc_id``, ``score`` (the probability of being toxic) and ``passages``: every significant segment with its
    UTF-8 byte range [``start``, ``end``), ``log_odds`` and ``evidence``. Ties are broken in favour of shorter segments.
    A null or empty text has no passages and gets the same score as any other text without passages. Duplicate rows and
    null ids are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = WordSpans.of(batch["text"], punctuation=False)
        return {"doc_id": batch["doc_id"]} | model.lexicon.scan(
            words, _terms(words, model.lexicon.stem_bytes)
        )

    segments_df = map_texts(
        select_texts(docs), scan_batch, f"doc_id long, {SEGMENTS_SCHEMA}"
    )
    passages_df = segments_df.select(
        "doc_id", _significant_passages(model.log_rate).alias("passages")
    )
    logit = model.intercept + model.slope * _total_log_evidence(col("passages"))
    return passages_df.select(
        "doc_id", (1 / (1 + exp(-logit))).alias("score"), "passages"
    )
