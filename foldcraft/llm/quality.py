"""Quality rules and a hashed n-gram likelihood ratio against trusted text (Xie et al., 2023), using only SQL functions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from foldcraft.llm.words import WORD_PATTERN

# Match alphanumeric runs and punctuation runs. Punctuation and case are kept as strong signals of low-quality text.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
SYMBOL_PATTERN = "[#*$%&|<>]+"
WINDOW_WORDS = 8
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class QualityRules:
    """Thresholds on word count, percentage of words in repeated windows, and mean log ratio per n-gram.

    A log ratio of 0 means a text is equally likely under the trusted and corpus distributions. The default threshold
    is below 0 so that a clean corpus keeps its documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """Log probability ratios of trusted to raw text, one per hash bucket of unigrams and bigrams."""

    log_ratios: tuple[float, ...]

    def mean_log_ratio(self, text: Column) -> Column:
        ratios = from_json(lit(json.dumps(self.log_ratios)), "array<double>")

        def score_ngrams(token_hash: Column, next_hash: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                token_hash, next_hash, len(self.log_ratios)
            )
            return get(ratios, unigram) + coalesce(get(ratios, bigram), lit(0.0))

        def compute_mean(hashes: Column) -> Column:
            total = aggregate(
                zip_with(hashes, _slice_from(hashes, 1), score_ngrams),
                lit(0.0),
                lambda acc, x: acc + x,
            )
            return total / greatest(2 * size(hashes) - 1, lit(1))

        return _let(
            transform(_tokenize(text), lambda token: F.hash(token)), compute_mean
        )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it at every use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _slice_from(values: Column, start: int) -> Column:
    """Return ``values[start:]``. Zipping it with ``values`` gives each element's lead, or null near the end."""
    return F.slice(values, start + 1, size(values))


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _ngram_buckets(
    token_hash: Column, next_hash: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram bucket indices from the hashes of a token and the next token."""
    return token_hash.bitwiseAND(buckets - 1), shiftright(token_hash, 16).bitwiseXOR(
        next_hash
    ).bitwiseAND(buckets - 1)


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of words, built by repeatedly doubling the window width."""
    hashes, width = words, 1
    while width < WINDOW_WORDS:
        hashes = _let(
            hashes,
            lambda halves: zip_with(
                halves, _slice_from(halves, width), lambda a, b: xxhash64(a, b)
            ),
        )
        width *= 2
    return F.slice(hashes, 1, greatest(size(words) - WINDOW_WORDS + 1, lit(0)))


def _count_repeated_words(windows: Column) -> Column:
    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, idx - 1)["hash"],
                get(sorted_windows, idx + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = zip_with(
            starts,
            _slice_from(starts, 1),
            lambda start, next_start: least(next_start - start, lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    sorted_windows = sort_array(
        transform(
            windows, lambda value, idx: struct(value.alias("hash"), idx.alias("start"))
        )
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(
        has_duplicates,
        _let(_let(sorted_windows, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _compute_quality_metrics(text: Column, model: QualityModel) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": length(text)
            - length(regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_dup_lines": _let(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _let(_window_hashes(words), _count_repeated_words),
        }
        columns = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*columns, model.mean_log_ratio(text).alias("log_ratio"))

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def fit_quality_model(
    raw_df: DataFrame, trusted_df: DataFrame, buckets: int = 8192, prior: float = 2.0
) -> QualityModel:
    """Fit a model from the hashed n-gram counts of ``text`` in both DataFrames. Only bucket totals are collected.

    The trusted distribution is smoothed towards the raw one with ``prior`` pseudo-counts per bucket. Without trusted
    text, all log ratios are therefore 0 and only the other rules apply.
    """
    if not (1 <= buckets <= MAX_BUCKETS and buckets.bit_count() == 1 and prior > 0):
        raise ValueError(
            f"The buckets must be a power of two up to {MAX_BUCKETS}, and the prior positive."
        )
    texts_df = raw_df.select(
        _text_or_empty().alias("text"), lit(0).alias("side")
    ).union(trusted_df.select(_text_or_empty(), lit(1)))
    # With an inner explode, or a filter on its output, Spark would tokenize every text again to skip the empty ones.
    # The generated code reads the next token from the array in place, without copying the array to each row.
    tokens_df = texts_df.select("side", _tokenize(col("text")).alias("tokens")).select(
        "*", posexplode_outer("tokens")
    )
    hashes = (
        when(token.isNotNull(), F.hash(token))
        for token in (col("col"), expr("get(tokens, pos + 1)"))
    )
    buckets_df = tokens_df.select(
        "side", explode_outer(array(*_ngram_buckets(*hashes, buckets))).alias("bucket")
    )
    totals_df = buckets_df.groupBy("side", "bucket").count()
    raw_counts, trusted_counts = counts = [1] * buckets, [0] * buckets
    for side, bucket, count in totals_df.collect():
        if bucket is not None:
            counts[side][bucket] += count
    raw_total = sum(raw_counts)
    trusted_total = sum(trusted_counts)
    prior_mass = prior * buckets
    ratios = (
        (n_trusted * raw_total / n_raw + prior_mass) / (trusted_total + prior_mass)
        for n_raw, n_trusted in zip(raw_counts, trusted_counts)
    )
    return QualityModel(tuple(round(math.log(ratio), 6) for ratio in ratios))


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, model: QualityModel, rules: QualityRules
) -> DataFrame:
    # The generator prevents predicate pushdown from duplicating, and so recomputing, the metric expressions.
    metrics_df = docs.select(
        passthrough_col,
        inline(array(_compute_quality_metrics(_text_or_empty(), model))),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return metrics_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= rules.min_log_ratio),
        }
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and apply ``rules`` to each full text independently, without a shuffle.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` (words in eight-word windows that occur more than once
    in the text), ``log_ratio``, ``base_failed`` (fails the word count or repetition rule) and ``kept``. A value equal
    to a threshold passes.

    Null text is treated as empty: all its metrics are 0 and it fails. Each input row produces one output row,
    including duplicates and null ids. Other columns are ignored. Empty input produces empty output.
    """
    return _apply_quality_rules(docs, col("doc_id"), model, rules)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving the input columns."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), model, rules)
        .filter("kept")
        .select("row.*")
    )
