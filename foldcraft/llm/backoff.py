"""Document scoring with a Stupid Backoff n-gram model trained on the same corpus (Brants et al., 2007)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, exp, lit, try_divide

from foldcraft.llm.arrays import (
    GOLDEN_GAMMA,
    sum_per_list,
    mix64,
    lengths_to_offsets,
    offsets_to_list_indices,
    concat_ranges,
)
from foldcraft.llm.rows import select_texts
from foldcraft.llm.scratch import scratch_tables
from foldcraft.llm.totals import TotalsLookup, map_with_totals
from foldcraft.llm.words import WordSpans
from foldcraft.runtime import materialize

BEGIN, END = 1, 2
# Key of the empty n-gram, whose count is the total number of predicted tokens.
EMPTY_CONTEXT_KEY = np.zeros(1, np.uint64)


class _Ngrams:
    """Hashed n-grams for a batch of documents, each padded with ``BEGIN`` and ``END`` tokens.

    ``keys[k]`` holds the hashes of the n-grams with ``k`` context tokens. ``places[k]`` is a boolean mask of the
    token positions where those n-grams end.
    """

    def __init__(self, batch: pa.RecordBatch, order: int) -> None:
        words = WordSpans.of(batch["text"], punctuation=False)
        word_counts = np.diff(words.offsets)
        lengths = np.where(word_counts > 0, word_counts + 2, 0)
        self.offsets = lengths_to_offsets(lengths)
        self.predicted = np.maximum(lengths - 1, 0)
        self.counted = batch["counted"].to_numpy(zero_copy_only=False)
        self.context = np.minimum(concat_ranges(0, lengths), order - 1).astype(np.int8)
        tokens = np.full(self.offsets[-1], END, np.uint64)
        tokens[self.offsets[:-1][lengths > 0]] = BEGIN
        tokens[concat_ranges(self.offsets[:-1] + 1, word_counts)] = words.hashes()
        self.keys, self.places = [], []
        ngram_hashes = np.zeros(len(tokens), np.uint64)
        for context_length in range(order):
            ngram_hashes = mix64(np.roll(ngram_hashes, 1) * GOLDEN_GAMMA + tokens)
            self.places.append(self.context >= context_length)
            self.keys.append(ngram_hashes[self.places[-1]])

    def all_keys(self) -> np.ndarray:
        return np.concatenate([*self.keys, EMPTY_CONTEXT_KEY])

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        is_training = np.repeat(self.counted, np.diff(self.offsets))
        token_count = np.array([self.predicted[self.counted].sum()], np.uint32)
        return self.all_keys(), np.concatenate(
            [*(is_training[mask] for mask in self.places), token_count]
        )

    def log_scores(
        self, lookup_totals: TotalsLookup, backoff: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's sum of natural-log token scores and its number of unseen tokens."""
        totals = lookup_totals(self.all_keys()).view(np.int64)
        *totals, total_tokens = np.split(
            totals, np.cumsum([len(keys) for keys in self.keys])
        )
        doc_idx = offsets_to_list_indices(self.offsets)
        context_counts = np.maximum(total_tokens - self.predicted * self.counted, 1)[
            doc_idx
        ]
        relative_freq = 1 / context_counts
        match_length = np.zeros(len(doc_idx), np.int8)
        for keys, mask, corpus_counts in zip(self.keys, self.places, totals):
            ngram_doc_idx = doc_idx[mask]
            _, inverse, in_doc_counts = np.unique(
                keys + ngram_doc_idx.view(np.uint64),
                return_inverse=True,
                return_counts=True,
            )
            other_doc_counts = np.zeros(len(doc_idx), np.int64)
            other_doc_counts[mask] = (
                corpus_counts - in_doc_counts[inverse] * self.counted[ngram_doc_idx]
            )
            is_seen = (other_doc_counts > 0) & (context_counts >= other_doc_counts)
            np.divide(
                other_doc_counts, context_counts, out=relative_freq, where=is_seen
            )
            match_length += is_seen
            context_counts = np.roll(other_doc_counts, 1)
        is_predicted = concat_ranges(0, np.diff(self.offsets)) > 0
        token_log_scores = np.log(relative_freq) + (
            self.context + 1 - match_length
        ) * np.log(backoff)
        return sum_per_list(
            token_log_scores * is_predicted, self.offsets
        ), sum_per_list(is_predicted & (match_length == 0), self.offsets)


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    learn_from: Column | None = None,
    key_bytes: int = 5,
) -> DataFrame:
    """Score each document against the n-gram counts of all other documents (leave-one-out).

    Tokens are runs of letters and digits with A-Z lowercased, plus an end token. A token's score is the count of
    its longest n-gram found in other documents divided by the count of that n-gram's context, multiplied by
    ``backoff`` for each context word dropped. An unseen token gets a count of 1 and one extra backoff step. A
    document's own n-grams are subtracted from the counts; otherwise it would never back off. ``learn_from`` is an
    optional predicate that selects the training rows.

    Counts are never pruned. They are stored in hash-partitioned tables and joined to the exploded n-grams; see
    :func:`~foldcraft.llm.totals.map_with_totals`, which also documents ``key_bytes``.

    Returns ``doc_id``, ``n_tokens``, ``n_unseen``, ``log_score`` (natural log) and ``perplexity`` for every input
    row, including duplicate rows and null IDs. Duplicates count as separate documents. Null text or text with no
    tokens gets 0 tokens, a ``log_score`` of 0 and a null perplexity. Other columns are ignored, and empty input
    produces empty output.
    """
    if not (1 <= order <= 100 and 0 < backoff <= 1):
        raise ValueError(
            "The order must be from 1 to 100, and the backoff factor above 0 and at most 1."
        )

    def score_batch(batch: pa.RecordBatch, lookup_totals: TotalsLookup) -> dict:
        ngrams = _Ngrams(batch, order)
        log_score, n_unseen = ngrams.log_scores(lookup_totals, backoff)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": ngrams.predicted,
            "n_unseen": n_unseen,
            "log_score": log_score,
        }

    is_training = lit(True) if learn_from is None else coalesce(learn_from, lit(False))
    texts_df = select_texts(docs, is_training.alias("counted"))
    schema = "doc_id long, n_tokens long, n_unseen long, log_score double"
    with scratch_tables(docs.sparkSession, "backoff") as store:
        scores_df = map_with_totals(
            texts_df,
            lambda batch: _Ngrams(batch, order).counts(),
            score_batch,
            schema,
            store,
            key_bytes,
        )
        return materialize(scores_df).withColumn(
            "perplexity", exp(-try_divide("log_score", "n_tokens"))
        )
