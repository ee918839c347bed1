"""Language identification by the lowest cross-entropy among character models, with calibrated rejection."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, desc, lit, row_number, when, xxhash64

from foldcraft.llm.arrays import (
    to_binary_array,
    from_binary_array,
    offsets_to_list_indices,
)
from foldcraft.llm.kneser_ney import (
    CharacterNgrams,
    KneserNeyModel,
    compute_cross_entropies,
)
from foldcraft.llm.rows import select_texts, uniform
from foldcraft.llm.scratch import scratch_tables
from foldcraft.llm.words import map_texts
from foldcraft.operators.batches import as_lists, as_matrix
from foldcraft.runtime import get_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_FRACTION = 0.2
SHARPNESS_GRID = np.geomspace(0.02, 2, 21)
# Above roughly this many characters, variance within a language comes more from topic than from sampling noise.
TOPIC_CHARACTERS = 500


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the per-language character n-gram models.

    Each model has n-gram order ``order`` and is trained on at most ``max_documents`` full texts, sampled by hash.
    To bound model size, ``max_ngrams`` is split evenly across languages, and each keeps its most frequent n-grams.
    A fifth of the sample is held out to calibrate rejection to a false rejection rate of ``false_rejections``.
    """

    order: int = 4
    max_documents: int = 5000
    max_ngrams: int = 2_000_000
    false_rejections: float = 0.002


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their calibration parameters.

    ``typical`` is each language's median held-out cross-entropy. A text is rejected if its :meth:`excess` over that
    baseline is greater than ``limit``.
    """

    order: int
    languages: list[str]
    models: list[KneserNeyModel]
    typical: np.ndarray
    limit: float = np.inf
    sharpness: float = 1.0

    def excess(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the lowest cross-entropy minus its baseline, scaled to allow for the higher variance of short texts."""
        deviation = entropies.min(axis=1) - self.typical[entropies.argmin(axis=1)]
        return deviation / np.sqrt(1 / np.maximum(lengths, 1) + 1 / TOPIC_CHARACTERS)

    def posteriors(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        odds = np.exp(
            self.sharpness
            * np.sqrt(lengths)[:, None]
            * (entropies.min(axis=1, keepdims=True) - entropies)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def _sample_per_language(labelled_df: DataFrame, max_documents: int) -> DataFrame:
    """Sample up to ``max_documents`` rows per language, taking those with the smallest hash-based ``draw``.

    Rows are prefiltered so that the window only processes roughly the requested number.
    """
    sizes = labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    if not sizes:
        return labelled_df
    rates = create_map(
        *(
            lit(item)
            for lang, size in sizes
            for item in (lang, (1.1 * max_documents + 20) / size)
        )
    )
    filtered_df = labelled_df.withColumn("draw", uniform("doc_id", "text")).filter(
        F.col("draw") < rates[F.col("lang")]
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = filtered_df.withColumn("place", rank).filter(
        F.col("place") <= max_documents
    )
    return sample_df.repartition(get_parallelism(labelled_df.sparkSession), "draw")


def _count_ngrams(sample_df: DataFrame, order: int) -> DataFrame:
    """Count each (``lang``, ``gram``) in the full sample (``whole``) and excluding ``held_out`` rows (``part``)."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        ngrams = CharacterNgrams.of(batch["text"], order)
        languages = batch["lang"].dictionary_encode()
        text_idx = offsets_to_list_indices(ngrams.offsets)
        n_languages = len(languages.dictionary)
        split_ids = 2 * languages.indices.to_numpy() + batch["held_out"].to_numpy(
            zero_copy_only=False
        )
        keys, counts = np.unique(
            ngrams.which * (2 * n_languages) + split_ids[text_idx], return_counts=True
        )
        codes = ngrams.distinct[keys // (2 * n_languages)]
        return {
            "lang": languages.dictionary.take(keys // 2 % n_languages),
            "gram": to_binary_array(
                codes.tobytes(), 4 * order * np.arange(len(keys) + 1)
            ),
            "whole": counts,
            "part": counts * (keys % 2 == 0),
        }

    partial_counts_df = map_texts(
        sample_df, count_batch, "lang string, gram binary, whole long, part long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("whole").alias("whole"), F.sum("part").alias("part")
    )


def _build_uncalibrated_model(
    counts: pa.Table, count_col: str, order: int
) -> LanguageModel:
    counts = counts.filter(pc.field(count_col) > 0)
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = (
            from_binary_array(language_counts["gram"])[0].view("<u4").reshape(-1, order)
        )
        models.append(
            KneserNeyModel.of_counts(ngrams, language_counts[count_col].to_numpy())
        )
    return LanguageModel(order, languages, models, np.zeros(len(languages)))


def _calibrated(
    full_model: LanguageModel,
    split_model: LanguageModel,
    held_out_df: DataFrame,
    false_rejection_rate: float,
) -> LanguageModel:
    """Calibrate ``full_model`` using the scores of ``split_model`` on texts held out from its training split."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        ngrams = CharacterNgrams.of(batch["text"], split_model.order)
        entropies = as_lists(compute_cross_entropies(split_model.models, ngrams))
        return {
            "draw": batch["draw"],
            "lang": batch["lang"],
            "length": np.diff(ngrams.offsets),
            "entropies": entropies,
        }

    eval_df = held_out_df.filter(F.col("lang").isin(split_model.languages)).withColumn(
        "draw", xxhash64("lang", "text")
    )
    scored_df = map_texts(
        eval_df,
        score_batch,
        "draw long, lang string, length long, entropies array<double>",
    )
    table = scored_df.filter("length > 0").toArrow().sort_by("draw")
    if not len(table):
        return full_model
    entropies = as_matrix(table["entropies"])
    lengths = table["length"].to_numpy()
    label_idx = (
        np.arange(len(table)),
        pc.index_in(table["lang"], pa.array(split_model.languages)).to_numpy(),
    )
    medians = {
        split_model.languages[i]: np.median(entropies[label_idx][label_idx[1] == i])
        for i in set(label_idx[1])
    }

    def with_baselines(model: LanguageModel) -> LanguageModel:
        return replace(
            model,
            typical=np.array(
                [medians.get(name, max(medians.values())) for name in model.languages]
            ),
        )

    def log_loss(sharpness: float) -> float:
        return -np.log(
            replace(split_model, sharpness=sharpness).posteriors(entropies, lengths)[
                label_idx
            ]
            + 1e-9
        ).mean()

    limit = np.quantile(
        with_baselines(split_model).excess(entropies, lengths),
        1 - false_rejection_rate,
        method="higher",
    )
    return replace(
        with_baselines(full_model),
        limit=limit,
        sharpness=min(SHARPNESS_GRID, key=log_loss),
    )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train one model per ``lang``. Rows with a null ``lang`` or without letters contribute no n-grams."""
    labelled_df = select_texts(docs, F.col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    with scratch_tables(docs.sparkSession, "language-id") as store:
        is_held_out = (uniform("text") < CALIBRATION_FRACTION).alias("held_out")
        sample_df = store(
            _sample_per_language(labelled_df, settings.max_documents).select(
                "lang", "text", is_held_out
            )
        )
        ngrams_per_language = settings.max_ngrams // max(
            sample_df.select("lang").distinct().count(), 1
        )
        rank = row_number().over(
            Window.partitionBy("lang").orderBy(desc("whole"), "gram")
        )
        ranked_df = _count_ngrams(sample_df, settings.order).withColumn("place", rank)
        counts = ranked_df.filter(F.col("place") <= ngrams_per_language).toArrow()
        full_model, split_model = (
            _build_uncalibrated_model(counts, col, settings.order)
            for col in ("whole", "part")
        )
        return _calibrated(
            full_model,
            split_model,
            sample_df.filter("held_out"),
            settings.false_rejections,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text against every language's model, without a shuffle.

    Returns ``doc_id``, ``best_lang`` (ties broken by name), its ``cross_entropy`` in bits per character, ``score``
    (its posterior probability among the known languages), ``rejected`` (true if even the best language fits too
    poorly) and ``lang`` (``und`` if rejected, otherwise ``best_lang``).

    Null texts and texts without letters are rejected with a ``best_lang`` of ``und``, a score of 0 and a null
    cross-entropy, as is every text if the model has no languages. Duplicate rows and null ids are preserved. Other
    columns are ignored, and empty input produces empty output.
    """

    def identify_batch(batch: pa.RecordBatch) -> dict:
        ngrams = CharacterNgrams.of(batch["text"], model.order)
        entropies = compute_cross_entropies(model.models, ngrams)
        lengths = np.diff(ngrams.offsets)
        labels = pa.array([UNDETERMINED, *model.languages])
        return {
            "doc_id": batch["doc_id"],
            "best_lang": labels.take((entropies.argmin(axis=1) + 1) * (lengths > 0)),
            "cross_entropy": pa.array(entropies.min(axis=1), mask=lengths == 0),
            "score": model.posteriors(entropies, lengths).max(axis=1) * (lengths > 0),
            "rejected": (model.excess(entropies, lengths) > model.limit)
            | (lengths == 0),
        }

    if model.languages:
        schema = "doc_id long, best_lang string, cross_entropy double, score double, rejected boolean"
        scored_df = map_texts(select_texts(docs), identify_batch, schema)
    else:
        default_exprs = (
            f"'{UNDETERMINED}' best_lang",
            "double(NULL) cross_entropy",
            "0D score",
            "true rejected",
        )
        scored_df = select_texts(docs).selectExpr("doc_id", *default_exprs)
    return scored_df.withColumn(
        "lang", when(F.col("rejected"), UNDETERMINED).otherwise(F.col("best_lang"))
    )
