"""Express multiple fits of a preprocessor as affine transforms of shared base features.

Base features are centred numeric columns and label codes. They expand into *terms*: the numeric values, plus one
indicator per label code value, starting at -1. Scaling is affine in the numeric value and every encoding is linear in
the indicators, so any fold's feature moments can be derived from the term moments, whatever its scaling and encoding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from numbers import Real

import numpy as np
from pyspark.sql import DataFrame

from foldcraft.operators.frames import numeric_columns
from foldcraft.operators.moments import Moments
from foldcraft.operators.preprocessing import PreprocessorModel
from foldcraft.operators.scaling import StandardizerModel
from foldcraft.operators.vocabulary import ColumnDomain, Vocabulary

# At this limit, the cross-product matrix of the terms takes 2 MB per fold.
MAX_TERMS = 512


@dataclass(frozen=True, eq=False)
class Recoding:
    """An affine transform from terms to features: ``(terms - centres) @ factors``."""

    centres: np.ndarray
    factors: np.ndarray

    @classmethod
    def of_number(cls, centre: float = 0.0, std: float = 1.0) -> Recoding:
        return cls(np.array([centre]), np.array([[1 / std]]))

    @classmethod
    def side_by_side(cls, blocks: Sequence[Recoding]) -> Recoding:
        """Combine independent recodings into a single block-diagonal transform."""
        factors = np.zeros(np.sum([block.factors.shape for block in blocks], axis=0))
        row = column = 0
        for block in blocks:
            height, width = block.factors.shape
            factors[row : row + height, column : column + width] = block.factors
            row, column = row + height, column + width
        return cls(np.concatenate([block.centres for block in blocks]), factors)

    def moments_from(self, term_moments: Moments) -> Moments:
        means = (term_moments.means - self.centres) @ self.factors
        return Moments(
            term_moments.count,
            means,
            self.factors.T @ term_moments.products @ self.factors,
        )


def plain_features(
    df: DataFrame, models: Sequence[PreprocessorModel]
) -> PreprocessorModel | None:
    """Return a model for the base features shared by ``models``, or ``None`` if recoding is unsupported or too costly.

    Recoding is skipped if a scaled column may have missing values, since these represent a different mean in each
    model, or if cardinality is so high that the terms need more cross-products than all models' features combined.
    """
    first_model = models[0]
    numeric_cols = numeric_columns(df)
    imputed_cols = {
        name
        for name, value in first_model.fill.items()
        if isinstance(value, Real) and math.isfinite(value)
    }
    if not imputed_cols.intersection(numeric_cols).issuperset(
        first_model.scaler.scales
    ):
        return None
    vocabularies = [model.encoder.vocabulary for model in models]
    if any(
        domain.levels is None
        for vocabulary in vocabularies
        for domain in vocabulary.domains
    ):
        return None

    encodings = {
        name: "ordinal" if encoding == "ordinal" else "label"
        for name, encoding in first_model.encoder.kinds.items()
    }
    domains = [
        (
            domain
            if encodings[domain.column] == "ordinal"
            else _with_all_levels(domain, vocabularies)
        )
        for domain in vocabularies[0].domains
    ]
    centring_scaler = StandardizerModel(
        {
            name: [mean or 0.0, 1.0]
            for name, (mean, _) in first_model.scaler.scales.items()
        }
    )
    base_model = replace(
        first_model,
        scaler=centring_scaler,
        encoder=replace(
            first_model.encoder, vocabulary=Vocabulary(domains), kinds=encodings
        ),
    )
    n_terms = len(base_model.feature_names()) + sum(
        feature.level_count for feature in base_model.encoder.features()
    )
    n_products = sum(len(model.feature_names()) ** 2 for model in models)
    return base_model if 0 < n_terms <= MAX_TERMS and n_terms**2 <= n_products else None


def _with_all_levels(
    domain: ColumnDomain, vocabularies: Sequence[Vocabulary]
) -> ColumnDomain:
    levels = list(
        dict.fromkeys(
            level
            for vocabulary in vocabularies
            for level in vocabulary.domain_of(domain.column).levels
        )
    )
    return ColumnDomain(domain.column, domain.numeric, len(levels), levels=levels)


def build_recoding(model: PreprocessorModel, base_model: PreprocessorModel) -> Recoding:
    """Build the transform from the terms of ``base_model`` (see :func:`plain_features`) to ``model``'s features."""
    numeric_recodings = {
        name: Recoding.of_number((mean or 0.0) - base_model.scaler.scales[name][0], std)
        for name, (mean, std) in model.scaler.scales.items()
    }
    numeric_recodings |= dict.fromkeys(model.unscaled, Recoding.of_number())
    blocks = list(numeric_recodings.values())
    sort_keys = [-1] * len(numeric_recodings)
    for name, encoding in base_model.encoder.kinds.items():
        levels = [None, *base_model.encoder.vocabulary.domain_of(name).levels]
        encoding_matrix = (
            np.eye(1)
            if encoding == "ordinal"
            else np.array(model.encoder.values_of(name, levels))
        )
        blocks.append(Recoding(np.zeros(len(encoding_matrix)), encoding_matrix))
        sort_keys += [list(model.encoder.kinds).index(name)] * encoding_matrix.shape[1]
    recoding = Recoding.side_by_side(blocks)
    # Match the model's feature order: it sorts columns by encoding type, which depends on the levels seen during fit.
    return replace(
        recoding, factors=recoding.factors[:, np.argsort(sort_keys, kind="stable")]
    )
