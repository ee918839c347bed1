"""A pipeline of preprocessing, a correlation filter and a learner, fitted and saved as one unit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from foldcraft.models.base import Learner, Predictor
from foldcraft.operators.correlation import non_redundant_indices, strongest_earlier
from foldcraft.operators.frames import FEATURES_COL
from foldcraft.operators.moments import grouped_moments
from foldcraft.operators.preprocessing import (
    Preprocessor,
    PreprocessorModel,
    share_code_lookups,
)
from foldcraft.stages import FittedStage, Stage


def max_prior_correlations(df: DataFrame) -> list[float | None]:
    """Return the maximum absolute correlation of each element of ``features`` with any earlier element."""
    moments = grouped_moments(df, FEATURES_COL)
    if not moments:
        raise ValueError("There are no rows to train on.")
    return strongest_earlier(moments[0].correlations())


@dataclass(eq=False)
class Recipe(Stage):
    """A training pipeline from raw columns to predictions.

    Features whose absolute correlation with an earlier feature exceeds ``max_correlation`` are dropped.
    """

    preprocessor: Preprocessor
    learner: Learner
    max_correlation: float | None = None

    def with_settings(self, **settings) -> Recipe:
        """Return a copy overriding ``max_correlation``, the encoder's ``max_one_hot`` or any learner settings."""
        encoder = self.preprocessor.encoder
        encoder = replace(
            encoder, max_one_hot=settings.pop("max_one_hot", encoder.max_one_hot)
        )
        max_correlation = settings.pop("max_correlation", self.max_correlation)
        learner = self.learner.with_settings(**settings)
        return Recipe(
            replace(self.preprocessor, encoder=encoder), learner, max_correlation
        )

    def _fit(self, dataset: DataFrame) -> ModelBundle:
        feature_model = self.preprocessor.fit(dataset)
        if self.max_correlation is not None:
            correlations = max_prior_correlations(feature_model.transform(dataset))
            feature_model = feature_model.keeping(
                non_redundant_indices(correlations, self.max_correlation)
            )
        return ModelBundle(
            feature_model,
            self.learner.fit(feature_model.transform(dataset)),
            self.learner,
        )


@dataclass(eq=False)
class ModelBundle(FittedStage):
    """Everything needed for scoring: encodings, scaling, feature order and the model, plus its training settings."""

    features: PreprocessorModel
    model: Predictor
    learner: Learner
    notes: Mapping[str, object] = field(default_factory=dict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(self.features.transform(dataset)).drop(FEATURES_COL)


def join_shared_lookups(
    df: DataFrame, bundles: Sequence[ModelBundle]
) -> tuple[DataFrame, list[ModelBundle]]:
    """Join once per high-cardinality column and return the result with bundles that score it without further joins."""
    df, feature_models = share_code_lookups(
        df, [bundle.features for bundle in bundles], bundles[0].learner.id_col
    )
    return df, [
        replace(bundle, features=feature_model)
        for bundle, feature_model in zip(bundles, feature_models)
    ]
