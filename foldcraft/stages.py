"""Dataclass-based estimator and model base classes, compatible with ``pyspark.ml.Pipeline``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from foldcraft.operators.folds import split_fold
from foldcraft.runtime import map_concurrently


class NotFittedError(RuntimeError):
    """Raised when an operation that requires a fitted stage is called on an unfitted one."""


@dataclass(eq=False)
class Stage(Estimator):
    """Base estimator. Its fields are its settings, and ``fit`` returns a :class:`FittedStage`."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)

    def with_settings(self, **settings) -> Self:
        """Return a copy with the given settings overridden. Raises ``ValueError`` listing any unknown settings."""
        unknown = sorted(set(settings) - {field.name for field in fields(self)})
        if unknown:
            raise ValueError(
                f"{type(self).__name__} has no setting {', '.join(unknown)}"
            )
        return replace(self, **settings)

    def fit_per_fold(
        self, folds_df: DataFrame, folds: Sequence[int]
    ) -> list[FittedStage]:
        """Fit the stage once for each fold in ``folds``, holding out that fold and training on the rest.

        Subclasses override this when they can fit all folds in a single pass over the data.
        """
        return map_concurrently(
            folds_df.sparkSession,
            lambda fold: self.fit(split_fold(folds_df, fold)[0]),
            folds,
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"Fit the {type(self).__name__} first and transform with the result."
        )


@dataclass(eq=False)
class FittedStage(Model):
    """Base fitted model. Its fields hold all the state that ``sources.bundles.save_model`` needs to persist."""

    def __post_init__(self) -> None:
        Model.__init__(self)
