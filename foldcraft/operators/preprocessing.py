"""End-to-end preprocessing from raw columns to numeric features: imputation, binning, scaling and encoding."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from foldcraft.functions.sqltext import literal, quoted, stack_expr
from foldcraft.functions.values import number
from foldcraft.operators.cleaning import LabelledBins, apply_bins, fill_missing
from foldcraft.operators.encoding import (
    CategoricalEncoder,
    EncoderModel,
    Feature,
    select_features,
)
from foldcraft.operators.frames import (
    FEATURES_COL,
    feature_array,
    feature_columns,
    string_columns,
)
from foldcraft.operators.scaling import Standardizer, StandardizerModel
from foldcraft.operators.vocabulary import with_shared_codes
from foldcraft.runtime import map_concurrently
from foldcraft.stages import FittedStage, Stage

NUMERIC_PREFIX = "numeric__"
CATEGORICAL_PREFIX = "categorical__"


@dataclass(eq=False)
class Preprocessor(Stage):
    """Imputes and bins columns, then fits scaling and encoding. Unlisted columns produce no features.

    Attributes:
        scaled: numeric columns to standardise.
        unscaled: numeric columns to pass through without scaling.
        encoder: the categorical encoder; it may reference the ``<column>_binned`` outputs of ``bins``.
        fill: constant fill value for missing values, by column.
        bins: labelled bins by column; the binned output replaces the source column.
    """

    scaled: Sequence[str] = ()
    unscaled: Sequence[str] = ()
    encoder: CategoricalEncoder = field(default_factory=CategoricalEncoder)
    fill: Mapping[str, object] = field(default_factory=dict)
    bins: Mapping[str, LabelledBins] = field(default_factory=dict)

    @classmethod
    def for_table(
        cls,
        df: DataFrame,
        exclude: Collection[str],
        encoding: str = "auto",
        scale: bool = True,
        categories: Collection[str] = (),
        **encoder_settings,
    ) -> Preprocessor:
        """Build a preprocessor for all non-excluded columns, treating strings and ``categories`` as categorical."""
        feature_cols = feature_columns(df, exclude)
        string_cols = string_columns(df)
        categorical_cols = [
            name for name in feature_cols if name in string_cols or name in categories
        ]
        numeric_cols = [name for name in feature_cols if name not in categorical_cols]
        encoder = CategoricalEncoder.in_mode(
            encoding, categorical_cols, **encoder_settings
        )
        return (
            cls(scaled=numeric_cols, encoder=encoder)
            if scale
            else cls(unscaled=numeric_cols, encoder=encoder)
        )

    @classmethod
    def described(
        cls,
        scaled: Sequence[str] = (),
        unscaled: Sequence[str] = (),
        fill: Mapping[str, object] | None = None,
        bins: Mapping[str, Mapping] | None = None,
        **encoder_settings,
    ) -> Preprocessor:
        """Build a preprocessor from JSON-style config, with each bin spec and the encoder given as field values."""
        bin_specs = {
            column: LabelledBins(**spec) for column, spec in (bins or {}).items()
        }
        return cls(
            scaled,
            unscaled,
            CategoricalEncoder(**encoder_settings),
            fill or {},
            bin_specs,
        )

    def _learn(
        self, df: DataFrame, fit_fn: Callable[[Stage, DataFrame], list]
    ) -> list[PreprocessorModel]:
        cleaned_df = apply_bins(fill_missing(df, self.fill), self.bins)
        stages = [Standardizer(self.scaled), self.encoder]
        scalers, encoders = map_concurrently(
            df.sparkSession, lambda stage: fit_fn(stage, cleaned_df), stages
        )
        used_cols = {*self.scaled, *self.unscaled, *self.encoder.columns}
        unused_cols = [name for name in cleaned_df.columns if name not in used_cols]
        return [
            PreprocessorModel(
                scaler,
                list(self.unscaled),
                encoder,
                dict(self.fill),
                dict(self.bins),
                unused_cols,
            )
            for scaler, encoder in zip(scalers, encoders)
        ]

    def _fit(self, dataset: DataFrame) -> PreprocessorModel:
        return self._learn(dataset, lambda stage, cleaned_df: [stage.fit(cleaned_df)])[
            0
        ]

    def fit_per_fold(
        self, folded_df: DataFrame, folds: Sequence[int]
    ) -> list[PreprocessorModel]:
        return self._learn(
            folded_df, lambda stage, cleaned_df: stage.fit_per_fold(cleaned_df, folds)
        )

    def fit_per_limit(
        self, folded_df: DataFrame, folds: Sequence[int], limits: Collection[int]
    ) -> dict[int, list[PreprocessorModel]]:
        """Run :meth:`fit_per_fold` for each ``max_one_hot`` limit, reusing fits from lower limits where possible."""
        models_by_limit, models = {}, []
        for limit in sorted(limits):
            encoder = self.encoder.with_settings(max_one_hot=limit)
            adapted_encoders = [encoder.adapt(model.encoder) for model in models]
            if adapted_encoders and None not in adapted_encoders:
                models = [
                    replace(model, encoder=encoder_model)
                    for model, encoder_model in zip(models, adapted_encoders)
                ]
            else:
                models = self.with_settings(encoder=encoder).fit_per_fold(
                    folded_df, folds
                )
            models_by_limit[limit] = models
        return models_by_limit


@dataclass(eq=False)
class PreprocessorModel(FittedStage):
    """A fitted preprocessor that produces the same features, in the same order, for any input DataFrame.

    ``unused`` lists the training columns that contribute to no feature. ``kept`` holds the indices of the
    features retained by subsequent feature selection.
    """

    scaler: StandardizerModel
    unscaled: Sequence[str]
    encoder: EncoderModel
    fill: Mapping[str, object]
    bins: Mapping[str, LabelledBins]
    unused: Sequence[str]
    kept: Sequence[int] | None = None

    def _numeric_features(self) -> list[Feature]:
        exprs = {name: self.scaler.scaled(name) for name in self.scaler.scales}
        exprs |= {name: number(name) for name in self.unscaled}
        return [Feature(NUMERIC_PREFIX + name, sql) for name, sql in exprs.items()]

    def _features(self) -> list[Feature]:
        encoded_features = [
            feature._replace(name=CATEGORICAL_PREFIX + feature.name)
            for feature in self.encoder.features()
        ]
        features = self._numeric_features() + encoded_features
        return features if self.kept is None else [features[i] for i in self.kept]

    @property
    def input_columns(self) -> set[str]:
        return {*self.scaler.scales, *self.unscaled, *self.encoder.kinds, *self.bins}

    def feature_names(self) -> list[str]:
        return [feature.name for feature in self._features()]

    def keeping(self, indices: Sequence[int]) -> PreprocessorModel:
        """Return a copy of this model that outputs only the features at ``indices``."""
        return replace(
            self, kept=[i if self.kept is None else self.kept[i] for i in indices]
        )

    def _inputs(self, df: DataFrame) -> DataFrame:
        """Impute, bin and add category codes. Missing numeric columns are added as nulls, with a warning."""
        missing_cols = [
            name
            for name in (*self.scaler.scales, *self.unscaled)
            if name not in df.columns
        ]
        if missing_cols:
            warnings.warn(
                f"Absent numeric columns are taken as missing: {', '.join(missing_cols)}",
                stacklevel=3,
            )
            df = df.selectExpr(
                "*", *(f"double(NULL) AS {quoted(name)}" for name in missing_cols)
            )
        return self.encoder.with_codes(
            apply_bins(fill_missing(df, self.fill), self.bins)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Add the ``features`` array column used by estimators, leaving all other columns unchanged."""
        dataset = dataset.drop(FEATURES_COL)
        modified_cols = [
            name for name in dataset.columns if name in self.fill or name in self.bins
        ]
        raw_aliases = {name: f"_raw{i}" for i, name in enumerate(modified_cols)}
        prepared_df = self._inputs(
            dataset.selectExpr(
                "*",
                *(f"{quoted(name)} AS {alias}" for name, alias in raw_aliases.items()),
            )
        )
        features = self._features()
        features_col = feature_array(
            [feature.sql for feature in features],
            [feature.level_count for feature in features],
        )
        select_exprs = {name: quoted(name) for name in dataset.columns}
        select_exprs |= {
            name: f"{alias} AS {quoted(name)}" for name, alias in raw_aliases.items()
        }
        return prepared_df.select("*", features_col).selectExpr(
            *select_exprs.values(), FEATURES_COL
        )

    def to_columns(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return the ``keep`` columns plus one column per feature, or the cleaned input if there are no features."""
        features = self._features()
        if not features:
            return self._inputs(df)
        return select_features(
            self._inputs(df), [Feature(name, quoted(name)) for name in keep] + features
        )

    def to_entries(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """Return features in long format, as ``feature`` and ``feature_value`` columns.

        Zero-valued one-hot indicators are omitted, so this scales to any number of features.
        """
        vocabulary = self.encoder.vocabulary
        entries = [(literal(name), sql) for name, sql, _ in self._numeric_features()]
        for column, encoding in self.encoder.kinds.items():
            if encoding == "one_hot":
                name = f"concat({literal(f'{CATEGORICAL_PREFIX}{column}_')}, string({vocabulary.level_column(column)}))"
                entries.append(
                    (f"IF({vocabulary.code_column(column)} < 0, NULL, {name})", "1D")
                )
            else:
                features = self.encoder.features_of(column)
                entries += [
                    (literal(CATEGORICAL_PREFIX + name), f"double({sql})")
                    for name, sql, _ in features
                ]
        long_df = self._inputs(df).selectExpr(
            *map(quoted, keep), stack_expr(entries, ("feature", "feature_value"))
        )
        return long_df.filter(
            long_df.feature.isNotNull()
            if self.kept is None
            else long_df.feature.isin(self.feature_names())
        )


def share_code_lookups(
    df: DataFrame,
    models: Sequence[PreprocessorModel],
    id_col: str,
    subset: Collection[str] | None = None,
) -> tuple[DataFrame, list[PreprocessorModel]]:
    """Join category codes once per high-cardinality column, optionally limited to the columns in ``subset``.

    Return the joined DataFrame and copies of the models that read their codes from it.
    """
    imputed_cols = set().union(*(model.fill for model in models))
    shared_cols = (
        set().union(*(model.input_columns for model in models if not model.bins))
        - imputed_cols
    )
    shared_cols = shared_cols if subset is None else shared_cols.intersection(subset)
    df, vocabularies = with_shared_codes(
        df, [model.encoder.vocabulary for model in models], shared_cols, id_col
    )
    encoders = (
        replace(model.encoder, vocabulary=vocabulary)
        for model, vocabulary in zip(models, vocabularies)
    )
    return df, [
        replace(model, encoder=encoder) for model, encoder in zip(models, encoders)
    ]
