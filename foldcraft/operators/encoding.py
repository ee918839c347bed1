"""Label, ordinal, one-hot and binary encoding of categorical columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldcraft.functions.sqltext import (
    array_expr,
    literal,
    quoted,
    split_codegen_exprs,
    deduplicate_column_names,
)
from foldcraft.operators.folds import FOLD_COL, split_fold
from foldcraft.operators.frames import (
    ORIGIN_INDEX_COL,
    union_sources,
    union_all,
    filter_by_source,
)
from foldcraft.operators.vocabulary import (
    ColumnDomain,
    Vocabulary,
    find_levels,
    unpivot_levels,
)
from foldcraft.runtime import materialized, create_summary_df
from foldcraft.stages import FittedStage, Stage

MODES = ("label", "one_hot", "binary", "auto")
# Above this cardinality, a column's one-hot indicators are only available in sparse form.
MAX_INDICATOR_COLUMNS = 4096


class Feature(NamedTuple):
    """A numeric output column: its name, SQL expression and, if label-encoded, its number of levels."""

    name: str
    sql: str
    level_count: int = 0


def select_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Select one column per feature. Names that differ only by case get a suffix, as Spark is case-insensitive."""
    names = deduplicate_column_names(feature.name for feature in features)
    exprs = split_codegen_exprs([feature.sql for feature in features])
    return df.selectExpr(*(f"{expr} AS _{i}" for i, expr in enumerate(exprs))).toDF(
        *names
    )


def encoding_plan(
    df: DataFrame, columns: Sequence[str], max_one_hot: int = 5
) -> DataFrame:
    """Return each column's exact cardinality, the encoding ``auto`` would choose, and the resulting output width."""
    cardinalities = Counter(
        dict(unpivot_levels(df, columns).distinct().groupBy("slot").count().collect())
    )
    rows = [
        (
            (name, size, "one_hot", size)
            if size <= max_one_hot
            else (name, size, "binary", size.bit_length())
        )
        for name, size in (
            (name, cardinalities[slot]) for slot, name in enumerate(columns)
        )
    ]
    return create_summary_df(
        df.sparkSession,
        rows,
        "column_name string, n_levels bigint, encoding_kind string, width int",
    )


@dataclass(eq=False)
class CategoricalEncoder(Stage):
    """Fits an encoding per column. Missing values form a separate level and numeric values are truncated.

    Attributes:
        label: columns replaced with their 0-based index in the sorted levels; unseen levels map to -1.
        ordinal: columns replaced with their index in a user-defined list of levels; other values map to -1.
        one_hot: columns expanded into one 0/1 column ``<column>_<level>`` per sorted level.
        binary: columns whose levels are numbered from 1 by first appearance and expanded into bit columns
            ``<column>_0``, ``<column>_1``, ..., most significant first. Unseen levels map to all zeros, as with
            ``one_hot``.
        auto: columns encoded as ``one_hot`` up to ``max_one_hot`` levels, and as ``binary`` otherwise.
        appearance_order: the sort columns that define first appearance; defaults to the id column.
        label_by_appearance: also index the ``label`` levels by first appearance instead of in sorted order.
        sources: the number of unioned tables, if ``appearance_order`` consists of the 0-based source index and one
            other column. Setting it avoids a shuffle of the levels.
    """

    label: Sequence[str] = ()
    ordinal: Mapping[str, Sequence] = field(default_factory=dict)
    one_hot: Sequence[str] = ()
    binary: Sequence[str] = ()
    auto: Sequence[str] = ()
    max_one_hot: int = 5
    appearance_order: Sequence[str] = ()
    label_by_appearance: bool = False
    id_col: str = "id"
    sources: int = 0

    def __post_init__(self) -> None:
        super().__post_init__()
        if duplicates := [
            name for name, count in Counter(self.columns).items() if count > 1
        ]:
            raise ValueError(
                f"Columns can have only one encoding: {', '.join(duplicates)}"
            )

    @classmethod
    def in_mode(
        cls, mode: str, columns: Sequence[str], **settings
    ) -> CategoricalEncoder:
        """Create an encoder that applies the same ``mode``, one of ``MODES``, to all columns."""
        if mode not in MODES:
            raise ValueError(
                f"Unknown encoding mode {mode!r}; choose from {', '.join(MODES)}."
            )
        return cls(**{mode: list(columns)}, **settings)

    @property
    def columns(self) -> list[str]:
        return [*self.label, *self.ordinal, *self.one_hot, *self.binary, *self.auto]

    @property
    def _learned(self) -> list[str]:
        return [name for name in self.columns if name not in self.ordinal]

    def _is_binary(self, domain: ColumnDomain) -> bool:
        return domain.column in self.binary or (
            domain.column in self.auto and domain.size > self.max_one_hot
        )

    def _by_appearance(self, domain: ColumnDomain) -> bool:
        return self._is_binary(domain) or (
            domain.column in self.label and self.label_by_appearance
        )

    def _find_levels(self, df: DataFrame, *group_cols: str) -> DataFrame:
        needs_order = self.binary or self.auto or self.label_by_appearance
        order_by = (self.appearance_order or [self.id_col]) if needs_order else ()
        return find_levels(df, self._learned, order_by, group_cols, self.sources)

    def _models(self, df: DataFrame, levels: Sequence[DataFrame]) -> list[EncoderModel]:
        fields = [df.schema[name] for name in self._learned]
        return [
            self._model(vocabulary)
            for vocabulary in Vocabulary.of_each(levels, fields, self._by_appearance)
        ]

    def _fit(self, dataset: DataFrame) -> EncoderModel:
        return (
            self._models(dataset, [self._find_levels(dataset)])[0]
            if self._learned
            else self._model(Vocabulary([]))
        )

    def fit_per_fold(
        self, folded_df: DataFrame, folds: Sequence[int]
    ) -> list[EncoderModel]:
        if not (self._learned and folds):
            return super().fit_per_fold(folded_df, folds)
        with materialized(self._find_levels(folded_df, FOLD_COL)) as levels_df:
            return self._models(
                folded_df, [split_fold(levels_df, fold)[0] for fold in folds]
            )

    def adapt(self, model: EncoderModel) -> EncoderModel | None:
        """Derive this encoder's model, without refitting, from one fitted with a lower ``max_one_hot``.

        All other settings must match. Columns that switch to one-hot only need their levels sorted.
        Return ``None`` if those levels are stored in a lookup table.
        """
        domains = []
        for domain in map(model.vocabulary.domain_of, self._learned):
            if model.kinds[domain.column] == "binary" and not self._is_binary(domain):
                if domain.levels is None:
                    return None
                domain = replace(domain, levels=sorted(domain.levels))
            domains.append(domain)
        return self._model(replace(model.vocabulary, domains=domains))

    def _model(self, vocabulary: Vocabulary) -> EncoderModel:
        ordinal_domains = [
            ColumnDomain(
                name,
                all(isinstance(level, int) for level in levels),
                len(levels),
                levels=list(levels),
            )
            for name, levels in self.ordinal.items()
        ]
        auto_binary = [
            name for name in self.auto if self._is_binary(vocabulary.domain_of(name))
        ]
        kinds = {
            **dict.fromkeys(self.label, "label"),
            **dict.fromkeys(self.ordinal, "ordinal"),
            **dict.fromkeys(self.one_hot, "one_hot"),
            **dict.fromkeys(self.binary, "binary"),
            **dict.fromkeys(
                (name for name in self.auto if name not in auto_binary), "one_hot"
            ),
            **dict.fromkeys(auto_binary, "binary"),
        }
        return EncoderModel(
            replace(vocabulary, domains=[*vocabulary.domains, *ordinal_domains]),
            kinds,
            self.id_col,
        )


@dataclass(eq=False)
class EncoderModel(FittedStage):
    """Fitted categorical encoder. ``kinds`` maps each column to its encoding, in output feature order."""

    vocabulary: Vocabulary
    kinds: Mapping[str, str]
    id_col: str = "id"

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add the intermediate code columns referenced by the SQL expressions from :meth:`features_of`."""
        return self.vocabulary.with_codes(df, self.id_col)

    def features_of(self, column: str) -> list[Feature]:
        domain = self.vocabulary.domain_of(column)
        code = self.vocabulary.code_column(column)
        match self.kinds[column]:
            case "label":
                return [Feature(column, code, domain.size)]
            case "ordinal":
                return [Feature(column, f"int({code})")]
            case "one_hot":
                levels = enumerate(self._indicator_levels(domain))
                return [
                    Feature(f"{column}_{level}", f"int({code} = {i})")
                    for i, level in levels
                ]
            case _:
                bits = enumerate(reversed(range(domain.size.bit_length())))
                return [
                    Feature(f"{column}_{i}", f"int(shiftright({code} + 1, {bit}) & 1)")
                    for i, bit in bits
                ]

    def values_of(self, column: str, levels: Sequence) -> list[list[int]]:
        """Encode ``levels`` locally, matching :meth:`features_of`. The column must not use a lookup table."""
        domain = self.vocabulary.domain_of(column)
        codes = [
            domain.levels.index(level) if level in domain.levels else -1
            for level in levels
        ]
        match self.kinds[column]:
            case "label" | "ordinal":
                return [[code] for code in codes]
            case "one_hot":
                return [[int(code == i) for i in range(domain.size)] for code in codes]
            case _:
                return [
                    [
                        (code + 1) >> bit & 1
                        for bit in reversed(range(domain.size.bit_length()))
                    ]
                    for code in codes
                ]

    def features(self) -> list[Feature]:
        return [
            feature for column in self.kinds for feature in self.features_of(column)
        ]

    def _indicator_levels(self, domain: ColumnDomain) -> Sequence:
        if domain.levels is not None:
            return domain.levels
        if domain.size > MAX_INDICATOR_COLUMNS:
            raise ValueError(
                f"{domain.column} has {domain.size} levels; use sparse_indicators or a binary encoding."
            )
        codes_df = (
            self.vocabulary.codes_of(domain.column).orderBy("code").limit(domain.size)
        )
        return [row.level for row in codes_df.collect()]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Keep passthrough and label-encoded columns in their original order, then append the other features."""
        in_place = [
            name for name in dataset.columns if self.kinds.get(name, "label") == "label"
        ]
        leading = [
            (
                self.features_of(name)[0]
                if name in self.kinds
                else Feature(name, quoted(name))
            )
            for name in in_place
        ]
        trailing = [
            feature
            for name in self.kinds
            if name not in in_place
            for feature in self.features_of(name)
        ]
        return select_features(self.with_codes(dataset), leading + trailing)

    def _indicator_starts(self) -> dict[str, int]:
        columns = [name for name, kind in self.kinds.items() if kind == "one_hot"]
        return dict(
            zip(
                columns,
                accumulate(
                    (self.vocabulary.domain_of(name).size for name in columns),
                    initial=0,
                ),
            )
        )

    @property
    def indicator_count(self) -> int:
        return sum(
            self.vocabulary.domain_of(name).size for name in self._indicator_starts()
        )

    def sparse_indicators(self, df: DataFrame, output: str = "ones") -> DataFrame:
        """Replace the one-hot columns with a sorted array of non-zero indicator indices, for any cardinality."""
        offsets = self._indicator_starts()
        indices = (
            f"int({offset} + nullif({self.vocabulary.code_column(name)}, -1))"
            for name, offset in offsets.items()
        )
        other_cols = (quoted(name) for name in df.columns if name not in offsets)
        return self.with_codes(df).selectExpr(
            *other_cols, f"array_compact({array_expr(indices)}) AS {quoted(output)}"
        )

    def indicator_names(self, spark: SparkSession) -> DataFrame:
        """Return the index (``indicator``) and ``name`` of every indicator :meth:`sparse_indicators` can emit."""
        inline_rows, lookup_dfs = [], []
        for column, offset in self._indicator_starts().items():
            levels = self.vocabulary.domain_of(column).levels
            if levels is None:
                name_sql = f"concat({literal(f'{column}_')}, string(level)) AS name"
                lookup_dfs.append(
                    self.vocabulary.codes_of(column).selectExpr(
                        f"int({offset} + code) AS indicator", name_sql
                    )
                )
            else:
                inline_rows += [
                    (offset + code, f"{column}_{level}")
                    for code, level in enumerate(levels)
                ]
        return union_all(
            [
                create_summary_df(spark, inline_rows, "indicator int, name string"),
                *lookup_dfs,
            ]
        )


class JointEncoding(NamedTuple):
    """A jointly fitted ``encoder``, the encoded union (``stack``), and each encoded table with its own columns."""

    encoder: EncoderModel
    stack: DataFrame
    train: DataFrame
    test: DataFrame


def encode_jointly(
    train: DataFrame,
    test: DataFrame,
    columns: Sequence[str],
    mode: str,
    id_col: str = "id",
) -> JointEncoding:
    """Fit and apply an encoder on the union of ``train`` then ``test``, so that neither has unseen levels."""
    union_df = union_sources({"train": train, "test": test})
    order_by = [ORIGIN_INDEX_COL, id_col]
    encoder = CategoricalEncoder.in_mode(
        mode, columns, appearance_order=order_by, id_col=id_col, sources=2
    )
    model = encoder.fit(union_df)
    encoded_df = model.transform(union_df)
    return JointEncoding(
        model,
        encoded_df,
        filter_by_source(
            encoded_df,
            "train",
            drop=[name for name in test.columns if name not in train.columns],
        ),
        filter_by_source(
            encoded_df,
            "test",
            drop=[name for name in train.columns if name not in test.columns],
        ),
    )
