"""The levels of categorical columns and their integer codes.

Low-cardinality columns are encoded with a lookup inlined in the query plan. Larger vocabularies stay in a table
that is indexed in parallel and joined back, so they can grow with the data (e.g. a column of seller ids).

All columns share one table, in which a level is keyed by its column's ``slot`` and a ``number`` or ``text`` value.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.types import NumericType, StructField

from foldcraft.functions.sqltext import array_expr, literal, quoted, stack_expr
from foldcraft.functions.values import MISSING_NUMBER, level, index_in_levels
from foldcraft.operators.frames import union_all
from foldcraft.operators.lookup import (
    MAX_SALTS,
    ROW_OVERHEAD_BYTES,
    should_broadcast,
    lookup_join,
)
from foldcraft.operators.ordering import RowOrder
from foldcraft.runtime import materialize, materialized

MAX_INLINE_LEVELS = 256
MAX_INLINE_BYTES = 64 << 10
LEVEL_KEY = ("slot", "number", "text")
SORTED_ORDER = "struct(number, text)"
FIRST_SEEN = "first_seen"


@dataclass(frozen=True)
class ColumnDomain:
    """Metadata for one categorical column. ``levels`` is in code order, or None if the levels are in the table.

    In the latter case, ``frequent`` holds the hashes of the skewed levels that need salting in a join.
    """

    column: str
    numeric: bool
    size: int
    n_bytes: int = 0
    levels: Sequence | None = None
    frequent: Sequence[int] = ()

    @property
    def carrier(self) -> str:
        return "number" if self.numeric else "text"

    @property
    def is_small(self) -> bool:
        return self.size <= MAX_INLINE_LEVELS and self.n_bytes <= MAX_INLINE_BYTES

    def level_in(self, df: DataFrame) -> str:
        """Return a SQL expression for the column's level, or the constant -9999999 if ``df`` lacks the column."""
        if self.column not in df.columns:
            return literal(MISSING_NUMBER if self.numeric else str(MISSING_NUMBER))
        return level(self.column, df.schema[self.column].dataType, self.numeric)


def unpivot_levels(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Unpivot ``columns`` to one row per input cell, with its level key and the ``extra_exprs``."""
    rows = []
    for slot, name in enumerate(columns):
        data_type = df.schema[name].dataType
        value = level(name, data_type)
        rows.append(
            (str(slot), value, "''")
            if isinstance(data_type, NumericType)
            else (str(slot), "0L", value)
        )
    return df.selectExpr(stack_expr(rows, LEVEL_KEY), *extra_exprs)


def find_levels(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    per: Sequence[str] = (),
    sources: int = 0,
) -> DataFrame:
    """Compute each level's ``count`` in a single pass, grouped by ``per`` and possibly by leading ordering columns.

    If ``order_by`` is given, ``first_seen`` holds the sort key of the level's first occurrence. If there are two
    ordering columns and the first is a zero-based source index, pass the number of ``sources`` to avoid grouping by it.
    """
    if not order_by:
        return unpivot_levels(df, columns, *per).groupBy(*LEVEL_KEY, *per).count()
    *leading_keys, last_key = aliases = [f"order{i}" for i in range(len(order_by))]
    long_df = unpivot_levels(
        df,
        columns,
        *per,
        *(f"{quoted(name)} AS {alias}" for name, alias in zip(order_by, aliases)),
    )
    # min() over a struct forces a sort-based aggregation, so only take a scalar minimum over the unpivoted rows.
    if sources:
        (source_col,) = leading_keys
        source_mins = array_expr(
            f"min({last_key}) FILTER (WHERE {source_col} = {i})" for i in range(sources)
        )
        first_seen = expr(
            f"struct(min({source_col}) AS {source_col}, {source_mins}[min({source_col})] AS {last_key})"
        )
        return long_df.groupBy(*LEVEL_KEY, *per).agg(
            count("*").alias("count"), first_seen.alias(FIRST_SEEN)
        )
    counts_df = long_df.groupBy(*LEVEL_KEY, *per, *leading_keys).agg(
        F.min(last_key).alias(last_key), count("*").alias("count")
    )
    first_seen = struct(*aliases) if leading_keys else col(last_key)
    return counts_df.select(
        *LEVEL_KEY, *per, *leading_keys, "count", first_seen.alias(FIRST_SEEN)
    )


def _merge_partial_levels(found: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per level, shuffling only if there are extra grouping columns."""
    if set(found.columns) <= {*LEVEL_KEY, "count", FIRST_SEEN}:
        return found
    first_seen = (
        [F.min(FIRST_SEEN).alias(FIRST_SEEN)] if FIRST_SEEN in found.columns else []
    )
    return found.groupBy(*LEVEL_KEY).agg(F.sum("count").alias("count"), *first_seen)


def _filter_by_slots(levels: DataFrame, slots: Sequence[int]) -> DataFrame:
    return levels.filter(f"slot IN ({', '.join(map(str, slots))})")


@dataclass(frozen=True)
class Vocabulary:
    """Map each column's levels to codes 0..K-1. ``table`` holds the levels and ``code`` of the large domains.

    ``joined`` maps columns already looked up by :func:`with_shared_codes` to SQL expressions for their codes.
    """

    domains: Sequence[ColumnDomain]
    table: DataFrame | None = None
    joined: Mapping[str, str] | None = None

    @classmethod
    def of(
        cls,
        found: DataFrame,
        fields: Sequence[StructField],
        by_appearance: Callable[[ColumnDomain], bool],
    ) -> Vocabulary:
        """Assign codes to the output of :func:`find_levels`, in sorted or first-appearance order per domain."""
        with materialized(_merge_partial_levels(found)) as levels:
            domains, n_rows = cls._measure(levels, fields)
            sort_keys = [
                FIRST_SEEN if by_appearance(domain) else SORTED_ORDER
                for domain in domains
            ]
            return cls(
                cls._list_few(levels, domains, sort_keys, n_rows),
                cls._number_large(levels, domains, sort_keys),
            )

    @classmethod
    def of_each(
        cls,
        level_dfs: Sequence[DataFrame],
        fields: Sequence[StructField],
        by_appearance: Callable[[ColumnDomain], bool],
    ) -> list[Vocabulary]:
        """Build one vocabulary per DataFrame in a single :meth:`of` call, giving each its own range of slots."""
        n_fields = len(fields)
        offsets = range(0, len(level_dfs) * n_fields, n_fields)
        found = union_all(
            df.withColumn("slot", col("slot") + offset)
            for df, offset in zip(level_dfs, offsets)
        )
        combined = cls.of(found, list(fields) * len(level_dfs), by_appearance)
        return [combined._slice(offset, offset + n_fields) for offset in offsets]

    def _slice(self, start: int, stop: int) -> Vocabulary:
        domains = self.domains[start:stop]
        if all(domain.is_small for domain in domains):
            return Vocabulary(domains)
        return Vocabulary(
            domains,
            _filter_by_slots(self.table, range(start, stop)).withColumn(
                "slot", col("slot") - start
            ),
        )

    @staticmethod
    def _measure(
        levels: DataFrame, fields: Sequence[StructField]
    ) -> tuple[list[ColumnDomain], list[int]]:
        n_bytes = expr(f"sum(octet_length(text) + {ROW_OVERHEAD_BYTES})")
        stats = (
            levels.groupBy("slot")
            .agg(count("*"), n_bytes, F.sum("count").alias("n_rows"))
            .collect()
        )
        sizes = {row.slot: row[1:3] for row in stats}
        n_rows = {row.slot: row.n_rows for row in stats}
        domains = [
            ColumnDomain(
                field.name,
                isinstance(field.dataType, NumericType),
                *sizes.get(slot, (0, 0)),
            )
            for slot, field in enumerate(fields)
        ]
        return domains, [n_rows.get(slot, 0) for slot in range(len(fields))]

    @staticmethod
    def _list_few(
        levels: DataFrame,
        domains: Sequence[ColumnDomain],
        sort_keys: Sequence[str],
        n_rows: list[int],
    ) -> list[ColumnDomain]:
        """Collect all levels of the small domains, and the skewed levels (at most ``MAX_SALTS``) of each large one."""
        is_small = col("slot").isin(
            [slot for slot, domain in enumerate(domains) if domain.is_small]
        )
        selected_df = levels.filter(
            is_small | expr(f"count >= {literal(n_rows)}[slot] / {MAX_SALTS}")
        )
        rows = selected_df.selectExpr(
            "*", "xxhash64(number) AS number_hash", "xxhash64(text) AS text_hash"
        ).collect()
        updated_domains = []
        for slot, domain in enumerate(domains):
            slot_rows, value_col = [
                row for row in rows if row.slot == slot
            ], domain.carrier
            if domain.is_small:
                sort_col = FIRST_SEEN if sort_keys[slot] == FIRST_SEEN else value_col
                sorted_pairs = sorted(
                    (row[sort_col], row[value_col]) for row in slot_rows
                )
                updated_domains.append(
                    replace(domain, levels=[value for _, value in sorted_pairs])
                )
            else:
                updated_domains.append(
                    replace(
                        domain,
                        frequent=sorted(row[f"{value_col}_hash"] for row in slot_rows),
                    )
                )
        return updated_domains

    @staticmethod
    def _number_large(
        levels: DataFrame, domains: Sequence[ColumnDomain], sort_keys: Sequence[str]
    ) -> DataFrame | None:
        tables = []
        for sort_key in (FIRST_SEEN, SORTED_ORDER):
            slots = [
                slot
                for slot, domain in enumerate(domains)
                if sort_keys[slot] == sort_key and not domain.is_small
            ]
            if slots:
                n_levels = sum(domains[slot].size for slot in slots)
                tables.append(
                    RowOrder(
                        _filter_by_slots(levels, slots), sort_key, "slot", n_levels
                    ).numbered("code")
                )
        return (
            materialize(union_all(tables).select(*LEVEL_KEY, "code"))
            if tables
            else None
        )

    def slot_of(self, column: str) -> int:
        return [domain.column for domain in self.domains].index(column)

    def domain_of(self, column: str) -> ColumnDomain:
        return self.domains[self.slot_of(column)]

    def code_column(self, column: str) -> str:
        return f"_code{self.slot_of(column)}"

    def level_column(self, column: str) -> str:
        return f"_level{self.slot_of(column)}"

    def codes_of(self, column: str) -> DataFrame:
        """Return the ``level`` to ``code`` lookup for a column whose levels are stored in the table."""
        rows = _filter_by_slots(self.table, [self.slot_of(column)])
        return rows.selectExpr(f"{self.domain_of(column).carrier} AS level", "code")

    def _shuffles_rows(self, domain: ColumnDomain) -> bool:
        return (
            domain.levels is None
            and domain.column not in (self.joined or ())
            and not should_broadcast(domain.n_bytes)
        )

    def with_codes(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add each column's :meth:`level_column` and :meth:`code_column`; unseen levels get code -1.

        Shuffle joins run last, so that the other columns are shuffled as integer codes rather than strings.
        """
        if missing_cols := ", ".join(
            domain.column for domain in self.domains if domain.column not in df.columns
        ):
            warnings.warn(
                f"Absent categorical columns are taken as {MISSING_NUMBER}: {missing_cols}",
                stacklevel=2,
            )
        encoded_df = df.selectExpr(
            "*",
            *(
                f"{d.level_in(df)} AS {self.level_column(d.column)}"
                for d in self.domains
            ),
        )
        code_exprs = []
        for domain in sorted(self.domains, key=self._shuffles_rows):
            if self._shuffles_rows(domain):
                encoded_df = encoded_df.selectExpr("*", *code_exprs)
                code_exprs = []
            level_col = self.level_column(domain.column)
            code_col = self.code_column(domain.column)
            if domain.levels is not None:
                code_exprs.append(
                    f"{index_in_levels(level_col, domain.levels)} AS {code_col}"
                )
            elif domain.column in (self.joined or ()):
                code_exprs.append(
                    f"coalesce({self.joined[domain.column]}, -1L) AS {code_col}"
                )
            else:
                lookup_df = self.codes_of(domain.column).toDF(
                    level_col, f"{code_col}_found"
                )
                encoded_df = lookup_join(
                    encoded_df,
                    lookup_df,
                    level_col,
                    id_col,
                    domain.n_bytes,
                    domain.frequent,
                )
                code_exprs.append(f"coalesce({code_col}_found, -1L) AS {code_col}")
        return encoded_df.selectExpr("*", *code_exprs)


def with_shared_codes(
    df: DataFrame,
    vocabularies: Sequence[Vocabulary],
    columns: Collection[str],
    id_col: str,
) -> tuple[DataFrame, list[Vocabulary]]:
    """Look up the codes from all vocabularies with a single join for each large domain in ``columns``.

    Returns the joined DataFrame, and vocabularies that read their codes from it instead of joining again.
    """
    domains_by_column: dict[tuple[str, bool], dict[int, ColumnDomain]] = defaultdict(
        dict
    )
    for vocab_idx, vocabulary in enumerate(vocabularies):
        for domain in vocabulary.domains:
            if domain.levels is None and domain.column in columns:
                domains_by_column[domain.column, domain.numeric][vocab_idx] = domain
    code_exprs = [{} for _ in vocabularies]
    for slot, ((column, _), domains) in enumerate(domains_by_column.items()):
        codes_df = union_all(
            vocabularies[i].codes_of(column).selectExpr("*", f"{i} AS n")
            for i in domains
        )
        codes_array = array_expr(f"max(IF(n = {i}, code, NULL))" for i in domains)
        lookup_df = codes_df.groupBy(col("level").alias("_level")).agg(
            expr(f"{codes_array} AS _shared{slot}")
        )
        skewed_hashes = sorted(
            set().union(*(domain.frequent for domain in domains.values()))
        )
        keyed_df = df.selectExpr("*", f"{domains[min(domains)].level_in(df)} AS _level")
        df = lookup_join(
            keyed_df, lookup_df, "_level", id_col, frequent=skewed_hashes
        ).drop("_level")
        for position, vocab_idx in enumerate(domains):
            code_exprs[vocab_idx][column] = f"_shared{slot}[{position}]"
    return df, [
        replace(vocabulary, joined=exprs)
        for vocabulary, exprs in zip(vocabularies, code_exprs)
    ]
