"""Exact row indexes, order statistics and running totals without a single-partition sort.

Rows are range-partitioned by sort key into ranges of about equal size. Each row is ranked within its range,
then offset by the row count of the preceding ranges, so a large group can span many ranges. Range boundaries
come from a bounded sample and only affect load balancing, not results. They are literals in the query plan,
so a task retried after executor loss sees the same rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import IntegralType, NumericType

from foldcraft.functions.sqltext import (
    MAX_CHAINED_CUTS,
    array_expr,
    count_cuts_below,
    literal,
    quoted,
)
from foldcraft.runtime import get_parallelism, create_summary_df

ROWS_PER_RANGE = 500_000
MIN_ROWS_PER_RANGE = 64
MAX_RANGES = 16_384
SAMPLED_KEYS_PER_RANGE = 20
SAMPLE_SEED = 1
NO_GROUP = "0"
# Maximum number of cells, i.e. (group, range) pairs, whose row counts RowOrder collects and later broadcasts.
MAX_CELLS = 500_000


def seeded_hash(id_col: str, seed: int) -> str:
    """Return SQL for a seeded 64-bit hash of the id. Distinct integer ids never collide."""
    return f"xxhash64({literal(seed)}, {quoted(id_col)})"


def _column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _range_count(spark: SparkSession, n_rows: int) -> int:
    ranges_for_parallelism = min(
        2 * get_parallelism(spark), n_rows // MIN_ROWS_PER_RANGE
    )
    return min(
        max(math.ceil(n_rows / ROWS_PER_RANGE), ranges_for_parallelism, 2), MAX_RANGES
    )


def _hash_boundaries(n_ranges: int) -> list[int]:
    """Return evenly spaced range boundaries. Hashes are uniformly distributed, so no sampling is needed."""
    return [(i << 64) // n_ranges - (1 << 63) for i in range(1, n_ranges)]


def _sample_boundaries(keyed_df: DataFrame, n_rows: int | None) -> list:
    n_rows = keyed_df.count() if n_rows is None else n_rows
    n_ranges = _range_count(keyed_df.sparkSession, n_rows)
    sample_size = n_ranges * SAMPLED_KEYS_PER_RANGE
    sample_df = keyed_df.select("_key").sample(
        min(1.0, sample_size / max(n_rows, 1)), seed=SAMPLE_SEED
    )
    keys = [
        row[0] for row in sample_df.orderBy("_key").limit(2 * sample_size).collect()
    ]
    return (
        list(dict.fromkeys(keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)))
        if keys
        else []
    )


def _with_range_id(keyed_df: DataFrame, cuts: Sequence) -> DataFrame:
    """Add ``_range``, an id that is non-decreasing in ``_key`` and increments at each boundary in ``cuts``."""
    if len(cuts) <= MAX_CHAINED_CUTS or not isinstance(
        keyed_df.schema["_key"].dataType, NumericType
    ):
        return keyed_df.selectExpr(
            "*",
            f"coalesce({count_cuts_below('_key', cuts, _column_type(keyed_df, '_key'))}, 0) AS _range",
        )
    # Use MLlib's binary search, which is compiled; the SQL equivalent would be interpreted.
    splits = sorted({-math.inf, *map(float, cuts), math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep"
    )
    return bucketizer.transform(keyed_df).withColumn(
        "_range", F.expr("coalesce(int(_range), 0)")
    )


def _bucket_for_key_sql(
    key: str, key_type: str, bucket_ids: list[int], last_keys: Sequence
) -> str:
    """Return SQL that maps a key to one of ``bucket_ids``, given the last key of each bucket."""
    index_expr = count_cuts_below(key, last_keys[:-1], key_type)
    return (
        index_expr
        if bucket_ids == list(range(len(bucket_ids)))
        else f"int({literal(bucket_ids)}[{index_expr}])"
    )


class _GroupRange(NamedTuple):
    """A (group, range) cell: the position of its first row within the group, and its range id."""

    start: int
    range_number: int


class RowOrder:
    """A distributed ordering of a DataFrame's rows by ``key`` within each ``group``.

    Both are non-null SQL expressions; typical groups are class labels or unpivoted columns. The constructor
    counts rows per range, reading only these two expressions. ``sizes`` maps each group to its row count,
    ordered by the group's minimum key. If ``group`` is omitted, all rows belong to group 0.
    Pass ``n_rows``, the row count or a close upper bound, to avoid an extra scan.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        group: str = NO_GROUP,
        n_rows: int | None = None,
        cuts: Sequence | None = None,
    ) -> None:
        self._key = key
        self._group = group
        self._columns = df.columns
        keyed_df = df.selectExpr("*", f"{group} AS _group", f"{key} AS _key")
        self._ranged, cell_counts = self._count_cells(
            keyed_df, _sample_boundaries(keyed_df, n_rows) if cuts is None else cuts
        )
        self.sizes: dict[Hashable, int] = {}
        self._cells: dict[Hashable, list[_GroupRange]] = defaultdict(list)
        for group_value, range_number, count, _ in sorted(
            cell_counts, key=lambda cell: cell.smallest
        ):
            self._cells[group_value].append(
                _GroupRange(self.sizes.setdefault(group_value, 0), range_number)
            )
            self.sizes[group_value] += count

    @staticmethod
    def _count_cells(keyed_df: DataFrame, cuts: Sequence) -> tuple[DataFrame, list]:
        """Return the DataFrame with range ids and the row count per cell, merging ranges to fit ``MAX_CELLS``."""
        while True:
            ranged_df = _with_range_id(keyed_df, cuts)
            counts_df = ranged_df.groupBy("_group", "_range").agg(
                F.expr("count(*)"), F.expr("min(_key) AS smallest")
            )
            cell_counts = counts_df.limit(MAX_CELLS + 1).collect()
            if len(cell_counts) <= MAX_CELLS:
                return ranged_df, cell_counts
            if not cuts:
                raise ValueError(
                    f"There are more than {MAX_CELLS} groups; bin the values before grouping by them."
                )
            merge_factor = max(
                math.ceil(
                    len({cell[0] for cell in cell_counts}) * (len(cuts) + 1) / MAX_CELLS
                ),
                2,
            )
            cuts = cuts[merge_factor - 1 :: merge_factor]

    @classmethod
    def by_id(
        cls,
        df: DataFrame,
        id_col: str,
        seed: int | None = None,
        group: str = NO_GROUP,
        n_rows: int | None = None,
    ) -> RowOrder:
        """Order rows by ascending id or, given a seed, in a pseudo-random order determined only by the seed and ids."""
        if seed is None:
            return cls(df, quoted(id_col), group, n_rows)
        key = seeded_hash(id_col, seed)
        if not isinstance(df.schema[id_col].dataType, IntegralType):
            return cls(
                df,
                f"named_struct('drawn', {key}, 'id', {quoted(id_col)})",
                group,
                n_rows,
            )
        # The first pass also yields the total row count. A second pass runs only if more ranges are needed.
        n_ranges = min(2 * get_parallelism(df.sparkSession), MAX_RANGES)
        order = cls(df, key, group, cuts=_hash_boundaries(n_ranges))
        required_ranges = _range_count(df.sparkSession, order.n_rows)
        return (
            order
            if required_ranges <= 2 * n_ranges
            else cls(df, key, group, cuts=_hash_boundaries(required_ranges))
        )

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    def _with_cells(self, rows: Sequence[tuple], column_ddl: str) -> DataFrame:
        """Inner-join a per-cell value onto the data. The broadcast lookup table has at most ``MAX_CELLS`` rows."""
        schema = (
            f"_group {_column_type(self._ranged, '_group')}, _range int, {column_ddl}"
        )
        lookup_df = create_summary_df(self._ranged.sparkSession, rows, schema)
        return self._ranged.join(broadcast(lookup_df), ["_group", "_range"])

    def numbered(self, output_col: str) -> DataFrame:
        """Add a consecutive 0-based row index within each group. Keys must be unique."""
        start_offsets = [
            (group, cell.range_number, cell.start)
            for group, cells in self._cells.items()
            for cell in cells
        ]
        position_expr = (
            "_start + row_number() OVER (PARTITION BY _group, _range ORDER BY _key) - 1"
        )
        other_cols = (quoted(name) for name in self._columns if name != output_col)
        return self._with_cells(start_offsets, "_start bigint").selectExpr(
            *other_cols, f"{position_expr} AS {quoted(output_col)}"
        )

    def keys_at(
        self, positions: Mapping[Hashable, Sequence[int]]
    ) -> dict[Hashable, list]:
        """Return the keys at the given 0-based positions in each group. Duplicate keys each occupy a position.

        Only ranges that contain a requested position are shuffled, and duplicate keys are pre-aggregated.
        """
        offsets_by_cell: dict[tuple[Hashable, _GroupRange], set[int]] = defaultdict(set)
        for group, group_positions in positions.items():
            cells = self._cells[group]
            for position in group_positions:
                cell = cells[
                    bisect_right(cells, position, key=lambda cell: cell.start) - 1
                ]
                offsets_by_cell[group, cell].add(position - cell.start)
        keys_by_position = (
            self._keys_in_cells(offsets_by_cell) if offsets_by_cell else {}
        )
        return {
            group: [keys_by_position[group, position] for position in group_positions]
            for group, group_positions in positions.items()
        }

    def _keys_in_cells(
        self, offsets: Mapping[tuple[Hashable, _GroupRange], set[int]]
    ) -> dict[tuple[Hashable, int], object]:
        """Return the keys at the given offsets within each cell, indexed by (group, position)."""
        cells = list(offsets)
        cell_id_rows = [
            (group, cell.range_number, cell_id)
            for cell_id, (group, cell) in enumerate(cells)
        ]
        key_counts_df = (
            self._with_cells(cell_id_rows, "_cell int").groupBy("_cell", "_key").count()
        )
        running_count_expr = "sum(count) OVER (PARTITION BY _cell ORDER BY _key ROWS UNBOUNDED PRECEDING)"
        matched_df = (
            key_counts_df.selectExpr("*", f"{running_count_expr} AS stop")
            .selectExpr(
                "*",
                f"explode({literal([sorted(offsets[cell]) for cell in cells])}[_cell]) AS _offset",
            )
            .filter("_offset >= stop - count AND _offset < stop")
        )
        keys_by_position = {}
        for cell_id, offset, key in matched_df.select(
            "_cell", "_offset", "_key"
        ).collect():
            group, cell = cells[cell_id]
            keys_by_position[group, cell.start + offset] = key
        return keys_by_position

    def run_number(self, bucket_sizes: Mapping[Hashable, Sequence[int]]) -> str:
        """Return SQL for a row's bucket id when each group is split into consecutive buckets of the given sizes.

        Only the last key of each bucket is looked up. Rows are assigned by comparing their key with these
        boundaries, so the full DataFrame is neither sorted nor shuffled. A null group yields a null bucket id.
        """
        groups = sorted(self.sizes)
        if not groups:
            return "int(NULL)"
        bucket_ids = {
            group: [
                bucket_id for bucket_id, size in enumerate(bucket_sizes[group]) if size
            ]
            for group in groups
        }
        end_offsets = {
            group: list(
                accumulate(
                    bucket_sizes[group][bucket_id] for bucket_id in bucket_ids[group]
                )
            )
            for group in groups
        }
        last_keys = self.keys_at(
            {group: [end - 1 for end in end_offsets[group]] for group in groups}
        )
        group_type = _column_type(self._ranged, "_group")
        key_type = _column_type(self._ranged, "_key")
        if len(groups) > MAX_CHAINED_CUTS:
            # With many groups, one binary search over (group, key) pairs is cheaper than checking each group.
            bucket_expr = _bucket_for_key_sql(
                f"named_struct('g', {self._group}, 'k', {self._key})",
                f"struct<g: {group_type}, k: {key_type}>",
                [bucket_id for group in groups for bucket_id in bucket_ids[group]],
                [(group, key) for group in groups for key in last_keys[group]],
            )
            return f"IF({self._group} IS NULL, NULL, {bucket_expr})"
        bucket_exprs = [
            _bucket_for_key_sql(
                self._key, key_type, bucket_ids[group], last_keys[group]
            )
            for group in groups
        ]
        if self._group == NO_GROUP:
            return bucket_exprs[0]
        group_position_expr = f"array_position(CAST({literal(groups)} AS array<{group_type}>), {self._group})"
        return f"get({array_expr(bucket_exprs)}, int({group_position_expr}) - 1)"


def with_row_index(
    df: DataFrame, seed: int | None = None, id_col: str = "id", output_col: str = "pos"
) -> DataFrame:
    """Add a row index 0..n-1 in id order or, given a seed, in a reproducible pseudo-random order."""
    return RowOrder.by_id(df, id_col, seed).numbered(output_col)


def running_totals(
    df: DataFrame, key: str, value_exprs: Mapping[str, str], within: Sequence[str]
) -> DataFrame:
    """Add cumulative sums ordered by ``key``, which must be unique per group. Supports any number of groups.

    For each name and SQL expression in ``value_exprs``, adds ``<name>_so_far``, the sum up to and including the
    current row, and ``<name>_total``, the group total. The input is scanned several times, so materialize it first.
    """
    keyed_df = df.selectExpr(
        "*",
        f"struct({', '.join(map(quoted, within)) or '0'}) AS _group",
        f"{key} AS _key",
    )
    ranged_df = _with_range_id(keyed_df, _sample_boundaries(keyed_df, None))
    subtotals_df = ranged_df.groupBy("_group", "_range").agg(
        *(F.expr(f"sum({expr}) AS _{name}") for name, expr in value_exprs.items())
    )
    preceding_ranges_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = subtotals_df.selectExpr(
        "_group",
        "_range",
        *(
            f"coalesce(sum(_{name}) OVER ({preceding_ranges_window}), 0) AS _{name}"
            for name in value_exprs
        ),
        *(
            f"sum(_{name}) OVER (PARTITION BY _group) AS {name}_total"
            for name in value_exprs
        ),
    )
    within_range_window = (
        "PARTITION BY _group, _range ORDER BY _key ROWS UNBOUNDED PRECEDING"
    )
    return ranged_df.join(offsets_df, ["_group", "_range"]).selectExpr(
        *map(quoted, df.columns),
        *(
            f"_{name} + sum({expr}) OVER ({within_range_window}) AS {name}_so_far"
            for name, expr in value_exprs.items()
        ),
        *(f"{name}_total" for name in value_exprs),
    )
