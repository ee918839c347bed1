"""Distributed k-nearest-neighbour join that avoids comparing all pairs.

Space is partitioned into cells of roughly equal point count. Each query first searches its own cell to get an
upper bound on the search radius, then searches only the other cells within that radius.

In high dimensions few cells can be pruned, so an approximate search can probe a fixed number of k-means cells instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, explode, expr, xxhash64

from foldcraft.functions.sqltext import quoted
from foldcraft.operators.batches import as_lists, as_matrix
from foldcraft.operators.centres import fit_k_means, find_nearest_centres
from foldcraft.operators.frames import FEATURES_COL
from foldcraft.operators.kdtree import KdTree, knn_within_radius
from foldcraft.runtime import materialize, create_summary_df

POINTS_PER_CELL = 100_000
MIN_POINTS_PER_CELL = 256
QUERIES_PER_TASK = 50_000
SAMPLED_POINTS_PER_CELL = 64
MAX_SAMPLED_VALUES = 16_000_000
SMALL_TABLE_CENTRES = 64


def _search_cell(
    queries: pa.Table, points: pa.Table, k: int, power: int, shrink: float
) -> pa.Table:
    """Find up to k nearest ``neighbours`` per query among a cell's points, within its search radius (``reach``)."""
    points = points.sort_by("neighbour_id")
    query_matrix = as_matrix(queries[FEATURES_COL])
    radius = queries["reach"].to_numpy()
    query_idx, point_idx, distances = knn_within_radius(
        query_matrix, as_matrix(points[FEATURES_COL]), radius, k, power, shrink
    )
    matched_points = points.select(["neighbour_id", "label"]).take(point_idx)
    neighbours = pa.StructArray.from_arrays(
        [
            pa.array(distances),
            *(column.combine_chunks() for column in matched_points.columns),
        ],
        ["distance", *matched_points.column_names],
    )
    offsets = np.searchsorted(query_idx, np.arange(len(query_matrix) + 1)).astype(
        np.int32
    )
    neighbour_lists = pa.ListArray.from_arrays(offsets, neighbours)
    return pa.table(
        {
            "id": queries["id"],
            FEATURES_COL: as_lists(query_matrix),
            "neighbours": neighbour_lists,
        }
    )


def _assign_home_cell(df: DataFrame, cells: Broadcast) -> DataFrame:
    def find_cell(features: pa.Array) -> pa.Array:
        return pa.array(KdTree(*cells.value).leaf_of(as_matrix(features)))

    return df.withColumn("cell", arrow_udf(find_cell, "bigint")(FEATURES_COL))


def _replicate_to_nearby_cells(
    batches: Iterator[pa.RecordBatch], cells: Broadcast, power: int, shrink: float
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every cell within its search radius (``reach``), excluding its own cell."""
    tree = KdTree(*cells.value)
    for batch in batches:
        # A query may fan out to every cell, so the chunk size is limited by the number of cells.
        chunk_size = max(
            MAX_SAMPLED_VALUES // (len(tree.axis) * len(batch[FEATURES_COL][0])), 64
        )
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            query_matrix = as_matrix(chunk[FEATURES_COL])
            rows, leaves = tree.leaves_within(
                query_matrix, chunk["reach"].to_numpy() * shrink, power
            )
            is_other_cell = leaves != tree.leaf_of(query_matrix)[rows]
            yield chunk.take(rows[is_other_cell]).append_column(
                "cell", pa.array(leaves[is_other_cell])
            )


def _build_spatial_partitioner(points: DataFrame, k: int) -> Broadcast:
    """Build and broadcast a k-d tree from a bounded sample.

    Every cell holds at least k points, unless there are fewer than k in total.
    """
    values_df = points.selectExpr(f"posexplode({FEATURES_COL}) AS (axis, x)")
    extents_df = values_df.groupBy("axis").agg(
        expr("count(*) AS n"), expr("array(min(x), max(x)) AS ends")
    )
    axis_stats = sorted(extents_df.collect())
    n_points, n_features = (axis_stats[0].n, len(axis_stats)) if axis_stats else (0, 1)
    box = np.array([row.ends for row in axis_stats] or [[0.0, 0.0]]).T
    parallelism = min(
        points.sparkSession.sparkContext.defaultParallelism,
        n_points // MIN_POINTS_PER_CELL,
    )
    n_cells = max(math.ceil(n_points / POINTS_PER_CELL), parallelism, 1)
    sample_size = min(
        n_cells * max(SAMPLED_POINTS_PER_CELL, 4 * k), MAX_SAMPLED_VALUES // n_features
    )
    sample_df = points.select(FEATURES_COL).sample(
        min(1.0, sample_size / max(n_points, 1)), seed=1
    )
    sample = as_matrix(sample_df.limit(2 * sample_size).toArrow()[FEATURES_COL])
    tree = KdTree.over(sample, math.ceil(1.5 * len(sample) / n_cells), k, box)
    return points.sparkSession.sparkContext.broadcast(tuple(tree))


def _search(
    queries: DataFrame, points: DataFrame, search_cell: Callable, cells: int
) -> DataFrame:
    """Search each query's assigned cell. Skewed cells are salted, replicating their points across several tasks."""
    skewed_cells = (
        queries.groupBy("cell").count().filter(f"count > {QUERIES_PER_TASK}").collect()
    )
    if skewed_cells:
        # There are fewer cells than sampled points, so the broadcast is bounded.
        salt_counts = [
            (cell, math.ceil(count / QUERIES_PER_TASK)) for cell, count in skewed_cells
        ]

        def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
            salt_counts_df = broadcast(
                create_summary_df(
                    df.sparkSession, salt_counts, "cell bigint, lanes int"
                )
            )
            return (
                df.join(salt_counts_df, "cell", "left")
                .fillna({"lanes": 1})
                .selectExpr(*df.columns, f"{salt_expr} AS lane")
            )

        queries = with_salt(queries, "pmod(hash(id), lanes)")
        points = with_salt(points, "explode(sequence(0, lanes - 1))")
    keys = ["cell", "lane"] if skewed_cells else ["cell"]
    dtypes = dict(queries.dtypes + points.dtypes)
    neighbour_type = f"struct<distance: double, neighbour_id: {dtypes['neighbour_id']}, label: {dtypes['label']}>"
    schema = f"id {dtypes['id']}, {FEATURES_COL} array<double>, neighbours array<{neighbour_type}>"
    # The search is CPU-heavy for its input size, so set the partition count to stop AQE coalescing by size.
    n_partitions = 2 * (
        cells + sum(count // QUERIES_PER_TASK for _, count in skewed_cells)
    )
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (queries, points)
    )
    return left.cogroup(right).applyInArrow(
        lambda cell_queries, cell_points: search_cell(cell_queries, cell_points), schema
    )


def _search_by_radius(
    queries: DataFrame, points: DataFrame, k: int, power: int, shrink: float
) -> DataFrame:
    """Search each query's own cell, then every other cell that could contain a closer neighbour."""
    search_cell = partial(_search_cell, k=k, power=power, shrink=shrink)
    cells = _build_spatial_partitioner(points, k)
    search = partial(
        _search,
        points=_assign_home_cell(points, cells),
        search_cell=search_cell,
        cells=KdTree(*cells.value).leaf_count,
    )
    local_matches_df = materialize(search(_assign_home_cell(queries, cells)))
    bounded_df = local_matches_df.selectExpr(
        "id",
        FEATURES_COL,
        f"coalesce(get(neighbours, {k - 1}).distance, double('inf')) AS reach",
    )
    replicate = partial(
        _replicate_to_nearby_cells, cells=cells, power=power, shrink=shrink
    )
    replicated_df = bounded_df.mapInArrow(
        replicate,
        bounded_df.selectExpr("*", "bigint(NULL) AS cell").schema.toNullable(),
    )
    return local_matches_df.union(search(replicated_df))


def _search_by_probing(
    queries: DataFrame, points: DataFrame, search_cell: Callable, probes: int
) -> DataFrame:
    """Search the cells of each query's ``probes`` nearest k-means centres, which are fitted on a bounded sample."""
    n_points, n_features = points.selectExpr(
        "count(*)", f"max(size({FEATURES_COL}))"
    ).first()
    n_cells = max(
        math.ceil(n_points / POINTS_PER_CELL),
        min(SMALL_TABLE_CENTRES, n_points // MIN_POINTS_PER_CELL),
        1,
    )
    sample_size = min(
        n_cells * SAMPLED_POINTS_PER_CELL, MAX_SAMPLED_VALUES // (n_features or 1)
    )
    sample = as_matrix(
        points.orderBy(xxhash64("neighbour_id"))
        .select(FEATURES_COL)
        .limit(sample_size)
        .toArrow()[FEATURES_COL]
    )
    centres = points.sparkSession.sparkContext.broadcast(fit_k_means(sample, n_cells))

    def assign_cells(df: DataFrame, n_nearest: int) -> DataFrame:
        def find_cells(features: pa.Array) -> pa.Array:
            return as_lists(
                find_nearest_centres(as_matrix(features), centres.value, n_nearest)
            )

        return df.withColumn(
            "cell",
            explode(
                arrow_udf(find_cells, "array<double>")(FEATURES_COL).cast(
                    "array<bigint>"
                )
            ),
        )

    return _search(
        assign_cells(queries, probes), assign_cells(points, 1), search_cell, n_cells
    )


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    label: str,
    k: int = 5,
    power: int = 2,
    slack: float = 0.0,
    id_col: str = "id",
    probes: int | None = None,
) -> DataFrame:
    """Return the k nearest points per query id, with rank (``place``), ``neighbour_id``, ``distance`` and ``label``.

    Both inputs must have unique ids and no missing values in ``features``. ``power`` is 1 for Manhattan distance
    or 2 for Euclidean, and ties are broken by the lower id.

    The search is exact by default. With ``slack`` above 0, each returned distance is at most ``1 + slack`` times
    the true one and far fewer cells are searched, which matters from about ten features up. With ``probes``, each
    query searches at most that many cells regardless of the number of features and points, and misses any
    neighbours in other cells.
    """
    if k < 1 or power not in (1, 2) or slack < 0 or (probes is not None and probes < 1):
        raise ValueError(
            "k and probes are at least 1, power is 1 or 2, and slack is not negative."
        )
    shrink = (1 + slack) ** -power

    # Among duplicate points, only the k lowest ids can be neighbours. Spark drops the rest before the shuffle.
    candidates_df = points.selectExpr(
        f"{quoted(id_col)} AS neighbour_id", FEATURES_COL, f"{quoted(label)} AS label"
    )
    duplicate_rank = expr(
        f"row_number() OVER (PARTITION BY xxhash64({FEATURES_COL}), {FEATURES_COL} ORDER BY neighbour_id)"
    )
    candidates_df = materialize(
        candidates_df.withColumn("copy_no", duplicate_rank)
        .filter(f"copy_no <= {k}")
        .drop("copy_no")
    )
    unbounded_df = queries.selectExpr(
        f"{quoted(id_col)} AS id", FEATURES_COL, "double('inf') AS reach"
    )
    if probes is None:
        cell_matches_df = _search_by_radius(
            unbounded_df, candidates_df, k, power, shrink
        )
    else:
        cell_matches_df = _search_by_probing(
            unbounded_df,
            candidates_df,
            partial(_search_cell, k=k, power=power, shrink=shrink),
            probes,
        )
    matches_df = cell_matches_df.selectExpr("id", "inline(neighbours)")
    ranked_df = matches_df.withColumn(
        "place",
        expr("row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)"),
    )
    return ranked_df.filter(f"place <= {k}").selectExpr(
        f"id AS {quoted(id_col)}",
        "place",
        "neighbour_id",
        f"{'sqrt(distance)' if power == 2 else 'distance'} AS distance",
        f"label AS {quoted(label)}",
    )
