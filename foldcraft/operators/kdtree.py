"""A k-d tree that partitions space into leaves of roughly equal point count (Friedman, Bentley and Finkel 1977).

The k-NN join uses it both to shuffle nearby rows to the same task and to search within each task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF = -1
POINTS_PER_LEAF = 128
QUERIES_PER_STEP = 4096
# Bounds and distances sum their terms in different orders, so comparisons need a floating-point tolerance.
ROUNDING_ALLOWANCE = 1 + 1e-12
# From this many dimensions up, few leaves can be pruned, so use large leaves and prefilter with a matrix product.
MIN_SCREENED_AXES = 10
POINTS_PER_SCREENED_LEAF = 2048
QUERIES_PER_PRODUCT = 128


def _find_best_split(points: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """Find a near-median split on the highest-variance axis that leaves at least ``min_leaf`` points per side."""
    for axis in np.argsort(-points.std(axis=0)):
        values = points[:, axis]
        median = np.partition(values, len(values) // 2)[len(values) // 2]
        thresholds = [median, np.nextafter(median, -np.inf)]
        min_child_sizes = [
            min(n_left, len(values) - n_left)
            for n_left in ((values <= t).sum() for t in thresholds)
        ]
        if max(min_child_sizes) >= min_leaf:
            return axis, thresholds[np.argmax(min_child_sizes)]
    return None


class KdTree(NamedTuple):
    """A k-d tree stored as parallel arrays indexed by node.

    ``axis`` is the split axis (or ``LEAF``), ``cut`` is the split threshold and ``lower`` is the index of the
    left child; the right child is at ``lower + 1``. ``box`` is the bounding box, as two rows holding the
    minimum and maximum of each axis.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray
    box: np.ndarray

    @classmethod
    def over(
        cls, points: np.ndarray, leaf_size: int, min_leaf: int, box: np.ndarray
    ) -> KdTree:
        points_by_node, nodes = [points], []
        while len(nodes) < len(points_by_node):
            node_points, points_by_node[len(nodes)] = points_by_node[len(nodes)], None
            split = (
                _find_best_split(node_points, min_leaf)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((LEAF, 0.0, 0))
                continue
            nodes.append((*split, len(points_by_node)))
            is_right = node_points[:, split[0]] > split[1]
            points_by_node += [node_points[~is_right], node_points[is_right]]
        return cls(*map(np.array, zip(*nodes)), box)

    @property
    def leaf_count(self) -> int:
        return int((self.axis == LEAF).sum())

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        while len(rows := np.flatnonzero(self.axis[nodes] != LEAF)):
            current = nodes[rows]
            nodes[rows] = self.lower[current] + (
                points[rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def leaves_within(
        self, points: np.ndarray, radius: np.ndarray, power: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and leaf indices pairing each point with its own leaf and all others within ``radius``.

        ``radius`` is a per-point distance raised to ``power``.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        axis_dists = np.abs(points - points.clip(*self.box)) ** power
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            is_leaf = self.axis[nodes] == LEAF
            matches.append((rows[is_leaf], nodes[is_leaf]))
            rows = rows[~is_leaf]
            nodes = nodes[~is_leaf]
            axis_dists = axis_dists[~is_leaf]
            offsets = points[rows, self.axis[nodes]] - self.cut[nodes]
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(rows)), self.axis[nodes]] = (
                np.abs(offsets) ** power
            )
            visit_far = far_axis_dists.sum(axis=1) <= radius[rows] * ROUNDING_ALLOWANCE
            near = self.lower[nodes] + (offsets > 0)
            far = self.lower[nodes] + (offsets <= 0)
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near, far[visit_far]])
            axis_dists = np.concatenate([axis_dists, far_axis_dists[visit_far]])
        return tuple(map(np.concatenate, zip(*matches)))


def _distances(queries: np.ndarray, points: np.ndarray, power: int) -> np.ndarray:
    """Compute pairwise distances raised to ``power``, summing axis by axis so that ties compare exactly equal."""
    total = np.zeros((len(queries), len(points)))
    for query_values, point_values in zip(queries.T, points.T.copy()):
        diffs = query_values[:, None] - point_values
        total += np.abs(diffs, out=diffs) if power == 1 else np.square(diffs, out=diffs)
    return total


def _paired_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared distances between corresponding rows, using the same summation order as :func:`_distances`."""
    return np.square(queries - points).cumsum(axis=-1)[..., -1]


def _distance_lower_bounds(
    queries: np.ndarray, points: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, float]]:
    """Yield each query batch's slice, lower bounds on its squared distances to all points, and their scale factor.

    The bounds come from a float32 matrix product, reduced by several times its worst-case rounding error.
    """
    centre = points.mean(axis=0)
    float_info = np.finfo(np.float32)
    queries, points = queries - centre, points - centre
    scale = max(np.abs(queries).max(), np.abs(points).max()) or 1.0
    queries, points = (queries / scale).astype(np.float32), (points / scale).astype(
        np.float32
    )
    error_factor = 4 * (points.shape[1] + 4)
    query_norms, point_norms = (
        (x**2).sum(axis=1) * (1 - error_factor * float_info.eps)
        - error_factor * float_info.tiny
        for x in (queries, points)
    )
    left = np.column_stack([-2 * queries, query_norms, np.ones_like(query_norms)])
    right = np.vstack([points.T, np.ones_like(point_norms), point_norms])
    for start in range(0, len(queries), QUERIES_PER_PRODUCT):
        batch = slice(start, start + QUERIES_PER_PRODUCT)
        yield batch, left[batch] @ right, scale**2


def _knn_search_radius(
    queries: np.ndarray, points: np.ndarray, k: int, power: int, use_prefilter: bool
) -> np.ndarray:
    """Return a radius for each query, raised to ``power``, that contains at least k points."""
    if not use_prefilter:
        return np.partition(_distances(queries, points, power), k - 1)[:, k - 1]
    nearest = (
        (batch, np.argpartition(bounds, k - 1)[:, :k])
        for batch, bounds, _ in _distance_lower_bounds(queries, points)
    )
    return np.concatenate(
        [
            _paired_squared_distances(queries[batch, None], points[top_k]).max(axis=1)
            for batch, top_k in nearest
        ]
    )


def _pairs_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    power: int,
    use_prefilter: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, point indices and exact distances for all pairs within the query's radius.

    Both ``radius`` and the distances are raised to ``power``.
    """
    if not use_prefilter:
        distance_matrix = _distances(queries, points, power)
        i, j = np.nonzero(distance_matrix <= radius[:, None])
        yield i, j, distance_matrix[i, j]
        return
    for batch, bounds, scale in _distance_lower_bounds(queries, points):
        is_pruned = bounds > (radius[batch, None] / scale).clip(
            max=np.finfo(np.float32).max
        ).astype(np.float32)
        i, j = np.divmod(np.flatnonzero(~is_pruned), len(points))
        i += batch.start
        distances = _paired_squared_distances(queries[i], points[j])
        in_radius = distances <= radius[i]
        yield i[in_radius], j[in_radius], distances[in_radius]


def _group_by_leaf(leaves: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaves, kind="stable")
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return dict(zip(unique_leaves, np.split(rows[order], starts[1:])))


def _best(matches: list[tuple], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge batches of query indices, point indices and distances into the sorted k nearest matches per query."""
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((point_idx, distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def knn_within_radius(
    queries: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    k: int,
    power: int,
    shrink: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, point indices and distances for up to k nearest points within each query's radius.

    Both ``radius`` and the distances are raised to ``power``. Ties are broken by the lower point index.
    With ``shrink`` below 1, the search is approximate and skips leaves near the edge of the radius.
    """
    if not len(queries) or not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    use_prefilter = power == 2 and shrink == 1 and points.shape[1] >= MIN_SCREENED_AXES
    leaf_size = POINTS_PER_SCREENED_LEAF if use_prefilter else POINTS_PER_LEAF
    tree = KdTree.over(
        points, leaf_size, k, box=np.stack([points.min(axis=0), points.max(axis=0)])
    )
    leaf_indices = _group_by_leaf(tree.leaf_of(points), np.arange(len(points)))
    query_leaves = tree.leaf_of(queries)
    radius = radius.copy()
    for leaf, rows in _group_by_leaf(query_leaves, np.arange(len(queries))).items():
        if len(leaf_indices[leaf]) >= k:
            local_radius = _knn_search_radius(
                queries[rows], points[leaf_indices[leaf]], k, power, use_prefilter
            )
            radius[rows] = np.fmin(radius[rows], local_radius)

    def search_batch(batch: np.ndarray) -> tuple:
        batch_rows, leaves = tree.leaves_within(
            queries[batch], radius[batch] * shrink, power
        )
        matches = []
        for leaf, rows in _group_by_leaf(leaves, batch[batch_rows]).items():
            pairs = _pairs_within_radius(
                queries[rows],
                points[leaf_indices[leaf]],
                radius[rows],
                power,
                use_prefilter,
            )
            matches += [
                (rows[i], leaf_indices[leaf][j], distances) for i, j, distances in pairs
            ]
        return _best(matches, k)

    batches = np.array_split(
        np.argsort(query_leaves), math.ceil(len(queries) / QUERIES_PER_STEP)
    )
    return _best([search_batch(batch) for batch in batches], k)
