"""Executor-side tree training on binned rows: route rows to leaves, build per-node histograms, and find splits."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

# Poisson(1) CDF thresholds: a row's bootstrap count is the number of thresholds that its 16-bit hash reaches.
_POISSON_SHARES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
_BOOTSTRAP_STEPS = np.rint(_POISSON_SHARES * (1 << 16)).astype(np.uint16)
# Relative tolerance for comparing gains and means, so that summation order cannot affect the chosen split.
ROUNDING = 1e-10
# In the top levels of a tree, vectorised comparisons over a whole byte column are faster than per-row lookups.
MAX_TOP_LEVELS = 5
MAX_COMPARISONS_PER_LEVEL = 32
# Features are bundled into a joint histogram as long as it stays dense and fits in the CPU cache.
MIN_ROWS_PER_CELL = 4
MAX_SHARED_CELLS = 1 << 15
# Batch size for looking up the bin codes of a forest's candidate features, chosen to keep the rows in the CPU cache.
LOOKUPS_PER_STRETCH = 1 << 15
# Approximate number of histogram entries per split search batch, also chosen for cache locality.
SUMS_PER_SEARCH = 1 << 15

# Maps labels and boosting scores to the targets that a tree fits and their weights (None if uniform).
TargetFn = Callable[
    [np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray | None]
]


def as_labelled(labels: np.ndarray, scores: None) -> tuple[np.ndarray, None]:
    return labels, None


def _quantile_cut_points(
    values: np.ndarray, bins: int, weights: np.ndarray | None
) -> np.ndarray:
    """Return cut points between distinct values that give each bin roughly equal weight."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    ranks = np.cumsum(np.bincount(inverse, weights))
    steps = np.arange(1, bins)
    nearest = np.searchsorted(
        (ranks[:-1] + ranks[1:]) / 2, steps * ranks[-1] / bins, side="right"
    )
    cut_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[cut_indices[cut_indices < len(midpoints)]]


@dataclass(frozen=True)
class Bins:
    """Per-feature binning: cut points (``cuts``) and category counts (``unordered``, 0 for ordered features).

    A categorical feature has one bin per category, plus one for unseen categories.
    """

    cuts: Sequence[np.ndarray]
    unordered: Sequence[int]

    @classmethod
    def of(
        cls,
        sample: np.ndarray,
        unordered: Sequence[int],
        bins: int,
        weights: np.ndarray | None = None,
    ) -> Bins:
        return cls(
            [_quantile_cut_points(values, bins, weights) for values in sample.T],
            list(unordered),
        )

    @property
    def counts(self) -> list[int]:
        """The number of bins of each feature."""
        return [
            (n_categories or len(cuts)) + 1
            for cuts, n_categories in zip(self.cuts, self.unordered)
        ]

    @property
    def size(self) -> int:
        """The largest bin count, rounded up to a multiple of 8 so that a bin bitmask fills whole bytes."""
        return 8 * math.ceil(max(self.counts) / 8)

    def codes(self, features: np.ndarray) -> np.ndarray:
        """Return the bin codes of a feature matrix, with one row per feature."""
        return np.stack(
            [
                self.codes_of(feature, features[:, feature].copy())
                for feature in range(len(self.cuts))
            ]
        )

    def codes_of(self, feature: int, values: np.ndarray) -> np.ndarray:
        """Return the bin codes for the values of a single feature."""
        cuts = self.cuts[feature]
        n_categories = self.unordered[feature]
        if n_categories:
            return np.where(
                (values >= 0) & (values < n_categories), values, n_categories
            ).astype(np.min_scalar_type(n_categories))
        # Comparing against every cut point avoids the branch mispredictions of a binary search.
        codes = np.full(len(values), len(cuts), np.min_scalar_type(len(cuts)))
        for cut in cuts:
            codes -= (values <= cut).view(np.uint8)
        return codes


@dataclass(frozen=True)
class TreeStructure:
    """A tree stored as per-node arrays: the split ``feature``, the ``left`` child, and a ``goes_right`` bin bitmask.

    The right child's index is ``left + 1``. A leaf is its own left child and has an all-zero bitmask.
    """

    feature: np.ndarray
    left: np.ndarray
    goes_right: np.ndarray
    depth: int

    def _top(self) -> tuple[dict[int, tuple], int]:
        """Return the splits for :func:`_route_to_leaves` and the number of top levels that they cover.

        Only levels that are cheaper to evaluate on whole columns are included.
        """
        splits, nodes = {}, [0]
        for level in range(min(self.depth, MAX_TOP_LEVELS)):
            nodes = [node for node in nodes if self.left[node] != node]
            directions = np.unpackbits(
                self.goes_right[nodes], axis=1, bitorder="little"
            )
            transitions = np.diff(directions, prepend=0)
            if np.count_nonzero(transitions) > MAX_COMPARISONS_PER_LEVEL:
                return splits, level
            for node, node_transitions in zip(nodes, transitions):
                splits[node] = (
                    self.feature[node],
                    node_transitions.nonzero()[0].tolist(),
                    int(self.left[node]),
                )
            nodes = [splits[node][2] + side for node in nodes for side in (0, 1)]
        return splits, min(self.depth, MAX_TOP_LEVELS)

    def router(self, n_rows: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that maps bin codes and row indices to leaf indices.

        A (node, bin) to child lookup table is precomputed when there are enough rows to amortise its cost.
        """
        n_bins, left, (top_splits, top_depth) = (
            8 * self.goes_right.shape[1],
            self.left.astype(np.intp),
            self._top(),
        )

        def get_child(cells: np.ndarray) -> np.ndarray:
            return left.take(cells // n_bins) + (
                self.goes_right.take(cells >> 3) >> (cells & 7) & 1
            )

        if len(left) * n_bins <= n_rows * (self.depth - top_depth):
            directions = np.unpackbits(self.goes_right, axis=1, bitorder="little")
            get_child = partial(
                (left.astype(np.min_scalar_type(len(left)))[:, None] + directions).take,
                mode="wrap",
            )

        def route_rows(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
            nodes = (
                _take_rows(_route_to_leaves(codes, top_splits), rows).astype(np.intp)
                if top_splits
                else np.zeros(len(rows), np.intp)
            )
            feature_offsets = self.feature.astype(np.intp) * codes.shape[1]
            for _ in range(top_depth, self.depth):
                split_codes = _gather_bin_codes(codes, feature_offsets, nodes, rows)
                nodes *= n_bins
                nodes += split_codes
                nodes[:] = get_child(nodes)
            return nodes

        return route_rows


def _route_to_leaves(
    codes: np.ndarray, splits: dict[int, tuple], node: int = 0
) -> np.ndarray:
    """Return the node that each row reaches after applying ``splits``.

    ``splits`` maps each node to its feature, the bins at which the split direction flips, and its left child.
    """
    if node not in splits:
        return np.uint8(node)
    feature, thresholds, left = splits[node]
    is_right = reduce(
        np.logical_xor, (codes[feature] >= threshold for threshold in thresholds)
    ).view(np.uint8)
    if left not in splits and left + 1 not in splits:
        return is_right + left
    left_leaves = _route_to_leaves(codes, splits, left)
    is_right *= _route_to_leaves(codes, splits, left + 1) ^ left_leaves
    return is_right ^ left_leaves


def _take_rows(values: np.ndarray | None, rows: np.ndarray) -> np.ndarray | None:
    """Select ``values`` at the ascending indices ``rows``. Wrap mode is faster than NumPy's bounds check."""
    return (
        values
        if values is None or len(rows) == len(values)
        else values.take(rows, mode="wrap")
    )


def _gather_bin_codes(
    codes: np.ndarray, starts: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's bin code for its node's split feature, given each node's offset into ``codes``."""
    flat_indices = starts.take(nodes, mode="wrap")
    flat_indices += rows
    return codes.take(flat_indices, mode="wrap")


@dataclass(frozen=True, kw_only=True)
class TreeParams:
    """Tree training parameters. Each node considers ``tried`` candidate features out of ``columns``.

    With ``class_weights``, targets are class indices and splits minimise Gini impurity; otherwise, variance.
    """

    bins: Bins
    columns: Sequence[int]
    tried: int
    max_depth: int
    min_leaf: int
    seed: int
    class_weights: Sequence[float] | None = None
    bootstrap: bool = False
    row_share: float = 1.0

    @property
    def sums_per_bin(self) -> int:
        """The number of statistics per bin: a count per class, or weight, weighted target and (if needed) row count."""
        return (
            len(self.class_weights) if self.class_weights else 2 + (self.min_leaf > 1)
        )

    @property
    def draws_rows(self) -> bool:
        return self.bootstrap or self.row_share < 1

    def sample(
        self, keys: np.ndarray, salt: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tree's sampled row indices and their counts, derived deterministically from the row hashes."""
        hashes = (keys ^ salt[0]) * (salt[1] | np.uint32(1))
        if not self.bootstrap:
            rows = np.flatnonzero(hashes < int(self.row_share * 2**32))
            return rows, np.ones(len(rows), np.uint8)
        hashes = (hashes >> 16).astype(np.uint16)
        counts = np.zeros(len(keys), np.uint8)
        for threshold in _BOOTSTRAP_STEPS:
            counts += (hashes >= threshold).view(np.uint8)
        rows = np.flatnonzero(counts > 0)
        return rows, _take_rows(counts, rows)


class Frontier(NamedTuple):
    """Consecutive leaves of a tree, starting at index ``first``, each with a row of split features in ``candidates``.

    If the parent histograms (``parents``) are known, only one leaf of each sibling pair is aggregated. ``summed``
    holds the indices of those leaves, relative to ``first``.
    """

    branches: TreeStructure
    salt: np.ndarray
    first: int
    candidates: np.ndarray
    summed: np.ndarray | None = None
    parents: np.ndarray | None = None

    @property
    def summed_candidates(self) -> np.ndarray:
        return self.candidates if self.summed is None else self.candidates[self.summed]

    @property
    def signature(self) -> tuple:
        """A hashable key shared by frontiers that cover the same leaves of trees with identical splits."""
        tree_arrays = (
            self.branches.feature,
            self.branches.left,
            self.branches.goes_right,
        )
        return (
            self.first,
            len(self.candidates),
            *(array.tobytes() for array in tree_arrays),
        )

    def completed(self, histograms: np.ndarray, rules: TreeParams) -> np.ndarray:
        """Return the histograms of all leaves, deriving each missing sibling by subtraction from its parent."""
        if self.summed is None:
            return histograms
        sibling_histograms = self.parents - histograms
        if not rules.class_weights:
            # Row weights are at least 1, so a bin with less weight holds only floating-point error.
            sibling_histograms[:, sibling_histograms[0] < 0.5] = 0
        all_histograms = np.repeat(sibling_histograms, 2, axis=2)
        all_histograms[:, :, self.summed] = histograms
        return all_histograms


def _bundle_features(sizes: Sequence[int], cells: int) -> list[list[int]]:
    """Greedily pack feature indices into bundles whose ``sizes`` multiply to at most ``cells``.

    A feature that exceeds the limit gets its own bundle.
    """
    bundles, capacities = [], []
    for feature_idx in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        bundle_idx = next(
            (
                i
                for i, capacity in enumerate(capacities)
                if capacity >= sizes[feature_idx]
            ),
            len(capacities),
        )
        if bundle_idx == len(capacities):
            bundles.append([])
            capacities.append(cells)
        bundles[bundle_idx].append(feature_idx)
        capacities[bundle_idx] //= sizes[feature_idx]
    return bundles


def _iter_frontier_rows(
    blocks: Sequence[tuple],
    frontier: Frontier,
    rules: TreeParams,
    goal: TargetFn,
    n_rows: int,
) -> Iterator[tuple]:
    """Yield each block's codes, and the indices, nodes, counts, targets and weights of rows in the aggregated leaves."""
    n_nodes = len(frontier.summed_candidates)
    route_rows = frontier.branches.router(n_rows)
    # Rows in other leaves go to a dummy node, which is cheaper than filtering them out when there are few.
    leaf_to_index = np.full(len(frontier.branches.left), n_nodes)
    leaf_to_index[
        frontier.first
        + (np.arange(n_nodes) if frontier.summed is None else frontier.summed)
    ] = np.arange(n_nodes)
    for codes, keys, labels, scores in blocks:
        rows, counts = (
            rules.sample(keys, frontier.salt)
            if rules.draws_rows
            else (np.arange(len(labels)), None)
        )
        row_nodes = leaf_to_index.take(route_rows(codes, rows), mode="wrap")
        if np.count_nonzero(is_active := row_nodes < n_nodes) < 0.75 * len(rows):
            active = np.flatnonzero(is_active)
            rows = active if counts is None else _take_rows(rows, active)
            counts = _take_rows(counts, active)
            row_nodes = row_nodes[active]
        yield codes, rows, row_nodes, counts, *goal(
            _take_rows(labels, rows), _take_rows(scores, rows)
        )


def _tested_codes(
    by_row: np.ndarray, candidates: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's bin codes for its node's candidate features, with one row per candidate as in ``candidates``.

    Reads the row-major codes in ``by_row``, since jumping between columns would cause a cache miss on every lookup.
    """
    n_candidates = len(candidates)
    n_features = by_row.shape[1]
    batch_size = max(min(LOOKUPS_PER_STRETCH // n_candidates, len(rows)), 1)
    candidates_by_node = np.ascontiguousarray(
        candidates.T, np.min_scalar_type(n_features)
    )
    result = np.empty((n_candidates, len(rows)), by_row.dtype)
    row_offsets = np.repeat(np.arange(batch_size) * n_features, n_candidates)
    for start in range(0, len(rows), batch_size):
        features = candidates_by_node.take(
            nodes[start : start + batch_size], axis=0, mode="wrap"
        ).ravel()
        batch = by_row.take(rows[start : start + batch_size], axis=0, mode="wrap")
        batch_codes = batch.take(row_offsets[: len(features)] + features, mode="wrap")
        result[:, start : start + batch_size] = batch_codes.reshape(-1, n_candidates).T
    return result


def histogram(
    blocks: Sequence[tuple],
    frontier: Frontier,
    rules: TreeParams,
    goal: TargetFn = as_labelled,
    by_row: Sequence[np.ndarray] | None = None,
) -> np.ndarray:
    """Aggregate the ``goal`` targets of (codes, keys, labels, scores) blocks by statistic, candidate, node and bin.

    Scatter-adds dominate the runtime, so they are combined: a weight and a weighted target are added as one complex
    number, and candidates with few bins share a joint histogram. ``by_row`` is an optional row-major copy of each
    block's codes that can be reused across trees.
    """
    candidates, n_rows = frontier.summed_candidates, sum(
        len(labels) for _, _, labels, _ in blocks
    )
    n_nodes = len(candidates)
    n_channels = rules.sums_per_bin - (not rules.class_weights)
    bin_counts = np.take(rules.bins.counts, candidates)
    order, bin_counts = (
        bin_counts.argsort(kind="stable"),
        np.sort(bin_counts).max(axis=0).tolist(),
    )
    candidates = np.take_along_axis(candidates, order, axis=1)
    candidates = np.vstack([candidates, candidates[:1]]).T.astype(np.intp)
    bundles = _bundle_features(
        bin_counts,
        min(n_rows // MIN_ROWS_PER_CELL, MAX_SHARED_CELLS) // (n_channels * n_nodes),
    )
    table_dtype, count_dtype = (
        (np.uint32, np.uint32) if rules.class_weights else (complex, float)
    )
    tables = [
        np.zeros(
            (n_channels, n_nodes + 1, math.prod(bin_counts[slot] for slot in bundle)),
            table_dtype,
        )
        for bundle in bundles
    ]
    same_candidates = (candidates == candidates[:, :1]).all()
    by_row = by_row or (
        None if same_candidates else codes.T.copy() for codes, *_ in blocks
    )
    frontier_rows = _iter_frontier_rows(blocks, frontier, rules, goal, n_rows)
    for row_major_codes, (codes, rows, row_nodes, counts, targets, weights) in zip(
        by_row, frontier_rows
    ):
        counts = (
            np.ones(len(rows), count_dtype)
            if counts is None
            else counts.astype(count_dtype)
        )
        table_rows = row_nodes.astype(
            np.min_scalar_type(max(table.size for table in tables))
        )
        increments = counts
        if rules.class_weights:
            table_rows += targets.astype(table_rows.dtype) * (n_nodes + 1)
        else:
            increments = np.empty(len(rows), complex)
            increments.real = counts if weights is None else counts * weights
            np.multiply(increments.real, targets, out=increments.imag)
        candidate_codes = (
            None
            if same_candidates
            else _tested_codes(row_major_codes, candidates, row_nodes, rows)
        )
        for table, bundle in zip(tables, bundles):
            columns = [
                codes[candidates[slot, 0]] if same_candidates else candidate_codes[slot]
                for slot in bundle
            ]
            joint_codes = columns[0].astype(table_rows.dtype)
            for slot, column in zip(bundle[1:], columns[1:]):
                joint_codes *= bin_counts[slot]
                joint_codes += column
            flat_indices = _take_rows(joint_codes, rows)
            flat_indices += table_rows * table.shape[2]
            flat_indices = flat_indices.astype(np.intp)
            np.add.at(table.reshape(-1), flat_indices, increments)
            if n_channels > 1 and not rules.class_weights:
                np.add.at(table[1].reshape(-1).real, flat_indices, counts)
    histograms = np.zeros(
        (rules.sums_per_bin, len(bin_counts), n_nodes, rules.bins.size)
    )
    for table, bundle in zip(tables, bundles):
        for slot in bundle:
            table = table[:, :n_nodes].reshape(
                n_channels, n_nodes, bin_counts[slot], -1
            )
            marginal, table = (
                (table[..., 0], None)
                if slot == bundle[-1]
                else (table.sum(axis=3), table.sum(axis=2))
            )
            for stat_histogram, stat_values in zip(
                histograms,
                (
                    marginal
                    if rules.class_weights
                    else [marginal[0].real, marginal[0].imag, *marginal[1:].real]
                ),
            ):
                stat_histogram[
                    order[:, slot], np.arange(n_nodes), : bin_counts[slot]
                ] = stat_values
    return histograms


def compute_histograms(
    blocks: Sequence[tuple],
    frontiers: Sequence[Frontier],
    rules: TreeParams,
    goal: TargetFn,
) -> Iterator[tuple]:
    """Yield the index and :func:`histogram` of each frontier.

    Trees with no row sampling and identical splits so far share histograms, so each feature is aggregated once for them.
    """
    by_row = (
        [codes.T.copy() for codes, *_ in blocks]
        if rules.tried < len(rules.columns)
        else None
    )
    groups = defaultdict(list)
    for index, frontier in enumerate(frontiers):
        compute_separately = (
            rules.draws_rows
            or frontier.summed is not None
            or frontier.branches.depth >= MAX_TOP_LEVELS
        )
        groups[index if compute_separately else frontier.signature].append(index)
    for indices in groups.values():
        frontier = frontiers[indices[0]]
        if len(indices) == 1:
            yield indices[0], histogram(blocks, frontier, rules, goal, by_row)
            continue
        features_by_node = [
            np.unique(features)
            for features in np.hstack(
                [frontiers[index].candidates for index in indices]
            )
        ]
        candidates = np.stack(
            [
                np.resize(features, max(map(len, features_by_node)))
                for features in features_by_node
            ]
        )
        histograms = histogram(
            blocks, frontier._replace(candidates=candidates), rules, goal, by_row
        )
        for index in indices:
            slots = np.column_stack(
                list(
                    map(np.searchsorted, features_by_node, frontiers[index].candidates)
                )
            )
            yield index, histograms[:, slots, np.arange(len(features_by_node))]


def find_best_splits(
    histograms: np.ndarray, candidates: np.ndarray, rules: TreeParams
) -> tuple[np.ndarray, ...]:
    """Find the best split for each node of a complete :func:`histogram`, breaking ties in favour of the first.

    Returns, per node: the gain (0 for a leaf), the feature, the bitmask of bins that go right, the predictions (mean
    or class probabilities) of the node and its two children, and which child has less weight (1 for the right one).
    """
    n_batches = min(math.ceil(histograms.size / SUMS_PER_SEARCH), len(candidates))
    batches = zip(
        np.array_split(histograms, n_batches, axis=2),
        np.array_split(candidates, n_batches),
    )
    return tuple(
        map(np.concatenate, zip(*(_search(*batch, rules) for batch in batches)))
    )


def _search(
    stats: np.ndarray, candidates: np.ndarray, rules: TreeParams
) -> tuple[np.ndarray, ...]:
    stats = stats.swapaxes(1, 2)
    if rules.class_weights:
        weighted_counts = stats * np.reshape(rules.class_weights, (-1, 1, 1, 1))
        stats = np.stack(
            [stats.sum(axis=0), weighted_counts.sum(axis=0), *weighted_counts]
        )
    else:
        stats = np.stack(
            [stats[2] if len(stats) > 2 else stats[0] > 0, stats[0], stats[1]]
        )
    nodes = np.arange(len(candidates))
    n_bins = stats.shape[-1]
    bin_order = np.tile(np.arange(n_bins, dtype=np.int32), (*candidates.shape, 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        # The best categorical split is found by sorting the categories by mean target and scanning the cut points.
        is_categorical = np.array(rules.bins.unordered)[candidates] > 0
        category_stats = stats[:, is_categorical]
        bin_order[is_categorical] = mean_order = np.argsort(
            category_stats[-1] / category_stats[1], kind="stable"
        )
        stats[:, is_categorical] = np.take_along_axis(
            category_stats, mean_order[None], axis=-1
        )
        left = np.cumsum(stats, axis=-1)
        total = left[..., -1:]
        right = total - left
        squared_diff = ((left[2:] / left[1] - right[2:] / right[1]) ** 2).sum(axis=0)
        is_valid = np.minimum(left[0], right[0]) >= rules.min_leaf
        is_valid &= squared_diff > ((ROUNDING * total[2:] / total[1]) ** 2).sum(axis=0)
        gains = np.where(
            is_valid, squared_diff * left[1] * right[1] / total[1], 0
        ).reshape(len(nodes), -1)
        best_split = np.argmax(
            gains >= (1 - ROUNDING) * gains.max(axis=1, keepdims=True), axis=1
        )
        best_slot, best_cut = np.divmod(best_split, n_bins)
        split_stats = np.stack(
            [
                total[:, :, 0, 0],
                left[:, nodes, best_slot, best_cut],
                right[:, nodes, best_slot, best_cut],
            ]
        )
        predictions = np.nan_to_num(split_stats[:, 2:] / split_stats[:, 1:2]).transpose(
            2, 0, 1
        )
    goes_right = np.packbits(
        np.argsort(bin_order[nodes, best_slot]) > best_cut[:, None],
        axis=1,
        bitorder="little",
    )
    return (
        gains[nodes, best_split],
        candidates[nodes, best_slot],
        goes_right,
        predictions,
        split_stats[2, 1] < split_stats[1, 1],
    )
