"""Exact Jaccard links and connected components over shingle sets, using a pluggable candidate index.

Sets are filtered and grouped before comparison, so that groups of duplicates never expand into row pairs:

- Shingles that occur once in the corpus count toward a set's size but never toward an overlap, so they are dropped.
  A set with too many of them cannot have a link.
- Sets with the same size and the same remaining shingles are deduplicated into one *node* with a copy count.
- Large numbers of nodes near a common centre form a *dense cluster* (the ``crowd`` column, see
  :mod:`foldcraft.llm.crowds`). Nodes in the same dense cluster are not compared with each other.
- Highly similar nodes form a *set group* of bounded size (the ``family`` column), delta-encoded against a pivot set.

The index generates candidate pairs of groups. For each pair, only the pivot's overlaps are computed from full sets;
those of the other members are derived from the pivot's overlaps and their deltas. Similar nodes that do not fit in one
group are split across several, and the resulting pairs are distributed across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, first, inline, lit, struct

from foldcraft.llm.arrays import list_column, list_rows, sum_per_list, find_in_sorted
from foldcraft.llm.components import connected_components, local_connected_components
from foldcraft.llm.crowds import ANCHOR_SHINGLES, find_dense_clusters
from foldcraft.llm.rows import salted_join
from foldcraft.llm.scratch import Store

SET_SCHEMA = (
    "size long, typicality double, signature binary, anchor binary, shingles binary"
)
MAX_MEMBERS = 512
MAX_CHANGES = 1 << 15
CHANGES_PER_PRODUCT = 2048
FAMILIES_PER_BATCH = 128


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to an exact fraction, so that a pair exactly at the threshold is linked."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def build_set_columns(
    shingles: np.ndarray, offsets: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict:
    """Build the ``SET_SCHEMA`` columns from sorted sets and the corpus frequency of each shingle.

    The ``shingles`` column holds the shared shingles, rarest first. ``anchor`` is a MinHash of those near the set's
    median frequency, which excludes both edits and boilerplate; sorting by it co-locates near-duplicates.
    ``typicality`` is the fraction of the set in that frequency range. A set that cannot have a link gets only its size.
    """
    sizes, is_shared = np.diff(offsets), counts > 1
    can_link = (
        sum_per_list(is_shared, offsets) * threshold.denominator
        >= sizes * threshold.numerator
    ) & (sizes > 0)
    columns = {
        name: [None] * len(sizes) for name in ("signature", "anchor", "shingles")
    }
    typicality = np.zeros(len(sizes))
    for row in np.flatnonzero(can_link).tolist():
        shared_idx = offsets[row] + np.flatnonzero(
            is_shared[offsets[row] : offsets[row + 1]]
        )
        values, frequency = shingles[shared_idx], counts[shared_idx]
        order = frequency.argsort(kind="stable")
        median = frequency[order[len(order) // 2]]
        typical = values[(2 * frequency >= median) & (frequency <= 2 * median)]
        columns["anchor"][row], typicality[row] = (
            typical[:ANCHOR_SHINGLES].tobytes(),
            len(typical) / sizes[row],
        )
        columns["shingles"][row] = data = values[order].tobytes()
        columns["signature"][row] = hashlib.blake2b(
            data, digest_size=16, salt=sizes[row].tobytes()
        ).digest()
    binary_columns = {
        name: pa.array(values, pa.binary()) for name, values in columns.items()
    }
    return {"size": sizes, "typicality": typicality} | binary_columns


class ShingleSet(NamedTuple):
    node: int
    copies: int
    size: int
    shingles: np.ndarray


class CandidateIndex(Protocol):
    """Generates candidate pairs of set groups that may contain a link."""

    fields: Sequence[str]

    def entries(self, members: Sequence[ShingleSet]) -> Sequence[np.ndarray]:
        """Return a group's index entries as equal-length int64 arrays, one for each of ``fields``."""

    def candidates(self, entries_df: DataFrame) -> DataFrame:
        """Return (``family``, ``other``) pairs from all entries. Duplicates are allowed; intra-cluster pairs are not."""


class SetGroup(NamedTuple):
    """Similar sets, delta-encoded against a pivot.

    Member ``owners[i]`` adds shingle ``changes[i]`` to the pivot if ``signs[i]`` is 1, and removes it if -1.
    """

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    pivot: np.ndarray
    changes: np.ndarray
    owners: np.ndarray
    signs: np.ndarray

    def gains(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with a sorted set, minus the pivot's overlap with it."""
        return np.bincount(
            self.owners,
            self.signs * (find_in_sorted(shingles, self.changes) >= 0),
            len(self.nodes),
        )

    def change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self.nodes), len(shingles) + 1), np.float32)
        matrix[self.owners, find_in_sorted(shingles, self.changes)] = self.signs
        return matrix[:, :-1]

    def overlaps(self, other: SetGroup) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this group and those of ``other``."""
        pivot_overlaps = np.count_nonzero(
            find_in_sorted(self.pivot, other.pivot) >= 0
        ) + other.gains(self.pivot)
        overlap_sizes = pivot_overlaps + self.gains(other.pivot)[:, None].astype(
            np.float64
        )
        if len(self.changes) and len(other.changes):
            changed_in_both = np.intersect1d(self.changes, other.changes)
            for start in range(0, len(changed_in_both), CHANGES_PER_PRODUCT):
                shingles = changed_in_both[start : start + CHANGES_PER_PRODUCT]
                overlap_sizes += (
                    self.change_matrix(shingles) @ other.change_matrix(shingles).T
                )
        return overlap_sizes.astype(np.int64)


class _SetGroupBuilder:
    """Builds a :class:`SetGroup` incrementally, using the first member as the pivot."""

    def __init__(self, pivot: ShingleSet, cluster_id: int | None) -> None:
        self.members, self.crowd = [pivot], cluster_id
        self._pivot = np.sort(pivot.shingles)
        self._changes = [self._pivot[:0], self._pivot[:0]]
        self._change_count = 0

    def admit(self, member: ShingleSet) -> bool:
        """Add a set if the group has capacity and its delta is smaller than the set. Return whether it was added."""
        indices = find_in_sorted(self._pivot, member.shingles)
        added = member.shingles[indices < 0]
        count = 2 * len(added) + len(self._pivot) - len(indices)
        if (
            count >= len(indices)
            or len(self.members) == MAX_MEMBERS
            or self._change_count + count > MAX_CHANGES
        ):
            return False
        self.members.append(member)
        self._changes += [added, np.delete(self._pivot, indices[indices >= 0])]
        self._change_count += count
        return True

    def closed(self) -> SetGroup:
        nodes, copies, sizes = np.array(
            [member[:3] for member in self.members], np.int64
        ).T
        slot = np.repeat(
            np.arange(len(self._changes)), [len(changes) for changes in self._changes]
        )
        return SetGroup(
            nodes,
            copies,
            sizes,
            self._pivot,
            np.concatenate(self._changes),
            slot // 2,
            1 - 2 * (slot % 2),
        )


def _assign_set_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[_SetGroupBuilder]:
    builder = None
    for batch in batches:
        numeric_columns = (
            batch[name].to_pylist() for name in ("node", "copies", "size", "crowd")
        )
        for node, copies, size, cluster_id, shingles in zip(
            *numeric_columns, batch["shingles"]
        ):
            member = ShingleSet(
                node, copies, size, np.frombuffer(shingles.as_py(), np.int64)
            )
            if builder is None:
                builder = _SetGroupBuilder(member, cluster_id)
            elif builder.crowd != cluster_id or not builder.admit(member):
                yield builder
                builder = _SetGroupBuilder(member, cluster_id)
    if builder is not None:
        yield builder


def _build_set_groups(nodes_df: DataFrame, index: CandidateIndex) -> DataFrame:
    array_cols = [*SetGroup._fields, *index.fields]

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (group.crowd, *group.closed(), *index.entries(group.members))
            for group in _assign_set_groups(batches)
        )
        for chunk in batched(rows, FAMILIES_PER_BATCH):
            cluster_ids, *arrays = zip(*chunk)
            yield pa.record_batch(
                [pa.array(cluster_ids, pa.int64()), *map(list_column, arrays)],
                ["crowd", *array_cols],
            )

    sort_cols = ("crowd", "anchor", "node")
    schema = ", ".join(["crowd long", *(f"{name} array<long>" for name in array_cols)])
    groups_df = (
        nodes_df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(build_partition, schema)
    )
    return groups_df.withColumn("family", col("nodes")[0])


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each ``left`` node, followed by each ``right`` node.

    One link per node is usually enough to connect a dense adjacency matrix, so further passes consider only the links
    whose endpoints are still in different components.
    """
    nodes = np.concatenate([left, right])
    roots, pending_links = nodes, adjacency
    while pending_links.any():
        neighbor_idx = np.concatenate(
            [len(left) + pending_links.argmax(axis=1), pending_links.argmax(axis=0)]
        )
        has_link = np.concatenate(
            [pending_links.any(axis=1), pending_links.any(axis=0)]
        )
        sorted_roots, merged_roots = local_connected_components(
            roots, np.where(has_link, roots[neighbor_idx], roots)
        )
        roots = merged_roots[sorted_roots.searchsorted(roots)]
        pending_links = adjacency & (roots[: len(left), None] != roots[len(left) :])
    return roots


def _compute_links(left: SetGroup, right: SetGroup, threshold: Fraction) -> np.ndarray:
    """Return a three-row array with one column per linked node: its id, local component root and link count."""
    num = threshold.numerator
    denom = threshold.denominator
    adjacency = (
        left.overlaps(right) * (num + denom)
        >= num * left.sizes[:, None] + num * right.sizes
    )
    if left is right:
        counts = np.concatenate(
            [adjacency @ left.copies - adjacency.diagonal(), np.zeros_like(left.copies)]
        )
    else:
        counts = np.concatenate([adjacency @ right.copies, left.copies @ adjacency])
    nodes = np.concatenate([left.nodes, right.nodes])
    return np.array(
        [nodes, _find_component_roots(adjacency, left.nodes, right.nodes), counts]
    )[:, counts > 0]


def _verify_candidates(
    groups_df: DataFrame, index: CandidateIndex, threshold: Fraction
) -> DataFrame:
    """Compute ``node``, ``root`` and ``n_links`` within each group and for each candidate pair of groups."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                map(SetGroup, *map(list_rows, side.flatten())) for side in batch.columns
            ]
            links = [
                _compute_links(pair[0], pair[-1], threshold) for pair in zip(*sides)
            ]
            yield pa.record_batch(
                list(np.concatenate(links, axis=1)), ["node", "root", "n_links"]
            )

    def select_side(name: str) -> DataFrame:
        return groups_df.select(
            col("family").alias(name), struct(*SetGroup._fields).alias(f"{name}_sets")
        )

    candidates_df = index.candidates(
        groups_df.select("family", "crowd", inline(arrays_zip(*index.fields)))
    )
    pairs_df = candidates_df.filter("family != other").selectExpr(
        "least(family, other) low", "greatest(family, other) high"
    )
    inter_df = (
        pairs_df.distinct()
        .join(select_side("low"), "low")
        .join(select_side("high"), "high")
        .hint("rebalance", "low", "high")
    )
    schema = "node long, root long, n_links long"
    intra_df = (
        groups_df.filter("crowd IS NULL")
        .select(struct(*SetGroup._fields).alias("sets"))
        .mapInArrow(verify, schema)
    )
    return intra_df.union(
        inter_df.select("low_sets", "high_sets").mapInArrow(verify, schema)
    )


def cluster_similar_sets(
    sets_df: DataFrame,
    index: CandidateIndex,
    threshold: Fraction,
    store: Store,
    count_links: bool = False,
) -> DataFrame:
    """Add a ``component`` column to a materialized DataFrame with a unique ``row`` and the ``SET_SCHEMA`` columns.

    ``component`` is the smallest ``row`` in the connected component. ``size`` is the only ``SET_SCHEMA`` column
    retained. ``count_links`` also adds ``n_links``; this restricts each dense cluster to half the allowed distance
    from its centre, so that every pair of its sets is linked.
    """
    first_aggs = (
        first(name).alias(name) for name in ("size", "typicality", "anchor", "shingles")
    )
    by_signature = sets_df.filter("signature IS NOT NULL").groupBy("signature")
    nodes_df = store(
        by_signature.agg(
            F.min("row").alias("node"), F.count("*").alias("copies"), *first_aggs
        )
    )
    clusters_df = find_dense_clusters(
        nodes_df, (1 + threshold) / 2 if count_links else threshold, store
    )
    assigned_df = nodes_df.join(
        clusters_df.select("node", "crowd"), "node", "left"
    ).drop("signature", "typicality")
    links_df = store(
        _verify_candidates(
            store(_build_set_groups(assigned_df, index)), index, threshold
        ).union(clusters_df)
    )
    linked_nodes_df = (
        links_df.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(links_df, store), "node", "left")
        .join(nodes_df.select("node", "signature"), "node")
    )
    result_df = salted_join(
        sets_df.drop("typicality", "anchor", "shingles"),
        linked_nodes_df,
        "signature",
        "row",
    )
    output_cols = {
        "n_links": coalesce("n_links", lit(0)),
        "component": coalesce("root", "node", "row"),
    }
    result_df = result_df.withColumns(output_cols).drop("signature", "node", "root")
    return store(result_df if count_links else result_df.drop("n_links"))
