"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr

from foldcraft.llm.rows import salted_join, with_group_totals
from foldcraft.llm.scratch import Store

BATCHES_PER_CONTRACTION = 50


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contracted(edges: DataFrame) -> DataFrame:
    """Contract the edges within each partition into stars rooted at their smallest node, preserving components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            table = pa.Table.from_batches(chunk)
            nodes, roots = local_connected_components(
                table["node"].to_numpy(), table["root"].to_numpy()
            )
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    return (
        edges.select("node", "root")
        .filter("node != root")
        .distinct()
        .mapInArrow(contract_partition, "node long, root long")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node must have degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbour_df = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_neighbour_df, "root", "node").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined_df = with_group_totals(
        edges, ["node"], "root", F.min("root").alias("lowest")
    )
    return joined_df.select(
        explode(array("node", "root")).alias("node"), col("lowest").alias("root")
    )


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given undirected edges (``node``, ``root``), map each node to its root: the smallest node in its component.

    Root nodes get no row of their own. The steps repeat until convergence, and the number of iterations grows
    logarithmically with component size.
    """
    edges = store(_contracted(edges))
    while not _is_star_forest(edges):
        edges = store(_contracted(_small_star(store(_large_star(edges)))))
    return edges
