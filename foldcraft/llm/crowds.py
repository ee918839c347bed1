"""Linear-time linking of very large near-duplicate clusters.

Each shingle set in such a cluster is compared with a single centre set, and those close enough are connected through
it. Jaccard distance satisfies the triangle inequality, so sets within half the distance threshold of the centre also
match pairwise. In both cases, no pairs need to be compared within the dense cluster (the ``crowd`` column). Sets
further from the centre fall back to the general exact search.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    expr,
    length,
    struct,
    substring,
)

from foldcraft.llm.rows import salted_join, with_group_totals
from foldcraft.llm.scratch import Store
from foldcraft.runtime import create_summary_df

ANCHOR_SHINGLES = 3
# Smaller clusters are cheap enough for the general search. This threshold affects performance only, not results.
MIN_CROWD = 512


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    shingle_columns = (
        (np.frombuffer(value.as_py(), np.int64) for value in column)
        for column in (left, right)
    )
    return pa.array(
        [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(*shingle_columns)
        ],
        pa.int64(),
    )


def find_dense_clusters(
    nodes: DataFrame, min_similarity: Fraction, store: Store
) -> DataFrame:
    """Return ``node``, ``crowd`` (cluster ID) and ``n_links`` (number of other sets in it) for each clustered node.

    When at least ``MIN_CROWD`` nodes share an anchor shingle, the one with the highest ``typicality`` becomes the
    centre, and its ID is the cluster ID. A node joins the cluster if its Jaccard similarity to the centre is at least
    ``min_similarity``.
    """
    anchor_shingles = explode(
        array(*(substring("anchor", 8 * i + 1, 8) for i in range(ANCHOR_SHINGLES)))
    )
    anchors_df = nodes.select(
        "node", "typicality", anchor_shingles.alias("shingle")
    ).filter(length("shingle") > 0)
    agg_exprs = count("*").alias("holders"), F.max(struct("typicality", "node")).alias(
        "centre"
    )
    hot_keys_df = with_group_totals(anchors_df, ["shingle"], "node", *agg_exprs).filter(
        col("holders") >= MIN_CROWD
    )
    candidates_df = store(
        hot_keys_df.groupBy("node").agg(F.max("centre")["node"].alias("crowd"))
    )
    if candidates_df.count() == 0:
        return create_summary_df(
            nodes.sparkSession, [], "node long, crowd long, n_links long"
        )

    centres_df = nodes.selectExpr(
        "node AS crowd", "size AS centre_size", "shingles AS centre_shingles"
    )
    pairs_df = salted_join(
        nodes.join(candidates_df, "node"), centres_df, "crowd", "node"
    )
    overlap = arrow_udf(_intersection_sizes, "long")("shingles", "centre_shingles")
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator
    similar_df = pairs_df.filter(
        overlap * (numerator + denominator) >= expr("size + centre_size") * numerator
    )
    members_df = store(similar_df.select("node", "crowd", "copies"))
    link_counts_df = with_group_totals(
        members_df, ["crowd"], "node", (F.sum("copies") - 1).alias("n_links")
    )
    return store(
        link_counts_df.filter("n_links > 0").select("node", "crowd", "n_links")
    )


def join_across_clusters(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Join two DataFrames on a key without generating pairs of rows from the same cluster (``crowd``)."""
    right = right.withColumnRenamed("crowd", "other_crowd")
    cluster_keys_df = right.select(on, "other_crowd").dropna().distinct()
    cross_cluster_df = (
        left.join(cluster_keys_df, on)
        .filter("NOT crowd <=> other_crowd")
        .join(right, [on, "other_crowd"])
    )
    return left.join(right.filter("other_crowd IS NULL"), on).unionByName(
        cross_cluster_df
    )
