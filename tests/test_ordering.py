from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest

from foldcraft.operators import lookup, ordering
from foldcraft.operators.lookup import lookup_join
from foldcraft.operators.ordering import RowOrder, running_totals, with_row_index
from foldcraft.operators.quantiles import (
    equal_width_bins,
    quantile_bins,
    quantile_edges,
)
from tests.support import NAN, by_id, make_column_df, get_executed_plan, make_df


@pytest.fixture(params=["few ranges", "many ranges"])
def any_range_count(request, monkeypatch):
    """Run each test with the default range size and with a small one that simulates partitioning a large table."""
    if request.param == "many ranges":
        monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 10)


def test_row_index_follows_id_order_with_sparse_and_extreme_ids(spark, any_range_count):
    ids = [
        *range(2**63 - 300, 2**63),
        -(2**63),
        *random.Random(1).sample(range(-(10**12), 10**12), 2000),
    ]
    assert by_id(
        with_row_index(make_df(spark, [(i,) for i in ids], "id bigint")), "pos"
    ) == list(range(len(ids)))


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_random_row_index_depends_on_seed_but_not_partitioning(
    spark, id_type, any_range_count
):
    df = spark.range(1500).selectExpr(f"{id_type}(id) AS id")
    positions = by_id(with_row_index(df, seed=7), "pos")
    assert sorted(positions) == list(range(1500))
    assert positions == by_id(with_row_index(df.repartition(5), seed=7), "pos")
    assert positions != by_id(with_row_index(df, seed=8), "pos")


def test_skewed_group_is_ranked_across_multiple_tasks(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 40) AS g")
    order = RowOrder(df, "id", "g")
    assert len(order._cells[-1]) >= 8
    assert order.numbered("pos").filter("g = -1 AND pos <> id / 3").isEmpty()
    assert "SinglePartition" not in get_executed_plan(order.numbered("pos"))


def test_high_cardinality_groups_use_wider_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_CELLS", 100)
    order = RowOrder(spark.range(4000), "id", "id % 40")
    assert order.numbered("pos").filter("pos = id DIV 40").count() == 4000
    with pytest.raises(ValueError, match="groups"):
        RowOrder(spark.range(4000), "id", "id % 400")


def test_running_totals_per_group_with_null_group_key(spark, any_range_count):
    rows = [(i, [None, "a", "a"][i % 3], (i * 37) % 1201, i % 7) for i in range(1200)]
    result_rows = running_totals(
        make_df(spark, rows, "id int, g string, k int, v int"), "k", {"v": "v"}, ["g"]
    ).collect()
    for group in (None, "a"):
        group_rows = sorted(
            (row for row in result_rows if row.g == group), key=lambda row: row.k
        )
        assert [row.v_so_far for row in group_rows] == list(
            accumulate(row.v for row in group_rows)
        )
        assert {row.v_total for row in group_rows} == {
            sum(v for _, g, _, v in rows if g == group)
        }


def test_quantiles_are_exact_on_skewed_data_with_many_ties(spark, any_range_count):
    rng = np.random.default_rng(0)
    skewed_values = np.where(rng.random(5000) < 1 / 3, 1.5, rng.lognormal(size=5000))
    df = make_df(
        spark,
        [(x, -1e12 * x, None) for x in skewed_values],
        "a double, b double, c double",
    )
    a_edges, b_edges, c_edges = quantile_edges(df, ["a", "b", "c"], 10)
    assert a_edges == pytest.approx(
        np.quantile(skewed_values, np.linspace(0, 1, 11)), rel=1e-12
    )
    assert b_edges == pytest.approx(
        [-1e12 * edge for edge in reversed(a_edges)], rel=1e-12
    )
    assert c_edges == []


def test_quantile_bins_merge_duplicate_edges(spark):
    df = make_column_df(
        spark, [1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0, 10.0, None, NAN], "double"
    )
    assert by_id(quantile_bins(df, "x", 5), "bin") == [
        0,
        0,
        0,
        0,
        0,
        1,
        2,
        2,
        None,
        None,
    ]


def test_equal_width_bins_are_right_closed(spark):
    binned_df = equal_width_bins(
        make_column_df(spark, [0.0, 2.5, 5.0, 7.5, 10.0, NAN], "double"), "x", 4
    )
    assert by_id(binned_df, "bin") == [0, 0, 1, 2, 3, None]
    assert by_id(binned_df, "lo") == [-0.01, -0.01, 2.5, 5.0, 7.5, None]
    assert equal_width_bins(make_column_df(spark, [3.0], "double"), "x", 4).select(
        "bin", "lo", "hi"
    ).first() == (0, 3, 3)


@pytest.mark.parametrize(
    "limit, join", [(lookup.MAX_BROADCAST_BYTES, "BroadcastHashJoin"), (0, "_salt")]
)
def test_lookup_join_preserves_all_rows_when_broadcast_or_salted(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS k"
    )
    joined_df = lookup_join(
        df, spark.range(100).selectExpr("id AS k", "-id AS v"), "k", spread_by="id"
    )
    assert join in get_executed_plan(joined_df)
    assert by_id(joined_df, "v") == [
        [-5, -i if i < 100 else None, None][i % 3] for i in range(3000)
    ]
