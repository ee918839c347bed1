from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from foldcraft.models.base import REGRESSION
from foldcraft.models.registry import get_model_family
from foldcraft.operators import kdtree, neighbours
from foldcraft.operators.kdtree import KdTree
from foldcraft.operators.neighbours import nearest_neighbours
from tests.support import (
    assert_scalable_plan,
    make_labelled_df,
    brute_force_knn,
    get_executed_plan,
)


def search(spark, queries: np.ndarray, points: np.ndarray, **settings):
    input_dfs = (
        make_labelled_df(spark, matrix, np.zeros(len(matrix)))
        for matrix in (queries, points)
    )
    neighbours_df = nearest_neighbours(*input_dfs, "label", **settings)
    assert_scalable_plan(get_executed_plan(neighbours_df))
    neighbours_pdf = neighbours_df.toPandas().sort_values(["id", "place"])
    return [
        neighbours_pdf[name].to_numpy().reshape(len(queries), -1)
        for name in ("neighbour_id", "distance")
    ]


@pytest.mark.parametrize("power, queries_per_task", [(1, 200_000), (2, 20)])
def test_neighbours_are_exact_with_ties_duplicates_and_outliers(
    spark, monkeypatch, power, queries_per_task
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", queries_per_task)
    rng = np.random.default_rng(power)
    points, queries = (
        rng.integers(0, 25, (count, 3)).astype(float) for count in (6000, 600)
    )
    points[::3] = queries[::3] = 7.0
    queries[1], points[1] = [1e6, -1e6, 0], [-1e5, 0, 0]
    neighbour_ids, distances = search(spark, queries, points, k=5, power=power)
    expected_ids, expected_distances = brute_force_knn(queries, points, 5, power)
    assert np.array_equal(neighbour_ids, expected_ids)
    assert_allclose(distances, expected_distances)


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_points_when_fewer_than_k(spark, count):
    neighbour_ids, _ = search(
        spark, np.array([[9.0]]), np.arange(float(count))[:, None], k=5
    )
    assert neighbour_ids.tolist() == [list(range(count))[::-1]]


def test_kdtree_prunes_most_leaves_for_distant_query():
    points = np.random.default_rng(0).random((4000, 3)) * [1, 1, 0]
    tree = KdTree.over(
        points, leaf_size=50, min_leaf=5, box=np.array([[0, 0, 0], [1, 1, 0]])
    )
    query = np.array([[0.3, 0.3, 100.0]])
    _, leaves = tree.leaves_within(
        query, brute_force_knn(query, points, 5, 2)[1][:, -1] ** 2, power=2
    )
    assert 1 <= len(leaves) <= 4 < tree.leaf_count / 10


def test_slack_bounds_approximation_error(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(5000, 12))
    queries = rng.normal(size=(200, 12))
    _, distances = search(spark, queries, points, k=3, slack=1.0)
    exact_distances = brute_force_knn(queries, points, 3, 2)[1]
    assert (distances >= exact_distances - 1e-12).all() and (
        distances <= 2 * exact_distances
    ).all()
    assert np.isclose(distances, exact_distances).mean() > 0.8


def test_default_knn_family_finds_exact_neighbours(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(16_400, 20))
    queries = rng.normal(size=(100, 20))
    neighbour_ids, _ = search(
        spark,
        queries,
        points,
        k=5,
        **get_model_family("knn", REGRESSION).learner.search,
    )
    assert np.array_equal(neighbour_ids, brute_force_knn(queries, points, 5, 2)[0])


def test_probing_limits_cells_per_query_with_high_recall_in_100_dimensions(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    original_search = neighbours._search
    search_counts = []
    vectors = rng.normal(size=(16_600, 8)) @ rng.normal(size=(8, 100)) + rng.normal(
        size=(16_600, 100)
    )
    queries, points = vectors[:200], vectors[200:]

    def search_spy(queries_df, points_df, *args):
        search_counts.append(
            (queries_df.count(), points_df.select("cell").distinct().count())
        )
        return original_search(queries_df, points_df, *args)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    neighbour_ids, _ = search(
        spark,
        queries,
        points,
        k=5,
        **get_model_family("knn", REGRESSION, probes=12).learner.search,
    )
    assert search_counts == [(12 * len(queries), 64)]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(
                    brute_force_knn(queries, points, 5, 2)[0], neighbour_ids
                )
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "offset, scale, outlier", [(0, 1, 1), (1e9, 0.1, 1), (0, 1e-25, 1), (0, 1, 1e30)]
)
def test_high_dimensional_search_is_exact_without_per_axis_distances(
    monkeypatch, offset, scale, outlier
):
    points = offset + scale * np.random.default_rng(5).integers(
        0, 3, (5000, 30)
    ).astype(float)
    points[7] *= outlier
    queries = points[:300]
    distance_matrix = kdtree._distances(queries, points, 2)
    expected_ids = np.argsort(distance_matrix, kind="stable")[:, :5]
    monkeypatch.setattr(kdtree, "_distances", None)
    _, neighbour_ids, distances = kdtree.knn_within_radius(
        queries, points, np.full(300, np.inf), 5, 2, 1.0
    )
    assert neighbour_ids.tolist() == expected_ids.ravel().tolist()
    assert (
        distances.tolist()
        == np.take_along_axis(distance_matrix, expected_ids, axis=1).ravel().tolist()
    )
