from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from foldcraft.operators.correlation import CorrelationFilter, rank_by_label_correlation
from foldcraft.operators.feature_scores import (
    classification_feature_scores,
    linear_f_scores,
    mutual_information,
)
from foldcraft.operators.moments import pairwise_correlations
from tests.support import NAN, make_df


def collect_by_name(df) -> dict:
    return {name: tuple(values) for name, *values in df.collect()}


@pytest.mark.parametrize("partitions", [1, 40])
def test_correlations_use_pairwise_complete_rows(spark, partitions):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "constant": 0.1, "empty": NAN})
    pdf["offset"] = np.where(
        rng.random(300) < 0.2, NAN, 1e6 + pdf.a + rng.normal(size=300)
    )
    pdf["sometimes"] = pdf.a.where(pdf.index % 2 == 1)
    pdf["flat_then"] = np.where(pdf.index % 2 == 1, 0.3, 1e3 * pdf.a)
    df = make_df(
        spark, pdf.to_numpy().tolist(), ", ".join(f"{name} double" for name in pdf)
    )
    counts, correlations = pairwise_correlations(df.repartition(partitions), list(pdf))
    assert_allclose(counts, pdf.notna().T.astype(int) @ pdf.notna().astype(int))
    assert_allclose(correlations, pdf.corr(), atol=1e-8)


def test_correlation_filter_drops_columns_correlated_with_already_dropped_columns(
    spark,
):
    rows = zip([1, 2, 3, 4, 5], [2, 1, 3, 4, 5], [2, 1, 3, 5, 4], [7] * 5)
    df = make_df(spark, rows, "a int, b int, c int, d int")
    assert CorrelationFilter("abcd", 0.85).fit(df).transform(df).columns == ["a", "d"]
    ranking_df = rank_by_label_correlation(df, "dcb", "a").orderBy("place")
    assert [row.feature for row in ranking_df.collect()] == list("bcd")


def test_undefined_scores_are_null(spark):
    rows = [
        (y, x, 0.1 + y, -x, 0.0, None)
        for y, x in [(0, 1.0), (0, 3.0), (1, 5.0), (1, 7.0)]
    ]
    df = make_df(
        spark,
        rows,
        "y int, x double, perfect double, negative double, zero double, empty double",
    )
    feature_columns = df.columns[1:]
    scores = collect_by_name(classification_feature_scores(df, feature_columns, "y"))
    assert scores["x"] == (4, 8, 4, False) and scores["negative"] == (4, 8, None, True)
    assert (
        scores["perfect"][1] is None
        and scores["zero"][1:3] == (None, None)
        and scores["empty"][0] == 0
    )
    f_scores = collect_by_name(linear_f_scores(df, feature_columns, "y"))
    assert [score for _, score in f_scores.values()] == pytest.approx(
        [8, None, 8, None, None]
    )
    mutual_info = collect_by_name(mutual_information(df, feature_columns, "y"))
    assert mutual_info["perfect"] == pytest.approx((4, 2, math.log(2)))
    assert mutual_info["zero"] == (4, 1, 0) and mutual_info["empty"] == (0, 0, None)
