"""Tests that linear model tuning shares scans across folds and encodings without changing the scores."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from numpy.testing import assert_allclose

from foldcraft.models import base, linear, tuning
from foldcraft.models.linear import Lasso, LeastSquares, Ridge
from foldcraft.models.recipe import Recipe
from foldcraft.models.tuning import search_recipe
from foldcraft.operators import encoding, recoding, vocabulary
from foldcraft.operators.cleaning import LabelledBins
from foldcraft.operators.encoding import CategoricalEncoder
from foldcraft.operators.metrics import Scorer
from foldcraft.operators.preprocessing import Preprocessor
from tests.support import NAN, by_id, get_executed_plan, make_df

RELATIVE_ERROR = Scorer.of(
    "relative", "avg(abs(actual - predicted) / actual)", larger_is_better=False
)
PREPROCESSOR = Preprocessor(
    scaled=["area", "stamp", "lots"],
    unscaled=["rooms"],
    encoder=CategoricalEncoder(
        label=["street"],
        ordinal={"grade": ["nan", "Fa", "Gd"]},
        auto=["kind", "year_binned"],
    ),
    fill={"area": 0, "stamp": 0, "lots": 0},
    bins={"year": LabelledBins.decades(1900, 1920)},
)


@pytest.fixture(scope="module")
def folded(spark):
    """Return a DataFrame with missing values, duplicate rows and rows not assigned to any fold.

    Some categories appear in only one fold, and ``lots`` is constant in all folds but one.
    """
    rows = [
        (
            i,
            fold := i % 4 - 1,
            {5: None, 6: NAN}.get(i % 19, i * i % 31 * 1.5),
            1e12 + i * i % 7,
            0.1 + i % 3 * (fold == 1),
            i % 5 or None,
            i % 3 if i % 37 else i,
            [None, "Fa", "Gd", "gd", ""][i * i % 13 % 5],
            {9: "rare", 12: "unfolded"}.get(i, ["z", "", None, "Z", "nan"][i % 7 % 5]),
            None if i % 11 == 3 else 1895 + i * 3 % 29,
            None if i % 23 == 2 else 100.0 + i * i % 31 + 9 * (i % 7) + i % 13,
        )
        for i in range(160)
    ]
    feature_schema = "area double, stamp double, lots double, rooms int, street int, grade string, kind string, year int"
    return make_df(
        spark, rows + rows[40:50], f"id int, kfold int, {feature_schema}, price double"
    ).localCheckpoint()


@pytest.mark.parametrize(
    "learner, space, metric",
    [
        (Ridge, {"alpha": [0.1, 10.0], "max_one_hot": [4, 2]}, RELATIVE_ERROR),
        (Lasso, {"alpha": [0.01, 1.0], "max_one_hot": [3, 5]}, "rmse"),
        (LeastSquares, {"fit_intercept": [True, False], "max_one_hot": [1, 2]}, "r2"),
    ],
)
def test_shared_scan_scores_match_separate_scans_per_fold_and_encoding(
    folded, learner, space, metric
):
    recipe = Recipe(PREPROCESSOR, learner(label="price"))
    with patch.object(
        linear, "grouped_moments", wraps=linear.grouped_moments
    ) as moments_spy:
        shared_search = search_recipe(recipe, folded, space, 4, 3, metric)
    with patch.object(tuning, "plain_features", return_value=None):
        separate_search = search_recipe(recipe, folded, space, 4, 3, metric)
    assert moments_spy.call_count == 1
    assert_allclose(shared_search.fold_scores, separate_search.fold_scores, rtol=1e-10)


def test_category_discovery_and_candidate_scoring_each_use_one_scan(folded):
    space = {"alpha": [0.1, 1.0], "max_one_hot": [4, 5]}
    with (
        patch.object(
            encoding, "find_levels", wraps=encoding.find_levels
        ) as find_levels_spy,
        patch.object(base, "metric_table", wraps=base.metric_table) as metric_table_spy,
    ):
        search = search_recipe(
            Recipe(PREPROCESSOR, Ridge(label="price")),
            folded,
            space,
            4,
            4,
            RELATIVE_ERROR,
        )
    assert find_levels_spy.call_count == metric_table_spy.call_count == 1
    assert (
        get_executed_plan(metric_table_spy.call_args.args[0]).count("Scan ExistingRDD")
        == 1
    )
    assert search.skipped_folds == [3]


@pytest.mark.parametrize("kept", ["kfold = 0", "FALSE"])
def test_search_raises_without_training_rows(folded, kept):
    with pytest.raises(ValueError, match="no labelled rows"):
        search_recipe(
            Recipe(PREPROCESSOR, Ridge(label="price")),
            folded.filter(kept),
            {"alpha": [1.0]},
            1,
            3,
            "mae",
        )


def test_plain_features_returns_none_for_unimputed_or_high_cardinality_columns(folded):
    def get_plain_features(**settings):
        return recoding.plain_features(
            folded, Preprocessor(**settings).fit_per_fold(folded, range(3))
        )

    assert get_plain_features(scaled=["area"], fill={"area": 0}) is not None
    assert (
        get_plain_features(scaled=["area"]) is None
        and get_plain_features(scaled=["area"], fill={"area": NAN}) is None
    )
    assert get_plain_features(encoder=CategoricalEncoder(binary=["id"])) is None


@pytest.mark.parametrize("inline_levels", [vocabulary.MAX_INLINE_LEVELS, 0])
def test_shared_fit_at_higher_one_hot_limit_matches_standalone_fit(
    folded, monkeypatch, inline_levels
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", inline_levels)
    preprocessor = Preprocessor(
        encoder=CategoricalEncoder(auto=["street", "kind"], max_one_hot=4)
    )
    (shared,) = preprocessor.fit_per_limit(folded, [0], [4, 2])[4]
    (standalone,) = preprocessor.fit_per_fold(folded, [0])
    assert shared.feature_names() == standalone.feature_names()
    assert by_id(shared.transform(folded), "features") == by_id(
        standalone.transform(folded), "features"
    )
    assert (recoding.plain_features(folded, [shared] * 9) is None) == (
        inline_levels == 0
    )
