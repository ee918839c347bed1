from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.ml import Pipeline

from foldcraft.operators import lookup, vocabulary
from foldcraft.operators.cleaning import (
    LabelledBins,
    apply_bins,
    classify_by_thresholds,
    fill_missing,
    with_class_weights,
)
from foldcraft.operators.encoding import CategoricalEncoder, encode_jointly
from foldcraft.operators.frames import ORIGIN_INDEX_COL, array_to_columns, union_sources
from foldcraft.operators.leak_free import (
    with_out_of_fold_codes,
    with_out_of_fold_scaling,
)
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.operators.scaling import Standardizer
from foldcraft.sources.bundles import load_model, save_model
from foldcraft.stages import NotFittedError, Stage
from tests.support import NAN, by_id, make_column_df, get_executed_plan, make_df


@pytest.fixture(params=["inline", "broadcast", "salted"])
def any_lookup(request, monkeypatch):
    """Lower the size thresholds so that small vocabularies exercise each lookup strategy."""
    if request.param != "inline":
        monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", 0)
    if request.param == "salted":
        monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)


def test_saved_encoder_transforms_new_rows(spark, tmp_path, any_lookup):
    schema = "id int, size double, kind string, tone string"
    rows = [
        (1, 10.9, "c", "x"),
        (2, 2.0, "a", None),
        (3, NAN, "d", "X"),
        (4, -2.9, "b", "nan"),
    ]
    train_df = make_df(spark, rows, schema)
    save_model(
        spark,
        CategoricalEncoder(label=["size"], binary=["kind"], one_hot=["tone"]).fit(
            train_df
        ),
        str(tmp_path),
    )
    encoder = load_model(spark, str(tmp_path))
    test_df = make_df(
        spark, [(1, 10.0, "b", "X"), (2, None, "c", None), (3, 7.0, "z", "x ")], schema
    )
    encoded_df = encoder.transform(test_df)
    assert encoded_df.columns == [
        "id",
        "size",
        "tone_X",
        "tone_nan",
        "tone_x~2",
        "kind_0",
        "kind_1",
        "kind_2",
    ]
    assert sorted(encoded_df.collect()) == [
        (1, 3, 1, 0, 0, 1, 0, 0),
        (2, 0, 0, 1, 0, 0, 0, 1),
        (3, -1, 0, 0, 0, 0, 0, 0),
    ]
    assert by_id(encoder.sparse_indicators(test_df), "ones") == [[0], [1], []]
    assert sorted(encoder.indicator_names(spark).collect()) == [
        (0, "tone_X"),
        (1, "tone_nan"),
        (2, "tone_x"),
    ]


def test_label_encoding_orders_untruncated_strings_by_code_point(spark, any_lookup):
    levels = [
        "",
        " ",
        "${x}",
        "'",
        "Z",
        "a" * 9000 + "1",
        "a" * 9000 + "2",
        "é",
        "é",
        "～",
        "\U0001f600",
    ]
    df = make_column_df(spark, levels[::-1], "string", "`odd.name`")
    encoded_df = CategoricalEncoder(label=["odd.name"]).fit(df).transform(df)
    assert by_id(encoded_df, "odd.name") == list(range(11))[::-1]


def test_auto_mode_counts_null_as_a_level_and_fixes_encoding_at_fit_time(spark):
    rows = [(i, str(i % 5), None if i == 9 else str(i % 5)) for i in range(10)]
    train_df = make_df(spark, rows, "id int, a string, b string")
    encoder = CategoricalEncoder.in_mode("auto", ["b", "a"]).fit(train_df)
    assert encoder.transform(train_df.limit(1)).columns == [
        "id",
        *(f"a_{i}" for i in range(5)),
        "b_0",
        "b_1",
        "b_2",
    ]


def test_ordinal_encoding_uses_declared_levels(spark):
    df = make_column_df(spark, ["Gd", "gd", None, "NA"], "string")
    encoder = CategoricalEncoder(ordinal={"x": ["nan", "NA", "Po", "Gd"]})
    assert by_id(encoder.fit(df).transform(df), "x") == [3, -1, 0, 1]


def test_missing_column_is_filled_with_a_warning(spark):
    encoder = CategoricalEncoder(label=["x"]).fit(
        make_column_df(spark, ["a", "-9999999"], "string")
    )
    with pytest.warns(UserWarning, match="Absent categorical"):
        assert by_id(encoder.transform(spark.range(2)), "x") == [0, 0]


def test_encoder_fitted_on_empty_input_treats_levels_as_unseen(spark):
    encoder = CategoricalEncoder(label=["x"]).fit(make_column_df(spark, [], "string"))
    assert by_id(encoder.transform(make_column_df(spark, ["a"], "string")), "x") == [-1]


def test_joint_encoding_indexes_train_levels_first_and_returns_both_tables(spark):
    train_df = make_df(spark, [(9, "q", 1)], "id int, x string, y int")
    test_df = make_df(spark, [(1, "p")], "id int, x string")
    result = encode_jointly(train_df, test_df, ["x"], "binary")
    assert result.train.first().asDict() == {"id": 9, "y": 1, "x_0": 0, "x_1": 1}
    assert result.test.first().asDict() == {"id": 1, "x_0": 1, "x_1": 0}


@pytest.mark.parametrize("mode", ["auto", "label"])
def test_joint_vocabulary_is_built_with_one_shuffle(spark, mode):
    df = spark.range(20).selectExpr("id", "id % 7 AS x")
    with patch.object(
        vocabulary, "materialized", wraps=vocabulary.materialized
    ) as materialized_spy:
        encode_jointly(df, df, ["x"], mode)
    plan = get_executed_plan(materialized_spy.call_args.args[0].select("*"))
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan


@pytest.mark.parametrize("kept", ["TRUE", "FALSE"])
def test_joint_level_order_handles_null_ids_duplicate_ids_and_empty_input(
    spark, monkeypatch, kept
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", 0)
    train_rows = [
        (2**62, "late"),
        (None, "no id"),
        (5, None),
        (5, None),
        (7, ""),
        (None, ""),
        (9, "nan"),
    ]
    train_df = make_df(spark, train_rows, "id bigint, x string").filter(kept)
    test_rows = [(-(2**62), "new"), (1, "late"), (2, "no id"), (5, "newer"), (8, None)]
    test_df = make_df(spark, test_rows, "id bigint, x string")
    union_df = union_sources({"train": train_df, "test": test_df})
    reference_encoder = CategoricalEncoder(
        binary=["x"], appearance_order=[ORIGIN_INDEX_COL, "id"]
    ).fit(union_df)
    expected = {
        "TRUE": ["no id", "nan", "", "late", "new", "newer"],
        "FALSE": ["new", "late", "no id", "newer", "nan"],
    }
    for encoder in (
        reference_encoder,
        encode_jointly(train_df, test_df, ["x"], "binary").encoder,
    ):
        assert [
            row.level
            for row in encoder.vocabulary.codes_of("x").orderBy("code").collect()
        ] == expected[kept]


def test_salted_joins_shuffle_codes_instead_of_strings_for_other_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", 3)
    rows = [
        (
            i % 25 or None,
            f"s{i}" if i % 9 else None,
            i % 17,
            f"m{i % 6}" if i else "",
            ["a", "", None][i % 3],
        )
        for i in range(30)
    ]
    df = make_df(
        spark,
        rows + rows[:4],
        "id int, seller string, street int, model string, tone string",
    )
    encoder = CategoricalEncoder(
        label=["seller", "street", "model"], one_hot=["tone"]
    ).fit(df.filter("id < 20"))
    without_shuffle = encoder.transform(df).collect()
    monkeypatch.setattr(
        lookup, "MAX_BROADCAST_BYTES", encoder.vocabulary.domain_of("model").n_bytes
    )
    encoded_df = encoder.transform(df)
    node = encoded_df._jdf.queryExecution().optimizedPlan()
    shuffled_cols = []
    while node.children().nonEmpty():
        is_join = node.nodeName() == "Join"
        node = node.children().head()
        if is_join and "_salt" in (columns := set(node.schema().fieldNames())):
            shuffled_cols.append(columns - {"id", "_salt"})
    assert shuffled_cols == [
        {"_code0", "_level1", "_code2", "_code3"},
        {"_level0", "_level1", "_code2", "_code3"},
    ]
    assert sorted(encoded_df.collect(), key=str) == sorted(without_shuffle, key=str)


def test_invalid_usage_raises(spark):
    with pytest.raises(ValueError, match="Unknown encoding mode"):
        CategoricalEncoder.in_mode("hashing", ["x"])
    with pytest.raises(ValueError, match="only one encoding"):
        CategoricalEncoder(label=["id"], binary=["id"]).fit(spark.range(1))
    with pytest.raises(NotFittedError):
        CategoricalEncoder().transform(spark.range(1))
    with pytest.raises(ValueError, match="one label for each"):
        LabelledBins([0, 1, 2], ["low"])


def test_standardizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    rows = [(i, x, 0.1, None) for i, x in enumerate([1.0, 2.0, 3.0, NAN])]
    df = make_df(spark, rows, "id int, a double, b double, c int")
    scaled_df = Standardizer(["a", "b", "c"]).fit(df).transform(df)
    assert by_id(scaled_df, "a") == pytest.approx([-(1.5**0.5), 0, 1.5**0.5, None])
    assert by_id(scaled_df, "b") == [0] * 4 and by_id(scaled_df, "c") == [None] * 4


def test_labelled_bins_are_right_open_and_skip_missing_columns(spark):
    years_df = make_column_df(
        spark, [1899.0, 1900.0, 1909.9, 1910.0, 2009.0, 2010.0, None, NAN], "double"
    )
    bins = dict.fromkeys(["x", "absent"], LabelledBins.decades(1900, 2010, "none"))
    expected = [
        "none",
        "1900-09",
        "1900-09",
        "1910-19",
        "2000-09",
        "none",
        "none",
        "none",
    ]
    assert by_id(apply_bins(years_df, bins), "x_binned") == expected
    assert by_id(fill_missing(years_df, {"x": 0, "absent": 0}), "x")[-3:] == [
        2010,
        0,
        0,
    ]


def test_thresholds_class_weights_and_array_expansion(spark):
    values_df = make_column_df(spark, [2.5, 2.6, 4.8, 4.9, NAN], "double")
    assert by_id(classify_by_thresholds(values_df, "x", [2.5, 4.8]), "prediction") == [
        0,
        1,
        1,
        2,
        None,
    ]
    labels_df = make_column_df(spark, ["a", "a", "b", None], "string")
    assert by_id(with_class_weights(labels_df, "x"), "weight") == [1, 1, 2, None]
    expanded_df = array_to_columns(
        make_column_df(spark, [[1.0, NAN, 3.0], [4.0], None], "array<double>"), "x", 2
    )
    assert (
        by_id(expanded_df, "feat_0") == [1, 4, None]
        and by_id(expanded_df, "feat_1") == [None] * 3
    )


def test_preprocessor_features_match_across_output_formats(spark, tmp_path):
    rows = [(0, None, 1905, "a", 7), (1, 2.0, None, "b", 7)]
    df = make_df(spark, rows, "id int, area double, year int, kind string, spare int")
    cleaning_params = {
        "fill": {"area": 0},
        "bins": {"year": LabelledBins.decades(1900, 1920)},
    }
    encoder = CategoricalEncoder(label=["kind"], one_hot=["year_binned"])
    fitted_model = Preprocessor(["area"], encoder=encoder, **cleaning_params).fit(df)
    save_model(spark, fitted_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    names = ["numeric__area", "categorical__kind"]
    names += ["categorical__year_binned_1900-09", "categorical__year_binned_missing"]
    assert loaded_model.feature_names() == names and loaded_model.unused == [
        "id",
        "spare",
    ]
    assert by_id(loaded_model.transform(df), "features") == [
        [-1, 0, 1, 0],
        [1, 1, 0, 1],
    ]
    assert sorted(loaded_model.transform(df).drop("features").collect()) == sorted(
        df.collect()
    )
    assert sorted(loaded_model.to_columns(df).collect()) == [
        (0, -1, 0, 1, 0),
        (1, 1, 1, 0, 1),
    ]
    entries = sorted(loaded_model.keeping([0, 3]).to_entries(df).collect())
    assert entries == [(0, names[0], -1), (1, names[3], 1), (1, names[0], 1)]
    cleaned_df = Preprocessor(**cleaning_params).fit(df).to_columns(df)
    assert cleaned_df.columns == ["id", "area", "kind", "spare", "year_binned"]


def test_stages_work_in_mllib_pipeline(spark, tmp_path):
    df = make_column_df(spark, ["b", "a"], "string")
    save_model(
        spark,
        Pipeline(stages=[CategoricalEncoder(label=["x"]), Standardizer(["x"])]).fit(df),
        str(tmp_path),
    )
    assert by_id(load_model(spark, str(tmp_path)).transform(df), "x") == [1, -1]


def test_single_pass_preprocessor_fit_matches_per_fold_fits(spark):
    rows = [
        (i, i % 4 - 1, f"v{i * i % 13}", None if i == 5 else 1e6 + i * i % 11)
        for i in range(30)
    ]
    folds_df = make_df(spark, rows, "id int, kfold int, kind string, size double")
    preprocessor = Preprocessor.for_table(folds_df, ["id", "kfold"], "binary")
    single_pass_models = preprocessor.fit_per_fold(folds_df, [2, 0])
    for actual, expected in zip(
        single_pass_models, Stage.fit_per_fold(preprocessor, folds_df, [2, 0])
    ):
        assert actual.encoder.vocabulary == expected.encoder.vocabulary
        assert actual.scaler.scales["size"] == pytest.approx(
            expected.scaler.scales["size"], rel=1e-9
        )


def test_single_pass_encoder_fit_matches_per_fold_fits(spark, tmp_path, any_lookup):
    rows = [(i, i % 3, f"v{i * i % 23}", 40 - i) for i in range(30)]
    folds_df = make_df(spark, rows, "id int, kfold int, kind string, size int")
    encoder = CategoricalEncoder(label=["kind"], binary=["size"])
    first_model, second_model = encoder.fit_per_fold(folds_df, [2, 0])
    save_model(spark, second_model, str(tmp_path / "encoder"))
    single_pass_models = [first_model, load_model(spark, str(tmp_path / "encoder"))]
    for actual, expected in zip(
        single_pass_models, Stage.fit_per_fold(encoder, folds_df, [2, 0]), strict=True
    ):
        assert sorted(actual.transform(folds_df).collect()) == sorted(
            expected.transform(folds_df).collect()
        )


def test_frequent_levels_are_computed_from_training_folds_only(spark):
    folds_df = spark.range(3300).selectExpr(
        "id", "int(id < 300) AS kfold", "string(id) AS seller"
    )
    models = CategoricalEncoder(label=["seller"]).fit_per_fold(folds_df, [0, 1])
    domains = [model.vocabulary.domain_of("seller") for model in models]
    assert [(domain.size, len(domain.frequent)) for domain in domains] == [
        (300, 300),
        (3000, 0),
    ]


def test_out_of_fold_features_match_per_fold_fits(spark):
    rows = [
        (
            i,
            i % 3,
            None if i == 4 else f"v{i * i % 17}",
            None if i == 5 else float(i * i % 11),
        )
        for i in range(20)
    ]
    folds_df = make_df(spark, rows, "id int, kfold int, kind string, size double")
    actual_df = with_out_of_fold_codes(
        with_out_of_fold_scaling(folds_df, {"size": "scaled"}, 3), {"kind": "code"}, 3
    )
    for fold in range(3):
        pipeline = Pipeline(
            stages=[CategoricalEncoder(label=["kind"]), Standardizer(["size"])]
        )
        expected_df = pipeline.fit(folds_df.filter(f"kfold <> {fold}")).transform(
            folds_df.filter(f"kfold = {fold}")
        )
        assert by_id(actual_df.filter(f"kfold = {fold}"), "code") == by_id(
            expected_df, "kind"
        )
        assert by_id(actual_df.filter(f"kfold = {fold}"), "scaled") == pytest.approx(
            by_id(expected_df, "size")
        )
