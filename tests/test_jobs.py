from __future__ import annotations

import json
import shlex
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldcraft.__main__ import main
from foldcraft.models.base import REGRESSION
from foldcraft.models.linear import Ridge
from foldcraft.models.recipe import Recipe, join_shared_lookups
from foldcraft.operators import lookup
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.plans.features import select_features
from foldcraft.runtime import map_concurrently
from foldcraft.sources.bundles import load_model
from foldcraft.sources.tables import read_table
from tests.support import by_id, get_executed_plan, r2


@pytest.fixture
def new_prices(tmp_path) -> np.ndarray:
    """Write train.csv and test.csv, keyed by ``key``, and return the true prices omitted from test.csv."""
    rng = np.random.default_rng(6)
    df = pd.DataFrame(
        {"key": 2**53 + np.arange(300), "area (m.sq)": rng.normal(90, 20, 300)}
    )
    df["kind"] = rng.choice(["a", "b"], 300)
    df["sale price"] = (
        100 + 3 * df["area (m.sq)"] + 50 * (df.kind == "b") + rng.normal(size=300)
    )
    df[:250].to_csv(tmp_path / "train.csv", index=False)
    df[250:].drop(columns="sale price").to_csv(tmp_path / "test.csv", index=False)
    return df["sale price"][250:].to_numpy()


def read_output_prices(spark, path) -> list[float]:
    df = read_table(spark, str(path))
    assert df.dtypes == [("key", "bigint"), ("sale price", "double")]
    return by_id(df.withColumnRenamed("key", "id"), "sale price")


def test_cli_produces_ensemble_predictions_from_csv(spark, tmp_path, new_prices):
    def run_cli(command: str) -> None:
        main(shlex.split(f"{command} --id-col key --folds 2"))

    model_args = f"--model-dir {tmp_path}/models --label 'sale price'"
    search_space = json.dumps({"alpha": [0.01, 99]})
    run_cli(
        f"create-folds --input-path {tmp_path}/train.csv --output-path {tmp_path}/folds.csv --no-shuffle"
    )
    for model in ("Ridge", "lasso"):
        run_cli(
            f"train-folds --folded-path {tmp_path}/folds.csv --model {model} --space '{search_space}' {model_args}"
        )
    run_cli(
        f"score-ensemble --input-path {tmp_path}/test.csv --output-dir {tmp_path} --models Ridge lasso {model_args}"
    )
    assert (
        r2(new_prices, read_output_prices(spark, tmp_path / "Ridge_lasso_hard.csv"))
        > 0.99
    )


def test_bundles_share_one_salted_join_per_column(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', string(id)) AS seller", "sin(id) AS label"
    )
    monkeypatch.setattr(type(df), "freqItems", None)
    recipe = Recipe(Preprocessor.for_table(df, ["id", "label"], "label"), Ridge())
    bundles = map_concurrently(
        spark, lambda fold: recipe.fit(df.where(f"id % 5 <> {fold}")), range(3)
    )
    assert len(bundles[0].features.encoder.vocabulary.domain_of("seller").frequent) == 1
    joined_df, shared_lookup_bundles = join_shared_lookups(df, bundles * 5)
    for i, bundle in enumerate(shared_lookup_bundles):
        joined_df = bundle.transform(joined_df).withColumnRenamed("prediction", f"p{i}")
    assert get_executed_plan(joined_df).count(
        "Join "
    ) == 1 and "_salt" in get_executed_plan(joined_df)
    assert by_id(joined_df, "p13") == by_id(bundles[1].transform(df), "prediction")


def test_saved_selector_reproduces_written_output(spark, tmp_path, new_prices):
    paths = f"{tmp_path}/train.csv", f"{tmp_path}/out"
    select_features(
        spark, *paths, "sale price", REGRESSION, model="ridge", id_col="key"
    )
    selected_df = load_model(spark, f"{tmp_path}/out/selector").transform(
        read_table(spark, f"{tmp_path}/train.csv")
    )
    assert selected_df.columns == ["key", "area (m.sq)"]
    assert sorted(selected_df.collect()) == sorted(
        read_table(spark, f"{tmp_path}/out/selected.parquet").collect()
    )
    assert read_table(spark, f"{tmp_path}/out/importances.csv").columns == [
        "Feature",
        "Importance",
    ]
