"""Feature selection job: select a table's features and write the results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from foldcraft.models.base import CLASSIFICATION
from foldcraft.models.registry import get_model_family
from foldcraft.models.selection import METHODS, FeatureSelector, write_importances
from foldcraft.operators.encoding import CategoricalEncoder
from foldcraft.operators.folds import FOLD_COL
from foldcraft.operators.frames import numeric_columns, string_columns
from foldcraft.runtime import run_concurrently
from foldcraft.sources.bundles import save_model
from foldcraft.sources.tables import read_table, write_parquet


def select_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    label: str,
    task: str = CLASSIFICATION,
    methods: Sequence[str] = METHODS,
    keep: int | None = None,
    scorers: Sequence[str] | None = None,
    model: str = "forest",
    settings: Mapping[str, object] | None = None,
    encode_strings: bool = True,
    id_col: str = "id",
) -> DataFrame:
    """Run feature selection on the numeric and label-encoded string columns, and return a per-column report.

    Writes the id and standardised selected columns to ``selected.parquet``, the scores to
    ``importances.csv``, and the fitted pipeline to ``selector`` for applying the same selection to new data.
    """
    df = read_table(spark, input_path)
    non_feature_cols = [id_col, label, FOLD_COL]
    encoder = CategoricalEncoder(
        label=string_columns(df, non_feature_cols) if encode_strings else (),
        id_col=id_col,
    ).fit(df)
    encoded_df = encoder.transform(df)
    learner = get_model_family(model, task, **settings or {}).learner
    feature_cols = numeric_columns(encoded_df, non_feature_cols)
    selector = FeatureSelector(
        feature_cols, label, task, methods, keep, learner, scorers, id_col=id_col
    ).fit(encoded_df)
    run_concurrently(
        spark,
        lambda: write_importances(
            spark, selector.importances, f"{output_dir}/importances.csv"
        ),
        lambda: write_parquet(
            selector.transform(encoded_df), f"{output_dir}/selected.parquet"
        ),
        lambda: save_model(
            spark, PipelineModel([encoder, selector]), f"{output_dir}/selector"
        ),
    )
    return selector.report(spark)
