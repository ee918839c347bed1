"""Streaming tests that stop each query, add input files, and restart it from the same checkpoint."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from foldcraft.models.linear import LeastSquares
from foldcraft.models.recipe import Recipe
from foldcraft.operators import lookup, vocabulary
from foldcraft.operators.preprocessing import Preprocessor
from foldcraft.sources.bundles import save_model
from foldcraft.streaming.running import STATE_STORE_SETTINGS, stream_table
from foldcraft.streaming.scoring import score_stream
from foldcraft.streaming.validation import read_current_metrics, track_metrics
from foldcraft.streaming.versions import list_active_versions
from foldcraft.streaming.voting import (
    PREDICTION_LOG_SCHEMA,
    compact_votes,
    read_current_votes,
    track_votes,
)
from tests.support import NAN, by_id, make_df


def day(day_of_month: int) -> datetime:
    return datetime(2025, 3, day_of_month, tzinfo=UTC)


def write_and_stream_rows(spark, base_dir, rows: list, schema: str):
    make_df(spark, rows, schema, partitions=1).write.mode("append").parquet(
        f"{base_dir}/in"
    )
    return stream_table(spark, f"{base_dir}/in", schema, files_per_batch=1)


def test_each_id_is_scored_once_across_restarts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_INLINE_LEVELS", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    train_df = make_df(
        spark, [(0, "a", 10.0), (1, "b", 20.0)], "id bigint, kind string, price double"
    )
    recipe = Recipe(
        Preprocessor.for_table(train_df, ["id", "price"], "label"),
        LeastSquares(label="price"),
    )
    save_model(spark, recipe.fit(train_df), f"{tmp_path}/model")
    for rows in ([(1, "a"), (1, "a")], [(2, "b"), (1, "a")]):
        stream_df = write_and_stream_rows(
            spark, tmp_path, rows, "id bigint, kind string"
        )
        score_stream(
            stream_df, f"{tmp_path}/model", f"{tmp_path}/out", f"{tmp_path}/progress"
        ).awaitTermination()
    assert by_id(spark.read.parquet(f"{tmp_path}/out"), "price") == pytest.approx(
        [10, 20]
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def test_metrics_deduplicate_scores_across_restarts(spark, tmp_path):
    labels_df = make_df(spark, [(1, 1), (2, 0), (3, 1), (4, 1)], "id bigint, y int")
    for rows in ([(1, 0.9), (2, 0.5), (9, 0.9)], [(1, 0.9), (3, 0.1), (4, NAN)]):
        schema = "id bigint, probability double, model_name string, fold int"
        stream_df = write_and_stream_rows(
            spark, tmp_path, [(*row, "m", 0) for row in rows], schema
        )
        track_metrics(
            stream_df, labels_df, "y", f"{tmp_path}/out", f"{tmp_path}/progress"
        ).awaitTermination()
    assert read_current_metrics(spark, f"{tmp_path}/out").collect() == [
        ("m", 0, 1, 0, 1, 1, 2 / 3, 2 / 3)
    ]


def test_votes_use_latest_prediction_regardless_of_arrival_order(spark, tmp_path):
    batches = [
        [(1, "a", 0, 10.0, day(5)), (2, "a", 0, 7.0, day(1)), (3, "a", 0, 1.0, day(1))],
        [(1, "a", 0, 99.0, day(2)), (1, "b", 0, 30.0, day(2))],
        [(2, "a", 0, NAN, day(3))],
        [(1, "a", 1, 20.0, day(1)), (2, "a", 0, 7.0, day(1))],
    ]
    for rows in batches:
        stream_df = write_and_stream_rows(spark, tmp_path, rows, PREDICTION_LOG_SCHEMA)
        track_votes(
            stream_df, f"{tmp_path}/out", f"{tmp_path}/progress"
        ).awaitTermination()
        if rows is batches[1]:
            compact_votes(spark, f"{tmp_path}/out")
    assert list(list_active_versions(spark, f"{tmp_path}/out")) == [3, 2, 1]
    assert sorted(read_current_votes(spark, f"{tmp_path}/out").collect()) == [
        (1, 2, 22.5),
        (2, 0, None),
        (3, 1, 1),
    ]


def test_batch_writes_only_updated_ids_without_table_scan_and_replay_is_idempotent(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    checkpoint_dir = tmp_path / "progress"
    stream_df = write_and_stream_rows(
        spark,
        tmp_path,
        [(row_id, "a", 0, 10.0, day(1)) for row_id in range(100)],
        PREDICTION_LOG_SCHEMA,
    )
    track_votes(stream_df, str(output_dir), str(checkpoint_dir)).awaitTermination()
    original_contents = {
        part_file: part_file.read_bytes() for part_file in output_dir.glob("*/part-*")
    }
    for part_file in original_contents:
        part_file.write_text(
            "Deliberately corrupted for the test, so that any read fails."
        )
    stream_df = write_and_stream_rows(
        spark, tmp_path, [(1, "a", 1, 20.0, day(1))], PREDICTION_LOG_SCHEMA
    )
    track_votes(stream_df, str(output_dir), str(checkpoint_dir)).awaitTermination()
    for part_file, content in original_contents.items():
        part_file.write_bytes(content)

    version_dirs = list_active_versions(spark, str(output_dir))
    assert spark.read.parquet(version_dirs[1]).collect() == [(1, 1, 15.0, 1)]
    for name in ("1", ".1.crc"):
        (checkpoint_dir / "commits" / name).unlink()
    uncommitted_df = spark.range(1, 2).selectExpr("id", "-1D AS vote", "2L AS version")
    uncommitted_df.write.parquet(f"{output_dir}/000000000002-snapshot-0")
    track_votes(stream_df, str(output_dir), str(checkpoint_dir)).awaitTermination()
    assert (
        list_active_versions(spark, str(output_dir)) == version_dirs
        and len(list(output_dir.iterdir())) == 3
    )
    assert by_id(read_current_votes(spark, str(output_dir)), "vote") == [
        10,
        15,
        *[10] * 98,
    ]
    with pytest.raises(FileExistsError, match="another checkpoint"):
        track_votes(stream_df, str(output_dir), f"{tmp_path}/other")
