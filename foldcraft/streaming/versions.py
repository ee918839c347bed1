"""Versioned streaming output, stored as numbered directories that become visible to readers once committed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from foldcraft.sources import files

CHANGES, SNAPSHOT = "changes", "snapshot"


def _iter_committed_versions(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, str, str]]:
    """Yield (version, kind, path) for each committed directory, newest first. Snapshots precede changes on ties."""
    for name in reversed(files.list_names(spark, path)):
        match = re.fullmatch(rf"(\d+)-({CHANGES}|{SNAPSHOT})-\w+", name)
        if match and files.exists(spark, f"{path}/{name}/_complete"):
            yield int(match[1]), match[2], f"{path}/{name}"


def list_active_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each committed version from the latest snapshot onward to its path. Older versions are never read again."""
    active_versions = {}
    for version, kind, version_path in _iter_committed_versions(spark, path):
        active_versions[version] = version_path
        if kind == SNAPSHOT:
            break
    return active_versions


def write_version(df: DataFrame, path: str, version: int, kind: str) -> None:
    """Write and commit a version in a uniquely named directory, so a partial write cannot conflict with a retry."""
    version_path = f"{path}/{version:012d}-{kind}-{uuid.uuid4().hex}"
    df.write.parquet(version_path)
    files.write_json(df.sparkSession, f"{version_path}/_complete", {})


def publish_batch(df: DataFrame, path: str, batch_id: int, kind: str) -> None:
    """Write a micro-batch as version ``batch_id``, unless it is a replay of an already committed batch."""
    latest_version, *_ = next(_iter_committed_versions(df.sparkSession, path), (-1,))
    if batch_id > latest_version:
        write_version(df, path, batch_id, kind)
    else:
        # Spark commits state only for the rows that the sink consumes, so a replayed batch must still be consumed.
        df.write.format("noop").mode("append").save()


def check_output_ownership(
    spark: SparkSession, path: str, checkpoint_path: str
) -> None:
    """Reject existing output if the checkpoint is new. Versions are batch ids, which are specific to a checkpoint."""
    if list_active_versions(spark, path) and not files.exists(
        spark, f"{checkpoint_path}/offsets"
    ):
        raise FileExistsError(
            f"{path} was written by a stream with another checkpoint."
        )
