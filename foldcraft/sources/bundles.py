"""Saving and loading fitted stages.

A saved model is a directory with a single JSON manifest. Large vocabularies are stored alongside it as
Parquet, and MLlib models in their native format. The manifest is written last and every save uses unique
artifact names, so an interrupted save leaves either the previous model or no model, never a mix of old and
new artifacts. Loading does not use pickle.
"""

from __future__ import annotations

import importlib
import json
import uuid
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldcraft.sources import files

MANIFEST_FILE = "model.json"
TRUSTED_PACKAGES = ("foldcraft.", "pyspark.ml.")


def save_model(spark: SparkSession, model, path: str) -> None:
    """Save a fitted stage, an MLlib model or a ``PipelineModel`` containing both."""
    files.write_json(spark, f"{path}/{MANIFEST_FILE}", _serialise(model, path))


def load_model(spark: SparkSession, path: str):
    """Load a model saved by :func:`save_model`. Its DataFrames are read lazily, so the directory must remain."""
    if not files.exists(spark, f"{path}/{MANIFEST_FILE}"):
        raise FileNotFoundError(f"No model is saved at {path}.")
    return _deserialise(files.read_json(spark, f"{path}/{MANIFEST_FILE}"), spark, path)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a completely saved model."""
    manifest_path = f"{path}/{MANIFEST_FILE}"
    try:
        return files.exists(spark, manifest_path) and bool(
            files.read_json(spark, manifest_path)
        )
    except json.JSONDecodeError:
        return False


def load_notes(spark: SparkSession, path: str) -> dict:
    """Return a bundle's ``notes`` without loading its model, or an empty dict if the save is missing or incomplete."""
    manifest = (
        files.read_json(spark, f"{path}/{MANIFEST_FILE}")
        if is_saved(spark, path)
        else {}
    )
    return _deserialise(manifest.get("fields", {}).get("notes"), spark, path) or {}


def _serialise(value, path: str):
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    if isinstance(value, (list, tuple, range)):
        return [_serialise(item, path) for item in value]
    if isinstance(value, dict):
        return {
            "kind": "dict",
            "items": {key: _serialise(item, path) for key, item in value.items()},
        }
    if isinstance(value, np.ndarray):
        return {"kind": "array", "dtype": value.dtype.name, "values": value.tolist()}
    if isinstance(value, PipelineModel):
        return {"kind": "stages", "stages": _serialise(value.stages, path)}
    class_name = f"{type(value).__module__}.{type(value).__name__}"
    if is_dataclass(value):
        serialised_fields = {
            field.name: _serialise(getattr(value, field.name), path)
            for field in fields(value)
        }
        return {"kind": "dataclass", "class": class_name, "fields": serialised_fields}
    artifact_id = uuid.uuid4().hex
    if isinstance(value, DataFrame):
        value.write.parquet(f"{path}/{artifact_id}")
        return {
            "kind": "table",
            "part": artifact_id,
            "schema": value.schema.jsonValue(),
        }
    if isinstance(value, MLWritable):
        value.save(f"{path}/{artifact_id}")
        return {"kind": "mllib", "class": class_name, "part": artifact_id}
    raise TypeError(f"Cannot save a {class_name}.")


def _deserialise(serialised, spark: SparkSession, path: str):
    match serialised:
        case list():
            return [_deserialise(item, spark, path) for item in serialised]
        case {"kind": "dict", "items": items}:
            return {key: _deserialise(item, spark, path) for key, item in items.items()}
        case {"kind": "array", "dtype": dtype, "values": values}:
            return np.array(values, dtype)
        case {"kind": "stages", "stages": stages}:
            return PipelineModel(_deserialise(stages, spark, path))
        case {"kind": "dataclass", "class": class_name, "fields": values}:
            return _resolve_trusted_class(class_name)(
                **{key: _deserialise(item, spark, path) for key, item in values.items()}
            )
        case {"kind": "table", "part": artifact_id, "schema": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/{artifact_id}"
            )
        case {"kind": "mllib", "class": class_name, "part": artifact_id}:
            return _resolve_trusted_class(class_name).load(f"{path}/{artifact_id}")
        case _:
            return serialised


def _resolve_trusted_class(qualified_name: str) -> type:
    if qualified_name.startswith(TRUSTED_PACKAGES):
        module_name, _, class_name = qualified_name.rpartition(".")
        cls = getattr(importlib.import_module(module_name), class_name)
        if isinstance(cls, type) and (is_dataclass(cls) or issubclass(cls, MLReadable)):
            return cls
    raise ValueError(f"A saved model may not hold a {qualified_name}.")
