"""Model persistence without pickle.

A model directory contains a ``model.json`` manifest for plain fields. Nested MLlib models and DataFrames are
stored alongside it in MLlib and Parquet format. The manifest is written last and artifacts never overwrite
existing ones, so an interrupted save cannot leave a partial model that appears complete.
"""

from __future__ import annotations

import importlib
import json
import os
import uuid
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabulon.sources import files

_MANIFEST_FILE = "model.json"
_TRUSTED_PACKAGES = ("tabulon.", "pyspark.ml.")


def save_model(spark: SparkSession, model: Any, model_dir: str) -> None:
    """Save a model, or any of the library's dataclasses that contains models."""

    def new_artifact_location() -> tuple[str, str]:
        name = f"part-{uuid.uuid4().hex[:12]}"
        return name, os.path.join(model_dir, name)

    def encode(value: Any) -> Any:
        class_path = f"{type(value).__module__}:{type(value).__name__}"
        if is_dataclass(value):
            return {
                "type": class_path,
                "fields": {
                    field.name: encode(getattr(value, field.name))
                    for field in fields(value)
                },
            }
        if isinstance(value, MLWritable):
            name, path = new_artifact_location()
            value.save(path)
            return {"type": class_path, "mllib": name}
        if isinstance(value, DataFrame):
            name, path = new_artifact_location()
            value.write.parquet(path)
            return {"table": name}
        if isinstance(value, np.ndarray):
            return {"array": value.tolist()}
        if isinstance(value, dict):
            return {"entries": [[key, encode(entry)] for key, entry in value.items()]}
        return (
            [encode(element) for element in value]
            if isinstance(value, (list, tuple))
            else value
        )

    files.write_text(
        spark, os.path.join(model_dir, _MANIFEST_FILE), json.dumps(encode(model))
    )


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model written by ``save_model``. Only classes from this library and MLlib are instantiated."""

    def decode(value: Any) -> Any:
        match value:
            case {"type": class_path, "fields": saved_fields}:
                return _resolve_trusted_class(class_path)(
                    **{name: decode(entry) for name, entry in saved_fields.items()}
                )
            case {"type": class_path, "mllib": name}:
                return _resolve_trusted_class(class_path).load(
                    os.path.join(model_dir, name)
                )
            case {"table": name}:
                return spark.read.parquet(os.path.join(model_dir, name))
            case {"array": elements}:
                return np.array(elements)
            case {"entries": entries}:
                return {key: decode(entry) for key, entry in entries}
            case list():
                return [decode(element) for element in value]
        return value

    return decode(_read_manifest(spark, model_dir))


def is_saved(spark: SparkSession, model_dir: str) -> bool:
    """Return whether ``model_dir`` contains a fully saved model."""
    try:
        return files.exists(spark, os.path.join(model_dir, _MANIFEST_FILE)) and bool(
            _read_manifest(spark, model_dir)
        )
    except json.JSONDecodeError:
        return False


def _read_manifest(spark: SparkSession, model_dir: str) -> Any:
    return json.loads(files.read_text(spark, os.path.join(model_dir, _MANIFEST_FILE)))


def _resolve_trusted_class(class_path: str) -> type:
    module, name = class_path.split(":")
    cls = (
        getattr(importlib.import_module(module), name)
        if module.startswith(_TRUSTED_PACKAGES)
        else None
    )
    if not (
        isinstance(cls, type) and (is_dataclass(cls) or issubclass(cls, MLReadable))
    ):
        raise ValueError(f"refusing to load {class_path}")
    return cls
