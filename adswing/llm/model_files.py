"""Persist fitted models to any storage Spark can write to, so later batches can be scored with the same model.

Models are stored as Parquet rows of JSON settings and NumPy arrays. Nothing is pickled, so loading executes no code.
"""

from __future__ import annotations

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def write_model(
    spark: SparkSession,
    path: str,
    kind: str,
    settings: Mapping[str, Any],
    arrays: Mapping[str, np.ndarray],
) -> None:
    """Write a model to the directory ``path``, which must not already exist."""
    artifacts = {f"{kind}.json": json.dumps(settings).encode()}
    for name, array in arrays.items():
        np.save(buffer := io.BytesIO(), array, allow_pickle=False)
        artifacts[name] = buffer.getvalue()
    spark.createDataFrame(
        pa.table({"name": list(artifacts), "content": list(artifacts.values())})
    ).write.parquet(path)


def read_model(
    spark: SparkSession, path: str, kind: str
) -> tuple[dict[str, Any], dict[str, np.ndarray]]:
    """Read a saved model's settings and arrays. Raise ``ValueError`` if the model is of a different ``kind``."""
    artifacts = dict(spark.read.parquet(path).select("name", "content").collect())
    if f"{kind}.json" not in artifacts:
        raise ValueError(f"{path} holds no {kind} model")
    settings = json.loads(artifacts.pop(f"{kind}.json"))
    return settings, {
        name: np.load(io.BytesIO(content)) for name, content in artifacts.items()
    }
