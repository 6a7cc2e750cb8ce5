"""Prepare embedding tables for the exact similarity operators."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adswing.llm.frames import sample_by_hash, quoted_col
from adswing.llm.kernels.vectors import to_dense_matrix
from adswing.relational.frames import aggregate
from adswing.session import materialize


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component as ``floor(scale * x)``. Null and non-finite components become null."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def usable_vectors(
    rows: DataFrame, id_column: str, vector_column: str, **further: str
) -> DataFrame:
    """Drop rows containing nulls, deduplicate by id keeping the greatest row, and materialize the result.

    The output has ``id``, ``vector`` and the extra columns given in ``further``.
    """
    aliased_columns = [
        quoted_col(source).alias(name)
        for name, source in {"id": id_column, **further}.items()
    ]
    rows = rows.select(
        *aliased_columns, quoted_col(vector_column).cast("array<long>").alias("vector")
    )
    valid_rows = rows.dropna().filter("forall(vector, x -> x IS NOT NULL)")
    deduplicated = aggregate(
        valid_rows, ["id"], row=f"max(struct({', '.join(['vector', *further])}))"
    )
    return materialize(deduplicated.select("id", "row.*"))


def sample_matrix(vectors: DataFrame, sample_size: int, width: int) -> np.ndarray:
    """Sample up to ``sample_size`` rows of :func:`usable_vectors` output into a dense matrix, in random order."""
    return to_dense_matrix(
        sample_by_hash(vectors, "id", sample_size).toArrow()["vector"].combine_chunks(),
        width,
    )
