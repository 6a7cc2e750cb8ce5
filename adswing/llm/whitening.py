"""PCA whitening: transform embeddings so that their components are uncorrelated and have unit variance.

Fitting makes two passes over all rows, one for the mean and one for the outer products of the centred vectors. Each
task computes partial sums, so no vectors are shuffled and only the covariance matrix is collected. Its eigenvectors
are computed with QDWH spectral divide and conquer, then broadcast to the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adswing.llm.frames import Batches, with_kernel_columns, quoted_col, map_batches
from adswing.llm.kernels.qdwh import iter_eigenpairs
from adswing.llm.kernels.vectors import matrix_to_lists, to_dense_matrix
from adswing.llm.model_files import read_model, write_model
from adswing.relational.frames import aggregate, derive, project

# Rounding error dominates below this ratio of a variance to the largest one, or of a standard deviation to the mean.
_RESOLUTION = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the vector ``count``, per-dimension ``sums`` (exact for integers) and principal components.

    ``axes`` has one unit-length column per component, ordered by descending ``variances``. ``total_variance`` is the
    variance summed over all dimensions.
    """

    count: int
    sums: Sequence[float]
    total_variance: float
    variances: np.ndarray
    axes: np.ndarray

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        settings = {
            "count": self.count,
            "sums": list(self.sums),
            "total_variance": self.total_variance,
        }
        write_model(
            spark,
            folder,
            "whitening",
            settings,
            {"variances": self.variances, "axes": self.axes},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Whitening:
        """Load a model written by :meth:`save`."""
        settings, arrays = read_model(spark, folder, "whitening")
        return cls(**settings, **arrays)


def fit_whitening(
    df: DataFrame,
    components: int | None = None,
    *,
    vector_column: str = "vector",
    max_width: int = 4096,
) -> Whitening:
    """Fit the leading principal ``components`` (all by default) from the population covariance of the valid vectors.

    A vector is valid unless it is null or has a null or non-finite entry. Shorter vectors, including empty ones, are
    zero-padded, and one longer than ``max_width`` raises ``ValueError``. Rows are not deduplicated. Zero-variance
    directions are dropped, so fewer than two distinct vectors yield no components. Components with equal variance
    form an arbitrary orthonormal basis of their subspace. Each component's largest-magnitude entry is positive.
    """
    count, sums, covariance = _compute_moments(df, vector_column, max_width)
    eigenpairs = list(islice(iter_eigenpairs(covariance), components))
    variances = np.array([variance for variance, _ in eigenpairs])
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for _, axis in eigenpairs]
    ).reshape(len(eigenpairs), len(sums))
    noise_floor = max(
        _RESOLUTION * variances.max(initial=0),
        (_RESOLUTION * np.linalg.norm(_mean(count, sums))) ** 2,
    )
    return Whitening(
        count,
        sums,
        float(covariance.trace()),
        variances[variances > noise_floor],
        axes[variances > noise_floor].T,
    )


def whiten(
    df: DataFrame, model: Whitening, *, vector_column: str = "vector"
) -> DataFrame:
    """Add or overwrite the ``whitened`` array column with each vector's whitened components, without a shuffle.

    The result is null for invalid vectors. Vectors are zero-padded or truncated to the model's width. Duplicate rows
    get the same result, and empty input produces empty output.
    """
    # Unlike task closures, broadcast variables don't ship code, so broadcast plain arrays.
    params = _mean(model.count, model.sums), model.axes / np.sqrt(model.variances)
    broadcast_params = df.sparkSession.sparkContext.broadcast(params)

    def whiten_batch(vectors: pa.Array) -> list[pa.Array]:
        mean, projection = broadcast_params.value
        whitened = (to_dense_matrix(vectors, len(mean), np.float64) - mean) @ projection
        return [pc.if_else(vectors.is_valid(), matrix_to_lists(whitened), None)]

    return with_kernel_columns(
        df, _if_usable(vector_column), whiten_batch, "whitened array<double>"
    )


def _null_if_invalid(whitened: DataFrame, *, vector_column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices. It grows with data drift."""
    *_, covariance = _compute_moments(whitened, vector_column)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def component_table(
    df: DataFrame,
    components: int | None = None,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Fit and apply whitening to integer vectors, returning a row per valid ``vec_id`` and 1-based ``component``.

    Each row has the ``whitened`` value, the vector count ``n``, the explained variance ratio ``explained``, and the
    ``identity_error`` computed by :func:`_null_if_invalid`. ``deviation`` is exactly ``n ** 2`` times the vector's
    squared distance from the mean, or null on 64-bit overflow. Other behaviour matches :func:`fit_whitening`.
    """
    vectors = df.select(
        quoted_col(id_column).alias("vec_id"),
        quoted_col(vector_column).cast("array<long>").alias("vector"),
    )
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors, model).filter("whitened IS NOT NULL")

    sums = f"CAST(array({', '.join(map(str, model.sums))}) AS array<decimal(38, 0)>)"
    scaled_diff = f"try_cast({model.count} * CAST(ifnull(x, 0) AS DECIMAL(19, 0)) - total AS BIGINT)"
    scaled_diffs = f"zip_with(vector, {sums}, (x, total) -> {scaled_diff})"
    with_deviation = derive(
        whitened,
        deviation=f"aggregate({scaled_diffs}, 0L, (sum, gap) -> try_add(sum, try_multiply(gap, gap)))",
    )
    variance_ratios = ", ".join(
        f"{ratio!r}D"
        for ratio in [0.0, *(model.variances / model.total_variance).tolist()]
    )
    return project(
        with_deviation.selectExpr(
            "vec_id", "deviation", "posexplode(whitened) AS (place, value)"
        ),
        ["vec_id"],
        component="place + 1",
        n=f"{model.count}L",
        deviation="deviation",
        whitened="value",
        explained=f"array({variance_ratios})[place + 1]",
        identity_error=f"{_null_if_invalid(whitened)!r}D",
    )


def _if_usable(vector_column: str) -> Column:
    all_finite = F.forall(
        quoted_col(vector_column),
        lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf),
    )
    return F.when(all_finite, quoted_col(vector_column))


def _compute_moments(
    df: DataFrame, vector_column: str, max_width: float = math.inf
) -> tuple[int, list, np.ndarray]:
    """Return the count, per-dimension sums and covariance matrix of the valid vectors."""
    vectors = df.select(_if_usable(vector_column).alias("vector"))
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    # Prepend a 1 to count the vectors, including empty ones, in the same pass.
    entries = vectors.selectExpr("posexplode(array(1Y) || vector) AS (place, x)")
    totals = aggregate(
        entries,
        ["place"],
        total="sum(CAST(x AS DECIMAL(19, 0)))" if is_integral else "sum(double(x))",
    )
    count, *sums = [
        (int if is_integral else float)(total) for _, total in sorted(totals.collect())
    ] or [0]
    count, width = int(count), len(sums)
    if width > max_width:
        raise ValueError(
            f"a vector has {width} dimensions, and the covariance is limited to {max_width}"
        )
    mean = _mean(count, sums)

    def sum_outer_products(batches: Batches) -> Batches:
        products = np.zeros((width, width))
        for batch in batches:
            centred = (
                to_dense_matrix(batch["vector"].drop_null(), width, np.float64) - mean
            )
            products += centred.T @ centred
        indices = np.flatnonzero(np.triu(products))
        yield pa.record_batch(
            [indices, products.take(indices)], names=["place", "total"]
        )

    partial_sums = map_batches(vectors, sum_outer_products, "place long, total double")
    table = aggregate(partial_sums, ["place"], total="sum(total)").toArrow()
    upper = np.zeros((width, width))
    upper.ravel()[table["place"].to_numpy()] = table["total"].to_numpy() / max(count, 1)
    return count, sums, upper + np.triu(upper, 1).T


def _mean(count: int, sums: Sequence[float]) -> np.ndarray:
    return np.array([total / count for total in sums])
