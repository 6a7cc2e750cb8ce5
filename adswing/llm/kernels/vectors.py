"""Dense vector utilities: k-means clustering and exact inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adswing.llm.kernels.arrays import to_list_array, lengths_to_offsets

# Scores saturate at these values. When used as limits, they mean "unbounded".
LEAST_SCORE, GREATEST_SCORE = 1 - 2**63, 2**63 - 1
# Well above the relative rounding error of a bound, so that ties are never pruned.
FLOAT_TOLERANCE = 1e-9
_LLOYD_PASSES = 4
_POINTS_PER_BLOCK = 2048


def to_dense_matrix(
    vectors: pa.Array, width: int | None = None, dtype: type = np.int64
) -> np.ndarray:
    """Convert numeric lists with no null elements to matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix[:, :width]


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array. This is the inverse of :func:`to_dense_matrix`."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def scores_to_bounds(scores: np.ndarray) -> np.ndarray:
    """Convert scores to doubles, mapping saturated values to positive or negative infinity."""
    return np.select(
        [scores <= LEAST_SCORE, scores >= GREATEST_SCORE], [-np.inf, np.inf], scores
    )


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    blocks = np.array_split(points, 1 + len(points) // _POINTS_PER_BLOCK)
    half_sq_norms = (centres**2).sum(axis=1) / 2
    nearest = np.concatenate(
        [(block @ centres.T - half_sq_norms).argmax(axis=1) for block in blocks],
        dtype=np.int32,
    )
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def fit_centres(sample: np.ndarray, max_centres: int) -> np.ndarray:
    """Fit up to ``max_centres`` k-means centres and return them in greedy nearest-neighbour order.

    ``sample`` must be in random order. Half of the centres are seeded at random, to split dense regions, and half by
    farthest-first traversal, to avoid missing small clusters.
    """
    sample = sample.astype(np.float64)
    seeds = list(range(min(len(sample), (max_centres + 1) // 2)))
    _, distances = nearest_centres(sample, sample[seeds])
    while len(seeds) < max_centres and distances.max() > 0:
        seeds.append(distances.argmax())
        distances = np.minimum(
            distances, np.linalg.norm(sample - sample[seeds[-1]], axis=1)
        )
    centres = sample[seeds]
    for _ in range(_LLOYD_PASSES):
        labels, _ = nearest_centres(sample, centres)
        centres = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    for i in range(1, len(centres)):
        nearest_index = (
            i + np.linalg.norm(centres[i:] - centres[i - 1], axis=1).argmin()
        )
        centres[[i, nearest_index]] = centres[[nearest_index, i]]
    return centres


def group_by_capacity(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign group ids to consecutive items so that each group's total size is roughly ``capacity``."""
    return ((lengths_to_offsets(sizes)[:-1] + sizes // 2) // capacity).astype(np.int32)


def exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute the exact inner product of each integer query vector with each candidate."""
    max_abs = [
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, candidates)
    ]
    # Multiplying doubles is fastest and is exact below 2 ** 53. Otherwise, fall back to Python integers.
    if max_abs[0] * max_abs[1] * queries.shape[1] < 2**53:
        return (queries.astype(np.float64) @ candidates.astype(np.float64).T).astype(
            np.int64
        )
    return (
        (queries.astype(object) @ candidates.astype(object).T)
        .clip(LEAST_SCORE, GREATEST_SCORE)
        .astype(np.int64)
    )


def top_k_per_row(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield the rows, columns and values of each row's top ``k`` eligible scores. Ties go to the earlier column."""
    rows = np.flatnonzero(eligible.any(axis=1))
    columns = np.flatnonzero(eligible.any(axis=0))
    masked_scores = np.where(
        eligible[rows].take(columns, axis=1),
        scores[rows].take(columns, axis=1),
        LEAST_SCORE - 1,
    )
    for _ in range(min(k, len(columns))):
        best = np.arange(len(rows)), masked_scores.argmax(axis=1)
        yield np.array([rows, columns[best[1]], masked_scores[best]])[
            :, masked_scores[best] >= LEAST_SCORE
        ]
        masked_scores[best] = LEAST_SCORE - 1
