"""An inverted multi-index (Babenko and Lempitsky, 2012) with per-cell bounds on inner products.

Each half of a vector is quantized with its own codebook, and the two codes identify its cell. If a half is within
distance ``r`` of codeword ``c``, its inner product with the corresponding query half ``q`` is within ``|q| * r`` of
``dot(q, c)``. A cell's bound is the sum of the bounds for its two halves.
"""

from __future__ import annotations

import heapq
from collections.abc import Collection, Iterator, Sequence

import numpy as np

from adswing.llm.kernels.vectors import FLOAT_TOLERANCE, fit_centres, nearest_centres

Codebooks = Sequence[np.ndarray]


def fit_codebooks(sample: np.ndarray, max_codewords: int) -> Codebooks:
    """Fit a codebook of at most ``max_codewords`` centroids for each half of the dimensions."""
    return [fit_centres(half, max_codewords) for half in _split_halves(sample)]


def encode(vectors: np.ndarray, codebooks: Codebooks) -> tuple[np.ndarray, ...]:
    """Return each vector's cell ID and the distance from each half to its nearest codeword."""
    (first_codes, second_codes), residuals = zip(
        *map(nearest_centres, _split_halves(vectors), codebooks)
    )
    return first_codes * len(codebooks[1]) + second_codes, *residuals


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int, int]]:
    """Yield every ``(first[i] + second[j], i, j)`` in descending order of the sum. The heap holds only the frontier."""
    rows = np.argsort(-first).tolist()
    columns = np.argsort(-second).tolist()
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    frontier = [(row_costs[0] + column_costs[0], 0, 0)]
    while frontier:
        negated_sum, row, column = heapq.heappop(frontier)
        yield -negated_sum, rows[row], columns[column]
        if column + 1 < len(column_costs):
            heapq.heappush(
                frontier, (row_costs[row] + column_costs[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_costs):
            heapq.heappush(frontier, (row_costs[row + 1] + column_costs[0], row + 1, 0))


class MultiIndex:
    """Codebooks and per-cell statistics: the row count and the maximum residual of each half."""

    def __init__(
        self, codebooks: Codebooks, sizes: np.ndarray, residuals: np.ndarray
    ) -> None:
        self.codebooks, self.sizes = codebooks, sizes
        self.width = sum(codebook.shape[1] for codebook in codebooks)
        max_norm = (
            max(np.linalg.norm(codebook, axis=1).max() for codebook in codebooks)
            + residuals.max()
        )
        self._cell_radii = residuals + FLOAT_TOLERANCE * (max_norm + 1)
        first_radii, second_radii = self._cell_radii.reshape(2, *map(len, codebooks))
        self._radii = first_radii.max(axis=1), second_radii.max(axis=0)

    def visit(
        self,
        query: np.ndarray,
        min_score: float,
        max_score: float,
        visited: Collection[int],
        row_budget: float,
    ) -> list[int]:
        """Return unvisited cells that may contain a score in ``[min_score, max_score]``, highest upper bound first.

        The search stops once the selected cells hold ``row_budget`` rows, or the next bound shows that no remaining
        row can reach ``min_score``. Cells are ordered using per-codeword radii, then pruned using their own radii.
        """
        halves = _split_halves(query)
        norms = [float(np.linalg.norm(half)) for half in halves]
        scores = [codebook @ half for codebook, half in zip(self.codebooks, halves)]
        bounds = [
            score + norm * radii
            for score, norm, radii in zip(scores, norms, self._radii)
        ]
        first_scores, second_scores = (score.tolist() for score in scores)
        cells = []
        get_size = self.sizes.item
        get_radius = self._cell_radii.item
        for bound, row, column in multi_sequence(*bounds):
            if bound < min_score or row_budget <= 0:
                break
            cell = row * len(second_scores) + column
            if get_size(cell) and cell not in visited:
                margin = norms[0] * get_radius(0, cell) + norms[1] * get_radius(1, cell)
                if (
                    min_score - margin
                    <= first_scores[row] + second_scores[column]
                    <= max_score + margin
                ):
                    cells.append(cell)
                    row_budget -= get_size(cell)
        return cells


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=-1)
