"""Pruning bounds for the Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012), adapted to inner products.

For a query ``q``, a candidate ``x`` at distance ``d`` from its pivot ``p`` scores at most ``q @ p + |q| * d`` (Ram and
Gray, 2012). Given a score threshold, a query can therefore skip most cells and scan only the outer shell of the rest.

A hyperplane bound prunes further within a shell. Rescale the query as its home pivot ``h`` plus a small residual ``e``.
Its score is then at most ``h @ x + e @ p + |e| * d``, which gives a lower bound on ``h @ x`` shared by all queries with
that home cell.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from adswing.llm.kernels.vectors import FLOAT_TOLERANCE, scores_to_bounds

# Minimum home cell size as a multiple of k. A cell with barely more than k candidates gives a weak threshold.
_LEAST_CHOICE = 4


class Bounds(NamedTuple):
    """Bounds that keep a candidate only if ``d >= inner`` and ``h @ x >= level + slope * d``.

    Lower values keep more candidates.
    """

    inner: np.ndarray
    level: np.ndarray
    slope: np.ndarray

    def admit(
        self, cells: np.ndarray, distances: np.ndarray, home_products: np.ndarray
    ) -> np.ndarray:
        """Return a (candidate, home cell) mask of candidates to keep, given bounds indexed by (cell, home cell)."""
        inner_radius, intercept, slope = (bound[cells] for bound in self)
        return (distances[:, None] >= inner_radius) & (
            home_products >= intercept + slope * distances[:, None]
        )


class VoronoiCells(NamedTuple):
    """Per-cell pivot, candidate count, maximum distance from the pivot and maximum candidate norm."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray

    def homes(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Assign each query a home cell: the eligible cell with the best-scoring pivot.

        Cells with well over ``k`` candidates are eligible. If there are none, the largest cells are used.
        """
        eligible_cells = np.flatnonzero(
            self.sizes >= min(_LEAST_CHOICE * k, self.sizes.max())
        )
        return eligible_cells[
            (queries @ self.pivots[eligible_cells].T).argmax(axis=1)
        ].astype(np.int32)

    def shells(
        self, queries: np.ndarray, home_cells: np.ndarray | int, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return, per query and cell, the minimum pivot distance at which a candidate can reach the query's threshold.

        The distance is infinite if no candidate can, and for the query's home cell, which needs no further search.
        """
        query_norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
        thresholds = scores_to_bounds(thresholds)[:, None]
        inner_radius = (
            thresholds - queries @ self.pivots.T
        ) / query_norms - self._slack()
        inner_radius[
            (inner_radius > self.radii)
            | (thresholds / query_norms - self._slack() > self.norms)
        ] = np.inf
        inner_radius[np.arange(len(queries)), home_cells] = np.inf
        return inner_radius

    def bounds(
        self, queries: np.ndarray, home_cell: int, thresholds: np.ndarray
    ) -> Bounds:
        """Compute per-cell pruning bounds for the queries that share a home cell.

        A query that points away from its home pivot has no hyperplane bound.
        """
        inner_radius = self.shells(queries, home_cell, thresholds)
        pivot = self.pivots[home_cell]
        scores = queries @ pivot
        scales = np.divide(
            pivot @ pivot, scores, out=np.ones(len(scores)), where=scores > 0
        )[:, None]
        residuals = queries * scales - pivot
        thresholds = (
            np.where(scores > 0, scores_to_bounds(thresholds), -np.inf)[:, None]
            * scales
        )
        residual_norms = np.linalg.norm(residuals, axis=1, keepdims=True)
        intercept = (
            thresholds
            - residuals @ self.pivots.T
            - (residual_norms + np.linalg.norm(pivot)) * self._slack()
        )
        return Bounds(
            *(
                np.where(inner_radius < np.inf, bound, np.inf).min(axis=0)
                for bound in (inner_radius, intercept, -residual_norms)
            )
        )

    def _slack(self) -> np.ndarray:
        return FLOAT_TOLERANCE * (self.norms + self.radii + 1)
