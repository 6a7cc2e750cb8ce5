"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of ``A - sigma * I`` has eigenvalue 1 for each eigenvalue of ``A`` above ``sigma``, and -1 for the
rest. This gives the projector onto an invariant subspace, which splits the problem into two smaller ones: one in the
subspace and one in its orthogonal complement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_SHIFTS_TO_TRY = 16


def compute_polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses QR-based dynamically weighted Halley (QDWH) iteration. The weights maximise the growth of a lower bound on
    the singular values, taking it from machine epsilon to 1 in six iterations.
    """
    size, lower_bound = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    while 1 - lower_bound > 8 * _EPSILON:
        a, b, c = _halley_weights(lower_bound)
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        factor = (factor + factor.T) / 2
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def iter_eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield eigenvalues in descending order with their unit eigenvectors. Subspaces are split lazily."""
    rng = np.random.default_rng(0)
    scale = np.abs(matrix).max(initial=0) or 1.0
    tolerance = _EPSILON * np.linalg.norm(matrix / scale)
    stack = [(matrix / scale, np.eye(len(matrix)))]
    while stack:
        block, basis = stack.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) > tolerance:
            stack += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in _split(block, rng)
            ]
        else:
            yield from (
                (scale * block[i, i], basis[:, i])
                for i in np.argsort(-block.diagonal(), kind="stable")
            )


def _split(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces for the eigenvalues below and above a shift.

    The median of the diagonal is tried first because it tends to bisect the spectrum. If it coincides with an
    eigenvalue, other shifts are sampled from a range around the mean that must have eigenvalues on both sides.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - np.median(block.diagonal()) * identity
    mean = centred.trace() / size
    shift_radius = np.linalg.norm(centred - mean * identity) / size
    for shift in (
        0,
        *rng.uniform(mean - shift_radius, mean + shift_radius, _SHIFTS_TO_TRY),
    ):
        projector = (compute_polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            initial_basis, _ = np.linalg.qr(projector @ rng.normal(size=(size, rank)))
            bases, _ = np.linalg.qr(projector @ initial_basis, mode="complete")
            above, below = bases[:, :rank], bases[:, rank:]
            if np.linalg.norm(below.T @ centred @ above) <= 16 * math.sqrt(
                size
            ) * _EPSILON * np.linalg.norm(centred):
                return below, above
    raise ArithmeticError("no shift splits the spectrum")


def _halley_weights(lower_bound: float) -> tuple[float, float, float]:
    squared = lower_bound**2
    root = math.cbrt(4 * (1 - squared) / squared**2)
    a = (
        math.sqrt(1 + root)
        + math.sqrt(8 - 4 * root + 8 * (2 - squared) / (squared * math.sqrt(1 + root)))
        / 2
    )
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1
