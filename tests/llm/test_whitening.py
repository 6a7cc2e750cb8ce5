"""Test the eigensolver and whitening transform against NumPy's decompositions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from adswing.llm.kernels.qdwh import iter_eigenpairs, compute_polar_factor
from adswing.llm.whitening import (
    Whitening,
    component_table,
    fit_whitening,
    _null_if_invalid,
    whiten,
)
from tests.builders import make_df, values

INTEGERS = "vec_id long, vector array<long>"
DOUBLES = "vec_id long, vector array<double>"
SPECTRA = {
    "spread": np.linspace(-3, 5, 64),
    "graded": np.geomspace(1e-14, 1, 40),
    "repeated": np.repeat([0.0, 1.0, 1.0, 7.0], 6),
    "nearly equal": 1 + 1e-13 * np.arange(20),
    "all equal": np.full(12, 3.0),
    "huge": np.array([1e300, 2e300, 3e299]),
    "zero": np.zeros(5),
    "single": np.array([2.0]),
}


def with_spectrum(spectrum):
    basis, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spectrum),) * 2))
    return basis * spectrum @ basis.T


def make_correlated_vectors(count, dim):
    rng = np.random.default_rng(1)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def test_polar_factor_matches_svd():
    matrix = with_spectrum(np.array([-5, -1e-6, 1e-3, 2, 40]))
    u, _, vh = np.linalg.svd(matrix)
    assert compute_polar_factor(matrix) == pytest.approx(u @ vh, abs=1e-10)


@pytest.mark.parametrize(
    "matrix", [*map(with_spectrum, SPECTRA.values()), np.eye(3, k=1) + np.eye(3, k=-1)]
)
def test_eigenpairs_are_accurate_to_double_precision(matrix):
    eigenvalues, eigenvectors = map(np.array, zip(*iter_eigenpairs(matrix)))
    tolerance = 1e-13 * np.abs(matrix).max()
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max() <= tolerance
    assert (
        np.abs(matrix @ eigenvectors.T - eigenvectors.T * eigenvalues).max()
        <= tolerance
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(matrix))).max() < 1e-14


def test_component_table_matches_numpy_with_large_mean_offset(spark):
    points = (8 * make_correlated_vectors(300, 12)).astype(np.int64) + 10**9
    points = np.vstack([points, points[:100]])
    invalid_rows = [(-1, None), (-2, [1, None])]
    components_df = component_table(
        make_df(spark, INTEGERS, [*enumerate(points.tolist()), *invalid_rows]),
        components=5,
    )
    columns = (np.reshape(column, (400, 5)) for column in zip(*values(components_df)))
    ids, component, n, deviation, whitened, explained, error = columns

    centred = points - points.mean(axis=0)
    variances, axes = (
        array[..., :-6:-1] for array in np.linalg.eigh(centred.T @ centred / 400)
    )
    expected = centred @ axes / np.sqrt(variances)
    assert (
        (ids.T == range(400)).all()
        and (component == range(1, 6)).all()
        and (n == 400).all()
    )
    assert (deviation.T == ((400 * points - points.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-7
    )
    assert explained[7] == pytest.approx(variances / centred.var(axis=0).sum())
    assert error.max() == error.min() < 1e-12


def test_saved_model_whitens_new_batches_and_detects_drift(spark, tmp_path):
    points = make_correlated_vectors(500, 6)
    fit_whitening(make_df(spark, DOUBLES, enumerate(points.tolist()))).save(
        spark, str(tmp_path / "model")
    )
    model = Whitening.load(spark, str(tmp_path / "model"))
    assert (
        _null_if_invalid(
            whiten(make_df(spark, DOUBLES, enumerate(points.tolist())), model)
        )
        < 1e-10
    )
    assert _null_if_invalid(
        whiten(make_df(spark, DOUBLES, enumerate((2 * points).tolist())), model)
    ) == pytest.approx(3)


def test_pads_short_vectors_skips_invalid_vectors_and_drops_zero_variance_components(
    spark,
):
    edge_case_vectors = [
        [],
        [4.0, 0.0, 0.0],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = make_df(
        spark, f"{DOUBLES}, Whitened string, `a.b` int", enumerate(edge_case_vectors)
    )
    whitened_df = whiten(df, fit_whitening(df))
    assert whitened_df.columns == ["vec_id", "vector", "a.b", "whitened"]
    assert values(whitened_df, "vec_id", "whitened") == list(
        enumerate([[-1], [1], None, None, None, None])
    )


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]] * 3])
def test_no_components_with_fewer_than_two_distinct_vectors(spark, vectors):
    df = make_df(spark, DOUBLES, enumerate(vectors))
    assert fit_whitening(df).variances.size == 0
    assert component_table(df).collect() == []


def test_deviation_is_null_on_int64_overflow_and_exceeding_max_width_raises(spark):
    df = make_df(
        spark, INTEGERS, [(1, [2**62]), (2, [2**62]), (3, [2**61]), (None, [2**61])]
    )
    assert values(component_table(df), "deviation", "whitened") == [
        (None, -1),
        (None, -1),
        (None, 1),
        (None, 1),
    ]
    with pytest.raises(ValueError, match="3 dimensions"):
        fit_whitening(make_df(spark, INTEGERS, [(1, [1, 2, 3])]), max_width=2)
