"""Whitening against numpy and against polynomials with known roots."""

import math

import numpy as np
import pytest

from riskflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x int, n int"


def whiten(spark, vectors):
    rows = whitening.whiten(spark.createDataFrame([(k, v, 0, 0) for k, v in enumerate(vectors)], SCHEMA)).collect()
    return {(r.vec_id, r.component): r for r in rows}


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(-9, 9, (6, 6))
    matrix = (a @ a.T).astype(object)
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    assert polynomial == [round(c) for c in np.poly(matrix.astype(float))]
    roots = whitening.largest_roots(polynomial, 6)
    assert np.allclose([r / 2 ** whitening.ROOT_BITS for r in roots], np.linalg.eigvalsh(matrix.astype(float))[::-1], rtol=1e-9)
    # (t - 5)^2 (t - 2) t, with a root that occurs twice and one of zero.
    repeated = [1, -12, 45, -50, 0]
    assert [r >> whitening.ROOT_BITS for r in whitening.largest_roots(repeated, 4)] == [5, 5, 2, 0]
    assert whitening.primes(3) == [2147483587, 2147483629, 2147483647]


def test_equal_roots_give_directions_at_right_angles():
    matrix = np.diag([3, 7, 7, 7]).astype(object)
    found = whitening.directions(matrix, [7 << whitening.ROOT_BITS] * 3 + [3 << whitening.ROOT_BITS])
    assert np.allclose(found @ found.T, np.eye(4)) and np.allclose(found @ matrix.astype(float) @ found.T, np.diag([7, 7, 7, 3]))


def test_components_equal_numpy(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(80, 6)) * [1, .8, .5, .3, .1, .01]).astype(np.float32)
    odd = [None, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], []]
    got = whiten(spark, [*data.tolist(), *data[:30].tolist(), *odd])
    assert {key[0] for key in got} == set(range(110))
    grid = np.floor(256 * data.astype(float))
    fit = np.unique(grid, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    for component in range(1, 5):
        want = (grid - fit.mean(axis=0)) @ vectors[:, -component] / math.sqrt(values[-component])
        have = np.array([got[k, component].whitened for k in range(110)])
        assert np.allclose(have[80:], have[:30])
        assert min(abs(have[:80] - want).max(), abs(have[:80] + want).max()) < 1e-9
        assert got[0, component].explained == pytest.approx(values[-component] / values.sum())
        assert got[0, component].n == len(fit) and got[0, component].identity_error < 1e-9
    assert [int(got[k, 1].deviation) for k in range(80)] == [int(d) for d in ((len(fit) * grid - fit.sum(axis=0)) ** 2).sum(axis=1)]


def test_few_dimensions_large_entries_and_no_variance(spark):
    got = whiten(spark, [[1e30, 0.0], [-1e30, 0.0], [0.0, 0.0]])
    assert {key[1] for key in got} == {1}
    assert got[0, 1].deviation is None and got[2, 1].deviation is not None
    assert abs(got[0, 1].whitened) == pytest.approx(math.sqrt(1.5))
    assert whiten(spark, [[1.0, 2.0]] * 3) == whiten(spark, []) == whiten(spark, [None]) == {}
