"""Whitened vectors against exact sums in plain Python and a library's eigenvectors."""

import math
from fractions import Fraction

import numpy as np
import pytest

from cratedig.llm import whitening as W


@pytest.mark.parametrize("n", [1, 2, 3, 40])
def test_eigenvectors(n):
    pick = np.random.default_rng(n)
    spread = np.diag(pick.uniform(0, 9, n))
    turn = np.linalg.qr(pick.normal(size=(n, n)))[0]
    close = np.diag([5 + 1e-9 * i for i in range(n)])
    for matrix in (turn @ spread @ turn.T, np.eye(n), turn @ close @ turn.T, np.ones((n, n)), spread, np.zeros((n, n)), 1e-30 * turn @ spread @ turn.T):
        values, vectors = W.main_directions(matrix, n)
        size = np.abs(matrix).max() or 1
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13 * size * n, rtol=0)
        assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * n


def by_hand(rows, components):
    kept = {i: [math.floor(64 * x) + 1_000_000 for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    n, width = len(kept), max(map(len, kept.values()))
    kept = {i: v + [1_000_000] * (width - len(v)) for i, v in kept.items()}
    total = [sum(c) for c in zip(*kept.values())]
    deviation = {i: sum((n * x - s) ** 2 for x, s in zip(v, total)) for i, v in kept.items()}
    centred = np.array([[float(x - Fraction(s, n)) for x, s in zip(v, total)] for v in kept.values()])
    covariance = centred.T @ centred / n
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return n, deviation, dict(zip(kept, centred @ vectors / np.sqrt(values))), values / np.trace(covariance)


def test_equals_plain_computation(spark):
    pick = np.random.default_rng(1)
    mix = pick.normal(size=(12, 12)) * np.arange(1, 13)
    rows = [(i, v.tolist()) for i, v in enumerate(pick.normal(size=(300, 12)) @ mix)]
    rows += [(1000, rows[0][1]), (1001, None), (1002, [None] * 12), (1003, [math.nan] * 12), (1004, [math.inf] * 12), (1005, []), (1006, [3.5, -2.0]), (1007, [4e4] * 12)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, vector string").repartition(5)
    n, deviation, expected, explained = by_hand(rows, 7)
    found = W.whiten(frame, "vec_id", "embedding", components=7).collect()
    assert len(found) == 7 * n and {r.id for r in found} == set(expected)
    got = {(r.id, r.component): r for r in found}
    for c in range(7):
        sign = np.sign(sum(expected[i][c] * got[i, c + 1].whitened for i in expected))
        for i in expected:
            r = got[i, c + 1]
            assert (r.n, r.deviation) == (n, deviation[i] if deviation[i] < 1 << 63 else None)
            assert math.isclose(r.whitened * sign, expected[i][c], abs_tol=1e-6) and math.isclose(r.explained, explained[c], rel_tol=1e-6, abs_tol=1e-15)
            assert r.identity_error < 1e-4


def test_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert W.whiten(frame, "vec_id", "embedding").count() == 0
    assert W.whiten(frame.limit(0), "vec_id", "embedding").count() == 0
    more = frame.union(spark.createDataFrame([(3, [1.0, 4.0])], frame.schema))
    found = {(r.id, r.component): abs(r.whitened) for r in W.whiten(more, "vec_id", "embedding").collect()}
    assert {k: round(v, 9) for k, v in found.items()} == {(1, 1): round(3**-0.5, 9), (2, 1): round(3**-0.5, 9), (None, 1): round(3**-0.5, 9), (3, 1): round(3**0.5, 9)}
