"""Whitening against numpy's own eigenvectors and exact integer arithmetic."""

import math

import numpy as np
import pytest

from staffgrid.llm import whitening
from staffgrid.llm.common import read


def check(rows, vectors):
    """``rows`` of the operator against a plain computation over (id, vector) pairs."""
    good = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in vectors
            if v and all(c is not None and math.isfinite(c) for c in v)]
    fit = sorted({tuple(x) for _, x in good})
    n, total = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array([[(n * a - s) / n for a, s in zip(x, total)] for x in fit])
    matrix = centred.T @ centred / n
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    got, k = {}, min(16, len(total))
    for r in rows:
        got.setdefault((r.vec_id, r.deviation), []).append(r)
        assert r.n == n and 0 <= r.identity_error < 1e-8
        assert math.isclose(r.explained, values[r.component - 1] / np.trace(matrix), rel_tol=1e-8)
    assert len(rows) == k * len(good)
    assert {d for _, d in got} == {sum((n * a - s) ** 2 for a, s in zip(x, total)) for _, x in good}
    signs = None
    for i, x in good:
        own = got[i, sum((n * a - s) ** 2 for a, s in zip(x, total))]
        w = np.array([r.whitened for r in sorted(own, key=lambda r: r.component)][::len(own) // k])
        want = (np.array([(n * a - s) / n for a, s in zip(x, total)]) @ vectors[:, :k]) / np.sqrt(values[:k])
        signs = np.sign(w * want) if signs is None else signs
        assert np.allclose(w, signs * want, atol=1e-7)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, base, folder):
    rows = read(spark, base.replace("sf0.01", folder), "embeddings")
    check(whitening.whitened(rows).collect(), [(r.vec_id, r.embedding) for r in rows.dropDuplicates(["vec_id"]).collect()]
          if folder != "odd" else [(r.vec_id, r.embedding) for r in rows.collect()])


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, x string, component int"
    bad = [(1, None), (2, []), (3, [1.0, None]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0])]
    good = [(6, [0.5, 1.0]), (7, [0.5, 1.0]), (8, [-3.0, 2.0]), (None, [4.0, 1.0]), (9, [1000.0, -0.0])]
    table = lambda rows: spark.createDataFrame([(i, v, "x", 0) for i, v in rows], schema)
    check(whitening.whitened(table(bad + good)).collect(), bad + good)
    assert whitening.whitened(table(bad)).count() == 0
    assert whitening.whitened(table(good[:2])).count() == 0  # no variance


@pytest.mark.parametrize("values", [[5, 5, 5, 1, 1, 0], [3, 3 - 1e-9, 2, 2, 2, 1e-12], [7], [4, 4], [0, 0, 0], [9, 1e-3, 1e-3, 0, 0, 0, 0]])
def test_eigenvectors_of_repeated_values(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    for matrix in (q @ np.diag(values) @ q.T, np.diag(np.array(values, float))):
        found, vectors = whitening.leading_vectors(matrix, len(values))
        assert np.allclose(found, sorted(values, reverse=True), atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11)
