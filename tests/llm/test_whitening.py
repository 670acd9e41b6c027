"""Whitening against numpy's own eigenvectors and sums."""

import numpy as np
import pytest

from welltrace.llm.whitening import fit_whitening, leading_components, whiten


@pytest.mark.parametrize("n", [1, 2, 9, 64])
@pytest.mark.parametrize("kind", ["full", "half the rank", "equal variances", "steep"])
def test_components_equal_eigenvectors(n, kind):
    x = np.random.default_rng(n).standard_normal((3 * n, n))
    x *= {"full": 1, "half the rank": np.arange(n) % 2, "equal variances": 1, "steep": np.logspace(0, -6, n)}[kind]
    a = np.eye(n) * 3 if kind == "equal variances" else x.T @ x
    values, vectors = leading_components(a, 8)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:8], rtol=0, atol=1e-13 * np.abs(a).sum())
    assert np.allclose(a @ vectors, vectors * values, rtol=0, atol=1e-13 * np.abs(a).sum())
    assert np.allclose(vectors.T @ vectors, np.eye(min(n, 8)), rtol=0, atol=1e-13)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.round(100 * rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)))
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1000 + i, v, "own") for i, v in enumerate(odd)], "id bigint, vector array<double>, whitened string").repartition(7)
    fitted = fit_whitening(table, "vector", 5)
    assert fitted.rows == 400 and np.array_equal(fitted.sums, x.sum(0)) and fitted.identity_error < 1e-12
    found = sorted(whiten(table, fitted, "vector").collect())
    assert [r.id for r in found] == list(range(400))
    white = np.array([r.whitened for r in found])
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs(white), np.abs(expected), atol=1e-9)
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum())


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "id bigint, vector array<double>")
    assert [r.whitened for r in whiten(table, fit_whitening(table, "vector"), "vector").collect()] == [[0.0, 0.0]] * 3
    none = table.where("false")
    assert whiten(none, fit_whitening(none, "vector"), "vector").count() == 0
