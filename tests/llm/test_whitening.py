"""Whitened vectors equal those of a plain eigendecomposition, and exact parts equal integer arithmetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from dockcast.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, x int, component int, n int"


def table(spark, vectors, ids=None):
    ids = ids or range(1, len(vectors) + 1)
    return spark.createDataFrame([(i, v, 0, 7, 7, 7) for i, v in zip(ids, vectors)], SCHEMA).repartition(3)


def integers(vectors):
    """The vectors as rows of Python integers."""
    return np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v] for v in vectors], object)


def check(spark, vectors, components=16):
    """Compares every row with plain arithmetic; returns the fitted transform."""
    got, fitted, error = whitening.whiten(table(spark, vectors), components)
    x = integers(vectors)
    fit = np.array(sorted(set(map(tuple, x))), object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = np.array([[float(Fraction(int(n * c - s), n)) for c, s in zip(row, sums)] for row in fit])
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][: len(fitted.values)]
    assert fitted.n == n and np.allclose(fitted.values, values, rtol=1e-9)
    assert np.allclose(fitted.trace, np.trace(covariance), rtol=1e-12)
    assert np.allclose(covariance @ fitted.vectors, fitted.vectors * fitted.values, atol=1e-11 * fitted.values.max(initial=1))
    assert np.allclose(fitted.vectors.T @ fitted.vectors, np.eye(len(fitted.values)), atol=1e-14)
    rows = {r["vec_id"]: r for r in got.collect()}
    assert set(rows) == set(range(1, len(vectors) + 1)) and error < 1e-9
    for i, row in enumerate(x, 1):
        assert rows[i]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(row, sums))
        mine = np.array([float(Fraction(int(n * c - s), n)) for c, s in zip(row, sums)]) @ fitted.vectors / np.sqrt(fitted.values)
        assert np.allclose(rows[i]["whitened"], mine, atol=1e-9)
    return fitted


def test_equals_plain_decomposition(spark):
    draw = np.random.default_rng(1)
    mixed = draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20)) * 0.3 + 5
    assert len(check(spark, [*mixed.tolist(), *mixed[:50].tolist()]).values) == 16


def test_repeated_and_zero_eigenvalues(spark):
    """Four equal eigenvalues, one larger, and a dimension that never varies."""
    cross = [[sign * size if i == k else 0.0 for k in range(5)] + [3.0] for i, size in enumerate([2.0, 1.0, 1.0, 1.0, 1.0]) for sign in (1, -1)]
    fitted = check(spark, cross)
    assert len(fitted.values) == 5 and np.allclose(fitted.values[1:], fitted.values[1], rtol=1e-15)


def test_fewer_vectors_than_dimensions(spark):
    assert len(check(spark, np.random.default_rng(2).normal(size=(4, 12)).tolist()).values) == 3


def test_polynomial_is_exact(spark):
    """Against determinants by fractions, for a matrix with large entries."""
    half = np.array([[3, 1, 4, 1], [5, 9, 2, 6], [5, 3, 5, 8], [9, 7, 9, 3]], object) * 10**9
    matrix = half @ half.T
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for t in (-3, 0, 5, 10**20):
        rows, value = [[Fraction((t if i == j else 0) - int(matrix[i, j])) for j in range(4)] for i in range(4)], Fraction(1)
        for k in range(4):
            value *= rows[k][k]
            rows = [r if i <= k else [a - r[k] / rows[k][k] * b for a, b in zip(r, rows[k])] for i, r in enumerate(rows)]
        assert value == sum(c * t**i for i, c in enumerate(polynomial))


def test_large_entries_stay_exact():
    y = np.random.default_rng(3).integers(-(2**40), 2**40, (100, 3))
    small = y % 1000
    for x in (y, small):
        assert (whitening.exact_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_odd_rows(spark):
    """Null, non-finite, empty and shorter vectors, repeated ids, a missing id, and empty tables."""
    good = np.random.default_rng(4).normal(size=(30, 3)).tolist()
    bad = [None, [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [1.0, float("inf"), 2.0], [], [1.0, 2.0]]
    rows = table(spark, [*good, good[0], *bad], ids=[*range(1, 30), None, 1, *range(40, 46)])
    got, fitted, error = whitening.whiten(rows)
    assert got.count() == 31 and fitted.n == 30 and error < 1e-9
    for empty in (table(spark, good).limit(0), table(spark, bad[:4]), table(spark, good[:1])):
        got, fitted, error = whitening.whiten(empty)
        assert len(fitted.values) == 0 and error == 0
        assert all(r["whitened"] == [] for r in got.collect())


def test_query_covers_the_whole_table(spark, data_dir):
    root = f"{data_dir}/odd"
    got = whitening.whitened_components(spark, root).toPandas()
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{root}/embeddings.parquet").collect() if r["embedding"]}
    x = integers(vectors.values())
    n, sums = len(set(map(tuple, x))), np.array(list(set(map(tuple, x))), object).sum(axis=0)
    assert len(got) == 16 * len(vectors) and set(got["n"]) == {n} and got["identity_error"].nunique() == 1
    assert got["identity_error"].max() < 1e-4 and set(got.groupby("vec_id")["component"].apply(tuple)) == {tuple(range(1, 17))}
    centred = np.array([[n * c - s for c, s in zip(row, sums)] for row in x], object)
    want = dict(zip(vectors, (centred**2).sum(axis=1)))
    assert all(want[i] == d for i, d in zip(got["vec_id"], got["deviation"]))
    shares = got.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(got.groupby("component")["explained"].nunique(), 1) and (np.diff(shares) <= 0).all()
    values = np.linalg.eigvalsh(np.cov((centred / n).astype(float).T, bias=True))[::-1]
    assert got["whitened"].notna().all() and np.allclose(shares, values[:16] / values.sum(), rtol=1e-4)
