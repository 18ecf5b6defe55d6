"""Whitening against NumPy's eigenvectors.  All vectors are made up for the tests."""

import numpy as np
import pytest

from cargolens.llm import whitening


def _rows(vectors):
    return [(i, v, "x", i) for i, v in enumerate(vectors)]


SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def test_whitened_rows_equal_eigenvectors(spark):
    rng = np.random.default_rng(4)
    good = (rng.normal(size=(300, 12)) @ np.diag(2.0 ** -np.arange(12)) @ rng.normal(size=(12, 12)) + 3).astype(np.float32)
    good[5] = good[6]
    odd = [None, [], [1.0] * 11, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11]
    table = spark.createDataFrame(_rows(good.tolist() + odd), SCHEMA).repartition(40)
    got = whitening.whiten(table).toPandas()
    assert len(got) == 300 * 8 and got.identity_error.max() < 1e-9 and set(got.n) == {300}
    x = np.floor(good.astype(float) * 1024).astype(np.int64) + 100_000
    middle = x - x.sum(0) / 300
    values, axes = np.linalg.eigh(middle.T @ middle / 300)
    values, axes = values[::-1], axes[:, ::-1]
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = middle @ axes[:, :8] / np.sqrt(values[:8])
    assert np.allclose(wide * np.sign((wide * want).sum(0)), want, atol=1e-8)
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[:8] / values.sum(), rtol=1e-10)
    exact = {i: sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for i, row in enumerate(x)}
    assert dict(zip(got.vec_id, got.deviation)) == exact


def test_few_and_equal_vectors(spark):
    table = spark.createDataFrame(_rows([[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0]]), SCHEMA)
    got = whitening.whiten(table).toPandas()  # two of the three variances are equal
    assert len(got) == 12 and got.identity_error.max() < 1e-9
    assert whitening.whiten(table.where("vec_id = 1")).count() == 0
    assert whitening.whiten(table.where("false")).columns == got.columns.tolist()


@pytest.mark.parametrize("kind", ["random", "rank", "equal", "diagonal", "graded", "zero"])
def test_singular_values_and_vectors(kind):
    rng = np.random.default_rng(1)
    n = 40
    a = rng.normal(size=(n, n))
    if kind == "rank":
        a[:, 7:] = a[:, :7] @ rng.normal(size=(7, n - 7))
    if kind == "equal":
        a = np.linalg.qr(a)[0] @ np.diag([5.0] * 6 + [1.0] * (n - 6)) @ np.linalg.qr(rng.normal(size=(n, n)))[0]
    if kind == "diagonal":
        a = np.diag(np.repeat([3.0, 2.0, 1.0, 0.0], 10))
    if kind == "graded":
        a = a * 10.0 ** -np.arange(0, n / 4, 0.25)
    if kind == "zero":
        a[:] = 0
    values, axes = whitening.strongest(a, 8)
    want = np.linalg.svd(a, compute_uv=False)
    assert np.allclose(np.sqrt(values), want, atol=1e-12 * max(want[0], 1e-300))
    k = axes.shape[1]
    assert k == (0 if kind == "zero" else 7 if kind == "rank" else 8)
    assert np.allclose(axes.T @ axes, np.eye(k), atol=1e-12)
    assert np.allclose(a.T @ (a @ axes), axes * values[:k], atol=1e-11 * max(want[0] ** 2, 1e-300))


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[0], [2 ** 40]])
    assert whitening._deviations(x, x.sum(0), 2) == [None, None]
    assert whitening._deviations(np.array([[0], [2 ** 30]]), np.array([2 ** 30]), 2).tolist() == [2 ** 60, 2 ** 60]
