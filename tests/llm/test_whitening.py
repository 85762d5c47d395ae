"""Whitened embeddings against numpy's eigenvectors of the whole covariance."""

import math

import numpy as np
import pytest

from squadlens.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 7, "x") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("width", [5, 70])
def test_equals_eigenvectors_of_the_covariance(spark, width):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, width)) * np.linspace(1, 3, width) + 5).astype(np.float32)
    rows = [v.tolist() for v in vectors]
    odd = [None, [], [1.0] * (width + 1), [math.nan] + [0.0] * (width - 1), [math.inf] * width, [None] + [1.0] * (width - 1)]
    out = whiten(table(spark, rows + odd)).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    away = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(away.T @ away / len(x))
    k = min(32, width)
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    got = out.pivot(index="vec_id", columns="component", values="whitened")
    assert got.shape == (400, k) and list(got.index) == list(range(400))
    want = away @ directions / np.sqrt(values)
    signs = np.sign((want * got.to_numpy()).sum(axis=0))
    assert np.abs(got.to_numpy() * signs - want).max() < 1e-8
    assert np.allclose(out["explained"][:k], values / (away ** 2).sum() * len(x), rtol=1e-10)
    assert out["identity_error"].max() < 1e-10 and set(out["n"]) == {400}
    exact = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert out.groupby("vec_id")["deviation"].first().tolist() == exact.tolist()


def test_directions_without_variance_are_left_out(spark):
    line = whiten(table(spark, [[float(i), 2.0 * i, 1.0] for i in range(9)])).collect()
    assert len(line) == 9 and {r["component"] for r in line} == {1}
    assert whiten(table(spark, [[1.0, 2.0]] * 5)).count() == whiten(table(spark, [])).count() == whiten(table(spark, [None, []])).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = whiten(table(spark, [[1e30, 0.0], [0.0, 1.0], [-1e30, 2.0]])).collect()
    assert rows and all(r["deviation"] is None for r in rows if r["vec_id"] != 1)
