"""The singular value solver and the whitened vectors, against numpy's eigenvectors."""

import numpy as np
import pytest

from adlens.llm import whitening

VECTORS = "id long, v array<long>"


def matrices():
    rng = np.random.default_rng(1)
    u, w = np.linalg.qr(rng.normal(size=(90, 24)))[0], np.linalg.qr(rng.normal(size=(24, 24)))[0]
    twice = np.repeat(np.arange(1, 13), 2)
    return {
        "random": rng.normal(size=(200, 24)),
        "graded": rng.normal(size=(200, 24)) * np.logspace(0, -12, 24),
        "double values": u * twice @ w,
        "nearly double values": u * (twice + np.tile([0, 1e-9], 12)) @ w,
        "constant dimensions first": np.hstack([np.zeros((50, 3)), rng.normal(size=(50, 9))]),
        "repeated dimensions": np.tile(rng.normal(size=(50, 6)), 3),
        "identity": np.eye(12),
        "zero": np.zeros((12, 12)),
        "one dimension": rng.normal(size=(50, 1)),
    }


@pytest.mark.parametrize("name", list(matrices()))
def test_solver_matches_numpy(name):
    rows = matrices()[name]
    a, b, right = whitening.bidiagonal(np.linalg.qr(rows, mode="r"))
    squares = whitening.squared_singular_values(a, b)
    vectors = right @ whitening.singular_vectors(a, b, squares)
    wanted = np.linalg.svd(rows, compute_uv=False)
    assert np.allclose(np.sqrt(squares), wanted, atol=1e-13 * (wanted[0] + 1e-9), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-10)
    assert np.allclose(rows.T @ (rows @ vectors), vectors * squares, atol=1e-12 * (wanted[0] ** 2 + 1e-9))


def whitened(df, **options):
    return whitening.whiten(df, "id", "v", **options).toPandas().sort_values(["id", "component"])


def test_whitened_vectors_match_eigenvectors_of_the_covariance(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)  # several rounds of merging triangles
    x = np.random.default_rng(4).integers(-40, 40, (300, 8)) + np.arange(8) * 3 + 1_000_000
    x[:100] = x[0]  # a third of the vectors are equal
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], VECTORS).selectExpr("*", "1 as n", "2 as component").repartition(7)
    found = whitened(df, components=5)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    got = found["whitened"].to_numpy().reshape(300, 5)
    assert np.allclose(np.abs(got), np.abs(centred @ vectors / np.sqrt(values))[:, :5], atol=1e-9)
    assert np.allclose(got.T @ got / 300, np.eye(5), atol=1e-10) and found["identity_error"].max() < 1e-10
    assert np.allclose(found["explained"].to_numpy()[:5], values[:5] / values.sum())
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found["deviation"].to_numpy()[::5].tolist() == exact.tolist() and set(found["n"]) == {300}


def test_odd_vectors(spark):
    rows = [(1, [5, 1, 7]), (1, [5, 3, 7]), (2, [5, 9, 7]), (3, None), (4, [1, None, 2]), (5, [1, 2]), (6, [])]
    found = whitened(spark.createDataFrame(rows, VECTORS))
    assert found["id"].tolist() == [1] * 6 + [2] * 3  # other lengths and nulls are left out, repeats stay
    assert found.groupby("component")["whitened"].count().tolist() == [3, 0, 0]  # two dimensions never change
    alone = whitened(spark.createDataFrame([(1, [4, 4])], VECTORS))
    assert alone["whitened"].isna().all() and alone["deviation"].tolist() == [0, 0]
    assert len(whitened(spark.createDataFrame([], VECTORS))) == 0
    assert len(whitened(spark.createDataFrame([(6, [])], VECTORS))) == 0
