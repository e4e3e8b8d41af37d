"""Whitening against a direct solution, and eigenvectors of matrices that are hard to solve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halflife.llm.queries import whitened_embeddings
from halflife.llm.whitening import complete_vectors, fit_whitening, identity_error, refined_eigenvectors, whiten


def rotation(n: int, rng) -> np.ndarray:
    return np.linalg.qr(rng.normal(size=(n, n)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40),
    np.array([5, 5, 5, 3, 3, 1.0]),
    np.array([5 + 1e-9, 5, 5 - 1e-9, 3, 1e-6, 0, 0]),
    10.0 ** -np.arange(12),
    np.ones(6),
    np.full(30, 2.0) + 1e-7 * np.arange(30),
])
def test_eigenvectors_to_double_precision(values):
    rng = np.random.default_rng(len(values))
    q = rotation(len(values), rng)
    a = q @ np.diag(values) @ q.T
    a = (a + a.T) / 2
    got, x = refined_eigenvectors(a)
    size = np.abs(a).max()
    assert (np.diff(got) <= 1e-15 * size).all()
    assert np.allclose(got, np.sort(values)[::-1], rtol=0, atol=1e-14 * len(values) * max(values))
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-13
    assert np.abs(a @ x - x * got).max() < 1e-13 * len(values) * size
    assert np.abs(refined_eigenvectors(np.zeros((3, 3)))[0]).max() == 0


def test_query_equals_a_direct_solution(spark, tmp_path):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(900, 12)) * np.linspace(0.2, 3, 12) @ rotation(12, rng) + 40).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [(-1, None), (-2, []), (-3, [1.0] * 11 + [None]), (-4, [nan] * 12), (-5, [inf] * 12), (-6, [1.0, 2.0])]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd + [(-7, [0.0] * 12), (None, [1.0] * 12), (3, points[3].tolist())]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")

    fitted = np.concatenate((points, [np.zeros(12), np.ones(12), points[3]])).astype(np.float64)
    x = np.floor(1024 * fitted).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    places = (x - sums / n) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    ids = [*range(900), -7, None, 3]
    want = {(i, k + 1): (sum(int(v) ** 2 for v in n * row - sums), places[r, k], values[::-1][k] / values.sum()) for r, (i, row) in enumerate(zip(ids, x)) for k in range(8)}

    got = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 8 * n and {(r.vec_id, r.component) for r in got} == set(want)
    signs = {r.component: np.sign(r.whitened * want[0, r.component][1]) for r in got if r.vec_id == 0}
    for r in got:
        deviation, place, explained = want[r.vec_id, r.component]
        assert r.n == n and r.deviation == deviation
        assert abs(signs[r.component] * r.whitened - place) < 1e-8 and abs(r.explained / explained - 1) < 1e-10
        assert r.identity_error < 1e-9


def test_few_and_equal_vectors(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0 + i % 2, 3.0], "x") for i in range(10)], "id int, v array<double>, whitened string")
    model = fit_whitening(df, "v")
    assert model.n == 10 and np.allclose(np.abs(model.axes), [[0, 1, 0]]) and np.allclose(model.variances, [0.25])
    out = whiten(df, model, "v")
    assert out.columns == ["id", "v", "whitened"] and {abs(r.whitened[0]) for r in out.collect()} == {1.0}
    assert identity_error(out) < 1e-12
    for none in (df.where("id = 1"), df.limit(0), df.withColumn("v", F.lit(None).cast("array<double>"))):
        whole = complete_vectors(none, "v")
        empty = fit_whitening(whole, "v")
        assert len(empty.axes) == 0 and all(r.whitened == [] for r in whiten(whole, empty, "v").collect())
