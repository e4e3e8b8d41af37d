"""Vector search and vector near-duplicates against all pairs compared one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from halflife.llm.nearest import nearest_neighbours
from halflife.llm.vector_dedup import near_duplicate_vectors, table_plan

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def clustered(n, dims, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dims))
    points = centres[rng.integers(0, 12, n)] + rng.normal(scale=0.4, size=(n, dims))
    return points.astype(np.float32)


def table(spark, points, extra=()):
    rows = [(i, p.tolist(), None) for i, p in enumerate(points)]
    return spark.createDataFrame(rows + list(extra), SCHEMA).repartition(4)


def test_recall_and_exact_scores(spark):
    points = clustered(3000, 24, 1)
    points[100:400] = points[7]
    got = {}
    for r in nearest_neighbours(table(spark, points), F.col("vec_id") % 50 == 0, sample=1500, block_points=200, block_queries=8).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 3000, 50))
    exact, hits = points.astype(np.float64), 0
    for q, found in got.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        mine = [found[r][0] for r in range(1, 11)]
        assert np.allclose([found[r][1] for r in range(1, 11)], far[mine], rtol=0, atol=1e-12)
        assert [(far[i], i) for i in mine] == sorted((far[i], i) for i in mine)
        hits += len(set(mine) & set(order))
        if points[q].tolist() == points[7].tolist():
            assert mine == order
    assert hits / (10 * len(got)) > 0.95


def test_few_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    extra = [(10, None, "x"), (20, [0.0, 0.0], "x"), (30, [1.0, None], "x"), (40, [nan, 1.0], "x"), (50, [inf, 1.0], None), (None, [1.0, 1.0], None), (60, [1.0], None), (70, [], None), (1, [0.0, 1.0], None)]
    df = table(spark, np.array([[1, 0], [0, 1], [0, 1]], dtype=np.float32), extra)
    got = [(r.query_id, r.rank, r.vec_id, round(r.score, 6)) for r in nearest_neighbours(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 1, 1.414214), (0, 2, 2, 1.414214)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def linked_by_brute_force(points, cosine=0.95):
    exact = points.astype(np.float64)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    component = np.arange(len(points))
    for _ in range(len(points)):
        lower = np.minimum(component, np.where(near, component[None, :], len(points)).min(axis=1))
        if (lower == component).all():
            break
        component = lower
    return near.sum(axis=1), component


def test_vector_links_and_groups(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 32))
    points[200:700] = points[3] + rng.normal(scale=0.1, size=(500, 32))
    points[700:760] = points[5]
    points[800:1000] = points[1000:1200] + rng.normal(scale=0.15, size=(200, 32))
    points = points.astype(np.float32)
    links, component = linked_by_brute_force(points)
    got = {r.vec_id: r for r in near_duplicate_vectors(table(spark, points), block_size=128).collect()}
    assert len(got) == 1500
    mine = np.array([got[i].n_links for i in range(1500)])
    assert (mine <= links).all() and mine.sum() > 0.97 * links.sum()
    assert np.mean([got[i].component_id == component[i] for i in range(1500)]) > 0.99
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert {got[i].component_id for i in range(700, 760)} == {5}


@pytest.mark.parametrize("shared", [0.8, 0.95])
def test_links_of_vectors_with_a_common_direction(spark, shared):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(1500, 64)) / 8
    points[:, 0] += shared / np.sqrt(1 - shared**2)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    aside = rng.normal(size=(1500, 64))
    aside -= (aside * points).sum(axis=1, keepdims=True) * points
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    points = np.concatenate((points, 0.952 * points + np.sqrt(1 - 0.952**2) * aside)).astype(np.float32)
    links, _ = linked_by_brute_force(points)
    got = near_duplicate_vectors(table(spark, points)).collect()
    assert sum(r.n_links for r in got) > 0.95 * links.sum()


def test_vectors_that_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    extra = [(10, None, "x"), (20, [0.0, 0.0], "x"), (21, [0.0, 0.0], "x"), (30, [1.0, None], "x"), (40, [nan, 1.0], "x"), (50, [inf, 1.0], None), (None, [0.0, 1.0], None), (60, [1.0], None), (70, [], None), (1, [0.0, 1.0], None), (80, [0.0, 1e-30], None)]
    df = table(spark, np.array([[1, 0], [0, 1], [0, 1]], dtype=np.float32), extra)
    got = sorted((tuple(r) for r in near_duplicate_vectors(df).collect()), key=str)
    alone = [(i, 0, i, True) for i in (0, 10, 20, 21, 30, 40, 50, 60, 70)]
    assert got == sorted([*alone, (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (80, 2, 1, False), (None, 0, None, True)], key=str)
    assert near_duplicate_vectors(df.limit(0)).collect() == []


def test_tables_grow_with_the_rows():
    assert table_plan(500, 0.95, 0.97)[1] < table_plan(10**9, 0.95, 0.97)[1] < 150
