"""Vector operators against all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickstar.llm import permutation_index, similar_vectors as links
from clickstar.llm.permutation_index import nearest_neighbours
from clickstar.llm.sampling import bounded_sample
from clickstar.llm.similar_vectors import similar_vectors


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((600, 16)).astype(np.float32)
    vectors[100:160] = vectors[0] + 0.05 * rng.standard_normal((60, 16))
    vectors[200:230] = vectors[1]
    rows = [(i, [float(x) for x in v], i % 3 if i < 590 else None) for i, v in enumerate(vectors)]
    return rows, [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1)]


def test_search_finds_the_nearest(spark, table):
    rows, odd = table
    embeddings = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0")).collect()
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 50):
        cosine = v @ v[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(600), -np.round(cosine, 9)))[:5]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, _, _ in own] == [1, 2, 3, 4, 5] and np.allclose([s for _, _, s in own], cosine[[i for _, i, _ in own]])
        hits += len({i for _, i, _ in own} & set(best.tolist()))
    assert hits >= 0.9 * 60


def test_links_match_all_pairs(spark, table):
    rows, odd = table
    out = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    v, label = np.array([r[1] for r in rows]), np.array([-1 if r[2] is None else r[2] for r in rows])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = (v @ v.T >= 0.98) & (label[:, None] == label) & (label >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(600)
    for _ in range(600):
        group = np.minimum(group, np.where(linked, group, 9999).min(axis=1))
    expected = {i: (int(linked[i].sum()), int(group[i]), bool(group[i] == i)) for i in range(600)} | {i: (0, i, True) for i, _, _ in odd}
    assert out == expected


def bounded(make, limit):
    """Tasks of ``make`` that fail when they get more than ``limit`` rows."""

    def made(*args):
        run = make(*args)

        def checked(table):
            assert table.num_rows <= limit, table.num_rows
            return run(table)

        return checked

    return made


def test_tasks_stay_small_in_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = 1 + 0.01 * rng.standard_normal((600, 8))
    rows = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    monkeypatch.setattr(links, "BLOCK", 100)
    monkeypatch.setattr(links, "_link", bounded(links._link, 300))
    assert {(r.n_links, r.component_id) for r in similar_vectors(rows).collect()} == {(599, 0)}
    monkeypatch.setattr(permutation_index, "BLOCK", 100)
    monkeypatch.setattr(permutation_index, "_search", bounded(permutation_index._search, 300))
    assert nearest_neighbours(rows, rows, pivots=4, posted=4).count() == 5 * 600


def test_exact_copies_rank_by_id(spark, monkeypatch):
    rng = np.random.default_rng(9)
    monkeypatch.setattr(permutation_index, "BLOCK", 7)
    for width in (7, 64):
        copies = [[float(x) for x in v] for v in rng.standard_normal((12, width)).repeat(9, axis=0)]
        rows = spark.createDataFrame(list(enumerate(copies)), "vec_id long, embedding array<float>")
        out = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(rows, rows).collect()}
        for query in range(len(copies)):
            first = query // 9 * 9
            assert [out[query, k] for k in range(1, 6)] == [i for i in range(first, first + 9) if i != query][:5]


def test_bounded_samples_are_the_smallest_hashes(spark):
    rows = spark.range(5_000).withColumnRenamed("id", "vec_id")
    hashed = sorted(rows.select(F.xxhash64("vec_id").alias("h"), "vec_id").collect())
    for size in (10, 2_000, 6_000):
        got = [r.vec_id for r in bounded_sample(rows, "vec_id", size).collect()]
        assert got == [r.vec_id for r in hashed[:size]]
