"""Exact clustering against a plain version that measures every distance."""

import hashlib

import numpy as np
import pytest

from clickstar.llm.centroid_clusters import CentroidSearch, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, components, scale=256):
    points = [(i, [int(np.floor(float(np.float32(x)) * scale)) for x in v]) for i, v in rows if v and len(v) == components and all(x is not None and np.isfinite(x) for x in v)]
    seeds = sorted(points, key=lambda p: (hashlib.sha256(f"2:{p[0]}".encode()).hexdigest(), p[1]))[:clusters]
    centroids = [p[1] for p in seeds]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(p)[1] for _, p in points]
        for c in range(len(centroids)):
            members = [p for (_, p), o in zip(points, own) if o == c]
            if members:
                centroids[c] = [sum(part) // len(members) for part in zip(*members)]
    return sorted((i, nearest(p)[1], nearest(p)[0], centroids[nearest(p)[1]]) for i, p in points)


def test_matches_the_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(400)]
    rows += [(i, [0.5, -0.5, 0.25, 0.0, 0.0, 1.0]) for i in range(400, 440)]  # ties: copies, also under one id
    rows += [(439, [0.5, -0.5, 0.25, 0.0, 0.0, 1.0]), (500, None), (501, []), (502, [1.0] * 5), (503, [1.0] * 7)]
    rows += [(504, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (505, [1.0, float("nan"), 0.0, 0.0, 0.0, 0.0]), (506, [float("inf")] * 6), (507, [0.0] * 6)]
    out = cluster_vectors(spark.createDataFrame([(*r, "theirs") for r in rows], SCHEMA), clusters=12, rounds=3, components=6).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in out) == plain_clusters(rows, 12, 3, 6)
    assert {r.inertia for r in out} == {sum(r.distance for r in out)}
    for c in {r.cluster for r in out}:
        assert {r.cluster_inertia for r in out if r.cluster == c} == {sum(r.distance for r in out if r.cluster == c)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 2.0])], [(1, [0.5, 2.0]), (2, [0.5, 2.0])]])
def test_few_vectors(spark, rows):
    out = cluster_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), components=2).collect()
    assert sorted((r.vec_id, r.distance) for r in out) == [(i, 0) for i, v in rows if v]


def test_search_finds_the_smallest_number_of_equally_near_centroids():
    rng = np.random.default_rng(6)
    centroids, points = rng.integers(-3, 4, (30, 4)), rng.integers(-4, 5, (2000, 4))
    distance = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster, best = CentroidSearch(centroids)(points)
    assert (cluster == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()
