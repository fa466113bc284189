"""Cluster vectors of whole numbers around centroids, exactly, with the equal-average equal-variance search.

Centroids are sorted by the mean of their components. A vector starts at the centroid whose mean is nearest to its
own and scans outwards. For n components, the squared distance is at least n times the squared difference of the means
plus the squared difference of the deviations, so most centroids are rejected by two numbers. What is left is measured
in whole numbers, and no rounding decides which centroid is nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch

#: Components stay below this size, so that squared distances of thousands of components fit 64 bits.
LARGEST = 1 << 24


def _whole_numbers(components: int, scale: int):
    """Vectors of the right length whose components are all finite, scaled and rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), components), False)
            batch = batch.filter(right)
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, components)
            scaled = np.floor(values * scale)
            with np.errstate(invalid="ignore"):
                able = (np.abs(scaled) < LARGEST).all(axis=1)
            points = scaled[able].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1) * components, pa.int32()), pa.array(points.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(able)), lists], names=["vec_id", "point"])

    return run


class CentroidSearch:
    """Finds the nearest of some centroids; of equally near ones, that with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self._number = np.argsort(centroids.sum(axis=1), kind="stable")
        self._centroids = centroids[self._number]
        self._means, self._deviations = self._shape(self._centroids)

    @staticmethod
    def _shape(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of each point's components, scaled so that their squares bound squared distances."""
        n, sums = points.shape[1], points.sum(axis=1)
        return sums / np.sqrt(n), np.sqrt(np.maximum((points * points).sum(axis=1) - sums * (sums / n), 0))

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each point's nearest centroid."""
        means, deviations = self._shape(points)
        best = np.full(len(points), np.iinfo(np.int64).max)
        cluster = np.full(len(points), len(self._number))
        above = np.searchsorted(self._means, means)
        below = above - 1
        open_ = np.arange(len(points))
        padded = np.concatenate([self._means, [np.inf, -np.inf]])
        while open_.size:
            up, down = padded[above[open_]] - means[open_], means[open_] - padded[below[open_]]
            gap, upward = np.minimum(up, down), up <= down
            # The bounds are rounded and the distances are not, hence a margin. Equally near ones stay in.
            limit = best[open_] * (1 + 1e-9) + 1
            within = gap * gap <= limit
            open_, gap, upward, limit = open_[within], gap[within], upward[within], limit[within]
            at = np.where(upward, above[open_], below[open_])
            above[open_[upward]] += 1
            below[open_[~upward]] -= 1
            apart = deviations[open_] - self._deviations[at]
            near = gap * gap + apart * apart <= limit
            x, c = open_[near], at[near]
            difference = points[x] - self._centroids[c]
            distance, number = np.einsum("ij,ij->i", difference, difference), self._number[c]
            better = (distance < best[x]) | ((distance == best[x]) & (number < cluster[x]))
            best[x[better]], cluster[x[better]] = distance[better], number[better]
            open_ = open_[(above[open_] < len(self._number)) | (below[open_] >= 0)]
        return cluster, best


def _points(batch: pa.RecordBatch, components: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, components)


def _sums(centroids: np.ndarray):
    """One row per cluster and task: how many points it has here and the sum of each component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        n, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            points = _points(batch, centroids.shape[1])
            cluster, _ = search(points)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            n += np.bincount(cluster, minlength=len(n))
            if found.size:
                sums[found] += np.add.reduceat(points[order], first, axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(np.arange(len(n), dtype=np.int32)), "n": pa.array(n), "sums": pa.array(list(sums), pa.list_(pa.int64()))})

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(centroids)
        for batch in batches:
            cluster, distance = search(_points(batch, centroids.shape[1]))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return run


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, components: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Per vector: vec_id, cluster, distance, cluster_inertia, inertia and the cluster's ``centroid``.

    Only vectors with exactly ``components`` components take part, none of them NULL, not finite or, times ``scale``,
    2**24 or more in size. Each component becomes the whole number below ``scale`` times its value. The first
    centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``, fewer if there are fewer vectors; every
    round moves each centroid that has vectors to their mean, rounded down. Distances are squared, and inertia is
    their sum. Repeated rows count as often as they occur; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "centroid-clusters")
    points = embeddings.select("vec_id", "embedding").mapInArrow(_whole_numbers(components, scale), "vec_id long, point array<int>")
    points = scratch.save(points, "points")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(place.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([r.point for r in first], dtype=np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        totals = points.mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("i", "part"))
        for r in totals.groupBy("cluster", "i").agg(F.sum("n").alias("n"), F.sum("part").alias("part")).where("n > 0").collect():
            centroids[r.cluster, r.i] = r.part // r.n
    assigned = scratch.save(points.mapInArrow(_assign(centroids), "vec_id long, cluster int, distance long"), "assigned") if first else points.selectExpr("vec_id", "0 AS cluster", "0L AS distance")
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(c, inertia.get(c, 0), sum(inertia.values()), centroid.tolist()) for c, centroid in enumerate(centroids)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
