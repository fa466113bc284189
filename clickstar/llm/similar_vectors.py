"""Link nearly identical embeddings with product quantisation.

Vectors lie in coarse inverted lists, as short codes of what remains after taking the list's centre away. A vector
looks into every list that can hold a partner, estimates distances from a table of its own distances to the code
words, and compares only pairs that the codes' known errors leave open. No pair is missed: both tests are bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch
from clickstar.llm.vectors import cluster_centres, matrix, nearest_centre, sample_vectors, unit, usable
from clickstar.operators.graph import connected_components

#: Vectors of a list, and vectors that look into it, that one task compares at a time.
BLOCK = 2048
CODE_WORDS = 256


class Quantiser:
    """Coarse centres and, per subspace, the code words for residuals; fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, parts: int):
        self.centres = cluster_centres(sample, lists)
        rest = sample - self.centres[nearest_centre(sample, self.centres)]
        self.columns = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        self.words = [cluster_centres(rest[:, c], CODE_WORDS) for c in self.columns]

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, the code and the distance between a point and what its code stands for."""
        own = nearest_centre(points, self.centres)
        rest = points - self.centres[own]
        code = np.stack([nearest_centre(rest[:, c], w) for c, w in zip(self.columns, self.words)], axis=1)
        error = sum(((rest[:, c] - w[code[:, i]]) ** 2).sum(axis=1) for i, (c, w) in enumerate(zip(self.columns, self.words)))
        return own, code.astype(np.uint8), np.sqrt(error)

    def lists_within(self, points: np.ndarray, own: np.ndarray, radius: float) -> np.ndarray:
        """Which lists can hold a point at most ``radius`` away: those whose border is no farther."""
        lengths, home = (self.centres**2).sum(axis=1), self.centres[own]
        squares = lengths - 2 * points @ self.centres.T
        apart = np.sqrt(np.maximum(lengths + lengths[own][:, None] - 2 * home @ self.centres.T, 0))
        return squares - squares[np.arange(len(points)), own][:, None] <= 2 * radius * apart + 1e-9

    def distances(self, points: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances from points to coded vectors of one list, summed from one table per point and subspace."""
        rest = points - self.centres[centre]
        total = np.zeros((len(points), len(codes)))
        for i, (c, w) in enumerate(zip(self.columns, self.words)):
            table = (rest[:, c] ** 2).sum(axis=1)[:, None] - 2 * rest[:, c] @ w.T + (w**2).sum(axis=1)
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _file(quantiser: Quantiser, radius: float):
    names = ["vec_id", "label", "copies", "embedding", "own", "code", "error", "lists"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                points = unit(matrix(part.column("embedding")))
                own, code, error = quantiser.encode(points)
                lists = [np.flatnonzero(r).tolist() for r in quantiser.lists_within(points, own, radius)]
                columns = [pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error), pa.array(lists, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names[:4]), *columns], names=names)

    return run


def _merge(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each node's smallest group member, after the groups of every pair (a, b) are joined."""
    a, b = least[a], least[b]
    a, b = a[a != b], b[a != b]
    joined = np.arange(least.size)
    while (joined[a] != joined[b]).any():
        low = np.minimum(joined[a], joined[b])
        np.minimum.at(joined, a, low)
        np.minimum.at(joined, b, low)
    return joined[least]


def _link(quantiser: Quantiser, radius: float, threshold: float):
    """Per vector that looks in: how many it is linked to here, and the smallest id that its links here lead to."""

    def run(table: pa.Table) -> pa.Table:
        empty = pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "to": pa.array([], pa.int64())})
        asks = table.column("asks").to_numpy()
        listed = np.flatnonzero(~asks)
        if not listed.size:
            return empty
        ids, copies, vectors = table.column("vec_id").to_numpy(), table.column("copies").to_numpy(), matrix(table.column("embedding"))
        points, norms = unit(vectors), np.linalg.norm(vectors, axis=1)
        codes = np.stack([np.frombuffer(c, dtype=np.uint8) for c in table.column("code").take(pa.array(listed)).to_pylist()])
        error = table.column("error").to_numpy()[listed]
        asking, n, linked = np.flatnonzero(asks), np.zeros(ids.size, dtype=np.int64), np.zeros(ids.size, dtype=bool)
        distinct, places = np.unique(ids, return_inverse=True)
        least = np.arange(distinct.size)
        for at in range(0, asking.size, 512):
            some = asking[at : at + 512]
            x, y = np.nonzero(quantiser.distances(points[some], int(table.column("list")[0].as_py()), codes) <= radius + error + 1e-6)
            x, y = some[x], listed[y]
            for k in range(0, x.size, 100_000):
                i, j = x[k : k + 100_000], y[k : k + 100_000]
                close = (ids[i] != ids[j]) & (np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= threshold)
                i, j = i[close], j[close]
                np.add.at(n, i, copies[j])
                linked[i] = linked[j] = True
                least = _merge(least, places[i], places[j])
        return pa.table({"vec_id": pa.array(ids[linked]), "n": pa.array(n[linked]), "to": pa.array(distinct[least[places[linked]]])})

    return run


def similar_vectors(embeddings: DataFrame, threshold: float = 0.98, sample: int = 8_192, parts: int = 8) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and kept.

    Two vectors are linked if their labels are equal and not NULL and their cosine is at least ``threshold``.
    ``component_id`` is the smallest vec_id that links lead to, itself included, and ``kept`` marks the vector that
    has it. NULL, zero and non-finite vectors link with nothing. Identical vectors are compared once and counted as
    often as they occur. The quantiser is fitted on ``sample`` vectors; all are filed.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "similar-vectors")
    able = embeddings.where(usable() & F.col("label").isNotNull()).select("vec_id", "label", "embedding")
    classes = able.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = scratch.save(classes.withColumnRenamed("first", "vec_id"), "classes")
    count = classes.count()
    links = spark.createDataFrame([], "vec_id long, n long, to long")
    if count:
        radius = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
        quantiser = Quantiser(sample_vectors(classes, sample), lists=max(1, int(count**0.5 / 8)), parts=parts)
        kind = embeddings.schema["label"].dataType.simpleString()
        schema = f"vec_id long, label {kind}, copies long, embedding array<float>, own int, code binary, error double, lists array<int>"
        filed = scratch.save(classes.select("vec_id", "label", "copies", "embedding").mapInArrow(_file(quantiser, radius), schema), "filed")
        sizes = filed.groupBy("label", F.col("own").alias("list")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        visits = filed.select("label", F.explode("lists").alias("list")).groupBy("label", "list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns"))
        sizes = scratch.save(sizes.join(visits, ["label", "list"]), "sizes")
        row = ["label", "list", "block", "turn", "vec_id", "copies", "embedding", "code", "error", "asks"]
        resident = filed.withColumn("list", F.col("own")).join(sizes, ["label", "list"]).withColumns({"asks": F.lit(False), "block": F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"), "turn": F.explode(F.sequence(F.lit(0), F.col("turns") - 1))})
        visitor = filed.withColumn("list", F.explode("lists")).join(sizes, ["label", "list"]).withColumns({"asks": F.lit(True), "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "turn": F.pmod(F.xxhash64("vec_id"), F.col("turns")).cast("int")})
        found = resident.select(row).unionByName(visitor.select(row)).groupBy("label", "list", "block", "turn")
        links = scratch.save(found.applyInArrow(_link(quantiser, radius, threshold), "vec_id long, n long, to long"), "links")
    groups = connected_components(links.where("vec_id <> to").select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = classes.join(counts, "vec_id", "left").join(groups, F.col("vec_id") == F.col("node"), "left")
    classes = classes.select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    linked = able.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~(usable() & F.col("label").isNotNull())).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
