"""Nearest-neighbour search with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots, nearest first, and posted in the
inverted files of its first few. Vectors near each other see the pivots in nearly the same order, so a query reads
only its own pivots' files, ranks what it finds by the footrule distance between the orders, and compares the best
with the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.llm.vectors import matrix, sample_vectors, unit, usable

#: Vectors of an inverted file, and queries that read it, that one task ranks at a time.
BLOCK = 4096


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each pivot's place in each vector's order, nearest first."""
    order = np.argsort(-(unit(vectors) @ pivots.T), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.broadcast_to(np.arange(len(pivots)), order.shape), axis=1)
    return ranks.astype(np.int16)


def _post(pivots: np.ndarray, posted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranks = pivot_ranks(matrix(batch.column("embedding")), pivots)
                first = np.nonzero(ranks < posted)[1].astype(np.int32).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), pa.array(first.tolist(), pa.list_(pa.int32()))], names=["vec_id", "embedding", "files"])

    return run


def _search(pivots: np.ndarray, k: int, share: float, least: int):
    """The best of one block of one inverted file for each query that reads it."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        asks = table.column("asks").to_numpy()
        if asks.any() and not asks.all():
            ids, vectors = table.column("vec_id").to_numpy(), matrix(table.column("embedding"))
            ranks, norms = pivot_ranks(vectors, pivots), np.linalg.norm(vectors, axis=1)
            listed = np.flatnonzero(~asks)
            listed = listed[np.argsort(ids[listed], kind="stable")]
            keep = max(least, int(share * listed.size))
            for q in np.flatnonzero(asks):
                others = listed[ids[listed] != ids[q]]
                footrule = np.abs(ranks[others] - ranks[q]).sum(axis=1, dtype=np.int64)
                best = others[np.argsort(footrule, kind="stable")[:keep]]
                # Summed row by row, so that equal vectors score alike wherever they stand.
                score = (vectors[best] * vectors[q]).sum(axis=1) / (norms[best] * norms[q])
                top = np.lexsort((ids[best], -score))[:k]
                out += [(ids[q], ids[best[i]], score[i]) for i in top]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run


def nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 128, posted: int = 12, share: float = 0.1, least: int = 300
) -> DataFrame:
    """Per query vector, its ``k`` nearest others by cosine: query_id, rank from 1, vec_id and score.

    Both tables hold vec_id and embedding. Ties go to the smaller vec_id; a query's own id is never a
    candidate. Pivots are a bounded sample; every vector is indexed under its ``posted`` nearest. Of each block of a
    file, the ``share`` closest by footrule, ``least`` at least, are compared exactly. Vectors that are NULL, zero or
    not finite take no part. Scores are cosines of the original vectors in double precision.
    """
    usable_vectors = embeddings.where(usable()).select("vec_id", "embedding")
    chosen = sample_vectors(usable_vectors, pivots)
    schema = "vec_id long, embedding array<float>, files array<int>"
    post = _post(chosen, min(posted, len(chosen)))
    listed = usable_vectors.mapInArrow(post, schema).select("vec_id", "embedding", F.explode("files").alias("file"))
    asking = queries.where(usable()).select("vec_id", "embedding").mapInArrow(post, schema).select("vec_id", "embedding", F.explode("files").alias("file"))
    sizes = listed.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    turns = asking.groupBy("file").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("turns"))
    sizes = F.broadcast(sizes.join(turns, "file"))
    listed = listed.join(sizes, "file").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    listed = listed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    asking = asking.join(sizes, "file").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asking = asking.withColumn("turn", F.pmod(F.xxhash64("vec_id"), F.col("turns")).cast("int"))
    columns = ["file", "block", "turn", "vec_id", "embedding"]
    rows = listed.select(*columns, F.lit(False).alias("asks")).unionByName(asking.select(*columns, F.lit(True).alias("asks")))
    found = rows.groupBy("file", "block", "turn").applyInArrow(_search(chosen, k, share, least), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
