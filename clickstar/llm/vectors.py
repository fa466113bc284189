"""Helpers for embedding tables: usable rows, bounded samples and cluster centres."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.sampling import bounded_sample


def usable(embedding: str = "embedding") -> Column:
    """True for vectors with a direction: not NULL, every part finite, not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def sample_vectors(embeddings: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors in hash order of their ids, scaled to length one."""
    rows = bounded_sample(embeddings, "vec_id", size).select("embedding").collect()
    return unit(np.array([r.embedding for r in rows], dtype=np.float64)) if rows else np.zeros((0, 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def cluster_centres(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from evenly spaced points of the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(rounds):
        own = nearest_centre(points, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, part, len(centres)) for part in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres
