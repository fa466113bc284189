"""Bounded samples to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, size: int, total: int | None = None) -> DataFrame:
    """At most ``size`` of the rows, those whose ``key`` has the smallest hashes: the same rows on every run.

    ``total`` is the number of rows, counted if not given. Only keys under a hash that about ``4 * size`` rows stay
    below are sorted, so what tasks send on does not grow with their number.
    """
    total = rows.count() if total is None else total
    if total > 4 * size:
        rows = rows.where(F.xxhash64(key) < -(2**63) + 2**66 * size // total)
    return rows.orderBy(F.xxhash64(key), key).limit(size)
