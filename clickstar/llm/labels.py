"""A bounded, repeatable choice of labelled documents to learn from, with a held-out third."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.sampling import bounded_sample


def is_held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, label) of at most ``limit`` labelled documents outside the held-out third, in hash order."""
    usable = labels.where(~is_held_out() & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    usable = usable.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    return bounded_sample(usable, "doc_id", limit)
