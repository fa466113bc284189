"""Corpus jobs over a folder of tables: each reads its whole table and returns the operator's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.centroid_clusters import cluster_vectors
from clickstar.llm.decontamination import find_contamination
from clickstar.llm.line_quality import score_quality
from clickstar.llm.mixing import in_training_order, mix_sources
from clickstar.llm.near_duplicates import near_duplicates
from clickstar.llm.packing import pack_sequences
from clickstar.llm.permutation_index import nearest_neighbours
from clickstar.llm.repeats import remove_repeats
from clickstar.llm.sharding import assign_shards
from clickstar.llm.similar_vectors import similar_vectors
from clickstar.llm.toxicity import score_toxicity

SHARD_BYTES = 64 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shard of at most 64 MiB of text each document goes to."""
    return assign_shards(_table(spark, tables_dir, "documents"), SHARD_BYTES)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_sequences(_table(spark, tables_dir, "documents")).drop("ids")


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document the training mix takes, and when, in training order."""
    return in_training_order(mix_sources(_table(spark, tables_dir, "documents")))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur more than once, and what is left."""
    return remove_repeats(_table(spark, tables_dir, "documents")).drop("kept")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share four fifths of their four-word shingles, directly or through others."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=4)


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def nearest_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding."""
    embeddings = _table(spark, tables_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings of one label point the same way, directly or through others."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def cluster_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of 40 clusters each embedding belongs to, with a digest of the cluster's centroid."""
    clustered = cluster_vectors(_table(spark, tables_dir, "embeddings"))
    return clustered.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def find_contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, with a digest of which."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    counts = [F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")]
    return found.select("doc_id", "n_words", "n_hit", *counts, "contaminated")
