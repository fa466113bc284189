"""From raw documents to packed training sequences: quality, deduplication, mixing and packing.

Each stage takes (spark, docs, tables_dir), works on all that the one before kept, and returns the columns of
``documents``; the last returns token pieces. ``run`` writes every stage's result and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm.line_quality import score_quality
from clickstar.llm.mixing import mix_sources
from clickstar.llm.near_duplicates import near_duplicates
from clickstar.llm.packing import pack_sequences
from clickstar.llm.repeats import remove_repeats
from clickstar.llm.scratch import Scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CARRIED = tuple(COLUMNS[1:])


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line model calls bad."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(docs, labels, carry=CARRIED).where("predicted = 1").select(COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates(docs, carry=CARRIED).where("kept").select(COLUMNS)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out strings of 400 bytes or 50 words that occur more than once; a character cut in half goes too."""
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.regexp_replace(F.make_valid_utf8(text), "�", ""))
    cut = remove_repeats(docs, carry=("lang", "source"), words=50).withColumn("text", whole)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their weights, in training order.

    A use that takes less than half of its document is left out.
    """
    mixed = mix_sources(docs, carry=("text", "lang", "n_chars"))
    uses = mixed.withColumn("use", F.explode("uses")).where("2 * use.words >= size")
    return uses.orderBy("use.position", "doc_id").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack tokens into sequences of 4096, similar documents side by side."""
    return pack_sequences(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
