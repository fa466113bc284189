"""Product-view events dropped as newline-delimited JSON files in a folder.

Each line is one payload, decoded exactly like a topic record's value; an empty
line gives an all-NULL record. The same decode serves a one-off batch read and
a file stream, which a checkpoint makes read each file once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.operators.decode import decode_messages
from clickstar.schemas import EVENT_FIELDS


def decode_lines(lines: DataFrame) -> DataFrame:
    """The 16 event fields of each text line (column ``value``)."""
    return decode_messages(lines, keep=()).select(*EVENT_FIELDS)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    return decode_lines(spark.read.text(folder))


def event_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return decode_lines(reader.load(folder))


def write_event_lines(values: DataFrame, folder: str) -> None:
    """Write a column ``value`` (binary or text) as one line per row, bytes unchanged."""
    values.select(F.col("value").cast("string").alias("value")).write.mode("errorifexists").text(folder)
