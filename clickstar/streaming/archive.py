"""Keep raw topic records by arrival day, so that any days can be loaded again after the broker has dropped them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickstar.operators.quality import utc_date
from clickstar.schemas import MESSAGE_SCHEMA
from clickstar.streaming.star import TRIGGER_INTERVAL

DAY = "arrival_date"
SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField(DAY, T.DateType())])


def start_archive(source: DataFrame, folder: str, checkpoint: str, available_now: bool = False, interval: str = TRIGGER_INTERVAL) -> StreamingQuery:
    """Add every record of ``source`` to the archive, unchanged, in one folder per UTC day of its timestamp.

    The archive lists the files of each finished micro-batch, so a replayed one adds nothing twice and readers see whole
    ones only. Folder and checkpoint belong together: a new checkpoint needs a new folder.
    """
    dated = source.select(*MESSAGE_SCHEMA.names, utc_date(F.col("timestamp")).alias(DAY))
    writer = dated.writeStream.format("parquet").partitionBy(DAY).option("path", folder).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_archive(spark: SparkSession, folder: str, from_date: date | None = None, to_date: date | None = None) -> DataFrame:
    """Archived records of the days from ``from_date`` to ``to_date``, both included; only their files are read."""
    records = spark.read.schema(SCHEMA).parquet(folder)
    if from_date is not None:
        records = records.where(F.col(DAY) >= F.lit(from_date))
    if to_date is not None:
        records = records.where(F.col(DAY) <= F.lit(to_date))
    return records.select(DAY, *MESSAGE_SCHEMA.names)
