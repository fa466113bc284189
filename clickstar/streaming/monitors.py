"""Stream monitors that keep their state in tables, one micro-batch at a time.

Each monitor is a ``foreachBatch`` function. Per-batch state is written under
``batch_id=N`` and replaced when a batch is replayed, so a restart from the
checkpoint never counts a batch twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.functions.timeparts import hour_start
from clickstar.operators.dedup import first_per_id
from clickstar.operators.quality import message_quality_flags, ntz_epoch_seconds
from clickstar.operators.warehouse import enrich_batch, path_exists
from clickstar.schemas import MESSAGE_ORDER


_HOUR_MICROS = 3600 * 1000000


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={batch_id}"


def _earlier(df: DataFrame, batch_id: int) -> DataFrame:
    return df.where(F.col("batch_id") < F.lit(batch_id))


class WindowedViewCounter:
    """Views per hour-long event-time window and site country; finished windows are appended to a table, each once.

    A view is an id's first message in message order; ids already stored in the fact, or counted by an earlier
    batch, are skipped. The watermark lags the largest event time seen by ``lag``. A window is open until the
    watermark passes its end. Then its counts move to the output, and views that arrive later are dropped.
    """

    ID_SCHEMA = "id STRING, batch_id BIGINT"
    MARK_SCHEMA = "max_s BIGINT, batch_id BIGINT"
    COUNT_SCHEMA = "window_start TIMESTAMP_NTZ, country_code STRING, views BIGINT, batch_id BIGINT"

    def __init__(self, spark: SparkSession, folder: str, stored_ids: DataFrame, lag: timedelta = timedelta(hours=2)):
        self.spark = spark
        self.folder = folder
        self.stored_ids = stored_ids.select(F.col("view_id").alias("id"))
        self.lag = int(lag.total_seconds())

    def _read(self, name, schema) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(f"{self.folder}/{name}", batch_id))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        enriched = enrich_batch(batch).where(F.col("id").isNotNull())
        views = first_per_id(enriched, [*MESSAGE_ORDER, "event_ts", "country_code"])
        seen = _earlier(self._read("ids", self.ID_SCHEMA), batch_id).select("id")
        views = views.join(self.stored_ids, "id", "left_anti").join(seen, "id", "left_anti")
        views = views.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            marks = _earlier(self._read("marks", self.MARK_SCHEMA), batch_id)
            last, mark = marks.agg(F.max("batch_id"), F.max("max_s")).first()
            timed = views.where(F.col("event_ts").isNotNull()).withColumn("window_start", hour_start(F.col("event_ts")))
            end = ntz_epoch_seconds(F.col("window_start")) + 3600
            if mark is not None:
                timed = timed.where(end > mark - self.lag)
            new = timed.groupBy("window_start", "country_code").agg(F.count(F.lit(1)).alias("views"))
            held = self._read("open", self.COUNT_SCHEMA).where(F.col("batch_id") == F.lit(last)).drop("batch_id")
            counts = held.unionByName(new).groupBy("window_start", "country_code").agg(F.sum("views").alias("views"))
            newest = views.agg(F.max(ntz_epoch_seconds(F.col("event_ts"))).alias("max_s"))
            reached = max((s for s in (mark, newest.first()[0]) if s is not None), default=None)
            finished = end <= reached - self.lag if reached is not None else F.lit(False)
            self._write(counts.where(finished), "finished", batch_id)
            self._write(counts.where(~finished), "open", batch_id)
            self._write(views.select("id"), "ids", batch_id)
            self._write(newest, "marks", batch_id)
        finally:
            views.unpersist()

    def finished(self) -> DataFrame:
        """Windows that the watermark has passed; their counts never change again."""
        return self._read("finished", self.COUNT_SCHEMA).drop("batch_id")

    def result(self) -> DataFrame:
        """Finished windows and those still open, as counted so far."""
        last = self._read("marks", self.MARK_SCHEMA).agg(F.max("batch_id")).first()[0]
        still_open = self._read("open", self.COUNT_SCHEMA).where(F.col("batch_id") == F.lit(last))
        return self.finished().unionByName(still_open.drop("batch_id"))


class RejectRateMonitor:
    """Messages, rejects by reason and exact repeats per broker hour.

    Every message leaves a ledger row (hour, value digest, arrival key, reason),
    partitioned by hour. After each batch only the hours it touches are
    recounted, plus hours whose first copy of a value this batch superseded;
    a value's first copy is its earliest (timestamp, partition, offset).
    """

    LEDGER_SCHEMA = T.StructType(
        [
            T.StructField("digest", T.StringType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("hour_key", T.LongType()),
        ]
    )
    HOURLY_SCHEMA = T.StructType(
        [
            T.StructField("messages", T.LongType()),
            T.StructField("malformed", T.LongType()),
            T.StructField("missing_id", T.LongType()),
            T.StructField("exact_repeats", T.LongType()),
            T.StructField("hour_key", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name, schema) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        flags = message_quality_flags(batch)
        rows = flags.select(
            F.when(F.col("value").isNotNull(), F.sha2(F.col("value"), 256)).alias("digest"),
            "timestamp",
            "partition",
            "offset",
            "reason",
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.floor(F.unix_micros(F.col("timestamp")) / _HOUR_MICROS).cast("long").alias("hour_key"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            old = self._read("ledger", self.LEDGER_SCHEMA).where(F.col("batch_id") != F.lit(batch_id))
            batch_digests = rows.where(F.col("digest").isNotNull()).select("digest").distinct()
            touched = rows.select("hour_key").union(
                old.join(batch_digests, "digest", "left_semi").select("hour_key")
            ).distinct()
            touched_hours = [r[0] for r in touched.collect()]
            ledger = old.unionByName(rows)
            scope = ledger.where(F.col("hour_key").isin(touched_hours))
            arrival = F.struct("timestamp", "partition", "offset")
            firsts = (
                ledger.join(scope.select("digest").distinct(), "digest", "left_semi")
                .groupBy("digest")
                .agg(F.min(arrival).alias("first"))
            )
            marked = scope.join(firsts, "digest", "left").withColumn(
                "repeat", F.col("digest").isNotNull() & (arrival != F.col("first"))
            )
            hourly = marked.groupBy("hour_key").agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("reason") == "malformed_json").alias("malformed"),
                F.count_if(F.col("reason") == "missing_id").alias("missing_id"),
                F.count_if("repeat").alias("exact_repeats"),
            )
            # Counted before the ledger write below changes what ``old`` reads.
            hourly = hourly.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                hourly.count()
                rows.write.mode("overwrite").partitionBy("hour_key").parquet(
                    _batch_path(f"{self.folder}/ledger", batch_id)
                )
                hourly.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                    "hour_key"
                ).parquet(f"{self.folder}/hourly")
            finally:
                hourly.unpersist()
        finally:
            rows.unpersist()

    def result(self) -> DataFrame:
        hourly = self._read("hourly", self.HOURLY_SCHEMA)
        start = F.timestamp_micros(F.col("hour_key") * _HOUR_MICROS)
        return hourly.select(start.alias("hour_start"), "messages", "malformed", "missing_id", "exact_repeats")


class RunningTopProducts:
    """Running views per product, advanced by each batch's newly stored facts only.

    The state is one small table per batch (product_key, views, mark), where
    ``mark`` is the newest load stamp counted. A batch adds the facts stamped
    after the previous state's mark, so history is counted once, at the seed.
    The stamp filter is pushed to the fact scan, which skips old files by their
    statistics.
    """

    STATE_SCHEMA = T.StructType(
        [
            T.StructField("product_key", T.LongType()),
            T.StructField("views", T.LongType()),
            T.StructField("mark", T.LongType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str, warehouse):
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse

    def _state(self) -> DataFrame:
        path = f"{self.folder}/state"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self.STATE_SCHEMA)
        return self.spark.read.schema(self.STATE_SCHEMA).parquet(path)

    def _version_before(self, batch_id: int):
        return self._state().where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).collect()[0][0]

    def _advance(self, batch_id: int) -> None:
        fact = self.warehouse.read("fact_product_view")
        prev_id = self._version_before(batch_id)
        if prev_id is None:
            prev = self.spark.createDataFrame([], self.STATE_SCHEMA)
            mark = None
            new_facts = fact
        else:
            prev = self._state().where(F.col("batch_id") == prev_id)
            mark = prev.agg(F.max("mark")).collect()[0][0]
            new_facts = fact.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark))) if mark is not None else fact
        stamp = new_facts.agg(F.max(F.unix_micros("ingested_at"))).collect()[0][0]
        new_mark = stamp if stamp is not None else mark
        delta = new_facts.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
            F.count(F.lit(1)).alias("d")
        )
        merged = prev.select("product_key", "views").join(delta, "product_key", "full_outer").select(
            "product_key",
            (F.coalesce("views", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("views"),
            F.lit(new_mark).cast("long").alias("mark"),
        )
        merged.write.mode("overwrite").parquet(f"{self.folder}/state/batch_id={batch_id}")

    def seed(self) -> None:
        """Count the stored fact once, as the state before the first batch."""
        self._advance(-1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._advance(batch_id)

    def top(self, k: int = 10) -> DataFrame:
        from pyspark.sql import Window

        state = self._state()
        latest = state.agg(F.max("batch_id")).collect()[0][0]
        current = state.where(F.col("batch_id") == latest)
        product = self.warehouse.read("dim_product").select("product_key", "product_id")
        counts = current.join(product, "product_key").groupBy("product_id").agg(F.sum("views").cast("long").alias("views"))
        top = counts.orderBy(F.col("views").desc(), F.col("product_id")).limit(k)
        rank = F.row_number().over(Window.orderBy(F.col("views").desc(), F.col("product_id")))
        return top.select("product_id", "views", rank.alias("rank"))
