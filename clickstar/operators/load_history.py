"""How long the phases of each load took, against the history that was stored when it began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_DAY_MICROS = 86_400 * 1_000_000


def earlier_rows(points: DataFrame, at: str, rows: DataFrame, time: str) -> DataFrame:
    """``points`` with ``earlier``: how many ``rows`` have a ``time`` before the point's ``at``.

    Both are merged into one series of moments and summed up along it: first whole days, then moments within a day.
    """

    def moment(column: str) -> Column:
        return F.unix_micros(F.col(column))

    series = rows.where(F.col(time).isNotNull()).groupBy(moment(time).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    asked = points.select(moment(at).alias("t")).distinct().withColumn("n", F.lit(0).cast("long"))
    merged = series.unionByName(asked).groupBy("t").agg(F.sum("n").alias("n")).withColumn("day", F.floor(F.col("t") / _DAY_MICROS))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = merged.groupBy("day").agg(F.sum("n").alias("n")).select("day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("days_before"))
    within = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    summed = merged.withColumn("same_day", F.coalesce(F.sum("n").over(within), F.lit(0))).join(days, "day")
    summed = summed.select("t", (F.col("days_before") + F.col("same_day")).alias("earlier"))
    return points.withColumn("t", moment(at)).join(summed, "t", "left").drop("t")


def load_latency_by_batch(load_log: DataFrame, fact: DataFrame) -> DataFrame:
    """Per (run_id, batch_id, phase): attempts, seconds spent in finished ones, and the views stored before the batch began."""
    spent = F.unix_micros("finished_at") - F.unix_micros("started_at")
    phases = load_log.groupBy("run_id", "batch_id", "phase").agg(
        F.count(F.lit(1)).alias("attempts"), (F.sum(spent) / 1_000_000).alias("seconds"), F.min("started_at").alias("first")
    )
    batches = phases.groupBy("run_id", "batch_id").agg(F.min("first").alias("began"))
    history = earlier_rows(batches, "began", fact, "ingested_at").withColumnRenamed("earlier", "history_views")
    return phases.join(history, ["run_id", "batch_id"]).select("run_id", "batch_id", "phase", "history_views", "attempts", "seconds")
