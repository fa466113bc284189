"""Intermediate tables in the cluster's shared checkpoint folder, and running totals over distributed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.operators.warehouse import fresh_folder


class Scratch:
    """A new folder for one run's intermediate tables.

    Writing a table cuts its lineage: a lost executor re-reads files instead of recomputing a long plan,
    and every later reader sees the same rows. Tables that a returned result still reads must stay.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_folder(spark, purpose)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_numbered(self, df: DataFrame) -> DataFrame:
        """Store rows with a unique number ``_row``. Spark may split files anew at each read, so numbers given while reading can change."""
        return self.save(df.withColumn("_row", F.monotonically_increasing_id()), "rows")

    def drop(self, name: str) -> None:
        """Delete a table that this run saved and no longer reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def running_total(rows: DataFrame, order: list[str], amount: str, scratch: Scratch, within: str | None = None, name: str = "ordered") -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the rows that precede each row in ``order``.

    With ``within``, each of its values (NULL too) has a total of its own. ``order`` must be unique.
    Rows are range-sorted once; only one sum per partition and group meets in a single place.
    """
    keys = [within] if within else []
    placed = rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    placed = scratch.save(placed, name)
    parts = placed.groupBy("_part", *keys).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("_part").alias("_p"), *[F.col(k).alias("_k") for k in keys], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    match = F.col("_part") == F.col("_p")
    if within:
        match &= F.col(within).eqNullSafe(F.col("_k"))
    summed = placed.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(parts, match)
    return summed.withColumn("before", F.col("_earlier") + F.col("_inside")).drop("_part", "_p", "_k", "_earlier", "_inside")
