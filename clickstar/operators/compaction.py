"""Compact a day-partitioned Parquet table into few files per partition, rows unchanged.

All partitions are rewritten in one Spark job into a new folder beside the
table's current one, each with about ``ceil(size / target)`` files (rows are
spread over a partition's files by a hash, so a large day is split and no task
holds a whole big partition). Every partition's row multiset is then verified
against the original with a count and two order-independent hash sums. Only then
does the warehouse switch to the new folder, in one step. A job that stops
earlier leaves the table as it was. The earlier folder stays for queries that
still read it, and may be deleted afterwards.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators.warehouse import FACT, Warehouse
from clickstar.schemas import STAR_SCHEMAS

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _partitions(spark: SparkSession, table: str, column: str) -> dict[str, int]:
    """Partition directory name -> total bytes of its files."""
    jvm, fs, root = _fs(spark, table)
    out = {}
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            out[name] = fs.getContentSummary(status.getPath()).getLength()
    return out


def _value(name: str, column: str):
    raw = name[len(column) + 1:]
    return None if raw == NULL_PARTITION else date.fromisoformat(raw)


def _fingerprint(df: DataFrame, column: str, cols: list[str]) -> dict:
    h1 = F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    h2 = F.hash(*[F.col(c) for c in cols]).cast("decimal(38,0)")
    rows = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")).collect()
    return {r[column]: (r["n"], r["h1"], r["h2"]) for r in rows}


def _files(spark: SparkSession, table: str) -> set[str]:
    """Paths of all files of the table."""
    _, fs, root = _fs(spark, table)
    found, left = set(), fs.listFiles(root, True)
    while left.hasNext():
        found.add(left.next().getPath().toString())
    return found


def compact_partitions(warehouse: Warehouse, name: str = FACT, column: str = "event_date", target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite every ``column`` partition of the table ``name``; returns (column, rows) per partition.

    Loads must wait until it is done; if files appear meanwhile, it raises and the table stays as it is.
    An attached base layer is read-only and not rewritten.
    """
    spark, schema, table = warehouse.spark, STAR_SCHEMAS[name], warehouse.path(name)
    files_before = _files(spark, table)
    sizes = _partitions(spark, table, column)
    version = warehouse.new_version(name)
    target = f"{warehouse.root}/{version}"
    cols = [f.name for f in schema.fields]
    data_cols = [c for c in cols if c != column]
    before = spark.read.schema(schema).parquet(table)
    n_files = {_value(n, column): max(1, math.ceil(b / target_bytes)) for n, b in sizes.items()}
    files = spark.createDataFrame(
        list(n_files.items()), T.StructType([T.StructField(column, schema[column].dataType), T.StructField("_files", T.IntegerType())])
    )
    salted = before.join(F.broadcast(files), before[column].eqNullSafe(files[column]), "left").select(
        *[before[c] for c in cols], F.pmod(F.xxhash64(*[before[c] for c in data_cols]), files["_files"]).alias("_salt")
    )
    rewritten = salted.repartition(sum(n_files.values()) or 1, column, "_salt").drop("_salt")
    rewritten.write.partitionBy(column).parquet(target)
    old, new = (_fingerprint(df, column, data_cols) for df in (before, spark.read.schema(schema).parquet(target)))
    if old != new:
        raise RuntimeError("compaction changed the rows of the table; it stays as it was")
    if warehouse.path(name) != table or _files(spark, table) != files_before:
        raise RuntimeError("the table changed during compaction; it stays as it is")
    warehouse.switch(name, version)
    rows = [(k, v[0]) for k, v in new.items()]
    return spark.createDataFrame(rows, T.StructType([T.StructField(column, schema[column].dataType), T.StructField("rows", T.LongType())]))
