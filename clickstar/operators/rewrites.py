"""Correct stored rows: change whole day partitions of the fact, or replace a dimension in one step.

Changed days are first written beside the table in full, with a list of the files they replace. Only then do the new
files move in and the old ones out, to a folder that may be deleted once no query reads it. If that stops half-way,
nothing is lost, and the next run moves what is left. Views that arrive meanwhile are in files of their own and stay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.timeparts import parts_of_ts
from clickstar.functions.urls import country_code, domain_of_authority, url_authority
from clickstar.operators.warehouse import FACT, Warehouse
from clickstar.schemas import STAR_SCHEMAS

REWRITES = "_rewrites"
DAY = "event_date"


class _Files:
    """Listing and moving files of one warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._path = warehouse.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(warehouse.root).getFileSystem(warehouse.spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def mark(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file, unless an earlier attempt did."""
        if self.exists(source):
            self._fs.mkdirs(self._path(target).getParent())
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not move {source} to {target}")


def _require_own(warehouse: Warehouse, table: str) -> None:
    if table in warehouse.base:
        raise ValueError(f"{table} has a read-only base layer; import it before changing stored rows")


def rewrite_days(warehouse: Warehouse, wrong: Column, changes: dict[str, Column]) -> int:
    """Apply ``changes`` to every view of the days that hold a ``wrong`` one; returns the number of days rewritten."""
    _require_own(warehouse, FACT)
    finish_rewrites(warehouse)
    fact, files = warehouse.read(FACT), _Files(warehouse)
    days = fact.where(wrong).select(DAY, F.when(F.col(DAY).isNull(), "__HIVE_DEFAULT_PARTITION__").otherwise(F.col(DAY).cast("string")).alias("name")).distinct().collect()
    if not days:
        return 0
    table, folder = warehouse.path(FACT), f"{warehouse.root}/{REWRITES}/{uuid.uuid4().hex}"
    replaced = [(f"{DAY}={d.name}", name) for d in days for name in files.names(f"{table}/{DAY}={d.name}") if not name.startswith(("_", "."))]
    among = F.col(DAY).isin([d[DAY] for d in days if d[DAY] is not None])
    if any(d[DAY] is None for d in days):
        among |= F.col(DAY).isNull()
    fact.where(among).withColumns(changes).hint("rebalance", DAY).write.partitionBy(DAY).parquet(f"{folder}/new")
    warehouse.spark.createDataFrame([(table, *r) for r in replaced], "table STRING, day STRING, file STRING").coalesce(1).write.parquet(f"{folder}/replaced")
    finish_rewrites(warehouse)
    return len(days)


def finish_rewrites(warehouse: Warehouse) -> None:
    """Move the files of every rewrite that was written in full but not finished."""
    files, root = _Files(warehouse), f"{warehouse.root}/{REWRITES}"
    for folder in (f"{root}/{name}" for name in files.names(root)):
        if files.exists(f"{folder}/replaced/_SUCCESS") and not files.exists(f"{folder}/_DONE"):
            replaced = warehouse.spark.read.parquet(f"{folder}/replaced").collect()
            for day in sorted({r.day for r in replaced}):
                for name in files.names(f"{folder}/new/{day}"):
                    files.move(f"{folder}/new/{day}/{name}", f"{replaced[0].table}/{day}/{name}")
                for r in replaced:
                    if r.day == day:
                        files.move(f"{r.table}/{day}/{r.file}", f"{folder}/old/{day}/{r.file}")
            files.mark(f"{folder}/_DONE")


def repair_date_keys(warehouse: Warehouse) -> int:
    """Give every stored view the date key of its event time, and the date dimension the hours it lacks.

    A view without an event time, or with one whose key exceeds an INT, gets NULL. Date rows are added before any view
    changes. Returns the number of days rewritten; a second run finds none.
    """
    _require_own(warehouse, "dim_date")
    event_ts = F.col("event_ts")
    key = parts_of_ts(event_ts)["date_key"]
    parts = [F.year(event_ts).alias("year"), F.month(event_ts).alias("month"), F.dayofmonth(event_ts).alias("day"), F.hour(event_ts).alias("hour")]
    hours = warehouse.read(FACT).select(key.alias("date_key"), *parts).where("date_key IS NOT NULL").distinct()
    missing = hours.join(warehouse.read("dim_date").select("date_key"), "date_key", "left_anti").collect()
    if missing:
        warehouse.append("dim_date", warehouse.spark.createDataFrame(missing, STAR_SCHEMAS["dim_date"]).coalesce(1))
    return rewrite_days(warehouse, ~F.col("date_key").eqNullSafe(key), {"date_key": key})


def backfill_countries(warehouse: Warehouse) -> None:
    """Give locations without a country the site domain and country of their earliest view that has one.

    Earliest by time_stamp, those without one last, then by view_id. Readers see the old table or the new one; loads must wait.
    """
    _require_own(warehouse, "dim_location")
    location = warehouse.read("dim_location")
    open_ = location.where(F.col("country_code").isNull()).select("location_key")
    views = warehouse.read(FACT).select("location_key", "time_stamp", "view_id", "current_url").join(open_, "location_key", "left_semi")
    sites = views.withColumn("site", domain_of_authority(url_authority(F.col("current_url"))))
    sites = sites.withColumn("country", country_code(F.col("site"))).where("country IS NOT NULL")
    first = F.min_by(F.struct("site", "country"), F.struct(F.col("time_stamp").isNull(), "time_stamp", "view_id"))
    found = sites.groupBy("location_key").agg(first.alias("found"))
    filled = location.join(found, "location_key", "left").withColumns(
        {"domain": F.coalesce("found.site", "domain"), "country_code": F.coalesce("found.country", "country_code")}
    )
    warehouse.replace("dim_location", filled.select(location.columns))
