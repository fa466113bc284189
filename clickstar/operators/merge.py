"""Merge a star that another loader filled, with keys of its own, into a warehouse."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.dimensions import DIM_DATE, DIMENSIONS, Dimension
from clickstar.operators.membership import possible_members
from clickstar.operators.warehouse import FACT, StarLoader, Warehouse
from clickstar.schemas import FACT_COLUMNS


def merge_star(warehouse: Warehouse, star: dict[str, DataFrame], ingested_at: datetime | None = None) -> None:
    """Add the members and views of ``star`` that the warehouse lacks; what is stored wins and never changes.

    Members match by natural key and views by view id, so the other star's key values do not matter: new members get
    keys as in any load, and new views point to the merged members. A key without a member, or whose member has no
    natural key, becomes NULL. View ids of ``star`` must be unique. New views carry ``ingested_at`` (default: now).
    Members are written before views, and merging again adds nothing, so a run that failed can be repeated.
    """
    warehouse.ensure_tables()
    members = {d.name: star[d.name].dropna(subset=list(d.natural)).dropDuplicates(list(d.natural)) for d in DIMENSIONS}
    StarLoader(warehouse).add_members(members, "merge")

    views = star[FACT]
    ids = views.select("view_id")
    stored = possible_members(warehouse.view_ids(), "view_id", ids, ids.count()).join(ids, "view_id", "left_semi")
    new = views.join(stored, "view_id", "left_anti")
    for dim in DIMENSIONS:
        if dim is not DIM_DATE:
            new = new.join(_new_keys(dim, star[dim.name], warehouse.read(dim.name)), dim.key, "left").drop(dim.key).withColumnRenamed("_merged", dim.key)
    stamp = F.lit(ingested_at or datetime.now(timezone.utc)).cast("timestamp")
    warehouse.append(FACT, new.withColumn("ingested_at", stamp).select(FACT_COLUMNS))


def _new_keys(dim: Dimension, theirs: DataFrame, merged: DataFrame) -> DataFrame:
    """The other star's key of each member, and the merged one."""
    natural = list(dim.natural)
    return theirs.select(dim.key, *natural).join(merged.select(F.col(dim.key).alias("_merged"), *natural), natural).select(dim.key, "_merged")
