"""Views per member key, kept up to date by adding only the views stored since the last time.

Reports need counts, not views. The counts are one small table of the warehouse, grouped in four ways, and each
update writes its successor and switches to it in one step. It remembers the newest load stamp it has counted, so
nothing is missed or counted twice after a failure, whatever was stored in between.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.warehouse import FACT, Warehouse

TABLE = "view_counts"
#: The keys that each group of counts is split by.
GROUPS = {
    "product": ["product_key", "event_hour"],
    "store": ["location_key", "store_key"],
    "referrer": ["referrer_key"],
    "device": ["device_key"],
}
KEYS = {"product_key": "long", "location_key": "long", "store_key": "long", "referrer_key": "long", "device_key": "long", "event_hour": "smallint"}
SCHEMA = "split STRING, " + ", ".join(f"{k} {t}" for k, t in KEYS.items()) + ", views BIGINT, counted_to TIMESTAMP"


def count_views(fact: DataFrame) -> DataFrame:
    """All four groups of counts in one pass over the fact."""
    rows = [F.struct(F.lit(name).alias("split"), *[(F.col(k) if k in keys else F.lit(None).cast(t)).alias(k) for k, t in KEYS.items()]) for name, keys in GROUPS.items()]
    split = fact.select("ingested_at", F.explode(F.array(*rows)).alias("row")).select("row.*", "ingested_at")
    return split.groupBy("split", *KEYS).agg(F.count(F.lit(1)).alias("views"), F.max("ingested_at").alias("counted_to"))


class ViewCounts:
    """The counts of one warehouse. Loads must stamp their views with ``next_stamp``, which never runs backwards."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._made: list[str] = []

    def read(self) -> DataFrame:
        spark, path = self.warehouse.spark, self.warehouse.path(TABLE)
        return spark.read.schema(SCHEMA).parquet(path) if self.warehouse.exists(TABLE) else spark.createDataFrame([], SCHEMA)

    def counted_to(self) -> datetime | None:
        """The newest load stamp that the counts include."""
        micros = self.read().agg(F.max(F.unix_micros("counted_to"))).first()[0]
        return None if micros is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)

    def next_stamp(self) -> datetime:
        """Now, or just after the newest stamp if clocks disagree."""
        now, last = datetime.now(timezone.utc), self.counted_to()
        return now if last is None else max(now, last + timedelta(microseconds=1))

    def update(self) -> None:
        """Add the views stored since the last update; the first one counts all of them."""
        last, fact = self.counted_to(), self.warehouse.read(FACT)
        new = count_views(fact if last is None else fact.where(F.col("ingested_at") > F.lit(last)))
        both = self.read().unionByName(new).groupBy("split", *KEYS)
        counts = both.agg(F.sum("views").alias("views"), F.max("counted_to").alias("counted_to"))
        self._made.append(self.warehouse.replace(TABLE, counts))
        # Readers may still be at the version before; older ones that this run wrote are gone.
        while len(self._made) > 2:
            self.warehouse.drop_version(TABLE, self._made.pop(0))

    def of(self, group: str) -> DataFrame:
        """One group of counts: its keys and ``views``. The reports take it in place of the fact."""
        return self.read().where(F.col("split") == group).select(*GROUPS[group], "views")
