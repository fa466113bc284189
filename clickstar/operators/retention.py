"""Replace old views by daily counts, so that the fact stops growing and every dashboard report stays the same.

What remains of the fact and the counts that stand in for the rest appear together, in one step: ``read_history``
finds each view either stored or counted. Ids of expired views are kept, so a view that is sent again stays out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.warehouse import EXPIRED_IDS, FACT, Warehouse, path_exists
from clickstar.schemas import STAR_SCHEMAS

COUNTS = "expired_view_counts"
LABELS = ["report", "event_date", "label1", "label2"]
COUNTS_SCHEMA = "report STRING, event_date DATE, label1 STRING, label2 STRING, views BIGINT"
DAY_MICROS = 86_400 * 1_000_000


def daily_counts(star: dict[str, DataFrame]) -> DataFrame:
    """Views per report, event day and label: all that the seven dashboard reports need to know of the fact.

    A view counts in a report if its member exists; 'countries' and 'stores' leave out members without a country.
    """

    def by(*keys: str) -> DataFrame:
        return star[FACT].groupBy("event_date", *keys).agg(F.count(F.lit(1)).alias("views"))

    located = star["dim_location"].where("country_code IS NOT NULL").select("location_key", "country_code")
    product, store = star["dim_product"], star["dim_store"]
    none = F.lit(None)
    groups = {
        "total": (by(), none, none),
        "products": (by("product_key").join(product, "product_key"), F.col("product_id"), none),
        "countries": (by("location_key").join(located, "location_key"), F.col("country_code"), none),
        "referrers": (by("referrer_key").join(star["dim_referrer"], "referrer_key"), F.col("referrer_domain"), none),
        "stores": (by("location_key", "store_key").join(located, "location_key").join(store, "store_key"), F.col("country_code"), F.col("store_id")),
        "hours": (by("product_key", "event_hour").join(product, "product_key"), F.col("product_id"), F.col("event_hour")),
        "browsers": (by("device_key").join(star["dim_device"], "device_key"), F.col("browser"), F.col("os")),
    }
    parts = [
        counted.select(F.lit(name).alias("report"), "event_date", first.cast("string").alias("label1"), second.cast("string").alias("label2"), "views")
        for name, (counted, first, second) in groups.items()
    ]
    return _summed(reduce(DataFrame.unionByName, parts))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*LABELS).agg(F.sum("views").alias("views"))


def read_history(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The stored views, and the daily counts of the expired ones, as of one moment."""
    versions = warehouse.versions(FACT)
    folder = f"{warehouse.root}/{versions[-1] if versions else FACT}"
    views = warehouse.spark.read.schema(STAR_SCHEMAS[FACT]).parquet(folder)
    # Versions that other jobs made, such as compaction, leave the counts as they are.
    for version in reversed(versions):
        if path_exists(warehouse.spark, f"{warehouse.root}/{COUNTS}/{version}"):
            return views, warehouse.spark.read.schema(COUNTS_SCHEMA).parquet(f"{warehouse.root}/{COUNTS}/{version}")
    return views, warehouse.spark.createDataFrame([], COUNTS_SCHEMA)


def report_counts(warehouse: Warehouse) -> DataFrame:
    """``daily_counts`` of all views ever stored, expired or not."""
    views, expired = read_history(warehouse)
    return _summed(expired.unionByName(daily_counts(warehouse.star() | {FACT: views})))


def expire_views(warehouse: Warehouse, keep_days: int = 30) -> bool:
    """Expire views loaded more than ``keep_days`` days before the latest load day (UTC); False if there are none.

    The views that stay are copied, the earlier folder remains for queries that still read it. A run that stops early
    changes nothing that readers see and can be repeated. Loads must wait. Reports kept current by a stream should have
    counted the views before they expire.
    """
    if FACT in warehouse.base:
        raise ValueError(f"{FACT} has a read-only base layer; import it before expiring views")
    views, counted = read_history(warehouse)
    latest = views.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    if latest is None:
        return False
    old = F.col("ingested_at") < F.timestamp_micros(F.lit((latest // DAY_MICROS - keep_days) * DAY_MICROS))
    expired = views.where(old)
    if expired.isEmpty():
        return False
    version = warehouse.new_version(FACT)
    # Ids of a run that stops here are still in the fact as well, which does no harm.
    expired.select("view_id").write.parquet(f"{warehouse.root}/{EXPIRED_IDS}/version={version}")
    counts = _summed(counted.unionByName(daily_counts(warehouse.star() | {FACT: expired})))
    counts.write.parquet(f"{warehouse.root}/{COUNTS}/{version}")
    stay = views.where(~F.coalesce(old, F.lit(False)))
    stay.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{warehouse.root}/{version}")
    warehouse.switch(FACT, version)
    return True
