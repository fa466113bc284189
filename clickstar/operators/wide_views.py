"""The star as one flat table, for tools that do not join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBERS = {
    "dim_product": ("product_key", ["product_id"]),
    "dim_store": ("store_key", ["store_id"]),
    "dim_referrer": ("referrer_key", ["referrer_domain"]),
    "dim_device": ("device_key", ["browser", "os", "device_type"]),
    "dim_location": ("location_key", ["domain", "country_code"]),
    "dim_date": ("date_key", ["year", "month", "day", "hour"]),
}
COLUMNS = ["view_id", "event_ts", "event_date", "collection", "current_url", "referrer_url"]


def wide_views(star: dict[str, DataFrame]) -> DataFrame:
    """Every stored view with the attributes of the members that its keys name; NULL where there is none."""
    keys = [key for key, _ in MEMBERS.values()]
    out = star["fact_product_view"].select(*COLUMNS, *keys)
    for table, (key, attributes) in MEMBERS.items():
        out = out.join(star[table].select(key, *attributes), key, "left")
    return out.select(*COLUMNS, *[a for _, attributes in MEMBERS.values() for a in attributes])


def write_wide_views(star: dict[str, DataFrame], path: str) -> None:
    """Write the flat table to a new folder, partitioned by event_date, large days in several files."""
    wide_views(star).hint("rebalance", "event_date").write.partitionBy("event_date").parquet(path)


def named_members(star: dict[str, DataFrame]) -> DataFrame:
    """Every stored view with the natural keys of its members and its country: what it means, whatever its keys are."""
    named = {
        "dim_product": ("product_key", ["product_id"]),
        "dim_store": ("store_key", ["store_id"]),
        "dim_location": ("location_key", ["ip_address", "country_code"]),
        "dim_referrer": ("referrer_key", ["referrer_domain"]),
        "dim_device": ("device_key", ["browser", "os", "device_type"]),
    }
    out = star["fact_product_view"].select("view_id", *[key for key, _ in named.values()])
    for table, (key, attributes) in named.items():
        out = out.join(star[table].select(key, *attributes), key, "left")
    return out.select("view_id", *[a for _, attributes in named.values() for a in attributes])
