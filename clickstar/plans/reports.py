"""Traffic reports over the star schema.

Each report counts fact rows. The fact is first aggregated by the member keys
the report needs (a partial aggregation on every task, then a shuffle of one
row per key), and only those small aggregates are joined to the dimensions.
Joins are inner, so facts with a NULL or unmatched key drop out. Top-k lists
order by views descending, then by their label columns ascending.

In place of the fact, reports also take counts that were made earlier: rows of
member keys with a ``views`` column, which is summed up.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.timeparts import hour_index, hour_start

# Countries the store report is offered for, in dashboard order.
DASHBOARD_COUNTRIES = ["DE", "FR", "UK", "ES", "MX", "IT"]
DEFAULT_COUNTRY = "DE"
DEFAULT_PRODUCT = "103324"


def _views(fact: DataFrame) -> Column:
    views = F.coalesce(F.sum("views"), F.lit(0)).cast("long") if "views" in fact.columns else F.count(F.lit(1))
    return views.alias("views")


def _views_by(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(_views(fact))


def _sum_views(df: DataFrame, *labels: str) -> DataFrame:
    return df.groupBy(*labels).agg(F.sum("views").cast("long").alias("views"))


def _top(df: DataFrame, k: int, *labels: str) -> DataFrame:
    order = [F.col("views").desc(), *[F.col(c).asc() for c in labels]]
    return df.orderBy(*order).limit(k)


def _ranked(df: DataFrame, *labels: str) -> Column:
    return F.row_number().over(Window.orderBy(F.col("views").desc(), *[F.col(c).asc() for c in labels]))


def _top_per_group(df: DataFrame, k: int, group: list[str], label: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col("views").desc(), F.col(label).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _with_country(agg: DataFrame, location: DataFrame, keep_null: bool = False) -> DataFrame:
    loc = location.select("location_key", "country_code")
    out = agg.join(loc, "location_key")
    return out if keep_null else out.where(F.col("country_code").isNotNull())


def total_events(fact: DataFrame) -> DataFrame:
    return fact.agg(_views(fact).alias("total"))


def product_views(fact: DataFrame, product: DataFrame) -> DataFrame:
    agg = _views_by(fact, "product_key").join(product.select("product_key", "product_id"), "product_key")
    return _sum_views(agg, "product_id")


def country_views(fact: DataFrame, location: DataFrame) -> DataFrame:
    return _sum_views(_with_country(_views_by(fact, "location_key"), location), "country_code")


def referrer_views(fact: DataFrame, referrer: DataFrame) -> DataFrame:
    agg = _views_by(fact, "referrer_key").join(referrer.select("referrer_key", "referrer_domain"), "referrer_key")
    return _sum_views(agg, "referrer_domain")


def top_products(fact: DataFrame, product: DataFrame, k: int = 10) -> DataFrame:
    return _top(product_views(fact, product), k, "product_id")


def top_countries(fact: DataFrame, location: DataFrame, k: int = 10) -> DataFrame:
    return _top(country_views(fact, location), k, "country_code")


def top_referrers(fact: DataFrame, referrer: DataFrame, k: int = 5) -> DataFrame:
    return _top(referrer_views(fact, referrer), k, "referrer_domain")


def store_views_by_country(fact: DataFrame, store: DataFrame, location: DataFrame, countries=None) -> DataFrame:
    agg = _views_by(fact, "location_key", "store_key")
    agg = _with_country(agg, location)
    if countries is not None:
        agg = agg.where(F.col("country_code").isin(list(countries)))
    agg = agg.join(store.select("store_key", "store_id"), "store_key")
    return _sum_views(agg, "country_code", "store_id")


def top_stores_for_country(fact, store, location, country: str = DEFAULT_COUNTRY, k: int = 10) -> DataFrame:
    """Top stores among views whose address belongs to ``country`` (compared exactly)."""
    loc = location.where(F.col("country_code") == F.lit(country)).select("location_key")
    agg = _views_by(fact.join(loc, "location_key", "left_semi"), "store_key")
    agg = agg.join(store.select("store_key", "store_id"), "store_key")
    return _top(_sum_views(agg, "store_id"), k, "store_id")


def product_views_by_hour(fact, product, product_id: str = DEFAULT_PRODUCT) -> DataFrame:
    """Views per event hour for one product id (exact match); NULL hour last."""
    keys = product.where(F.col("product_id") == F.lit(product_id)).select("product_key")
    agg = _views_by(fact.join(keys, "product_key", "left_semi"), "event_hour")
    return agg.orderBy(F.col("event_hour").asc_nulls_last())


def browser_os_views(fact, device, k: int = 10) -> DataFrame:
    agg = _views_by(fact, "device_key").join(device.select("device_key", "browser", "os"), "device_key")
    return _top(_sum_views(agg, "browser", "os"), k, "browser", "os")


def reports_for_day(fact, product, location, referrer, day: date) -> DataFrame:
    """Total, top products, countries and referrers over facts of one event day.

    The day filter is on the partition column, so only that partition is read.
    """
    f = fact.where(F.col("event_date") == F.lit(day))
    total = f.agg(
        F.lit("total").alias("report"),
        F.lit(None).cast("string").alias("label"),
        F.count(F.lit(1)).alias("views"),
        F.lit(1).alias("rank"),
    )
    parts = [total]
    for name, top, label in [
        ("products", top_products(f, product), "product_id"),
        ("countries", top_countries(f, location), "country_code"),
        ("referrers", top_referrers(f, referrer), "referrer_domain"),
    ]:
        parts.append(
            top.select(
                F.lit(name).alias("report"),
                F.col(label).alias("label"),
                "views",
                _ranked(top, label).alias("rank"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_stores_all_countries(fact, store, location, countries=DASHBOARD_COUNTRIES, k: int = 10) -> DataFrame:
    views = store_views_by_country(fact, store, location, countries)
    return _top_per_group(views, k, ["country_code"], "store_id").select(
        "country_code", "store_id", "views", F.col("rank").cast("int")
    )


def top_products_per_country(fact, product, location, k: int = 10) -> DataFrame:
    agg = _with_country(_views_by(fact, "location_key", "product_key"), location)
    agg = agg.join(product.select("product_key", "product_id"), "product_key")
    views = _sum_views(agg, "country_code", "product_id")
    return _top_per_group(views, k, ["country_code"], "product_id").select(
        "country_code", "product_id", "views", F.col("rank").cast("int")
    )


def top_products_by_day(fact, product, k: int = 10) -> DataFrame:
    agg = _views_by(fact.where(F.col("event_date").isNotNull()), "event_date", "product_key")
    agg = agg.join(product.select("product_key", "product_id"), "product_key")
    views = _sum_views(agg, "event_date", "product_id")
    return _top_per_group(views, k, ["event_date"], "product_id").select(
        "event_date", "product_id", "views", F.col("rank").cast("int")
    )


def top_referrers_per_country(fact, referrer, location, k: int = 5) -> DataFrame:
    agg = _with_country(_views_by(fact, "location_key", "referrer_key"), location)
    agg = agg.join(referrer.select("referrer_key", "referrer_domain"), "referrer_key")
    views = _sum_views(agg, "country_code", "referrer_domain")
    return _top_per_group(views, k, ["country_code"], "referrer_domain").select(
        "country_code", "referrer_domain", "views", F.col("rank").cast("int")
    )


def views_by_date_hour(fact, date_dim) -> DataFrame:
    """Hourly series over all history; calendar parts NULL where the date dimension lacks the key."""
    agg = _views_by(fact.where(F.col("date_key").isNotNull()), "date_key")
    cal = date_dim.select("date_key", "year", "month", "day", "hour")
    return agg.join(cal, "date_key", "left").select("date_key", "year", "month", "day", "hour", "views")


def views_by_country_hour(fact, location) -> DataFrame:
    agg = _with_country(_views_by(fact, "location_key", "event_hour"), location)
    return _sum_views(agg, "country_code", "event_hour")


def views_by_country_day(fact, location) -> DataFrame:
    agg = _with_country(_views_by(fact, "location_key", "event_date"), location)
    return _sum_views(agg, "country_code", "event_date")


def views_by_collection(fact) -> DataFrame:
    """Views per exact collection value (NULL is a group) and its share of all views."""
    agg = _views_by(fact, "collection")
    total = F.sum("views").over(Window.partitionBy())
    return agg.select("collection", "views", (F.col("views") / total).cast("double").alias("share"))


def device_type_share_by_country(fact, location, device) -> DataFrame:
    agg = _with_country(_views_by(fact, "location_key", "device_key"), location)
    agg = agg.join(device.select("device_key", "device_type"), "device_key")
    views = _sum_views(agg, "country_code", "device_type")
    share = F.col("views") / F.sum("views").over(Window.partitionBy("country_code"))
    return views.select("country_code", "device_type", "views", share.cast("double").alias("share"))


def browser_os_device_cube(fact, device) -> DataFrame:
    """All eight grouping sets of (browser, os, device_type); grouping_id bits 4, 2, 1."""
    agg = _views_by(fact, "device_key").join(
        device.select("device_key", "browser", "os", "device_type"), "device_key"
    )
    return agg.cube("browser", "os", "device_type").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum("views").cast("long").alias("views")
    ).select("browser", "os", "device_type", "grouping_id", "views")


def country_store_rollup(fact, store, location) -> DataFrame:
    """Views per (country, store), country subtotals (level 1) and the grand total (level 2)."""
    agg = _with_country(_views_by(fact, "location_key", "store_key"), location, keep_null=True)
    agg = agg.join(store.select("store_key", "store_id"), "store_key")
    rolled = agg.rollup("country_code", "store_id").agg(
        F.grouping_id().alias("g"), F.sum("views").cast("long").alias("views")
    )
    level = F.when(F.col("g") == 0, 0).when(F.col("g") == 1, 1).otherwise(2).cast("int")
    return rolled.select("country_code", "store_id", level.alias("level"), "views")


def product_views_moving_24h(fact, product) -> DataFrame:
    """Views per product and clock hour, and over the trailing 24 wall-clock hours."""
    f = fact.where(F.col("event_ts").isNotNull()).withColumn("hour_start", hour_start(F.col("event_ts")))
    agg = _views_by(f, "product_key", "hour_start").join(
        product.select("product_key", "product_id"), "product_key"
    )
    views = _sum_views(agg, "product_id", "hour_start").withColumn("h", hour_index(F.col("hour_start")))
    w = Window.partitionBy("product_id").orderBy("h").rangeBetween(-23, 0)
    return views.select(
        "product_id",
        "hour_start",
        "views",
        F.sum("views").over(w).cast("long").alias("views_24h"),
    )


def product_daily_growth(fact, product) -> DataFrame:
    """Views per product and day, the previous calendar day's views (0 if none) and the change."""
    agg = _views_by(fact.where(F.col("event_date").isNotNull()), "product_key", "event_date").join(
        product.select("product_key", "product_id"), "product_key"
    )
    daily = _sum_views(agg, "product_id", "event_date")
    prev = daily.select(
        "product_id", F.date_add("event_date", 1).alias("event_date"), F.col("views").alias("prev_views")
    )
    out = daily.join(prev, ["product_id", "event_date"], "left")
    prev_views = F.coalesce(F.col("prev_views"), F.lit(0)).cast("long")
    return out.select(
        "product_id",
        "event_date",
        "views",
        prev_views.alias("prev_views"),
        (F.col("views") - prev_views).alias("change"),
    )


def product_views_by_hour_all(fact, product) -> DataFrame:
    agg = _views_by(fact, "product_key", "event_hour").join(
        product.select("product_key", "product_id"), "product_key"
    )
    return _sum_views(agg, "product_id", "event_hour")
