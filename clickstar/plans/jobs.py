"""Job entry points: each takes a SparkSession and the folder holding the input tables.

Inputs are ``view_messages.parquet`` (raw topic records) and the exported star
(``wh_*.parquet``). Jobs that load data write into a fresh warehouse folder under
the session's shared checkpoint folder, seeded with the exported star, so the
inputs are never modified. Every job returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.functions.keys import natural_key_text
from clickstar.operators import audit, behaviour, journeys, quality
from clickstar.operators.decode import decode_messages, rejected_events
from clickstar.operators.dedup import first_per_key
from clickstar.operators.dimensions import BY_NAME, DIMENSIONS, candidates
from clickstar.operators.enrich import enrich_events
from clickstar.operators.graph import device_ip_clusters as _clusters
from clickstar.operators.load_history import load_latency_by_batch
from clickstar.operators.recovery import recover_rejects
from clickstar.operators.retention import expire_views, read_history
from clickstar.operators.rewrites import backfill_countries, repair_date_keys
from clickstar.operators.sites import location_history, site_silences
from clickstar.operators.warehouse import (
    FACT,
    StarLoader,
    Warehouse,
    fact_rows,
    read_stored_star,
    resolve_dim_keys,
    stored_star_paths,
)
from clickstar.operators.wide_views import wide_views, write_wide_views
from clickstar.plans import reports as R
from clickstar.schemas import FACT_COLUMNS, MESSAGE_ORDER, STAR_TABLES
from clickstar.sources.tables import read_messages, read_table

EXPORT_NAMES = {
    "wh_view": "fact_product_view",
    "wh_product": "dim_product",
    "wh_store": "dim_store",
    "wh_location": "dim_location",
    "wh_device": "dim_device",
    "wh_referrer": "dim_referrer",
    "wh_date": "dim_date",
}


def _star(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, d, n) for n in EXPORT_NAMES}


def _decoded(spark, d):
    return decode_messages(read_messages(spark, d))


def _accepted(spark, d):
    return enrich_events(_decoded(spark, d).where(F.col("id").isNotNull()))


def _loaded(spark: SparkSession, d: str, initial: bool = False):
    """A fresh warehouse seeded with the exported star (or empty), after loading all messages."""
    wh = Warehouse.fresh(spark)
    if initial:
        wh.ensure_tables()
    else:
        wh.attach(stored_star_paths(d))
    result = StarLoader(wh).load(read_messages(spark, d), batch_id=0)
    return wh, result


# ---------------------------------------------------------------- decoding and enrichment


def decode_events_job(spark, d):
    return _decoded(spark, d).drop("is_object")


def rejected_events_job(spark, d):
    """Rejects written to a quarantine table per batch id, then read back."""
    wh = Warehouse.fresh(spark, "quarantine")
    rej = rejected_events(read_messages(spark, d))
    rej.write.mode("overwrite").parquet(wh.batch_path("rejected_events", "batch", "0"))
    return wh.read_rejects().drop("topic", "run", "batch_id")


def _enriched_columns(spark, d, cols):
    decoded = _decoded(spark, d)
    return enrich_events(decoded).select("partition", "offset", *cols)


def browser_family_job(spark, d):
    return _enriched_columns(spark, d, ["browser"])


def os_family_job(spark, d):
    return _enriched_columns(spark, d, ["os"])


def device_type_job(spark, d):
    return _enriched_columns(spark, d, ["device_type"])


def url_domain_job(spark, d):
    return _enriched_columns(spark, d, ["page_domain", "referrer_domain"])


def country_code_job(spark, d):
    return _enriched_columns(spark, d, ["page_domain", "country_code"])


def event_time_parts_job(spark, d):
    return _enriched_columns(spark, d, ["event_ts", "event_hour", "event_date", "date_key"])


def enrich_events_job(spark, d):
    return _accepted(spark, d).select(
        "partition", "offset", "id", "browser", "os", "device_type", "page_domain", "referrer_domain",
        "country_code", "event_ts", "event_hour", "event_date", "date_key",
    )


# ---------------------------------------------------------------- dimension candidates


def _candidates(name):
    def job(spark, d):
        return candidates(_accepted(spark, d), name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Candidate members of {name} in one load of all messages."
    return job


dim_date_job = _candidates("dim_date")
dim_product_job = _candidates("dim_product")
dim_store_job = _candidates("dim_store")
dim_referrer_job = _candidates("dim_referrer")
dim_device_job = _candidates("dim_device")


def dim_location_job(spark, d):
    return candidates(_accepted(spark, d), "dim_location").select(
        "ip_address", "country_code", "country_name", "domain"
    )


# ---------------------------------------------------------------- loading the star


def star_load_batch_job(spark, d):
    """Load every message onto the stored star; the fact table afterwards."""
    wh, _ = _loaded(spark, d)
    return wh.read(FACT).select(*FACT_COLUMNS)


def star_initial_load_job(spark, d):
    """Build the star from the messages alone; row count of each table."""
    wh, _ = _loaded(spark, d, initial=True)
    return _table_counts(spark, wh)


def star_table_counts(wh) -> DataFrame:
    """Row count of each of the seven star tables of a warehouse."""
    return _table_counts(wh.spark, wh)


def _table_counts(spark, wh) -> DataFrame:
    parts = [wh.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_reconciliation_job(spark, d):
    wh, _ = _loaded(spark, d)
    return wh.read_load_log().drop("run", "batch_id")


def _member_text(name: str):
    dim = BY_NAME[name]
    if name == "dim_date":
        return F.col("date_key").cast("string")
    if len(dim.natural) == 1:
        return F.col(dim.natural[0]).cast("string")
    return natural_key_text(*[F.col(c) for c in dim.natural])


def dim_insert_if_absent_job(spark, d):
    """Every member of each dimension after the load, with origin 'stored' or 'added'."""
    wh, _ = _loaded(spark, d)
    stored = read_stored_star(spark, d)
    parts = []
    for dim in DIMENSIONS:
        before = stored[dim.name].select(F.col(dim.key).alias("k")).distinct().withColumn("was", F.lit(True))
        after = wh.read(dim.name)
        rows = after.select(
            F.lit(dim.name).alias("dimension"),
            _member_text(dim.name).alias("natural_key"),
            F.col(dim.key).cast("long").alias("surrogate_key"),
        ).join(before, F.col("surrogate_key") == F.col("k"), "left")
        parts.append(
            rows.select(
                "dimension", "natural_key", "surrogate_key",
                F.when(F.col("was"), "stored").otherwise("added").alias("origin"),
            )
        )
    return _union(parts)


def surrogate_keys_job(spark, d):
    """Keys given to this load's new members; the load fails on a collision."""
    members = dim_insert_if_absent_job(spark, d)
    return members.where(F.col("origin") == "added").drop("origin")


def fact_insert_if_absent_job(spark, d):
    wh, _ = _loaded(spark, d)
    before = read_table(spark, d, "wh_view").select("view_id").distinct().withColumn("was", F.lit(True))
    after = wh.read(FACT).join(before, "view_id", "left")
    return after.select(
        "view_id", F.when(F.col("was"), "stored").otherwise("added").alias("origin"),
        "event_ts", "time_stamp", "current_url",
    )


def resolve_dim_keys_job(spark, d):
    wh, _ = _loaded(spark, d)
    keyed = resolve_dim_keys(_accepted(spark, d), {t.name: wh.read(t.name) for t in DIMENSIONS})
    return keyed.select("partition", "offset", "product_key", "store_key", "location_key", "device_key", "referrer_key")


def fact_product_view_job(spark, d, ingested_at: datetime | None = None):
    """Each accepted message shaped as a fact row (repeats kept), keys from the merged dimensions."""
    wh, _ = _loaded(spark, d)
    keyed = resolve_dim_keys(_accepted(spark, d), {t.name: wh.read(t.name) for t in DIMENSIONS})
    stamp = ingested_at or datetime.now(timezone.utc)
    return fact_rows(keyed, stamp, keep=("partition", "offset"))


def dim_growth_by_day_job(spark, d):
    """New members per dimension and the event day of the first message carrying them."""
    acc = _accepted(spark, d).withColumn("ip_address", F.col("ip"))
    stored = read_stored_star(spark, d)
    parts = []
    for dim in DIMENSIONS:
        natural = list(dim.natural)
        cond = F.lit(True)
        for c in natural:
            cond = cond & F.col(c).isNotNull()
        first = first_per_key(acc.where(cond), natural, ["event_date"] + [c for c in MESSAGE_ORDER if c not in natural])
        new = first.join(stored[dim.name].select(*natural), natural, "left_anti")
        parts.append(new.groupBy("event_date").agg(F.count(F.lit(1)).alias("new_members")).select(
            F.lit(dim.name).alias("dimension"), "event_date", "new_members"
        ))
    return _union(parts)


def star_reload_check_job(spark, d):
    """Load, then load the same messages again: per table rows before and after, and duplicate keys."""
    wh, _ = _loaded(spark, d)
    before = {r["table_name"]: r["rows"] for r in _table_counts(spark, wh).collect()}
    files_before = _star_files(spark, wh)
    StarLoader(wh).load(read_messages(spark, d), batch_id=0)
    if _star_files(spark, wh) != files_before:
        raise RuntimeError("the second load wrote files into the star")
    parts = []
    for t in STAR_TABLES:
        natural = ["view_id"] if t == FACT else list(BY_NAME[t].natural)
        df = wh.read(t)
        dups = df.dropna(subset=natural).groupBy(*natural).count().where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("duplicate_keys"))
        parts.append(
            dups.select(
                F.lit(t).alias("table_name"),
                F.lit(before[t]).cast("long").alias("rows_before"),
                "duplicate_keys",
            ).join(df.agg(F.count(F.lit(1)).alias("rows_after")).withColumn("table_name", F.lit(t)), "table_name")
            .select("table_name", "rows_before", "rows_after", "duplicate_keys")
        )
    return _union(parts)


def _star_files(spark, wh) -> set:
    return {f for t in STAR_TABLES for f in _list_files(spark, wh.path(t))}


def _list_files(spark, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    files = []
    while it.hasNext():
        files.append(it.next().getPath().toString())
    return files


# ---------------------------------------------------------------- audits


def integrity_audit_job(spark, d):
    return audit.integrity_audit(_star(spark, d))


def email_leak_audit_job(spark, d):
    return audit.email_leak_audit(_star(spark, d))


# ---------------------------------------------------------------- reports


def _f(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def total_events_job(spark, d):
    return R.total_events(*_f(spark, d, "wh_view"))


def top_products_job(spark, d):
    return R.top_products(*_f(spark, d, "wh_view", "wh_product"))


def top_countries_job(spark, d):
    return R.top_countries(*_f(spark, d, "wh_view", "wh_location"))


def top_referrers_job(spark, d):
    return R.top_referrers(*_f(spark, d, "wh_view", "wh_referrer"))


def top_stores_for_country_job(spark, d, country: str = R.DEFAULT_COUNTRY):
    return R.top_stores_for_country(*_f(spark, d, "wh_view", "wh_store", "wh_location"), country=country)


def product_views_by_hour_job(spark, d, product_id: str = R.DEFAULT_PRODUCT):
    return R.product_views_by_hour(*_f(spark, d, "wh_view", "wh_product"), product_id=product_id)


def browser_os_views_job(spark, d):
    return R.browser_os_views(*_f(spark, d, "wh_view", "wh_device"))


def latest_event_day(fact: DataFrame) -> date | None:
    return fact.agg(F.max("event_date")).collect()[0][0]


def reports_for_day_job(spark, d, day: date | None = None):
    """The day reports for ``day``; without one, for the latest event day in the fact."""
    fact, product, location, referrer = _f(spark, d, "wh_view", "wh_product", "wh_location", "wh_referrer")
    day = day or latest_event_day(fact)
    return R.reports_for_day(fact, product, location, referrer, day)


def top_stores_all_countries_job(spark, d):
    return R.top_stores_all_countries(*_f(spark, d, "wh_view", "wh_store", "wh_location"))


def top_products_per_country_job(spark, d):
    return R.top_products_per_country(*_f(spark, d, "wh_view", "wh_product", "wh_location"))


def top_products_by_day_job(spark, d):
    return R.top_products_by_day(*_f(spark, d, "wh_view", "wh_product"))


def top_referrers_per_country_job(spark, d):
    return R.top_referrers_per_country(*_f(spark, d, "wh_view", "wh_referrer", "wh_location"))


def views_by_date_hour_job(spark, d):
    return R.views_by_date_hour(*_f(spark, d, "wh_view", "wh_date"))


def views_by_country_hour_job(spark, d):
    return R.views_by_country_hour(*_f(spark, d, "wh_view", "wh_location"))


def views_by_country_day_job(spark, d):
    return R.views_by_country_day(*_f(spark, d, "wh_view", "wh_location"))


def views_by_collection_job(spark, d):
    return R.views_by_collection(*_f(spark, d, "wh_view"))


def device_type_share_by_country_job(spark, d):
    return R.device_type_share_by_country(*_f(spark, d, "wh_view", "wh_location", "wh_device"))


def browser_os_device_cube_job(spark, d):
    return R.browser_os_device_cube(*_f(spark, d, "wh_view", "wh_device"))


def country_store_rollup_job(spark, d):
    return R.country_store_rollup(*_f(spark, d, "wh_view", "wh_store", "wh_location"))


def product_views_moving_24h_job(spark, d):
    return R.product_views_moving_24h(*_f(spark, d, "wh_view", "wh_product"))


def product_daily_growth_job(spark, d):
    return R.product_daily_growth(*_f(spark, d, "wh_view", "wh_product"))


def product_views_by_hour_all_job(spark, d):
    return R.product_views_by_hour_all(*_f(spark, d, "wh_view", "wh_product"))


# ---------------------------------------------------------------- message analyses


def _views(spark, d, columns):
    return behaviour.new_views(read_messages(spark, d), read_table(spark, d, "wh_view"), columns)


def option_value_views_job(spark, d):
    return behaviour.option_value_views(_views(spark, d, ["option"]))


def conflicting_duplicate_ids_job(spark, d):
    return behaviour.conflicting_duplicate_ids(read_messages(spark, d), read_table(spark, d, "wh_view"))


def ip_multi_domain_job(spark, d):
    return behaviour.ip_multi_domain(read_messages(spark, d))


def unclassified_user_agents_job(spark, d):
    return behaviour.unclassified_user_agents(read_messages(spark, d))


def late_arrivals_job(spark, d):
    return quality.late_arrivals(read_messages(spark, d))


def offset_gap_audit_job(spark, d):
    return quality.offset_gap_audit(read_messages(spark, d))


def event_lag_quantiles_job(spark, d):
    return quality.event_lag_quantiles(read_messages(spark, d))


def payload_field_quality_job(spark, d):
    return quality.payload_field_quality(read_messages(spark, d))


def payload_schema_drift_job(spark, d):
    return quality.payload_schema_drift(read_messages(spark, d))


def approx_distinct_devices_by_country_job(spark, d):
    return behaviour.approx_distinct_devices_by_country(read_messages(spark, d))


def approx_distinct_ips_per_product_job(spark, d):
    return behaviour.approx_distinct_ips_per_product(_views(spark, d, ["product_id", "ip"]))


def high_rate_devices_job(spark, d, limit: int = 50):
    return behaviour.high_rate_devices(_views(spark, d, ["device_id", "event_ts"]), limit)


def bot_free_top_products_job(spark, d, limit: int = 50):
    return behaviour.bot_free_top_products(_views(spark, d, ["device_id", "event_ts", "product_id"]), limit)


def device_sessions_job(spark, d):
    return behaviour.device_sessions(_views(spark, d, ["device_id", "event_ts"]))


def device_ip_clusters_job(spark, d):
    return _clusters(read_messages(spark, d))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_report_refresh_job(spark, d):
    """The seven dashboard reports, written as small result tables and read back."""
    from clickstar.streaming.reports import dashboard_reports, publish_reports, read_reports

    wh = Warehouse.fresh(spark, "reports")
    publish_reports(wh, dashboard_reports(read_stored_star(spark, d)))
    return read_reports(wh)


def fact_compaction_job(spark, d, target_bytes: int | None = None):
    """Rewrite the stored fact's day partitions into few large files; rows per partition."""
    from clickstar.operators.compaction import DEFAULT_TARGET_BYTES, compact_partitions

    wh = Warehouse.fresh(spark, "compaction")
    wh.import_tables({FACT: read_stored_star(spark, d)[FACT]})
    return compact_partitions(wh, target_bytes=target_bytes or DEFAULT_TARGET_BYTES)


# ---------------------------------------------------------------- journeys and load history


def _stored_views(spark, d, columns):
    """New views written once, for analyses that read them several times."""
    views = _views(spark, d, columns)
    views = views.select("id", *columns)
    folder = Warehouse.fresh(spark, "views").root
    views.write.parquet(folder)
    return spark.read.schema(views.schema).parquet(folder)


def also_viewed_products_job(spark, d):
    return journeys.also_viewed_products(_stored_views(spark, d, ["device_id", "event_ts", "product_id"]))


def referrer_conversion_paths_job(spark, d):
    return journeys.referrer_conversion_paths(_stored_views(spark, d, ["device_id", "event_ts", "referrer_domain", *MESSAGE_ORDER]))


def device_retention_by_week_job(spark, d):
    return journeys.device_retention_by_week(_views(spark, d, ["device_id", "event_ts"]))


def load_latency_by_batch_job(spark, d):
    return load_latency_by_batch(*_f(spark, d, "load_log", "wh_view"))


def wide_view_table_job(spark, d):
    """The exported star as one flat table, written by event day and read back."""
    folder = Warehouse.fresh(spark, "wide").root
    star = read_stored_star(spark, d)
    write_wide_views(star, folder)
    return spark.read.schema(wide_views(star).schema).parquet(folder).select(wide_views(star).columns)


# ---------------------------------------------------------------- repairs of stored rows


def _imported(spark, d, *tables) -> Warehouse:
    """A fresh warehouse with its own copy of some exported tables."""
    wh, star = Warehouse.fresh(spark, "repair"), read_stored_star(spark, d)
    wh.import_tables({t: star[t] for t in tables})
    return wh


def date_key_repair_job(spark, d):
    """The date dimension after the repair, with what was added and the views of every hour."""
    wh = _imported(spark, d, FACT, "dim_date")
    repair_date_keys(wh)
    before = read_stored_star(spark, d)["dim_date"].select("date_key", F.lit(False).alias("added"))
    views = wh.read(FACT).where("date_key IS NOT NULL").groupBy("date_key").agg(F.count(F.lit(1)).alias("views"))
    hours = wh.read("dim_date").join(before, "date_key", "left").join(views, "date_key", "left")
    return hours.select("date_key", "year", "month", "day", "hour", F.coalesce("added", F.lit(True)).alias("added"), F.coalesce("views", F.lit(0)).cast("long").alias("views"))


def location_country_backfill_job(spark, d):
    """Every stored location after the repair, and whether it was filled."""
    wh = _imported(spark, d, FACT, "dim_location")
    backfill_countries(wh)
    before = read_stored_star(spark, d)["dim_location"].select("location_key", F.col("country_code").isNull().alias("open"))
    filled = (F.col("open") & F.col("country_code").isNotNull()).alias("filled")
    return wh.read("dim_location").join(before, "location_key").select("location_key", "ip_address", "domain", "country_code", filled)


# ---------------------------------------------------------------- sites and retention


def site_silences_job(spark, d, minutes: int = 60):
    return site_silences(read_messages(spark, d), minutes)


def location_history_job(spark, d):
    return location_history(read_table(spark, d, "wh_view"))


def expire_old_views_job(spark, d, keep_days: int = 30):
    """Daily counts of the views that expire from a copy of the exported star."""
    wh = _imported(spark, d, *STAR_TABLES)
    expire_views(wh, keep_days)
    return read_history(wh)[1]


def recover_rejects_job(spark, d):
    """Load every message, then repair and load what can be saved of the quarantine; what became of each reject."""
    wh, _ = _loaded(spark, d)
    return recover_rejects(wh)
