"""A star schema stored as Parquet tables in one folder, and its idempotent loader.

Dimensions are insert-only and keyed by natural key; the fact is append-only,
one row per view id, partitioned by ``event_date``. A load decodes a batch of
topic records once, writes rejects for its batch id, adds new dimension members,
then new facts. Every step is an anti-join against what is stored, so a replay
of the same batch, or a rerun after a failure between dimensions and facts,
adds nothing twice.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from concurrent.futures import ThreadPoolExecutor
from typing import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.operators.decode import MALFORMED, MISSING_ID, decode_messages, reject_reason
from clickstar.operators.dedup import first_per_id
from clickstar.operators.dimensions import DIMENSIONS, candidates
from clickstar.operators.enrich import enrich_events
from clickstar.operators.membership import possible_members
from clickstar.sources.tables import spread
from clickstar.schemas import MESSAGE_ORDER, REJECT_SCHEMA, STAR_SCHEMAS, STAR_TABLES, struct_of

FACT = "fact_product_view"
REJECTS = "rejected_events"
STAGING = "_staging"
VERSIONS = "_versions"
LOAD_LOG = "load_log"
EXPIRED_IDS = "expired_view_ids"
LOAD_LOG_SCHEMA = "input BIGINT, malformed BIGINT, missing_id BIGINT, accepted BIGINT, already_stored BIGINT, added BIGINT, repeats BIGINT"

# Columns of an enriched batch that the loader keeps (and persists) once per batch.
BATCH_COLUMNS = [
    "partition",
    "offset",
    "id",
    *MESSAGE_ORDER,
    "browser",
    "os",
    "device_type",
    "page_domain",
    "referrer_domain",
    "country_code",
    "event_ts",
    "event_hour",
    "event_date",
    "date_key",
]


def run_concurrently(*tasks: Callable[[], object]) -> list:
    """Run independent Spark actions from separate threads, so small jobs share the cluster.

    Results come back in the order of ``tasks``; the first failure is re-raised.
    """
    if len(tasks) == 1:
        return [tasks[0]()]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


class SurrogateKeyCollision(RuntimeError):
    """A new member's surrogate key equals another member's key."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one only in local mode when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="clickstar-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run."""
    return f"{shared_root(spark)}/clickstar/{purpose}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


class Warehouse:
    """The seven star tables (plus rejects and a load log) under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse", base: dict[str, str] | None = None) -> "Warehouse":
        return cls(spark, fresh_folder(spark, purpose), base)

    def attach(self, base: dict[str, str]) -> None:
        """Use existing Parquet tables (table -> path) as a read-only base layer.

        Reads return the base rows plus this warehouse's own appended rows; loads
        only ever append to the warehouse's own folder, so an exported star can
        be loaded onto without copying it.
        """
        self.base.update(base)
        self.ensure_tables()

    def path(self, table: str) -> str:
        """The folder that holds the table now."""
        versions = self.versions(table)
        return f"{self.root}/{versions[-1] if versions else table}"

    def versions(self, table: str) -> list[str]:
        """Folders that replaced the table's first one, oldest first; each is the name of an empty marker file."""
        fs, p = _fs(self.spark, f"{self.root}/{VERSIONS}/{table}")
        return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []

    def new_version(self, table: str) -> str:
        """A name for a folder that may replace the table's current one."""
        versions = self.versions(table)
        number = int(versions[-1].split("-")[-2]) + 1 if versions else 1
        return f"{table}-{number:08d}-{uuid.uuid4().hex}"

    def switch(self, table: str, version: str) -> None:
        """Make the folder ``version`` the table, in one step: readers find either the old folder or the new one."""
        fs, p = _fs(self.spark, f"{self.root}/{VERSIONS}/{table}/{version}")
        if not fs.createNewFile(p):
            raise RuntimeError(f"{version} was switched to before")

    def replace(self, table: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write ``df`` to a new folder and make that the table; ``df`` may read the old one. Returns the version's name."""
        version = self.new_version(table)
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{version}")
        self.switch(table, version)
        return version

    def drop_version(self, table: str, version: str) -> None:
        """Delete a folder that ``replace`` made and that is no longer the table."""
        if self.path(table).endswith(f"/{version}"):
            raise ValueError(f"{version} is in use")
        for path in (f"{self.root}/{VERSIONS}/{table}/{version}", f"{self.root}/{version}"):
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)

    def batch_path(self, table: str, run: str, batch_id: str) -> str:
        """Where one batch of one run keeps its rows of ``table``; other runs never write there."""
        return f"{self.path(table)}/run={quote(run, safe='')}/batch_id={quote(batch_id, safe='')}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str) -> DataFrame:
        schema = STAR_SCHEMAS[table]
        own = self.spark.read.schema(schema).parquet(self.path(table))
        if table not in self.base:
            return own
        base = self.spark.read.schema(schema).parquet(self.base[table])
        return base.unionByName(own)

    def view_ids(self) -> DataFrame:
        """Ids of all views ever stored, those of expired views included."""
        ids, expired = self.read(FACT).select("view_id"), f"{self.root}/{EXPIRED_IDS}"
        if not path_exists(self.spark, expired):
            return ids
        return ids.unionByName(self.spark.read.schema("view_id STRING, version STRING").parquet(expired).select("view_id"))

    def read_rejects(self) -> DataFrame:
        """Quarantined messages of all loads; ``topic`` is NULL where an earlier release did not keep it."""
        more = [T.StructField(name, T.StringType()) for name in ("topic", "run", "batch_id")]
        schema = T.StructType(REJECT_SCHEMA.fields + more)
        return self.spark.read.schema(schema).parquet(self.path(REJECTS))

    def read_load_log(self) -> DataFrame:
        schema = struct_of(LOAD_LOG_SCHEMA + ", run STRING, batch_id STRING")
        return self.spark.read.schema(schema).parquet(self.path(LOAD_LOG))

    def ensure_tables(self) -> None:
        """Create each star table that is missing, empty and with its declared schema."""
        for table in STAR_TABLES:
            if not self.exists(table):
                empty = self.spark.createDataFrame([], STAR_SCHEMAS[table])
                writer = empty.write.mode("ignore")
                if table == FACT:
                    writer = writer.partitionBy("event_date")
                writer.parquet(self.path(table))

    def import_tables(self, tables: dict[str, DataFrame]) -> None:
        """Write existing star tables (name -> DataFrame) into this warehouse."""
        for table, df in tables.items():
            schema = STAR_SCHEMAS[table]
            out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            writer = out.write.mode("errorifexists")
            if table == FACT:
                writer = out.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date")
            writer.parquet(self.path(table))
        self.ensure_tables()

    def append(self, table: str, df: DataFrame) -> None:
        if table == FACT:
            df.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(
                self.path(table)
            )
        else:
            df.write.mode("append").parquet(self.path(table))

    def star(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in STAR_TABLES}


@dataclass
class LoadResult:
    batch_id: str
    counts: dict
    new_members: dict = field(default_factory=dict)


def resolve_dim_keys(events: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Left-join the five member keys by natural key; a NULL natural key gets a NULL key.

    The date is not looked up: ``date_key`` is its own key. Small dimensions are
    broadcast by the planner from their file sizes; larger ones fall back to a
    shuffle join, with adaptive execution re-planning from runtime sizes.
    """
    out = events
    out = out.join(dims["dim_product"].select("product_id", "product_key"), "product_id", "left")
    out = out.join(dims["dim_store"].select("store_id", "store_key"), "store_id", "left")
    loc = dims["dim_location"].select(F.col("ip_address").alias("ip"), "location_key")
    out = out.join(loc, "ip", "left")
    dev = dims["dim_device"].select("browser", "os", "device_type", "device_key")
    out = out.join(dev, ["browser", "os", "device_type"], "left")
    ref = dims["dim_referrer"].select("referrer_domain", "referrer_key")
    return out.join(ref, "referrer_domain", "left")


def fact_rows(keyed: DataFrame, ingested_at: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project keyed events into the fact table's columns with one load stamp; ``keep`` columns lead."""
    cols = {
        "view_id": F.col("id"),
        "ip_address": F.col("ip"),
        "ingested_at": F.lit(ingested_at).cast("timestamp"),
    }
    schema = STAR_SCHEMAS[FACT]
    return keyed.select(
        *keep, *[cols.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def enrich_batch(messages: DataFrame) -> DataFrame:
    """Decode and enrich a batch of topic records once, keeping only what the star needs.

    Rejected rows keep their raw value (for the quarantine table) and a reason;
    accepted rows drop it.
    """
    decoded = decode_messages(messages, keep=("topic", "partition", "offset", "value"))
    enriched = enrich_events(decoded)
    return enriched.select(
        *BATCH_COLUMNS,
        F.when(F.col("id").isNull(), F.col("topic")).alias("reject_topic"),
        F.when(F.col("id").isNull(), F.col("value")).alias("reject_value"),
        reject_reason(F.col("is_object"), F.col("id")).alias("reason"),
    )


class StarLoader:
    """Loads batches of topic records into a Warehouse, dimensions first, then facts.

    One load runs about ten Spark jobs whatever the number of dimensions: the
    batch is decoded once and staged as files, which take no memory however
    large it is; all new dimension members are computed in
    one job and staged as a small table, checked for key collisions in one job,
    then appended; the batch's first message per id is flagged against stored
    ids in one job and the new facts appended.

    ``on_phase(name, batch_id)`` is called after each phase ('rejects',
    'dimensions', 'facts'), for progress reporting.
    """

    def __init__(self, warehouse: Warehouse, on_phase: Callable[[str, str], None] | None = None):
        self.warehouse = warehouse
        self.on_phase = on_phase
        self._made: list[str] = []

    def _phase(self, name: str, batch_id: str) -> None:
        if self.on_phase is not None:
            self.on_phase(name, batch_id)

    def _staged(self, df: DataFrame, batch_id: str, name: str) -> DataFrame:
        """Write ``df`` once to this load's staging folder and read it back (cuts lineage)."""
        path = f"{self.warehouse.path(STAGING)}/{uuid.uuid4().hex}-{batch_id}-{name}"
        self._made.append(path)
        df.write.parquet(path)
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def load(self, messages: DataFrame, batch_id, ingested_at: datetime | None = None, run: str = "batch") -> LoadResult:
        """Load one batch. ``run`` and ``batch_id`` name it: loading that name again is a replay of the same messages.

        A replay replaces only its own rejects, and its line in the load log stays as first written.
        """
        wh = self.warehouse
        wh.ensure_tables()
        batch_id = str(batch_id)
        ingested_at = ingested_at or datetime.now(timezone.utc)
        try:
            batch = self._staged(enrich_batch(spread(messages)), batch_id, "batch")
            size = batch.count()
            accepted = batch.where(F.col("id").isNotNull())
            # Rejects, new members and the batch's first message per id do not depend on each other.
            message_counts, news, flagged = run_concurrently(
                lambda: self._write_rejects(batch, run, batch_id),
                lambda: self._stage_new_members({d.name: candidates(accepted, d.name) for d in DIMENSIONS}, batch_id),
                lambda: self._stage_first_messages(accepted, batch_id, size),
            )
            self._phase("rejects", batch_id)
            new_members = self._load_dimensions(news)
            self._phase("dimensions", batch_id)
            counts = self._load_facts(flagged, run, batch_id, ingested_at, message_counts)
            self._phase("facts", batch_id)
            return LoadResult(batch_id, counts, new_members)
        finally:
            self._remove_staging()

    def _remove_staging(self) -> None:
        """Delete the staging tables this loader wrote during this load, and nothing else."""
        for path in self._made:
            fs, p = _fs(self.warehouse.spark, path)
            fs.delete(p, True)
        self._made = []

    def _write_rejects(self, batch: DataFrame, run: str, batch_id: str) -> dict:
        """Write this batch's rejects (replacing an earlier attempt's) and count messages by outcome."""
        rejects = batch.where(F.col("id").isNull()).select(
            "partition", "offset", F.col("reject_value").alias("value"), "reason", F.col("reject_topic").alias("topic")
        )
        rejects.hint("rebalance").write.mode("overwrite").parquet(self.warehouse.batch_path(REJECTS, run, batch_id))
        r = batch.agg(
            F.count(F.lit(1)).alias("input"),
            F.count_if(F.col("reason") == MALFORMED).alias("malformed"),
            F.count_if(F.col("reason") == MISSING_ID).alias("missing_id"),
        ).collect()[0]
        return r.asDict()

    def add_members(self, members: dict[str, DataFrame], batch_id: str) -> dict:
        """Add those ``members`` of the six dimensions whose natural key is new; returns how many each gained."""
        try:
            return self._load_dimensions(self._stage_new_members(members, batch_id))
        finally:
            self._remove_staging()

    def _stage_new_members(self, members: dict[str, DataFrame], batch_id: str) -> DataFrame:
        """New members of all six dimensions (natural key not stored), with keys, in one staged table."""
        parts = []
        for dim in DIMENSIONS:
            stored = self.warehouse.read(dim.name)
            natural = list(dim.natural)
            new = dim.with_keys(members[dim.name].join(stored.select(*natural), natural, "left_anti"))
            parts.append(_widen(new, dim))
        return self._staged(_union_all(parts), batch_id, "members")

    def _load_dimensions(self, news: DataFrame) -> dict:
        wh = self.warehouse
        # Keys of new members that a stored member already holds, for all six dimensions at once.
        stored_keys = _union_all(
            [wh.read(d.name).select(F.lit(d.name).alias("dimension"), F.col(d.key).cast("long").alias("key")) for d in DIMENSIONS]
        )
        taken = stored_keys.join(news.select("dimension", "key"), ["dimension", "key"], "left_semi")
        probes = [
            news.groupBy("dimension").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("key").alias("keys"),
                F.lit(0).cast("long").alias("taken"),
            ),
            taken.groupBy("dimension").agg(
                F.lit(0).cast("long").alias("rows"),
                F.lit(0).cast("long").alias("keys"),
                F.count(F.lit(1)).alias("taken"),
            ),
        ]
        stats = {d.name: {"rows": 0, "keys": 0, "taken": 0} for d in DIMENSIONS}
        for r in _union_all(probes).collect():
            for k in ("rows", "keys", "taken"):
                stats[r["dimension"]][k] += r[k]
        for name, r in stats.items():
            if r["rows"] != r["keys"] or r["taken"]:
                raise SurrogateKeyCollision(
                    f"{name}: {r['rows'] - r['keys']} new members share a key, {r['taken']} keys already taken"
                )
        def append(dim):
            rows = news.where(F.col("dimension") == dim.name).withColumn(dim.key, F.col("key"))
            schema = STAR_SCHEMAS[dim.name]
            return lambda: wh.append(dim.name, rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))

        writes = [append(dim) for dim in DIMENSIONS if stats[dim.name]["rows"]]
        if writes:
            run_concurrently(*writes)
        return {name: int(r["rows"]) for name, r in stats.items()}

    def _stage_first_messages(self, accepted: DataFrame, batch_id: str, size: int) -> DataFrame:
        """One row per id of the batch (its first message, a message count), flagged when already stored."""
        first = first_per_id(
            accepted, [c for c in BATCH_COLUMNS if c not in ("partition", "offset")], count_as="messages"
        )
        # Stored ids that this batch carries; only those that pass the batch's filter leave the tasks that read them.
        stored_ids = possible_members(self.warehouse.view_ids().withColumnRenamed("view_id", "id"), "id", accepted.select("id"), size)
        existing = stored_ids.join(first.select("id"), "id", "left_semi").distinct()
        flagged = first.join(existing.withColumn("stored", F.lit(True)), "id", "left")
        return self._staged(flagged, batch_id, "first")

    def _load_facts(self, flagged, run, batch_id, ingested_at, message_counts) -> dict:
        wh = self.warehouse

        def stats():
            return flagged.agg(
                F.coalesce(F.sum("messages"), F.lit(0)).cast("long").alias("accepted"),
                F.coalesce(F.sum(F.when(F.col("stored"), F.col("messages"))), F.lit(0)).cast("long").alias("already_stored"),
                F.count_if(F.col("stored").isNull()).alias("added"),
            ).collect()[0]

        def append():
            new_facts = flagged.where(F.col("stored").isNull())
            keyed = resolve_dim_keys(new_facts, {d.name: wh.read(d.name) for d in DIMENSIONS})
            wh.append(FACT, fact_rows(keyed, ingested_at))

        def write_log(counts):
            order = ["input", "malformed", "missing_id", "accepted", "already_stored", "added", "repeats"]
            log = wh.spark.createDataFrame([[counts[k] for k in order]], struct_of(LOAD_LOG_SCHEMA))
            log.coalesce(1).write.mode("overwrite").parquet(wh.batch_path(LOAD_LOG, run, batch_id))

        counts = dict(message_counts)
        counts.update(stats().asDict())
        counts["repeats"] = counts["accepted"] - counts["already_stored"] - counts["added"]
        # The log comes first: after a failure past this point, the replay finds the facts stored and counts none as added.
        if not self._is_logged(run, batch_id):
            write_log(counts)
        if counts["added"]:
            append()
        return counts

    def _is_logged(self, run: str, batch_id: str) -> bool:
        wh = self.warehouse
        path = wh.batch_path(LOAD_LOG, run, batch_id)
        return path_exists(wh.spark, path) and not wh.spark.read.schema(LOAD_LOG_SCHEMA).parquet(path).isEmpty()


# Columns of all six dimensions, so new members of every dimension fit in one staged table.
_WIDE = [("dimension", T.StringType()), ("key", T.LongType()), ("date_key", T.IntegerType())] + [
    (f.name, f.dataType)
    for name in ("dim_date", "dim_product", "dim_store", "dim_location", "dim_device", "dim_referrer")
    for f in STAR_SCHEMAS[name].fields[1:]
]


def _widen(members: DataFrame, dim) -> DataFrame:
    have = set(members.columns)
    cols = [F.lit(dim.name).alias("dimension"), F.col(dim.key).cast("long").alias("key")]
    seen = set()
    for name, dtype in _WIDE[2:]:
        if name in seen:
            continue
        seen.add(name)
        cols.append((F.col(name) if name in have else F.lit(None)).cast(dtype).alias(name))
    return members.select(*cols)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


EXPORT_NAMES = {
    "dim_date": "wh_date",
    "dim_product": "wh_product",
    "dim_store": "wh_store",
    "dim_location": "wh_location",
    "dim_device": "wh_device",
    "dim_referrer": "wh_referrer",
    "fact_product_view": "wh_view",
}


def stored_star_paths(folder: str) -> dict[str, str]:
    """Paths of an exported star (``wh_*.parquet`` files) by warehouse table name."""
    return {t: f"{folder.rstrip('/')}/{n}.parquet" for t, n in EXPORT_NAMES.items()}


def read_stored_star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """An exported star (``wh_*.parquet`` files) as warehouse table name -> DataFrame."""
    names = {
        "dim_date": "wh_date",
        "dim_product": "wh_product",
        "dim_store": "wh_store",
        "dim_location": "wh_location",
        "dim_device": "wh_device",
        "dim_referrer": "wh_referrer",
        "fact_product_view": "wh_view",
    }
    return {t: spark.read.schema(STAR_SCHEMAS[t]).parquet(f"{folder}/{n}.parquet") for t, n in names.items()}
