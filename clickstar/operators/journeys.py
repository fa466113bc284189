"""What visitors do across views: products seen together, paths through a session, and returning devices.

All take one row per view with device_id and event_ts; views without either are left out. They read the views more
than once, so pass a stored table rather than a long plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.ordering import message_order_key
from clickstar.operators.behaviour import timed_sessions

#: Products of one session that are paired with each other in one place.
BLOCK = 200


def _in_sessions(views: DataFrame) -> DataFrame:
    return views.join(timed_sessions(views).drop("n"), ["device_id", "event_ts"])


def also_viewed_products(views: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product, the ``k`` others seen in most of its sessions: product_id, also_viewed, sessions, rank.

    A session's products are dealt into blocks, and each pair of blocks is joined on its own, so a session with very
    many products is spread over tasks. Every pair is counted once and turned round afterwards.
    """
    seen = _in_sessions(views).where(F.col("product_id").isNotNull()).select("device_id", "session", "product_id").distinct()
    session = ["device_id", "session"]
    sizes = seen.groupBy(*session).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("products"))
    dealt = seen.join(sizes.where("products > 1"), session).withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    dealt = dealt.select(*session, "product_id", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    cell = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    dealt = dealt.select(*session, "product_id", "own", *cell)
    left, right = dealt.where("own = low").withColumnRenamed("product_id", "a"), dealt.where("own = high").withColumnRenamed("product_id", "b")
    pairs = left.drop("own").join(right.drop("own"), [*session, "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("a") < F.col("b")))
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("sessions"))
    both = F.explode(F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("also_viewed")) for x, y in ("ab", "ba")]))
    turned = pairs.select("sessions", both.alias("pair")).select("pair.*", "sessions")
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "also_viewed")
    return turned.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("product_id", "also_viewed", "sessions", "rank")


def referrer_conversion_paths(views: DataFrame) -> DataFrame:
    """Distinct paths of sessions, as (referrer_domain, collection) per view, with their sessions and views.

    Views of one second follow message order, which is settled among them alone, so a session is sorted by two numbers.
    """
    tie = F.row_number().over(Window.partitionBy("device_id", "event_ts").orderBy(message_order_key(("id",))))
    steps = _in_sessions(views.where("device_id IS NOT NULL AND event_ts IS NOT NULL").withColumn("tie", tie))
    step = F.struct("event_ts", "tie", "referrer_domain", "collection")
    paths = steps.groupBy("device_id", "session").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    path = F.transform("steps", lambda s: F.struct(s["referrer_domain"].alias("referrer_domain"), s["collection"].alias("collection")))
    counted = paths.select(path.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    return counted.withColumn("views", F.col("sessions") * F.size("path"))


def device_retention_by_week(views: DataFrame) -> DataFrame:
    """Per week in which devices were first seen: how many of them came back how many weeks later, and their share."""
    timed = views.where("device_id IS NOT NULL AND event_ts IS NOT NULL")
    weeks = timed.select("device_id", F.trunc(F.to_date("event_ts"), "week").alias("week")).distinct()
    devices = weeks.groupBy("device_id").agg(F.collect_set("week").alias("weeks")).withColumn("cohort_week", F.array_min("weeks"))
    seen = devices.select("cohort_week", F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = seen.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("devices"))
    first = F.max(F.when(F.col("weeks_later") == 0, F.col("devices"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_later", "devices", (F.col("devices") / first).alias("share"))
