"""Shop sites over time: stretches without any event, and the country site that each address used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.functions.urls import country_code, url_domain
from clickstar.operators.decode import decode_messages

HOUR = 3600


def site_silences(messages: DataFrame, minutes: int = 60) -> DataFrame:
    """Stretches of more than ``minutes`` in which no accepted message of a site arrived.

    The last one is open (``silent_to`` NULL) if the topic went on for that long after the site's last message.
    Messages are first reduced to the earliest and latest of each site and stretch of ``minutes``: a silence is too
    long to lie within one, so a busy site costs few rows.
    """
    limit = minutes * 60 * 1_000_000
    accepted = decode_messages(messages, keep=("timestamp",)).where("id IS NOT NULL")
    arrivals = accepted.select(url_domain(F.col("current_url")).alias("page_domain"), F.unix_micros("timestamp").alias("at")).where("page_domain != ''")
    slots = arrivals.groupBy("page_domain", (F.col("at") - F.pmod("at", F.lit(limit))).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    following = F.lead("first").over(Window.partitionBy("page_domain").orderBy("slot"))
    topic_end = messages.agg(F.max(F.unix_micros("timestamp"))).scalar()
    gaps = slots.select("page_domain", "last", following.alias("next")).withColumn("length", F.coalesce("next", topic_end) - F.col("last"))
    return gaps.where(F.col("length") > limit).select(
        "page_domain", F.timestamp_micros("last").alias("silent_from"), F.timestamp_micros("next").alias("silent_to"), (F.col("length") / 1_000_000).alias("seconds")
    )


def location_history(fact: DataFrame) -> DataFrame:
    """Periods in which an address used the site of one country, numbered from 1 in order of time_stamp and view_id.

    Views without an address, a time_stamp or a country are left out. Runs of one country are found within each hour
    of an address, then joined across hours by one row per hour, so no task needs all views of a busy address.
    """
    views = fact.where("ip_address IS NOT NULL AND time_stamp IS NOT NULL").select(
        "ip_address", "time_stamp", "view_id", country_code(url_domain(F.col("current_url"))).alias("country_code"), (F.col("time_stamp") - F.pmod("time_stamp", F.lit(HOUR))).alias("hour")
    )
    within = Window.partitionBy("ip_address", "hour").orderBy("time_stamp", "view_id")
    turns = views.where("country_code IS NOT NULL").withColumn("turn", ~F.col("country_code").eqNullSafe(F.lag("country_code").over(within)))
    numbered = turns.withColumn("run", F.sum(F.col("turn").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("ip_address", "hour", "run").agg(F.max("country_code").alias("country_code"), F.min("time_stamp").alias("start"), F.count(F.lit(1)).alias("views"))

    along = Window.partitionBy("ip_address").orderBy("hour")
    hours = runs.groupBy("ip_address", "hour").agg(F.min_by("country_code", "run").alias("opens"), F.max_by("country_code", "run").alias("closes"), F.max("run").alias("runs"))
    # 1 where the first run of the hour goes on with the last one of the hour before.
    hours = hours.withColumn("goes_on", F.col("opens").eqNullSafe(F.lag("closes").over(along)).cast("int"))
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.select("ip_address", "hour", "goes_on", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    placed = runs.join(hours, ["ip_address", "hour"]).withColumn("period", (F.col("earlier") + F.col("run") - F.col("goes_on")).cast("int"))
    own = F.struct("period", "country_code", F.col("start").alias("valid_from"), F.lit(None).cast("long").alias("valid_to"), "views")
    # The start of a period also ends the one before.
    ended = F.struct((F.col("period") - 1).alias("period"), F.lit(None).cast("string").alias("country_code"), F.lit(None).cast("long").alias("valid_from"), F.col("start").alias("valid_to"), F.lit(0).cast("long").alias("views"))
    starts = (F.col("period") > 1) & ((F.col("run") > 1) | (F.col("goes_on") == 0))
    parts = placed.select("ip_address", F.inline(F.when(starts, F.array(own, ended)).otherwise(F.array(own))))
    return parts.groupBy("ip_address", "period").agg(
        F.max("country_code").alias("country_code"), F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"), F.sum("views").alias("views")
    )
