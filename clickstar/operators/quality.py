"""Payload and topic quality checks: field validity, schema drift, offsets and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.timeparts import with_event_time
from clickstar.operators.decode import decode_messages, is_json_object, payload_text, reject_reason
from clickstar.schemas import EVENT_FIELDS, EVENT_SCHEMA, RAW_EVENT_SCHEMA

_DAY = 86400


def payload_field_quality(messages: DataFrame) -> DataFrame:
    """Per event field: absent, JSON null, mistyped and filled counts over JSON-object payloads.

    Objects are read with the typed schema and with every field as raw JSON text,
    which is NULL only for an absent member or a JSON null.
    """
    text = messages.select(payload_text(F.col("value")).alias("t"))
    # One-row generator: the object filter below is not pushed under the parses.
    parsed = text.select(
        F.inline(
            F.array(
                F.struct(
                    is_json_object(F.col("t")).alias("is_object"),
                    F.json_object_keys("t").alias("keys"),
                    F.from_json("t", EVENT_SCHEMA).alias("typed"),
                    F.from_json("t", RAW_EVENT_SCHEMA).alias("raw"),
                )
            )
        )
    ).where("is_object")
    aggs = []
    for f in EVENT_FIELDS:
        present = F.array_contains("keys", f)
        raw, typed = F.col("raw")[f], F.col("typed")[f]
        aggs += [
            F.count_if(~present).alias(f"{f}__absent"),
            F.count_if(present & raw.isNull()).alias(f"{f}__null_value"),
            F.count_if(present & raw.isNotNull() & typed.isNull()).alias(f"{f}__mistyped"),
            F.count_if(typed.isNotNull()).alias(f"{f}__filled"),
        ]
    counts = parsed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                *[F.col(f"{f}__{m}").cast("long").alias(m) for m in ("absent", "null_value", "mistyped", "filled")],
            )
            for f in EVENT_FIELDS
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Top-level member names outside the 16 event fields, with the messages carrying each."""
    text = messages.select(payload_text(F.col("value")).alias("t"))
    names = text.where(is_json_object(F.col("t"))).select(
        F.explode(F.array_distinct(F.json_object_keys("t"))).alias("member")
    )
    unknown = names.where(~F.col("member").isin(EVENT_FIELDS))
    return unknown.groupBy("member").agg(F.count(F.lit(1)).alias("messages"))


def offset_gap_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, message count, missing and repeated offsets."""
    per = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    return per.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("messages") - F.col("distinct_offsets")).alias("repeated"),
    )


def accepted_with_time(messages: DataFrame) -> DataFrame:
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp"))
    accepted = decoded.where(F.col("id").isNotNull())
    return with_event_time(accepted)


def utc_date(ts) -> F.Column:
    """UTC calendar date of a TIMESTAMP, independent of the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / (_DAY * 1000000)).cast("int"))


def ntz_epoch_seconds(ntz) -> F.Column:
    """Seconds since 1970-01-01 00:00 of a zone-less wall clock read as UTC."""
    days = F.datediff(F.to_date(ntz), F.lit("1970-01-01").cast("date")).cast("long")
    return days * _DAY + F.hour(ntz) * 3600 + F.minute(ntz) * 60 + F.second(ntz)


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Accepted messages per UTC arrival day and lateness band (broker time minus event time)."""
    acc = accepted_with_time(messages)
    lateness = F.unix_micros(F.col("timestamp")) / 1000000.0 - ntz_epoch_seconds(F.col("event_ts"))
    band = (
        F.when(F.col("event_ts").isNull(), "unknown")
        .when(lateness < _DAY, "on_time")
        .when(lateness < 7 * _DAY, "late_1_7d")
        .when(lateness < 30 * _DAY, "late_7_30d")
        .otherwise("late_30d_plus")
    )
    out = acc.select(utc_date(F.col("timestamp")).alias("arrival_date"), band.alias("band"))
    return out.groupBy("arrival_date", "band").agg(F.count(F.lit(1)).alias("messages"))


def event_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC arrival day: exact count and approximate p50/p90/p99 of broker minus event epoch seconds.

    ``percentile_approx`` keeps a mergeable sketch per task, so a hot day costs
    no single large group; rank error is at most 1/accuracy of the day's count.
    """
    decoded = decode_messages(messages, keep=("timestamp",))
    acc = decoded.where(
        F.col("id").isNotNull() & (F.col("time_stamp") >= 946684800) & (F.col("time_stamp") < 4102444800)
    )
    lag = F.floor(F.unix_micros(F.col("timestamp")) / 1000000).cast("long") - F.col("time_stamp")
    out = acc.select(utc_date(F.col("timestamp")).alias("arrival_date"), lag.alias("lag"))
    agg = out.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "arrival_date",
        "messages",
        F.col("p")[0].cast("long").alias("p50"),
        F.col("p")[1].cast("long").alias("p90"),
        F.col("p")[2].cast("long").alias("p99"),
    )


def message_quality_flags(messages: DataFrame) -> DataFrame:
    """Per message: partition, offset, timestamp, value and its reject reason (NULL if accepted)."""
    decoded = decode_messages(messages, keep=("partition", "offset", "timestamp", "value"))
    return decoded.select(
        "partition", "offset", "timestamp", "value", reject_reason(F.col("is_object"), F.col("id")).alias("reason")
    )
