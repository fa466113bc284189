"""Event time columns from the zone-less wall-clock ``local_time`` text.

One parser serves every table: the text must be ``Y-M-D h:m:s`` (one or two
digits per part after the year), name a real date and a valid time of day.
No time zone is applied, so a time inside a daylight-saving gap stays as written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"


def time_fields(local_time: Column) -> Column:
    """The six numeric parts of a well-formed ``local_time`` as a text array, else NULL."""
    return F.when(local_time.rlike(_PATTERN), F.split(local_time, "[- :]"))


def event_ts_of(fields: Column) -> Column:
    """The wall-clock time named by ``time_fields``; NULL unless it is a real date and time."""
    y, mo, d, h, mi, s = [fields[i].cast("int") for i in range(6)]
    valid = (y >= 1) & (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parts_of_ts(ts: Column) -> dict[str, Column]:
    """event_hour, event_date and the hourly date_key (NULL beyond INT) of a TIMESTAMP_NTZ."""
    key = F.year(ts).cast("long") * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)
    return {
        "event_hour": F.hour(ts).cast("smallint"),
        "event_date": F.to_date(ts),
        "date_key": key.try_cast("int"),
    }


def with_event_time(df: DataFrame, local_time: str = "local_time") -> DataFrame:
    """``df`` plus event_ts, event_hour, event_date and date_key, parsing the text once."""
    out = df.withColumn("_tf", time_fields(F.col(local_time)))
    out = out.withColumn("event_ts", event_ts_of(F.col("_tf"))).drop("_tf")
    return out.withColumns(parts_of_ts(F.col("event_ts")))


def event_time_parts(local_time: Column) -> dict[str, Column]:
    """The four time columns as expressions of ``local_time`` (for single-column use)."""
    ts = event_ts_of(time_fields(local_time))
    out = {"event_ts": ts}
    out.update(parts_of_ts(ts))
    return out


def date_parts_of_key(date_key: Column) -> dict[str, Column]:
    """year, month, day and hour of an hourly ``yyyyMMddHH`` key."""
    k = date_key.cast("long")
    return {
        "year": (k / 1000000).cast("int"),
        "month": (F.floor(k / 10000) % 100).cast("int"),
        "day": (F.floor(k / 100) % 100).cast("int"),
        "hour": (k % 100).cast("int"),
    }


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its clock hour, computed from its own fields (no zone)."""
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
