"""Declared schemas of the event record, the topic records and the star tables.

Nothing is inferred: every read and decode uses one of these schemas.
"""

from pyspark.sql import types as T

# The 16 fields of a product-view event, in the order producers document them.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time_stamp", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("api_version", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("local_time", T.StringType()),
        T.StructField("show_recommendation", T.BooleanType()),
        T.StructField("current_url", T.StringType()),
        T.StructField("referrer_url", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("option", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Every field read as raw JSON text; used to tell a JSON null from a mistyped value.
RAW_EVENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in EVENT_FIELDS])

# Records as a message-stream source returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# First-write-wins order of messages that share a key: these columns ascending,
# NULLs last, strings by code point.
MESSAGE_ORDER = [
    "time_stamp",
    "current_url",
    "referrer_url",
    "ip",
    "local_time",
    "product_id",
    "store_id",
    "user_agent",
    "collection",
    "api_version",
]


_TYPES = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "SMALLINT": T.ShortType(),
    "STRING": T.StringType(),
    "BINARY": T.BinaryType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def struct_of(columns: str) -> T.StructType:
    """A struct from 'name TYPE, ...' with the simple column types of the star."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


STAR_SCHEMAS = {
    "dim_date": struct_of("date_key INT, year INT, month INT, day INT, hour INT"),
    "dim_product": struct_of("product_key BIGINT, product_id STRING"),
    "dim_store": struct_of("store_key BIGINT, store_id STRING"),
    "dim_location": struct_of(
        "location_key BIGINT, ip_address STRING, country_code STRING, country_name STRING, domain STRING"
    ),
    "dim_device": struct_of("device_key BIGINT, browser STRING, os STRING, device_type STRING"),
    "dim_referrer": struct_of("referrer_key BIGINT, referrer_domain STRING"),
    "fact_product_view": struct_of(
        "view_id STRING, date_key INT, product_key BIGINT, store_key BIGINT, location_key BIGINT, "
        "device_key BIGINT, referrer_key BIGINT, event_ts TIMESTAMP_NTZ, event_hour SMALLINT, "
        "time_stamp BIGINT, current_url STRING, referrer_url STRING, ip_address STRING, "
        "collection STRING, api_version STRING, ingested_at TIMESTAMP, event_date DATE"
    ),
}

FACT_COLUMNS = [f.name for f in STAR_SCHEMAS["fact_product_view"].fields]
STAR_TABLES = list(STAR_SCHEMAS)

REJECT_SCHEMA = struct_of("partition INT, offset BIGINT, value BINARY, reason STRING")
