"""Decode raw topic records into the fixed 16-field event record.

A payload is read as UTF-8 (each invalid byte becomes U+FFFD). Only a payload
that is exactly one JSON object yields fields; anything else (malformed,
truncated, an array, empty, NULL) gives an all-NULL record. A mistyped field
becomes NULL on its own. Messages without an id are rejected with a reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickstar.schemas import EVENT_FIELDS, EVENT_SCHEMA

MALFORMED = "malformed_json"
MISSING_ID = "missing_id"


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary (or string) payload with invalid bytes replaced."""
    return F.make_valid_utf8(value.cast("string"))


def _sealed(text: Column, schema: T.StructType) -> Column:
    """``text`` read as the first element of an array that ends in an object holding the text's own hash.

    Only text that is exactly one value leaves room for that object in second place, and no text can forge it.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    array = F.concat(F.lit("["), text, F.lit(',{"id":"'), _seal(text), F.lit('"}]'))
    return F.from_json(array, T.ArrayType(schema), strict)


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _is_object(sealed: Column, text: Column) -> Column:
    whole = (F.size(sealed) == 2) & (F.get(sealed, F.lit(1))["id"] == _seal(text)) & F.get(sealed, F.lit(0)).isNotNull()
    return F.coalesce(whole, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, by the rules of the JSON standard."""
    return _is_object(_sealed(text, T.StructType([EVENT_SCHEMA["id"]])), text)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per message: ``keep`` columns, the 16 fields and ``is_object``.

    Column pruning reaches the scan: only ``value`` and the kept columns are read.
    The payload is parsed once, and emitted through a one-row generator: the
    optimizer does not push later filters on decoded fields (such as ``id IS NOT
    NULL``) below it, which would otherwise copy the whole JSON parse into the filter.
    """
    kept = [F.col(c) for c in keep]
    text = messages.select(*kept, payload_text(F.col("value")).alias("_text"))
    sealed = _sealed(F.col("_text"), EVENT_SCHEMA)
    parsed = text.select(*kept, F.inline(F.array(F.struct(sealed.alias("_sealed"), F.col("_text").alias("_read")))))
    checked = parsed.select(*kept, "_sealed", _is_object(F.col("_sealed"), F.col("_read")).alias("is_object"))
    event = checked.select(*kept, F.when(F.col("is_object"), F.get("_sealed", F.lit(0))).alias("_event"), "is_object")
    return event.select(*kept, *[F.col(f"_event.{n}") for n in EVENT_FIELDS], "is_object")


def reject_reason(is_object: Column, event_id: Column) -> Column:
    return F.when(event_id.isNull(), F.when(is_object, F.lit(MISSING_ID)).otherwise(F.lit(MALFORMED)))


def rejected_events(messages: DataFrame) -> DataFrame:
    """Messages whose decoded id is NULL, with partition, offset, value and reason."""
    decoded = decode_messages(messages, keep=("partition", "offset", "value"))
    return decoded.select(
        "partition", "offset", "value", reject_reason(F.col("is_object"), F.col("id")).alias("reason")
    ).where(F.col("reason").isNotNull())
