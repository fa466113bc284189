"""Repair quarantined messages whose event is still readable, and load them into the star.

Two mistakes of producers can be undone: an event wrapped in an array of its own, and an id sent under a wrongly cased
name. The quarantine keeps every value as it came; what became of each message is recorded beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.ordering import message_order_key
from clickstar.operators.decode import decode_messages, is_json_object, payload_text
from clickstar.operators.membership import possible_members
from clickstar.operators.warehouse import StarLoader, Warehouse
from clickstar.schemas import MESSAGE_ORDER

TABLE = "recovered_events"
SCHEMA = "topic STRING, partition INT, offset BIGINT, reason STRING, view_id STRING, outcome STRING"
POSITION = ["topic", "partition", "offset"]
#: Names that producers have used for ``id`` by mistake.
MISSPELT_ID = ["ID", "Id", "iD"]


def repaired_value(value: Column) -> Column:
    """The payload as one JSON object with an ``id``; NULL where it has none to find.

    An id under its right name wins; otherwise exactly one of the misspelt ones must be filled.
    """
    text = payload_text(value)
    unwrapped = F.regexp_extract(text, r"(?s)\A[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", 1)
    event = F.when(is_json_object(text), text).when(is_json_object(unwrapped), unwrapped)

    def member(name: str) -> Column:
        return F.from_json(event, f"`{name}` STRING")[name]

    misspelt = F.array_compact(F.array(*[member(name) for name in MISSPELT_ID]))
    as_member = F.substring(F.to_json(F.struct(F.get(misspelt, F.lit(0)).alias("id"))), 2, 2**31 - 1)
    # The last member of a name counts, so an id added at the end replaces a NULL one.
    completed = F.concat(F.regexp_replace(event, r"\}[ \t\r\n]*\z", ","), as_member)
    return F.when(member("id").isNotNull(), event).when(F.size(misspelt) == 1, completed).cast("binary")


def _same_position(a: DataFrame, b: DataFrame) -> Column:
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in POSITION])


def read_recovered(warehouse: Warehouse) -> DataFrame:
    """What became of each quarantined message when it was last looked at."""
    if not warehouse.exists(TABLE):
        return warehouse.spark.createDataFrame([], SCHEMA)
    return warehouse.spark.read.schema(SCHEMA).parquet(warehouse.path(TABLE))


def recover_rejects(warehouse: Warehouse) -> DataFrame:
    """Load every repairable message of the quarantine; returns ``read_recovered``.

    ``outcome`` is 'lost' without an id, 'known' if the id was stored before, 'added' for the message that became the
    id's view (the first in message order), and 'repeat' for its others. Messages recovered earlier keep their outcome,
    lost ones are tried again. After a run that stopped early, views it had added count as 'known'.
    """
    spark, earlier = warehouse.spark, read_recovered(warehouse)
    settled = earlier.where("outcome != 'lost'")
    rejects = warehouse.read_rejects().dropDuplicates(POSITION)
    version = warehouse.new_version(TABLE)
    staged = f"{warehouse.root}/_repaired/{version}"
    repaired = rejects.join(settled, _same_position(rejects, settled), "left_anti").withColumn("value", repaired_value(F.col("value")))
    repaired.select(*POSITION, "reason", "value").write.parquet(staged)
    repaired = spark.read.schema("topic STRING, partition INT, offset BIGINT, reason STRING, value BINARY").parquet(staged)

    readable = repaired.where("value IS NOT NULL")
    events = decode_messages(readable, keep=(*POSITION, "reason")).select(*POSITION, "reason", F.col("id").alias("view_id"), *MESSAGE_ORDER)
    ids = events.select("view_id")
    known = possible_members(warehouse.view_ids(), "view_id", ids, readable.count()).join(ids, "view_id", "left_semi").distinct()
    first = events.groupBy("view_id").agg(F.min_by(F.struct(*POSITION), message_order_key(tuple(POSITION))).alias("first"))
    first = first.join(known.withColumn("known", F.lit(True)), "view_id", "left")
    outcome = F.when(F.col("known"), "known").when(F.struct(*POSITION).eqNullSafe(F.col("first")), "added").otherwise("repeat")
    found = events.join(first, "view_id").select(*POSITION, "reason", "view_id", outcome.alias("outcome"))
    lost = repaired.where("value IS NULL").select(*POSITION, "reason", F.lit(None).cast("string").alias("view_id"), F.lit("lost").alias("outcome"))
    settled.unionByName(found).unionByName(lost).write.parquet(f"{warehouse.root}/{version}")

    StarLoader(warehouse).load(readable.drop("reason"), batch_id=version, run="recovery")
    warehouse.switch(TABLE, version)
    return read_recovered(warehouse)
