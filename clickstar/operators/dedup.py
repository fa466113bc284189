"""First message per key in message order, with map-side partial aggregation.

``min`` over an ordering struct is a declarative aggregate, so each task
reduces its rows per key before the shuffle; a key holding a large share of all
rows costs one partial row per task, not one huge group. The struct starts with
the message order and ends with the other columns wanted, so each travels once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.functions.ordering import message_order_fields
from clickstar.schemas import MESSAGE_ORDER


def first_per_key(df: DataFrame, key: str | list[str], columns: list[str], count_as: str | None = None) -> DataFrame:
    """One row per key with ``columns`` of its first message; ``count_as`` names a message count.

    ``columns`` must have types that can be ordered.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = [c for c in columns if c not in keys]
    more = [F.col(c) for c in wanted if c not in MESSAGE_ORDER]
    aggs = [F.min(F.struct(*message_order_fields(), *more)).alias("_first")]
    extra = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
        extra.append(count_as)
    return df.groupBy(*keys).agg(*aggs).select(*keys, *[F.col(f"_first.{c}") for c in wanted], *extra)


def first_per_id(df: DataFrame, columns: list[str], count_as: str | None = None) -> DataFrame:
    """One row per event id: the columns of its first message in message order."""
    return first_per_key(df, "id", columns, count_as)
