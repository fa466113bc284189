"""Deterministic first-write-wins ordering of messages that share a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickstar.schemas import MESSAGE_ORDER


def message_order_fields(tiebreak: tuple[str, ...] = ("partition", "offset")) -> list[Column]:
    """Fields of a struct that sorts messages by MESSAGE_ORDER ascending with NULLs last.

    Spark orders a NULL struct field first, so each field is preceded by its
    null flag. ``tiebreak`` columns make the order total across exact copies.
    """
    fields = []
    for name in MESSAGE_ORDER:
        fields.append(F.col(name).isNull().alias(f"{name}_null"))
        fields.append(F.col(name).alias(name))
    return fields + [F.col(c).alias(f"tb_{c}") for c in tiebreak]


def message_order_key(tiebreak: tuple[str, ...] = ("partition", "offset")) -> Column:
    """Struct of ``message_order_fields``."""
    return F.struct(*message_order_fields(tiebreak))
