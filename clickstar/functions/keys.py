"""Surrogate keys and natural-key text.

A member's key is the first 60 bits of the MD5 of its natural key, so any task
on any executor computes the same key without coordination, and a replay or a
rerun gives the same value. Collisions are possible (about n^2/2^61) and are
checked at load time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a composite natural key (unit separator).
KEY_SEPARATOR = "\u001f"


def natural_key_text(*parts: Column) -> Column:
    return F.concat_ws(KEY_SEPARATOR, *[p.cast("string") for p in parts])


def surrogate_key(natural_key: Column) -> Column:
    """Non-negative BIGINT from 15 hex digits (60 bits) of MD5(natural key)."""
    return F.conv(F.substring(F.md5(natural_key), 1, 15), 16, 10).cast("long")
