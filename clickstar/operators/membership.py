"""Find the few rows of a large table that carry one of a batch's keys, without shuffling the large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 32
MOST_BITS = 2**29


def possible_members(rows: DataFrame, column: str, keys: DataFrame, expected: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not among ``keys``; none that is among them is left out.

    Every key sets one bit of a filter that is sent to the tasks scanning ``rows``. With up to ``expected`` keys about
    one foreign row in 32 passes, so an exact join should follow. The filter never exceeds 64 MB: beyond 16 million keys
    it lets more foreign rows pass instead of growing. ``keys`` has one column; repeated keys and NULLs do no harm.
    """
    bits = min(MOST_BITS, 2 ** max(15, (BITS_PER_KEY * expected).bit_length()))

    def spot(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(bits)) + 1

    key_spot = spot(F.col(keys.columns[0]))
    pages = keys.groupBy(F.bitmap_bucket_number(key_spot).alias("_page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(key_spot)).alias("_bits"))
    placed = rows.withColumn("_spot", spot(F.col(column))).withColumn("_page", F.bitmap_bucket_number("_spot"))
    position = F.bitmap_bit_position("_spot")
    byte = F.substring("_bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), F.pmod(position, F.lit(8)).cast("int")) == 1
    return placed.join(F.broadcast(pages), "_page").where(is_set).select(rows.columns)
