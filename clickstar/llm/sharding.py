"""Cut a table into shards under a byte limit with extendible hashing.

A shard is a prefix of the documents' hash bits. The directory starts with one shard; only shards over the limit
split, each on one more bit, so shards differ in depth but none is rewritten when another splits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch, running_total

HASH_BITS = 60


def _prefix(bits) -> object:
    """The first ``bits`` of a 60-bit hash, as a number."""
    return F.expr(f"shiftright(_hash, {HASH_BITS} - ({bits}))")


def assign_shards(documents: DataFrame, max_bytes: int, levels: int = 10) -> DataFrame:
    """Per document: doc_id, n_bytes of text, its shard, and the shard's depth, bytes and number of documents.

    A shard is named by its bits. Rows alike in id and text share all bits; where they overfill a shard, it gets
    numbered overflow shards (``0110+3``). A text longer than the limit has a shard of its own. NULL
    texts have 0 bytes. Sizes are summed per cell of ``levels`` more bits at a time, so splitting reads one row
    per cell, not per document.
    """
    scratch = Scratch(documents.sparkSession, "sharding")
    rows = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("_hash"),
        F.monotonically_increasing_id().alias("_row"),
    )
    open_, placed, base = scratch.save(rows, "rows"), [], 0
    total = open_.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(1, int(total // max_bytes).bit_length() + levels)
    while True:
        depth = min(HASH_BITS, base + step)
        cells = open_.groupBy(_prefix(depth).alias("_cell")).agg(F.sum("n_bytes").alias("b"), F.count(F.lit(1)).alias("n"))
        cells = scratch.save(cells, f"cells-{depth}")
        above = cells.select("*", F.explode(F.sequence(F.lit(base), F.lit(depth))).alias("depth"))
        at = above.withColumn("_at", F.expr(f"shiftright(_cell, {depth} - depth)"))
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_documents") == 1)
        sums = at.groupBy("depth", "_at").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_documents")).withColumn("fits", fits)
        sums = scratch.save(sums, f"sums-{depth}")
        # A shard fits where the prefix one bit shorter does not. It is then spelled out into its cells.
        halves = F.explode(F.array(F.col("_at") * 2, F.col("_at") * 2 + 1)).alias("_at")
        split = sums.where("NOT fits").select((F.col("depth") + 1).alias("depth"), halves)
        shards = sums.where("fits").join(split, ["depth", "_at"], "left_semi").unionByName(sums.where(F.col("fits") & (F.col("depth") == base)))
        first, after = (F.expr(f"shiftleft({at}, {depth} - depth)") for at in ("_at", "_at + 1"))
        leaf = shards.select(F.explode(F.sequence(first, after - 1)).alias("_cell"), F.struct("depth", "_at", "shard_bytes", "shard_documents").alias("_leaf"))
        leaf = scratch.save(leaf, f"directory-{depth}")
        open_ = open_.withColumn("_cell", _prefix(depth))
        placed.append(open_.join(leaf, "_cell").select("doc_id", "n_bytes", _name("_leaf.depth", "_leaf._at").alias("shard"), "_leaf.depth", "_leaf.shard_bytes", "_leaf.shard_documents"))
        if cells.join(leaf, "_cell", "left_anti").isEmpty():
            break
        open_ = scratch.save(open_.join(leaf, "_cell", "left_anti").drop("_cell"), f"over-{depth}")
        if depth == HASH_BITS:
            placed.append(_overflow(open_, max_bytes, scratch))
            break
        base, step = depth, levels
    return reduce(DataFrame.unionByName, placed)


def _name(depth: str, at: str):
    return F.when(F.col(depth) == 0, F.lit("")).otherwise(F.lpad(F.bin(F.col(at)), F.col(depth), F.lit("0")))


def _overflow(rows: DataFrame, max_bytes: int, scratch: Scratch) -> DataFrame:
    """Rows with one hash have one size: as many of them as fit make an overflow shard."""
    rows = running_total(rows.withColumn("_one", F.lit(1).cast("long")), ["_row"], "_one", scratch, within="_hash", name="overflow")
    room = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(max_bytes) / F.col("n_bytes")))
    rows = rows.withColumn("depth", F.lit(HASH_BITS)).withColumn("shard", F.concat(_name("depth", "_hash"), F.lit("+"), F.floor(F.col("before") / room)))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_documents"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_documents")


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> None:
    """Write each shard's documents to a folder of its own; ids must be unique."""
    documents.join(shards.select("doc_id", "shard"), "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)
