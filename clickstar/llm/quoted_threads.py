"""Rebuild conversations from messages that quote each other.

A reply repeats what it answers behind ``>`` marks, once per level of nesting. Quoted passages are hashed without
marks, case and spacing and joined to the messages that first said them. Following these links up gives every
message its conversation and its depth, and quotes can go.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch


def _line(line: Column) -> Column:
    marks = F.regexp_extract(line, r"^((?:> ?)*)", 1)
    return F.struct(F.length(F.regexp_replace(marks, " ", "")).alias("level"), F.substring(line, F.length(marks) + 1, F.length(line)).alias("text"))


def _at_level(level: int) -> Column:
    """All lines of one level, in order."""
    return F.array_join(F.transform(F.filter("_lines", lambda x: x.level == level), lambda x: x.text), "\n")


def _key(*texts: Column) -> Column:
    """A hash of texts without case and spacing; NULL if the first is blank."""
    plain = [F.trim(F.regexp_replace(F.lower(t), r"\s+", " ")) for t in texts]
    return F.when(plain[0] != "", F.md5(F.concat_ws("\n", *plain)))


def _passages(mark: Callable[[Column], Column]) -> Column:
    """Level and text of each run of neighbouring lines with the same mark."""
    last = F.size("_lines") - 1
    marks = lambda i: mark(F.get("_lines", i))
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (marks(F.greatest(i - 1, F.lit(0))) != marks(i)))
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (marks(F.least(i + 1, last)) != marks(i)))
    text = lambda a, b: F.array_join(F.transform(F.slice("_lines", a + 1, b - a + 1), lambda x: x.text), "\n")
    return F.zip_with(starts, ends, lambda a, b: F.struct(F.get("_lines", a).level.alias("level"), text(a, b).alias("text")))


def _parts() -> Column:
    """Level, hash and length of every passage of one level, of its paragraphs and of its lines."""
    paragraphs = _passages(lambda x: F.struct(x.level, F.trim(x.text) == ""))
    texts = F.array_distinct(F.concat(_passages(lambda x: x.level), paragraphs, "_lines"))
    keys = F.transform(texts, lambda t: F.struct(t.level.alias("level"), _key(t.text).alias("key"), F.length(t.text).alias("length")))
    return F.filter(keys, lambda k: k.key.isNotNull())


def build_threads(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per message: thread_id, depth, message_id, parent_id, sent, and text without quotes, in reply order.

    Takes message_id, sent (any sortable order) and text. A reply's parent is the message whose own words and first
    level of quotes both match what it quotes. Failing that, quoted passages, paragraphs and single lines are looked
    up among what others wrote themselves, and the message that most text leads to is the parent; deeper quotes
    count only if none above them is found. Where several messages said the same, the first one counts.
    Messages without ``sent`` have no place in the order: they start threads and are nobody's parent. Parents always come before their replies. Messages without
    a quote that is found start a thread, named by their id; NULL and blank texts never match. Rows that repeat an
    id count once, the smallest text first; rows without an id are left out.
    """
    scratch = Scratch(messages.sparkSession, "threads")
    one = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min(F.struct("sent", "text", *carry)).alias("m")).select("message_id", "m.*")
    parsed = one.withColumn("_lines", F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line))
    own, quoted, nested = _at_level(0), _at_level(1), _at_level(2)
    parsed = parsed.select(
        "message_id", "sent", F.trim(own).alias("text"), *carry,
        _key(own, quoted).alias("said"), _key(quoted, nested).alias("answers"), _parts().alias("parts"),
    )
    parsed = scratch.save(parsed, "parsed")
    place = F.struct("sent", "message_id")
    ordered = parsed.where("sent IS NOT NULL")
    own = F.transform(F.filter("parts", lambda p: p.level == 0), lambda p: p.key)
    said = ordered.select(place.alias("at"), F.explode(F.array_distinct(F.concat(F.array("said"), own))).alias("key"))
    first = said.where("key IS NOT NULL").groupBy("key").agg(F.min("at").alias("original"))
    whole = F.array(F.struct(F.lit(0).alias("level"), F.col("answers").alias("key"), F.lit(1).alias("length")))
    quotes = F.filter("parts", lambda p: p.level > 0)
    asks = ordered.select(place.alias("at"), F.explode(F.concat(whole, quotes)).alias("q")).where("q.key IS NOT NULL")
    found = asks.join(first, F.col("q.key") == F.col("key")).where("original < at")
    found = found.groupBy("at.message_id", "original", "q.level").agg(F.sum("q.length").alias("length"))
    parents = found.groupBy("message_id").agg(F.max_by("original.message_id", F.struct(-F.col("level"), "length", "original")).alias("parent_id"))
    links = scratch.save(parsed.select("message_id").join(parents, "message_id", "left"), "links")
    up = links.select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("thread_id"),
        F.col("parent_id").isNotNull().cast("int").alias("depth"), F.col("parent_id").isNotNull().alias("open"),
    )
    for k in itertools.count():
        up = scratch.save(up, f"up-{k}")
        if up.where("open").isEmpty():
            break
        # Each round doubles how far up a message sees; those that see their thread's start are done.
        above = up.where("depth > 0").select(F.col("message_id").alias("_id"), F.col("thread_id").alias("_up"), F.col("depth").alias("_more"), F.col("open").alias("_open"))
        higher = up.where("open").join(above, F.col("thread_id") == F.col("_id"), "left").select(
            "message_id", "parent_id", F.coalesce("_up", "thread_id").alias("thread_id"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.coalesce("_open", F.lit(False)).alias("open"),
        )
        up = up.where("NOT open").unionByName(higher)
    columns = ["thread_id", "depth", "message_id", "parent_id", "sent", "text", *carry]
    return parsed.select("message_id", "sent", "text", *carry).join(up, "message_id").select(columns).orderBy("thread_id", "depth", "sent", "message_id")
