"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0..1. Its integral sets how many words the source gives in
all; inverted, it says when the source's n-th word is due. Documents stand in a fixed random order within their
source, so their running word count gives each one its training position. A source whose target exceeds its size
is read again from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch, running_total

WORDS = r"[^\x20\x09-\x0D]+"

#: (time, weight) points from time 0 to time 1; the weight runs straight between them.
Schedule = Sequence[tuple[float, float]]


def cyclic_schedule(rank: int) -> Schedule:
    """Mean weights 5, 2, 1 by source rank: heavy sources fade, light ones come in late."""
    return ([(0.0, 7.0), (1.0, 3.0)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.0), (0.5, 1.0), (1.0, 2.0)])[rank % 3]


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def share_out(total: float, weights: list[float], limits: list[float]) -> list[float]:
    """Split ``total`` by weight; what a limit cuts off is shared again among the others by weight."""
    targets = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    while open_:
        unit = max(0.0, total - sum(targets[i] for i in range(len(weights)) if i not in open_)) / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= limits[i]]
        for i in full or open_:
            targets[i] = limits[i] if full else weights[i] * unit
        if not full:
            break
        open_ = [i for i in open_ if i not in full]
    return targets


def _segments(schedule: Schedule, target: float) -> list[tuple[float, float, float, float, float]]:
    """Per straight piece of a schedule: words due before it and by its end, its start time, and its rate of
    words per unit of time at the start with that rate's slope."""
    scale, due, out = target / integral(schedule) if target else 0.0, 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 > t0:
            words = scale * (t1 - t0) * (w0 + w1) / 2
            out.append((due, due + words, t0, scale * w0, scale * (w1 - w0) / (t1 - t0)))
            due += words
    return out


def mix_sources(
    documents: DataFrame, schedule_of: Callable[[int], Schedule] = cyclic_schedule, budget: float = 1.5, max_epochs: int = 2, carry: Sequence[str] = ()
) -> DataFrame:
    """Per document: doc_id, source, size in words, source_size, its source's target, taken, and uses.

    Sources are ranked by code point, NULL last, and ``schedule_of(rank)`` gives each its schedule. Together
    they take ``budget`` times all words, none more than ``max_epochs`` times its own. ``uses`` lists when the
    document is due: (position from 0 to 1, words taken then). Only the document at which a source reaches its
    target is taken in part. Texts that are NULL or blank have size 0 and take up no room; repeated rows count
    each. The list of sources and their totals pass through the driver; documents do not.
    ``carry`` names further columns to keep.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "mixing")
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    rows = documents.select(*dict.fromkeys(["doc_id", "source", "text", *carry]))
    rows = scratch.save_numbered(rows) if carry else rows.withColumn("_row", F.monotonically_increasing_id())
    sizes = rows.select("doc_id", "source", words.alias("size"), "_row")
    sizes = scratch.save(sizes.withColumn("_random", F.xxhash64("doc_id")), "sizes")
    totals = sorted(((r[0], r[1]) for r in sizes.groupBy("source").agg(F.sum("size")).collect()), key=lambda r: (r[0] is None, r[0]))
    schedules = [schedule_of(rank) for rank in range(len(totals))]
    targets = share_out(budget * sum(n for _, n in totals), [integral(s) for s in schedules], [float(max_epochs * n) for _, n in totals])
    plan = spark.createDataFrame(
        [(source, n, target, _segments(s, target)) for (source, n), target, s in zip(totals, targets, schedules)],
        "_source string, source_size long, target double, _pieces array<struct<low: double, high: double, time: double, rate: double, slope: double>>",
    )
    placed = running_total(sizes, ["_random", "doc_id", "_row"], "size", scratch, within="source")
    placed = placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), _use), lambda u: u.due < F.col("target"))
    placed = placed.withColumn("uses", F.transform(uses, lambda u: F.struct(_position(u.due).alias("position"), u.words.alias("words"))))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u.words)
    mixed = placed.select("_row", "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "uses")
    return mixed.join(rows.select("_row", *carry), "_row").drop("_row") if carry else mixed.drop("_row")


def _use(epoch):
    due = F.col("before") + epoch * F.col("source_size")
    left = F.greatest(F.round(F.col("target")).cast("long") - due, F.lit(0).cast("long"))
    return F.struct(due.alias("due"), F.least(F.col("size"), left).alias("words"))


def _position(due):
    """The time at which ``due`` words are reached: solves due = low + rate t + slope t^2 / 2 in its piece."""
    piece = F.element_at(F.filter("_pieces", lambda p: (p.low <= due) & (due < p.high)), 1)
    rest = due - piece.low
    root = F.sqrt(F.greatest(piece.rate * piece.rate + 2 * piece.slope * rest, F.lit(0.0)))
    return piece.time + F.when(rest <= 0, 0.0).otherwise(2 * rest / (piece.rate + root))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Documents range-sorted by the position of their first use; those never used come last."""
    position = F.element_at(F.col("uses.position"), 1)
    return mixed.withColumn("position", F.when(F.size("uses") > 0, position)).orderBy(F.col("position").asc_nulls_last(), "doc_id")
