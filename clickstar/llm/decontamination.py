"""Find documents that contain passages of benchmark items, with a prefix-filtered set join.

An item is cut into windows, and a window is a set of word shingles. To contain a window, a document must have all of
its shingles, so the necessary prefix is a single one: the rarest. Only that is joined, its place in the window tells
where the window would have to start and whether there is room for it, and what is left is compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch

#: ASCII characters but letters and digits, once letters are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: str) -> Column:
    """Words with A-Z lower-cased; a NULL text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _shingle(words: str, at: Column, length: int) -> Column:
    """Hash of ``length`` words, or of as many as there are."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(length)])


def _windows(benchmark: DataFrame, length: int) -> DataFrame:
    """Each distinct (window, item_id), the window's words joined by spaces; a shorter item is one window."""
    items = benchmark.select(F.col("item_id").cast("string"), normal_words("text").alias("words")).where(F.size("words") > 0)
    items = items.withColumn("n", F.least(F.size("words"), F.lit(length)))
    starts = items.select("item_id", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("at"))
    return starts.select(F.array_join(F.slice("words", F.col("at"), F.col("n")), " ").alias("window"), "item_id").distinct()


def _covered(occurrences: str) -> Column:
    """How many words lie in the sorted occurrences, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def add(seen: Column, o: Column) -> Column:
        end = F.greatest(seen["end"], o["start"] + o["length"])
        return F.struct((seen["n"] + end - F.greatest(seen["end"], o["start"])).alias("n"), end.alias("end"))

    return F.aggregate(occurrences, start, add, lambda seen: seen["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 5, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items, occurrences and contaminated.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII, with A-Z lower-cased. A window is
    ``window`` words in a row of an item, or all of a shorter one; items without words have none. ``n_hit`` counts the
    document's words inside any occurrence of a window, and ``occurrences`` holds each one's first word (from 0),
    length and text. ``items`` lists the ids, as sorted strings, of items with a window here; an item whose id is NULL
    counts as a hit but is not listed. Repeated rows each get a result. ``carry`` names further columns to keep.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    docs = documents.select(*dict.fromkeys(["doc_id", *carry]), normal_words("text").alias("_words"))
    docs = docs.withColumns({"_n": F.size("_words").cast("long"), "_text": F.array_join("_words", " ")}).drop("_words")
    docs = scratch.save_numbered(docs)
    windows = scratch.save(_windows(benchmark, window), "windows")

    distinct = windows.select("window", F.split("window", " ").alias("words")).distinct()
    room = F.greatest(F.size("words") - shingle, F.lit(0))
    shingles = distinct.select("window", F.size("words").alias("length"), room.alias("room"), "words", F.explode(F.sequence(F.lit(0), room)).alias("offset"))
    shingles = scratch.save(shingles.select("window", "length", "room", "offset", _shingle("words", F.col("offset"), shingle).alias("shingle")), "shingles")
    lengths = [r[0] for r in shingles.select(F.least("length", F.lit(shingle))).distinct().collect()]

    words = docs.where("_n > 0").select("_row", F.split("_text", " ").alias("words"))
    places = words.select("_row", "words", F.posexplode("words").alias("at", "word"))
    hashes = [_shingle("words", F.col("at"), n) for n in lengths or [shingle]]
    places = places.select("_row", "at", (hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))).alias("shingle"))
    shared = scratch.save(places.join(shingles.select("shingle").distinct(), "shingle", "left_semi"), "shared")

    # A window with a shingle that no document has occurs nowhere.
    rarity = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("n", "offset")).alias("rarest")
    prefixes = shingles.join(rarity, "shingle").groupBy("window", "length", "room").agg(rarest, F.count(F.lit(1)).alias("found"))
    prefixes = prefixes.where("found = room + 1").select("window", "length", "rarest.*")
    likely = shared.join(prefixes, "shingle").withColumn("start", F.col("at") - F.col("offset")).where("start >= 0")
    likely = likely.groupBy("_row").agg(F.collect_set(F.struct("start", "length", "window")).alias("likely"))

    def is_there(o: Column) -> Column:
        fits = o["start"] + o["length"] <= F.col("_n")
        return fits & (F.array_join(F.slice("words", o["start"] + 1, o["length"]), " ") == o["window"])

    checked = docs.select("_row", "_n", "_text").join(likely, "_row").withColumn("words", F.split("_text", " "))
    found = checked.select("_row", F.array_sort(F.filter("likely", is_there)).alias("occurrences")).where(F.size("occurrences") > 0)
    found = scratch.save(found, "found")
    items = found.select("_row", F.explode(F.array_distinct("occurrences.window")).alias("window")).join(windows, "window")
    items = items.groupBy("_row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    found = found.join(items, "_row").withColumn("n_hit", _covered("occurrences").cast("long"))
    result = docs.drop("_text").join(found, "_row", "left")
    none = F.array().cast(found.schema["occurrences"].dataType)
    return result.select(
        "doc_id", *[c for c in carry if c != "doc_id"], F.col("_n").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("occurrences", none).alias("occurrences"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
