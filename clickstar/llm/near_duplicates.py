"""Group documents whose sets of word shingles are nearly the same, with an inverted join on MinHash coordinates.

Each document is posted under its signature's coordinate-value pairs, and a pair of documents is a candidate if
they share enough postings. Two that share at least T of K postings also share one among the K - T + 1 rarest of
either, so only those are joined; postings that no other document has are skipped at once. Candidates that reach
the threshold are confirmed on the full shingle sets.

Only groups are wanted, not all pairs in them, so pairs already known to be connected are not compared. Large
groups are compared block by block, and a task returns at most one link per document. First, each document meets
those of one posting, then those of all postings that still hold several groups. Likely partners are found by
signature, and shingle sets are sent only for those. Partners that share several postings are sent for one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch
from clickstar.llm.text_hash import mix, shingle_sets, text_chunks
from clickstar.operators.graph import connected_components
from clickstar.operators.membership import possible_members

#: Documents in a block; a task compares two blocks at most. Signatures are small, so their blocks are wider.
BLOCK, WIDE_BLOCK = 256, 2048


def signatures(sets: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """MinHash postings, one row per set: a hash of each coordinate and its smallest value. Sets must not be empty."""
    factors = np.random.default_rng(23).integers(0, 2**63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    smallest = [np.minimum.reduceat(sets * f, first) for f in factors]
    return np.stack([mix(v ^ f) for v, f in zip(smallest, factors)], axis=1).view(np.int64)


def _sign(words: int, coordinates: int):
    names = ["_row", "n_shingles", "same", "also_same", "postings"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("_row").to_numpy()
            for at, data, offsets in text_chunks(batch.column("text")):
                sets, edges = shingle_sets(data, offsets, words)
                size = np.diff(edges)
                full = np.flatnonzero(size)
                same, also, postings = (np.zeros(size.size, dtype=np.uint64) for _ in range(3))
                lengths = np.zeros(size.size + 1, dtype=np.int64)
                if full.size:
                    first = edges[full]
                    same[full] = np.add.reduceat(mix(sets), first)
                    also[full] = np.add.reduceat(mix(sets + np.uint64(1)), first)
                    postings = signatures(sets, first, coordinates).ravel()
                    lengths[1:] = np.cumsum((size > 0) * coordinates)
                lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(postings.view(np.int64)))
                columns = [pa.array(rows[at : at + size.size]), pa.array(size), pa.array(same.view(np.int64)), pa.array(also.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def _shingles(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                sets, edges = shingle_sets(data, offsets, words)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, len(lists)), lists], names=["node", "shingles"])

    return run


def _signed(table: pa.Table) -> np.ndarray:
    return table.column("postings").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _likely(min_matches: int):
    """The rows of one cell with a partner that may be near and is not known to be connected.

    Where rows have ``places``, the coordinates they are posted under as bits, partners count in one posting only:
    that of the first coordinate under which both are posted alike.
    """

    def run(table: pa.Table) -> pa.Table:
        postings, label = _signed(table), table.column("label").to_numpy()
        found = np.zeros(table.num_rows, dtype=bool)
        posted = None
        if "places" in table.column_names:
            here, places = table.column("posting")[0].as_py(), table.column("places").to_numpy()
            posted = (places[:, None] >> np.arange(postings.shape[1])) & 1 == 1
            table = table.drop_columns("places")
        for i in np.flatnonzero(table.column("asks").to_numpy()):
            alike = postings == postings[i]
            likely = np.flatnonzero((alike.sum(axis=1) >= min_matches) & (label != label[i]))
            if posted is not None and likely.size:
                first = (alike[likely] & posted[likely] & posted[i]).argmax(axis=1)
                likely = likely[postings[i][first] == here]
            if likely.size:
                found[likely] = found[i] = True
        return table.drop_columns("postings").filter(pa.array(found))

    return run


def _compare(percent: int, min_matches: int):
    """Links between the documents of one task that were not known to be connected, as few as connect them."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, label = (table.column(c).to_numpy() for c in ("node", "label"))
        asks = np.flatnonzero(table.column("asks").to_numpy())
        a, b = [], []
        if node.size > 1:
            postings, sets = _signed(table), table.column("shingles").chunk(0)
            size = sets.value_lengths().to_numpy()
            codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
            first = np.cumsum(size) - size
            label = np.unique(label, return_inverse=True)[1]
            marked = np.zeros(codes.size + 1, dtype=bool)
            for i in asks:
                likely = (label != label[i]) & ((postings == postings[i]).sum(axis=1) >= min_matches)
                if likely.any():
                    own = codes[first[i] : first[i] + size[i]]
                    marked[own] = True
                    shared = np.add.reduceat(marked[codes], first, dtype=np.int64)
                    marked[own] = False
                    for j in np.flatnonzero(likely & (100 * shared >= percent * (size + size[i] - shared))):
                        if label[j] != label[i]:
                            a.append(node[i])
                            b.append(node[j])
                            label[label == label[j]] = label[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _block(size: str, block: int):
    """Which of as many blocks as ``size`` documents need."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / block)).cast("int")


def _cells(labelled: DataFrame, block: int) -> DataFrame:
    """Deal each posting's documents into pairs of blocks: those outside its largest group, against all of the posting."""
    parts = labelled.groupBy("posting", "label").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("posting").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("n_main"), F.sum("n").alias("n_all"))
    main = main.where("n_main < n_all").withColumn("n_other", F.col("n_all") - F.col("n_main"))
    mixed = labelled.join(main, "posting").withColumn("asks", F.col("label") != F.col("main"))
    mixed = mixed.withColumns({"own": F.when(F.col("asks"), _block("n_other", block)).otherwise(-1 - _block("n_main", block)), "blocks": F.ceil(F.col("n_other") / block).cast("int"), "main_blocks": F.ceil(F.col("n_main") / block).cast("int")})
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = F.when(
        F.col("asks"),
        F.concat(
            F.transform(others, lambda k: F.struct(F.greatest("own", k).alias("x"), F.least("own", k).alias("y"))),
            F.transform(F.sequence(F.lit(1), F.col("main_blocks")), lambda k: F.struct(F.col("own").alias("x"), (-k).alias("y"))),
        ),
    ).otherwise(F.transform(others, lambda k: F.struct(k.alias("x"), F.col("own").alias("y"))))
    return mixed.select("posting", F.explode(pairs).alias("pair"), "node", "label", "asks").select("posting", "pair.*", "node", "label", "asks")


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, coordinates: int = 32, min_matches: int = 14, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Words end at white space and A-Z are lower-cased. Two documents are linked if the shingles they share are at
    least ``percent`` hundredths of those that either has. ``component_id`` is the smallest doc_id that links lead
    to, and ``kept`` marks the document that has it; where an id repeats, one of its rows is kept. A text with
    fewer words than a shingle has its whole sequence as one; without words (NULL, blank) it has none and
    links with nothing. ``carry`` names further columns to keep.

    A pair at exactly 80 % agrees in fewer than 14 of 32 coordinates about once in a million times. There can be up
    to 64 ``coordinates``.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = scratch.save_numbered(documents.select(*dict.fromkeys(["doc_id", "text", *carry])))
    signed = rows.select("_row", "text").mapInArrow(_sign(words, coordinates), "_row long, n_shingles long, same long, also_same long, postings array<long>")
    signed = scratch.save(signed, "signed")

    alike = ["same", "also_same", "n_shingles"]
    classes = signed.where("n_shingles > 0").groupBy(*alike).agg(F.min("_row").alias("node"), F.first("postings").alias("postings"))
    classes = scratch.save(classes, "classes")
    posted = classes.select("node", F.posexplode("postings").alias("place", "posting"))
    shared = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranked = posted.join(shared, "posting").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "posting", "place"))).alias("p"))
    rarest = ranked.where(F.size("p") >= min_matches).select("node", F.slice("p", F.lit(1), F.size("p") - min_matches + 1).alias("p"))
    places = F.aggregate("p.place", F.lit(0).cast("long"), lambda bits, place: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place)))
    rarest = scratch.save(rarest.select("node", places.alias("places"), F.col("p.posting").alias("postings")), "prefix")
    prefix = rarest.select("node", F.explode("postings").alias("posting"))
    buckets = prefix.groupBy("posting").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = scratch.save(prefix.join(buckets, "posting").groupBy("node").agg(F.min("leader").alias("leader")), "led")

    signs = classes.select("node", "postings")
    row = "node long, label long, asks boolean"

    def links_in(cells: DataFrame, *cell: str) -> DataFrame:
        asked = cells.select(F.col("node").alias("_row")).distinct()
        texts = possible_members(rows.select("_row", "text"), "_row", asked, cells.count())
        texts = texts.join(asked, "_row").withColumnRenamed("_row", "node")
        sets = texts.mapInArrow(_shingles(words), "node long, shingles array<long>")
        return cells.join(signs, "node").join(sets, "node").groupBy(*cell).applyInArrow(_compare(percent, min_matches), "a long, b long")

    groups = led.groupBy("leader").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dealt = led.join(groups, "leader")
    members = dealt.where("node <> leader").select("node", "leader", _block("n", BLOCK).alias("block"))
    leaders = groups.select(F.col("leader").alias("node"), "leader", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / BLOCK).cast("int") - 1)).alias("block"))
    near = members.unionByName(leaders).withColumns({"label": F.col("node"), "asks": F.lit(True)}).select("leader", "block", "node", "label", "asks")
    near = near.join(signs, "node").select(*near.columns, "postings").groupBy("leader", "block").applyInArrow(_likely(min_matches), f"leader long, block int, {row}")
    links = scratch.save(links_in(scratch.save(near, "near-leaders"), "leader", "block"), "links")

    labels = connected_components(links)
    labelled = prefix.join(labels, prefix["posting"].isNotNull() & (prefix["node"] == labels["node"]), "left")
    labelled = scratch.save(labelled.select("posting", prefix["node"], F.coalesce("component", prefix["node"]).alias("label")), "labelled")
    cells = _cells(labelled, WIDE_BLOCK)
    placed = signs.join(rarest.select("node", "places"), "node")
    near = cells.join(placed, "node").select(*cells.columns, "postings", "places").groupBy("posting", "x", "y").applyInArrow(_likely(min_matches), f"posting long, x int, y int, {row}")
    near = scratch.save(near.select("posting", "node", "label").distinct(), "near-postings")
    rest = links_in(scratch.save(_cells(near, BLOCK), "cells"), "posting", "x", "y")
    labels = connected_components(scratch.save(links.unionByName(rest), "all-links"))

    member = signed.join(classes.select(*alike, "node"), alike, "left").select("_row", "n_shingles", F.coalesce("node", "_row").alias("node"))
    member = member.join(labels, "node", "left").select("_row", "n_shingles", F.coalesce("component", "node").alias("component"))
    member = scratch.save(rows.select("_row", "doc_id").join(member, "_row"), "members")
    for name in ("signed", "classes", "prefix", "led", "near-leaders", "links", "labelled", "near-postings", "cells", "all-links"):
        scratch.drop(name)
    smallest = member.groupBy("component").agg(F.min(F.struct("doc_id", "_row")).alias("first"))
    found = member.join(smallest, "component").select("_row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("_row") == F.col("first._row")).alias("kept"))
    return found.join(rows.select("_row", *carry), "_row").drop("_row") if carry else found.drop("_row")
