"""Find and remove every byte that lies in a long repeated string, wherever the two copies stand.

The repeated strings are those of ``length`` bytes that start at two or more places. Conceptually every suffix is
radix-sorted through its first ``length`` bytes only, most significant digit first: after each pass, suffixes
alone in their group drop out, and the groups left after the last pass are exactly the repeated windows.

Three things keep this small. Windows are first dealt by their anchor, the ``gram`` bytes with the smallest hash in
them; equal windows have equal anchors at the same distance. Windows next to each other that share an anchor travel
as one run, whose digits are hashes: the anchor itself, then all bytes of the run. Only runs at the edge of a
repeated passage, equal in part, are broken up into cells of windows and then into single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch
from clickstar.llm.text_hash import RangeHasher, mix, text_chunks, word_spans

#: Windows in a cell, by distance from window start to anchor.
CELL = 32
_REMOVED = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary", "kept_sha256": "string"}
_RUNS = "_row long, anchor int, first int, last int, gram long, whole long"


def _units(data: np.ndarray, offsets: np.ndarray, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """What windows are made of, with each text's first: the bytes themselves, or one hash per word."""
    if not words:
        return data, offsets
    starts, ends, first = word_spans(data, offsets)
    return RangeHasher(data)(starts, ends), first


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Runs of window starts ``first``..``last`` that share an anchor, for texts laid end to end."""
    n, within = data.size, length - gram + 1
    inside = np.zeros(n + 1, dtype=bool)
    steps = np.zeros(n + 2, dtype=np.int64)
    long_enough = np.diff(offsets) >= length
    np.add.at(steps, offsets[:-1][long_enough], 1)
    np.add.at(steps, offsets[1:][long_enough] - length + 1, -1)
    inside[:-1] = np.cumsum(steps)[:n] > 0
    starts = np.flatnonzero(inside)
    if not starts.size:
        return {k: np.empty(0, dtype=np.int64) for k in ("text", "anchor", "first", "last", "gram", "whole")}
    hasher = RangeHasher(data)
    grams = hasher.windows(gram)
    place = np.uint64((1 << int(n).bit_length()) - 1)
    smallest, width = (grams & ~place) | np.arange(grams.size, dtype=np.uint64), 1
    while width * 2 <= within:
        smallest, width = np.minimum(smallest[:-width], smallest[width:]), width * 2
    smallest = np.minimum(smallest[: smallest.size - (within - width)], smallest[within - width :])
    anchors = np.full(n + 1, -1, dtype=np.int64)
    anchors[starts] = (smallest[starts] & place).astype(np.int64)
    change = anchors[1:] != anchors[:-1]
    first = np.flatnonzero(np.concatenate([[True], change]) & inside)
    last = np.flatnonzero(np.concatenate([change, [True]]) & inside)
    anchor = anchors[first]
    text = np.searchsorted(offsets, first, side="right") - 1
    whole = mix(hasher(first, last + length) + (anchor - first).astype(np.uint64))
    return {"text": text, "anchor": anchor - offsets[text], "first": first - offsets[text], "last": last - offsets[text], "gram": grams[anchor].view(np.int64), "whole": whole.view(np.int64)}


def _runs(length: int, gram: int, words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("_row").to_numpy()
            for at, data, offsets in text_chunks(batch.column("text")):
                found = anchored_runs(*_units(data, offsets, words), length, gram)
                numbers = [pa.array(found[k].astype(np.int32)) for k in ("anchor", "first", "last")]
                columns = [pa.array(rows[at + found["text"]]), *numbers, pa.array(found["gram"]), pa.array(found["whole"])]
                yield pa.RecordBatch.from_arrays(columns, names=["_row", "anchor", "first", "last", "gram", "whole"])

    return run


def _repeated(rows: DataFrame, *keys: str) -> DataFrame:
    """The keys that occur in two or more rows."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")


def _per_text(rows: Iterator[pa.RecordBatch], *lists: str, words: bool = False) -> Iterator[tuple]:
    """(_row, bytes or word hashes, then each list column) of every row."""
    for batch in rows:
        texts = batch.column("text").cast(pa.binary()).fill_null(b"")
        for row, text, *rest in zip(batch.column("_row").to_pylist(), texts, *(batch.column(c).to_pylist() for c in lists)):
            data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
            yield row, _units(data, np.array([0, data.size]), words)[0], *rest


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Rows of arrays of equal length, laid end to end."""
    held, count = [], 0
    for row in rows:
        held.append(row)
        count += len(row[0])
        if count >= size:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, count = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _cells(length: int, words: bool):
    """Per run and cell: a hash of the bytes that all the cell's windows share."""
    schema = pa.schema([("_row", pa.int64()), ("anchor", pa.int32()), ("cell", pa.int32()), ("core", pa.int64())])

    def cells(row: int, data: np.ndarray, runs: list[dict]) -> tuple:
        anchor, first, last = (np.array([r[k] for r in runs], dtype=np.int64) for k in ("anchor", "first", "last"))
        low, high = (anchor - last) // CELL, (anchor - first) // CELL
        run = np.repeat(np.arange(anchor.size), high - low + 1)
        cell = np.arange(run.size) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[run]
        start = anchor[run] - cell * CELL
        core = mix(RangeHasher(data)(np.maximum(start, 0), start - CELL + 1 + length) + cell.astype(np.uint64))
        return np.full(run.size, row), anchor[run], cell, core.view(np.int64)

    return lambda rows: _batches((cells(*r) for r in _per_text(rows, "examined", words=words)), schema)


def _windows(length: int, words: bool):
    """Every single window of the cells that are left, by start, and whether it is already known to repeat."""
    schema = pa.schema([("_row", pa.int64()), ("start", pa.int32()), ("known", pa.bool_()), ("window", pa.int64())])

    def windows(row: int, data: np.ndarray, runs: list[dict], left: list[dict]) -> tuple:
        cells: dict[int, list[int]] = {}
        for c in left:
            cells.setdefault(c["anchor"], []).append(c["cell"])
        starts, known = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=bool)]
        for run in runs:
            for cell in cells.get(run["anchor"], ()):
                high = run["anchor"] - cell * CELL
                starts.append(np.arange(max(run["first"], high - CELL + 1), min(run["last"], high) + 1))
                known.append(np.full(starts[-1].size, run["known"]))
        at = np.concatenate(starts)
        return np.full(at.size, row), at, np.concatenate(known), RangeHasher(data, 1)(at, at + length).view(np.int64)

    return lambda rows: _batches((windows(*r) for r in _per_text(rows, "examined", "cells", words=words)), schema)


def _spans(runs: list[dict] | None, starts: list[int] | None, length: int) -> np.ndarray:
    """Start and end of what each run and each single window covers."""
    spans = [(r["first"], r["last"] + length) for r in runs or ()] + [(s, s + length) for s in starts or ()]
    return np.array(spans, dtype=np.int64).reshape(-1, 2)


def _removal(length: int, words: int | None, same: list[str]):
    """Cut the covered bytes out of each text; the columns ``same`` pass through."""
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in rows for at in range(0, b.num_rows, 1000)):
            out = []
            for _, data, runs, starts, word_runs, word_starts in _per_text([batch], "runs", "starts", "word_runs", "word_starts"):
                edges = np.zeros(data.size + 1, dtype=np.int64)
                spans = _spans(runs, starts, length)
                if word_runs or word_starts:
                    begin, end, _ = word_spans(data, np.array([0, data.size]))
                    first, last = _spans(word_runs, word_starts, words).T
                    spans = np.concatenate([spans, np.stack([begin[first], end[last - 1]], axis=1)])
                np.add.at(edges, spans[:, 0], 1)
                np.add.at(edges, spans[:, 1], -1)
                gone = np.cumsum(edges)[:-1] > 0
                kept = data[~gone].tobytes()
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                out.append((data.size, int(gone.sum()), n_spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in same] + columns, names=[*same, *_REMOVED])

    return run


def _repeated_windows(rows: DataFrame, length: int, gram: int, words: bool = False) -> DataFrame:
    """Per row with any: the ``runs`` and the single ``starts`` of windows that occur more than once.

    Windows are ``length`` bytes long, or ``length`` words.
    """
    scratch = Scratch(rows.sparkSession, "repeated-windows")
    runs = scratch.save(rows.select("_row", "text").mapInArrow(_runs(length, gram, words), _RUNS), "runs")
    place = F.struct("_row", "anchor", "first", "last")
    kinds = scratch.save(runs.groupBy("gram", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("one")), "kinds")
    settled = runs.join(kinds.where("copies > 1").select("gram", "whole"), ["gram", "whole"])
    settled = scratch.save(settled.groupBy("_row").agg(F.collect_list(F.struct("first", "last")).alias("runs")), "settled")
    examined = kinds.join(_repeated(kinds, "gram"), "gram").select("one.*", (F.col("copies") > 1).alias("known"))
    examined = examined.groupBy("_row").agg(F.collect_list(F.struct("anchor", "first", "last", "known")).alias("examined"))
    open_ = scratch.save(rows.select("_row", "text").join(examined, "_row"), "open")
    scratch.drop("runs")
    scratch.drop("kinds")

    cells = scratch.save(open_.mapInArrow(_cells(length, words), "_row long, anchor int, cell int, core long"), "cells")
    left = cells.join(_repeated(cells, "core"), "core").groupBy("_row").agg(F.collect_list(F.struct("anchor", "cell")).alias("cells"))
    windows = open_.join(left, "_row").mapInArrow(_windows(length, words), "_row long, start int, known boolean, window long")
    windows = scratch.save(windows, "windows")
    starts = windows.where("NOT known").join(_repeated(windows, "window"), "window")
    starts = scratch.save(starts.groupBy("_row").agg(F.collect_list("start").alias("starts")), "starts")
    for name in ("open", "cells", "windows"):
        scratch.drop(name)
    return settled.join(starts, "_row", "full")


def remove_repeats(documents: DataFrame, length: int = 400, gram: int = 64, carry: tuple[str, ...] = (), words: int | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept and kept_sha256.

    Texts count as UTF-8 bytes, a NULL text as none. A byte goes if it lies in a ``length``-byte string that also
    starts anywhere else in the table, in the same text too; overlapping copies count. Every copy goes, the first
    as well. ``n_spans`` counts maximal runs of removed bytes, ``kept`` holds the bytes left, end to end, and
    ``kept_sha256`` their digest. A cut can fall inside a character. Repeated rows are copies of each other.
    ``carry`` names further columns to keep. With ``words``, 32 at least, passages of that many words that occur
    twice go as well, however short and however spaced. Strings are compared by two 64-bit hashes.
    """
    scratch = Scratch(documents.sparkSession, "repeats")
    rows = scratch.save_numbered(documents.select("doc_id", "text", *carry))
    same = ["doc_id", *carry]
    schema = ", ".join([f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in same] + [f"{c} {t}" for c, t in _REMOVED.items()])
    found = rows.join(_repeated_windows(rows, length, gram), "_row", "left")
    spans = ["runs", "starts", "word_runs", "word_starts"]
    if words:
        passages = _repeated_windows(rows, words, max(1, words // 6), words=True)
        found = found.join(passages.withColumnsRenamed({"runs": "word_runs", "starts": "word_starts"}), "_row", "left")
    else:
        found = found.withColumns({"word_runs": F.lit(None).cast("array<struct<first: int, last: int>>"), "word_starts": F.lit(None).cast("array<int>")})
    return found.select("_row", "text", *spans, *same).mapInArrow(_removal(length, words, same), schema)
