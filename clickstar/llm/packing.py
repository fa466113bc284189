"""Pack documents into fixed-length token sequences, neighbours in content side by side.

Each document's tokens are hashed into a vector and projected to a few dimensions. A Hilbert curve through that
space puts similar documents near each other in one order. Documents are range-sorted along the curve and their
tokens laid end to end, so a running token count alone tells where each piece goes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch, running_total
from clickstar.llm.tokens import WordTokenizer, tokenizer_json

DIMENSIONS, BITS = 4, 12
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_key(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points given as whole coordinates (n x dimensions) below 2**bits.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all points at once.
    """
    x = [c.astype(np.int64) for c in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            upper = (x[i] & bit) > 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(upper, x[0] ^ below, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for c in x:
            key = (key << 1) | (((c ^ turn) >> level) & 1)
    return key


def curve_keys(tokens: np.ndarray, counts: np.ndarray, vocabulary: int = 1 << 16) -> np.ndarray:
    """The Hilbert key of each document from its tokens, all concatenated: the direction of its projected vector."""
    axes = np.random.default_rng(11).standard_normal((vocabulary, DIMENSIONS)).astype(np.float32)
    text = np.repeat(np.arange(counts.size), counts)
    places = np.stack([np.bincount(text, weights=axis[tokens & (vocabulary - 1)], minlength=counts.size) for axis in axes.T], axis=1)
    length = np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-12)
    return hilbert_key(np.clip((places / length + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1))


def _tokenise(content: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.shared(content)
        last = np.array([end], dtype=tokenizer.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [tokenizer.ids(text) + last for text in part.column("text").to_pylist()]
                counts = np.array([len(x) // tokenizer.dtype.itemsize for x in ids])
                keys = curve_keys(np.frombuffer(b"".join(ids), dtype=tokenizer.dtype), counts)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(keys), pa.array(counts), pa.array(ids, pa.binary())], names=["doc_id", "_key", "doc_tokens", "_ids"])

    return run


class Layout:
    """Where a stretch of the token stream falls: full sequences, then the rest cut at powers of two."""

    def __init__(self, total: int, length: int):
        rest = total % length
        tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
        self.length, self.full = length, total // length
        self.tail = self.full * length + np.cumsum([0, *tail])

    def cuts(self, begin: int, end: int) -> list[tuple[int, int, int, int]]:
        """(from, to, sequence, offset in it) for each piece of tokens ``begin`` to ``end`` of the stream."""
        out = []
        while begin < end:
            sequence = begin // self.length
            if sequence < self.full:
                first, stop = sequence * self.length, (sequence + 1) * self.length
            else:
                k = int(np.searchsorted(self.tail, begin, side="right")) - 1
                sequence, first, stop = self.full + k, int(self.tail[k]), int(self.tail[k + 1])
            out.append((begin, min(end, stop), sequence, begin - first))
            begin = min(end, stop)
        return out


def _cut(layout: Layout, width: int):
    dtype = np.dtype(f"<u{width}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, n, before, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "doc_tokens", "before", "_ids"))):
                ids = np.frombuffer(ids, dtype=dtype).astype("<u4")
                for begin, end, sequence, offset in layout.cuts(before, before + n):
                    piece = ids[begin - before : end - before].tobytes()
                    rows.append((doc, begin - before, end - begin, zlib.crc32(piece), n, sequence, offset, piece))
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.int64()] * 7 + [pa.binary()]
            names = [c.split()[0] for c in _PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def pack_sequences(documents: DataFrame, tokenizer_path: str | None = None, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Per piece of a document: its place in the document, its sequence and offset there, and its token ids.

    A document is its text's ids followed by ``end_id``; a NULL or empty text is ``end_id`` alone. Pieces are
    cut only where a sequence is full, and sequences hold exactly ``length`` tokens. What remains at the very
    end fills a few sequences whose lengths are powers of two, so nothing is padded. ``ids`` holds little-endian
    unsigned 32-bit ids and ``ids_crc32`` their checksum. Repeated rows are packed each.
    """
    spark = documents.sparkSession
    content = tokenizer_json(tokenizer_path)
    width = WordTokenizer.shared(content).dtype.itemsize
    scratch = Scratch(spark, "packing")
    tokens = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tokenise(content, end_id), "doc_id long, _key long, doc_tokens long, _ids binary")
    tokens = scratch.save(tokens.withColumn("_row", F.monotonically_increasing_id()), "tokens")
    places = running_total(tokens.select("_row", "_key", "doc_tokens"), ["_key", "_row"], "doc_tokens", scratch)
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    placed = tokens.select("_row", "doc_id", "doc_tokens", "_ids").join(places.select("_row", "before"), "_row")
    return placed.select("doc_id", "doc_tokens", "before", "_ids").mapInArrow(_cut(Layout(total, length), width), _PIECES)
