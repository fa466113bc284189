"""64-bit hashes of byte ranges, words and word shingles, for whole batches of texts at once.

A range's hash is a polynomial over random byte values modulo 2**64. Prefix sums give the hash of any
range in constant time, and equal bytes hash alike wherever they stand. ``mix`` spreads the low bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(7_919)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, (2, 256), dtype=np.uint64)
_BASES = [int(b) | 1 for b in _RANDOM.integers(2**62, 2**63, 2)]
_PLACE_FACTORS = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Space and the control characters 0x09 to 0x0D separate words.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters; bytes of other characters count as letters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values in which every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of a base and of its inverse; kept and grown by doubling."""
    if which not in _powers or _powers[which][0].size <= n:
        size = 1 << max(16, int(n + 1).bit_length())
        pair = []
        for base in (_BASES[which], pow(_BASES[which], -1, 2**64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            pair.append(np.cumprod(steps, dtype=np.uint64))
        _powers[which] = (pair[0], pair[1])
    return _powers[which]


class RangeHasher:
    """Hashes any ranges ``[start, end)`` of one array of bytes or of 64-bit word hashes; ``which`` picks one of two independent hashes."""

    def __init__(self, data: np.ndarray, which: int = 0):
        powers, self._inverse = _base_powers(which, data.size)
        self._sums = np.zeros(data.size + 1, dtype=np.uint64)
        values = _BYTE_VALUES[which][data] if data.dtype == np.uint8 else mix(data ^ _BYTE_VALUES[which][0])
        np.cumsum(values * powers[: data.size], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every ``length``-byte range, by start."""
        n = max(0, self._sums.size - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of runs of texts of about ``chunk_bytes``; NULL counts as empty.

    A text is never cut, so one longer than the limit is a chunk of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separates: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more entry than texts)."""
    inside = np.zeros(data.size + 2, dtype=bool)
    inside[1:-1] = ~separates[data]
    edge = np.zeros(data.size + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word with A-Z lower-cased, and the index of each text's first word."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return RangeHasher(data)(starts, ends), first


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of ``words``-word shingles as sorted distinct hashes, and where each set starts.

    A text with fewer words has one shingle, its whole word sequence. A text without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    count = np.diff(first)
    length = np.minimum(count, words)
    n_shingles = np.where(count > 0, count - length + 1, 0)
    text = np.repeat(np.arange(count.size), n_shingles)
    begin = np.zeros(count.size + 1, dtype=np.int64)
    np.cumsum(n_shingles, out=begin[1:])
    at = first[text] + np.arange(begin[-1]) - begin[text]
    total = np.zeros(at.size, dtype=np.uint64)
    for i in range(words):
        more = i < length[text]
        total += np.where(more, hashes[np.minimum(at + i, max(0, hashes.size - 1))] * _PLACE_FACTORS[i], np.uint64(0))
    total = mix(total)
    order = np.lexsort((total, text))
    total, text = total[order], text[order]
    new = np.ones(total.size, dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (text[1:] != text[:-1])
    total, text = total[new], text[new]
    return total, np.searchsorted(text, np.arange(count.size + 1))
