"""Score text quality with a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe its own characters and words and those of the lines next to it,
and neighbouring lines tend to share a label. Forward-backward gives each line's marginal probability of being
good; a document's quality is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.labels import is_held_out, training_labels
from clickstar.llm.text_hash import RangeHasher, text_chunks, word_hashes, word_spans

#: Character classes that are counted per line.
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|", "!", "#$%&*+/<=>@[\\]^_`{}~", ".,;:'\"?()-")
N_FEATURES = 3 * (len(CLASSES) + 7) + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line, its length in bytes, and the index of each text's first line.

    An empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 10)
    text = np.concatenate([np.arange(offsets.size - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    final = np.append(text[1:] != text[:-1], True)
    end = np.where(final, offsets[text + 1], np.append(start[1:], 0) - 1)
    size = end - start

    hashes, _ = word_hashes(data, offsets)
    word_start, word_end, _ = word_spans(data, offsets)
    line = np.searchsorted(start, word_start, side="right") - 1
    words = np.bincount(line, minlength=start.size)
    again = np.zeros(hashes.size, dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    by_hash = np.lexsort((hashes, line))
    distinct = np.ones(hashes.size, dtype=bool)
    distinct[1:] = (hashes[by_hash][1:] != hashes[by_hash][:-1]) | (line[by_hash][1:] != line[by_hash][:-1])
    whole = RangeHasher(data)(start, end)

    per_word = 1 / np.maximum(words, 1)
    columns = [np.log1p(size) / 8, words > 0, np.bincount(line, word_end - word_start, start.size) * per_word / 10]
    for characters in CLASSES:
        chosen = np.zeros(256, dtype=np.int32)
        chosen[list(characters.encode())] = 1
        counts = np.zeros(data.size + 1, dtype=np.int32)
        np.cumsum(chosen[data], out=counts[1:])
        columns.append(np.minimum((counts[end] - counts[start]) * per_word, 4) / 2)
    columns.append(np.bincount(line, again, start.size) * per_word)
    columns.append(1 - np.bincount(line[by_hash], distinct, start.size) * per_word)
    for back in (1, 2):
        same = np.zeros(start.size, dtype=bool)
        same[back:] = (whole[back:] == whole[:-back]) & (text[back:] == text[:-back]) & (size[back:] > 0)
        columns.append(same)
    own = np.stack(columns, axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1] * (text[1:] == text[:-1])[:, None]
    after[:-1] = own[1:] * (text[1:] == text[:-1])[:, None]
    return np.hstack([own, before, after, np.ones((start.size, 1))]), size, np.searchsorted(text, np.arange(offsets.size))


def marginals(scores: np.ndarray, first: np.ndarray, stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for all texts at once.

    ``scores`` are the lines' log-odds of being good, ``first`` the index of each text's first line, ``stay`` the
    log-weights for two bad or two good lines in a row. Returns each line's probability of being good, and per
    text the expected number of bad-bad and good-good neighbours.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    start, length = first[:-1][order], length[order]
    steps = int(length.max(initial=0))
    active = np.searchsorted(-length, -np.arange(steps), side="left")
    unary = np.stack([np.zeros_like(scores), scores], axis=1)
    move = np.array([[stay[0], 0.0], [0.0, stay[1]]])
    ahead, behind = unary.copy(), np.zeros_like(unary)
    for t in range(1, steps):
        at = start[: active[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + move[0], ahead[at - 1, 1:] + move[1])
    for t in range(steps - 1, 0, -1):
        at = start[: active[t]] + t
        later = behind[at] + unary[at]
        behind[at - 1] = np.logaddexp(later[:, :1] + move[:, 0], later[:, 1:] + move[:, 1])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(scores.size, dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = np.array([np.exp(ahead[at - 1, k] + stay[k] + unary[at, k] + behind[at, k] - total[at]).sum() for k in (0, 1)])
    return np.exp(both[:, 1] - total), pairs


def fit(features: np.ndarray, first: np.ndarray, good: np.ndarray, rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Line weights and neighbour weights that make the texts' labels likely, by gradient ascent (Adam)."""
    lines = np.diff(first)
    target = np.repeat(good, lines).astype(np.float64)
    pairs = np.array([(lines - 1)[good == k].sum() for k in (0, 1)], dtype=np.float64)
    theta = np.zeros(features.shape[1] + 2)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        probable, expected = marginals(features @ theta[:-2], first, theta[-2:])
        slope = np.concatenate([features.T @ (target - probable), pairs - expected]) / max(1, target.size) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return theta[:-2], theta[-2:]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for at, data, offsets in text_chunks(batch.column("text")):
            features, _, first = line_features(data, offsets)
            rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(labels[at : at + len(rows)]), pa.array(rows, pa.binary())], names=["label", "features"])


def _score(weights: np.ndarray, stay: np.ndarray, same: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for _, data, offsets in text_chunks(batch.column("text")):
                features, size, first = line_features(data, offsets)
                good, _ = marginals(features @ weights, first, stay)
                scores.append(np.add.reduceat(good * (size + 1), first[:-1]) / np.add.reduceat(size + 1, first[:-1]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), pa.array(np.clip(np.concatenate(scores), 0, 1))], names=[*same, "score"])

    return run


def score_quality(documents: DataFrame, labels: DataFrame, max_training: int = 5_000, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Learns from the ``quality`` label of at most ``max_training`` documents, whose line features go to the driver;
    a third of all ids is held out. Every text is scored whole; NULL counts as empty. Without labelled
    texts every score is 0.5. ``carry`` names further columns to keep.
    """
    chosen = training_labels(labels, "quality", max_training)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = sample.mapInArrow(_features, "label int, features binary").collect()
    weights, stay = np.zeros(N_FEATURES), np.zeros(2)
    if rows:
        features = [np.frombuffer(r.features, dtype=np.float32).reshape(-1, N_FEATURES) for r in rows]
        first = np.cumsum([0] + [len(f) for f in features])
        weights, stay = fit(np.concatenate(features).astype(np.float64), first, np.array([r.label for r in rows]))
    same = ["doc_id", *carry]
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in same) + ", score double"
    columns = documents.select(*dict.fromkeys(["text", *same]))
    scored = columns.mapInArrow(_score(weights, stay, same), schema)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *carry)
