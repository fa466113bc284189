"""Score texts for toxicity with weak supervision.

Many voters, each a small lexicon or a pattern, vote on every document or stay silent. A generative label model
finds how often each voter is right from how votes agree over the whole table, and how far voters repeat each
other, so that correlated ones count less. Its posterior labels then train a linear classifier, which
can weigh words that no voter knows.

Lexicons hold words and word beginnings that set labelled toxic texts apart, next to a few common English insults.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.labels import is_held_out, training_labels
from clickstar.llm.sampling import bounded_sample
from clickstar.llm.scratch import Scratch
from clickstar.llm.text_hash import LOWER, NOT_LETTER, RangeHasher, shingle_sets, text_chunks, word_spans

#: Common English insults.
INSULTS = ("idiot", "stupid", "moron", "loser", "trash", "scum", "clown", "pathetic", "disgusting", "worthless", "dumb", "jerk")
#: Bytes of a word's beginning that count as features of their own, next to the whole word (0).
STEMS = (0, 4, 5, 6)
LEXICONS = 10
VOTERS = LEXICONS + 3


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its beginnings (one column per entry of STEMS), and each text's first word."""
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, NOT_LETTER)
    hasher = RangeHasher(data)
    columns = [hasher(start, np.minimum(end, start + stem) if stem else end) + np.uint64(stem) for stem in STEMS]
    return np.stack(columns, axis=1), first


def insult_hashes() -> dict[int, int]:
    """The insults' hashes, each with that of its first four bytes."""
    data = np.frombuffer(" ".join(INSULTS).encode(), dtype=np.uint8)
    return dict(word_features(data, np.array([0, data.size]))[0][:, :2].view(np.int64).tolist())


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest hash of a text's three-word shingles, which most near copies share."""
    for batch in batches:
        keys = [np.empty(0, dtype=np.int64)]
        for _, data, offsets in text_chunks(batch.column("text")):
            sets, first = shingle_sets(data, offsets, 3)
            keys.append(np.append(sets, np.uint64(0))[first[:-1]].view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(np.concatenate(keys))], names=["doc_id", "label", "copy"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature and batch: its first four bytes, the number of texts with it, and of toxic ones."""
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for at, data, offsets in text_chunks(batch.column("text")):
            features, first = word_features(data, offsets)
            text = np.repeat(np.repeat(np.arange(first.size - 1), np.diff(first)), len(STEMS))
            root = np.repeat(features[:, 1], len(STEMS))
            features = features.ravel()
            order = np.lexsort((text, features))
            features, text, root = features[order], text[order], root[order]
            new = np.ones(text.size, dtype=bool)
            new[1:] = (features[1:] != features[:-1]) | (text[1:] != text[:-1])
            found, place, index = np.unique(features[new], return_index=True, return_inverse=True)
            toxic = np.bincount(index, labels[at + text[new]], found.size)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(root[new][place].view(np.int64)), pa.array(np.bincount(index, minlength=found.size)), pa.array(toxic)], names=["feature", "root", "texts", "toxic"])


def _look_up(vocabulary: np.ndarray, lexicon_of: np.ndarray, same: list[str]):
    """Per text: which vocabulary entries it has, and its voters' votes as bits.

    After the lexicons come three patterns: two different lexicons agree, listed words stand within five words of
    each other, and they make up more than a hundredth of the text.
    """
    order = np.argsort(vocabulary)
    listed = vocabulary[order]
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[listed >> np.uint64(44)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, votes = [], []
            for _, data, offsets in text_chunks(batch.column("text")):
                features, first = word_features(data, offsets)
                word, column = np.nonzero(maybe[features >> np.uint64(44)])
                value = features[word, column]
                at = np.minimum(np.searchsorted(listed, value), max(0, listed.size - 1))
                known = listed[at] == value if listed.size else np.zeros(0, dtype=bool)
                word, entry = word[known], order[at[known]] if listed.size else at
                edges = np.searchsorted(word, first)
                for a, b, n in zip(edges, edges[1:], np.diff(first)):
                    lexicons = lexicon_of[entry[a:b]]
                    hits = np.unique(word[a:b][lexicons >= 0])
                    bits = {int(x) for x in lexicons if x >= 0}
                    extra = (len(bits) > 1, bool((np.diff(hits) <= 5).any()), 100 * hits.size > n)
                    entries.append(np.unique(entry[a:b]).tolist())
                    votes.append(sum(1 << x for x in bits) + sum(1 << (LEXICONS + k) for k, x in enumerate(extra) if x))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), pa.array(entries, pa.list_(pa.int32())), pa.array(votes, pa.int32())], names=[*same, "entries", "votes"])

    return run


def label_model(votes: np.ndarray, counts: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """The probability that a document is toxic, for each pattern of votes (patterns x voters, 0 or 1).

    Expectation maximisation over all documents: ``counts`` says how many have each pattern, ``share`` is the known
    share of toxic ones. A voter that stays silent tells nothing, but silence of all is a vote of its own. Evidence
    is divided by the number of voters that repeat it: those correlated by more than 0.3 within a class.
    """
    prior = float(np.clip(share, 1e-4, 0.5))
    silent = ~votes.any(axis=1)
    votes = np.column_stack([votes, silent])
    toxic, weight = np.where(silent, prior / 10, 0.9), np.ones(votes.shape[1])
    for k in range(rounds + 1):
        classes = (counts * (1 - toxic), counts * toxic)
        clean_rate, toxic_rate = (np.clip((own @ votes + 0.1) / (own.sum() + 1), 1e-6, 1 - 1e-6) for own in classes)
        if k == rounds:
            for own, rate in zip(classes, (clean_rate, toxic_rate)):
                together = ((votes - rate) * own[:, None]).T @ (votes - rate)
                spread = np.sqrt(np.diag(together)) + 1e-9
                weight = np.maximum(weight, (together / np.outer(spread, spread) > 0.3).sum(axis=1))
        evidence = votes * np.log(toxic_rate / clean_rate)
        toxic = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ (1 / weight), -30, 30)))
    return toxic


def fit_linear(entries: list[list[int]], target: np.ndarray, size: int, rounds: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a logistic regression on which entries a text has, the last one for every text (Adam)."""
    text = np.repeat(np.arange(len(entries)), [len(e) + 1 for e in entries])
    column = np.array([x for e in entries for x in (*e, size)], dtype=np.int64)
    theta, mean, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for k in range(1, rounds + 1):
        chance = 1 / (1 + np.exp(-np.clip(np.bincount(text, theta[column], len(entries)), -30, 30)))
        slope = np.bincount(column, (target - chance)[text], size + 1) / max(1, len(entries)) - penalty * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return theta


def _weigh(theta: np.ndarray, same: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("entries")
            text = np.repeat(np.arange(batch.num_rows), entries.value_lengths().to_numpy())
            total = theta[-1] + np.bincount(text, theta[entries.flatten().to_numpy()], batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in same), pa.array(1 / (1 + np.exp(-total)))], names=[*same, "score"])

    return run


def score_toxicity(
    documents: DataFrame, labels: DataFrame, max_training: int = 12_000, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from 0.7 on).

    Lexicons come from the ``toxic`` label of at most ``max_training`` documents, near copies counted once; a third
    of all ids is held out. They take every word that nearly only toxic documents hold, if a fiftieth of those do; words
    in a tenth of all these documents give the classifier something to weigh in clean ones.
    The label model counts the votes on all documents, and the classifier learns from its posteriors on at most
    ``max_training`` documents, labelled or not. Whole texts are read; a NULL or empty one scores like a text
    without any listed word. ``carry`` names further columns to keep.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "toxicity")
    same = ["doc_id", *carry]
    chosen = training_labels(labels, "toxic", max_training)
    texts = documents.select("doc_id", "text")
    copies = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(_copy_keys, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, label int, copy long")
    chosen = scratch.save(copies.groupBy("copy").agg(F.min(F.struct("doc_id", "label")).alias("one")).select("one.*"), "training")
    sample = texts.join(F.broadcast(chosen), "doc_id").select("label", "text")
    counted = sample.mapInArrow(_count, "feature long, root long, texts long, toxic double").groupBy("feature", "root").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    counted = scratch.save(counted, "features")
    n_texts, n_toxic, share = chosen.agg(F.count("label"), F.sum("label"), F.avg("label")).first()
    telling = counted.where(F.col("toxic") >= max(3, (n_toxic or 0) / 50)).where("toxic >= 0.98 * texts").orderBy(F.desc("toxic"), "feature")
    lexicon = insult_hashes() | {r.feature: r.root for r in telling.collect()}
    common = [r.feature for r in counted.where(F.col("texts") >= max(20, n_texts / 10)).where("toxic < texts / 2").orderBy(F.desc("texts"), "feature").collect()]
    vocabulary = np.array([*lexicon, *(f for f in common if f not in lexicon)], dtype=np.int64).view(np.uint64)
    lexicon_of = np.full(vocabulary.size, -1)
    lexicon_of[: len(lexicon)] = [root % LEXICONS for root in lexicon.values()]

    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in same)
    columns = documents.select(*dict.fromkeys(["text", *same]))
    seen = columns.mapInArrow(_look_up(vocabulary, lexicon_of, same), f"{schema}, entries array<int>, votes int")
    seen = scratch.save(seen, "votes")
    patterns = seen.groupBy("votes").count().collect()
    bits = np.array([[r.votes >> k & 1 for k in range(VOTERS)] for r in patterns], dtype=np.float64).reshape(-1, VOTERS)
    posterior = label_model(bits, np.array([r["count"] for r in patterns], dtype=np.float64), share or 0.0)
    posterior = {r.votes: p for r, p in zip(patterns, posterior)}
    learned = bounded_sample(seen.select("doc_id", "entries", "votes"), "doc_id", max_training, sum(r["count"] for r in patterns)).collect()
    theta = fit_linear([r.entries for r in learned], np.array([posterior[r.votes] for r in learned]), vocabulary.size)

    scored = seen.mapInArrow(_weigh(theta, same), f"{schema}, score double")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), *carry)
