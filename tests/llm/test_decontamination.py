"""Benchmark passages in documents against a plain scan."""

import random
import re

from clickstar.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS, ITEMS = "doc_id long, text string, items string, n_words string", "item_id long, text string, window string"


def words_of(text):
    return WORD.findall((text or "").translate(UPPER))


def plain_scan(documents, items, window=10):
    """(doc_id, words, hit words, item ids) per document."""
    cut = []
    for item, text in items:
        words = words_of(text)
        n = min(window, len(words))
        cut += [(item, words[i : i + n]) for i in range(len(words) - n + 1)] if words else []
    out = []
    for doc, text in documents:
        words, hit, ids = words_of(text), set(), set()
        for item, part in cut:
            for i in range(len(words) - len(part) + 1):
                if words[i : i + len(part)] == part:
                    hit.update(range(i, i + len(part)))
                    ids.add(str(item))
        out.append((doc, len(words), len(hit), sorted(ids)))
    return sorted(out)


def test_matches_a_plain_scan(spark):
    rng = random.Random(8)
    vocabulary = ["the", "of", "Ärger", "4", "ONE", "two", "xİ"]
    some = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, some(rng.randint(8, 30))) for i in range(20)] + [(20, "rare; word"), (21, "..."), (22, None), (23, ""), (24, "solo"), (25, items_text := some(12)), (26, items_text), (26, items_text), (3, "other text of item three with a few more words in it")]
    documents = [(i, some(rng.randint(0, 60))) for i in range(40)]
    documents += [(100 + i, f"{some(5)}, {text}\n{some(4)} ({text})") for i, (_, text) in enumerate(items) if text]
    documents += [(200, None), (201, ""), (202, " .. "), (203, "a RARE -- Word"), (203, "a RARE -- Word"), (204, "rare"), (205, "filler " * 30_000 + items_text), (206, items_text)]
    out = find_contamination(spark.createDataFrame([(*d, None, "theirs") for d in documents], DOCUMENTS), spark.createDataFrame([(*i, None) for i in items], ITEMS)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in out) == plain_scan(documents, items)
    assert all(r.contaminated == (r.n_hit > 0) for r in out)
    texts = dict(documents)
    for r in out:
        for o in r.occurrences:
            assert " ".join(words_of(texts[r.doc_id])[o.start : o.start + o.length]) == o.window


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "some words", None, None)], DOCUMENTS), spark.createDataFrame([(1, "some words", None)], ITEMS)
    assert find_contamination(documents.limit(0), items).collect() == []
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_contamination(documents, items.limit(0)).collect()] == [(2, 0, [])]
    assert [(r.n_hit, r["items"]) for r in find_contamination(documents, items).collect()] == [(2, ["1"])]
