"""Text operators against brute force. All texts are made up for the tests."""

import hashlib
import itertools
import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickstar.llm.line_quality import marginals, score_quality
from clickstar.llm.mixing import in_training_order, mix_sources, share_out
from clickstar.llm.near_duplicates import near_duplicates
from clickstar.llm.packing import hilbert_key, pack_sequences
from clickstar.llm.quoted_threads import build_threads
from clickstar.llm.repeats import remove_repeats
from clickstar.llm.scratch import Scratch
from clickstar.llm.sharding import assign_shards
from clickstar.llm.tokens import WordTokenizer, tokenizer_json
from clickstar.llm.toxicity import score_toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def documents(spark, texts, sources=("a", "b", None)):
    return spark.createDataFrame([(i, t, "en", sources[i % len(sources)], None) for i, t in texts], DOCUMENTS).coalesce(2)


def prose(rng, n):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ré", "sa"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture
def odd_texts():
    rng = random.Random(5)
    base = prose(rng, 300)
    words = base.split()
    near = [" ".join(w if rng.random() > 0.02 else "zz" for w in words) for _ in range(40)]
    return list(enumerate([None, "", " \n\t", "one", "one two", base, base, base.upper(), *near, *(prose(rng, rng.randint(1, 200)) for _ in range(40)), "ha " * 500]))


def test_removes_exactly_the_strings_that_occur_twice(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choices("abcé ", k=rng.randint(20, 90))) for _ in range(6)]
    texts = [rng.choice(parts)[rng.randint(0, 9) :] + "".join(rng.choices("abcdefgh", k=20)) + rng.choice(parts)[: rng.randint(15, 90)] for _ in range(60)]
    texts = list(enumerate([*texts, texts[3], None, "", "xy" * 60, "a" * 41]))
    length, places = 40, defaultdict(list)
    raw = [(t or "").encode() for _, t in texts]
    for i, b in enumerate(raw):
        for s in range(len(b) - length + 1):
            places[b[s : s + length]].append((i, s))
    gone = [bytearray(len(b)) for b in raw]
    for found in places.values():
        for i, s in found if len(found) > 1 else ():
            gone[i][s : s + length] = b"\1" * length
    out = {r.doc_id: r for r in remove_repeats(documents(spark, texts), length, gram=16).collect()}
    for i, (b, g) in enumerate(zip(raw, gone)):
        kept = bytes(x for x, y in zip(b, g) if not y)
        spans = sum(1 for j in range(len(g)) if g[j] and (j == 0 or not g[j - 1]))
        assert (out[i].n_bytes, out[i].n_removed, out[i].n_spans, out[i].kept_sha256) == (len(b), sum(g), spans, hashlib.sha256(kept).hexdigest())


def test_pipeline_cuts_repeated_passages_of_short_words(spark):
    rng = random.Random(8)
    words = [rng.choice("abcdefgh") + rng.choice(["", "o", "é"]) for _ in range(51)]
    own = [prose(rng, 70) for _ in range(6)]
    texts = [f"{own[0]} {' '.join(words)} {own[1]}", f"{own[2]}\n{' '.join(words)}\n{own[3]}", f"{own[4]} {' '.join(words[:49])} {own[5]}"]
    out = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_strings(spark, documents(spark, list(enumerate(texts))), "").collect()}
    assert out == {0: f"{own[0]}  {own[1]}", 1: f"{own[2]}\n\n{own[3]}", 2: texts[2]}


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    sets = {}
    for i, text in odd_texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    out = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, odd_texts)).collect()}
    assert out == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_mix_meets_targets_and_limits(spark, odd_texts):
    rows = in_training_order(mix_sources(documents(spark, odd_texts))).collect()
    assert len(rows) == len(odd_texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) <= 2 * own[0].source_size == 2 * sum(r["size"] for r in own)
        assert all(r.taken <= 2 * r["size"] and all(0 <= u.position <= 1 for u in r.uses) for r in own)
    assert share_out(9.0, [5.0, 2.0, 1.0], [3.0, 9.0, 9.0]) == [3.0, 4.0, 2.0]
    assert mix_sources(documents(spark, [])).count() == 0


def test_pipeline_puts_each_reading_at_its_own_position(spark, odd_texts):
    docs = documents(spark, odd_texts)
    uses = [(u.position, r.doc_id) for r in mix_sources(docs).collect() for u in r.uses if 2 * u.words >= r["size"]]
    assert [r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()] == [i for _, i in sorted(uses)]


def test_rows_keep_their_numbers_when_files_are_split_anew(spark, tmp_path, monkeypatch, odd_texts):
    documents(spark, odd_texts).repartition(8).write.parquet(str(tmp_path / "documents"))
    docs = spark.read.parquet(str(tmp_path / "documents"))
    jobs = [
        lambda: remove_repeats(docs, 40, gram=16, carry=("lang",)),
        lambda: near_duplicates(docs, carry=("text",)),
        lambda: mix_sources(docs, carry=("text",)),
    ]
    expected = [sorted(map(str, job().collect())) for job in jobs]
    save, sizes = Scratch.save, itertools.cycle(["1m", "128m", "9m"])

    def save_and_resplit(self, df, name):
        saved = save(self, df, name)
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return saved

    monkeypatch.setattr(Scratch, "save", save_and_resplit)
    try:
        assert [sorted(map(str, job().collect())) for job in jobs] == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_shards_fit_their_limit(spark, odd_texts):
    same = [(1000, "x" * 100)] * 30
    out = assign_shards(documents(spark, odd_texts + same), 1500).collect()
    assert len(out) == len(odd_texts) + 30
    sizes = defaultdict(list)
    for r in out:
        sizes[r.shard].append(r.n_bytes)
    assert all(sum(s) <= 1500 or len(s) == 1 for s in sizes.values())
    assert all(r.shard_bytes == sum(sizes[r.shard]) for r in out)


def test_packed_pieces_give_back_every_text(spark, odd_texts):
    pieces = pack_sequences(documents(spark, odd_texts), length=256).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_document[p.doc_id].append((p.start, p.ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in odd_texts:
        ids = np.frombuffer(b"".join(b for _, b in sorted(by_document[i])), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 256 or end.bit_count() == 1


def tokenizer_contents():
    """The default tokenizer, the same one without its normaliser, which then keeps case, and one that keeps white space."""
    default = json.loads(tokenizer_json())
    return [json.dumps(default), json.dumps(default | {"normalizer": None}), tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))]


@pytest.mark.parametrize("which", range(3))
def test_word_tokenizer_equals_whole_text(which):
    content = tokenizer_contents()[which]
    tokenizer, words = Tokenizer.from_str(content), WordTokenizer(content)
    tokenizer.encode_special_tokens = True
    for text in ("it's can't ''s İstanbul ΑΣ ß é", "a\x1cb\x85c d", "Hello World  hello World", "don't!!'sx 12345 <|endoftext|> a\x00b 😀"):
        assert np.frombuffer(words.ids(text), dtype=words.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_hilbert_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_key(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_marginals_of_one_and_two_lines():
    probable, pairs = marginals(np.array([0.3, 1.0, -2.0]), np.array([0, 1, 3]), np.array([0.5, 0.25]))
    odds = {(a, b): np.exp(a * 1.0 - 2.0 * b + (0.5, 0.25)[a] * (a == b)) for a in (0, 1) for b in (0, 1)}
    total = sum(odds.values())
    assert np.allclose(probable, [1 / (1 + np.exp(-0.3)), (odds[1, 0] + odds[1, 1]) / total, (odds[0, 1] + odds[1, 1]) / total])
    assert np.allclose(pairs, [odds[0, 0] / total, odds[1, 1] / total])


def test_quality_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(900):
        bad, rude = i % 5 == 0, i % 7 == 0
        text = prose(rng, 60) + "\n" + prose(rng, 60)
        text = " ".join(w + "&&&" for w in text.split()) if bad else text
        texts.append((i, text + (" idiot " + prose(rng, 5) + " scum" if rude else "")))
        labels.append((i, int(not bad), int(rude)))
    docs, known = documents(spark, [*texts, (5000, None), (5001, "")]), spark.createDataFrame(labels, LABELS)
    for scored, column in ((score_quality(docs, known), 1), (score_toxicity(docs, known), 2)):
        rows = {r.doc_id: r for r in scored.collect()}
        assert len(rows) == 902 and all(0 <= r.score <= 1 for r in rows.values())
        held = [r for r in rows.values() if r.held_out and r.doc_id < 900]
        assert sum(r.predicted == labels[r.doc_id][column] for r in held) > 0.97 * len(held)
        assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in rows.items())


def test_threads_follow_quotes(spark):
    mail = [
        ("a", 1, "Lunch today?"),
        ("b", 2, "Yes, at noon.\n> lunch  TODAY?"),
        ("c", 3, "> Yes, at noon.\n> > Lunch today?\nSee you."),
        ("d", 4, "Unrelated\n> words nobody wrote"),
        ("e", 5, None),
        ("f", 6, "Lunch today?"),
        ("f", 6, "Lunch today?"),
    ]
    out = build_threads(spark.createDataFrame(mail, "message_id string, sent long, text string")).collect()
    assert [(r.thread_id, r.depth, r.message_id, r.parent_id, r.text) for r in out] == [
        ("a", 0, "a", None, "Lunch today?"),
        ("a", 1, "b", "a", "Yes, at noon."),
        ("a", 2, "c", "b", "See you."),
        ("d", 0, "d", None, "Unrelated"),
        ("e", 0, "e", None, ""),
        ("f", 0, "f", None, "Lunch today?"),
    ]


def test_threads_follow_trimmed_and_deeper_quotes(spark):
    # Made-up mail.
    mail = [
        ("a", 1, "Hello all,\nthe boat leaves at nine.\n\nBring a coat\nand some bread."),
        ("b", 2, "I will be late.\nStart without me.\n> the boat leaves at nine."),
        ("c", 3, "Which one?\n> Bring a coat and some bread."),
        ("d", 4, "Why?\n> Start without me.\n> > the boat leaves at nine."),
        ("e", 5, "Too early!\n> > the boat leaves at nine."),
        ("f", None, "Too early!"),
        ("g", 6, "No.\n> Too early!"),
    ]
    out = build_threads(spark.createDataFrame(mail, "message_id string, sent long, text string")).collect()
    found = {r.message_id: (r.thread_id, r.parent_id) for r in out}
    assert found == {"a": ("a", None), "b": ("a", "a"), "c": ("a", "a"), "d": ("a", "b"), "e": ("a", "a"), "f": ("f", None), "g": ("a", "e")}
