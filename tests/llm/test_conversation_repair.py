"""Conversation repair against a plain search over all edits. All messages are made up for the test."""

import hashlib
import random
from functools import lru_cache

import pytest

from clickstar.llm.conversation_repair import plan_repairs, repair_reports, repaired_messages, turn_gaps

SCHEMA = "conv_id long, turn long, role string, text string, place string"
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NAMES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\f\r"


def plain_repair(messages):
    """(faults, illegal, cost, audit, repaired lines) of one conversation's (role, text) in order."""
    seen, faults = set(), []
    for role, text in messages:
        bare = text.strip(SPACES)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))

    @lru_cache(None)
    def finish(i, state, inserts):
        options = []
        if i == len(messages):
            options += [(0, "", ())] if state in (0, 3) else []
        else:
            (role, text), fault = messages[i], faults[i]
            cost, audit, lines = finish(i + 1, state, 0)
            options.append((cost + 4, "D" + audit, lines))
            changes = [("K", role[:1], role, 0), ("R", "u", "user", 3), ("R", "a", "assistant", 3)] if fault in (None, "truncated") else []
            for edit, initial, name, price in changes:
                if (state, initial) in NEXT:
                    cost, audit, lines = finish(i + 1, NEXT[state, initial], 0)
                    options.append((cost + price + 3 * (fault == "truncated"), edit + audit, (f"{name}:{text}", *lines)))
        for initial in "ua" if inserts < 3 else "":
            if (state, initial) in NEXT:
                cost, audit, lines = finish(i, NEXT[state, initial], inserts + 1)
                options.append((cost + 3, "I" + audit, (f"{NAMES[initial]}:", *lines)))
        return min(options, default=(10**9, "", ()))

    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return faults, illegal, *finish(0, 0, 0)


@pytest.mark.parametrize("stretch_bits", [2, 20])
def test_matches_a_search_over_all_edits(spark, stretch_bits):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "cut off", " \t\n", "", "Fine. \n", "no end ,"]
    rows = [(c, t, rng.choice(["user", "user", "assistant", "assistant", "system", "tool"]), rng.choice(texts) + rng.choice(["", f"{rng.random()}."])) for c in range(60) for t in range(rng.randint(1, 12))]
    rows += [(100, t, "user", f"Again {t}.") for t in range(41)]  # never settles on one cost vector
    rows += [(101, None, "user", "First."), (101, 0, "assistant", None), (101, 0, None, "Ha."), (101, 7, "assistant", "x" * 300_000 + ".")]
    rows += [(None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    rows += [(102, 1, "user", "Same.")] * 5
    table = spark.createDataFrame([(*r, "theirs") for r in rows], SCHEMA).coalesce(1)
    plan = plan_repairs(table, stretch_bits).persist()
    out = {r.conv_id: r for r in repair_reports(plan).collect()}
    after = repaired_messages(plan).orderBy("place", "part").collect()
    assert set(out) == {r[0] for r in rows}
    for conv, r in out.items():
        own = sorted((row for row in rows if row[0] == conv), key=lambda row: (row[1] is not None, row[1] or 0))
        faults, illegal, cost, audit, lines = plain_repair([(role or "", text or "") for _, _, role, text in own])
        assert (r.audit, r.cost, r.illegal) == (audit, cost, illegal), conv
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [f"{m.role}:{m.text}" for m in after if m.conv_id == conv] == list(lines)
    plan.unpersist()


def test_empty_table_and_gaps(spark):
    assert repair_reports(plan_repairs(spark.createDataFrame([], SCHEMA))).collect() == []
    rows = [(1, 0, "user", "A.", ""), (1, 4, "user", "B.", ""), (1, 4, "user", "C.", ""), (1, None, "user", "D.", ""), (2, None, "user", "E.", "")]
    assert {r.conv_id: r.gaps for r in turn_gaps(spark.createDataFrame(rows, SCHEMA)).collect()} == {1: 3, 2: 0}
