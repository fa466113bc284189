"""Repair the structure of conversations with the cheapest edits, by a Viterbi search that runs in parallel.

A repaired conversation is empty, or an optional system message and then pairs of a user and an assistant message.
Going backwards, each message has a vector of costs: the cheapest way to finish from every state. Only differences
within a vector decide what to do, and vectors that differ by a constant only are few. They are numbered here, so one
step back is a look into a table.

Long runs of messages are cut into chunks that all start at once, from a speculative vector. Where the vector that a
chunk hands on is not the one that the next had assumed, that one runs again, but only until it meets its earlier run:
from there on, both differ by a constant. Tasks cannot wait for each other, so the conversation that crosses a task's
edge is run from every vector, and a small table says which run was right. Forwards along the stitched vectors, the
first cheapest edit in ASCII order is taken at each step, in chunks again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.scratch import Scratch

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACES = " \t\n\x0b\f\r"
#: States: nothing yet, after a system message, after a user message, after an assistant message.
STATES = 4
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: What an inserted or renamed message must be in each state.
DUE = "uuau"
#: Inserts that finish a conversation from each state.
ENDINGS = ("", "II", "I", "")
FINAL_COSTS = tuple(INSERT * len(e) for e in ENDINGS)
#: Kinds of messages: twice the place of the role's initial here, plus one if truncated; or one to delete.
INITIALS = "sua-"
UNUSABLE = 2 * len(INITIALS)


def _options(kind: int, costs: tuple[int, ...], state: int) -> Iterator[tuple[int, str, int]]:
    """(cost to the end, edits, next state) of every way to deal with a message, inserts before it included."""
    spent, edits = 0, ""
    for _ in range(3):
        yield spent + DELETE + costs[state], edits + "D", state
        due = AFTER[DUE[state]][state]
        if kind != UNUSABLE:
            fault = TRUNCATED * (kind % 2)
            kept = AFTER.get(INITIALS[kind // 2], (None,) * STATES)[state]
            if kept is not None:
                yield spent + fault + costs[kept], edits + "K", kept
            yield spent + fault + REROLE + costs[due], edits + "R", due
        spent, edits, state = spent + INSERT, edits + "I", due


class Steps:
    """Tables over all kinds of messages and all cost vectors that can follow one; vector 0 ends a conversation."""

    def __init__(self):
        vectors, self.back, best = [FINAL_COSTS], [], []
        for costs in vectors:
            self.back.append([])
            for kind in range(UNUSABLE + 1):
                options = [min(_options(kind, costs, s)) for s in range(STATES)]
                least = min(o[0] for o in options)
                before = tuple(o[0] - least for o in options)
                if before not in vectors:
                    vectors.append(before)
                self.back[-1].append(vectors.index(before))
                best.append(options)
        self.vectors = len(vectors)
        #: [kind, vector after the message] -> vector before it.
        self.back = np.array(self.back).T
        #: [vector after the message * kinds + kind, state] -> next state, edits.
        self.next = np.array([[o[2] for o in options] for options in best])
        self.edits = np.array([[o[1] for o in options] for options in best], dtype=object)


STEPS = Steps()


def follow(table: np.ndarray, symbols: np.ndarray, restarts: np.ndarray, chunk: int = 64) -> np.ndarray:
    """The state before each symbol, where ``table[symbol, state]`` is the next one and a restart of 0 or more sets it anew."""
    chunks = -(-symbols.size // chunk)
    symbols, restarts = (np.pad(x, (0, chunks * chunk - x.size)).reshape(chunks, chunk) for x in (symbols, restarts))
    before = np.full((chunks, chunk), -1)
    assumed, handed_on = np.zeros(chunks, dtype=np.int64), np.zeros(chunks, dtype=np.int64)
    wrong = np.arange(chunks)
    while wrong.size:
        running, state = wrong, assumed[wrong]
        for i in range(chunk):
            state = np.where(restarts[running, i] >= 0, restarts[running, i], state)
            apart = before[running, i] != state
            running, state = running[apart], state[apart]
            before[running, i] = state
            state = table[symbols[running, i], state]
        handed_on[running] = state
        wrong = np.flatnonzero(assumed[1:] != handed_on[:-1]) + 1
        assumed[wrong] = handed_on[wrong - 1]
    return before.ravel()[: chunks * chunk]


def _solve(kinds: np.ndarray, first: np.ndarray, last: np.ndarray, right: int, state: int) -> tuple[np.ndarray, np.ndarray]:
    """Per message its row in the tables of edits and the state before it; ``right`` is the vector after the last message."""
    n = kinds.size
    restarts = np.where(last, 0, -1)
    restarts[-1] = right
    after = follow(STEPS.back, kinds[::-1], restarts[::-1])[:n][::-1]
    rows = after * (UNUSABLE + 1) + kinds
    restarts = np.where(first, 0, -1)
    restarts[0] = state
    return rows, follow(STEPS.next, rows, restarts)[:n]


def _in_order(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The messages of a stretch in order, and where conversations start and end in it."""
    table = table.sort_by("place").combine_chunks()
    of = pc.dictionary_encode(table.column("conv_id").chunk(0), null_encoding="encode").indices.to_numpy()
    change = of[1:] != of[:-1]
    return table, np.concatenate([[True], change]), np.concatenate([change, [True]])


def _edges(table: pa.Table) -> pa.Table:
    """What a stretch hands to its neighbours, for every vector and state that they can hand to it."""
    table, first, last = _in_order(table)
    kinds, ids = table.column("kind").to_numpy(), table.column("conv_id")
    head, tail = int(np.flatnonzero(last)[0]) + 1, int(np.flatnonzero(first)[-1])
    whole, left, exits = tail == 0, [], []
    for vector in range(STEPS.vectors):
        rows, _ = _solve(kinds[:head], first[:head], last[:head], vector if whole else 0, 0)
        left.append(int(STEPS.back[kinds[0], rows[0] // (UNUSABLE + 1)]))
        for state in range(STATES):
            rows, states = _solve(kinds[tail:], first[tail:], last[tail:], vector, state if whole else 0)
            exits.append(int(STEPS.next[rows[-1], states[-1]]))
    row = {"stretch": table.column("stretch")[:1], "first_id": ids[:1], "last_id": ids[-1:], "back": pa.array([left], pa.list_(pa.int32())), "exits": pa.array([exits], pa.list_(pa.int32()))}
    return pa.table(row)


def _stitch(edges: list) -> dict[int, tuple[int, int, bool]]:
    """Per stretch: the vector after it, the state before it, and whether its last conversation ends there."""
    edges = sorted(edges, key=lambda e: e.stretch)
    right, ends, state, out = 0, [True] * len(edges), 0, {}
    vectors = [0] * len(edges)
    for k in range(len(edges) - 2, -1, -1):
        right = edges[k + 1].back[vectors[k + 1]]
        ends[k] = edges[k].last_id != edges[k + 1].first_id
        vectors[k] = 0 if ends[k] else right
    for k, edge in enumerate(edges):
        out[edge.stretch] = (vectors[k], state, ends[k])
        state = 0 if ends[k] else edge.exits[vectors[k] * STATES + state]
    return out


def _decide(stitched: dict[int, tuple[int, int, bool]]):
    """Per message: its edits, and for each the initial of the role that stands there afterwards."""

    def run(table: pa.Table) -> pa.Table:
        table, first, last = _in_order(table)
        right, state, ends = stitched[table.column("stretch")[0].as_py()]
        rows, states = _solve(table.column("kind").to_numpy(), first, last, right, state)
        edits = STEPS.edits[rows, states]
        last[-1] = ends
        edits[last] += np.array(ENDINGS, dtype=object)[STEPS.next[rows[last], states[last]]]
        return pa.table({"_row": table.column("_row"), "place": table.column("place"), "edits": pa.array(edits, pa.string()), "state": pa.array(states.astype(np.int32))})

    return run


def _kind(role: Column, fault: Column) -> Column:
    initial = F.instr(F.lit(INITIALS[:-1]), F.substring(role, 1, 1))
    place = F.when((role == "") | (initial == 0), len(INITIALS) - 1).otherwise(initial - 1)
    return F.when(fault.isin("blank", "duplicate"), UNUSABLE).otherwise(2 * place + F.when(fault == "truncated", 1).otherwise(0)).cast("int")


def plan_repairs(conversations: DataFrame, stretch_bits: int = 20) -> DataFrame:
    """Per message: conv_id, place, role, text, fault, edits and state.

    Messages are taken by turn, those without one first, and messages of one turn as the table has them; ``place``
    grows in this order. The fault is the first that holds: ``blank`` (nothing but white space), ``duplicate`` (role
    and text were seen earlier in the conversation), ``truncated`` (does not end in ``.``, ``!`` or ``?``), else NULL.
    Roles go by their first letter. Edits are K (keep, 0), R (give it the role that is due, 3), D (delete, 4; the only
    choice for blank and duplicate ones) and I (insert an empty user or assistant message, 3); a truncated message
    that stays adds 3. They are the cheapest for the whole conversation and, of equally cheap ones, the first in ASCII
    order. Inserts stand before the message; those at the end of a conversation follow its last one. ``state``
    counts up from 0: nothing before, system, user or assistant message before.

    A NULL role or text counts as empty, and messages with a NULL conv_id are one conversation. The search sees
    ``2**stretch_bits`` messages at a time, without their texts; the driver gets one row for each such stretch.
    """
    scratch = Scratch(conversations.sparkSession, "conversation-repair")
    blank = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = scratch.save_numbered(conversations.select("conv_id", "turn", *blank))
    firsts = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min(F.struct("turn", "_row")).alias("first")).select("first._row", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    ending = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    marked = rows.select("_row", "conv_id", "turn", "role", ending.alias("ending")).join(firsts, "_row", "left")
    fault = F.when(F.col("new").isNull() & ~F.col("ending").eqNullSafe("blank"), "duplicate").otherwise(F.col("ending"))
    marked = marked.withColumn("fault", fault).select("_row", "conv_id", "turn", "fault", _kind(F.col("role"), F.col("fault")).alias("kind"))
    order = ["conv_id", "turn", "_row"]
    placed = marked.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = scratch.save(placed.withColumn("stretch", F.shiftright("place", stretch_bits)), "placed")

    narrow = placed.select("_row", "conv_id", "place", "stretch", "kind").groupBy("stretch")
    kind = placed.schema["conv_id"].dataType.simpleString()
    edges = narrow.applyInArrow(_edges, f"stretch long, first_id {kind}, last_id {kind}, back array<int>, exits array<int>").collect()
    decided = narrow.applyInArrow(_decide(_stitch(edges)), "_row long, place long, edits string, state int")
    faults = placed.select("_row", "fault")
    return rows.join(decided.join(faults, "_row"), "_row").select("conv_id", "place", "role", "text", "fault", "edits", "state")


def _repaired(message: dict) -> list[tuple[str, str]]:
    """(role, text) of what stands in a message's place."""
    out, state = [], message["state"]
    for edit in message["edits"]:
        if edit != "D":
            due = DUE[state]
            role = message["role"] if edit == "K" else {"u": "user", "a": "assistant"}[due]
            out.append((role, "" if edit == "I" else message["text"]))
            state = AFTER[role[0]][state]
    return out


def repaired_messages(plan: DataFrame) -> DataFrame:
    """The messages after the repairs: conv_id, place, part (orders what stands in one message's place), role and text."""
    kind = plan.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(m["conv_id"], m["place"], part, *new) for m in batch.to_pylist() for part, new in enumerate(_repaired(m))]
            names = ["conv_id", "place", "part", "role", "text"]
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.int32(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    return plan.mapInArrow(run, f"conv_id {kind}, place long, part int, role string, text string")


class _Report:
    """Running figures of one conversation, fed message by message."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = 0
        self.audit, self.initial, self.digest, self.joint = [], None, hashlib.sha256(), ""

    def add(self, message: dict) -> None:
        edits, fault, initial = message["edits"], message["fault"], message["role"][:1]
        if fault:
            self.faults[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.cost += INSERT * edits.count("I") + REROLE * edits.count("R") + DELETE * edits.count("D")
        self.cost += TRUNCATED * (fault == "truncated" and "D" not in edits)
        self.audit.append(edits)
        for role, text in _repaired(message):
            self.digest.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        return (*self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from messages in order; only one conversation's figures are held at a time."""
    names = ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types, done, current, report = None, [], None, None
    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 5, pa.string(), pa.string()]
        for message in batch.to_pylist():
            if report is None or message["conv_id"] != current:
                if report is not None:
                    done.append((current, *report.row()))
                current, report = message["conv_id"], _Report()
            report.add(message)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
            done = []
    if report is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((current, *report.row()), types)], names=names)


def repair_reports(plan: DataFrame) -> DataFrame:
    """Per conversation with messages: counts of each fault, ``illegal`` neighbours, cost, audit and repaired_sha256.

    Neighbours are legal if their roles' initials are su, ua or au. ``audit`` joins all edits, and the digest is that
    of the repaired conversation's ``role:text`` lines. Messages pass through one at a time, in order.
    """
    kind = plan.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return plan.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_reports, schema)


def turn_gaps(conversations: DataFrame) -> DataFrame:
    """Per conversation: how many turns are missing between its first and its last; 0 without any turn."""
    turn = F.col("turn")
    gaps = F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)
    return conversations.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"))
