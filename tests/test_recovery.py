"""Messages saved from the quarantine, and stars merged into one."""

import json

from pyspark.sql import functions as F

from clickstar.operators.dimensions import DIM_DATE, DIMENSIONS
from clickstar.operators.merge import merge_star
from clickstar.operators.recovery import recover_rejects
from clickstar.operators.warehouse import FACT, StarLoader, Warehouse
from clickstar.operators.wide_views import named_members
from clickstar.schemas import STAR_TABLES
from helpers import event, messages, record


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def without_id(**more):
    made = event(None, "ip1", "de", "p1") | more
    return {k: v for k, v in made.items() if k != "id"}


def test_recovery(spark):
    wrapped = json.dumps([event("w", "ip9", "fr", "new product")])
    # Deliberately broken payloads and what should become of them.
    cases = [
        (json.dumps(event("a", "ip1", "de", "p1")), None),
        (f" \n{wrapped}\t", ("w", "added")),
        (json.dumps([event("w", "ip9", "fr", "p1", ts=1861998400)]), ("w", "repeat")),
        (json.dumps([event("a"), event("b")]), (None, "lost")),
        ("[]", (None, "lost")),
        ('[{"id":"x"}] and more', (None, "lost")),
        ('{"id":"x"', (None, "lost")),
        (None, (None, "lost")),
        (json.dumps(without_id(ID="a")), ("a", "known")),
        (json.dumps(without_id(ID='q"\\}', Id=None)), ('q"\\}', "added")),
        (json.dumps(without_id(ID="x", Id="x")), (None, "lost")),
        (json.dumps([{"iD": 12, "id": None}]) + "\n", ("12", "added")),
        (json.dumps(without_id(id_="x")), (None, "lost")),
        ("{}", (None, "lost")),
        (json.dumps([{"id": "right", "ID": "wrong"}]), ("right", "added")),
    ]
    wh = Warehouse.fresh(spark, "test")
    topic = messages(spark, [record(value, offset=i) for i, (value, _) in enumerate(cases)])
    StarLoader(wh).load(topic, 1)
    StarLoader(wh).load(topic, 1, run="second run")
    quarantine = rows(wh.read_rejects())
    expected = {i: found for i, (_, found) in enumerate(cases) if found}
    for _ in range(2):
        found = recover_rejects(wh).collect()
        assert {r.offset: (r.view_id, r.outcome) for r in found} == expected and len(found) == len(expected)
        assert {r.topic for r in found} == {"views"}
        assert sorted(r.view_id for r in wh.read(FACT).collect()) == sorted(["a", "w", 'q"\\}', "12", "right"])
        assert rows(wh.read_rejects()) == quarantine
    named = {r.view_id: (r.product_id, r.country_code) for r in named_members(wh.star()).collect()}
    assert named["w"] == ("new product", "FR") and named['q"\\}'] == ("p1", "DE")


def test_merge(spark):
    first = [record(event("a", "ip1", "de", "p1")), record(event("b", "ip2", "fr", "p2"), offset=1)]
    second = [
        record(event("b", "ip1", "it", "p3"), offset=2), record(event("c", "ip1", "it", "p3", local_time="2025-11-02 01:00:00"), offset=3), record(event("d", None, None, None), offset=4),
    ]
    ours, theirs, both = (Warehouse.fresh(spark, "test") for _ in range(3))
    StarLoader(ours).load(messages(spark, first), 1)
    StarLoader(theirs).load(messages(spark, second), 1)
    StarLoader(both).load(messages(spark, first), 1)
    StarLoader(both).load(messages(spark, second), 2)

    # The other star's keys are shuffled around so that they clash with ours.
    star = theirs.star()
    for dim in DIMENSIONS:
        if dim is not DIM_DATE:
            clashing = [r[0] for r in ours.read(dim.name).select(dim.key).collect()] + [1, 2, 3]
            old = [r[0] for r in star[dim.name].select(dim.key).collect()]
            new = F.create_map(*[F.lit(x) for pair in zip(old, clashing) for x in pair])
            star[dim.name], star[FACT] = (df.withColumn(dim.key, new[F.col(dim.key)]) for df in (star[dim.name], star[FACT]))
    for _ in range(2):
        merge_star(ours, star)
        for table in STAR_TABLES:
            assert rows(ours.read(table).drop("ingested_at")) == rows(both.read(table).drop("ingested_at")), table

    # A key without a member becomes NULL.
    merge_star(ours, star | {FACT: star[FACT].withColumns({"view_id": F.concat("view_id", F.lit("2")), "store_key": F.lit(77)})})
    assert [r.store_id for r in named_members(ours.star()).where("view_id = 'c2'").collect()] == [None]
    assert ours.read(FACT).where("view_id = 'c2' AND store_key IS NULL").count() == 1
