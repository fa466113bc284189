"""The idempotent star loader: first write wins, replays add nothing, collisions fail."""

import pytest
from pyspark.sql import functions as F

from clickstar.operators.warehouse import FACT, StarLoader, SurrogateKeyCollision, Warehouse
from clickstar.plans import reports as R
from helpers import event, messages, record


def _counts(wh):
    return {t: wh.read(t).count() for t in ["dim_date", "dim_product", "dim_store", "dim_location", "dim_device", "dim_referrer", FACT]}


def test_batches_replay_and_first_write_wins(spark):
    wh = Warehouse.fresh(spark, "test")
    loader = StarLoader(wh)
    b1 = [event("a", "ip1", "de", "p1"), event("b", "ip2", "fr", "p1")]
    loader.load(messages(spark, [record(e, offset=i) for i, e in enumerate(b1)]), batch_id=1)
    c = _counts(wh)
    assert c[FACT] == 2 and c["dim_location"] == 2 and c["dim_product"] == 1

    # Made-up second batch: a repeated id with another product, a new id on a known
    # address but another site, and one broken payload.
    b2 = [
        record(event("a", "ip1", "de", "p2"), offset=2),
        record(event("c", "ip1", "fr", "p1"), offset=3),
        record("{broken", offset=4),
    ]
    r2 = loader.load(messages(spark, b2), batch_id=2)
    assert r2.counts == {"input": 3, "malformed": 1, "missing_id": 0, "accepted": 2, "already_stored": 1, "added": 1, "repeats": 0}
    fact = {r["view_id"]: r for r in wh.read(FACT).collect()}
    products = {r["product_key"]: r["product_id"] for r in wh.read("dim_product").collect()}
    assert products[fact["a"]["product_key"]] == "p1"
    assert len(products) == 2
    countries = {r["country_code"]: r["views"] for r in R.country_views(wh.read(FACT), wh.read("dim_location")).collect()}
    assert countries == {"DE": 2, "FR": 1}

    before = _counts(wh)
    loader.load(messages(spark, b2), batch_id=2)
    assert _counts(wh) == before
    rejects = wh.read_rejects().where(F.col("batch_id") == "2").collect()
    assert [(r["offset"], r["reason"]) for r in rejects] == [(4, "malformed_json")]

    loader.load(messages(spark, []), batch_id=3)
    assert _counts(wh) == before

    b4 = [event("d", None, "it", None, ts=1730462400, local_time="2024-11-01 13:00:00")]
    loader.load(messages(spark, [record(e, offset=9) for e in b4]), batch_id=4)
    c = _counts(wh)
    assert c[FACT] == 4 and c["dim_date"] == before["dim_date"] + 1
    top = [(r["product_id"], r["views"]) for r in R.top_products(wh.read(FACT), wh.read("dim_product")).collect()]
    assert top == [("p1", 3)]


def test_first_message_order_within_batch(spark):
    wh = Warehouse.fresh(spark, "test")
    # Same id three times: the earliest time_stamp wins; NULL time_stamp sorts last.
    rows = [
        record(event("x", "ip9", "de", "late", ts=200), offset=0),
        record(event("x", "ip9", "de", "none", ts=None), offset=1),
        record(event("x", "ip9", "de", "early", ts=100), offset=2),
    ]
    StarLoader(wh).load(messages(spark, rows), batch_id=1)
    fact = wh.read(FACT).collect()
    assert len(fact) == 1 and fact[0]["time_stamp"] == 100


def test_taken_surrogate_key_fails_the_load(spark):
    from clickstar.functions.keys import surrogate_key

    wh = Warehouse.fresh(spark, "test")
    wh.ensure_tables()
    key = spark.range(1).select(surrogate_key(F.lit("p-new")).alias("k")).collect()[0]["k"]
    spark.createDataFrame([(key, "p-other")], "product_key bigint, product_id string").write.mode("append").parquet(
        wh.path("dim_product")
    )
    with pytest.raises(SurrogateKeyCollision):
        StarLoader(wh).load(messages(spark, [record(event("z", "ip", "de", "p-new"))]), batch_id=1)
    assert wh.read(FACT).count() == 0


def test_runs_keep_their_own_rejects_and_log(spark):
    wh = Warehouse.fresh(spark, "test")
    # Made-up broken payloads; both runs number their batches from 0.
    first = messages(spark, [record("{one", offset=1), record(event("a", "ip1", "de", "p1"), offset=2)])
    second = messages(spark, [record("{two", offset=3)])
    StarLoader(wh).load(first, batch_id=0, run="a/1")
    StarLoader(wh).load(second, batch_id=0, run="b")
    for _ in range(2):
        assert {(r["run"], r["offset"]) for r in wh.read_rejects().collect()} == {("a/1", 1), ("b", 3)}
        assert {(r["run"], r["added"]) for r in wh.read_load_log().collect()} == {("a/1", 1), ("b", 0)}
        StarLoader(wh).load(first, batch_id=0, run="a/1")
