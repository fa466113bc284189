"""Analyses checked against brute-force Python on small built inputs (with odd rows)."""
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from clickstar.operators import audit, quality
from clickstar.operators.graph import connected_components
from helpers import event, messages, record


def _views(spark, rows):
    return spark.createDataFrame(rows, "device_id string, event_ts timestamp_ntz, product_id string")


def test_connected_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("e", "f"), ("f", "g"), ("g", "e"), ("m", "m")]
    edges += [(f"n{i}", f"n{i + 1}") for i in range(40)]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    want = {n: find(n) for a, b in edges for n in (a, b) if a != b}
    assert got == want


def test_device_ip_clusters(spark):
    # Made-up events: d1 and d2 share an address, d3 is linked to d2 through another one,
    # d4 only has an empty address, d5 has none.
    evs = [
        event("1", "10.0.0.1", "de", "p", device_id="d2"),
        event("2", "10.0.0.1", "de", "p", device_id="d1"),
        event("3", "10.0.0.2", "de", "p", device_id="d2"),
        event("4", "10.0.0.2", "de", "p", device_id="d3"),
        event("5", "", "de", "p", device_id="d4"),
        event("6", None, "de", "p", device_id="d5"),
        event("7", "10.0.0.9", "de", "p", device_id=""),
    ]
    msgs = messages(spark, [record(e, offset=i) for i, e in enumerate(evs)])
    got = {r["device_id"]: (r["cluster_id"], r["cluster_devices"]) for r in behaviour_clusters(msgs).collect()}
    assert got == {"d1": ("d1", 3), "d2": ("d1", 3), "d3": ("d1", 3), "d4": ("d4", 1), "d5": ("d5", 1)}


def behaviour_clusters(msgs):
    from clickstar.operators.graph import device_ip_clusters

    return device_ip_clusters(msgs)


def test_payload_field_quality_and_drift(spark):
    # Payloads made up for the test.
    payloads = [
        '{"id":"a","time_stamp":"5","ip":null,"utm_source":"x"}',
        '{"id":2,"time_stamp":17,"ID":"b","option":{"k":"v"}}',
        '{"show_recommendation":true,"option":[{"a":"1"}]}',
        "{broken",
        None,
        '{"id":"a"}] trailing }',
    ]
    msgs = messages(spark, [record(p, offset=i) for i, p in enumerate(payloads)])
    q = {r["field"]: tuple(r)[1:] for r in quality.payload_field_quality(msgs).collect()}
    assert len(q) == 16 and all(sum(v) == 3 for v in q.values())
    assert q["id"] == (1, 0, 0, 2)
    assert q["time_stamp"] == (1, 0, 1, 1)
    assert q["ip"] == (2, 1, 0, 0)
    assert q["option"] == (1, 0, 1, 1)
    assert q["show_recommendation"] == (2, 0, 0, 1)
    drift = {r["member"]: r["messages"] for r in quality.payload_schema_drift(msgs).collect()}
    assert drift == {"utm_source": 1, "ID": 1}


def test_offset_gap_audit(spark):
    recs = [record("{}", partition=0, offset=o) for o in (5, 6, 6, 9)] + [record("{}", partition=1, offset=0)]
    got = {r["partition"]: tuple(r)[2:] for r in quality.offset_gap_audit(messages(spark, recs)).collect()}
    assert got == {0: (5, 9, 4, 2, 1), 1: (0, 0, 1, 0, 0)}


def test_late_arrival_bands(spark):
    from datetime import timezone

    broker = datetime(2025, 11, 20, 12, 0, tzinfo=timezone.utc)
    lt = ["2025-11-20 12:30:00", "2025-11-19 12:00:01", "2025-11-19 12:00:00", "2025-11-13 12:00:00", "2025-10-21 12:00:00", "junk"]
    recs = [record(event(str(i), local_time=t), offset=i, ts=broker) for i, t in enumerate(lt)]
    got = sorted((r["band"], r["messages"]) for r in quality.late_arrivals(messages(spark, recs)).collect())
    assert got == sorted([("on_time", 2), ("late_1_7d", 1), ("late_7_30d", 1), ("late_30d_plus", 1), ("unknown", 1)])


def test_integrity_audit_finds_planted_violations(spark):
    mk = spark.createDataFrame
    tables = {
        "wh_view": mk([("v1", 1, 1, 1, 1, 1, 1), ("v1", 1, 9, None, 1, 1, 1), (None, 2, 1, 1, 1, 1, 1)],
                      "view_id string, date_key int, product_key bigint, store_key bigint, location_key bigint, device_key bigint, referrer_key bigint")
        .withColumn("ingested_at", F.when(F.col("view_id").isNull(), None).otherwise(F.current_timestamp())),
        "wh_product": mk([(1, "a"), (2, "a"), (2, None)], "product_key bigint, product_id string"),
        "wh_store": mk([(1, "s")], "store_key bigint, store_id string"),
        "wh_location": mk([(1, "ip")], "location_key bigint, ip_address string"),
        "wh_device": mk([(1, "b", "o", "t")], "device_key bigint, browser string, os string, device_type string"),
        "wh_referrer": mk([(1, "r")], "referrer_key bigint, referrer_domain string"),
        "wh_date": mk([(1,)], "date_key int"),
    }
    got = {r["rule"]: r["violations"] for r in audit.integrity_audit(tables).collect()}
    assert len(got) == 32
    assert got["pk_unique:wh_view"] == 1 and got["pk_not_null:wh_view"] == 1
    assert got["pk_unique:wh_product"] == 1 and got["nk_unique:wh_product"] == 1
    assert got["not_null:wh_product.product_id"] == 1 and got["not_null:wh_view.ingested_at"] == 1
    assert got["fk:product_key"] == 1 and got["fk:date_key"] == 1 and got["fk:store_key"] == 0
    assert sum(got.values()) == 8


def test_email_leak_audit(spark):
    # Made-up values; one looks like an address, one is near-miss text.
    t = spark.createDataFrame([("a", "see Jo.Do@Mail.Example now"), ("b", "user at mail dot example"), (None, None)], "k string, v string")
    got = {(r[0], r[1]): r[2] for r in audit.email_leak_audit({"t": t}).collect()}
    assert got == {("t", "k"): 0, ("t", "v"): 1}
