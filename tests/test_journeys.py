"""Products seen together, session paths and returning devices against plain Python on built views."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

from clickstar.operators.journeys import also_viewed_products, device_retention_by_week, referrer_conversion_paths
from clickstar.operators.load_history import load_latency_by_batch
from clickstar.operators.wide_views import COLUMNS, wide_views
from clickstar.schemas import MESSAGE_ORDER, STAR_SCHEMAS

SCHEMA = "id string, device_id string, event_ts timestamp_ntz, referrer_domain string, " + ", ".join(f"{c} {'long' if c == 'time_stamp' else 'string'}" for c in MESSAGE_ORDER)
START = datetime(2025, 11, 3, 9, 0)


def build_views(rng):
    """Made-up views with ties, NULLs, one very long session and devices that return after weeks."""
    rows = []

    def add(device, ts, product, referrer=None, collection=None, url=None):
        order = {"time_stamp": rng.choice([None, 1, 2]), "current_url": url, "product_id": product, "collection": collection}
        rows.append({"id": f"v{len(rows):05d}", "device_id": device, "event_ts": ts, "referrer_domain": referrer, **{c: order.get(c) for c in MESSAGE_ORDER}})

    for n in range(60):
        ts = START + timedelta(days=rng.randrange(30))
        for _ in range(rng.randint(1, 9)):
            ts += timedelta(seconds=rng.choice([0, 0, 5, 1800, 1801]))
            add(f"d{n % 25}", ts, rng.choice([None, "", "1", "2", "3", "é"]), rng.choice([None, "", "a.example"]), rng.choice([None, "x", "X"]), rng.choice([None, "u"]))
    for n in range(90):
        add("robot", START + timedelta(seconds=20 * n), f"p{n % 70}", "a.example", "x")
    add(None, START, "1")
    add("d1", None, "1")
    return rows


def sessions_of(rows):
    last, out = {}, []
    key = lambda r: [(r[c] is None, r[c] or 0 if c == "time_stamp" else r[c] or "") for c in MESSAGE_ORDER]
    for r in sorted((r for r in rows if r["device_id"] and r["event_ts"]), key=lambda r: (r["device_id"], r["event_ts"], key(r), r["id"])):
        held = last.get(r["device_id"])
        if held is None or r["event_ts"] - held[-1]["event_ts"] > timedelta(minutes=30):
            held = last[r["device_id"]] = []
            out.append(held)
        held.append(r)
    return out


def test_journeys(spark):
    rows = build_views(random.Random(2))
    views = spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).persist()
    sessions = sessions_of(rows)

    together = Counter()
    for s in sessions:
        for a, b in combinations(sorted({r["product_id"] for r in s} - {None}), 2):
            together.update([(a, b), (b, a)])
    expected = set()
    for product in {a for a, _ in together}:
        best = sorted((-n, b) for (a, b), n in together.items() if a == product)[:10]
        expected |= {(product, b, -n, i + 1) for i, (n, b) in enumerate(best)}
    for block in (7, 200):
        assert {tuple(r) for r in also_viewed_products(views, block=block).collect()} == expected

    paths = Counter(tuple((r["referrer_domain"], r["collection"]) for r in s) for s in sessions)
    found = referrer_conversion_paths(views).collect()
    assert {tuple(tuple(step) for step in r.path): (r.sessions, r.views) for r in found} == {p: (n, n * len(p)) for p, n in paths.items()}
    assert len(found) == len(paths)

    weeks = {}
    for r in (r for s in sessions for r in s):
        day = r["event_ts"].date()
        weeks.setdefault(r["device_id"], set()).add(day - timedelta(days=day.weekday()))
    counts = Counter((min(w), (x - min(w)).days // 7) for w in weeks.values() for x in w)
    assert {(r.cohort_week, r.weeks_later): (r.devices, r.share) for r in device_retention_by_week(views).collect()} == {k: (n, n / counts[k[0], 0]) for k, n in counts.items()}
    views.unpersist()


def test_load_latency(spark):
    at = lambda s: START + timedelta(seconds=s)
    log = [("r", 0, "facts", at(10), at(12)), ("r", 0, "rejects", at(5), at(6.25)), ("r", 0, "rejects", at(90000), None), ("s", 0, "facts", at(86400 * 3), None)]
    fact = [(at(s),) for s in (0, 4, 5, 5, 6, 86400, 86400 * 3, 86400 * 3 - 1)] + [(None,)]
    out = load_latency_by_batch(
        spark.createDataFrame(log, "run_id string, batch_id long, phase string, started_at timestamp, finished_at timestamp"), spark.createDataFrame(fact, "ingested_at timestamp")
    ).collect()
    assert {tuple(r) for r in out} == {("r", 0, "facts", 2, 1, 2.0), ("r", 0, "rejects", 2, 2, 1.25), ("s", 0, "facts", 7, 1, None)}


def test_wide_views_keep_every_view(spark):
    def table(name, *rows):
        schema = STAR_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    star = {
        "fact_product_view": table("fact_product_view", {"view_id": "a", "product_key": 1, "location_key": 9, "date_key": 2025110309, "event_date": date(2025, 11, 3)}, {"view_id": "b", "store_key": 5}),
        "dim_product": table("dim_product", {"product_key": 1, "product_id": ""}),
        "dim_store": table("dim_store", {"store_key": 5, "store_id": " 12"}),
        "dim_location": table("dim_location", {"location_key": 8, "country_code": "DE"}),
        "dim_referrer": table("dim_referrer"), "dim_device": table("dim_device"),
        "dim_date": table("dim_date", {"date_key": 2025110309, "year": 2025, "month": 11, "day": 3, "hour": 9}),
    }
    out = {r.view_id: r.asDict() for r in wide_views(star).collect()}
    assert {k: v for k, v in out["a"].items() if v is not None} == {"view_id": "a", "event_date": date(2025, 11, 3), "product_id": "", "year": 2025, "month": 11, "day": 3, "hour": 9}
    assert {k: v for k, v in out["b"].items() if v is not None} == {"view_id": "b", "store_id": " 12"} and set(COLUMNS) <= set(out["b"])
