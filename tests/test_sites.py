"""Silences of shop sites and countries of addresses, against plain loops over all rows."""

from datetime import datetime, timedelta, timezone
from itertools import groupby

from pyspark.sql import functions as F

from clickstar.functions.urls import country_code, url_domain
from clickstar.operators.decode import decode_messages
from clickstar.operators.sites import location_history, site_silences
from clickstar.schemas import STAR_SCHEMAS
from clickstar.sources.tables import read_messages, read_table
from helpers import event, messages, record

START = datetime(2025, 11, 1, tzinfo=timezone.utc)


def silences_by_loop(topic, minutes):
    decoded = decode_messages(topic, keep=("timestamp",)).where("id IS NOT NULL")
    seen = decoded.select(url_domain(F.col("current_url")).alias("site"), F.unix_micros("timestamp").alias("at")).where("site != ''").collect()
    end = topic.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    out = set()
    for site in {r.site for r in seen}:
        times = sorted(r.at for r in seen if r.site == site)
        for a, b in zip(times, times[1:] + [None]):
            if (end if b is None else b) - a > minutes * 60_000_000:
                out.add((site, a, b, ((end if b is None else b) - a) / 1e6))
    return out


def silences(df):
    found = df.select("page_domain", F.unix_micros("silent_from"), F.unix_micros("silent_to"), "seconds").collect()
    assert len(found) == len({tuple(r) for r in found})
    return {tuple(r) for r in found}


def test_silences(spark, sf0001):
    # Exactly an hour is no silence; a microsecond more is. Rejected messages only move the end of the topic.
    hour, tick = timedelta(hours=1), timedelta(microseconds=1)
    moments = [("de", START), ("de", START + hour), ("de", START + 2 * hour + tick), ("fr", START + hour), ("fr", START + hour), (None, START)]
    made = [record(event(str(i), site=site), offset=i, ts=at) for i, (site, at) in enumerate(moments)]
    small = messages(spark, made + [record("{broken", offset=9, ts=START + 3 * hour)])
    found = silences(site_silences(small))
    assert found == silences_by_loop(small, 60)
    assert {(site, to is None, seconds) for site, _, to, seconds in found} == {("shop.example.de", False, 3600.000001), ("shop.example.fr", True, 7200.0)}
    assert site_silences(messages(spark, [])).count() == 0

    topic = read_messages(spark, sf0001)
    for minutes in (7, 60, 1000):
        assert silences(site_silences(topic, minutes)) == silences_by_loop(topic, minutes)


def history_by_loop(fact):
    columns = ("ip_address", "time_stamp", "view_id")
    seen = fact.select(*columns, country_code(url_domain(F.col("current_url"))).alias("country")).dropna(subset=["ip_address", "time_stamp", "country"]).collect()
    out = []
    for ip, views in groupby(sorted(seen, key=lambda r: (r.ip_address, r.time_stamp, r.view_id.encode())), lambda r: r.ip_address):
        periods = [list(g) for _, g in groupby(views, lambda r: r.country)]
        starts = [p[0].time_stamp for p in periods] + [None]
        out += [(ip, i + 1, p[0].country, starts[i], starts[i + 1], len(p)) for i, p in enumerate(periods)]
    return sorted(out)


def test_location_history(spark, sf0001):
    def view(view_id, ip, at, site):
        row = {"view_id": view_id, "ip_address": ip, "time_stamp": at, "current_url": site and f"https://shop.example.{site}/"}
        return tuple(row.get(f.name) for f in STAR_SCHEMAS["fact_product_view"].fields)

    made = [
        view("a", "", 10, "de"), view("b", "", 3599, "de"), view("c", "", 3600, "de"), view("d", "", 9000, "fr"), view("f", "", 9000, "de"), view("e", "", 9000, "fr"),
        view("g", "", 99_999, "de"), view("h", "x", -5, "fr"), view("i", "x", 5, "it"), view("j", "x", None, "it"), view("k", None, 5, "it"), view("l", "y", 5, None),
    ]
    # A busy address that changes sites all the time, over many hours.
    made += [view(f"busy{i:05}", "busy", i * 37, ("de", "fr", "fr", "it")[i * i % 7 % 4]) for i in range(3000)]
    small = spark.createDataFrame(made, STAR_SCHEMAS["fact_product_view"])
    found = sorted(map(tuple, location_history(small).collect()))
    assert found == history_by_loop(small)
    assert [f[1:] for f in found if f[0] == ""] == [(1, "DE", 10, 9000, 3), (2, "FR", 9000, 9000, 2), (3, "DE", 9000, None, 2)]

    stored = read_table(spark, sf0001, "wh_view")
    assert sorted(map(tuple, location_history(stored).collect())) == history_by_loop(stored)
