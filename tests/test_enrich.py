"""User-agent labels, URL domains, country codes and event time parts."""

import re

import pytest
from pyspark.sql import functions as F

from clickstar.functions.timeparts import with_event_time
from clickstar.functions.urls import country_code, url_domain
from clickstar.functions.useragent import browser_family, device_type, os_family
from clickstar.operators.warehouse import enrich_batch
from helpers import event, messages, record

AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36", "Chrome", "Windows", "Desktop"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 Edg/120.0.0.0", "Edge", "Windows", "Desktop"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", "Firefox", "Linux", "Desktop"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Safari/605.1.15", "Safari", "Mac OS X", "Desktop"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS", "Mobile"),
    ("Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS", "Tablet"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Mobile Safari/537.36", "Chrome Mobile", "Android", "Mobile"),
    ("Mozilla/5.0 (Linux; Android 13; SM-X700) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36", "Chrome", "Android", "Tablet"),
    ("Mozilla/5.0 (Linux; Android 13; SM-S911B) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/23.0 Chrome/115.0.0.0 Mobile Safari/537.36", "Samsung Internet", "Android", "Mobile"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36 OPR/106.0.0.0", "Opera", "Windows", "Desktop"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/120.0 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS", "iOS", "Mobile"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Mobile/15E148 [FBAN/FBIOS;FBAV/440.0]", "Facebook", "iOS", "Mobile"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36", "Chrome", "Chrome OS", "Desktop"),
    ("Mozilla/5.0 (compatible; Googlebot/2.1; +http://www.google.com/bot.html)", "Other", "Other", "Desktop"),
    ("Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Mobile Safari/537.36 (compatible; SomeCrawler)", "Other", "Android", "Mobile"),
    ("python-requests/2.31.0", "Other", "Other", "Desktop"),
    ("???", "Other", "Other", "Desktop"),
    ("", "Other", "Other", "Desktop"),
    (None, "Unknown", "Unknown", "Unknown"),
]


def test_user_agent_rules(spark):
    df = spark.createDataFrame([(a,) for a, *_ in AGENTS], "ua string")
    got = df.select(browser_family(F.col("ua")), os_family(F.col("ua")), device_type(F.col("ua"))).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in AGENTS]


URLS = [
    ("https://www.shop.example.fr/a?b#c", "shop.example.fr", "FR"),
    ("https://www.shop.example.co.uk", "shop.example.co.uk", "UK"),
    ("https://WWW.Example.com/", "WWW.Example.com", "COM"),
    ("https://awww.example.com/", "aexample.com", "COM"),
    ("http://u@shop.example.fr:8080/a b", "u@shop.example.fr:8080", "FR:8080"),
    ("//cdn.example.net/x", "cdn.example.net", "NET"),
    ("http://192.0.2.7/", "192.0.2.7", "7"),
    ("https://example.com./", "example.com.", ""),
    ("http://localhost/", "localhost", None),
    ("example.com/x", "", None),
    ("direct", "", None),
    ("android-app://example.mail/", "example.mail", "MAIL"),
    ("http://[::1/x", None, None),
    ("http://[::1]:80/x", "[::1]:80", None),
    ("  \thttps://www.ex.de/\n", "ex.de", "DE"),
    ("", None, None),
    (None, None, None),
]


def test_url_domain_and_country(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URLS], "u string")
    got = df.select(url_domain(F.col("u")).alias("d")).select("d", country_code(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in URLS]


TIMES = [
    ("2024-01-05 03:04:05", 2024010503),
    ("2024-1-5 3:04:05", 2024010503),
    ("2024-03-31 02:30:00", 2024033102),
    ("2024-02-29 23:59:59", 2024022923),
    ("2024-02-30 00:00:00", None),
    ("2024-01-05 24:00:00", None),
    ("2024-01-05 03:60:00", None),
    ("2024-01-05 03:04:60", None),
    ("2024-01-05T03:04:05", None),
    ("2024-01-05 03:04:05.123", None),
    ("2024-01-05 03:04:05\n", None),
    (" 2024-01-05 03:04:05", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/St_Johns"])
def test_time_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in TIMES], "local_time string")
        got = [r["date_key"] for r in with_event_time(df).collect()]
        assert got == [k for _, k in TIMES]
        gap = with_event_time(spark.createDataFrame([("2024-03-31 02:30:00",)], "local_time string")).collect()[0]
        assert str(gap["event_ts"]) == "2024-03-31 02:30:00" and gap["event_hour"] == 2
        assert str(gap["event_date"]) == "2024-03-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_date_key_overflow_is_null_alone(spark):
    row = with_event_time(spark.createDataFrame([("2148-01-01 00:00:00",)], "local_time string")).collect()[0]
    assert row["date_key"] is None and row["event_ts"] is not None and row["event_hour"] == 0


def test_generated_code_is_small_enough_to_be_compiled(spark):
    """The JVM only interprets methods of more than 8,000 bytes."""
    batch = enrich_batch(messages(spark, [record(event("a", "ip1", "de", "p1"))]))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", batch._jdf.queryExecution().explainString(mode))
    assert sizes and max(map(int, sizes)) <= 8000
