"""Builders of small topic-record tables for tests."""

import json
from datetime import datetime, timezone

from clickstar.schemas import MESSAGE_SCHEMA


def record(payload, partition=0, offset=0, ts=None, topic="views"):
    """One topic record; ``payload`` is a dict (serialised), str, bytes or None."""
    if isinstance(payload, dict):
        value = json.dumps(payload).encode("utf-8")
    elif isinstance(payload, str):
        value = payload.encode("utf-8")
    else:
        value = payload
    ts = ts or datetime(2025, 11, 1, 12, 0, tzinfo=timezone.utc)
    return (None, bytearray(value) if value is not None else None, topic, partition, offset, ts, 0)


def messages(spark, records):
    return spark.createDataFrame(records, MESSAGE_SCHEMA)


def event(id, ip=None, site=None, product=None, ts=1761998400, local_time="2025-11-01 13:00:00", **extra):
    """A made-up product-view event (invented values only)."""
    e = {
        "id": id,
        "time_stamp": ts,
        "ip": ip,
        "user_agent": "Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0",
        "store_id": "1",
        "local_time": local_time,
        "current_url": f"https://www.shop.example.{site}/p/1" if site else None,
        "referrer_url": "https://search.example/",
        "collection": "product_detail",
        "product_id": product,
        "api_version": "1.0",
    }
    e.update(extra)
    return e
