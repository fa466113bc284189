"""Repairs of stored rows on a small built star."""

from datetime import date, datetime

import pytest

from clickstar.operators import rewrites
from clickstar.operators.rewrites import backfill_countries, repair_date_keys
from clickstar.operators.warehouse import FACT, Warehouse
from clickstar.schemas import STAR_SCHEMAS


def table(spark, name, *rows):
    schema = STAR_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def view(view_id, date_key, event_ts, **more):
    return {"view_id": view_id, "date_key": date_key, "event_ts": event_ts, "event_date": event_ts and event_ts.date(), "ingested_at": datetime(2025, 12, 1), **more}


def facts(warehouse):
    return {r.view_id: r.asDict() for r in warehouse.read(FACT).collect()}


def test_date_keys(spark, monkeypatch):
    views = [
        view("right", 2025110309, datetime(2025, 11, 3, 9, 59), current_url="u"),
        view("wrong", 2025110308, datetime(2025, 11, 4, 10, 0), product_key=7),
        view("same day", 2025110411, datetime(2025, 11, 4, 11, 0)),
        view("no time", 2025110309, None),
        view("far", 5, datetime(9999, 1, 1)),
    ]
    warehouse = Warehouse.fresh(spark, "test")
    warehouse.import_tables({FACT: table(spark, FACT, *views), "dim_date": table(spark, "dim_date", {"date_key": 2025110309, "hour": 1})})
    before = facts(warehouse)

    # The first attempt stops between moving new files in and old ones out.
    move, moves = rewrites._Files.move, []

    def stop_half_way(self, source, target):
        if "/old/" in target and not moves:
            moves.append(source)
            raise OSError("failure made up for the test")
        move(self, source, target)

    monkeypatch.setattr(rewrites._Files, "move", stop_half_way)
    with pytest.raises(OSError):
        repair_date_keys(warehouse)
    assert {r.date_key for r in warehouse.read("dim_date").collect()} == {2025110309, 2025110410, 2025110411}
    warehouse.append(FACT, table(spark, FACT, view("meanwhile", 2025110410, datetime(2025, 11, 4, 10, 30))))
    repair_date_keys(warehouse)

    expected = {"right": 2025110309, "wrong": 2025110410, "same day": 2025110411, "no time": None, "far": None}
    after = facts(warehouse)
    assert warehouse.read(FACT).count() == 6 and after.pop("meanwhile")["event_date"] == date(2025, 11, 4)
    assert after == {k: v | {"date_key": expected[k]} for k, v in before.items()}
    assert [tuple(r) for r in warehouse.read("dim_date").orderBy("date_key").collect()] == [(2025110309, None, None, None, 1), (2025110410, 2025, 11, 4, 10), (2025110411, 2025, 11, 4, 11)]
    assert repair_date_keys(warehouse) == 0


def test_country_backfill(spark):
    def seen(view_id, key, time_stamp, url):
        return view(view_id, None, datetime(2025, 11, 3), location_key=key, time_stamp=time_stamp, current_url=url)

    warehouse = Warehouse.fresh(spark, "test")
    views = [
        seen("c", 1, None, "https://www.shop.example.fr/"), seen("b", 1, 5, "https://shop.example.de/x"), seen("a", 1, 5, "localhost"), seen("d", 1, 5, "https://shop.example.it/"),
        seen("e", 2, 1, "https://shop.example.fr/"), seen("f", 3, 1, None),
    ]
    locations = [{"location_key": 1, "domain": "old"}, {"location_key": 2, "country_code": "ES", "domain": "es"}, {"location_key": 3, "ip_address": "i"}, {"location_key": 4}]
    warehouse.import_tables({FACT: table(spark, FACT, *views), "dim_location": table(spark, "dim_location", *locations)})
    for _ in range(2):
        held = warehouse.read("dim_location")
        backfill_countries(warehouse)
        out = {r.location_key: (r.ip_address, r.domain, r.country_code) for r in warehouse.read("dim_location").collect()}
        assert out == {1: (None, "shop.example.de", "DE"), 2: (None, "es", "ES"), 3: ("i", None, None), 4: (None, None, None)}
        assert held.count() == 4


def test_a_read_only_layer_is_refused(spark, sf0001):
    from clickstar.operators.warehouse import stored_star_paths

    warehouse = Warehouse.fresh(spark, "test", stored_star_paths(sf0001))
    for repair in (repair_date_keys, backfill_countries):
        with pytest.raises(ValueError):
            repair(warehouse)
