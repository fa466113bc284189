"""Expiry of old views, and the filter that finds a batch's ids among all stored ones."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from clickstar.operators import retention
from clickstar.operators.compaction import compact_partitions
from clickstar.operators.membership import possible_members
from clickstar.operators.retention import expire_views, read_history, report_counts
from clickstar.operators.warehouse import FACT, StarLoader, Warehouse, read_stored_star
from clickstar.plans import reports as R
from helpers import event, messages, record


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_filter_keeps_every_member_and_few_others(spark):
    stored = spark.range(200_000).select(F.concat(F.lit("view-"), "id").alias("view_id"), "id")
    keys = spark.range(0, 4_000, 2).select(F.concat(F.lit("view-"), "id").alias("key"))
    keys = keys.unionByName(keys).unionByName(spark.createDataFrame([(None,), ("",)], "key STRING"))
    found = possible_members(stored, "view_id", keys, expected=4_000)
    assert found.columns == ["view_id", "id"]
    members = found.join(keys.distinct(), found.view_id == keys.key, "left_semi")
    assert members.count() == 2_000
    assert found.count() < 2_000 + 200_000 / 16
    assert possible_members(stored, "view_id", keys.limit(0), expected=0).count() == 0


def test_stored_ids_are_filtered_before_they_are_shuffled(spark, sf0001):
    stored = read_stored_star(spark, sf0001)[FACT].select("view_id")
    keys = stored.limit(10).withColumnRenamed("view_id", "key")
    plan = possible_members(stored, "view_id", keys, 10)._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[plan.index("BroadcastHashJoin"):]
    assert "Exchange hashpartitioning(view_id" not in above_scan


def test_reports_stay_the_same(spark, sf0001, monkeypatch):
    star = read_stored_star(spark, sf0001)
    warehouse = Warehouse.fresh(spark, "test")
    warehouse.import_tables(star)
    before, top = rows(report_counts(warehouse)), rows(R.top_products(star[FACT], star["dim_product"]))
    held = warehouse.read(FACT)
    total = held.count()

    # The first attempt stops before the switch: readers see nothing of it.
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", lambda *_: (_ for _ in ()).throw(OSError("failure made up for the test")))
        with pytest.raises(OSError):
            expire_views(warehouse, 30)
    assert warehouse.read(FACT).count() == total and read_history(warehouse)[1].isEmpty()

    assert expire_views(warehouse, 30)
    views, counts = read_history(warehouse)
    expired = counts.where("report = 'total'").agg(F.sum("views")).first()[0]
    assert 0 < expired < total and views.count() == total - expired
    days = views.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    assert (days[1].date() - days[0].date()).days <= 30
    assert rows(report_counts(warehouse)) == before
    assert held.count() == total
    products = report_counts(warehouse).where("report = 'products'").groupBy("label1").agg(F.sum("views").alias("views"))
    best = products.orderBy(F.desc("views"), "label1").limit(10)
    assert [(r[0], r[1]) for r in best.collect()] == sorted(((t[0], t[1]) for t in top), key=lambda t: (-t[1], t[0]))

    assert not expire_views(warehouse, 30)
    compact_partitions(warehouse)
    assert expire_views(warehouse, 10)
    assert rows(report_counts(warehouse)) == before
    assert warehouse.view_ids().distinct().count() == total


def test_expired_views_are_not_stored_again(spark):
    warehouse = Warehouse.fresh(spark, "test")
    assert not expire_views(warehouse_with_tables(warehouse))
    old = messages(spark, [record(event("a", "i", "de", "p")), record(event("b", None, None, None, local_time="n/a"), offset=1)])
    StarLoader(warehouse).load(old, 1, datetime(2025, 9, 1, tzinfo=timezone.utc))
    new = messages(spark, [record(event("c", "i", "de", "p"), offset=2)])
    StarLoader(warehouse).load(new, 2, datetime(2025, 10, 1, 23, 59, tzinfo=timezone.utc))
    assert not expire_views(warehouse, 30)
    assert expire_views(warehouse, 29)
    again = StarLoader(warehouse).load(old, 3)
    assert (again.counts["already_stored"], again.counts["added"]) == (2, 0)
    assert [r.view_id for r in warehouse.read(FACT).collect()] == ["c"]
    totals = read_history(warehouse)[1].where("report = 'total'")
    assert sorted((str(r.event_date), r.views) for r in totals.collect()) == [("2025-11-01", 1), ("None", 1)]


def warehouse_with_tables(warehouse):
    warehouse.ensure_tables()
    return warehouse


def test_a_read_only_layer_is_refused(spark, sf0001):
    with pytest.raises(ValueError):
        retention.expire_views(Warehouse.fresh(spark, "test", {FACT: f"{sf0001}/wh_view.parquet"}))
