"""Reports against their reference SQL on DuckDB, and the shape of their plans."""

import math
import os

import duckdb
import pytest

from clickstar.plans import jobs
from clickstar.plans import reports_sql as S

CASES = [
    ("total_events", S.TOTAL_EVENTS),
    ("top_products", S.TOP_PRODUCTS),
    ("top_countries", S.TOP_COUNTRIES),
    ("top_referrers", S.TOP_REFERRERS),
    ("top_stores_for_country", S.TOP_STORES_FOR_DE),
    ("product_views_by_hour", S.PRODUCT_103324_VIEWS_BY_HOUR),
    ("browser_os_views", S.BROWSER_OS_VIEWS),
    ("top_stores_all_countries", S.TOP_STORES_ALL_COUNTRIES),
    ("top_products_per_country", S.TOP_PRODUCTS_PER_COUNTRY),
    ("top_products_by_day", S.TOP_PRODUCTS_BY_DAY),
    ("top_referrers_per_country", S.TOP_REFERRERS_PER_COUNTRY),
    ("views_by_date_hour", S.VIEWS_BY_DATE_HOUR),
    ("views_by_country_hour", S.VIEWS_BY_COUNTRY_HOUR),
    ("views_by_country_day", S.VIEWS_BY_COUNTRY_DAY),
    ("views_by_collection", S.VIEWS_BY_COLLECTION),
    ("device_type_share_by_country", S.DEVICE_TYPE_SHARE_BY_COUNTRY),
    ("browser_os_device_cube", S.BROWSER_OS_DEVICE_CUBE),
    ("country_store_rollup", S.COUNTRY_STORE_ROLLUP),
    ("product_views_moving_24h", S.PRODUCT_VIEWS_MOVING_24H),
    ("product_daily_growth", S.PRODUCT_DAILY_GROWTH),
    ("product_views_by_hour_all", S.PRODUCT_VIEWS_BY_HOUR_ALL),
    ("offset_gap_audit", S.OFFSET_GAP_AUDIT),
]

TABLES = ["wh_view", "wh_product", "wh_store", "wh_location", "wh_device", "wh_referrer", "wh_date", "view_messages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    return con


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, duck, sf001, name, sql):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = duck.sql(sql)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert df.columns == rel.columns
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9)
            else:
                assert a == b


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_use_take_ordered_and_no_python(spark, sf001):
    for name in ["top_products", "top_countries", "browser_os_views"]:
        plan = _plan(getattr(jobs, f"{name}_job")(spark, sf001))
        assert "TakeOrderedAndProject" in plan
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = getattr(jobs, "top_products_job")(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_key:bigint>" in plan


def test_day_report_prunes_partitions(spark, sf0001):
    from datetime import date

    from clickstar.operators.warehouse import FACT, Warehouse, read_stored_star
    from clickstar.plans import reports as R

    wh = Warehouse.fresh(spark, "test")
    wh.import_tables(read_stored_star(spark, sf0001))
    fact = wh.read(FACT)
    day = date(2025, 9, 15)
    out = R.reports_for_day(fact, wh.read("dim_product"), wh.read("dim_location"), wh.read("dim_referrer"), day)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    total = [r for r in out.collect() if r["report"] == "total"][0]["views"]
    assert total == fact.where(fact.event_date == day).count()
    empty = R.reports_for_day(fact, wh.read("dim_product"), wh.read("dim_location"), wh.read("dim_referrer"), date(1999, 1, 1))
    assert [(r["report"], r["views"]) for r in empty.collect()] == [("total", 0)]
