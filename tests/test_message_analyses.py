"""Analyses of all accepted messages against plain loops over the same rows."""

from collections import Counter

import pytest
from clickstar.operators.warehouse import read_stored_star
from clickstar.plans import jobs
from clickstar.schemas import MESSAGE_ORDER


def in_order(row):
    """Message order: each column ascending, NULLs last, text by code point."""
    return [(row[c] is None, 0 if row[c] is None else row[c]) for c in MESSAGE_ORDER]


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_load_changes_nothing(spark, sf0001):
    for r in jobs.star_reload_check_job(spark, sf0001).collect():
        assert r.rows_before == r.rows_after > 0 and r.duplicate_keys == 0, r


def test_hours_of_a_product_that_exists(spark, sf0001):
    star = read_stored_star(spark, sf0001)
    views = star["fact_product_view"].join(star["dim_product"], "product_key").select("product_id", "event_hour").collect()
    product = Counter(r.product_id for r in views).most_common(1)[0][0]
    hours = Counter(r.event_hour for r in views if r.product_id == product)
    result = jobs.product_views_by_hour_job(spark, sf0001, product).collect()
    assert {r.event_hour: r.views for r in result} == hours and len(result) == len(hours) > 1
