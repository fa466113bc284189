"""JDBC scan and idempotent write on an in-process Derby database, and partition compaction."""

import os
import uuid

import pytest

from pyspark.sql import functions as F

from clickstar.operators.compaction import compact_partitions
from clickstar.operators.warehouse import FACT, Warehouse, read_stored_star

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def _files(path):
    return sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(path.replace("file:", "")))


def test_compaction_keeps_rows_and_reduces_files(spark, sf0001, monkeypatch):
    wh = Warehouse.fresh(spark, "test")
    fact = read_stored_star(spark, sf0001)[FACT]
    wh.import_tables({FACT: fact})
    # Made-up extra files: append the same table again in many small pieces.
    wh.read(FACT).repartition(6).write.mode("append").partitionBy("event_date").parquet(wh.path(FACT))
    before_rows = _rows(wh.read(FACT))
    before_files = _files(wh.path(FACT))
    open_reader = wh.read(FACT)

    # A failure made up for the test, after the rewrite and before the switch.
    def stop(*_):
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", stop)
        with pytest.raises(RuntimeError, match="stopped midway"):
            compact_partitions(wh)
    assert _rows(wh.read(FACT)) == before_rows and _files(wh.path(FACT)) == before_files

    out = compact_partitions(wh)
    assert _rows(wh.read(FACT)) == _rows(open_reader) == before_rows
    assert _files(wh.path(FACT)) < before_files
    per_day = {r["event_date"]: r["rows"] for r in out.collect()}
    want = {r[0]: r[1] for r in wh.read(FACT).groupBy("event_date").count().collect()}
    assert per_day == want

    # Later appends and compactions go on from the new files.
    wh.append(FACT, fact.limit(5))
    compact_partitions(wh)
    assert wh.read(FACT).count() == len(before_rows) + 5
