"""Streams over files: equal to batch loads, resumable after failures, monitors equal to whole-table counts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from clickstar.operators.warehouse import  Warehouse, read_stored_star
from clickstar.schemas import EVENT_FIELDS
from clickstar.sources.event_files import decode_lines, event_files_stream, read_event_files, write_event_lines
from clickstar.sources.tables import read_messages
from clickstar.streaming.monitors import  WindowedViewCounter
from helpers import event, messages, record


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="clickstar-stream-"), name)


def _topic_files(spark, sf, files):
    folder = _folder("topic")
    read_messages(spark, sf).repartitionByRange(files, "timestamp", "partition", "offset").write.parquet(folder)
    return folder


def _seeded(spark, sf):
    wh = Warehouse.fresh(spark, "test")
    wh.import_tables(read_stored_star(spark, sf))
    return wh


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_event_files_round_trip(spark, sf0001):
    folder = _folder("events")
    values = read_messages(spark, sf0001).where("value is not null").select("value")
    write_event_lines(values.repartition(3), folder)
    from clickstar.operators.decode import decode_messages

    want = _rows(decode_messages(values, keep=()).select(*[F.to_json(F.struct(*EVENT_FIELDS)).alias("j")]))
    assert _rows(read_event_files(spark, folder).select(F.to_json(F.struct(*EVENT_FIELDS)).alias("j"))) == want
    out = _folder("landed")
    q = (
        event_files_stream(spark, folder, max_files_per_trigger=1)
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", _folder("cp"))
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert _rows(spark.read.parquet(out).select(F.to_json(F.struct(*EVENT_FIELDS)).alias("j"))) == want


def test_decode_lines_empty_line_is_all_null(spark):
    row = decode_lines(spark.createDataFrame([("",)], "value string")).collect()[0]
    assert all(v is None for v in row)


def test_windows_close_once_behind_the_watermark(spark):
    counter = WindowedViewCounter(spark, _folder("windows"), spark.createDataFrame([("stored",)], "view_id string"))

    def arrive(batch_id, *views):
        counter(messages(spark, [record(event(i, site="de", local_time=f"2025-11-03 {t}"), offset=n) for n, (i, t) in enumerate(views)]), batch_id)
        return {r.window_start.hour: r.views for r in counter.finished().collect()}, {r.window_start.hour: r.views for r in counter.result().collect()}

    assert arrive(0, ("a", "09:10:00"), ("b", "09:50:00"), ("c", "11:30:00"), ("stored", "09:00:00")) == ({}, {9: 2, 11: 1})
    # The watermark still stands at 09:30, so a late view counts; a repeated id does not.
    for _ in range(2):  # the batch is replayed
        assert arrive(1, ("d", "09:05:00"), ("a", "09:10:00"), ("e", "12:00:00")) == ({9: 3}, {9: 3, 11: 1, 12: 1})
    assert arrive(2, ("too late", "09:59:59"), ("f", "11:00:00")) == ({9: 3}, {9: 3, 11: 2, 12: 1})
    assert arrive(3) == ({9: 3}, {9: 3, 11: 2, 12: 1})
    assert arrive(4, ("g", "23:00:00")) == ({9: 3, 11: 2, 12: 1}, {9: 3, 11: 2, 12: 1, 23: 1})
