"""The program to submit: load a topic into the star as a stream and keep the dashboard reports current.

    spark-submit clickstar/app.py --warehouse DIR --checkpoint DIR --topic-files DIR [--once]
    spark-submit clickstar/app.py --warehouse DIR --checkpoint DIR --bootstrap-servers HOST:PORT --topic NAME --client-properties FILE

Stopping it at any time is safe: started again with the same folders, it goes on where it was.
"""

from __future__ import annotations

import argparse
import logging
import time
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickstar.operators.warehouse import Warehouse, stored_star_paths
from clickstar.plans.reports import DEFAULT_COUNTRY, DEFAULT_PRODUCT
from clickstar.sources.topic import topic_files_stream, topic_stream
from clickstar.streaming.reports import TABLE, dashboard_reports, publish_reports
from clickstar.streaming.star import TRIGGER_INTERVAL, start_star_stream
from clickstar.streaming.view_counts import ViewCounts

log = logging.getLogger("clickstar")
PHASES = ["rejects", "dimensions", "facts", "reports"]


class PhaseLog:
    """Logs when each phase of a batch starts and ends."""

    def __init__(self):
        self._since = 0.0

    def start(self, phase: str, batch_id) -> None:
        self._since = time.monotonic()
        log.info("batch %s: %s started", batch_id, phase)

    def end(self, phase: str, batch_id) -> None:
        log.info("batch %s: %s finished after %.1f s", batch_id, phase, time.monotonic() - self._since)
        if phase != PHASES[-1]:
            self.start(PHASES[PHASES.index(phase) + 1], batch_id)


def start_app(
    source: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    available_now: bool = False,
    interval: str = TRIGGER_INTERVAL,
    country: str = DEFAULT_COUNTRY,
    product_id: str = DEFAULT_PRODUCT,
    on_phase: Callable[[str, str], None] | None = None,
) -> StreamingQuery:
    """Start the stream. After each micro-batch all seven reports match the star as it then stands.

    ``on_phase(name, batch_id)`` is called after each phase: rejects, dimensions, facts, reports.
    """
    warehouse.ensure_tables()
    counts, phases, published = ViewCounts(warehouse), PhaseLog(), []

    def refresh() -> None:
        counts.update()
        published.append(publish_reports(warehouse, dashboard_reports(warehouse.star(), country, product_id, counts.of)))
        while len(published) > 2:
            warehouse.drop_version(TABLE, published.pop(0))

    def end(phase: str, batch_id) -> None:
        phases.end(phase, batch_id)
        if on_phase is not None:
            on_phase(phase, str(batch_id))

    def before_batch(batch_id: int) -> datetime:
        phases.start(PHASES[0], batch_id)
        return counts.next_stamp()

    def after_batch(batch: DataFrame, batch_id: int) -> None:
        refresh()
        end("reports", batch_id)

    refresh()
    return start_star_stream(
        source, warehouse, checkpoint, available_now=available_now, interval=interval, on_phase=end, after_batch=after_batch, query_name="clickstar", stamp=before_batch
    )


def _client_options(path: str | None) -> dict[str, str]:
    """``name=value`` lines of a file that only the operator can read; nothing secret goes on the command line."""
    if path is None:
        return {}
    with open(path, encoding="utf-8") as lines:
        return dict(line.strip().split("=", 1) for line in lines if "=" in line and not line.startswith("#"))


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--warehouse", required=True, help="folder of the star and its reports")
    parser.add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic-files", help="folder of topic records saved as Parquet")
    source.add_argument("--bootstrap-servers", help="message brokers to subscribe to")
    parser.add_argument("--topic", help="name of the brokers' topic")
    parser.add_argument("--client-properties", help="file of name=value client options, such as credentials")
    parser.add_argument("--stored-star", help="folder of an exported star to build upon")
    parser.add_argument("--interval", default=TRIGGER_INTERVAL)
    parser.add_argument("--once", action="store_true", help="load what has arrived, then stop")
    parser.add_argument("--country", default=DEFAULT_COUNTRY)
    parser.add_argument("--product", default=DEFAULT_PRODUCT)
    options = parser.parse_args(arguments)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(message)s")

    spark = SparkSession.builder.appName("clickstar").getOrCreate()
    if options.topic_files:
        records = topic_files_stream(spark, options.topic_files)
    else:
        records = topic_stream(spark, options.bootstrap_servers, options.topic, _client_options(options.client_properties))
    warehouse = Warehouse(spark, options.warehouse, stored_star_paths(options.stored_star) if options.stored_star else None)
    query = start_app(records, warehouse, options.checkpoint, options.once, options.interval, options.country, options.product)
    query.awaitTermination()


if __name__ == "__main__":
    main()
