"""The seven dashboard reports as small tables of the warehouse, so that a dashboard reads files, not a database.

All seven are written to a new folder, one part per report, and switched to in one step: readers find either the
old reports or the new ones, never a mixture or a gap.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickstar.operators.warehouse import FACT, Warehouse

from clickstar.plans import reports as R

TABLE = "dashboard_reports"
SCHEMA = "report STRING, label1 STRING, label2 STRING, views BIGINT, rank INT"
#: The group of ready-made counts that each report needs.
COUNTED_BY = {"total": "device", "products": "product", "countries": "store", "referrers": "referrer", "stores": "store", "hours": "product", "browsers": "device"}


def _ranked(df: DataFrame, label1, label2, order) -> DataFrame:
    return df.select(
        label1.cast("string").alias("label1"),
        label2.cast("string").alias("label2"),
        F.col("views").cast("long").alias("views"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
    )


def dashboard_reports(
    star: dict[str, DataFrame], country: str = R.DEFAULT_COUNTRY, product_id: str = R.DEFAULT_PRODUCT, counts: Callable[[str], DataFrame] | None = None
) -> DataFrame:
    """The seven reports in one shape: report, label1, label2, views, rank.

    ``counts`` gives ready-made counts by group; without it, the fact is counted.
    """
    fact = {name: counts(group) if counts else star[FACT] for name, group in COUNTED_BY.items()}
    none = F.lit(None)
    views_desc = F.col("views").desc()
    out = {
        "total": R.total_events(fact["total"]).select(
            none.cast("string").alias("label1"), none.cast("string").alias("label2"),
            F.col("total").alias("views"), F.lit(1).alias("rank"),
        ),
        "products": _ranked(R.top_products(fact["products"], star["dim_product"]), F.col("product_id"), none, [views_desc, F.col("product_id")]),
        "countries": _ranked(R.top_countries(fact["countries"], star["dim_location"]), F.col("country_code"), none, [views_desc, F.col("country_code")]),
        "referrers": _ranked(R.top_referrers(fact["referrers"], star["dim_referrer"]), F.col("referrer_domain"), none, [views_desc, F.col("referrer_domain")]),
        "stores": _ranked(
            R.top_stores_for_country(fact["stores"], star["dim_store"], star["dim_location"], country),
            F.col("store_id"), none, [views_desc, F.col("store_id")],
        ),
        "hours": _ranked(
            R.product_views_by_hour(fact["hours"], star["dim_product"], product_id),
            F.col("event_hour"), none, [F.col("event_hour").asc_nulls_last()],
        ),
        "browsers": _ranked(
            R.browser_os_views(fact["browsers"], star["dim_device"]), F.col("browser"), F.col("os"),
            [views_desc, F.col("browser"), F.col("os")],
        ),
    }
    parts = [df.select(F.lit(name).alias("report"), "label1", "label2", "views", F.col("rank").cast("int")) for name, df in out.items()]
    return reduce(DataFrame.unionByName, parts)


def publish_reports(warehouse: Warehouse, reports: DataFrame) -> str:
    """Make ``reports`` the current ones, one small table per report; returns their version."""
    return warehouse.replace(TABLE, reports.coalesce(1), partition_by=("report",))


def read_reports(warehouse: Warehouse) -> DataFrame:
    reports = warehouse.spark.read.schema(SCHEMA).parquet(warehouse.path(TABLE))
    return reports.select("report", "label1", "label2", "views", "rank")
