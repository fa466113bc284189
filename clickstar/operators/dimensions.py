"""The six dimensions described as data, and their per-load candidate members.

One description per dimension (table, key column, natural key, attributes)
lets a single loader insert members of all six.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.keys import natural_key_text, surrogate_key
from clickstar.functions.timeparts import date_parts_of_key
from clickstar.operators.dedup import first_per_key
from clickstar.schemas import STAR_SCHEMAS


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    natural: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in STAR_SCHEMAS[self.name].fields]

    def natural_text(self) -> Column:
        """The natural key as text; composite keys are joined by U+001F."""
        return natural_key_text(*[F.col(c) for c in self.natural])

    def key_expr(self) -> Column:
        if self.name == "dim_date":
            return F.col("date_key")
        return surrogate_key(self.natural_text())

    def with_keys(self, candidates: DataFrame) -> DataFrame:
        """Candidates with their surrogate key, in table column order."""
        out = candidates.withColumn(self.key, self.key_expr())
        schema = STAR_SCHEMAS[self.name]
        return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


DIM_DATE = Dimension("dim_date", "date_key", ("date_key",))
DIM_PRODUCT = Dimension("dim_product", "product_key", ("product_id",))
DIM_STORE = Dimension("dim_store", "store_key", ("store_id",))
DIM_LOCATION = Dimension("dim_location", "location_key", ("ip_address",))
DIM_DEVICE = Dimension("dim_device", "device_key", ("browser", "os", "device_type"))
DIM_REFERRER = Dimension("dim_referrer", "referrer_key", ("referrer_domain",))

DIMENSIONS = [DIM_DATE, DIM_PRODUCT, DIM_STORE, DIM_LOCATION, DIM_DEVICE, DIM_REFERRER]
BY_NAME = {d.name: d for d in DIMENSIONS}


def date_candidates(enriched: DataFrame) -> DataFrame:
    keys = enriched.where(F.col("date_key").isNotNull()).select("date_key").distinct()
    return keys.withColumns(date_parts_of_key(F.col("date_key")))


def product_candidates(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("product_id").isNotNull()).select("product_id").distinct()


def store_candidates(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("store_id").isNotNull()).select("store_id").distinct()


def referrer_candidates(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("referrer_domain").isNotNull()).select("referrer_domain").distinct()


def device_candidates(enriched: DataFrame) -> DataFrame:
    return enriched.select("browser", "os", "device_type").distinct()


def location_candidates(enriched: DataFrame) -> DataFrame:
    """One row per non-NULL ip with the page domain and country of its first message."""
    first = first_per_key(
        enriched.where(F.col("ip").isNotNull()), "ip", ["page_domain", "country_code"]
    )
    return first.select(
        F.col("ip").alias("ip_address"),
        "country_code",
        F.lit(None).cast("string").alias("country_name"),
        F.col("page_domain").alias("domain"),
    )


CANDIDATES = {
    "dim_date": date_candidates,
    "dim_product": product_candidates,
    "dim_store": store_candidates,
    "dim_location": location_candidates,
    "dim_device": device_candidates,
    "dim_referrer": referrer_candidates,
}


def candidates(enriched: DataFrame, name: str) -> DataFrame:
    """Candidate members of dimension ``name`` in one load, before merging."""
    return CANDIDATES[name](enriched)
