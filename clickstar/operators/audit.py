"""Audits of a stored star: integrity rules and personal-data leaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Primary key (first column) of each exported star table.
PRIMARY_KEYS = {
    "wh_view": "view_id",
    "wh_product": "product_key",
    "wh_store": "store_key",
    "wh_location": "location_key",
    "wh_device": "device_key",
    "wh_referrer": "referrer_key",
    "wh_date": "date_key",
}
NATURAL_KEYS = {
    "wh_product": ["product_id"],
    "wh_store": ["store_id"],
    "wh_location": ["ip_address"],
    "wh_device": ["browser", "os", "device_type"],
    "wh_referrer": ["referrer_domain"],
}
NOT_NULL = [
    ("wh_product", "product_id"),
    ("wh_store", "store_id"),
    ("wh_referrer", "referrer_domain"),
    ("wh_device", "browser"),
    ("wh_device", "os"),
    ("wh_device", "device_type"),
    ("wh_view", "ingested_at"),
]
FOREIGN_KEYS = [
    ("date_key", "wh_date"),
    ("product_key", "wh_product"),
    ("store_key", "wh_store"),
    ("location_key", "wh_location"),
    ("device_key", "wh_device"),
    ("referrer_key", "wh_referrer"),
]

# A value that looks like an e-mail address, matched anywhere in the text, ignoring case.
EMAIL_PATTERN = r"(?i)[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _rule(name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(name).alias("rule"), F.col("violations").cast("long"))


def _duplicate_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of non-NULL key values that occur more than once."""
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    nonnull = df.where(cond)
    dup = nonnull.groupBy(*cols).count().where(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("violations"))


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per rule with its violation count (every rule present, 0 when clean).

    Each table's not-null rules are counted in one aggregation. All six foreign
    keys are checked in one pass over the fact: a grouping-sets aggregation
    reduces it to one row per key value, and only those rows meet the dimensions.
    """
    parts = []
    not_null = {}
    for t, c in NOT_NULL:
        not_null.setdefault(t, []).append(c)
    for t, pk in PRIMARY_KEYS.items():
        rules = [(f"pk_not_null:{t}", pk)] + [(f"not_null:{t}.{c}", c) for c in not_null.get(t, [])]
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, (_, c) in enumerate(rules)])
        parts.append(
            counts.select(
                F.explode(
                    F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"n{i}").cast("long").alias("violations")) for i, (r, _) in enumerate(rules)])
                ).alias("r")
            ).select("r.*")
        )
        parts.append(_rule(f"pk_unique:{t}", _duplicate_keys(tables[t], [pk])))
    for t, cols in NATURAL_KEYS.items():
        parts.append(_rule(f"nk_unique:{t}", _duplicate_keys(tables[t], cols)))
    fact = tables["wh_view"]
    fk_cols = [c for c, _ in FOREIGN_KEYS]
    per_key = fact.groupingSets([[c] for c in fk_cols], *fk_cols).agg(
        F.grouping_id(*fk_cols).alias("_g"), F.count(F.lit(1)).alias("count")
    )
    for i, (col, dim) in enumerate(FOREIGN_KEYS):
        # Grouping id has a 0 bit for the one column grouped on in this set.
        gid = (1 << len(fk_cols)) - 1 - (1 << (len(fk_cols) - 1 - i))
        rows = per_key.where((F.col("_g") == gid) & F.col(col).isNotNull()).select(col, "count")
        keys = tables[dim].select(F.col(PRIMARY_KEYS[dim]).alias(col))
        missing = rows.join(keys, col, "left_anti")
        parts.append(_rule(f"fk:{col}", missing.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_leak_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per STRING column of every table, rows whose value contains an e-mail-like match."""
    parts = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).rlike(EMAIL_PATTERN)).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in cols])
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(t).alias("table_name"),
                "s.column_name",
                F.col("s.n").cast("long").alias("values_with_email"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
