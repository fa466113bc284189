"""Reading the tables a job works on, by name, from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import MESSAGE_SCHEMA, STAR_SCHEMAS


# Exported star tables and the warehouse table whose declared schema they carry.
EXPORTED = {
    "wh_view": "fact_product_view",
    "wh_product": "dim_product",
    "wh_store": "dim_store",
    "wh_location": "dim_location",
    "wh_device": "dim_device",
    "wh_referrer": "dim_referrer",
    "wh_date": "dim_date",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table saved as ``<name>.parquet``; exported star tables are read with their declared schema."""
    reader = spark.read
    if name in EXPORTED:
        reader = reader.schema(STAR_SCHEMAS[EXPORTED[name]])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Decoding and enrichment are CPU-bound per row; a single large row group
    would otherwise run in one task. Scans of many files already have enough
    splits and are left alone, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records saved as ``view_messages.parquet``, with the declared record schema."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{folder.rstrip('/')}/view_messages.parquet")
    return spread(df)
