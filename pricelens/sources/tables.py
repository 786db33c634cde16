"""Parquet tables of the platform, one folder per deployment (``base_dir``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.session import new_work_dir

# Column order of the raw landing table, as exported by the loaders.
RAW_COLUMNS = [
    "name", "current_price", "price_before_discount", "discount", "stars",
    "availability", "product_url", "image_url", "features", "sizes",
    "scraped_at", "source", "store", "category", "_row_key",
    "_ingestion_run_id", "_staged_at", "ingested_at", "ingestion_method",
    "_loaded_at", "_export_run_id",
]
RAW_TIMESTAMPS = {"_staged_at", "ingested_at", "_loaded_at"}
RAW_SCHEMA = T.StructType([
    T.StructField(c, T.TimestampType() if c in RAW_TIMESTAMPS else T.StringType())
    for c in RAW_COLUMNS
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def scrape_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read(spark, base_dir, "scrape_records")


def located(spark: SparkSession, path: str):
    """The path's file system and the path in it, for local paths and any URI that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    file_system, place = located(spark, path)
    return file_system.exists(place)


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it, and the planner knows its real size when it picks a join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
