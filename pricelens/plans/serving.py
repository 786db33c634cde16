"""The stored tables that the price service reads, published together."""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans.catalog import latest_site_prices
from pricelens.plans.drops import brand_rankings, latest_valid_time, mart_price_drops, product_stats, trending_mart
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.tables import located, scrape_records

PUBLISHED = "published"
MARTS = ["mart_price_drops", "mart_trending", "mart_site_prices", "mart_product_stats", "mart_brand_rankings"]


def published_version(spark: SparkSession, target: str) -> str:
    """Folder of the version that readers see: the newest one whose tables were all written."""
    file_system, place = located(spark, f"{target}/{PUBLISHED}")
    return f"{target}/{max(f.getPath().getName() for f in file_system.listStatus(place))}"


def serving_mart(spark: SparkSession, target: str, mart: str) -> DataFrame:
    return spark.read.parquet(f"{published_version(spark, target)}/{mart}")


def refresh_serving_marts(raw: DataFrame, target: str, as_of: datetime | None = None) -> DataFrame:
    """Build the five tables in a new version folder under ``target``, then publish them in one step.

    An empty file named after the version publishes it.  If a table fails,
    that file is never made and readers keep the former version.  Returns
    each table's number of rows as read back.
    """
    spark = raw.sparkSession
    use_utc(spark)
    as_of = as_of or latest_valid_time(raw)
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    mart_price_drops(raw).write.parquet(f"{target}/{version}/{MARTS[0]}")
    drops = spark.read.parquet(f"{target}/{version}/{MARTS[0]}")
    tables = [trending_mart(drops, as_of), latest_site_prices(raw), product_stats(raw, as_of), brand_rankings(raw)]
    for mart, table in zip(MARTS[1:], tables, strict=True):
        table.write.parquet(f"{target}/{version}/{mart}")
    file_system, marker = located(spark, f"{target}/{PUBLISHED}/{version}")
    file_system.create(marker, False).close()
    rows = [(mart, spark.read.parquet(f"{target}/{version}/{mart}").count()) for mart in MARTS]
    return spark.createDataFrame(rows, "mart string, rows bigint")


def refresh_serving_marts_job(
    spark: SparkSession, base_dir: str, target: str | None = None, as_of: datetime | None = None,
) -> DataFrame:
    return refresh_serving_marts(scrape_records(spark, base_dir), target or new_work_dir(spark, "serving-marts"), as_of)
