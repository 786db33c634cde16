"""Live feeds over the event stream: newest drops and newest events.

Streaming sorts are not supported, so each micro-batch merges its rows
with the feed kept so far and keeps the newest k (a bounded table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.events import drop_feed_rows, newest, recent_event_rows
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.tables import exists
from pricelens.streaming.common import run_to_completion, stream_table


def run_feed(spark: SparkSession, base_dir: str, out_dir: str, rows_of, k: int) -> str:
    use_utc(spark)
    events = stream_table(spark, base_dir, "price_events")
    state_dir = f"{out_dir}/feed"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = rows_of(batch)
        before = f"{state_dir}/v={batch_id - 1}"
        merged = spark.read.parquet(before).drop("rank").unionByName(incoming) if exists(spark, before) else incoming
        # Each batch writes a new version; a replayed batch rewrites the same version.
        newest(merged, k).write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")

    q = (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out_dir}/_ckpt")
         .trigger(availableNow=True).start())
    run_to_completion(q)
    return state_dir


def latest_feed(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest feed version (versions are folders v=<batch id>)."""
    versions = spark.read.parquet(state_dir)
    last = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == last).drop("v")


def live_drops_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    d = run_feed(spark, base_dir, new_work_dir(spark, "live-drops"), drop_feed_rows, k)
    return latest_feed(spark, d).select(
        "rank", "event_id", "canonical_product_id", "product_title", "site", "price_before", "price_after",
        "drop_pct", "received_at")


def recent_events_job(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    d = run_feed(spark, base_dir, new_work_dir(spark, "recent-events"), recent_event_rows, k)
    return latest_feed(spark, d).select(
        "rank", "event_id", "canonical_product_id", "site", "price", "is_price_drop", "received_at")
