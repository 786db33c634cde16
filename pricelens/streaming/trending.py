"""Sliding 24-hour windows (every hour) of price drops per product, as a stream.

Windows are aligned to whole UTC hours.  The aggregation keeps its state in
the checkpoint; with no watermark, late events still land in their
windows.  Each micro-batch rewrites the result table with the complete
current result, so a restart never counts an event twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.events import validate_price_events
from pricelens.session import new_work_dir, use_utc
from pricelens.streaming.common import run_to_completion, stream_table

WINDOW = "24 hours"
SLIDE = "1 hour"


def drop_windows(events: DataFrame, late_tolerance: str | None = None) -> DataFrame:
    """Per window and product: events, biggest drop and the price at it.

    Without ``late_tolerance`` every window stays open (late events always
    count, state grows with history); with it (e.g. '7 days') a watermark
    closes windows older than that and bounds the state.
    """
    v = validate_price_events(events).where("valid").where(F.col("discount") > 0)
    v = v.withColumn("scraped_at", F.col("scraped_at").cast("timestamp"))
    if late_tolerance:
        v = v.withWatermark("scraped_at", late_tolerance)
    w = F.window(F.col("scraped_at"), WINDOW, SLIDE)
    best = F.max(F.struct("discount", "scraped_at", "event_id", "price"))
    return v.groupBy(w.alias("w"), "canonical_product_id").agg(
        F.count(F.lit(1)).alias("events"), best.alias("_b"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "canonical_product_id",
             "events", F.col("_b.discount").alias("max_drop"), F.col("_b.price").alias("price_at_max"))


def run_trending(spark: SparkSession, base_dir: str, out_dir: str) -> str:
    use_utc(spark)
    events = stream_table(spark, base_dir, "price_events")
    target, ckpt = f"{out_dir}/windows", f"{out_dir}/_ckpt"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    q = (drop_windows(events).writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).queryName("trending").start())
    run_to_completion(q)
    return target


def trending_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(run_trending(spark, base_dir, new_work_dir(spark, "trending")))
