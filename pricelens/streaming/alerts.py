"""Price-event alert stream.

events (stream) -> validate (rejects quarantined) -> subscribers' thresholds and
cooldown -> alerts, email queue and last-alert times appended per micro-batch.
A micro-batch starts from the last-alert times that the earlier ones wrote, so
the cooldown survives restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.plans.events import alert_rows, all_fired_alerts, email_queue_from, validate_price_events
from pricelens.session import new_work_dir, ship_package, use_utc
from pricelens.sources.tables import exists, read
from pricelens.streaming.common import run_to_completion, stream_table


def with_alert_times(watchlist: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The watchlist with each item's last alert time as it was before this micro-batch."""
    spark = watchlist.sparkSession
    if not exists(spark, path):
        return watchlist
    written = spark.read.schema("item_id long, last_alerted_at timestamp, batch long").parquet(path).where(F.col("batch") < batch_id)
    last = written.groupBy("item_id").agg(F.max("last_alerted_at").alias("_last"))
    return watchlist.join(last, "item_id", "left").withColumn("last_alerted_at", F.greatest("last_alerted_at", "_last")).drop("_last")


def run_price_event_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Run the alert stream over the events table until caught up; return the sink paths."""
    use_utc(spark)
    ship_package(spark)
    events = stream_table(spark, base_dir, "price_events")
    watchlist, prefs, users, sessions = [read(spark, base_dir, n) for n in
                                         ("watchlist", "user_prefs", "app_users", "user_sessions")]
    checked = validate_price_events(events)
    rejected = checked.where(~F.col("valid")).select("event_id", "received_at", "reason")
    paths = {k: f"{out_dir}/{k}" for k in ("alerts", "emails", "last_alert", "rejected", "_ckpt_alerts",
                                           "_ckpt_rejected")}
    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        timed = with_alert_times(watchlist, paths["last_alert"], batch_id)
        detail = all_fired_alerts(batch, timed, prefs, users).cache()
        # One folder per micro-batch, overwritten on replay: a restarted batch
        # replaces its own output and never duplicates it.
        alert_rows(detail).write.mode("overwrite").parquet(f"{paths['alerts']}/batch={batch_id}")
        email_queue_from(detail, sessions).write.mode("overwrite").parquet(f"{paths['emails']}/batch={batch_id}")
        detail.select("item_id", F.col("received_at").alias("last_alerted_at")) \
            .write.mode("overwrite").parquet(f"{paths['last_alert']}/batch={batch_id}")
        detail.unpersist()

    q1 = (events.writeStream.foreachBatch(write_alerts).outputMode("append")
          .option("checkpointLocation", paths["_ckpt_alerts"]).trigger(availableNow=True)
          .queryName("price_event_alerts").start())
    q2 = (rejected.writeStream.format("parquet").option("path", paths["rejected"])
          .option("checkpointLocation", paths["_ckpt_rejected"]).trigger(availableNow=True).start())
    run_to_completion(q1)
    run_to_completion(q2)
    return paths


ALERT_COLUMNS = ["item_id", "user_id", "event_id", "canonical_product_id", "product_title", "site",
                 "listing_url", "price_before", "price_after", "drop_pct", "currency", "alert_type", "triggered_at"]


def price_event_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream into a fresh folder under the checkpoint folder and read its alerts."""
    out = new_work_dir(spark, "price-event-alerts")
    paths = run_price_event_alerts(spark, base_dir, out)
    if not exists(spark, paths["alerts"]):
        return spark.createDataFrame([], alert_rows(spark.createDataFrame([], _detail_schema())).schema)
    return spark.read.parquet(paths["alerts"]).select(*ALERT_COLUMNS)


def _detail_schema():
    return T.StructType([
        T.StructField("item_id", T.LongType()), T.StructField("user_id", T.LongType()),
        T.StructField("event_id", T.LongType()), T.StructField("canonical_product_id", T.StringType()),
        T.StructField("event_title", T.StringType()), T.StructField("site", T.StringType()),
        T.StructField("listing_url", T.StringType()), T.StructField("price_original_usd", T.DoubleType()),
        T.StructField("price", T.DoubleType()), T.StructField("discount", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ])
