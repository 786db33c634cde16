"""Inbox stream -> versioned cell store, one row key per record, idempotent.

Each message body is one scrape record.  Rejected messages go to a
quarantine folder with the reason.  Every accepted record becomes cells
(row_key, column_name, version_ts, value).  The keys that have arrived are
stored and published together with the cells, so redeliveries and a
micro-batch that runs again change nothing and the cells are never read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.ingest_keys import resolve_category, resolve_source, stream_row_key
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.files import field, parse_inbox, variant_text
from pricelens.sources.table_sets import TableSet
from pricelens.streaming.common import run_to_completion, stream_table

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("version_ts", T.TimestampType()), T.StructField("value", T.StringType()),
])
CELLS, ARRIVED = "cells", "arrived"
# A message can be delivered again within so many days of the last time, and can come as many days late.
REDELIVERY_DAYS = 30
# Keys without messages for longer than these calendar months are forgotten, so the keys to look through stay bounded.
REMEMBERED_MONTHS = 4


def message_cells(messages: DataFrame) -> DataFrame:
    """Every accepted message with its row key and its cells, a map of texts by column."""
    m = parse_inbox(messages).where(F.col("reason").isNull())
    d = F.col("doc")
    src = resolve_source(F.col("attr_source"), field(d, "source"), field(d, "store"), field(d, "product_url"))
    cat = resolve_category(F.col("attr_category"), field(d, "category"))
    def nonblank(name):
        v = field(d, name)
        return F.when(v != "", v)
    identity = F.coalesce(nonblank("product_url"), nonblank("image_url"), nonblank("name"), F.to_json(d))
    m = m.withColumn("_source", src).withColumn("_category", cat).withColumn(
        "row_key", stream_row_key(F.col("_source"), F.col("_category"), identity, field(d, "scraped_at"),
                                  F.col("received_at")))
    fields = F.transform_values(F.try_variant_get(d, "$", "map<string,variant>"), lambda _, v: variant_text(v))
    fields = F.map_filter(fields, lambda name, v: v.isNotNull() & ~name.isin("source", "category", "ingestion_method"))
    meta = F.create_map(F.lit("source"), F.col("_source"), F.lit("category"), F.col("_category"),
                        F.lit("ingestion_method"), F.lit("stream"))
    return m.select("row_key", "received_at", F.map_concat(fields, meta).alias("cells"))


def first_arrivals(messages: DataFrame, arrived: DataFrame | None = None) -> DataFrame:
    """The cells of each row key's earliest message, without keys that have ``arrived`` before.

    Of several messages at one time, each column's smallest value counts.
    """
    in_order = Window.partitionBy("row_key").orderBy("received_at")
    first = messages.withColumn("_place", F.rank().over(in_order)).where("_place = 1")
    if arrived is not None:
        first = first.join(arrived, "row_key", "left_anti")
    cells = first.select("row_key", F.col("received_at").alias("version_ts"), F.explode("cells").alias("column_name", "value"))
    return cells.groupBy("row_key", "column_name", "version_ts").agg(F.min("value").alias("value")).select(*CELL_SCHEMA.names)


def add_messages(store: TableSet, messages: DataFrame) -> None:
    """Add the cells of new row keys to the store, and remember the keys of all ``messages`` by month."""
    arrived = None
    months = sorted(store.tables[ARRIVED]["folders"])[-REMEMBERED_MONTHS:] if ARRIVED in store.tables else []
    if months:
        arrived = store.read(ARRIVED, months)
        newest = store.read(ARRIVED, months[-1:]).agg(F.max("received_at")).first()[0]
        messages = messages.where(F.col("received_at") > F.lit(newest - timedelta(days=REDELIVERY_DAYS)))
    store.append(CELLS, first_arrivals(messages, arrived))
    month = F.date_format("received_at", "yyyy-MM").alias("month")
    store.append(ARRIVED, messages.select("row_key", "received_at", month), "month", count=0)
    store.publish()


def run_inbox_ingest(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Bring the cell store and the rejects in ``out_dir`` up to date with the inbox; a restart goes on where it stopped."""
    use_utc(spark)
    paths = {k: f"{out_dir}/{k}" for k in ("cells", "rejected")}
    messages = stream_table(spark, base_dir, "inbox_messages")
    rejected = parse_inbox(messages).where(F.col("reason").isNotNull()).select("message_id", "received_at", "reason")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        add_messages(TableSet(spark, paths["cells"]), message_cells(batch))

    for name, writer in (("cell_store", messages.writeStream.foreachBatch(add_batch)),
                         ("rejected", rejected.writeStream.format("parquet").option("path", paths["rejected"]))):
        run_to_completion(writer.option("checkpointLocation", f"{out_dir}/_ckpt_{name}")
                          .trigger(availableNow=True).queryName(f"inbox_{name}").start())
    return paths


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    store = TableSet(spark, path)
    return store.read(CELLS) if CELLS in store.tables else spark.createDataFrame([], CELL_SCHEMA)


def inbox_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = run_inbox_ingest(spark, base_dir, new_work_dir(spark, "inbox-ingest"))
    return read_cells(spark, paths["cells"])
