"""Event pipeline: stream results equal batch results; cooldown equals a sequential walk."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pricelens.session import checkpoint_dir, new_work_dir
from pricelens.sources.tables import read
from pricelens.streaming import  inbox


def tables(spark, base, *names):
    return [read(spark, base, n) for n in names]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_inbox_ingest_is_idempotent_and_keeps_first_arrival(spark, odd):
    folder = new_work_dir(spark, "inbox-test")
    first = rows(inbox.read_cells(spark, inbox.run_inbox_ingest(spark, odd, folder)["cells"]))
    # The restarted stream finds no new message; a message sent again is known from the stream's state.
    assert rows(inbox.read_cells(spark, inbox.run_inbox_ingest(spark, odd, folder)["cells"])) == first
    assert len({(rk, col) for rk, col, _, _ in first}) == len(first)
    keys = {}
    for row_key, _col, ts, _ in first:
        keys.setdefault(row_key, set()).add(ts)
    assert all(len(v) == 1 for v in keys.values())
    # every accepted message's first arrival is what is stored
    msgs = read(spark, odd, "inbox_messages").toPandas()
    ok = []
    for r in msgs.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(body, dict):
            ok.append(r.received_at)
    assert min(ok).to_pydatetime() == min(ts for ts_set in keys.values() for ts in ts_set)


def test_messages_sent_again_later_change_nothing(spark, odd, tmp_path):
    inbox_folder = tmp_path / "tables" / "inbox_messages.parquet"
    messages = read(spark, odd, "inbox_messages")
    messages.where("message_id % 3 > 0").coalesce(1).write.parquet(str(inbox_folder))
    out = new_work_dir(spark, "inbox-test")
    first = rows(inbox.read_cells(spark, inbox.run_inbox_ingest(spark, str(tmp_path / "tables"), out)["cells"]))
    later = F.col("received_at") + F.expr("interval 2 days")
    messages.withColumn("received_at", later).coalesce(1).write.mode("append").parquet(str(inbox_folder))
    both = rows(inbox.read_cells(spark, inbox.run_inbox_ingest(spark, str(tmp_path / "tables"), out)["cells"]))
    assert set(first) < set(both) and len({r[:2] for r in both}) == len(both)


def inbox_messages(spark, *messages):
    """Made-up messages of (day received, record); each record's scrape time is the same, so its URL makes the row key."""
    data = [(i, datetime(2026, 1, 1) + timedelta(days=day), None, None, json.dumps({"scraped_at": "2026-01-01T00:00:00", **record}))
            for i, (day, record) in enumerate(messages)]
    return inbox.message_cells(spark.createDataFrame(
        data, "message_id long, received_at timestamp, attr_source string, attr_category string, body string"))


def test_first_arrivals_take_the_earliest_message_without_python_workers(spark):
    got = inbox.first_arrivals(inbox_messages(
        spark, (2, {"product_url": "u", "name": "late", "stars": "5"}), (1, {"product_url": "u", "name": "b", "sizes": "M"}),
        (1, {"product_url": "u", "name": "a", "features": None}), (1, {"product_url": "u", "name": "a", "features": None})))
    assert {r.column_name: r.value for r in got.collect()} == {
        "product_url": "u", "name": "a", "sizes": "M", "scraped_at": "2026-01-01T00:00:00",
        "source": "unknown", "category": "unknown", "ingestion_method": "stream"}
    assert {r.version_ts.day for r in got.collect()} == {2} and got.count() == 7
    assert "Pandas" not in got._jdf.queryExecution().executedPlan().toString()


def popular_product(spark, folder, events=600, watchers=2500):
    """Made-up tables in which one product has many events and many watchers, more than one part holds."""
    spark.range(events).selectExpr(
        "id event_id", "'p' canonical_product_id", "'Ball' product_title", "'ebay' site", "'http://shop/p' listing_url",
        "'team_football' category", "double(10 + id % 7) price_usd", "20D price_original_usd", "'USD' currency_raw", "true in_stock",
        "double(id * 37 % 60) discount_pct", "80 data_quality_score", "timestamp'2026-03-02' + make_interval(0, 0, 0, 0, 0, id * 11 % 4000) received_at",
    ).write.parquet(f"{folder}/price_events.parquet")
    spark.range(watchers).selectExpr(
        "id item_id", "id % 50 user_id", "'p' canonical_product_id", "'Ball' product_title", "true alert_enabled",
        "if(id % 3 = 0, null, cast(id % 70 as decimal(5,2))) alert_threshold_pct", "if(id % 5 = 0, cast(8 + id % 9 as decimal(12,4)), null) target_price",
        "if(id % 4 = 0, timestamp'2026-03-02 20:00:00', null) last_alerted_at",
    ).write.parquet(f"{folder}/watchlist.parquet")
    spark.range(50).selectExpr("id user_id", "concat(id, '@example.org') email", "true email_verified", "id % 10 > 0 is_active").write.parquet(f"{folder}/app_users.parquet")
    spark.range(40).selectExpr("id user_id", "cast(55 as decimal(5,2)) global_alert_threshold", "true email_notifications").write.parquet(f"{folder}/user_prefs.parquet")
    spark.range(30).selectExpr(
        "id user_id", "timestamp'2026-03-02' created_at", "timestamp'2026-03-03' expires_at", "cast(null as timestamp) revoked_at",
    ).write.parquet(f"{folder}/user_sessions.parquet")


@pytest.fixture(scope="module")
def popular(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("popular"))
    popular_product(spark, folder)
    return folder


def stored_rows(spark):
    """Rows of every parquet file below the checkpoint folder."""
    return sum(pq.read_metadata(f).num_rows for f in Path(checkpoint_dir(spark)).rglob("*.parquet") if f.stat().st_size)
