"""Watchlist jobs: pages, savings and sessions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricelens.plans import watchlist as W
from pricelens.sources.tables import read


def test_watchlist_page_positions(spark, small):
    wl = read(spark, small, "watchlist")
    user = wl.groupBy("user_id").count().orderBy(F.col("count").desc(), "user_id").first()[0]
    all_items = [r["item_id"] for r in wl.where(F.col("user_id") == user).orderBy(
        F.col("added_at").desc(), F.col("item_id").desc()).collect()]
    p2 = W.watchlist_page(wl, user, page=2, limit=2).orderBy("position").collect()
    assert [r["item_id"] for r in p2] == all_items[2:4]
    assert [r["position"] for r in p2] == list(range(3, 3 + len(p2)))
    assert all(r["total"] == len(all_items) for r in p2)


def test_savings_rules(spark):
    # made-up items: target given, default 88 % of a known price, default 50 without a price
    wl = spark.createDataFrame([
        (1, 10, "p1", "t", 80.0), (2, 10, "p2", "t", None), (3, 10, "missing", "t", None), (4, 11, "p1", "t", 150.0),
    ], "item_id long, user_id long, canonical_product_id string, product_title string, target double") \
        .withColumn("target_price", F.col("target").cast("decimal(12,4)")).drop("target")
    raw = spark.createDataFrame([
        ("ebay", "p1", "100.00", "2026-01-01T00:00:00", "k1", "n"), ("jumia", "p2", "200.00", "2026-01-01T00:00:00", "k2", "n"),
    ], "store string, product_url string, current_price string, scraped_at string, _row_key string, name string")
    for c in ["price_before_discount", "availability", "stars", "image_url", "category", "discount", "source"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    raw = raw.withColumn("_loaded_at", F.lit(datetime(2026, 1, 1)))
    # item ids on the listings: the id is the hash of the listing URL
    ids = {r[0]: r[1] for r in raw.select("product_url", F.sha2("product_url", 256)).collect()}
    wl = wl.withColumn("canonical_product_id", F.when(F.col("canonical_product_id") == "p1", ids["p1"])
                       .when(F.col("canonical_product_id") == "p2", ids["p2"]).otherwise(F.col("canonical_product_id")))
    got = {r["user_id"]: r for r in W.watchlist_savings(wl, raw).collect()}
    assert got[10]["items"] == 3 and got[10]["total_savings"] == pytest.approx(20 + 24 + 0)
    assert got[10]["within_reach"] == 2 and got[11]["total_savings"] == 0 and got[11]["within_reach"] == 0


def test_sessions_at_a_time(spark):
    t = datetime(2026, 4, 1, 12)
    s = spark.createDataFrame([
        ("live", 1, t - timedelta(days=1), t + timedelta(days=1), None),
        ("revoked_later", 1, t - timedelta(days=1), t + timedelta(days=1), t + timedelta(hours=1)),
        ("revoked_before", 2, t - timedelta(days=1), t + timedelta(days=1), t - timedelta(hours=1)),
        ("expired_now", 2, t - timedelta(days=1), t, None),
        ("old", 3, t - timedelta(days=30), t - timedelta(days=8), None),
        ("old_revoked", 3, t - timedelta(days=30), t + timedelta(days=30), t - timedelta(days=9)),
    ], "session_id string, user_id long, created_at timestamp, expires_at timestamp, revoked_at timestamp") \
        .withColumn("last_seen_at", F.col("created_at"))
    users = spark.createDataFrame([(1, "a@x", True), (2, "b@x", True), (3, "c@x", False)],
                                  "user_id long, email string, is_active boolean")
    assert {r[0] for r in W.active_sessions(s, users, t).collect()} == {"live", "revoked_later"}
    assert {(r[0], r[2]) for r in W.expired_sessions(s, t).collect()} == {("old", "expired"), ("old_revoked", "revoked")}
