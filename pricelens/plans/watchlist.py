"""Watchlists, alert counters and sessions."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.catalog import PRODUCT_DETAIL_SQL, product_detail
from pricelens.plans.events import most_watching_user
from pricelens.session import use_utc
from pricelens.sources.tables import read, scrape_records

DEFAULT_TARGET = 50.0
TARGET_SHARE = 0.88


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and unread alerts per watchlist item (alerts of deleted items count nowhere)."""
    return alerts.where(F.col("watchlist_item_id").isNotNull()).groupBy(
        F.col("watchlist_item_id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("total_alerts_fired"),
        F.count_if(F.col("is_read") == F.lit(False)).alias("unread_alert_count"))


def _with_prefs(watchlist: DataFrame, prefs: DataFrame, alerts: DataFrame) -> DataFrame:
    p = prefs.select("user_id", "global_alert_threshold")
    return (
        watchlist.join(p, "user_id")
        .join(alert_counts(alerts), "item_id", "left")
        .withColumn("effective_threshold",
                    F.coalesce("alert_threshold_pct", "global_alert_threshold").cast("decimal(5,2)"))
        .withColumn("total_alerts_fired", F.coalesce("total_alerts_fired", F.lit(0)).cast("long"))
        .withColumn("unread_alert_count", F.coalesce("unread_alert_count", F.lit(0)).cast("long"))
    )


def watchlist_summary(watchlist, prefs, alerts) -> DataFrame:
    return _with_prefs(watchlist, prefs, alerts).select(
        "item_id", "user_id", "canonical_product_id", "product_title", "category", "alert_enabled",
        "preferred_site", "target_price", "effective_threshold", "added_at", "last_alerted_at",
        "total_alerts_fired")


def watchlist_unread(watchlist, prefs, alerts) -> DataFrame:
    return _with_prefs(watchlist, prefs, alerts).select(
        "item_id", "user_id", "canonical_product_id", "alert_threshold_pct", "effective_threshold",
        "unread_alert_count", "total_alerts_fired")


def unread_counts(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("is_read") == F.lit(False)).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("unread_count"))


def user_watch_totals(watchlist, prefs, alerts) -> DataFrame:
    return watchlist_unread(watchlist, prefs, alerts).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("unread_alert_count"), F.lit(0)).cast("long").alias("unread"))


def watchlist_enriched(watchlist: DataFrame, raw: DataFrame) -> DataFrame:
    """Every watchlist item with its listing's latest snapshot (null when none)."""
    snap = product_detail(raw).select(
        "canonical_product_id", F.col("title").alias("_snap_title"), F.col("price").alias("current_price"),
        "in_stock", "site", "listing_url")
    return watchlist.join(snap, "canonical_product_id", "left").select(
        "item_id", "user_id", "canonical_product_id",
        F.coalesce("product_title", "_snap_title").alias("product_title"),
        "current_price", "in_stock", "site", "listing_url", "target_price")


def watchlist_savings(watchlist: DataFrame, raw: DataFrame) -> DataFrame:
    e = watchlist_enriched(watchlist, raw)
    cur = F.col("current_price")
    target = F.coalesce(F.col("target_price").cast("double"),
                        F.when(cur.isNotNull(), F.round(cur * TARGET_SHARE, 2)), F.lit(DEFAULT_TARGET))
    e = e.withColumn("_target", target)
    saving = F.greatest(F.lit(0.0), F.coalesce(cur, F.col("_target")) - F.col("_target"))
    return e.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(saving).alias("total_savings"),
        F.count_if(cur.isNotNull() & (F.col("_target") < cur)).alias("within_reach"))


def watchlist_page(watchlist: DataFrame, user_id: int, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of a user's items, newest first, with overall positions and the total."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    mine = watchlist.where(F.col("user_id") == user_id)
    order = [F.col("added_at").desc(), F.col("item_id").desc()]
    offset = (page - 1) * limit
    top = mine.orderBy(*order).offset(offset).limit(limit)
    from pyspark.sql import Window
    total = mine.agg(F.count(F.lit(1)).alias("total"))
    return top.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("int")) \
        .crossJoin(total).select("position", "item_id", "canonical_product_id", "added_at", "total")


def notification_targets(users: DataFrame, prefs: DataFrame) -> DataFrame:
    p = prefs.select("user_id", F.col("email_notifications").alias("_n"))
    return users.where(F.col("is_active") == F.lit(True)).join(p, "user_id", "left").select(
        "user_id", "email", F.lower(F.trim("email")).alias("email_key"), "email_verified",
        F.coalesce("_n", F.lit(True)).alias("email_notifications"))


def active_sessions(sessions: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    t = F.lit(as_of)
    live = sessions.where((F.col("revoked_at").isNull() | (F.col("revoked_at") > t))
                          & (F.col("created_at") <= t) & (F.col("expires_at") > t))
    u = users.where(F.col("is_active") == F.lit(True)).select("user_id", "email")
    return live.join(u, "user_id").select("session_id", "user_id", "created_at", "expires_at", "last_seen_at", "email")


def expired_sessions(sessions: DataFrame, as_of: datetime, grace: timedelta = timedelta(days=7)) -> DataFrame:
    cut = F.lit(as_of - grace)
    expired = F.col("expires_at") < cut
    revoked = F.col("revoked_at").isNotNull() & (F.col("revoked_at") < cut)
    return sessions.where(expired | revoked).select(
        "session_id", "user_id", F.when(expired, "expired").otherwise("revoked").alias("reason"))


# ---- jobs -------------------------------------------------------------------

def _t(spark: SparkSession, base_dir: str, *names: str):
    use_utc(spark)
    return [read(spark, base_dir, n) for n in names]


def watchlist_summary_job(spark, base_dir):
    return watchlist_summary(*_t(spark, base_dir, "watchlist", "user_prefs", "price_alerts"))


def watchlist_unread_job(spark, base_dir):
    return watchlist_unread(*_t(spark, base_dir, "watchlist", "user_prefs", "price_alerts"))


def unread_counts_job(spark, base_dir):
    return unread_counts(*_t(spark, base_dir, "price_alerts"))


def user_watch_totals_job(spark, base_dir):
    return user_watch_totals(*_t(spark, base_dir, "watchlist", "user_prefs", "price_alerts"))


def watchlist_enriched_job(spark, base_dir):
    (wl,) = _t(spark, base_dir, "watchlist")
    return watchlist_enriched(wl, scrape_records(spark, base_dir))


def watchlist_savings_job(spark, base_dir):
    (wl,) = _t(spark, base_dir, "watchlist")
    return watchlist_savings(wl, scrape_records(spark, base_dir))


def watchlist_page_job(spark, base_dir, user_id=None, page: int = 1, limit: int = 20):
    (wl,) = _t(spark, base_dir, "watchlist")
    return watchlist_page(wl, user_id if user_id is not None else most_watching_user(wl), page, limit)


def notification_targets_job(spark, base_dir):
    return notification_targets(*_t(spark, base_dir, "app_users", "user_prefs"))


def _latest_session_time(sessions: DataFrame) -> datetime:
    return sessions.agg(F.max("last_seen_at")).first()[0]


def active_sessions_job(spark, base_dir, as_of=None):
    sessions, users = _t(spark, base_dir, "user_sessions", "app_users")
    return active_sessions(sessions, users, as_of or _latest_session_time(sessions))


def expired_sessions_job(spark, base_dir, as_of=None, grace_days: int = 7):
    (sessions,) = _t(spark, base_dir, "user_sessions")
    return expired_sessions(sessions, as_of or _latest_session_time(sessions), timedelta(days=grace_days))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

_ALERT_COUNTS_SQL = r"""
counts AS (
  SELECT watchlist_item_id AS item_id, count(*) AS total_alerts_fired,
         count(*) FILTER (WHERE NOT is_read) AS unread_alert_count
  FROM price_alerts WHERE watchlist_item_id IS NOT NULL GROUP BY 1
)"""

WATCHLIST_SUMMARY_SQL = "WITH" + _ALERT_COUNTS_SQL + r"""
SELECT w.item_id, w.user_id, w.canonical_product_id, w.product_title, w.category, w.alert_enabled,
       w.preferred_site, w.target_price,
       CAST(coalesce(w.alert_threshold_pct, p.global_alert_threshold) AS DECIMAL(5,2)) AS effective_threshold,
       timezone('UTC', w.added_at) AS added_at, timezone('UTC', w.last_alerted_at) AS last_alerted_at,
       coalesce(c.total_alerts_fired, 0) AS total_alerts_fired
FROM watchlist w JOIN user_prefs p ON p.user_id = w.user_id LEFT JOIN counts c ON c.item_id = w.item_id
"""

WATCHLIST_UNREAD_SQL = "WITH" + _ALERT_COUNTS_SQL + r"""
SELECT w.item_id, w.user_id, w.canonical_product_id, w.alert_threshold_pct,
       CAST(coalesce(w.alert_threshold_pct, p.global_alert_threshold) AS DECIMAL(5,2)) AS effective_threshold,
       coalesce(c.unread_alert_count, 0) AS unread_alert_count, coalesce(c.total_alerts_fired, 0) AS total_alerts_fired
FROM watchlist w JOIN user_prefs p ON p.user_id = w.user_id LEFT JOIN counts c ON c.item_id = w.item_id
"""

UNREAD_COUNTS_SQL = r"""
SELECT user_id, count(*) AS unread_count FROM price_alerts WHERE NOT is_read GROUP BY user_id
"""

USER_WATCH_TOTALS_SQL = f"""
SELECT user_id, count(*) AS items, coalesce(sum(unread_alert_count), 0) AS unread
FROM ({WATCHLIST_UNREAD_SQL}) GROUP BY user_id
"""

NOTIFICATION_TARGETS_SQL = r"""
SELECT u.user_id, u.email, lower(trim(u.email)) AS email_key, u.email_verified,
       coalesce(p.email_notifications, true) AS email_notifications
FROM app_users u LEFT JOIN user_prefs p ON p.user_id = u.user_id WHERE u.is_active
"""


_LATEST_SESSION_SQL = "(SELECT max(timezone('UTC', last_seen_at)) FROM user_sessions)"

ACTIVE_SESSIONS_SQL = r"""
SELECT s.session_id, s.user_id, timezone('UTC', s.created_at) AS created_at, timezone('UTC', s.expires_at) AS expires_at,
       timezone('UTC', s.last_seen_at) AS last_seen_at, u.email
FROM user_sessions s JOIN app_users u ON u.user_id = s.user_id AND u.is_active
WHERE (s.revoked_at IS NULL OR timezone('UTC', s.revoked_at) > """ + _LATEST_SESSION_SQL + r""")
  AND timezone('UTC', s.created_at) <= """ + _LATEST_SESSION_SQL + r"""
  AND timezone('UTC', s.expires_at) > """ + _LATEST_SESSION_SQL + r"""
"""

EXPIRED_SESSIONS_SQL = r"""
SELECT session_id, user_id,
       CASE WHEN timezone('UTC', expires_at) < """ + _LATEST_SESSION_SQL + r""" - INTERVAL 7 DAYS THEN 'expired'
            ELSE 'revoked' END AS reason
FROM user_sessions
WHERE timezone('UTC', expires_at) < """ + _LATEST_SESSION_SQL + r""" - INTERVAL 7 DAYS
   OR (revoked_at IS NOT NULL AND timezone('UTC', revoked_at) < """ + _LATEST_SESSION_SQL + r""" - INTERVAL 7 DAYS)
"""

WATCHLIST_PAGE_SQL = r"""
WITH u AS (SELECT user_id FROM watchlist GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
mine AS (
  SELECT w.*, row_number() OVER (ORDER BY w.added_at DESC, w.item_id DESC) AS pos, count(*) OVER () AS total
  FROM watchlist w JOIN u USING (user_id)
)
SELECT CAST(pos AS INTEGER) AS position, item_id, canonical_product_id, timezone('UTC', added_at) AS added_at, total
FROM mine WHERE pos <= 20
"""

WATCHLIST_ENRICHED_SQL = f"""
WITH snap AS ({PRODUCT_DETAIL_SQL})
SELECT w.item_id, w.user_id, w.canonical_product_id, coalesce(w.product_title, s.title) AS product_title,
       s.price AS current_price, s.in_stock, s.site, s.listing_url, w.target_price
FROM watchlist w LEFT JOIN snap s ON s.canonical_product_id = w.canonical_product_id
"""

WATCHLIST_SAVINGS_SQL = f"""
WITH e AS ({WATCHLIST_ENRICHED_SQL}),
t AS (
  SELECT *, coalesce(CAST(target_price AS DOUBLE),
                     CASE WHEN current_price IS NOT NULL THEN
                       CAST(round(CAST(CAST(current_price * 0.88 AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) END,
                     50.0) AS target
  FROM e
)
SELECT user_id, count(*) AS items, sum(greatest(0.0, coalesce(current_price, target) - target)) AS total_savings,
       count(*) FILTER (WHERE current_price IS NOT NULL AND target < current_price) AS within_reach
FROM t GROUP BY user_id
"""
