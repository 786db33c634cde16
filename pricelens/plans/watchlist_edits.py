"""Watchlist requests and read marks, applied in batches to stored tables.

Ids of new items are greater than every id in the watchlist and the requests,
so no request can name an item that the same batch adds.  A batch therefore
needs no replay: an item lives until its first delete, and of a user's adds of
a product the first one that finds no item is applied.  Both are minima, which
Spark combines before the shuffle, however often one item is edited.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.latest import latest_per
from pricelens.operators.ordering import ordered_cumsum
from pricelens.plans.catalog import CARD_COLUMNS, LISTING_ORDER, card_fields, priced_rows
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.table_sets import TableSet
from pricelens.sources.tables import read, scrape_records, settle

PATCHABLE = ["alert_threshold_pct", "target_price", "alert_enabled", "preferred_site"]
ACTIONS = {"add": "watchlist_add", "patch": "watchlist_threshold_update", "delete": "watchlist_remove"}
OUTCOMES = "watchlist_requests"
AUDIT = "audit_logs"
PAIR = ["user_id", "canonical_product_id"]


def _when() -> Column:
    return F.struct("requested_at", "change_id")


def greatest_id(*tables: DataFrame) -> int:
    return max(t.agg(F.max("item_id")).first()[0] or 0 for t in tables)


def decided_changes(watchlist: DataFrame, changes: DataFrame, greatest: int) -> DataFrame:
    """All columns of ``changes`` with ``outcome``, ``result_id`` and, of edits, the item's ``product``.

    The outcome is 'applied', 'duplicate' or 'not found'.  ``result_id`` is a
    new item's id, counted on from ``greatest``, the id that an edit names, or
    null for a duplicate.  ``watchlist`` needs to hold the requesting users'
    items only.
    """
    items = watchlist.select("item_id", *PAIR)
    named = items.withColumnRenamed("canonical_product_id", "product")
    edits = changes.where("op in ('patch', 'delete')").join(named, ["item_id", "user_id"], "left")
    gone = edits.where("op = 'delete' and product is not null").groupBy("item_id").agg(F.min(_when()).alias("gone"))
    edits = edits.join(gone, "item_id", "left")
    alive = F.col("product").isNotNull() & (F.col("gone").isNull() | (_when() <= F.col("gone")))
    edits = edits.withColumn("outcome", F.when(alive, "applied").otherwise("not found")).withColumn("result_id", F.col("item_id"))

    adds = changes.where("op = 'add'")
    watched = items.join(gone, "item_id", "left").select(*PAIR, F.lit(True).alias("watched"), "gone")
    free = F.col("watched").isNull() | (_when() > F.col("gone"))
    first = adds.join(watched, PAIR, "left").where(free).groupBy(*PAIR).agg(F.min(_when()).alias("at")).select("at.*")
    numbered = ordered_cumsum(first, [F.col("requested_at"), F.col("change_id")], out="number")
    new_ids = numbered.select("change_id", (F.col("number") + greatest).alias("result_id"))
    adds = adds.join(new_ids, "change_id", "left").withColumn("outcome", F.when(F.col("result_id").isNull(), "duplicate").otherwise("applied"))

    rest = changes.where("coalesce(op, '') not in ('add', 'patch', 'delete')")
    rest = rest.withColumn("outcome", F.lit("not found")).withColumn("result_id", F.col("item_id"))
    columns = [*changes.columns, "outcome", "result_id", "product"]
    return edits.select(*columns).unionByName(adds, allowMissingColumns=True).unionByName(rest, allowMissingColumns=True)


def changed_watchlist(watchlist: DataFrame, decided: DataFrame, raw: DataFrame) -> DataFrame:
    """The watchlist after the applied changes; new items take title, image and category from their listing."""
    applied = decided.where("outcome = 'applied'")
    patches = applied.where("op = 'patch'")
    newest = [
        F.max(F.when(F.array_contains("fields_set", f), F.struct("requested_at", "change_id", F.struct(f).alias("new")))).alias(f"new_{f}")
        for f in PATCHABLE
    ]
    patched = (
        watchlist.join(applied.where("op = 'delete'").select("item_id"), "item_id", "left_anti")
        .join(patches.groupBy("item_id").agg(*newest), "item_id", "left")
        .withColumns({f: F.when(F.col(f"new_{f}").isNull(), F.col(f)).otherwise(F.col(f"new_{f}.new.{f}")) for f in PATCHABLE})
    )
    wanted = applied.where("op = 'add'").select("canonical_product_id").distinct()
    scrapes = priced_rows(raw).join(wanted, "canonical_product_id", "left_semi")
    cards = card_fields(latest_per(scrapes, ["canonical_product_id"], LISTING_ORDER, CARD_COLUMNS)).select(
        "canonical_product_id", F.col("title").alias("product_title"), F.col("image_url").alias("product_image_url"), "category")
    added = applied.where("op = 'add'").drop("item_id").join(cards, "canonical_product_id", "left").select(
        F.col("result_id").alias("item_id"), *PAIR, "product_title", "product_image_url", "category", "alert_threshold_pct", "target_price",
        F.coalesce("alert_enabled", F.lit(True)).alias("alert_enabled"), "preferred_site", F.col("requested_at").alias("added_at"),
    )
    return patched.select(*watchlist.columns).unionByName(added, allowMissingColumns=True).select(
        *[F.col(f.name).cast(f.dataType) for f in watchlist.schema]
    )


def audit_rows(decided: DataFrame) -> DataFrame:
    """One row per applied change, with what it set as JSON."""
    action = F.create_map(*[F.lit(x) for pair in ACTIONS.items() for x in pair])
    product = F.coalesce("product", "canonical_product_id").alias("canonical_product_id")
    text = {f: F.col(f).cast("string") for f in PATCHABLE}
    values = F.map_from_entries(F.array(*[F.struct(F.lit(f), text[f]) for f in PATCHABLE]))
    given = F.map_filter(values, lambda name, _: F.array_contains("fields_set", name))
    keep_nulls = {"ignoreNullFields": "false"}
    asked = F.struct(product, *[text[f].alias(f) for f in PATCHABLE if f != "alert_enabled"])
    metadata = (
        F.when(F.col("op") == "add", F.to_json(asked, keep_nulls))
        .when(F.col("op") == "patch", F.to_json(F.struct(product, given.alias("changes")), keep_nulls))
        .otherwise(F.to_json(F.struct(product)))
    )
    return decided.where("outcome = 'applied'").select(
        "change_id", "user_id", action[F.col("op")].alias("action"), F.lit("watchlist_item").alias("entity_type"),
        F.col("result_id").alias("entity_id"), F.col("requested_at").alias("created_at"), metadata.alias("metadata"),
    )


def outcome_rows(decided: DataFrame) -> DataFrame:
    return decided.select("change_id", "op", "outcome", F.col("result_id").alias("item_id"))


def apply_watchlist_changes(tables: TableSet, changes: DataFrame, raw: DataFrame) -> DataFrame:
    """Apply requests to the stored watchlist and return the outcome of each.

    Only the parts of users with new requests are written anew.  The new
    watchlist, the audit rows and the outcomes are published together.  A
    request that an earlier run has decided keeps its outcome, so running a
    batch again changes nothing.
    """
    known = OUTCOMES in tables.tables
    fresh = changes.join(tables.read(OUTCOMES).select("change_id"), "change_id", "left_anti") if known else changes
    parts = tables.touched("watchlist", fresh)
    if parts or not known:
        watchlist = tables.read("watchlist", parts)
        greatest = greatest_id(tables.read("watchlist"), fresh)
        decided = settle(decided_changes(watchlist, fresh, greatest), "watchlist-changes")
        tables.replace("watchlist", changed_watchlist(watchlist, decided, raw), "user_id", parts)
        tables.append(AUDIT, audit_rows(decided))
        tables.append(OUTCOMES, outcome_rows(decided))
        tables.publish()
    return tables.read(OUTCOMES).join(changes.select("change_id"), "change_id", "left_semi")


def mark_alerts_read(tables: TableSet, marks: DataFrame, as_of: datetime) -> DataFrame:
    """Mark the alerts of ``marks(user_id, alert_id)`` read in the stored table, and return the whole table.

    Marks of other users' alerts do nothing.  The read time is set only where
    an alert was unread; without such a mark no new version is published.
    """
    parts = tables.touched("price_alerts", marks)
    alerts = tables.read("price_alerts", parts)
    marked = alerts.join(marks.select("user_id", "alert_id").distinct().withColumn("marked", F.lit(True)), ["user_id", "alert_id"], "left")
    flips = F.col("marked").isNotNull() & ~F.col("is_read")
    if not marked.where(flips).isEmpty():
        marked = marked.withColumn("read_at", F.when(flips, F.lit(as_of)).otherwise(F.col("read_at")))
        marked = marked.withColumn("is_read", F.col("is_read") | F.col("marked").isNotNull())
        tables.replace("price_alerts", marked.select(*alerts.columns), "user_id", parts)
        tables.publish()
    return tables.read("price_alerts")


USER_TABLES = ["app_users", "user_prefs", "user_sessions", "watchlist", "price_alerts", "watchlist_changes"]


def erase_users(tables: TableSet, users: DataFrame) -> DataFrame:
    """Erase everything that belongs to ``users(user_id)`` from all user tables, and report each table's rows.

    Other users' alerts on an erased watchlist item stay without the item.
    All tables change in one version, so readers never see a half-erased user.
    """
    users = settle(users.select("user_id").where("user_id is not null").distinct(), "erased-users")
    erased_items = settle(tables.read("watchlist").join(users, "user_id", "left_semi").select(F.col("item_id").alias("erased_item")), "erased-items")
    report = []
    for table in USER_TABLES:
        rows = tables.read(table)
        before, gone, detached = rows.count(), rows.join(users, "user_id", "left_semi").count(), 0
        parts = tables.touched(table, users) if gone else []
        if table == "price_alerts":
            named = F.col("watchlist_item_id") == F.col("erased_item")
            orphans = settle(rows.join(users, "user_id", "left_anti").join(erased_items, named, "left_semi").select("user_id"), "detached-alerts")
            detached, parts = orphans.count(), sorted({*parts, *tables.touched(table, orphans)})
        if parts:
            kept = tables.read(table, parts).join(users, "user_id", "left_anti")
            if detached:
                kept = kept.join(erased_items, named, "left")
                kept = kept.withColumn("watchlist_item_id", F.when(F.col("erased_item").isNull(), F.col("watchlist_item_id")))
            tables.replace(table, kept.select(*rows.columns), "user_id", parts)
        report.append((table, before, gone, detached, before - gone))
    if any(gone or detached for _, _, gone, detached, _ in report):
        tables.publish()
    return tables.spark.createDataFrame(report, "table_name string, rows_before long, erased long, detached long, rows_after long")


# ---- jobs -------------------------------------------------------------------

def stored_tables(spark: SparkSession, base_dir: str, names: Sequence[str], folder: str | None = None) -> TableSet:
    """The table set in ``folder``; where it holds nothing yet, it starts with the given tables by user."""
    use_utc(spark)
    tables = TableSet(spark, folder or new_work_dir(spark, "user-tables"))
    if not tables.tables:
        for name in names:
            tables.replace(name, read(spark, base_dir, name), "user_id")
        tables.publish()
    return tables


def apply_watchlist_changes_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    tables = stored_tables(spark, base_dir, ["watchlist"], folder)
    return apply_watchlist_changes(tables, read(spark, base_dir, "watchlist_changes"), scrape_records(spark, base_dir))


def watchlist_audit_rows_job(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    tables = stored_tables(spark, base_dir, ["watchlist"], folder)
    apply_watchlist_changes(tables, read(spark, base_dir, "watchlist_changes"), scrape_records(spark, base_dir))
    return tables.read(AUDIT)


def mark_alerts_read_job(
    spark: SparkSession, base_dir: str, user_id: int | None = None, alert_ids: Sequence[int] | None = None,
    as_of: datetime | None = None, folder: str | None = None,
) -> DataFrame:
    """By default all alerts of the user with most unread ones."""
    tables = stored_tables(spark, base_dir, ["price_alerts"], folder)
    alerts = tables.read("price_alerts")
    if user_id is None:
        unread = alerts.where("not is_read").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").first()
        user_id = unread["user_id"] if unread else -1
    marks = alerts.where(F.col("user_id") == user_id).select("user_id", "alert_id")
    if alert_ids is not None:
        marks = marks.join(spark.createDataFrame([(i,) for i in alert_ids], "alert_id long"), "alert_id", "left_semi")
    as_of = as_of or alerts.agg(F.max("triggered_at")).first()[0]
    return mark_alerts_read(tables, marks, as_of).select("alert_id", "user_id", "is_read", "read_at")


def erase_users_job(spark: SparkSession, base_dir: str, user_ids: Sequence[int] | None = None, folder: str | None = None) -> DataFrame:
    """By default the accounts that are no longer active."""
    tables = stored_tables(spark, base_dir, USER_TABLES, folder)
    if user_ids is None:
        return erase_users(tables, tables.read("app_users").where("not is_active"))
    return erase_users(tables, spark.createDataFrame([(i,) for i in user_ids], "user_id long"))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

MARK_ALERTS_READ_SQL = r"""
WITH u AS (SELECT user_id FROM price_alerts WHERE NOT is_read GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
t AS (SELECT max(timezone('UTC', triggered_at)) AS as_of FROM price_alerts)
SELECT a.alert_id, a.user_id,
       CASE WHEN a.user_id = (SELECT user_id FROM u) THEN true ELSE a.is_read END AS is_read,
       CASE WHEN a.user_id = (SELECT user_id FROM u) AND NOT a.is_read THEN (SELECT as_of FROM t)
            ELSE timezone('UTC', a.read_at) END AS read_at
FROM price_alerts a
"""

ERASE_USERS_SQL = r"""
WITH gone AS (SELECT user_id FROM app_users WHERE NOT is_active),
items AS (SELECT item_id FROM watchlist WHERE user_id IN (FROM gone)),
counts AS (
  SELECT 'app_users' AS table_name, user_id, NULL AS item FROM app_users
  UNION ALL SELECT 'user_prefs', user_id, NULL FROM user_prefs
  UNION ALL SELECT 'user_sessions', user_id, NULL FROM user_sessions
  UNION ALL SELECT 'watchlist', user_id, NULL FROM watchlist
  UNION ALL SELECT 'price_alerts', user_id, watchlist_item_id FROM price_alerts
  UNION ALL SELECT 'watchlist_changes', user_id, NULL FROM watchlist_changes
),
marked AS (SELECT *, coalesce(user_id IN (FROM gone), false) AS erased, coalesce(item IN (FROM items), false) AS orphan FROM counts)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (erased) AS erased,
       count(*) FILTER (orphan AND NOT erased) AS detached, count(*) FILTER (NOT erased) AS rows_after
FROM marked GROUP BY table_name
"""

APPLY_WATCHLIST_CHANGES_SQL = r"""
WITH c AS (SELECT *, row_number() OVER (ORDER BY requested_at, change_id) AS n FROM watchlist_changes),
edits AS (
  SELECT c.*, w.canonical_product_id AS product,
         min(CASE WHEN c.op = 'delete' AND w.item_id IS NOT NULL THEN n END) OVER (PARTITION BY c.item_id) AS gone
  FROM c LEFT JOIN watchlist w ON w.item_id = c.item_id AND w.user_id = c.user_id WHERE c.op IN ('patch', 'delete')
),
adds AS (
  SELECT c.*, w.item_id IS NULL OR n > (SELECT min(gone) FROM edits e WHERE e.item_id = w.item_id) AS free
  FROM c LEFT JOIN watchlist w ON w.user_id = c.user_id AND w.canonical_product_id = c.canonical_product_id WHERE c.op = 'add'
),
firsts AS (SELECT min(n) AS n FROM adds WHERE free GROUP BY user_id, canonical_product_id),
numbered AS (
  SELECT n, row_number() OVER (ORDER BY n) + greatest((SELECT max(item_id) FROM watchlist), (SELECT max(item_id) FROM watchlist_changes)) AS id
  FROM firsts
)
SELECT change_id, op, CASE WHEN product IS NOT NULL AND (gone IS NULL OR n <= gone) THEN 'applied' ELSE 'not found' END AS outcome, item_id FROM edits
UNION ALL
SELECT change_id, op, CASE WHEN id IS NULL THEN 'duplicate' ELSE 'applied' END, id FROM adds LEFT JOIN numbered USING (n)
"""
