"""How long listings kept a price or were sold out, from their scrapes and stock checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.listings import in_stock
from pricelens.operators.latest import latest_per
from pricelens.operators.series import stretches
from pricelens.plans.catalog import PRICED_ROWS_SQL, history_points
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.tables import read, scrape_records


def listing_change_history(raw: DataFrame) -> DataFrame:
    """One row per stretch of a listing's unchanged price and stock; the last one has no ``valid_to``.

    Of several scrapes at one time the one with the greatest row key counts.
    """
    points = history_points(raw).where("product_url is not null").withColumn("in_stock", in_stock(F.col("availability")))
    points = latest_per(points, ["canonical_product_id", "time"], ["_row_key", "_loaded_at"], ["price", "in_stock"])
    runs = stretches(points, "canonical_product_id", "time", ["price", "in_stock"])
    following = F.lead("first.time").over(Window.partitionBy("canonical_product_id").orderBy("first.time"))
    return runs.select(
        "canonical_product_id", F.col("first.time").alias("valid_from"), following.alias("valid_to"), "price", "in_stock", F.col("rows").alias("scrapes"))


def stockout_spells(checks: DataFrame) -> DataFrame:
    """Every out-of-stock spell of each listing, with the checks right before and after it.

    Of several checks at one time the one with the greatest id counts.
    """
    once = latest_per(checks, ["canonical_product_id", "checked_at"], ["check_id"], ["in_stock", "price"])
    runs = stretches(once, "canonical_product_id", "checked_at", ["in_stock"], ["price"])
    in_order = Window.partitionBy("canonical_product_id").orderBy("first.time")
    spells = runs.withColumn("before", F.lag("last").over(in_order)).withColumn("after", F.lead("first").over(in_order)).where("not in_stock")
    hours = (F.unix_micros("after.time") - F.unix_micros("first.time")) / 3_600_000_000
    return spells.select(
        "canonical_product_id", F.col("first.time").alias("sold_out_at"), F.col("before.time").alias("last_seen_at"),
        F.col("after.time").alias("back_at"), F.col("rows").alias("checks"), hours.alias("hours_out"),
        F.col("before.price").alias("price_before"), F.col("after.price").alias("price_after"))


# ---- jobs -------------------------------------------------------------------

def listing_change_history_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write the history to ``path``, by default a new folder, and read it back."""
    use_utc(spark)
    path = path or new_work_dir(spark, "listing-history")
    listing_change_history(scrape_records(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path)


def stockout_spells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return stockout_spells(read(spark, base_dir, "stock_checks"))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

STOCKOUT_SPELLS_SQL = r"""
WITH once AS (
  SELECT canonical_product_id AS id, timezone('UTC', checked_at) AS t, in_stock, price FROM stock_checks
  QUALIFY row_number() OVER (PARTITION BY canonical_product_id, checked_at ORDER BY check_id DESC) = 1
),
placed AS (
  SELECT *, lag(t) OVER w AS t0, lag(price) OVER w AS p0, lead(t) OVER w AS t1, lead(price) OVER w AS p1,
         row_number() OVER w - row_number() OVER (PARTITION BY id, in_stock ORDER BY t) AS run
  FROM once WINDOW w AS (PARTITION BY id ORDER BY t)
)
SELECT id, min(t), arg_min(struct_pack(v := t0), t).v, arg_max(struct_pack(v := t1), t).v, count(*),
       epoch_us(arg_max(struct_pack(v := t1), t).v - min(t)) / 3600e6,
       arg_min(struct_pack(v := p0), t).v, arg_max(struct_pack(v := p1), t).v
FROM placed WHERE NOT in_stock GROUP BY id, run
"""

LISTING_CHANGE_HISTORY_SQL = "WITH" + PRICED_ROWS_SQL + r""",
points AS (
  SELECT sha256(canonical_url) AS id, try_cast(scraped_at AS TIMESTAMP) AS t, price,
         CASE WHEN coalesce(lower(trim(availability)), '') = '' THEN true
              ELSE NOT (lower(trim(availability)) = 'sold' OR regexp_matches(lower(availability), 'out|unavail')) END AS in_stock
  FROM priced WHERE product_url IS NOT NULL AND regexp_full_match(scraped_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
  QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY _row_key DESC, _loaded_at DESC) = 1
),
placed AS (
  SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY id, price, in_stock ORDER BY t) AS run
  FROM points WINDOW w AS (PARTITION BY id ORDER BY t)
),
runs AS (SELECT id, min(t) AS t, price, in_stock, count(*) AS scrapes FROM placed GROUP BY id, price, in_stock, run)
SELECT id, t, lead(t) OVER (PARTITION BY id ORDER BY t), price, in_stock, scrapes FROM runs
"""
