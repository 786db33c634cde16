"""Warehouse models: staging, daily grain, trend mart and their data tests.

staging  : typed, validated scrapes, one row per product, store, category, day
daily    : per product-day statistics on staging
mart     : each product-day against the previous recorded day
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import first_number
from pricelens.functions.times import parse_iso
from pricelens.operators.latest import latest_per
from pricelens.session import use_utc
from pricelens.sources.tables import scrape_records

STORES_ACCEPTED = ["JUMIA", "EBAY", "SPORT-DIRECT"]
TREND_VALUES = ["new", "increased", "decreased", "unchanged"]


def _typed(raw: DataFrame) -> DataFrame:
    """Rows with a name and a price text, typed; invalid price or time dropped."""
    store_raw = F.coalesce(F.col("store"), F.col("source"))
    pid = F.md5(F.concat(
        F.coalesce(store_raw, F.lit("")), F.coalesce(F.col("category"), F.lit("")),
        F.coalesce(F.col("name"), F.lit("")),
    ))
    return (
        raw.where(F.col("name").isNotNull() & F.col("current_price").isNotNull())
        .select(
            pid.alias("product_id"),
            F.trim("name").alias("product_name"),
            F.upper(store_raw).alias("store_name"),
            F.lower("category").alias("category_name"),
            first_number(F.col("current_price")).alias("price_numeric"),
            parse_iso(F.col("scraped_at")).alias("scraped_at_ts"),
            F.col("_loaded_at").alias("raw_loaded_at"),
            "_export_run_id",
            "_row_key",
        )
        .where(F.col("price_numeric").isNotNull() & F.col("scraped_at_ts").isNotNull())
    )


def stg_prices(raw: DataFrame) -> DataFrame:
    """One row per product, store, category and UTC day: the latest scrape."""
    typed = _typed(raw).withColumn("_day", F.to_date("scraped_at_ts"))
    latest = latest_per(
        typed,
        ["product_id", "store_name", "category_name", "_day"],
        ["scraped_at_ts", "raw_loaded_at", "_row_key"],
    )
    return latest.select(
        "product_id", "product_name", "store_name", "category_name", "price_numeric",
        "scraped_at_ts", "raw_loaded_at", "_export_run_id",
    )


def int_price_daily(stg: DataFrame) -> DataFrame:
    """Daily grain: count, mean, min, max and the latest price per product-day."""
    keys = ["product_id", "product_name", "store_name", "category_name", "price_date"]
    latest = F.max(F.struct("scraped_at_ts", "raw_loaded_at", "price_numeric"))
    return (
        stg.withColumn("price_date", F.to_date("scraped_at_ts"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("observations_count"),
            F.avg("price_numeric").alias("avg_price"),
            F.min("price_numeric").alias("min_price"),
            F.max("price_numeric").alias("max_price"),
            latest.getField("price_numeric").alias("latest_price"),
            F.max("scraped_at_ts").alias("latest_scraped_at"),
        )
    )


def mart_price_trends(daily: DataFrame) -> DataFrame:
    """Each product-day's latest price against the previous recorded day.

    The series is per product and day, so a partition holds at most one row
    per day of history: no hot-key problem here.
    """
    w = Window.partitionBy("product_id", "store_name", "category_name").orderBy(
        F.col("price_date").asc(), F.col("product_name").asc_nulls_first()
    )
    prev = F.lag("latest_price").over(w)
    out = (
        daily.withColumn("previous_price", prev)
        .withColumn("previous_price_date", F.lag("price_date").over(w))
        .withColumn("price_change", F.col("latest_price") - F.col("previous_price"))
        .withColumn(
            "price_change_pct",
            F.when(F.col("previous_price") != 0, F.col("price_change") / F.col("previous_price")),
        )
        .withColumn(
            "price_trend_direction",
            F.when(F.col("previous_price").isNull(), "new")
            .when(F.col("latest_price") > F.col("previous_price"), "increased")
            .when(F.col("latest_price") < F.col("previous_price"), "decreased")
            .otherwise("unchanged"),
        )
    )
    return out.select(
        "product_id", "product_name", "store_name", "category_name", "price_date",
        "observations_count", "avg_price", "min_price", "max_price", "latest_price",
        "previous_price", "price_change", "price_change_pct", "price_trend_direction",
        "previous_price_date", "latest_scraped_at",
    )


def daily_rollup_all_scrapes(raw: DataFrame) -> DataFrame:
    """Daily statistics over every valid scrape (exact repeats once), before staging's reduction."""
    once = raw.select("_row_key", "_loaded_at", "name", "current_price", "scraped_at", "store", "source", "category",
                      "_export_run_id").dropDuplicates(["_row_key", "_loaded_at"])
    typed = _typed(once).withColumn("price_date", F.to_date("scraped_at_ts"))
    latest = F.max(F.struct("scraped_at_ts", "raw_loaded_at", "_row_key", "price_numeric", "product_name"))
    return (
        typed.groupBy("product_id", "store_name", "category_name", "price_date")
        .agg(
            latest.alias("_l"),
            F.count(F.lit(1)).alias("observations_count"),
            F.avg("price_numeric").alias("avg_price"),
            F.min("price_numeric").alias("min_price"),
            F.max("price_numeric").alias("max_price"),
            F.max("scraped_at_ts").alias("latest_scraped_at"),
        )
        .select(
            "product_id", "store_name", "category_name", "price_date",
            F.col("_l.product_name").alias("product_name"), "observations_count",
            "avg_price", "min_price", "max_price",
            F.col("_l.price_numeric").alias("latest_price"), "latest_scraped_at",
        )
    )


def weekly_price_stats(daily: DataFrame) -> DataFrame:
    """Weekly (ISO week, Monday start) statistics per product from the daily grain."""
    return (
        daily.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("price_date"))))
        .groupBy("product_id", "store_name", "category_name", "week_start")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("latest_price").alias("avg_price"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.min(F.struct("price_date", "product_name", "latest_price")).getField("latest_price").alias("first_price"),
            F.max(F.struct("price_date", "product_name", "latest_price")).getField("latest_price").alias("last_price"),
        )
    )


def _not_null_tests(df: DataFrame, model: str, columns: list[str], extra: dict) -> DataFrame:
    aggs = [F.count_if(F.col(c).isNull()).alias(f"{model}.{c}.not_null") for c in columns]
    aggs += [e.alias(name) for name, e in extra.items()]
    row = df.agg(*aggs)
    names = [f"{model}.{c}.not_null" for c in columns] + list(extra)
    return row.unpivot([], [F.col(f"`{n}`") for n in names], "test_name", "failures")


def model_data_tests(stg: DataFrame, daily: DataFrame, mart: DataFrame, as_of: datetime) -> DataFrame:
    """One row per data test with its failing-row count (recency, duplicates, domains)."""
    cutoff = F.lit(as_of - timedelta(days=2))
    recent_rows = F.count_if(F.coalesce("raw_loaded_at", "scraped_at_ts") >= cutoff)
    stg_tests = _not_null_tests(
        stg, "stg",
        ["product_id", "product_name", "store_name", "category_name", "price_numeric", "scraped_at_ts"],
        {
            "stg.store_name.accepted_values": F.count_if(
                F.col("store_name").isNotNull() & ~F.col("store_name").isin(STORES_ACCEPTED)),
            "price_positive": F.count_if(F.col("price_numeric") <= 0),
            "recent_load": F.when(recent_rows == 0, 1).otherwise(0).cast("long"),
        },
    )
    daily_tests = _not_null_tests(
        daily, "daily",
        ["product_id", "product_name", "store_name", "category_name", "price_date",
         "observations_count", "latest_price", "latest_scraped_at"], {},
    )
    mart_tests = _not_null_tests(
        mart, "mart",
        ["product_id", "product_name", "store_name", "category_name", "price_date",
         "latest_price", "price_trend_direction"],
        {
            "mart.store_name.accepted_values": F.count_if(
                F.col("store_name").isNotNull() & ~F.col("store_name").isin(STORES_ACCEPTED)),
            "mart.price_trend_direction.accepted_values": F.count_if(
                F.col("price_trend_direction").isNotNull()
                & ~F.col("price_trend_direction").isin(TREND_VALUES)),
        },
    )
    dup = (
        stg.groupBy("product_id", "store_name", "category_name", F.to_date("scraped_at_ts"))
        .count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("no_duplicate_day").alias("test_name"), "failures")
    )
    out = stg_tests.unionByName(daily_tests).unionByName(mart_tests).unionByName(dup)
    return out.select(
        "test_name", F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


# ---- jobs -------------------------------------------------------------------

def stg_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return stg_prices(scrape_records(spark, base_dir))


def int_price_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return int_price_daily(stg_prices(scrape_records(spark, base_dir)))


def mart_price_trends_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return mart_price_trends(int_price_daily(stg_prices(scrape_records(spark, base_dir))))


def daily_rollup_all_scrapes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return daily_rollup_all_scrapes(scrape_records(spark, base_dir))


def weekly_price_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return weekly_price_stats(int_price_daily(stg_prices(scrape_records(spark, base_dir))))


def latest_load_time(stg: DataFrame) -> datetime:
    """Greatest load (or scrape) time of the staging rows: the default 'as of'."""
    return stg.agg(F.max(F.coalesce("raw_loaded_at", "scraped_at_ts"))).first()[0]


def model_data_tests_job(spark: SparkSession, base_dir: str, as_of: datetime | None = None) -> DataFrame:
    use_utc(spark)
    stg = stg_prices(scrape_records(spark, base_dir))
    daily = int_price_daily(stg)
    mart = mart_price_trends(daily)
    if as_of is None:
        as_of = latest_load_time(stg)
    return model_data_tests(stg, daily, mart, as_of)


def build_models(spark: SparkSession, base_dir: str, out_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Build staging (a view), daily (inlined) and the mart (a parquet table), then test them.

    Returns the data-test results; the mart is written to ``out_dir/mart_price_trends``.
    """
    use_utc(spark)
    stg = stg_prices(scrape_records(spark, base_dir))
    stg.createOrReplaceTempView("stg_prices")
    daily = int_price_daily(spark.table("stg_prices"))
    mart_path = f"{out_dir.rstrip('/')}/mart_price_trends"
    mart_price_trends(daily).write.mode("overwrite").parquet(mart_path)
    mart = spark.read.parquet(mart_path)
    if as_of is None:
        as_of = latest_load_time(stg)
    return model_data_tests(spark.table("stg_prices"), daily, mart, as_of)


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------
# Independent statements of what the models return, over the raw table
# registered as ``scrape_records``; used by the tests.

_TYPED_SQL = r"""
typed AS (
  SELECT md5(coalesce(coalesce(store, source), '') || coalesce(category, '') || coalesce(name, '')) AS product_id,
         trim(name) AS product_name,
         upper(coalesce(store, source)) AS store_name,
         lower(category) AS category_name,
         TRY_CAST(nullif(regexp_extract(current_price, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS price_numeric,
         CASE WHEN regexp_matches(trim(scraped_at),
                '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
              THEN timezone('UTC', TRY_CAST(trim(scraped_at) AS TIMESTAMPTZ)) END AS scraped_at_ts,
         timezone('UTC', _loaded_at) AS raw_loaded_at, _export_run_id, _row_key
  FROM scrape_records
  WHERE name IS NOT NULL AND current_price IS NOT NULL
)"""

STG_PRICES_SQL = "WITH" + _TYPED_SQL + r"""
SELECT product_id, product_name, store_name, category_name, price_numeric, scraped_at_ts, raw_loaded_at,
       _export_run_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY product_id, store_name, category_name, CAST(scraped_at_ts AS DATE)
           ORDER BY scraped_at_ts DESC, raw_loaded_at DESC NULLS LAST, _row_key DESC NULLS LAST) AS rn
  FROM typed WHERE price_numeric IS NOT NULL AND scraped_at_ts IS NOT NULL)
WHERE rn = 1
"""

INT_PRICE_DAILY_SQL = f"""
WITH stg AS ({STG_PRICES_SQL})
SELECT product_id, product_name, store_name, category_name, CAST(scraped_at_ts AS DATE) AS price_date,
       count(*) AS observations_count, avg(price_numeric) AS avg_price, min(price_numeric) AS min_price,
       max(price_numeric) AS max_price,
       arg_max(price_numeric, (scraped_at_ts, raw_loaded_at, price_numeric)) AS latest_price,
       max(scraped_at_ts) AS latest_scraped_at
FROM stg GROUP BY ALL
"""

MART_PRICE_TRENDS_SQL = f"""
WITH daily AS ({INT_PRICE_DAILY_SQL}),
lagged AS (
  SELECT *, lag(latest_price) OVER w AS previous_price, lag(price_date) OVER w AS previous_price_date
  FROM daily
  WINDOW w AS (PARTITION BY product_id, store_name, category_name
               ORDER BY price_date, product_name NULLS FIRST)
)
SELECT product_id, product_name, store_name, category_name, price_date, observations_count, avg_price,
       min_price, max_price, latest_price, previous_price, latest_price - previous_price AS price_change,
       CASE WHEN previous_price <> 0 THEN (latest_price - previous_price) / previous_price END AS price_change_pct,
       CASE WHEN previous_price IS NULL THEN 'new' WHEN latest_price > previous_price THEN 'increased'
            WHEN latest_price < previous_price THEN 'decreased' ELSE 'unchanged' END AS price_trend_direction,
       previous_price_date, latest_scraped_at
FROM lagged
"""

DAILY_ROLLUP_ALL_SCRAPES_SQL = "WITH" + _TYPED_SQL.replace(
    "FROM scrape_records", "FROM (SELECT DISTINCT ON (_row_key, _loaded_at) * FROM scrape_records)") + r"""
SELECT product_id, store_name, category_name, CAST(scraped_at_ts AS DATE) AS price_date,
       arg_max(product_name, (scraped_at_ts, raw_loaded_at, _row_key)) AS product_name,
       count(*) AS observations_count, avg(price_numeric) AS avg_price, min(price_numeric) AS min_price,
       max(price_numeric) AS max_price,
       arg_max(price_numeric, (scraped_at_ts, raw_loaded_at, _row_key)) AS latest_price,
       max(scraped_at_ts) AS latest_scraped_at
FROM typed WHERE price_numeric IS NOT NULL AND scraped_at_ts IS NOT NULL
GROUP BY product_id, store_name, category_name, CAST(scraped_at_ts AS DATE)
"""

WEEKLY_PRICE_STATS_SQL = f"""
WITH daily AS ({INT_PRICE_DAILY_SQL})
SELECT product_id, store_name, category_name, CAST(date_trunc('week', price_date) AS DATE) AS week_start,
       count(*) AS days, avg(latest_price) AS avg_price, min(min_price) AS min_price, max(max_price) AS max_price,
       arg_min(latest_price, (price_date, product_name)) AS first_price,
       arg_max(latest_price, (price_date, product_name)) AS last_price
FROM daily GROUP BY ALL
"""
