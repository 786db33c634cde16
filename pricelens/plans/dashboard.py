"""Dashboard aggregates over the analysis rows, and their export.

Analysis rows: exact repeats once, a price read leniently from the text
(comma as decimal point) and kept when positive, an ISO scrape time, and
store / category normalised to lower case.
"""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.prices import clean_number, first_number
from pricelens.functions.times import parse_iso
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.tables import exists, scrape_records, settle

PAYLOADS = ["kpis", "price_by_store", "price_by_category", "time_series_by_store",
            "heatmap_store_category", "top_discounts", "recommendations"]
PIVOT_STORES = {"ebay": "ebay", "jumia": "jumia", "sport-direct": "sport_direct"}
UNKNOWN = "unknown"
ENVELOPE_FIELDS = ["generated_at", "source_file"]
SERVED_ORDER = {"top_discounts": "-discount", "time_series_by_store": "scraped_date"}


def analysis_rows(raw: DataFrame, *others: Column) -> DataFrame:
    """Raw rows fit for analysis; ``others`` are further columns of the raw rows to keep."""
    # Project before removing repeats so the shuffle carries only what is used.
    once = raw.select("_row_key", "_loaded_at", "name", "stars", "current_price", "scraped_at", "store", "source",
                      "category", "discount", *others).dropDuplicates(["_row_key", "_loaded_at"])
    kept = once.columns[10:]
    return (
        once.select(
            "_row_key", "name", "stars",
            clean_number(F.col("current_price")).alias("price"),
            parse_iso(F.col("scraped_at")).alias("time"),
            F.coalesce(F.lower(F.trim("store")), F.lower(F.trim("source"))).alias("store"),
            F.lower(F.trim("category")).alias("category"),
            first_number(F.col("discount")).alias("discount"),
            *kept,
        )
        .where((F.col("price") > 0) & F.col("time").isNotNull())
    )


def kpis(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("store").alias("total_stores"),
        F.count_distinct("category").alias("total_categories"),
        F.avg("price").alias("average_price"),
        F.median("price").alias("median_price"),
        F.min("price").alias("minimum_price"),
        F.max("price").alias("maximum_price"),
        F.avg("discount").alias("average_discount"),
        F.min("time").alias("first_scrape"),
        F.max("time").alias("last_scrape"),
    )


def price_by(rows: DataFrame, column: str) -> DataFrame:
    """Price statistics per value of ``column`` (null its own group), by median."""
    return (
        rows.groupBy(F.col(column).alias("key"))
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.avg("price").alias("average_price"),
            F.median("price").alias("median_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.stddev_samp("price").alias("std_price"),
        )
        .orderBy(F.col("median_price").asc(), F.col("key").asc_nulls_first())
    )


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != UNKNOWN)


def time_series_by_store(rows: DataFrame) -> DataFrame:
    return (
        rows.where(_known("store"))
        .groupBy(F.to_date("time").alias("scraped_date"), "store")
        .agg(F.count(F.lit(1)).alias("products"), F.avg("price").alias("average_price"),
             F.median("price").alias("median_price"))
        .orderBy("scraped_date", "store")
    )


def heatmap_store_category(rows: DataFrame) -> DataFrame:
    cells = (
        rows.where(_known("store") & _known("category"))
        .groupBy("store", "category")
        .agg(F.count(F.lit(1)).alias("products"), F.median("price").alias("median_price"),
             F.avg("price").alias("average_price"))
    )
    # One row of bounds over store x category cells.
    bounds = cells.agg(F.min("median_price").alias("_lo"), F.max("median_price").alias("_hi"))
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.5)).otherwise(
        (F.col("median_price") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return cells.crossJoin(F.broadcast(bounds)).select(
        "store", "category", "products", "median_price", "average_price", scaled.alias("scaled"))


def median_series_pivot(series: DataFrame) -> DataFrame:
    """Dates by store matrix of daily medians for the known shops; gaps stay null."""
    p = series.groupBy("scraped_date").pivot("store", list(PIVOT_STORES)).agg(F.first("median_price"))
    return p.select("scraped_date", *[F.col(f"`{s}`").alias(c) for s, c in PIVOT_STORES.items()]) \
        .orderBy("scraped_date")


def top_discounts(rows: DataFrame, k: int = 20) -> DataFrame:
    top = rows.where(F.col("discount").isNotNull()).orderBy(
        F.col("discount").desc(), F.col("price").asc(), F.col("_row_key").asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("discount").desc(), F.col("price").asc(), F.col("_row_key").asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "store", "category", "name", "price",
        "discount", first_number(F.col("stars")).alias("stars"), "_row_key",
    )


def global_report(raw: DataFrame) -> DataFrame:
    """Long report: row counts, overall price statistics, rows per store and category."""
    rows = analysis_rows(raw)
    counts = raw.agg(F.count(F.lit(1)).alias("raw")).crossJoin(rows.agg(F.count(F.lit(1)).alias("valid")))
    counts = counts.unpivot([], ["raw", "valid"], "item", "value").withColumn("section", F.lit("rows"))
    overall = rows.agg(
        F.avg("price").alias("mean"), F.median("price").alias("median"),
        F.stddev_samp("price").alias("std"), F.min("price").alias("min"), F.max("price").alias("max"),
    ).unpivot([], ["mean", "median", "std", "min", "max"], "item", "value").withColumn("section", F.lit("overall"))
    per = [
        rows.groupBy(F.coalesce(F.col(c), F.lit("null")).alias("item")).agg(F.count(F.lit(1)).alias("value"))
        .withColumn("section", F.lit(c))
        for c in ("store", "category")
    ]
    out = counts.select("section", "item", F.col("value").cast("double").alias("value"))
    for part in [overall, *per]:
        out = out.unionByName(part.select("section", "item", F.col("value").cast("double").alias("value")))
    return out


def summarize_by_group(rows: DataFrame) -> DataFrame:
    parts = []
    for dim in ("store", "category"):
        parts.append(
            rows.groupBy(F.col(dim).alias("group_value")).agg(
                F.count(F.lit(1)).alias("count"), F.avg("price").alias("mean"),
                F.median("price").alias("median"),
                F.coalesce(F.stddev_samp("price"), F.lit(0.0)).alias("std"),
                F.min("price").alias("min"), F.max("price").alias("max"),
            ).withColumn("dimension", F.lit(dim))
        )
    return parts[0].unionByName(parts[1]).select(
        "dimension", "group_value", "count", "mean", "median", "std", "min", "max"
    ).orderBy("dimension", F.col("mean").desc())


def recommendations(rows: DataFrame) -> DataFrame:
    """Short advice rows derived from the aggregates (cheapest shop, deepest discounts)."""
    by_store = price_by(rows.where(_known("store")), "store")
    cheapest = by_store.orderBy("median_price", "key").limit(1).select(
        F.lit(1).alias("priority"),
        F.concat(F.lit("Buy from "), F.col("key"), F.lit(" first")).alias("text"),
        F.concat(F.lit("lowest median price: "), F.format_number("median_price", 2)).alias("justification"),
    )
    deep = rows.where(_known("category") & F.col("discount").isNotNull()).groupBy("category").agg(
        F.avg("discount").alias("d")).orderBy(F.col("d").desc(), "category").limit(1).select(
        F.lit(2).alias("priority"),
        F.concat(F.lit("Watch "), F.col("category"), F.lit(" for deals")).alias("text"),
        F.concat(F.lit("highest average discount: "), F.format_number("d", 1), F.lit("%")).alias("justification"),
    )
    return cheapest.unionByName(deep)


def dashboard_payloads(rows: DataFrame) -> dict[str, DataFrame]:
    return {
        "kpis": kpis(rows),
        "price_by_store": price_by(rows, "store"),
        "price_by_category": price_by(rows, "category"),
        "time_series_by_store": time_series_by_store(rows),
        "heatmap_store_category": heatmap_store_category(rows),
        "top_discounts": top_discounts(rows),
        "recommendations": recommendations(rows),
    }


def _export_form(df: DataFrame) -> DataFrame:
    """Floats to 2 decimals (NaN to null), times to ISO text."""
    cols = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if t in ("double", "float"):
            c = F.round(F.nanvl(c, F.lit(None).cast("double")), 2)
        elif t in ("timestamp", "timestamp_ntz"):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        elif t == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def dashboard_export(raw: DataFrame, generated_at: datetime, out_dir: str | None = None,
                     mode: str = "overwrite", dry_run: bool = True) -> DataFrame:
    """Write one JSON envelope {generated_at, data} per payload plus a manifest.

    Each payload is also loaded into its own parquet table under
    ``out_dir/tables`` with ``mode`` 'overwrite' (truncate) or 'append'.
    With ``dry_run`` nothing is written and the manifest lists the planned
    row counts.  Payloads are aggregates of bounded size, so an envelope is
    built as one row.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode is 'overwrite' or 'append'")
    spark = raw.sparkSession
    writes = not dry_run and out_dir is not None
    rows = settle(analysis_rows(raw), "analysis-rows") if writes else analysis_rows(raw)
    payloads = {k: _export_form(v) for k, v in dashboard_payloads(rows).items()}
    if writes:  # Each payload is counted and written twice.
        payloads = {k: settle(v, "dashboard-payload") for k, v in payloads.items()}
    manifest = None
    for name, df in payloads.items():
        part = df.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("payload"), "records", F.lit(generated_at).alias("generated_at"))
        manifest = part if manifest is None else manifest.unionByName(part)
    if not writes:
        return manifest
    base = out_dir.rstrip("/")
    for name, df in payloads.items():
        env = df.agg(F.collect_list(F.struct(*df.columns)).alias("data")).select(
            F.lit(generated_at.isoformat()).alias("generated_at"), "data")
        env.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(f"{base}/json/{name}")
        df.withColumn("generated_at", F.lit(generated_at)).write.mode(mode).parquet(f"{base}/tables/{name}")
    manifest = settle(manifest, "dashboard-manifest")
    files = [f"json/{n}" for n in payloads]
    summary = manifest.agg(F.sum("records").alias("record_count")).first()[0]
    spark.createDataFrame(
        [(generated_at.isoformat(), int(summary or 0), json.dumps(files), json.dumps(PAYLOADS))],
        "generated_at string, record_count long, files string, contract string",
    ).coalesce(1).write.mode("overwrite").json(f"{base}/json/manifest")
    return manifest


def served_payload(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One row with a stored dashboard table as JSON: one object for the KPIs, else an array of records.

    Records of unknown shops or categories are left out, those without one
    are served.  ``found`` is false where the table is missing or empty.
    """
    path = f"{out_dir.rstrip('/')}/tables/{name}"
    missing = spark.range(1).select(
        F.lit(name).alias("payload"), F.lit(None).cast("timestamp").alias("generated_at"), F.lit(False).alias("found"),
        F.lit(0).cast("long").alias("records"), F.lit(None).cast("string").alias("data"),
    )
    if not exists(spark, path):
        return missing
    table = spark.read.parquet(path)
    fields = [c for c in table.columns if c not in ENVELOPE_FIELDS]
    known = F.lit(True)
    for c in {"store", "category", "key"} & set(fields):
        known = known & (F.coalesce(F.lower(F.trim(c)), F.lit("")) != UNKNOWN)
    place = F.expr(SERVED_ORDER.get(name, "0"))
    record = F.struct(place.alias("place"), F.struct(*fields).alias("record"))
    rows = F.array_sort(F.collect_list(F.when(known, record)))
    served = table.agg(F.max("generated_at").alias("generated_at"), F.count("*").alias("stored"), rows.alias("rows")).where("stored > 0")
    records = F.col("rows.record")
    whole = {"ignoreNullFields": "false"}
    data = F.to_json(F.get(records, F.lit(0)), whole) if name == "kpis" else F.to_json(records, whole)
    found = served.select(F.lit(name).alias("payload"), "generated_at", F.lit(True).alias("found"), F.size("rows").cast("long").alias("records"), data.alias("data"))
    return missing.join(found.select("payload"), "payload", "left_anti").unionByName(found)


def serve_dashboard_payloads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The payloads that the dashboard shows, read from the tables that :func:`dashboard_export` has loaded."""
    return reduce(DataFrame.union, [served_payload(spark, out_dir, name) for name in PAYLOADS if name != "recommendations"])


def approx_median_price_by_store_day(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate median per store (rank error at most n / accuracy)."""
    return (
        rows.where(_known("store"))
        .groupBy(F.to_date("time").alias("scraped_date"), "store")
        .agg(F.count(F.lit(1)).alias("products"),
             F.percentile_approx("price", 0.5, accuracy).alias("approx_median"))
    )


def approx_distinct_listings_by_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct listings per site and day with HyperLogLog++ (relative error ~rsd)."""
    from pricelens.functions.listings import canonical_url
    return (
        raw.withColumn("_t", parse_iso(F.col("scraped_at"))).where(F.col("_t").isNotNull())
        .groupBy(F.to_date("_t").alias("scrape_date"), F.lower(F.trim("store")).alias("site"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.approx_count_distinct(canonical_url(F.col("store"), F.col("product_url")), rsd).alias("approx_listings"))
    )


# ---- jobs -------------------------------------------------------------------

def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return analysis_rows(scrape_records(spark, base_dir))


def dashboard_kpis_job(spark, base_dir):
    return kpis(_rows(spark, base_dir))


def price_by_store_job(spark, base_dir):
    return price_by(_rows(spark, base_dir), "store")


def price_by_category_job(spark, base_dir):
    return price_by(_rows(spark, base_dir), "category")


def time_series_by_store_job(spark, base_dir):
    return time_series_by_store(_rows(spark, base_dir))


def heatmap_store_category_job(spark, base_dir):
    return heatmap_store_category(_rows(spark, base_dir))


def median_series_pivot_job(spark, base_dir):
    return median_series_pivot(time_series_by_store(_rows(spark, base_dir)))


def top_discounts_job(spark, base_dir, k: int = 20):
    return top_discounts(_rows(spark, base_dir), k)


def global_report_job(spark, base_dir):
    use_utc(spark)
    return global_report(scrape_records(spark, base_dir))


def summarize_by_group_job(spark, base_dir):
    return summarize_by_group(_rows(spark, base_dir))


def dashboard_export_job(spark, base_dir, generated_at: datetime | None = None, out_dir=None,
                         mode="overwrite", dry_run=False):
    """Export into ``out_dir``, by default a new folder."""
    use_utc(spark)
    raw = scrape_records(spark, base_dir)
    if generated_at is None:
        generated_at = analysis_rows(raw).agg(F.max("time")).first()[0]
    return dashboard_export(raw, generated_at, out_dir or new_work_dir(spark, "dashboard"), mode, dry_run)


def serve_dashboard_payloads_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve the tables in ``out_dir``; without one, export the given raw rows first."""
    use_utc(spark)
    if out_dir is None:
        out_dir = new_work_dir(spark, "dashboard")
        dashboard_export_job(spark, base_dir, out_dir=out_dir)
    return serve_dashboard_payloads(spark, out_dir)


def approx_median_price_by_store_day_job(spark, base_dir):
    return approx_median_price_by_store_day(_rows(spark, base_dir))


def approx_distinct_listings_by_day_job(spark, base_dir):
    use_utc(spark)
    return approx_distinct_listings_by_day(scrape_records(spark, base_dir))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

ANALYSIS_ROWS_SQL = r"""
analysis AS (
  SELECT _row_key, name, stars, price, time, store, category, discount FROM (
    SELECT _row_key, name, stars,
           CASE WHEN lower(regexp_replace(current_price, '\s', '', 'g')) IN ('', 'none', 'null', 'n/a', 'nan') THEN NULL
                ELSE TRY_CAST(replace(nullif(regexp_extract(regexp_replace(current_price, '\s', '', 'g'),
                                                            '-?\d+(?:[.,]\d+)?'), ''), ',', '.') AS DOUBLE) END AS price,
           CASE WHEN regexp_matches(trim(scraped_at),
                  '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
                THEN timezone('UTC', TRY_CAST(trim(scraped_at) AS TIMESTAMPTZ)) END AS time,
           coalesce(lower(trim(store)), lower(trim(source))) AS store,
           lower(trim(category)) AS category,
           TRY_CAST(nullif(regexp_extract(discount, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS discount
    FROM (SELECT DISTINCT ON (_row_key, _loaded_at) * FROM scrape_records))
  WHERE price > 0 AND time IS NOT NULL
)"""

DASHBOARD_KPIS_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT count(*) AS total_products, count(DISTINCT store) AS total_stores, count(DISTINCT category) AS total_categories,
       avg(price) AS average_price, median(price) AS median_price, min(price) AS minimum_price,
       max(price) AS maximum_price, avg(discount) AS average_discount, min(time) AS first_scrape,
       max(time) AS last_scrape
FROM analysis
"""

PRICE_BY_STORE_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT store AS key, count(*) AS products, avg(price) AS average_price, median(price) AS median_price,
       min(price) AS min_price, max(price) AS max_price, stddev_samp(price) AS std_price
FROM analysis GROUP BY store
"""

PRICE_BY_CATEGORY_SQL = PRICE_BY_STORE_SQL.replace("store AS key", "category AS key").replace(
    "GROUP BY store", "GROUP BY category")

TIME_SERIES_BY_STORE_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT CAST(time AS DATE) AS scraped_date, store, count(*) AS products, avg(price) AS average_price,
       median(price) AS median_price
FROM analysis WHERE store IS NOT NULL AND store <> 'unknown' GROUP BY 1, 2
"""

TOP_DISCOUNTS_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY discount DESC, price ASC, _row_key ASC NULLS FIRST) AS INTEGER) AS rank,
       store, category, name, price, discount,
       TRY_CAST(nullif(regexp_extract(stars, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS stars, _row_key
FROM analysis WHERE discount IS NOT NULL
ORDER BY discount DESC, price ASC, _row_key ASC NULLS FIRST LIMIT 20
"""

HEATMAP_STORE_CATEGORY_SQL = "WITH" + ANALYSIS_ROWS_SQL + r""",
cells AS (
  SELECT store, category, count(*) AS products, median(price) AS median_price, avg(price) AS average_price
  FROM analysis WHERE store IS NOT NULL AND store <> 'unknown' AND category IS NOT NULL AND category <> 'unknown'
  GROUP BY 1, 2
), b AS (SELECT min(median_price) AS lo, max(median_price) AS hi FROM cells)
SELECT store, category, products, median_price, average_price,
       CASE WHEN hi = lo THEN 0.5 ELSE (median_price - lo) / (hi - lo) END AS scaled
FROM cells, b
"""

MEDIAN_SERIES_PIVOT_SQL = f"""
WITH s AS ({TIME_SERIES_BY_STORE_SQL})
SELECT scraped_date, max(median_price) FILTER (WHERE store = 'ebay') AS ebay,
       max(median_price) FILTER (WHERE store = 'jumia') AS jumia,
       max(median_price) FILTER (WHERE store = 'sport-direct') AS sport_direct
FROM s GROUP BY scraped_date
"""

SUMMARIZE_BY_GROUP_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT 'store' AS dimension, store AS group_value, count(*) AS count, avg(price) AS mean, median(price) AS median,
       coalesce(stddev_samp(price), 0.0) AS std, min(price) AS min, max(price) AS max
FROM analysis GROUP BY store
UNION ALL
SELECT 'category', category, count(*), avg(price), median(price), coalesce(stddev_samp(price), 0.0), min(price), max(price)
FROM analysis GROUP BY category
"""

GLOBAL_REPORT_SQL = "WITH" + ANALYSIS_ROWS_SQL + r"""
SELECT 'rows' AS section, 'raw' AS item, CAST(count(*) AS DOUBLE) AS value FROM scrape_records
UNION ALL SELECT 'rows', 'valid', count(*) FROM analysis
UNION ALL SELECT 'overall', 'mean', avg(price) FROM analysis
UNION ALL SELECT 'overall', 'median', median(price) FROM analysis
UNION ALL SELECT 'overall', 'std', stddev_samp(price) FROM analysis
UNION ALL SELECT 'overall', 'min', min(price) FROM analysis
UNION ALL SELECT 'overall', 'max', max(price) FROM analysis
UNION ALL SELECT 'store', coalesce(store, 'null'), count(*) FROM analysis GROUP BY coalesce(store, 'null')
UNION ALL SELECT 'category', coalesce(category, 'null'), count(*) FROM analysis GROUP BY coalesce(category, 'null')
"""
