"""Catalogue reads: product cards, list/search pages, totals, detail, history, compare.

The order of work follows the service: filters first, then the latest
scrape per listing, then one card per group, then sort and page.  A price
filter can therefore surface an older scrape of a listing whose newest price
lies outside the bounds; that is intended.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.listings import (
    API_TO_RAW_CATEGORIES, canonical_url, card_group, discount_pct, in_stock, map_category, rating,
)
from pricelens.functions.prices import first_number, whole_cast
from pricelens.functions.text import clean_title, collapse_ws, first_token
from pricelens.functions.times import parse_strict
from pricelens.operators.latest import latest_per
from pricelens.operators.ordering import ordered_cumsum
from pricelens.session import use_utc
from pricelens.sources.tables import scrape_records

SORTS = ("newest", "price_asc", "price_desc", "rating", "discount")
MAX_PAGE_SIZE = 200
MAX_COMPARE = 4
LISTING_ORDER = ["scraped_at", "_row_key", "_loaded_at"]
# Columns a product card is built from, in raw-table order.  Naming them
# keeps the scan to these columns (the latest-row aggregate would otherwise
# carry every raw column); after the ordering keys they also decide between
# rows that agree on every key, the same way in the SQL statements below.
CARD_COLUMNS = ["name", "current_price", "price_before_discount", "discount", "stars", "availability", "product_url",
                "image_url", "source", "store", "category", "scraped_at", "_row_key", "_loaded_at", "price",
                "canonical_url", "canonical_product_id"]

def priced_rows(raw: DataFrame) -> DataFrame:
    """Rows whose whole price text is a number, with the listing identity."""
    return (
        raw.withColumn("price", whole_cast(F.col("current_price")))
        .where(F.col("price").isNotNull())
        .withColumn("canonical_url", canonical_url(F.col("store"), F.col("product_url")))
        .withColumn("canonical_product_id", F.sha2(F.col("canonical_url"), 256))
    )


def card_fields(df: DataFrame, *others: Column | str) -> DataFrame:
    """Parsed card of raw rows; ``others`` are further columns to keep."""
    title = clean_title(F.col("name"))
    original = whole_cast(F.col("price_before_discount"))
    return df.select(
        "canonical_product_id",
        title.alias("title"),
        first_token(title).alias("brand"),
        F.lower("store").alias("site"),
        F.col("product_url").alias("listing_url"),
        "image_url",
        "price",
        original.alias("original_price"),
        discount_pct(F.col("price"), original).alias("discount_pct"),
        rating(F.col("stars")).alias("rating"),
        in_stock(F.col("availability")).alias("in_stock"),
        map_category(F.col("category")).alias("category"),
        "scraped_at",
        *others,
    )


def listing_cards(raw: DataFrame) -> DataFrame:
    """Current card per listing: its latest priced scrape, parsed."""
    latest = latest_per(priced_rows(raw), ["canonical_url"], LISTING_ORDER, CARD_COLUMNS)
    return card_fields(latest)


def product_detail(raw: DataFrame) -> DataFrame:
    """Latest priced snapshot of every listing id."""
    latest = latest_per(priced_rows(raw), ["canonical_product_id"], LISTING_ORDER, CARD_COLUMNS)
    return card_fields(latest).select(
        "canonical_product_id", "title", "site", "listing_url", "price", "original_price",
        "discount_pct", "in_stock", "scraped_at",
    )


def site_token(value: str) -> str:
    """'jumia', 'Jumia.ma' and 'jumia.co.ma' all name the shop 'jumia'."""
    return value.lower().split(".")[0].strip()


def catalog_cards(
    raw: DataFrame,
    sites: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    q: str | None = None,
) -> DataFrame:
    """Cards after filters, latest-per-listing and best-per-group (unsorted)."""
    if min_price is not None and max_price is not None and max_price < min_price:
        raise ValueError("max_price must be at least min_price")
    rows = priced_rows(raw)
    if sites:
        rows = rows.where(F.lower("store").isin([site_token(s) for s in sites]))
    if categories:
        rows = rows.where(F.col("category").isin(list(categories)))
    if min_price is not None:
        rows = rows.where(F.col("price") >= F.lit(float(min_price)))
    if max_price is not None:
        rows = rows.where(F.col("price") <= F.lit(float(max_price)))
    if q is not None:
        rows = rows.where(F.contains(F.lower("name"), F.lower(F.lit(q))))
    latest = latest_per(rows, ["canonical_url"], LISTING_ORDER, CARD_COLUMNS)
    grouped = latest.withColumn(
        "_group", card_group(F.col("store"), F.col("name"), F.col("canonical_product_id"))
    )
    # Cheapest listing of a group (only eBay groups hold several), then newest.
    return latest_per(grouped, ["_group"], [-F.col("price"), "scraped_at", "_row_key", "_loaded_at"])


def _sort_exprs(sort: str) -> list[Column]:
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; use one of {SORTS}")
    before = whole_cast(F.col("price_before_discount"))
    key = {
        "newest": [F.col("scraped_at").desc_nulls_last()],
        "price_asc": [F.col("price").asc_nulls_last()],
        "price_desc": [F.col("price").desc_nulls_last()],
        "rating": [first_number(F.col("stars")).desc_nulls_last()],
        "discount": [F.when(before != 0, (before - F.col("price")) / before).desc_nulls_last()],
    }[sort]
    return key + [F.col("canonical_product_id").asc_nulls_first()]


def catalog_page(cards: DataFrame, sort: str = "newest", page: int = 1, limit: int = 48) -> DataFrame:
    """One sorted page of cards with overall positions and the card total.

    eBay rows without a name share one card, which is shown but not counted.
    """
    if page < 1 or not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"page must be >= 1 and limit within 1..{MAX_PAGE_SIZE}")
    order = _sort_exprs(sort)
    offset = (page - 1) * limit
    top = cards.orderBy(*order).offset(offset).limit(limit)
    # Positions over at most ``limit`` rows: a tiny single-partition window.
    w = Window.orderBy(*order)
    paged = top.withColumn("position", (F.row_number().over(w) + offset).cast("int"))
    total = cards.agg(F.count("_group").alias("total"))
    return paged.crossJoin(F.broadcast(total)).select(
        "position", "canonical_product_id", "name", F.lower("store").alias("site"), "price",
        "scraped_at", "total",
    )


def list_products(raw: DataFrame, sites=None, categories=None, min_price=None, max_price=None,
                  sort: str = "newest", page: int = 1, limit: int = 48) -> DataFrame:
    return catalog_page(catalog_cards(raw, sites, categories, min_price, max_price), sort, page, limit)


def search_products(raw: DataFrame, q: str, sites=None, categories=None, min_price=None,
                    max_price=None, sort: str = "newest", page: int = 1, limit: int = 48) -> DataFrame:
    """Cards whose name contains ``q`` (literal, case-insensitive)."""
    return catalog_page(catalog_cards(raw, sites, categories, min_price, max_price, q=q), sort, page, limit)


def catalog_by_category_api(raw: DataFrame, api_category: str) -> DataFrame:
    """Catalogue for an API category, through its raw (case-sensitive) values."""
    if api_category not in API_TO_RAW_CATEGORIES:
        raise ValueError(f"unknown category {api_category!r}")
    return list_products(raw, categories=API_TO_RAW_CATEGORIES[api_category])


def catalog_total(raw: DataFrame) -> DataFrame:
    """Distinct cards and listings per site and raw category."""
    rows = priced_rows(raw).withColumn(
        "_group", card_group(F.col("store"), F.col("name"), F.sha2(F.col("product_url"), 256))
    )
    return rows.groupBy(F.lower("store").alias("site"), F.col("category")).agg(
        F.count_distinct("_group").alias("cards"),
        F.count_distinct("canonical_url").alias("listings"),
    )


def history_points(raw: DataFrame, start=None, end=None, site: str | None = None) -> DataFrame:
    pts = priced_rows(raw).withColumn("time", parse_strict(F.col("scraped_at"))).where(F.col("time").isNotNull())
    if start is not None:
        pts = pts.where(F.col("time") >= F.lit(start))
    if end is not None:
        pts = pts.where(F.col("time") <= F.lit(end))
    if site is not None:
        pts = pts.where(F.lower("store") == site)
    return pts


def price_history(raw: DataFrame, start: datetime | None = None, end: datetime | None = None,
                  as_of: datetime | None = None, site: str | None = None) -> DataFrame:
    """Ordered price points per listing over a time range with summary statistics.

    The point array of one listing is bounded by the requested time range.
    """
    if start is not None and end is not None and not end > start:
        raise ValueError("end must be after start")
    pts = history_points(raw, start, end, site)
    floor_from = F.lit(as_of - timedelta(days=30)) if as_of is not None else None
    floor_expr = F.min(F.when(F.col("time") >= floor_from, F.col("price"))) if floor_from is not None \
        else F.lit(None).cast("double")
    return pts.groupBy("canonical_product_id").agg(
        F.array_sort(F.collect_list(F.struct("time", "price", F.lower("store").alias("site")))).alias("points"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.round(F.avg("price"), 4).alias("mean_price"),
        F.round(F.median("price"), 4).alias("median_price"),
        floor_expr.alias("floor_30d"),
    )


def dedupe_ids(ids: Sequence[str]) -> list[str]:
    """Unique ids in first-seen order; at most four may be compared."""
    seen: list[str] = []
    for i in ids:
        if i not in seen:
            seen.append(i)
    if not 1 <= len(seen) <= MAX_COMPARE:
        raise ValueError(f"compare takes 1 to {MAX_COMPARE} distinct ids")
    return seen


def compare_products(raw: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Latest snapshot of up to four listings, with cheapest, dearest and the gap."""
    wanted = dedupe_ids(ids)
    spark = raw.sparkSession
    slots = spark.createDataFrame([(i + 1, x) for i, x in enumerate(wanted)], "slot int, canonical_product_id string")
    snaps = (
        priced_rows(raw).join(F.broadcast(slots), "canonical_product_id", "left_semi")
    )
    latest = latest_per(snaps, ["canonical_product_id"], LISTING_ORDER, CARD_COLUMNS)
    rows = card_fields(latest).join(F.broadcast(slots), "canonical_product_id")
    summary = rows.agg(
        F.min(F.struct("price", "slot", "canonical_product_id")).getField("canonical_product_id").alias("cheapest_id"),
        F.max(F.struct("price", -F.col("slot"), "canonical_product_id")).getField("canonical_product_id").alias("dearest_id"),
        F.min("price").alias("_lo"), F.max("price").alias("_hi"), F.count(F.lit(1)).alias("_n"),
    )
    gap = F.when((F.col("_lo") != 0) & (F.col("_n") >= 2),
                 F.round((F.col("_hi") - F.col("_lo")) / F.col("_lo") * 100, 2))
    return rows.crossJoin(summary).select(
        "slot", "canonical_product_id", "title", "site", "price", "cheapest_id", "dearest_id",
        gap.alias("gap_pct"),
    )


def latest_site_prices(raw: DataFrame) -> DataFrame:
    """Latest price per product title and site, with the number of listings behind it."""
    key = F.lower(F.trim(collapse_ws(F.regexp_replace("name", r"(?i)opens in a new window or tab", ""), unicode=False)))
    rows = priced_rows(raw).withColumn("product_key", key).where(F.col("product_key") != "")
    rows = rows.withColumn("site", F.lower("store"))
    return rows.groupBy("product_key", "site").agg(
        F.max(F.struct(*[F.col(c) for c in LISTING_ORDER], "price", "product_url")).alias("_l"),
        F.count_distinct("canonical_url").alias("listings"),
    ).select(
        "product_key", "site", F.col("_l.price").alias("price"),
        F.col("_l.product_url").alias("listing_url"), F.col("_l.scraped_at").alias("scraped_at"),
        "listings",
    )


def search_relevance(raw: DataFrame, q: str) -> DataFrame:
    """Score search hits: exact title 3, prefix 2, substring 1; rank shorter titles first."""
    cards = catalog_cards(raw, q=q)
    t = F.lower(clean_title(F.col("name")))
    qq = q.strip().lower()
    level = F.when(t == qq, 3).when(t.startswith(F.lit(qq)), 2).otherwise(1)
    scored = cards.select("canonical_product_id", level.alias("score"), F.length(t).alias("_len"))
    ranked = ordered_cumsum(
        scored, [F.col("score").desc(), F.col("_len").asc_nulls_first(), F.col("canonical_product_id").asc_nulls_first()],
        out="rank",
    )
    return ranked.select("canonical_product_id", F.col("score").cast("int"), F.col("rank").cast("int"))


# ---- jobs -------------------------------------------------------------------

DEFAULT_QUERY = "gloves"


def listing_cards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_cards(scrape_records(spark, base_dir))


def product_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_detail(scrape_records(spark, base_dir))


def list_products_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return list_products(scrape_records(spark, base_dir), **params)


def search_products_job(spark: SparkSession, base_dir: str, q: str = DEFAULT_QUERY, **params) -> DataFrame:
    return search_products(scrape_records(spark, base_dir), q, **params)


def catalog_by_category_api_job(spark: SparkSession, base_dir: str, api_category: str = "combat_boxing_mma") -> DataFrame:
    return catalog_by_category_api(scrape_records(spark, base_dir), api_category)


def catalog_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_total(scrape_records(spark, base_dir))


def latest_point_time(raw: DataFrame) -> datetime:
    """Greatest strictly parsed scrape time: the default 'as of' for history jobs."""
    return raw.agg(F.max(parse_strict(F.col("scraped_at")))).first()[0]


def price_history_job(spark: SparkSession, base_dir: str, start=None, end=None, as_of=None, site=None) -> DataFrame:
    use_utc(spark)
    raw = scrape_records(spark, base_dir)
    if as_of is None:
        as_of = latest_point_time(raw)
    return price_history(raw, start, end, as_of, site)


def most_scraped_ids(raw: DataFrame, k: int) -> list[str]:
    """Ids of the k listings with the most priced scrapes (a default for comparisons)."""
    top = (priced_rows(raw).groupBy("canonical_product_id").count()
           .orderBy(F.col("count").desc(), "canonical_product_id").limit(k).collect())
    return [r[0] for r in top]


def compare_products_job(spark: SparkSession, base_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    raw = scrape_records(spark, base_dir)
    return compare_products(raw, ids or most_scraped_ids(raw, MAX_COMPARE))


def latest_site_prices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_site_prices(scrape_records(spark, base_dir))


def search_relevance_job(spark: SparkSession, base_dir: str, q: str = DEFAULT_QUERY) -> DataFrame:
    return search_relevance(scrape_records(spark, base_dir), q)


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

def sql_round_half_up(expr: str, digits: int) -> str:
    """Half-up rounding of a double's shortest decimal form (as Spark rounds doubles)."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


# Rows that agree on every ordering key are told apart by the card columns
# (greatest first), in the same order as the Spark jobs.
_TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in CARD_COLUMNS[:11])

PRICED_ROWS_SQL = r"""
priced AS (
  SELECT *, TRY_CAST(trim(current_price) AS DOUBLE) AS price,
         CASE WHEN lower(store) = 'ebay' THEN regexp_replace(product_url, '[?#].*$', '') ELSE product_url END
           AS canonical_url
  FROM scrape_records
  WHERE regexp_matches(trim(current_price), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
)"""

_CARD_SELECT_SQL = r"""
  SELECT sha256(canonical_url) AS canonical_product_id, title,
         CASE WHEN coalesce(title, '') = '' THEN 'unknown'
              ELSE regexp_split_to_array(title, '[\s\x{00A0}]+')[1] END AS brand,
         lower(store) AS site, product_url AS listing_url, image_url, price,
         original_price,
         CASE WHEN original_price > 0 AND price <= original_price
              THEN """ + sql_round_half_up("(original_price - price) / original_price * 100", 2) + r""" END AS discount_pct,
         CASE WHEN stars_n BETWEEN 0 AND 5 THEN stars_n END AS rating,
         CASE WHEN coalesce(lower(trim(availability)), '') = '' THEN true
              ELSE NOT (contains(lower(trim(availability)), 'out') OR contains(lower(trim(availability)), 'unavail')
                        OR lower(trim(availability)) = 'sold') END AS in_stock,
         CASE lower(trim(category)) WHEN 'basketball' THEN 'team_basketball' WHEN 'football' THEN 'team_football'
              WHEN 'volleyball' THEN 'team_volleyball' WHEN 'racket-sports' THEN 'team_racket'
              WHEN 'combat-sports' THEN 'combat_boxing_mma' ELSE 'strength_home_gym' END AS category,
         scraped_at
  FROM (SELECT *, trim(replace(name, 'Opens in a new window or tab', '')) AS title,
               CASE WHEN regexp_matches(trim(price_before_discount), '^[+-]?(\d+(\.\d*)?|\.\d+)$')
                    THEN TRY_CAST(trim(price_before_discount) AS DOUBLE) END AS original_price,
               TRY_CAST(nullif(regexp_extract(stars, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS stars_n
        FROM latest)"""

LISTING_CARDS_SQL = "WITH" + PRICED_ROWS_SQL + r""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_url
                   ORDER BY scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn
                 FROM priced) WHERE rn = 1
)""" + _CARD_SELECT_SQL

PRODUCT_DETAIL_SQL = "WITH" + PRICED_ROWS_SQL + r""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sha256(canonical_url)
                   ORDER BY scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn
                 FROM priced) WHERE rn = 1
),
cards AS (""" + _CARD_SELECT_SQL + r""")
SELECT canonical_product_id, title, site, listing_url, price, original_price, discount_pct, in_stock, scraped_at
FROM cards
"""

CATALOG_TOTAL_SQL = "WITH" + PRICED_ROWS_SQL + r"""
SELECT lower(store) AS site, category,
       count(DISTINCT CASE WHEN lower(store) = 'ebay'
             THEN lower(trim(regexp_replace(name, '(?i)opens in a new window or tab', '')))
             ELSE sha256(product_url) END) AS cards,
       count(DISTINCT canonical_url) AS listings
FROM priced GROUP BY 1, 2
"""

LATEST_SITE_PRICES_SQL = "WITH" + PRICED_ROWS_SQL + r""",
keyed AS (
  SELECT *, lower(trim(regexp_replace(regexp_replace(name, '(?i)opens in a new window or tab', ''),
                                      '\s+', ' ', 'g'))) AS product_key, lower(store) AS site
  FROM priced
),
counted AS (
  SELECT *, count(DISTINCT canonical_url) OVER (PARTITION BY product_key, site) AS listings,
         row_number() OVER (PARTITION BY product_key, site ORDER BY scraped_at DESC NULLS LAST,
                            _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, price DESC NULLS LAST,
                            product_url DESC NULLS LAST) AS rn
  FROM keyed WHERE product_key <> ''
)
SELECT product_key, site, price, product_url AS listing_url, scraped_at, listings FROM counted WHERE rn = 1
"""

LIST_PRODUCTS_SQL = "WITH" + PRICED_ROWS_SQL + r""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_url
                   ORDER BY scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn
                 FROM priced) WHERE rn = 1
),
grouped AS (
  SELECT *, CASE WHEN lower(store) = 'ebay'
                 THEN lower(trim(regexp_replace(name, '(?i)opens in a new window or tab', '')))
                 ELSE sha256(canonical_url) END AS grp
  FROM latest
),
cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grp
                   ORDER BY price ASC, scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST,
                            _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn2
                 FROM grouped) WHERE rn2 = 1
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, sha256(canonical_url) ASC NULLS FIRST) AS pos,
         count(grp) OVER () AS total
  FROM cards
)
SELECT CAST(pos AS INTEGER) AS position, sha256(canonical_url) AS canonical_product_id, name, lower(store) AS site,
       price, scraped_at, total
FROM ranked WHERE pos <= 48
"""

_CARDS_SQL = "WITH" + PRICED_ROWS_SQL + r""",
filtered AS (SELECT * FROM priced WHERE {filter}),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY canonical_url
                   ORDER BY scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn
                 FROM filtered) WHERE rn = 1
),
grouped AS (
  SELECT *, CASE WHEN lower(store) = 'ebay'
                 THEN lower(trim(regexp_replace(name, '(?i)opens in a new window or tab', '')))
                 ELSE sha256(canonical_url) END AS grp
  FROM latest
),
cards AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY grp
                   ORDER BY price ASC, scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST,
                            _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn2
                 FROM grouped) WHERE rn2 = 1
)"""

_PAGE_SQL = r"""
, ranked AS (
  SELECT *, row_number() OVER (ORDER BY scraped_at DESC NULLS LAST, sha256(canonical_url) ASC NULLS FIRST) AS pos,
         count(grp) OVER () AS total
  FROM cards
)
SELECT CAST(pos AS INTEGER) AS position, sha256(canonical_url) AS canonical_product_id, name, lower(store) AS site,
       price, scraped_at, total
FROM ranked WHERE pos <= 48
"""

SEARCH_PRODUCTS_SQL = _CARDS_SQL.replace("{filter}", f"contains(lower(name), lower('{DEFAULT_QUERY}'))") + _PAGE_SQL

CATALOG_BY_CATEGORY_API_SQL = _CARDS_SQL.replace("{filter}", "category IN ('combat-sports')") + _PAGE_SQL

SEARCH_RELEVANCE_SQL = _CARDS_SQL.replace("{filter}", f"contains(lower(name), lower('{DEFAULT_QUERY}'))") + r""",
scored AS (
  SELECT sha256(canonical_url) AS canonical_product_id,
         lower(trim(replace(name, 'Opens in a new window or tab', ''))) AS t
  FROM cards
), leveled AS (
  SELECT canonical_product_id, t,
         CASE WHEN t = trim(lower('""" + DEFAULT_QUERY + r"""')) THEN 3
              WHEN starts_with(t, trim(lower('""" + DEFAULT_QUERY + r"""'))) THEN 2 ELSE 1 END AS score
  FROM scored
)
SELECT canonical_product_id, score,
       CAST(row_number() OVER (ORDER BY score DESC, length(t) ASC NULLS FIRST, canonical_product_id ASC NULLS FIRST)
            AS INTEGER) AS rank
FROM leveled
"""

COMPARE_PRODUCTS_SQL = "WITH" + PRICED_ROWS_SQL + r""",
ids AS (
  SELECT sha256(canonical_url) AS canonical_product_id, count(*) AS n FROM priced GROUP BY 1
  ORDER BY n DESC, canonical_product_id LIMIT 4
), slots AS (SELECT canonical_product_id, CAST(row_number() OVER (ORDER BY n DESC, canonical_product_id) AS INTEGER) AS slot FROM ids),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sha256(canonical_url)
                   ORDER BY scraped_at DESC NULLS LAST, _row_key DESC NULLS LAST, _loaded_at DESC NULLS LAST, """ + _TIE_BREAK_SQL + r""") AS rn
                 FROM priced WHERE sha256(canonical_url) IN (SELECT canonical_product_id FROM ids)) WHERE rn = 1
),
cards AS (""" + _CARD_SELECT_SQL + r"""),
rows_ AS (SELECT c.*, s.slot FROM cards c JOIN slots s USING (canonical_product_id)),
summary AS (
  SELECT arg_min(canonical_product_id, (price, slot)) AS cheapest_id,
         arg_max(canonical_product_id, (price, -slot)) AS dearest_id,
         min(price) AS lo, max(price) AS hi, count(*) AS n FROM rows_
)
SELECT slot, canonical_product_id, title, site, price, cheapest_id, dearest_id,
       CASE WHEN lo <> 0 AND n >= 2 THEN """ + sql_round_half_up("(hi - lo) / lo * 100", 2) + r""" END AS gap_pct
FROM rows_, summary
"""
