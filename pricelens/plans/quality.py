"""Data-quality gates, completeness quarantine, relevance filters and parser comparison."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.prices import clean_number, first_number, safe_float, thousands_number, whole_cast
from pricelens.functions.relevance import (
    fold_text, query_patterns_match, scraper_haystack, scraper_relevant, warehouse_irrelevant, warehouse_rule,
    word_alternation, MOUTHGUARD_TERMS,
)
from pricelens.functions.text import NEW_WINDOW_SUFFIX
from pricelens.sources.tables import scrape_records
from pricelens.session import new_work_dir, ship_package

KNOWN_STORES = ["jumia", "ebay", "sport-direct"]
MAX_NAME_LENGTH = 300
MAX_GATE_PRICE = 100_000
PLAIN_PRICE = r"^\d+(\.\d+)?$"
URL_FORMAT = r"^https?://"
DISCOUNT_FORMAT = r"^\d+%$"
SCORED_FIELDS = ["name", "current_price", "price_before_discount", "discount", "stars", "availability",
                 "product_url", "image_url", "features", "sizes", "scraped_at", "store", "category"]
QUARANTINE_BELOW = 70


def gate_critical(raw: DataFrame) -> DataFrame:
    """Blocking rules: per rule rows checked and failed, plus the batch verdict."""
    store = F.when(F.col("store") == "", F.col("source")).otherwise(F.col("store"))
    price_ok = F.col("current_price").rlike(PLAIN_PRICE)
    value = F.col("current_price").try_cast("double")
    n = F.count(F.lit(1))
    a = raw.agg(
        n.alias("n"),
        F.count_if(F.col("name").isNull()).alias("name_not_null_f"),
        F.count("name").alias("name_length_c"),
        F.count_if((F.length("name") < 1) | (F.length("name") > MAX_NAME_LENGTH)).alias("name_length_f"),
        F.count_if(F.col("current_price").isNull()).alias("price_not_null_f"),
        F.count("current_price").alias("price_format_c"),
        F.count_if(F.col("current_price").isNotNull() & ~price_ok).alias("price_format_f"),
        F.count_if(price_ok).alias("price_range_c"),
        F.count_if(price_ok & ((value <= 0) | (value > MAX_GATE_PRICE))).alias("price_range_f"),
        F.count(store).alias("store_in_set_c"),
        F.count_if(store.isNotNull() & ~store.isin(KNOWN_STORES)).alias("store_in_set_f"),
        F.count_if(F.col("scraped_at").isNull()).alias("scraped_at_not_null_f"),
    )
    rules = [
        ("name_not_null", "n", "name_not_null_f"), ("name_length", "name_length_c", "name_length_f"),
        ("price_not_null", "n", "price_not_null_f"), ("price_format", "price_format_c", "price_format_f"),
        ("price_range", "price_range_c", "price_range_f"), ("store_in_set", "store_in_set_c", "store_in_set_f"),
        ("scraped_at_not_null", "n", "scraped_at_not_null_f"),
    ]
    stack = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(c).cast("long").alias("checked"), F.col(f).cast("long").alias("failed"))
        for r, c, f in rules
    ]))
    per_rule = a.select(stack.alias("s")).select("s.*")
    batch = per_rule.agg(F.sum(F.when(F.col("failed") > 0, 1).otherwise(0)).cast("long").alias("failed")) \
        .crossJoin(a.select(F.col("n").cast("long").alias("checked"))) \
        .select(F.lit("batch").alias("rule"), "checked", "failed")
    out = per_rule.unionByName(batch)
    return out.select("rule", "checked", "failed", (F.col("failed") == 0).alias("ok"))


class QualityGateError(RuntimeError):
    pass


def enforce_gate(verdict: DataFrame, warn_only: bool = False) -> bool:
    """Raise when the batch fails (unless ``warn_only``); return whether it passed."""
    row = verdict.where(F.col("rule") == "batch").first()
    passed = row is None or bool(row["ok"])
    if not passed and not warn_only:
        failing = [r["rule"] for r in verdict.where(~F.col("ok") & (F.col("rule") != "batch")).collect()]
        raise QualityGateError(f"quality gate failed: {', '.join(failing)}")
    return passed


def gate_soft(raw: DataFrame) -> DataFrame:
    """Warning-only expectations with the share of conforming values."""
    a = raw.agg(
        F.count(F.lit(1)).alias("c0"), F.count("category").alias("m0"),
        F.count("product_url").alias("c1"), F.count_if(F.col("product_url").rlike(URL_FORMAT)).alias("m1"),
        F.count("discount").alias("c2"), F.count_if(F.col("discount").rlike(DISCOUNT_FORMAT)).alias("m2"),
        F.count("image_url").alias("c3"), F.count_if(F.col("image_url").rlike(URL_FORMAT)).alias("m3"),
    )
    specs = [("category_not_null", 1.0), ("product_url_format", 0.95), ("discount_format", 0.90),
             ("image_url_format", 0.90)]
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("expectation"), F.col(f"c{i}").cast("long").alias("checked"),
                 F.col(f"m{i}").cast("long").alias("matched"), F.lit(mostly).alias("mostly"))
        for i, (name, mostly) in enumerate(specs)
    ]))
    out = a.select(rows.alias("s")).select("s.*")
    share = F.when(F.col("checked") > 0, F.col("matched") / F.col("checked"))
    return out.select("expectation", "checked", "matched", share.alias("share"), "mostly",
                      F.coalesce(share >= F.col("mostly"), F.lit(True)).alias("passed"))


def completeness(raw: DataFrame) -> DataFrame:
    filled = sum(F.when(F.trim(F.col(c)) != "", 1).otherwise(0) for c in SCORED_FIELDS)
    score = F.round(F.lit(100.0) * filled / len(SCORED_FIELDS)).cast("int")
    return raw.withColumn("completeness", score).withColumn("quarantined", F.col("completeness") < QUARANTINE_BELOW)


def write_quarantine(raw: DataFrame, folder: str) -> DataFrame:
    """Write the scored rows to ``folder``, quarantined rows apart from accepted ones, and return them."""
    completeness(raw).write.partitionBy("quarantined").parquet(folder)
    return raw.sparkSession.read.parquet(folder).withColumn("quarantined", F.col("quarantined").cast("boolean"))


def price_parser_matrix(raw: DataFrame) -> DataFrame:
    """Every distinct price text with what each of the project's parsers makes of it."""
    d = raw.groupBy("current_price").agg(F.count(F.lit(1)).alias("rows"))
    c = F.col("current_price")
    return d.select("current_price", "rows", first_number(c).alias("first_number"),
                    clean_number(c).alias("clean_number"), safe_float(c).alias("safe_float"),
                    whole_cast(c).alias("whole_cast"), thousands_number(c).alias("thousands"))


def _store_name():
    return F.lower(F.trim(F.coalesce(F.when(F.col("store") != "", F.col("store")),
                                     F.when(F.col("source") != "", F.col("source")))))


def relevance_filter_python(raw: DataFrame) -> DataFrame:
    """Scraper-side relevance flag of every raw row."""
    hay = scraper_haystack(F.col("name"), F.col("features"), F.col("product_url"))
    cat = fold_text(F.col("category"))
    return raw.select("_row_key", "_loaded_at", "store", "category", "name",
                      scraper_relevant(hay, _store_name(), cat).alias("relevant"))


def relevance_filter_warehouse(raw: DataFrame) -> DataFrame:
    """Rows the warehouse-side rules would remove, with the rule that flags them (dry run)."""
    rule = warehouse_rule(F.col("name"), F.col("product_url"), F.col("features"), F.col("category"),
                          F.col("store"), F.col("source"))
    return raw.withColumn("rule", rule).where(F.col("rule").isNotNull()).select(
        "_row_key", "_loaded_at", "store", "category", "name", "rule")


def count_irrelevant(raw: DataFrame) -> int:
    return raw.where(warehouse_irrelevant(F.col("name"), F.col("product_url"), F.col("features"),
                                          F.col("category"), F.col("store"), F.col("source"))).count()


def cleanup_irrelevant_rows(raw: DataFrame, run_id: str) -> DataFrame:
    """The raw table without warehouse-flagged rows, then without the run's unknown-category rows."""
    from pricelens.plans.ingest import unknown_of_run
    flagged = warehouse_irrelevant(F.col("name"), F.col("product_url"), F.col("features"), F.col("category"),
                                   F.col("store"), F.col("source"))
    return raw.where(~flagged).where(~unknown_of_run(run_id))


def search_query_relevance(results: DataFrame) -> DataFrame:
    """Sport-direct results kept when relevant and matching all patterns of their query.

    ``results`` carries the search ``query`` of every result row.
    """
    hay = scraper_haystack(F.col("name"), F.lit(None).cast("string"), F.lit(None).cast("string"))
    mq = F.coalesce(fold_text(F.col("query")).rlike(word_alternation(MOUTHGUARD_TERMS)), F.lit(False))
    keep = scraper_relevant(hay, F.lit("sport-direct"), F.lit(None).cast("string"), mq) \
        & query_patterns_match(F.col("query"), F.col("name"))
    return results.where(keep)


def sport_direct_results_by_category(raw: DataFrame) -> DataFrame:
    """Sport-direct rows with their category folder standing in for the search query."""
    return raw.where(F.lower(F.trim("store")) == "sport-direct").select(
        "_row_key", "name", F.lower(F.trim("category")).alias("query"))


_SUFFIX_RE = re.compile(re.escape(NEW_WINDOW_SUFFIX.lower()))


def _fold_one(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFD", s.lower())
    d = "".join(ch for ch in d if not unicodedata.combining(ch))
    return " ".join(d.split())


@F.pandas_udf(T.StructType([T.StructField("folded", T.StringType()), T.StructField("clean_key", T.StringType())]))
def _fold_names(names: pd.Series) -> pd.DataFrame:
    folded = names.map(_fold_one)
    keys = folded.map(lambda f: None if f is None else (" ".join(_SUFFIX_RE.sub("", f).split()) or None))
    return pd.DataFrame({"folded": folded, "clean_key": keys})


def folded_names(name: Column) -> Column:
    """A name in lower case without accents, white-space runs as one space."""
    return _fold_names(name).getField("folded")


def folded_name_keys(raw: DataFrame) -> DataFrame:
    """Accent- and case-folded keys of every distinct listing name.

    Full Unicode decomposition is not a Spark built-in, so the folding runs
    as a vectorised pandas UDF over distinct names only.
    """
    names = raw.select("name").where(F.col("name").isNotNull()).distinct()
    return names.select("name", _fold_names(F.col("name")).alias("k")).select("name", "k.folded", "k.clean_key")


# ---- jobs -------------------------------------------------------------------

def gate_critical_job(spark, base_dir):
    return gate_critical(scrape_records(spark, base_dir))


def gate_soft_job(spark, base_dir):
    return gate_soft(scrape_records(spark, base_dir))


def quarantine_low_quality_job(spark, base_dir, folder=None):
    scored = write_quarantine(scrape_records(spark, base_dir), folder or new_work_dir(spark, "quarantine"))
    return scored.select("_row_key", "_loaded_at", "completeness", "quarantined")


def price_parser_matrix_job(spark, base_dir):
    return price_parser_matrix(scrape_records(spark, base_dir))


def relevance_filter_python_job(spark, base_dir):
    return relevance_filter_python(scrape_records(spark, base_dir))


def relevance_filter_warehouse_job(spark, base_dir):
    return relevance_filter_warehouse(scrape_records(spark, base_dir))


def cleanup_irrelevant_rows_job(spark, base_dir, run_id=None):
    from pricelens.plans.ingest import latest_run_id
    raw = scrape_records(spark, base_dir)
    return cleanup_irrelevant_rows(raw, run_id or latest_run_id(raw))


def search_query_relevance_job(spark, base_dir):
    return search_query_relevance(sport_direct_results_by_category(scrape_records(spark, base_dir)))


def folded_name_keys_job(spark, base_dir):
    ship_package(spark)
    return folded_name_keys(scrape_records(spark, base_dir))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

GATE_SOFT_SQL = r"""
WITH a AS (
  SELECT count(*) AS c0, count(category) AS m0,
         count(product_url) AS c1, count(*) FILTER (WHERE regexp_matches(product_url, '^https?://')) AS m1,
         count(discount) AS c2, count(*) FILTER (WHERE regexp_matches(discount, '^\d+%$')) AS m2,
         count(image_url) AS c3, count(*) FILTER (WHERE regexp_matches(image_url, '^https?://')) AS m3
  FROM scrape_records
), e AS (
  SELECT 'category_not_null' AS expectation, c0 AS checked, m0 AS matched, 1.0 AS mostly FROM a
  UNION ALL SELECT 'product_url_format', c1, m1, 0.95 FROM a
  UNION ALL SELECT 'discount_format', c2, m2, 0.90 FROM a
  UNION ALL SELECT 'image_url_format', c3, m3, 0.90 FROM a
)
SELECT expectation, checked, matched, CASE WHEN checked > 0 THEN matched / checked END AS share,
       CAST(mostly AS DOUBLE) AS mostly, coalesce(matched / checked >= mostly, true) AS passed
FROM e
"""

QUARANTINE_LOW_QUALITY_SQL = r"""
SELECT _row_key, timezone('UTC', _loaded_at) AS _loaded_at, completeness, completeness < 70 AS quarantined FROM (
  SELECT _row_key, _loaded_at, CAST(round(100.0 * (
      (trim(name) <> '')::INT + (trim(current_price) <> '')::INT + (trim(price_before_discount) <> '')::INT
    + (trim(discount) <> '')::INT + (trim(stars) <> '')::INT + (trim(availability) <> '')::INT
    + (trim(product_url) <> '')::INT + (trim(image_url) <> '')::INT + (trim(features) <> '')::INT
    + (trim(sizes) <> '')::INT + (trim(scraped_at) <> '')::INT + (trim(store) <> '')::INT
    + (trim(category) <> '')::INT) / 13) AS INTEGER) AS completeness
  FROM (SELECT * REPLACE (
    coalesce(name, '') AS name, coalesce(current_price, '') AS current_price,
    coalesce(price_before_discount, '') AS price_before_discount, coalesce(discount, '') AS discount,
    coalesce(stars, '') AS stars, coalesce(availability, '') AS availability, coalesce(product_url, '') AS product_url,
    coalesce(image_url, '') AS image_url, coalesce(features, '') AS features, coalesce(sizes, '') AS sizes,
    coalesce(scraped_at, '') AS scraped_at, coalesce(store, '') AS store, coalesce(category, '') AS category)
    FROM scrape_records))
"""

GATE_CRITICAL_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN store = '' THEN source ELSE store END AS sv,
         regexp_matches(current_price, '^\d+(\.\d+)?$') AS fmt
  FROM scrape_records
), a AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE name IS NULL) AS f1, count(name) AS c2,
    count(*) FILTER (WHERE length(name) < 1 OR length(name) > 300) AS f2,
    count(*) FILTER (WHERE current_price IS NULL) AS f3, count(current_price) AS c4,
    count(*) FILTER (WHERE current_price IS NOT NULL AND NOT fmt) AS f4,
    count(*) FILTER (WHERE fmt) AS c5,
    count(*) FILTER (WHERE fmt AND (TRY_CAST(current_price AS DOUBLE) <= 0 OR TRY_CAST(current_price AS DOUBLE) > 100000)) AS f5,
    count(sv) AS c6, count(*) FILTER (WHERE sv IS NOT NULL AND sv NOT IN ('jumia', 'ebay', 'sport-direct')) AS f6,
    count(*) FILTER (WHERE scraped_at IS NULL) AS f7
  FROM r
), rules AS (
  SELECT 'name_not_null' AS rule, n AS checked, f1 AS failed FROM a
  UNION ALL SELECT 'name_length', c2, f2 FROM a
  UNION ALL SELECT 'price_not_null', n, f3 FROM a
  UNION ALL SELECT 'price_format', c4, f4 FROM a
  UNION ALL SELECT 'price_range', c5, f5 FROM a
  UNION ALL SELECT 'store_in_set', c6, f6 FROM a
  UNION ALL SELECT 'scraped_at_not_null', n, f7 FROM a
)
SELECT rule, checked, failed, failed = 0 AS ok FROM rules
UNION ALL
SELECT 'batch', (SELECT n FROM a), count(*) FILTER (WHERE failed > 0), count(*) FILTER (WHERE failed > 0) = 0 FROM rules
"""
