"""Listings of one product across shops, found by similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components
from pricelens.plans.catalog import listing_cards
from pricelens.plans.quality import folded_names
from pricelens.session import ship_package
from pricelens.sources.tables import scrape_records, settle

SHARED_WORDS_PERCENT = 80
# Placeholder that one shop shows instead of a title.
NO_TITLE = "shop on ebay"


def title_links(titles: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of word sets in ``titles(words)`` that share enough of all their words.

    With the words of every title in one order, rarest first, two similar
    titles share one of the first few, so only those are joined on.
    """
    n = F.size("words")
    words = titles.select("words", n.alias("n"), F.explode("words").alias("word"))
    ranked = words.join(words.groupBy("word").count(), "word").withColumn(
        "place", F.row_number().over(Window.partitionBy("words").orderBy("count", "word")))
    first = ranked.where(100 * (F.col("n") - F.col("place") + 1) >= SHARED_WORDS_PERCENT * F.col("n")).select("word", "n", "words")
    other = first.toDF("word", "n_b", "words_b")
    near_size = (100 * F.col("n") >= SHARED_WORDS_PERCENT * F.col("n_b")) & (F.col("n") <= F.col("n_b"))
    common = F.size(F.array_intersect("words", "words_b"))
    similar = 100 * common >= SHARED_WORDS_PERCENT * (F.col("n") + F.col("n_b") - common)
    pairs = first.join(other, "word").where((F.col("words") != F.col("words_b")) & near_size & similar)
    return pairs.select(F.col("words").alias("a"), F.col("words_b").alias("b")).distinct()


def link_products_across_shops(raw: DataFrame) -> DataFrame:
    """Every titled listing with its product, and how the shops' lowest prices for it compare.

    The links between titles are written as a table to the shared folder.
    """
    ship_package(raw.sparkSession)
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(folded_names(F.col("title")), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))))
    site = F.when(F.trim("site") != "", F.col("site")).otherwise(F.lit("unknown"))
    listings = settle(
        listing_cards(raw).where(F.lower(F.trim("title")) != NO_TITLE)
        .select("canonical_product_id", site.alias("site"), "price", words.alias("words")).where(F.size("words") > 0),
        "titled-listings",
    )
    links = settle(title_links(listings.select("words").distinct()), "product-links")
    components = connected_components(links).withColumnRenamed("node", "words")
    titled = listings.join(components, "words", "left").withColumn("product", F.coalesce("component", "words"))
    sites = titled.groupBy("product", "site").agg(
        F.min("price").alias("lowest"), F.count(F.lit(1)).alias("n"), F.min("canonical_product_id").alias("id"))
    low, high = F.min("lowest"), F.max("lowest")
    products = sites.groupBy("product").agg(
        F.min("id").alias("product_id"), F.sum("n").alias("listings"), F.count(F.lit(1)).alias("sites"),
        F.min(F.struct("lowest", "site")).getField("site").alias("best_site"),
        F.when(low > 0, F.round((high - low) / low * 100, 2)).otherwise(0.0).alias("price_gap_pct"),
    )
    return titled.join(products, "product").select(
        "canonical_product_id", "product_id", "site", "price", "listings", "sites", "best_site", "price_gap_pct")


def link_products_across_shops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return link_products_across_shops(scrape_records(spark, base_dir))
