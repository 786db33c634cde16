"""Listing identity and product-card fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.prices import first_number, whole_cast
from pricelens.functions.text import clean_name_key, clean_title, first_token

# Raw category (lower case) to the catalogue API category; anything else is
# strength_home_gym.
RAW_TO_API_CATEGORY = {
    "basketball": "team_basketball",
    "football": "team_football",
    "volleyball": "team_volleyball",
    "racket-sports": "team_racket",
    "combat-sports": "combat_boxing_mma",
}
DEFAULT_API_CATEGORY = "strength_home_gym"
# API category to the raw values the service filters on (case-sensitive).
API_TO_RAW_CATEGORIES = {
    "team_basketball": ["basketball"],
    "team_football": ["football"],
    "team_volleyball": ["Volleyball"],
    "team_racket": ["Racket-Sports"],
    "combat_boxing_mma": ["combat-sports"],
    "strength_home_gym": ["gym", "general"],
}
API_CATEGORIES = list(API_TO_RAW_CATEGORIES)


def is_ebay(store: Column) -> Column:
    return F.coalesce(F.lower(store) == "ebay", F.lit(False))


def canonical_url(store: Column, url: Column) -> Column:
    """eBay URLs carry per-scrape query strings: the listing is the URL without them."""
    return F.when(is_ebay(store), F.regexp_replace(url, r"[?#].*$", "")).otherwise(url)


def canonical_id(store: Column, url: Column) -> Column:
    return F.sha2(canonical_url(store, url), 256)


def card_group(store: Column, name: Column, cid: Column) -> Column:
    """Catalogue card: eBay listings with one title form one card."""
    return F.when(is_ebay(store), clean_name_key(name)).otherwise(cid)


def map_category(raw: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in RAW_TO_API_CATEGORY.items() for x in kv])
    return F.coalesce(m[F.lower(F.trim(raw))], F.lit(DEFAULT_API_CATEGORY))


def in_stock(availability: Column) -> Column:
    a = F.lower(F.trim(availability))
    return F.when(F.coalesce(a, F.lit("")) == "", True).otherwise(
        ~(a.contains("out") | a.contains("unavail") | (a == "sold"))
    )


def rating(stars: Column) -> Column:
    r = first_number(stars)
    return F.when((r >= 0) & (r <= 5), r)


def discount_pct(price: Column, original: Column) -> Column:
    """Percent off the original price; null unless 0 < original and price <= original."""
    return F.when(
        (original > 0) & (price <= original),
        F.round((original - price) / original * 100, 2),
    )


def card_columns(df):
    """Parsed product-card fields of raw rows (price, identity, title, stock ...)."""
    return (
        df.withColumn("price", whole_cast(F.col("current_price")))
        .withColumn("canonical_url", canonical_url(F.col("store"), F.col("product_url")))
        .withColumn("canonical_product_id", F.sha2(F.col("canonical_url"), 256))
    )


def title_and_brand(name: Column):
    title = clean_title(name)
    return title, first_token(title)
