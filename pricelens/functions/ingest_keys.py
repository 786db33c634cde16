"""Deterministic row keys and source/category resolution for ingested records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelens.functions.times import parse_iso, utc_key_text


def blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c) != "", c)


def slug(name: Column, width: int = 60) -> Column:
    """Runs of non-alphanumeric ASCII to '-', edge dashes dropped, lower case, cut."""
    s = F.lower(F.regexp_replace(F.regexp_replace(name, r"[^A-Za-z0-9]+", "-"), r"^-+|-+$", ""))
    s = F.substring(s, 1, width)
    return F.when(s != "", s).otherwise(F.lit("unknown"))


def key_time(scraped_at: Column, fallback) -> Column:
    """Scrape time in UTC as key text; ``fallback`` (run or receive time) when unparsable."""
    return utc_key_text(F.coalesce(parse_iso(scraped_at), fallback))


def batch_row_key(store: Column, category: Column, name: Column, url: Column, image: Column,
                  scraped_at: Column, run_ts) -> Column:
    """store#category#slug#sha256(identity)[:12]#time, identity = url, else image, else name."""
    nm = F.coalesce(F.when(name != "", name), F.lit("unknown"))
    identity = F.coalesce(F.when(url != "", url), F.when(image != "", image), nm)
    digest = F.substring(F.sha2(identity, 256), 1, 12)
    return F.concat_ws("#", store, category, slug(nm), digest, key_time(scraped_at, F.lit(run_ts)))


_PLACEHOLDER = r"^\$\{.*\}$"


def clean_metadata(c: Column) -> Column:
    """Null for null, blank, 'unknown' (any case) and '${...}' placeholders; else trimmed."""
    t = F.trim(c)
    return F.when(
        c.isNotNull() & (t != "") & (F.lower(t) != "unknown") & ~t.rlike(_PLACEHOLDER), t)


def source_from_url(url: Column) -> Column:
    u = F.lower(url)
    return (F.when(u.contains("ebay"), "ebay").when(u.contains("sportsdirect"), "sport-direct")
            .when(u.contains("jumia"), "jumia").otherwise("unknown"))


def resolve_source(attr: Column, rec_source: Column, rec_store: Column, url: Column) -> Column:
    return F.coalesce(clean_metadata(attr), clean_metadata(rec_source), clean_metadata(rec_store), source_from_url(url))


def resolve_category(attr: Column, rec_category: Column) -> Column:
    return F.coalesce(clean_metadata(attr), clean_metadata(rec_category), F.lit("unknown"))


def stream_row_key(source: Column, category: Column, identity: Column, scraped_at: Column, received_at: Column) -> Column:
    """source#category#sha256(identity)[:16]#time."""
    digest = F.substring(F.sha2(identity, 256), 1, 16)
    return F.concat_ws("#", source, category, digest, key_time(scraped_at, received_at))
