"""Made-up scrapes of a few listings, with the expected rows written out by hand."""

import math
from datetime import datetime

import pytest

from pricelens.plans import ingest
from pricelens.plans.same_products import link_products_across_shops
from pricelens.sources.tables import RAW_SCHEMA

LOADED = datetime(2026, 3, 20)


def scrapes(spark, *rows):
    """Rows of ``(url, scraped_at, price, other fields)`` in the raw table's form."""
    def full(i, url, at, price, **others):
        values = {"store": "jumia", "category": "gym", "name": f"Item {url}", "product_url": url, "scraped_at": at,
                  "current_price": price, "_row_key": f"k{i:03d}", "_loaded_at": LOADED, **others}
        return tuple(values.get(f.name) for f in RAW_SCHEMA)
    return spark.createDataFrame([full(i, *r[:3], **(r[3] if len(r) > 3 else {})) for i, r in enumerate(rows)], RAW_SCHEMA)


def test_runs_are_reconciled(spark):
    body = '[{"name": "x", "current_price": "1", "scraped_at": "2026-03-01"}, {"name": "x"}]'
    files = spark.createDataFrame([("landing/2026-03-01/b/jumia/gym/products_1.json", body), ("landing/2026-03-02/b/jumia/gym/products_1.json", "[]"),
                                   ("other/2026-03-03/b/jumia/gym/products_1.json", body)], "file_path string, body string")
    cell, new = "_ingestion_run_id", "run-20260301-1300"
    cells = spark.createDataFrame([("k000", cell, datetime(2026, 3, 1), "old"), ("k000", cell, datetime(2026, 3, 2), new),
                                   ("k9", cell, datetime(2026, 3, 2), new), ("k8", "name", datetime(2026, 3, 2), "x")],
                                  "row_key string, column_name string, version_ts timestamp, value string")
    raw = scrapes(spark, ("a", "2026-03-01T10:00:00", "1", {cell: "other"}), ("b", "2026-03-01T10:00:00", "1"))
    got = ingest.reconcile_runs(files, cells, raw.union(raw)).orderBy("run_id").collect()
    assert [tuple(r) for r in got] == [
        ("other", 0, 0, 1, 0, 0, True), (new, 1, 2, 0, 1, 1, True), ("run-20260302-1300", 0, 0, 0, 0, 0, True)]


def test_listings_of_one_product_are_linked(spark):
    at = "2026-03-01T10:00:00"
    raw = scrapes(
        spark, ("a", at, "10", {"name": "Éclair pro ball size 5"}), ("b", at, "8", {"name": "Ball, SIZE 5: eclair (pro) pro", "store": "ebay"}),
        ("c", at, "12", {"name": "eclair pro ball size 5 new", "store": ""}), ("d", at, "3", {"name": "eclair pro"}),
        ("e", at, "3", {"name": "Shop on eBay", "store": "ebay"}), ("f", at, "3", {"name": "!!"}))
    got = sorted((r.price, r.site, r.listings, r.sites, r.best_site, r.price_gap_pct) for r in link_products_across_shops(raw).collect())
    assert got == [(3.0, "jumia", 1, 1, "jumia", 0.0), (8.0, "ebay", 3, 3, "ebay", 50.0), (10.0, "jumia", 3, 3, "ebay", 50.0),
                   (12.0, "unknown", 3, 3, "ebay", 50.0)]
