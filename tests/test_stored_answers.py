"""Answers from stored summaries and stored dashboard tables, against the raw rows."""

import json
import math
from datetime import datetime

import pytest
from pricelens.plans import catalog, dashboard
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.tables import RAW_SCHEMA, scrape_records


def test_served_payloads_are_what_was_exported(spark, small):
    use_utc(spark)
    out, made = new_work_dir(spark, "dashboard"), datetime(2026, 4, 13, 12)
    raw = scrape_records(spark, small)
    assert not any(r["found"] for r in dashboard.serve_dashboard_payloads(spark, out).collect())
    dashboard.dashboard_export(raw, made, out, dry_run=False)
    served = {r["payload"]: r for r in dashboard.serve_dashboard_payloads(spark, out).collect()}
    assert set(served) == set(dashboard.PAYLOADS) - {"recommendations"}
    for name, r in served.items():
        data, stored = json.loads(r["data"]), spark.read.parquet(f"{out}/tables/{name}").drop("generated_at")
        stored = [x.asDict() for x in stored.collect()]
        known = [x for x in stored if "unknown" not in (str(x.get(c)).strip().lower() for c in ("store", "category", "key"))]
        data = [data] if name == "kpis" else data
        assert r["found"] and r["generated_at"] == made and r["records"] == len(known)
        assert sorted(data, key=str) == sorted(known, key=str)
    discounts = [x["discount"] for x in json.loads(served["top_discounts"]["data"])]
    dates = [x["scraped_date"] for x in json.loads(served["time_series_by_store"]["data"])]
    assert discounts == sorted(discounts, reverse=True) and dates == sorted(dates)


def test_cards_of_unnamed_rows_are_shown_but_not_counted(spark):
    # made-up listings: two eBay rows share a title, two have no name
    listings = [("ebay", "a", "Ball"), ("ebay", "b", "ball Opens in a new window or tab"), ("ebay", "c", None), ("ebay", "d", None), ("jumia", "e", None)]
    rows = [
        {"store": store, "product_url": url, "name": name, "current_price": str(10 + i), "scraped_at": "2026-03-01T10:00:00", "_row_key": url,
         "_loaded_at": datetime(2026, 3, 2)} for i, (store, url, name) in enumerate(listings)
    ]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA)
    page = catalog.list_products(raw).collect()
    assert sorted(r["price"] for r in page) == [10, 12, 14] and {r["total"] for r in page} == {2}
