"""Jobs without an SQL statement: approximate statistics within their bounds, brute-force checks."""

import math
from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelens.functions.listings import canonical_url
from pricelens.functions.times import parse_iso
from pricelens.plans import catalog, dashboard, quality
from pricelens.sources.tables import scrape_records


def test_approx_median_rank_bound(spark, medium):
    rows = dashboard.analysis_rows(scrape_records(spark, medium))
    got = {(r["scraped_date"], r["store"]): r for r in dashboard.approx_median_price_by_store_day(rows).collect()}
    pdf = rows.where(F.col("store").isNotNull() & (F.col("store") != "unknown")).select(
        F.to_date("time").alias("d"), "store", "price").toPandas()
    for (d, s), g in pdf.groupby(["d", "store"]):
        r = got[(d, s)]
        n = len(g)
        assert r["products"] == n
        prices = sorted(g.price)
        target = math.ceil(n / 2)
        tol = max(1, math.floor(0.01 * n))
        lo, hi = prices[max(0, target - 1 - tol)], prices[min(n - 1, target - 1 + tol)]
        assert lo <= r["approx_median"] <= hi


def test_approx_distinct_error_bound(spark, medium):
    raw = scrape_records(spark, medium)
    got = {(r["scrape_date"], r["site"]): r for r in dashboard.approx_distinct_listings_by_day(raw).collect()}
    exact = (raw.withColumn("_t", parse_iso(F.col("scraped_at"))).where(F.col("_t").isNotNull())
             .groupBy(F.to_date("_t").alias("d"), F.lower(F.trim("store")).alias("s"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(canonical_url(F.col("store"), F.col("product_url"))).alias("n")).collect())
    errs = []
    for r in exact:
        g = got[(r["d"], r["s"])]
        assert g["rows"] == r["rows"]
        errs.append(abs(g["approx_listings"] - r["n"]) / max(r["n"], 1))
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_price_history_brute_force(spark, small):
    raw = scrape_records(spark, small)
    as_of = catalog.latest_point_time(raw)
    got = {r["canonical_product_id"]: r for r in catalog.price_history(raw, as_of=as_of).collect()}
    pts = catalog.history_points(raw).select("canonical_product_id", "time", "price").toPandas()
    for cid, g in pts.groupby("canonical_product_id"):
        r = got[cid]
        assert r["n_points"] == len(g) and r["min_price"] == g.price.min() and r["max_price"] == g.price.max()
        assert r["mean_price"] == pytest.approx(round(g.price.mean(), 4), abs=1e-4)
        assert r["median_price"] == pytest.approx(round(g.price.median(), 4), abs=1e-4)
        recent = g[g.time >= pd.Timestamp(as_of) - timedelta(days=30)]
        assert r["floor_30d"] == (recent.price.min() if len(recent) else None)
        times = [p["time"] for p in r["points"]]
        assert times == sorted(times)


def test_price_parser_matrix(spark):
    raw = spark.createDataFrame([(v,) for v in ["1,299.00 Dhs", "1 024,14 Dhs", "N/A", "£19.90", "189.00 - 302.40",
                                                  None, None, "249.00", "-5"]], "current_price string")
    got = {r["current_price"]: r for r in quality.price_parser_matrix(raw).collect()}
    assert got[None]["rows"] == 2
    assert (got["1,299.00 Dhs"]["first_number"], got["1,299.00 Dhs"]["thousands"]) == (1.0, 1299.0)
    assert got["1 024,14 Dhs"]["clean_number"] == 1024.14
    assert got["N/A"]["safe_float"] is None and got["249.00"]["whole_cast"] == 249.0
    assert got["189.00 - 302.40"]["whole_cast"] is None and got["-5"]["whole_cast"] == -5.0


def test_search_query_relevance(spark):
    res = spark.createDataFrame([
        ("k1", "Nike Basketball Shoes", "basketball shoes"), ("k2", "Nike Running Shoes", "basketball shoes"),
        ("k3", "Everlast Boxing Mouthguard", "mouthguards"), ("k4", "Dental Night Guard Mouthguard", "mouthguards"),
        ("k5", "Anything goes", "gym"), ("k6", "Women's Tennis Racket", "tennis rackets"),
    ], "_row_key string, name string, query string")
    kept = {r["_row_key"] for r in quality.search_query_relevance(res).collect()}
    assert kept == {"k1", "k3", "k5"}


def test_export_cells_to_raw_rows_are_new_and_complete(spark, small):
    from pricelens.plans import daily_run
    from pricelens.sources.tables import RAW_COLUMNS, read
    out = daily_run.export_cells_to_raw_job(spark, small)
    assert out.columns == RAW_COLUMNS
    raw_keys = {r[0] for r in scrape_records(spark, small).select("_row_key").collect()}
    rows = out.collect()
    assert all(r["_row_key"] not in raw_keys for r in rows)
    assert all(r["name"] and r["name"].strip() and r["current_price"] and r["scraped_at"] for r in rows)
    cells = read(spark, small, "cell_versions")
    run = rows[0]["_ingestion_run_id"] if rows else None
    assert all(r["_ingestion_run_id"] == run and r["_export_run_id"] == f"exp-{run}" for r in rows)
    if run:
        keys_of_run = {r[0] for r in cells.where((F.col("column_name") == "_ingestion_run_id") & (F.col("value") == run))
                       .select("row_key").collect()}
        assert {r["_row_key"] for r in rows} <= keys_of_run
