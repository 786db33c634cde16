"""Jobs that write: dashboard envelopes and manifest, model build, the daily run."""

import glob
import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from pricelens.plans import daily_run, dashboard, models
from pricelens.sources.tables import scrape_records


def test_dashboard_export_writes_envelopes_and_manifest(spark, small):
    out = tempfile.mkdtemp(prefix="pricelens-test-")
    gen = datetime(2026, 4, 13, 12, 0)
    raw = scrape_records(spark, small)
    planned = {r["payload"]: r["records"] for r in dashboard.dashboard_export(raw, gen, out, dry_run=True).collect()}
    assert set(planned) == set(dashboard.PAYLOADS) and planned["kpis"] == 1
    assert not os.listdir(out)  # a dry run writes nothing
    written = {r["payload"]: r["records"] for r in dashboard.dashboard_export(raw, gen, out, dry_run=False).collect()}
    assert written == planned
    env = json.loads(open(glob.glob(f"{out}/json/kpis/*.json")[0]).read())
    assert env["generated_at"].startswith("2026-04-13T12:00") and len(env["data"]) == 1
    manifest = json.loads(open(glob.glob(f"{out}/json/manifest/*.json")[0]).read())
    assert manifest["record_count"] == sum(planned.values()) and len(json.loads(manifest["files"])) == 7
    assert spark.read.parquet(f"{out}/tables/top_discounts").count() == planned["top_discounts"]
    dashboard.dashboard_export(raw, gen, out, mode="append", dry_run=False)
    assert spark.read.parquet(f"{out}/tables/kpis").count() == 2


def test_build_models_writes_mart_and_tests_it(spark, small):
    out = tempfile.mkdtemp(prefix="pricelens-test-")
    tests = {r["test_name"]: r for r in models.build_models(spark, small, out).collect()}
    assert tests["no_duplicate_day"]["passed"] and tests["price_positive"]["passed"]
    assert spark.read.parquet(f"{out}/mart_price_trends").count() == models.mart_price_trends_job(spark, small).count()


def test_daily_run_reports_every_step(spark, small):
    out = tempfile.mkdtemp(prefix="pricelens-test-")
    report = daily_run.daily_batch_run(spark, small, out).collect()
    steps = {r["step"] for r in report}
    assert {"contract_check", "stage", "load", "cleanup", "models", "dashboard"} <= steps
    loaded = {r["detail"]: r["rows"] for r in report if r["step"] == "load"}
    assert loaded["raw rows after batch load"] == scrape_records(spark, small).count() + loaded["rows added by the batch load"]
    assert spark.read.parquet(f"{out}/raw/v2").where(F.col("_row_key").isNull()).count() == 0
