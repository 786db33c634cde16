"""The scheduled daily run: stage files, load them, export cells, clean, model, test, publish.

Each step is one of the platform's jobs; this module only wires them and
records what every step did.  All writes go under ``out_dir`` (the raw
table path included), so reruns never touch the inputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.relevance import fold_text, scraper_haystack, scraper_relevant
from pricelens.plans.dashboard import dashboard_export
from pricelens.plans.ingest import (
    append_to_raw_table, default_run, latest_cell_rows, new_staged_rows, require_staged,
    scrape_file_contract_check, stage_scrape_files, staging_report, unknown_of_run,
)
from pricelens.plans.models import int_price_daily, latest_load_time, mart_price_trends, model_data_tests, stg_prices
from pricelens.plans.quality import enforce_gate, gate_critical
from pricelens.sources.files import blank
from pricelens.sources.tables import RAW_COLUMNS, read, scrape_records, settle
from pricelens.functions.relevance import warehouse_irrelevant
from pricelens.session import new_work_dir, use_utc


def export_cells_to_raw(cells: DataFrame, raw: DataFrame, run_id: str, load_ts: datetime, export_run_id: str,
                        warn_only: bool = False) -> DataFrame:
    """New raw rows from the newest cells of one run.

    Required fields present, scraper-side relevance, keys not exported
    before, then the blocking quality gate over the batch (a failure raises
    unless ``warn_only``).  Rows come in the raw table's columns with the
    load time and export run id.
    """
    wide = latest_cell_rows(cells).where(F.col("_ingestion_run_id") == run_id)
    for f in ("name", "current_price", "scraped_at"):
        wide = wide.where(~blank(F.col(f)))
    hay = scraper_haystack(F.col("name"), F.col("features"), F.col("product_url"))
    store_name = F.lower(F.trim(F.coalesce(F.when(F.col("store") != "", F.col("store")), F.col("source"))))
    wide = wide.where(scraper_relevant(hay, store_name, fold_text(F.col("category"))))
    exported = raw.select(F.col("_row_key").alias("row_key")).where(F.col("row_key").isNotNull())
    fresh = wide.join(exported, "row_key", "left_anti")
    rows = fresh.select(
        *[F.col(c) for c in ("name", "current_price", "price_before_discount", "discount", "stars",
                             "availability", "product_url", "image_url", "features", "sizes", "scraped_at",
                             "source", "store", "category")],
        F.col("row_key").alias("_row_key"), F.col("_ingestion_run_id"),
        F.lit(None).cast("timestamp").alias("_staged_at"),
        F.try_to_timestamp(F.col("ingested_at")).alias("ingested_at"), F.col("ingestion_method"),
        F.lit(load_ts).cast("timestamp").alias("_loaded_at"), F.lit(export_run_id).alias("_export_run_id"),
    ).select(*RAW_COLUMNS)
    enforce_gate(gate_critical(rows), warn_only=warn_only)
    return rows


def export_cells_to_raw_job(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    use_utc(spark)
    cells = read(spark, base_dir, "cell_versions")
    raw = scrape_records(spark, base_dir)
    if run_id is None:
        run_id = latest_cell_rows(cells).agg(F.max("_ingestion_run_id")).first()[0]
    load_ts = cells.agg(F.max("version_ts")).first()[0]
    # The job reports what it would append; the run below enforces the gate.
    return export_cells_to_raw(cells, raw, run_id, load_ts, f"exp-{run_id}", warn_only=True)


def daily_batch_run(spark: SparkSession, base_dir: str, out_dir: str, run_id: str | None = None,
                    run_ts: datetime | None = None, warn_only: bool = True,
                    raw_table: str | None = None) -> DataFrame:
    """Run the whole day and return one report row per step (step, detail, rows).

    With ``raw_table`` (a parquet folder) the run's new rows are appended to
    that table in place; without it the given raw table is copied under
    ``out_dir`` first, so the inputs stay untouched.
    """
    use_utc(spark)
    out = out_dir.rstrip("/")
    files = read(spark, base_dir, "scrape_files")
    if run_id is None or run_ts is None:
        run_id, run_ts = default_run(files)
    report: list[tuple[str, str, int]] = []

    checks = scrape_file_contract_check(files)
    report.append(("contract_check", "files with errors", checks.where(~F.col("ok")).count()))
    staged = require_staged(stage_scrape_files(files, run_id, run_ts))
    staged.write.mode("overwrite").parquet(f"{out}/staged/{run_id}")
    for r in staging_report(spark.read.parquet(f"{out}/staged/{run_id}")).collect():
        report.append(("stage", f"{r['store']}: files {r['files']}", int(r["records"])))

    if raw_table is None:
        raw_v1 = f"{out}/raw/v1"
        scrape_records(spark, base_dir).write.mode("overwrite").parquet(raw_v1)
    else:
        raw_v1 = raw_table
    current = spark.read.option("mergeSchema", "true").parquet(raw_v1)
    new_rows = new_staged_rows(files, current, run_id, run_ts, run_ts, f"exp-{run_id}")
    counts = append_to_raw_table(settle(new_rows, "new-rows"), raw_v1)
    raw = spark.read.option("mergeSchema", "true").parquet(raw_v1)
    report.append(("load", "rows added by the batch load", counts["rows_added"]))
    report.append(("load", "raw rows after batch load", counts["rows_after"]))

    cells = read(spark, base_dir, "cell_versions")
    cell_run = latest_cell_rows(cells).agg(F.max("_ingestion_run_id")).first()[0]
    if cell_run is not None:
        exported = settle(export_cells_to_raw(cells, raw, cell_run, run_ts, f"exp-{run_id}", warn_only=warn_only), "exported-cells")
        n = exported.count()
        exported.write.mode("append").parquet(raw_v1)
        report.append(("export_cells", f"rows of {cell_run}", n))
    raw = spark.read.option("mergeSchema", "true").parquet(raw_v1)

    flagged = warehouse_irrelevant(F.col("name"), F.col("product_url"), F.col("features"), F.col("category"),
                                   F.col("store"), F.col("source"))
    removed_irrelevant, removed_unknown = raw.agg(F.count_if(flagged), F.count_if(~flagged & unknown_of_run(run_id))).first()
    raw_v2 = f"{out}/raw/v2"
    raw.where(~flagged & ~unknown_of_run(run_id)).write.mode("overwrite").parquet(raw_v2)
    report.append(("cleanup", "irrelevant rows removed", removed_irrelevant))
    report.append(("cleanup", "unknown-category rows of the run removed", removed_unknown))
    raw = spark.read.parquet(raw_v2)

    stg = settle(stg_prices(raw), "staged-prices")
    stg.createOrReplaceTempView("stg_prices")
    mart = mart_price_trends(int_price_daily(spark.table("stg_prices")))
    mart.write.mode("overwrite").parquet(f"{out}/mart_price_trends")
    mart = spark.read.parquet(f"{out}/mart_price_trends")
    tests = model_data_tests(spark.table("stg_prices"), int_price_daily(spark.table("stg_prices")), mart,
                             latest_load_time(stg))
    for r in tests.where(~F.col("passed")).collect():
        report.append(("model_tests", r["test_name"], int(r["failures"])))
    report.append(("models", "mart rows", mart.count()))

    manifest = dashboard_export(raw, run_ts, f"{out}/dashboard", mode="overwrite", dry_run=False)
    for r in manifest.collect():
        report.append(("dashboard", r["payload"], int(r["records"])))
    return spark.createDataFrame(report, "step string, detail string, rows long")


def daily_batch_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_batch_run(spark, base_dir, new_work_dir(spark, "daily-run"))
