"""Landing, staging, keying and loading scrape records; the raw table's maintenance jobs.

files  -> contract check -> staging -> row keys -> append to the raw table
inbox  -> rejects / source and category -> versioned cells (see streaming)
cells  -> latest wide rows -> new keys -> export to the raw table
raw    -> load counts, unknown-category cleanup, category backfill, typed partitioned copy
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.ingest_keys import batch_row_key, blank_to_null, resolve_category, resolve_source
from pricelens.functions.listings import canonical_id
from pricelens.functions.prices import first_number
from pricelens.functions.text import clean_key
from pricelens.functions.times import parse_iso
from pricelens.sources.files import (
    REQUIRED_FIELDS, blank, field, file_elements, file_records, is_object, parse_inbox, product_files,
    record_keys,
)
from pricelens.sources.table_sets import TableSet
from pricelens.sources.tables import RAW_COLUMNS, exists, read, scrape_records, settle
from pricelens.session import new_work_dir, use_utc

MAX_LISTED_ERRORS = 5
CELL_COLUMNS = ["name", "current_price", "price_before_discount", "discount", "stars", "availability",
                "product_url", "image_url", "features", "sizes", "scraped_at", "source", "store", "category",
                "_ingestion_run_id", "ingestion_method", "ingested_at"]
# Category priority when one key was seen under several categories (lower wins).
CATEGORY_PRIORITY = {"football": 1, "basketball": 2, "gym": 3, "combat-sports": 4, "racket-sports": 5,
                     "volleyball": 6}
OTHER_PRIORITY = 100
KEY_TYPES = ["product_url", "image_url", "name"]


# ---- scraped files ------------------------------------------------------------

def scrape_file_contract_check(files: DataFrame) -> DataFrame:
    """Per product file: number of contract errors, the first five, and ok."""
    pf = product_files(files)
    file_level = pf.select(
        "file_path",
        F.when(F.col("records").isNotNull(), F.lit(None).cast("string"))
        .when(F.get_json_object("body", "$").isNull(), F.lit("invalid json")).otherwise(F.lit("not an array")).alias("_ferr"),
    )
    el = file_elements(files)
    e = F.col("elem")
    i = F.col("record_index").cast("string")
    texts = {f: field(e, f) for f in REQUIRED_FIELDS}
    errs = [F.when(~is_object(e), F.concat(F.lit("item "), i, F.lit(": not an object")))]
    for f in REQUIRED_FIELDS:
        errs.append(F.when(is_object(e) & blank(texts[f]), F.concat(F.lit("item "), i, F.lit(f": missing {f}"))))
    price_txt, time_txt = texts["current_price"], texts["scraped_at"]
    errs.append(F.when(is_object(e) & ~blank(price_txt) & first_number(price_txt).isNull(),
                       F.concat(F.lit("item "), i, F.lit(": bad price"))))
    errs.append(F.when(is_object(e) & ~blank(time_txt) & parse_iso(time_txt).isNull(),
                       F.concat(F.lit("item "), i, F.lit(": bad date"))))
    per_el = el.select("file_path", "record_index", F.array_compact(F.array(*errs)).alias("errs")) \
        .withColumn("n", F.size("errs")).where(F.col("n") > 0)
    # Only the elements that can contribute to the first five errors are gathered.
    w = Window.partitionBy("file_path").orderBy("record_index").rowsBetween(Window.unboundedPreceding, -1)
    per_el = per_el.withColumn("_before", F.coalesce(F.sum("n").over(w), F.lit(0)))
    per_file = per_el.groupBy("file_path").agg(
        F.sum("n").alias("_n"),
        F.array_sort(F.collect_list(F.when(F.col("_before") < MAX_LISTED_ERRORS,
                                           F.struct("record_index", "errs")))).alias("_first"),
    )
    out = file_level.join(per_file, "file_path", "left")
    listed = F.slice(F.flatten(F.transform("_first", lambda s: s["errs"])), 1, MAX_LISTED_ERRORS)
    count = F.when(F.col("_ferr").isNotNull(), F.lit(1)).otherwise(F.coalesce(F.col("_n"), F.lit(0)))
    errors = F.when(F.col("_ferr").isNotNull(), F.array(F.col("_ferr"))).otherwise(
        F.coalesce(listed, F.array().cast("array<string>")))
    return out.select("file_path", count.cast("int").alias("error_count"), errors.alias("errors"),
                      (count == 0).alias("ok"))


def _staged_columns(rec: DataFrame) -> DataFrame:
    source = F.coalesce(blank_to_null(F.col("source")), blank_to_null(F.col("store")), F.col("path_store"))
    return rec.withColumn("_source", source).withColumn(
        "_store", F.coalesce(blank_to_null(F.col("store")), F.col("_source"))).withColumn(
        "_category", F.coalesce(blank_to_null(F.col("category")), F.col("path_category")))


def usable_records(files: DataFrame) -> DataFrame:
    """Records of the product files that have all required fields."""
    usable = file_records(files)
    for f in REQUIRED_FIELDS:
        usable = usable.where(~blank(F.col(f)))
    return usable


def stage_scrape_files(files: DataFrame, run_id: str, run_ts: datetime) -> DataFrame:
    """Usable records of the product files, with defaults filled and the run stamped."""
    s = _staged_columns(usable_records(files))
    return s.select(
        "file_path", "record_index", "name", "current_price", "scraped_at",
        F.col("_source").alias("source"), F.col("_store").alias("store"), F.col("_category").alias("category"),
        F.lit(run_id).alias("_ingestion_run_id"), F.lit(run_ts).cast("timestamp").alias("_staged_at"),
    )


def require_staged(staged: DataFrame) -> DataFrame:
    """Fail the run when nothing was staged."""
    if staged.isEmpty():
        raise RuntimeError("no scrape record passed staging; the run stops here")
    return staged


def staging_report(staged: DataFrame) -> DataFrame:
    return staged.groupBy("store").agg(F.count_distinct("file_path").alias("files"),
                                       F.count(F.lit(1)).alias("records"))


def ingest_row_keys(files: DataFrame, run_ts: datetime) -> DataFrame:
    """Deterministic row key of every record object so that reloads overwrite."""
    s = _staged_columns(file_records(files))
    key = batch_row_key(F.coalesce("_store", F.lit("")), F.coalesce("_category", F.lit("")), F.col("name"),
                        F.col("product_url"), F.col("image_url"), F.col("scraped_at"), run_ts)
    return s.select("file_path", "record_index", key.alias("row_key"))


def append_staged_records(files: DataFrame, raw: DataFrame, run_id: str, run_ts: datetime,
                          load_ts: datetime, export_run_id: str) -> DataFrame:
    """The raw table followed by the run's new records (keys not loaded before, first copy only).

    Record fields that the raw table does not know yet become new string
    columns, null in the existing rows.
    """
    new_rows = new_staged_rows(files, raw, run_id, run_ts, load_ts, export_run_id)
    return raw.unionByName(new_rows, allowMissingColumns=True)


def new_staged_rows(files: DataFrame, raw: DataFrame, run_id: str, run_ts: datetime,
                    load_ts: datetime, export_run_id: str) -> DataFrame:
    """Only the run's records whose keys the raw table does not hold, in raw columns (plus new fields)."""
    rec = file_records(files)
    for f in REQUIRED_FIELDS:
        rec = rec.where(~blank(F.col(f)))
    s = _staged_columns(rec)
    key = batch_row_key(F.coalesce("_store", F.lit("")), F.coalesce("_category", F.lit("")), F.col("name"),
                        F.col("product_url"), F.col("image_url"), F.col("scraped_at"), run_ts)
    s = s.withColumn("_row_key", key)
    extra = [k for k in record_keys(s) if k not in RAW_COLUMNS]
    s = s.select(*[c for c in s.columns if c != "elem"], *[field(F.col("elem"), k).alias(f"_x{i}") for i, k in enumerate(extra)])
    loaded = raw.select("_row_key").where(F.col("_row_key").isNotNull()).distinct()
    fresh = s.join(loaded, "_row_key", "left_anti")
    from pricelens.operators.latest import earliest_per
    first = earliest_per(fresh, ["_row_key"], ["file_path", "record_index"])
    cols = []
    for c in RAW_COLUMNS:
        if c == "source":
            cols.append(F.col("_source").alias(c))
        elif c == "store":
            cols.append(F.col("_store").alias(c))
        elif c == "category":
            cols.append(F.col("_category").alias(c))
        elif c == "_row_key":
            cols.append(F.col("_row_key"))
        elif c == "_ingestion_run_id":
            cols.append(F.lit(run_id).alias(c))
        elif c in ("_staged_at", "ingested_at"):
            cols.append(F.lit(run_ts).cast("timestamp").alias(c))
        elif c == "ingestion_method":
            cols.append(F.lit("batch").alias(c))
        elif c == "_loaded_at":
            cols.append(F.lit(load_ts).cast("timestamp").alias(c))
        elif c == "_export_run_id":
            cols.append(F.lit(export_run_id).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_x{i}").alias(k) for i, k in enumerate(extra)]
    return first.select(*cols)


def append_to_raw_table(new_rows: DataFrame, table_path: str) -> dict:
    """Append rows to the raw parquet table, whose schema grows additively, and report counts.

    The rows are computed once; both counts come from the files' footers.
    """
    spark = new_rows.sparkSession
    before = spark.read.parquet(table_path).count() if exists(spark, table_path) else 0
    new_rows.write.mode("append").parquet(table_path)
    after = spark.read.parquet(table_path).count()
    return {"rows_before": before, "rows_added": after - before, "rows_after": after}


# ---- category backfill ----------------------------------------------------------

def _priority(cat):
    m = F.create_map(*[F.lit(x) for kv in CATEGORY_PRIORITY.items() for x in kv])
    return F.coalesce(m[cat], F.lit(OTHER_PRIORITY))


def category_key_map(files: DataFrame) -> DataFrame:
    """(source, key type, key) -> category of best priority seen in the scraped files."""
    rec = file_records(files)
    cat = F.lower(F.col("path_category"))
    # The first non-empty of source, store and folder is cleaned; when that
    # leaves nothing (white space only), the folder name is the key.
    src = F.coalesce(clean_key(F.coalesce(F.nullif(F.col("source"), F.lit("")), F.nullif(F.col("store"), F.lit("")),
                                          F.col("path_store"))), F.col("path_store"))
    keys = rec.select(
        src.alias("source_key"), cat.alias("category"),
        F.explode(F.array(*[F.struct(F.lit(t).alias("t"), clean_key(F.col(t)).alias("v")) for t in KEY_TYPES])).alias("k"),
    ).select("source_key", "category", F.col("k.t").alias("key_type"), F.col("k.v").alias("key_value")) \
        .where(F.col("key_value").isNotNull())
    keys = keys.withColumn("category_priority", _priority(F.col("category")))
    return keys.groupBy("source_key", "key_type", "key_value").agg(
        F.min(F.struct("category_priority", "category")).alias("_b"),
        F.count_distinct("category").cast("int").alias("conflicts"),
    ).select("source_key", "key_type", "key_value", F.col("_b.category").alias("category"),
             F.col("_b.category_priority").cast("int").alias("category_priority"), "conflicts")


def _unknown_category(c):
    return c.isNull() | (F.trim(c) == "") | (F.lower(F.trim(c)) == "unknown")


def backfill_unknown_categories(raw: DataFrame, key_map: DataFrame) -> DataFrame:
    """All raw rows; unknown categories filled from the key map (URL, then image, then name).

    A row of unknown source matches any source and takes the best-priority
    key, so no row is multiplied.  Rows with a known category pass by the joins.
    """
    unknown = F.coalesce(_unknown_category(F.col("category")), F.lit(True))
    others = [F.col(c) for c in raw.columns if c != "category"]
    known = raw.where(~unknown).select(
        *others, F.col("category").alias("old_category"), "category", F.lit(None).cast("string").alias("matched_by"))
    return known.unionByName(_filled_categories(raw.where(unknown), key_map))


def _filled_categories(raw: DataFrame, key_map: DataFrame) -> DataFrame:
    """Rows of unknown category with the category that the key map gives them, if any."""
    s = F.lower(F.trim(F.coalesce("source", "store", F.lit("unknown"))))
    row_keys = {
        "product_url": F.lower(F.trim(F.coalesce("product_url", F.lit("")))),
        "image_url": F.lower(F.trim(F.coalesce("image_url", F.lit("")))),
        "name": F.regexp_replace(F.lower(F.trim(F.coalesce("name", F.lit("")))), r"(?U)\s+", " "),
    }
    df = raw.withColumn("_s", s)
    best_any = key_map.groupBy("key_type", "key_value").agg(
        F.min(F.struct("category_priority", "category")).getField("category").alias("category"))
    for t, k in row_keys.items():
        exact = key_map.where(F.col("key_type") == t).select(
            F.col("source_key").alias(f"_sk_{t}"), F.col("key_value").alias(f"_kv_{t}"), F.col("category").alias(f"_c_{t}"))
        anyk = best_any.where(F.col("key_type") == t).select(
            F.col("key_value").alias(f"_ka_{t}"), F.col("category").alias(f"_ca_{t}"))
        df = df.withColumn(f"_rk_{t}", F.when(k != "", k))
        df = df.join(exact, (F.col("_s") != "unknown") & (F.col("_s") == F.col(f"_sk_{t}"))
                     & (F.col(f"_rk_{t}") == F.col(f"_kv_{t}")), "left")
        df = df.join(anyk, (F.col("_s") == "unknown") & (F.col(f"_rk_{t}") == F.col(f"_ka_{t}")), "left")
        df = df.withColumn(f"_hit_{t}", F.coalesce(f"_c_{t}", f"_ca_{t}"))
    filled = F.coalesce(*[F.col(f"_hit_{t}") for t in KEY_TYPES])
    new_cat = F.coalesce(filled, F.col("category"))
    matched_by = F.coalesce(*[F.when(F.col(f"_hit_{t}").isNotNull(), F.lit(t)) for t in KEY_TYPES])
    return df.select(*[F.col(c) for c in raw.columns if c != "category"], F.col("category").alias("old_category"),
                     new_cat.alias("category"), matched_by.alias("matched_by"))


def backfill_report(backfilled: DataFrame) -> DataFrame:
    return backfilled.where(F.col("matched_by").isNotNull()).groupBy("matched_by").count()


RUN_CELL = "_ingestion_run_id"
RUN_FOLDER = r"^landing/(\d{4})-(\d{2})-(\d{2})/"


def reconcile_runs(files: DataFrame, cells: DataFrame, raw: DataFrame) -> DataFrame:
    """Per ingestion run: records staged from files, keys landed in the cell store, rows exported to the raw table.

    The date folder of a file names its run.  A key belongs to the run that
    its newest run cell names.
    """
    def of_file() -> Column:
        return F.when(F.col("file_path").rlike(RUN_FOLDER), F.concat(
            F.lit("run-"), *[F.regexp_extract("file_path", RUN_FOLDER, i) for i in (1, 2, 3)], F.lit("-1300")))

    def counts(df: DataFrame, run: Column, name: str, value: Column) -> DataFrame:
        parts = [(value if n == name else F.lit(0)).cast("long").alias(n) for n in ("expected", "landed", "exported", "missing_exports")]
        return df.select(run.alias("run_id"), *parts)

    exported = raw.where(F.col(RUN_CELL).isNotNull()).select(RUN_CELL, "_row_key").distinct()
    landed = cells.where(F.col("column_name") == RUN_CELL).groupBy("row_key").agg(
        F.max(F.struct("version_ts", "value")).getField("value").alias("run"))
    missing = landed.join(raw.select(F.col("_row_key").alias("row_key")), "row_key", "left_anti")
    one = F.lit(1)
    both = (
        counts(files, of_file(), "expected", F.lit(0))
        .union(counts(usable_records(files), of_file(), "expected", one))
        .union(counts(landed, F.col("run"), "landed", one))
        .union(counts(exported, F.col(RUN_CELL), "exported", one))
        .union(counts(missing, F.col("run"), "missing_exports", one))
    )
    return both.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(
        *[F.sum(c).alias(c) for c in both.columns[1:]]
    ).withColumn("delta", F.col("landed") - F.col("expected")).withColumn("complete", F.col("delta") >= 0)


def reconcile_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile_runs(*(read(spark, base_dir, t) for t in ("scrape_files", "cell_versions", "scrape_records")))


# ---- versioned cells --------------------------------------------------------------

def latest_cell_rows(cells: DataFrame) -> DataFrame:
    """Wide rows from the newest version of each cell (partial aggregation per cell)."""
    # Other columns fall into one unnamed cell, so a key that has nothing else still gets its row.
    known = cells.withColumn("column_name", F.when(F.col("column_name").isin(CELL_COLUMNS), F.col("column_name")))
    newest = known.groupBy("row_key", "column_name").agg(
        F.max(F.struct("version_ts", "value")).getField("value").alias("value"))
    wide = newest.groupBy("row_key").pivot("column_name", CELL_COLUMNS).agg(F.first("value"))
    return wide.withColumn("store", F.coalesce("store", "source")).select("row_key", *CELL_COLUMNS)


def retain_last_versions(cells: DataFrame, keep: int = 100) -> DataFrame:
    """Keep each cell's ``keep`` newest versions.

    Versions are counted per (cell, day) first; whole days are kept or
    dropped from a per-cell running count, and only the one boundary day
    of a cell is ranked row by row, so a cell with a very long history is
    never sorted in one task.
    """
    cell = ["row_key", "column_name"]
    d = cells.withColumn("_day", F.to_date("version_ts"))
    per_day = d.groupBy(*cell, "_day").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*cell).orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_newer", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    per_day = per_day.where(F.col("_newer") < keep).withColumn("_room", F.lit(keep) - F.col("_newer"))
    j = d.join(per_day, cell + ["_day"])
    whole = j.where(F.col("_n") <= F.col("_room"))
    edge = j.where(F.col("_n") > F.col("_room"))
    wr = Window.partitionBy(*cell, "_day").orderBy(F.col("version_ts").desc())
    edge = edge.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= F.col("_room"))
    cols = ["row_key", "column_name", "version_ts", "value"]
    return whole.select(*cols).unionByName(edge.select(*cols))


def compact_cells(tables: TableSet, keep: int = 100) -> None:
    """Rewrite the parts of the stored cells in which a cell has more than ``keep`` versions, and publish them together."""
    crowded = tables.read("cells").groupBy("row_key", "column_name").count().where(F.col("count") > keep)
    parts = tables.touched("cells", crowded)
    if parts:
        tables.replace("cells", retain_last_versions(tables.read("cells", parts), keep), "row_key", parts)
        tables.publish()


def export_new_row_keys(cells: DataFrame, raw: DataFrame) -> DataFrame:
    keys = cells.groupBy("row_key").agg(F.count_distinct("column_name").alias("cells"))
    loaded = raw.select(F.col("_row_key").alias("row_key")).where(F.col("row_key").isNotNull())
    return keys.join(loaded, "row_key", "left_anti")


# ---- raw table maintenance ------------------------------------------------------------

def run_load_counts(raw: DataFrame) -> DataFrame:
    store = F.coalesce(blank_to_null(F.lower(F.trim("store"))), F.lower(F.trim("source")))
    late = F.to_date(parse_iso(F.col("scraped_at"))) < F.to_date("_staged_at")
    return raw.groupBy("_ingestion_run_id", store.alias("store_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_row_key").alias("distinct_keys"),
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"),
        F.count_if(late).alias("late_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_keys")).select(
        "_ingestion_run_id", "store_name", "rows", "distinct_keys", "duplicate_rows", "first_loaded_at",
        "last_loaded_at", "late_rows")


def unknown_of_run(run_id: str):
    """Rows of ``run_id`` whose category is unknown (rows without a run id never match)."""
    return F.coalesce(F.col("_ingestion_run_id") == F.lit(run_id), F.lit(False)) & _unknown_category(F.col("category"))


def drop_unknown_of_run(raw: DataFrame, run_id: str) -> DataFrame:
    return raw.where(~unknown_of_run(run_id))


def remove_unknown_of_run(tables: TableSet, run_id: str) -> int:
    """Take the run's rows of unknown category out of the stored raw table and return their number.

    Only the run's own part is written anew, and none if there is no such row.
    """
    rows = tables.read("scrape_records", [run_id])
    removed = rows.where(unknown_of_run(run_id)).count()
    if removed:
        tables.replace("scrape_records", drop_unknown_of_run(rows, run_id), "_ingestion_run_id", [run_id])
        tables.publish()
    return removed


def partitioned_raw_prices(raw: DataFrame) -> DataFrame:
    """Typed raw prices: parsed price and time, listing id, one row per exact repeat group."""
    once = raw.select("_row_key", "_loaded_at", "name", "current_price", "price_before_discount", "scraped_at",
                      "store", "source", "category", "product_url", "availability"
                      ).dropDuplicates(["_row_key", "_loaded_at"])
    ts = parse_iso(F.col("scraped_at"))
    price = first_number(F.col("current_price"))
    return once.where(price.isNotNull() & ts.isNotNull()).select(
        canonical_id(F.col("store"), F.col("product_url")).alias("product_id"),
        F.trim("name").alias("product_name"), price.alias("price"),
        first_number(F.col("price_before_discount")).alias("original_price"),
        F.lit("MAD").alias("currency"),
        F.coalesce(F.lower(F.trim("store")), F.col("source")).alias("source"),
        F.lower(F.trim("category")).alias("category"), F.col("product_url").alias("url"),
        F.to_date(ts).alias("scrape_date"), ts.alias("scrape_timestamp"), "availability",
    )


def write_partitioned_raw_prices(prices: DataFrame, path: str) -> None:
    """Day partitions, files clustered by source and category for min/max pruning; a large day gets several files."""
    (prices.hint("rebalance", "scrape_date").sortWithinPartitions("scrape_date", "source", "category")
     .write.partitionBy("scrape_date").parquet(path))


def price_analytics_daily(raw: DataFrame) -> DataFrame:
    p = partitioned_raw_prices(raw).where(F.col("price") > 0)
    return p.groupBy("source", "category", F.col("scrape_date").alias("analysis_date")).agg(
        F.avg("price").alias("avg_price"), F.median("price").alias("median_price"),
        F.stddev_samp("price").alias("std_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.count(F.lit(1)).alias("product_count"))


# ---- inbox -------------------------------------------------------------------------------

def inbox_rejects(messages: DataFrame) -> DataFrame:
    return parse_inbox(messages).where(F.col("reason").isNotNull()).select("message_id", "received_at", "reason")


def detect_source_category(messages: DataFrame) -> DataFrame:
    m = parse_inbox(messages).where(F.col("reason").isNull())
    d = F.col("doc")
    return m.select(
        "message_id",
        resolve_source(F.col("attr_source"), field(d, "source"), field(d, "store"), field(d, "product_url")).alias("source"),
        resolve_category(F.col("attr_category"), field(d, "category")).alias("category"),
    )


# ---- jobs ----------------------------------------------------------------------------------

def _files(spark, base_dir):
    use_utc(spark)
    return read(spark, base_dir, "scrape_files")


def default_run(files: DataFrame) -> tuple[str, datetime]:
    """Run id and time of the newest landing folder (defaults for staging jobs)."""
    ts = files.agg(F.max("modified_at")).first()[0]
    return f"run-{ts:%Y%m%d-%H%M}", ts


def scrape_file_contract_check_job(spark, base_dir):
    return scrape_file_contract_check(_files(spark, base_dir))


def stage_scrape_files_job(spark, base_dir, run_id=None, run_ts=None):
    files = _files(spark, base_dir)
    if run_id is None or run_ts is None:
        run_id, run_ts = default_run(files)
    return require_staged(stage_scrape_files(files, run_id, run_ts))


def ingest_row_keys_job(spark, base_dir, run_ts=None):
    files = _files(spark, base_dir)
    return ingest_row_keys(files, run_ts or default_run(files)[1])


def append_staged_records_job(spark, base_dir, run_id=None, run_ts=None, load_ts=None, export_run_id=None):
    files = _files(spark, base_dir)
    rid, rts = default_run(files)
    run_id, run_ts = run_id or rid, run_ts or rts
    return append_staged_records(files, scrape_records(spark, base_dir), run_id, run_ts,
                                 load_ts or run_ts, export_run_id or f"exp-{run_id}")


def category_key_map_job(spark, base_dir):
    return category_key_map(_files(spark, base_dir))


def backfill_stored_categories(tables: TableSet, raw: DataFrame, key_map: DataFrame) -> DataFrame:
    """Publish the raw table with filled categories, the key map and a report by key type; return the filled rows."""
    filled = settle(backfill_unknown_categories(raw, key_map), "filled-categories")
    tables.replace("scrape_records", filled.select(*raw.columns), "_ingestion_run_id", count=1)
    tables.replace("category_keys", key_map, "key_value", count=1)
    tables.replace("backfill_report", backfill_report(filled), "matched_by", count=1)
    tables.publish()
    return filled


def backfill_unknown_categories_job(spark, base_dir, folder=None):
    tables = TableSet(spark, folder or new_work_dir(spark, "backfill"))
    key_map = settle(category_key_map(_files(spark, base_dir)), "category-keys")
    b = backfill_stored_categories(tables, scrape_records(spark, base_dir), key_map)
    return b.select("_row_key", "_loaded_at", "product_url", "old_category", "category")


def latest_cell_rows_job(spark, base_dir):
    use_utc(spark)
    return latest_cell_rows(read(spark, base_dir, "cell_versions"))


def retain_last_versions_job(spark, base_dir, keep: int = 100, folder=None):
    """Compact the cell store in ``folder``; a new one is first filled with the given cells."""
    use_utc(spark)
    tables = TableSet(spark, folder or new_work_dir(spark, "cells"))
    if "cells" not in tables.tables:
        tables.replace("cells", read(spark, base_dir, "cell_versions"), "row_key")
    compact_cells(tables, keep)
    return tables.read("cells")


def export_new_row_keys_job(spark, base_dir):
    return export_new_row_keys(read(spark, base_dir, "cell_versions"), scrape_records(spark, base_dir))


def run_load_counts_job(spark, base_dir):
    use_utc(spark)
    return run_load_counts(scrape_records(spark, base_dir))


def latest_run_id(raw: DataFrame) -> str:
    return raw.agg(F.max("_ingestion_run_id")).first()[0]


def drop_unknown_of_run_job(spark, base_dir, run_id=None, folder=None):
    """Clean the raw table in ``folder``; a new one is first filled with the given rows."""
    tables = TableSet(spark, folder or new_work_dir(spark, "raw-table"))
    if "scrape_records" not in tables.tables:
        tables.replace("scrape_records", scrape_records(spark, base_dir), "_ingestion_run_id", count=0)
    remove_unknown_of_run(tables, run_id or latest_run_id(tables.read("scrape_records")))
    return tables.read("scrape_records")


def partitioned_raw_prices_job(spark, base_dir, path=None):
    use_utc(spark)
    prices, path = partitioned_raw_prices(scrape_records(spark, base_dir)), path or new_work_dir(spark, "raw-prices")
    write_partitioned_raw_prices(prices, path)
    return spark.read.parquet(path).select(*prices.columns)


def price_analytics_daily_job(spark, base_dir):
    use_utc(spark)
    return price_analytics_daily(scrape_records(spark, base_dir))


def inbox_rejects_job(spark, base_dir):
    return inbox_rejects(read(spark, base_dir, "inbox_messages"))


def detect_source_category_job(spark, base_dir):
    return detect_source_category(read(spark, base_dir, "inbox_messages"))


# ---- the same results stated in SQL (DuckDB), used by the tests ----------------

RUN_LOAD_COUNTS_SQL = r"""
SELECT _ingestion_run_id,
       coalesce(CASE WHEN trim(store) <> '' THEN lower(trim(store)) END, lower(trim(source))) AS store_name,
       count(*) AS rows, count(DISTINCT _row_key) AS distinct_keys, count(*) - count(DISTINCT _row_key) AS duplicate_rows,
       min(timezone('UTC', _loaded_at)) AS first_loaded_at, max(timezone('UTC', _loaded_at)) AS last_loaded_at,
       count(*) FILTER (WHERE CAST(CASE WHEN regexp_matches(trim(scraped_at),
                  '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
                THEN timezone('UTC', TRY_CAST(trim(scraped_at) AS TIMESTAMPTZ)) END AS DATE)
                < CAST(timezone('UTC', _staged_at) AS DATE)) AS late_rows
FROM scrape_records GROUP BY 1, 2
"""

EXPORT_NEW_ROW_KEYS_SQL = r"""
SELECT row_key, count(DISTINCT column_name) AS cells FROM cell_versions
WHERE row_key NOT IN (SELECT _row_key FROM scrape_records WHERE _row_key IS NOT NULL)
GROUP BY row_key
"""

LATEST_CELL_ROWS_SQL = r"""
WITH newest AS (
  SELECT row_key, column_name, arg_max(value, version_ts) AS value FROM cell_versions GROUP BY 1, 2
)
SELECT row_key,
  max(value) FILTER (WHERE column_name = 'name') AS name,
  max(value) FILTER (WHERE column_name = 'current_price') AS current_price,
  max(value) FILTER (WHERE column_name = 'price_before_discount') AS price_before_discount,
  max(value) FILTER (WHERE column_name = 'discount') AS discount,
  max(value) FILTER (WHERE column_name = 'stars') AS stars,
  max(value) FILTER (WHERE column_name = 'availability') AS availability,
  max(value) FILTER (WHERE column_name = 'product_url') AS product_url,
  max(value) FILTER (WHERE column_name = 'image_url') AS image_url,
  max(value) FILTER (WHERE column_name = 'features') AS features,
  max(value) FILTER (WHERE column_name = 'sizes') AS sizes,
  max(value) FILTER (WHERE column_name = 'scraped_at') AS scraped_at,
  max(value) FILTER (WHERE column_name = 'source') AS source,
  coalesce(max(value) FILTER (WHERE column_name = 'store'), max(value) FILTER (WHERE column_name = 'source')) AS store,
  max(value) FILTER (WHERE column_name = 'category') AS category,
  max(value) FILTER (WHERE column_name = '_ingestion_run_id') AS _ingestion_run_id,
  max(value) FILTER (WHERE column_name = 'ingestion_method') AS ingestion_method,
  max(value) FILTER (WHERE column_name = 'ingested_at') AS ingested_at
FROM newest GROUP BY row_key
"""

RETAIN_LAST_VERSIONS_SQL = r"""
SELECT row_key, column_name, timezone('UTC', version_ts) AS version_ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, column_name ORDER BY version_ts DESC) AS rn FROM cell_versions)
WHERE rn <= 100
"""

INBOX_REJECTS_SQL = r"""
SELECT message_id, timezone('UTC', received_at) AS received_at,
       CASE WHEN TRY_CAST(body AS JSON) IS NULL THEN 'invalid json' ELSE 'not an object' END AS reason
FROM inbox_messages
WHERE TRY_CAST(body AS JSON) IS NULL OR json_type(TRY_CAST(body AS JSON)) <> 'OBJECT'
"""


def staging_report_job(spark, base_dir, run_id=None, run_ts=None):
    files = _files(spark, base_dir)
    if run_id is None or run_ts is None:
        run_id, run_ts = default_run(files)
    return staging_report(stage_scrape_files(files, run_id, run_ts))


def backfill_report_job(spark, base_dir):
    files = _files(spark, base_dir)
    return backfill_report(backfill_unknown_categories(scrape_records(spark, base_dir), category_key_map(files)))

PARTITIONED_RAW_PRICES_SQL = r"""
WITH once AS (SELECT DISTINCT ON (_row_key, _loaded_at) * FROM scrape_records),
t AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(current_price, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS p,
         CASE WHEN regexp_matches(trim(scraped_at),
                '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
              THEN timezone('UTC', TRY_CAST(trim(scraped_at) AS TIMESTAMPTZ)) END AS ts
  FROM once
)
SELECT sha256(CASE WHEN lower(store) = 'ebay' THEN regexp_replace(product_url, '[?#].*$', '') ELSE product_url END)
         AS product_id,
       trim(name) AS product_name, p AS price,
       TRY_CAST(nullif(regexp_extract(price_before_discount, '\d+(?:\.\d+)?'), '') AS DOUBLE) AS original_price,
       'MAD' AS currency, coalesce(lower(trim(store)), source) AS source, lower(trim(category)) AS category,
       product_url AS url, CAST(ts AS DATE) AS scrape_date, ts AS scrape_timestamp, availability
FROM t WHERE p IS NOT NULL AND ts IS NOT NULL
"""

PRICE_ANALYTICS_DAILY_SQL = f"""
WITH p AS ({PARTITIONED_RAW_PRICES_SQL})
SELECT source, category, scrape_date AS analysis_date, avg(price) AS avg_price, median(price) AS median_price,
       stddev_samp(price) AS std_price, min(price) AS min_price, max(price) AS max_price, count(*) AS product_count
FROM p WHERE price > 0 GROUP BY 1, 2, 3
"""

DROP_UNKNOWN_OF_RUN_SQL = r"""
SELECT * REPLACE (timezone('UTC', _staged_at) AS _staged_at, timezone('UTC', ingested_at) AS ingested_at,
                  timezone('UTC', _loaded_at) AS _loaded_at)
FROM scrape_records
WHERE NOT (coalesce(_ingestion_run_id = (SELECT max(_ingestion_run_id) FROM scrape_records), false)
           AND (category IS NULL OR trim(category) = '' OR lower(trim(category)) = 'unknown'))
"""

DETECT_SOURCE_CATEGORY_SQL = r"""
WITH m AS (
  SELECT message_id, attr_source, attr_category, TRY_CAST(body AS JSON) AS j FROM inbox_messages
), o AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
f AS (
  SELECT message_id, attr_source, attr_category,
         json_extract_string(j, '$.source') AS rs, json_extract_string(j, '$.store') AS rst,
         json_extract_string(j, '$.category') AS rc, json_extract_string(j, '$.product_url') AS url
  FROM o
)
SELECT message_id,
  coalesce(
    CASE WHEN NOT (attr_source IS NULL OR trim(attr_source) = '' OR lower(trim(attr_source)) = 'unknown'
                   OR regexp_matches(trim(attr_source), '^\$\{.*\}$')) THEN trim(attr_source) END,
    CASE WHEN NOT (rs IS NULL OR trim(rs) = '' OR lower(trim(rs)) = 'unknown'
                   OR regexp_matches(trim(rs), '^\$\{.*\}$')) THEN trim(rs) END,
    CASE WHEN NOT (rst IS NULL OR trim(rst) = '' OR lower(trim(rst)) = 'unknown'
                   OR regexp_matches(trim(rst), '^\$\{.*\}$')) THEN trim(rst) END,
    CASE WHEN contains(lower(url), 'ebay') THEN 'ebay' WHEN contains(lower(url), 'sportsdirect') THEN 'sport-direct'
         WHEN contains(lower(url), 'jumia') THEN 'jumia' ELSE 'unknown' END) AS source,
  coalesce(
    CASE WHEN NOT (attr_category IS NULL OR trim(attr_category) = '' OR lower(trim(attr_category)) = 'unknown'
                   OR regexp_matches(trim(attr_category), '^\$\{.*\}$')) THEN trim(attr_category) END,
    CASE WHEN NOT (rc IS NULL OR trim(rc) = '' OR lower(trim(rc)) = 'unknown'
                   OR regexp_matches(trim(rc), '^\$\{.*\}$')) THEN trim(rc) END,
    'unknown') AS category
FROM f
"""

# Object elements of JSON-array product files with their path parts; the run
# id and time default to the newest landing file.
_FILE_RECORDS_SQL = r"""
run AS (SELECT 'run-' || strftime(timezone('UTC', max(modified_at)), '%Y%m%d-%H%M') AS run_id,
               timezone('UTC', max(modified_at)) AS run_ts FROM scrape_files),
f AS (
  SELECT file_path, TRY_CAST(body AS JSON) AS j,
         nullif(regexp_extract(file_path, '(?:^|/)\d{4}-\d{2}-\d{2}/[^/]+/([^/]+)/(?:([^/]+)/)?[^/]*$', 1), '') AS path_store,
         nullif(regexp_extract(file_path, '(?:^|/)\d{4}-\d{2}-\d{2}/[^/]+/([^/]+)/(?:([^/]+)/)?[^/]*$', 2), '') AS path_category
  FROM scrape_files
  WHERE NOT (contains(file_path, '/_metadata/') OR ends_with(file_path, 'manifest.json') OR ends_with(file_path, 'cookies.json'))
),
e AS (
  SELECT file_path, path_store, path_category, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS record_index, j
  FROM f WHERE j IS NOT NULL AND json_type(j) = 'ARRAY'
),
r AS (
  SELECT file_path, path_store, path_category, CAST(record_index AS INTEGER) AS record_index,
         json_extract(j, '$[' || record_index || ']') AS rec
  FROM e
),
o AS (
  SELECT file_path, record_index, path_store, path_category,
         json_extract_string(rec, '$.name') AS name, json_extract_string(rec, '$.current_price') AS current_price,
         json_extract_string(rec, '$.scraped_at') AS scraped_at, json_extract_string(rec, '$.source') AS rsource,
         json_extract_string(rec, '$.store') AS rstore, json_extract_string(rec, '$.category') AS rcategory,
         json_extract_string(rec, '$.product_url') AS product_url, json_extract_string(rec, '$.image_url') AS image_url
  FROM r WHERE json_type(rec) = 'OBJECT'
),
s AS (
  SELECT *, coalesce(CASE WHEN trim(rsource) <> '' THEN rsource END, CASE WHEN trim(rstore) <> '' THEN rstore END,
                     path_store) AS source
  FROM o
),
staged AS (
  SELECT *, coalesce(CASE WHEN trim(rstore) <> '' THEN rstore END, source) AS store,
         coalesce(CASE WHEN trim(rcategory) <> '' THEN rcategory END, path_category) AS category
  FROM s
)"""

STAGE_SCRAPE_FILES_SQL = "WITH" + _FILE_RECORDS_SQL + r"""
SELECT file_path, record_index, name, current_price, scraped_at, source, store, category,
       (SELECT run_id FROM run) AS _ingestion_run_id, (SELECT run_ts FROM run) AS _staged_at
FROM staged
WHERE trim(coalesce(name, '')) <> '' AND trim(coalesce(current_price, '')) <> '' AND trim(coalesce(scraped_at, '')) <> ''
"""

INGEST_ROW_KEYS_SQL = "WITH" + _FILE_RECORDS_SQL + r""",
k AS (
  SELECT *, coalesce(nullif(name, ''), 'unknown') AS nm,
         CASE WHEN regexp_matches(trim(scraped_at),
                '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$')
              THEN timezone('UTC', TRY_CAST(trim(scraped_at) AS TIMESTAMPTZ)) END AS ts
  FROM staged
), k2 AS (
  SELECT *, substr(lower(regexp_replace(regexp_replace(nm, '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')), 1, 60) AS sl,
         coalesce(ts, (SELECT run_ts FROM run)) AS kt
  FROM k
)
SELECT file_path, record_index,
       concat_ws('#', coalesce(store, ''), coalesce(category, ''), CASE WHEN sl = '' THEN 'unknown' ELSE sl END,
                 substr(sha256(coalesce(nullif(product_url, ''), nullif(image_url, ''), nm)), 1, 12),
                 strftime(kt, '%Y-%m-%dT%H:%M:%S')
                 || CASE WHEN microsecond(kt) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(kt) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
                 || 'Z') AS row_key
FROM k2
"""

CATEGORY_KEY_MAP_SQL = "WITH" + _FILE_RECORDS_SQL + r""",
keys AS (
  SELECT coalesce(nullif(lower(trim(regexp_replace(coalesce(nullif(rsource, ''), nullif(rstore, ''), path_store),
                                                    '[\s\x{00A0}]+', ' ', 'g'))), ''), path_store) AS source_key,
         lower(path_category) AS category, t.key_type,
         nullif(lower(trim(regexp_replace(CASE t.key_type WHEN 'product_url' THEN product_url
                                                           WHEN 'image_url' THEN image_url ELSE name END,
                                          '[\s\x{00A0}]+', ' ', 'g'))), '') AS key_value
  FROM staged, (SELECT unnest(['product_url', 'image_url', 'name']) AS key_type) t
), p AS (
  SELECT *, CASE category WHEN 'football' THEN 1 WHEN 'basketball' THEN 2 WHEN 'gym' THEN 3
                 WHEN 'combat-sports' THEN 4 WHEN 'racket-sports' THEN 5 WHEN 'volleyball' THEN 6 ELSE 100 END AS pr
  FROM keys WHERE key_value IS NOT NULL
)
SELECT source_key, key_type, key_value, arg_min(category, (pr, category)) AS category,
       CAST(min(pr) AS INTEGER) AS category_priority, CAST(count(DISTINCT category) AS INTEGER) AS conflicts
FROM p GROUP BY 1, 2, 3
"""

BACKFILL_UNKNOWN_CATEGORIES_SQL = f"""
WITH km AS ({CATEGORY_KEY_MAP_SQL}),
best_any AS (SELECT key_type, key_value, arg_min(category, (category_priority, category)) AS category
             FROM km GROUP BY 1, 2),
r AS (
  SELECT *, lower(trim(coalesce(source, store, 'unknown'))) AS s,
         (category IS NULL OR trim(category) = '' OR lower(trim(category)) = 'unknown') AS need,
         nullif(lower(trim(coalesce(product_url, ''))), '') AS ku,
         nullif(lower(trim(coalesce(image_url, ''))), '') AS ki,
         nullif(regexp_replace(lower(trim(coalesce(name, ''))), '[\\s\\x{{00A0}}]+', ' ', 'g'), '') AS kn
  FROM scrape_records
)
SELECT _row_key, timezone('UTC', _loaded_at) AS _loaded_at, product_url, category AS old_category,
  CASE WHEN need THEN coalesce(
    CASE WHEN s <> 'unknown'
         THEN (SELECT category FROM km WHERE key_type = 'product_url' AND source_key = r.s AND key_value = r.ku)
         ELSE (SELECT category FROM best_any WHERE key_type = 'product_url' AND key_value = r.ku) END,
    CASE WHEN s <> 'unknown'
         THEN (SELECT category FROM km WHERE key_type = 'image_url' AND source_key = r.s AND key_value = r.ki)
         ELSE (SELECT category FROM best_any WHERE key_type = 'image_url' AND key_value = r.ki) END,
    CASE WHEN s <> 'unknown'
         THEN (SELECT category FROM km WHERE key_type = 'name' AND source_key = r.s AND key_value = r.kn)
         ELSE (SELECT category FROM best_any WHERE key_type = 'name' AND key_value = r.kn) END,
    category) ELSE category END AS category
FROM r
"""
