"""Small made-up inputs whose expected rows are written out by hand."""

import json
from datetime import datetime

from pricelens.plans import ingest, quality
from pricelens.sources.tables import read
from pricelens.streaming.feeds import live_drops_job

RUN = datetime(2026, 3, 5, 16, 30)
RECORD = {"name": "Ball", "current_price": "10.00", "scraped_at": "2026-03-05T13:00:00", "product_url": "https://x/1"}


def files(spark, *bodies, folder="landing/2026-03-05/b1/jumia/Football"):
    rows = [(f"{folder}/products_{i:03d}.json", b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_path string, body string")


def test_impossible_date_is_reported(spark):
    got = ingest.scrape_file_contract_check(files(spark, [{**RECORD, "scraped_at": "2026-02-30T99:00"}])).first()
    assert (got.error_count, got.errors, got.ok) == (1, ["item 0: bad date"], False)


def test_kinds_of_unusable_bodies(spark):
    got = ingest.scrape_file_contract_check(files(spark, '[{"name": "x"', {"name": "x"}, [])).orderBy("file_path").collect()
    assert [r.errors for r in got] == [["invalid json"], ["not an array"], []]


def test_new_field_with_a_dot_keeps_its_value(spark, small):
    raw = read(spark, small, "scrape_records").limit(1)
    got = ingest.new_staged_rows(files(spark, [{**RECORD, "size.eu": "42", "x[0]": "y"}]), raw, "r", RUN, RUN, "e").first()
    assert (got["size.eu"], got["x[0]"]) == ("42", "y")


def test_row_key_with_other_columns_only_keeps_its_row(spark):
    cells = spark.createDataFrame(
        [("k1", "name", RUN, "Ball"), ("k2", "colour", RUN, "red")], "row_key string, column_name string, version_ts timestamp, value string"
    )
    got = {r.row_key: r.name for r in ingest.latest_cell_rows(cells).select("row_key", "name").collect()}
    assert got == {"k1": "Ball", "k2": None}


def test_names_fold_by_canonical_decomposition():
    assert quality._fold_one("Café Nike™") == "cafe nike™"


def test_stream_reads_a_folder_table_by_path_and_by_uri(spark, small, tmp_path):
    read(spark, small, "price_events").repartition(3).write.parquet(str(tmp_path / "price_events.parquet"))
    by_path, by_uri = (sorted(map(tuple, live_drops_job(spark, base).collect())) for base in (str(tmp_path), f"file://{tmp_path}"))
    assert by_path and by_path == by_uri
