"""Ingest, quality and page jobs on small made-up inputs (dirty cases included)."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.plans import ingest as I
from pricelens.plans import quality as Q
from pricelens.sources.tables import RAW_COLUMNS, read, scrape_records

T = datetime(2026, 4, 1, 13, 0)


def files_df(spark, files):
    return spark.createDataFrame([(p, T, len(b), b) for p, b in files],
                                 "file_path string, modified_at timestamp, size_bytes long, body string")


# Scraped files made up for the test: good, dirty and metadata files.
FILES = [
    ("landing/2026-04-01/b1/jumia/Football/products_000.json", json.dumps([
        {"name": "Ballon A", "current_price": "120.00 Dhs", "scraped_at": "2026-04-01T10:00:00"},
        {"name": "", "current_price": "10", "scraped_at": "2026-04-01"},
        "not a record",
        {"name": "Ballon B", "current_price": "prix inconnu", "scraped_at": "not-a-date", "store": "jumia"},
        {"name": "Gants", "current_price": "99", "scraped_at": "2026-04-01T10:00:00Z", "category": "combat-sports",
         "features": ["Cuir", "Rembourre"], "colour": "red"},
    ])),
    ("landing/2026-04-01/b1/ebay/gym/products_001.json", "[1,"),
    ("landing/2026-04-01/b1/ebay/gym/products_002.json", json.dumps({"name": "x"})),
    ("landing/2026-04-01/b1/ebay/gym/products_003.json", "[]"),
    ("landing/2026-04-01/b1/ebay/_metadata/browser_state.json", "{}"),
    ("landing/2026-04-01/b1/ebay/manifest.json", "[]"),
    ("landing/2026-04-01/b1/jumia/session_cookies.json", json.dumps([{"name": "sid"}])),
]


def test_contract_check(spark):
    got = {r["file_path"].split("/")[-1]: r for r in I.scrape_file_contract_check(files_df(spark, FILES)).collect()}
    assert set(got) == {"products_000.json", "products_001.json", "products_002.json", "products_003.json"}
    assert got["products_001.json"]["errors"] == ["invalid json"]
    assert got["products_002.json"]["errors"] == ["not an array"]
    assert got["products_003.json"]["ok"] and got["products_003.json"]["error_count"] == 0
    assert got["products_000.json"]["errors"] == [
        "item 1: missing name", "item 2: not an object", "item 3: bad price", "item 3: bad date"]


def test_staging_defaults_and_failure(spark):
    staged = I.stage_scrape_files(files_df(spark, FILES), "run-1", T).orderBy("record_index").collect()
    assert [r["record_index"] for r in staged] == [0, 3, 4]
    first = staged[0]
    assert (first["source"], first["store"], first["category"]) == ("jumia", "jumia", "Football")
    assert staged[2]["category"] == "combat-sports" and staged[2]["_ingestion_run_id"] == "run-1"
    with pytest.raises(RuntimeError):
        I.require_staged(I.stage_scrape_files(files_df(spark, FILES[1:]), "run-2", T))


def test_append_staged_records(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c in ('_staged_at', 'ingested_at', '_loaded_at') else 'string'}"
                                              for c in RAW_COLUMNS))
    out = I.append_staged_records(files_df(spark, FILES + FILES[:1]), raw, "run-1", T, T, "exp-1")
    assert out.count() == 3  # the repeated file adds no second copy
    assert "colour" in out.columns and out.where(F.col("colour") == "red").count() == 1
    feats = out.where(F.col("name") == "Gants").first()["features"]
    assert json.loads(feats) == ["Cuir", "Rembourre"]
    again = I.append_staged_records(files_df(spark, FILES), out.drop("colour"), "run-1", T, T, "exp-1")
    assert again.count() == 3  # keys already loaded are skipped


def test_backfill_never_multiplies_rows(spark, odd):
    raw = scrape_records(spark, odd)
    key_map = I.category_key_map(read(spark, odd, "scrape_files"))
    filled = I.backfill_unknown_categories(raw, key_map)
    assert filled.count() == raw.count()
    known = filled.where(~(F.col("old_category").isNull() | (F.trim("old_category") == "")
                           | (F.lower(F.trim("old_category")) == "unknown")))
    assert known.where(~F.col("category").eqNullSafe(F.col("old_category"))).count() == 0


@pytest.mark.parametrize("keep", [1, 2, 3])
def test_retain_last_versions_small_keep(spark, duck, odd, keep):
    got = sorted(tuple(r) for r in I.retain_last_versions(read(spark, odd, "cell_versions"), keep).collect())
    con = duck(odd)
    exp = sorted(tuple(r) for r in con.execute(f"""
        SELECT row_key, column_name, timezone('UTC', version_ts), value FROM (
          SELECT *, row_number() OVER (PARTITION BY row_key, column_name ORDER BY version_ts DESC) rn
          FROM cell_versions) WHERE rn <= {keep}""").fetchall())
    assert len(got) == len(exp)
    assert [r[:3] for r in got] == [r[:3] for r in exp]


def test_drop_unknown_of_run_keeps_rows_without_run(spark):
    raw = spark.createDataFrame([("r1", "unknown"), ("r1", " "), ("r1", None), ("r1", "gym"), (None, "unknown"),
                                 ("r2", "Unknown ")], "_ingestion_run_id string, category string")
    kept = I.drop_unknown_of_run(raw, "r1").collect()
    assert sorted((r[0] or "", r[1] or "") for r in kept) == [("", "unknown"), ("r1", "gym"), ("r2", "Unknown ")]


def raw_rows(spark, rows):
    """Raw-table rows from (store, category, name, current_price) tuples; other fields empty."""
    cols = ", ".join(f"{c} {'timestamp' if c in ('_staged_at', 'ingested_at', '_loaded_at') else 'string'}" for c in RAW_COLUMNS)
    full = []
    for i, (store, cat, name, price) in enumerate(rows):
        d = dict.fromkeys(RAW_COLUMNS)
        d.update(store=store, source=store, category=cat, name=name, current_price=price, scraped_at="2026-04-01T10:00:00",
                 _row_key=f"k{i}")
        full.append(tuple(d[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, cols)


def test_gate_blocks_bad_batch(spark):
    raw = raw_rows(spark, [("jumia", "gym", "Good", "249.00"), (None, None, None, None),
                           ("ebay", "gym", "Range", "189.00  - 299.00"), ("", "gym", "Big", "100001")])
    verdict = {r["rule"]: r for r in Q.gate_critical(raw).collect()}
    assert verdict["price_format"]["failed"] == 1 and verdict["price_range"]["checked"] == 2
    assert verdict["price_range"]["failed"] == 1 and verdict["name_not_null"]["failed"] == 1
    assert not verdict["batch"]["ok"]
    with pytest.raises(Q.QualityGateError):
        Q.enforce_gate(Q.gate_critical(raw))
    assert Q.enforce_gate(Q.gate_critical(raw), warn_only=True) is False
    empty = Q.gate_critical(raw.limit(0))
    assert all(r["ok"] for r in empty.collect())


def test_scraper_relevance_examples(spark):
    raw = raw_rows(spark, [
        ("ebay", "combat-sports", "Dental Night Guard for Grinding", "1"),
        ("ebay", "combat-sports", "Venum Boxing Mouthguard", "1"),
        ("ebay", "football", "Shock Doctor Mouthguard", "1"),
        ("ebay", "combat-sports", "Shock Doctor Mouthguard", "1"),
        ("ebay", "combat-sports", "Everlast Boxing Gloves", "1"),
        ("jumia", "combat-sports", "Sac de frappe 30kg", "1"),
        ("ebay", "combat-sports", "Sac de frappe 30kg", "1"),
        ("sport-direct", "combat-sports", "Women's Boxing Gloves", "1"),
        ("ebay", "combat-sports", "Women's Boxing Gloves", "1"),
        ("jumia", "gym", "Brosse à dents", "1"),
        ("jumia", "gym", "Réalité virtuelle casque", "1"),
    ])
    got = [r["relevant"] for r in Q.relevance_filter_python(raw).orderBy(F.substring("_row_key", 2, 9).cast("int")).collect()]
    assert got == [False, True, True, False, True, False, True, False, True, False, False]


def test_warehouse_rules(spark):
    raw = raw_rows(spark, [
        ("jumia", "gym", "Mug de sport", "1"), ("ebay", "gym", "Mug de sport", "1"),
        ("sport-direct", "gym", "Laptop Sleeve", "1"),
        ("ebay", "combat-sports", "Mouthguard Case", "1"), ("ebay", "combat-sports", "Boxing Mouthguard", "1"),
        ("ebay", "combat-sports", "Mouthguard", "1"),
    ])
    got = {r["_row_key"]: r["rule"] for r in Q.relevance_filter_warehouse(raw).collect()}
    assert got == {"k0": "jumia", "k2": "sport_direct", "k3": "combat_mouthguard", "k5": "combat_mouthguard"}


def test_folded_keys_law(spark):
    raw = raw_rows(spark, [("ebay", "x", "Crème  Brûlée", "1"), ("ebay", "x", "creme brulee", "1"),
                           ("ebay", "x", "CRÈME BRÛLÉE Opens in a new window or tab", "1")])
    got = {r["name"]: (r["folded"], r["clean_key"]) for r in Q.folded_name_keys(raw).collect()}
    assert {v[1] for v in got.values()} == {"creme brulee"}


# Product pages made up for the test, one per shop layout, plus an error page.
PAGES = [
    (1, "https://www.jumia.example/p-1.html", 200,
     '<h1 class="prd-name">Ballon</h1><div><span class="now">1,299.00 Dhs</span></div><p class="stock">In stock</p>'),
    (2, "https://www.ebay.example/itm/2?x=1", 200,
     '<h1 class="x-title"><span>Gloves</span></h1><span class="primary">US $30.56</span><del class="old">US $40.00</del>'),
    (3, "https://www.sportsdirect.example/p-3", 200,
     '<h1 id="prodName">Mat</h1><span id="curPrice">£31.94</span><div class="sizes">Sizes: 6 (39) 7 (40) From</div>'),
    (4, "https://www.sportsdirect.example/p-4", 200, '<h1 id="prodName">Bag</h1><span id="curPrice"></span>'),
    (5, "https://www.ebay.example/itm/5", 429, "<h1>Error 429</h1>"),
]


def test_appended_rows_are_counted(spark, tmp_path):
    path = str(tmp_path / "raw")
    rows = spark.createDataFrame([("a", "1"), ("b", "2")], "_row_key string, name string")
    assert I.append_to_raw_table(rows, path) == {"rows_before": 0, "rows_added": 2, "rows_after": 2}
    more = rows.limit(1).withColumn("colour", F.lit("red"))
    assert I.append_to_raw_table(more, path) == {"rows_before": 2, "rows_added": 1, "rows_after": 3}


def test_every_accent_is_folded(spark):
    words = {"Főétel": "foetel", "Škoda  ŻÓŁĆ": "skoda zołc", "café": "cafe", "ÅNGSTRÖM": "angstrom", "Ёлка": "елка", None: ""}
    table = spark.createDataFrame([(w, f) for w, f in words.items()], "word string, folded string")
    from pricelens.functions.relevance import fold_text

    assert table.where(fold_text(F.col("word")) != F.col("folded")).count() == 0
