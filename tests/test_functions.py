"""Column functions on small rows built here (odd and dirty values included)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pricelens.functions.ingest_keys import batch_row_key, clean_metadata, resolve_category, resolve_source
from pricelens.functions.listings import canonical_url, in_stock, map_category
from pricelens.functions.prices import clean_number, first_number, safe_float, thousands_number, whole_cast
from pricelens.functions.text import clean_title, first_token
from pricelens.functions.times import parse_iso, parse_strict


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_first_number(spark):
    got = one_col(spark, ["89.99 €", "$149.99", "100", "1,299.99 MAD", None, "", "prix inconnu", "0.00",
                          "189.00 - 299.00", "-5"], first_number)
    assert got == [89.99, 149.99, 100.0, 1.0, None, None, None, 0.0, 189.0, 5.0]


def test_clean_number(spark):
    got = one_col(spark, ["1 299,00 Dhs", "N/A", "nan", "", " -12.5 ", "1 024,14 Dhs", "none"], clean_number)
    assert got == [1299.0, None, None, None, -12.5, 1024.14, None]


def test_safe_float_and_whole_cast(spark):
    vals = ["1,299.00", "$45", "12 DH", "N/A", "NaN", "Infinity", "189.00 - 299.00", " 249.00 "]
    assert one_col(spark, vals, safe_float) == [1299.0, 45.0, 12.0, None, None, None, None, 249.0]
    assert one_col(spark, vals, whole_cast) == [None, None, None, None, None, None, None, 249.0]


def test_thousands(spark):
    assert one_col(spark, ["1,450.00", "£19.90", None], thousands_number) == [1450.0, 19.9, None]


def test_parse_iso(spark):
    vals = ["2025-05-20T10:30:00Z", "2025-05-20T10:30:00+00:00", "2025-05-20T10:30:00", "2025-05-20",
            None, "", "not-a-date", "2025-05-20T12:30:00+02:00"]
    got = one_col(spark, vals, parse_iso)
    assert got[:4] == [datetime(2025, 5, 20, 10, 30)] * 3 + [datetime(2025, 5, 20)]
    assert got[4:7] == [None, None, None]
    assert got[7] == datetime(2025, 5, 20, 10, 30)


def test_parse_strict(spark):
    got = one_col(spark, ["2025-05-20T10:30:00.5", "2025-05-20T10:30:00Z", "2025-05-20"], parse_strict)
    assert got[0] == datetime(2025, 5, 20, 10, 30, 0, 500000) and got[1:] == [None, None]


def test_titles_brands_stock(spark):
    assert one_col(spark, ["  Nike Air Opens in a new window or tab ", None], clean_title) == ["Nike Air", None]
    # a no-break space separates words like a space does
    assert one_col(spark, ["Druvo Raquette", "", None, "Solo"], first_token) == ["Druvo", "unknown", "unknown", "Solo"]
    assert one_col(spark, [None, "", "In Stock", "Out of Stock", "Currently unavailable", "Sold", "sold out", "-"],
                   in_stock) == [True, True, True, False, False, False, False, True]
    assert one_col(spark, ["Football ", "racket-sports", "general", None], map_category) == [
        "team_football", "team_racket", "strength_home_gym", "strength_home_gym"]


def test_canonical_url(spark):
    df = spark.createDataFrame([("EBAY", "https://e/itm/1?x=1#d"), ("jumia", "https://j/p?colcode=2"), (None, "u?q")],
                               "store string, url string")
    got = [r[0] for r in df.select(canonical_url(F.col("store"), F.col("url"))).collect()]
    assert got == ["https://e/itm/1", "https://j/p?colcode=2", "u?q"]


def test_clean_metadata_and_detection(spark):
    vals = [None, "", "   ", "UNKNOWN", "${source}", "  football  "]
    assert one_col(spark, vals, clean_metadata) == [None, None, None, None, None, "football"]
    df = spark.createDataFrame([
        ("jumia", None, None, None), (None, "ebay", None, None), (None, None, "jumia", None),
        (None, None, None, "https://www.sportsdirect.com/x"), (None, None, None, "https://x.org"),
        ("${source}", " Unknown ", "store", "https://www.ebay.com/itm/1"),
    ], "a string, s string, st string, u string")
    got = [r[0] for r in df.select(resolve_source(F.col("a"), F.col("s"), F.col("st"), F.col("u"))).collect()]
    assert got == ["jumia", "ebay", "jumia", "sport-direct", "unknown", "store"]
    cats = spark.createDataFrame([("football", "gym"), (None, "gym"), ("${category}", None)], "a string, r string")
    assert [r[0] for r in cats.select(resolve_category(F.col("a"), F.col("r"))).collect()] == ["football", "gym", "unknown"]


def test_batch_row_key_laws(spark):
    ts = datetime(2025, 5, 20, 12, 0)
    df = spark.createDataFrame([
        ("jumia", "football", "Nike Air Max 270!", "https://j/1", None, "2025-05-20T10:30:00Z"),
        ("jumia", "football", "Nike Air Max 270!", "https://j/1", None, "2025-05-20T10:30:00Z"),
        ("ebay", "football", "Nike Air Max 270!", "https://j/1", None, "2025-05-20T10:30:00Z"),
        ("jumia", "gym", "Nike Air Max 270!", "https://j/1", None, "2025-05-20T10:30:00.250000+00:00"),
        ("jumia", "gym", None, None, None, "not-a-date"),
    ], "store string, category string, name string, url string, image string, t string")
    keys = [r[0] for r in df.select(batch_row_key(F.col("store"), F.col("category"), F.col("name"), F.col("url"),
                                                  F.col("image"), F.col("t"), ts)).collect()]
    assert keys[0] == keys[1] and keys[0] != keys[2] and keys[0] != keys[3]
    assert keys[0].startswith("jumia#football#nike-air-max-270#") and keys[0].endswith("#2025-05-20T10:30:00Z")
    assert keys[3].endswith("T10:30:00.250000Z")
    assert keys[4].startswith("jumia#gym#unknown#") and keys[4].endswith("#2025-05-20T12:00:00Z")
    assert all("+" not in k for k in keys)
