"""Catalogue search through a stored index from pieces of names to listings.

A query's pieces of three letters (or the query itself, if shorter) lead to
the listings whose names hold them all.  Only the scrapes of these listings
are read, and the ordinary search runs on them, so filters, order and totals
are those of a search through all scrapes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.plans.catalog import CARD_COLUMNS, DEFAULT_QUERY, priced_rows, search_products
from pricelens.session import new_work_dir, use_utc
from pricelens.sources.table_sets import TableSet
from pricelens.sources.tables import RAW_COLUMNS, scrape_records

PIECES = "name_pieces"
SCRAPES = "scrapes_by_listing"
PIECE_LETTERS = 3


def pieces(text: Column, shortest: int = 1) -> Column:
    """Distinct pieces of the lower-case text, from ``shortest`` to three letters long."""
    text = F.lower(text)
    at = F.sequence(F.lit(1), F.char_length(text) - shortest + 1)
    cut = F.transform(at, lambda i: F.array(*[F.substring(text, i, F.lit(n)) for n in range(shortest, PIECE_LETTERS + 1)]))
    return F.when(F.char_length(text) >= shortest, F.array_distinct(F.flatten(cut)))


def add_to_index(tables: TableSet, raw: DataFrame) -> None:
    """Add newly loaded scrapes with a price and a name, and the pieces of names that their listings did not have yet."""
    rows = priced_rows(raw).where("name is not null")
    tables.append(SCRAPES, rows.select(*[c for c in RAW_COLUMNS if c in CARD_COLUMNS], "canonical_url"), "canonical_url")
    names = rows.select("canonical_url", F.lower("name").alias("name")).distinct()
    found = names.select(F.explode(pieces(F.col("name"))).alias("piece"), "canonical_url").distinct()
    if PIECES in tables.tables:
        known = tables.read(PIECES)
        same = (found["piece"] == known["piece"]) & found["canonical_url"].eqNullSafe(known["canonical_url"])
        found = found.join(known, same, "left_anti")
    tables.append(PIECES, found, "piece")
    tables.publish()


def search_indexed(tables: TableSet, q: str, **params) -> DataFrame:
    """What :func:`~pricelens.plans.catalog.search_products` returns for ``q`` over all indexed scrapes."""
    if not q:
        return search_products(tables.read(SCRAPES), q, **params)
    length = min(PIECE_LETTERS, len(q))
    wanted = tables.spark.range(1).select(F.explode(pieces(F.lit(q), length)).alias("piece"))
    wanted = [r["piece"] for r in wanted.collect() if len(r["piece"]) == length]
    keys = tables.spark.createDataFrame([(p,) for p in wanted], "piece string")
    hits = tables.read(PIECES, tables.touched(PIECES, keys)).where(F.col("piece").isin(wanted))
    listings = hits.groupBy("canonical_url").count().where(F.col("count") == len(wanted)).select("canonical_url")
    scrapes = tables.read(SCRAPES, tables.touched(SCRAPES, listings))
    found = scrapes.join(listings.withColumnRenamed("canonical_url", "found"), F.col("canonical_url").eqNullSafe(F.col("found")), "left_semi")
    return search_products(found, q, **params)


def search_indexed_job(spark: SparkSession, base_dir: str, q: str = DEFAULT_QUERY, folder: str | None = None, **params) -> DataFrame:
    """Search the index in ``folder``; a new one is first filled with the raw table."""
    use_utc(spark)
    tables = TableSet(spark, folder or new_work_dir(spark, "name-index"))
    if PIECES not in tables.tables:
        add_to_index(tables, scrape_records(spark, base_dir))
    return search_indexed(tables, q, **params)
