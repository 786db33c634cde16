"""Benchmark items inside documents, by containment search over MinHash sketches.

An item is short and a document may be long, so what counts is how much of
the item the document holds.  An item's sketch is its smallest shingle
hashes, as many as make it impossible to hold enough of the item and none of
them.  Items are partitioned by size; each partition knows how far its
sketches reach, and a document keeps the minima that the partitions within
its own size can ask for.  What shares a hash with a sketch is compared on
all shingles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.tables import read, settle

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75


def shingles(docs: DataFrame) -> DataFrame:
    """``docs`` with ``shingles``, the distinct hashes of all runs of five words in lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    words = F.filter(F.split(F.lower("text"), r"[\x20\t-\r]+", -1), lambda w: w != "")
    hashed = docs.withColumn("_words", F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>")))
    run = F.transform(
        F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]),
    )
    all_runs = (
        F.when(F.size("_words") >= SHINGLE_WORDS, F.array_distinct(run))
        .when(F.size("_words") > 0, F.array(F.xxhash64("_words"))).otherwise(F.array().cast("array<long>"))
    )
    return hashed.withColumn("shingles", all_runs).drop("_words")


def _needed(size: Column) -> Column:
    """Shingles of an item that a document must hold."""
    return F.ceil(size * CONTAINED_PERCENT / 100).cast("int")


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of which a document holds at least three quarters.

    Returns ``(doc_id, text_key, item_id, item_shingles, held_shingles)``, one
    row per document and item, items without an id included.  Texts without words, null texts included,
    hold nothing and are held nowhere; repeated rows give one row; columns
    other than the ids and texts are not read.
    """
    size = F.size("shingles")
    sketched = settle(
        shingles(items.select("item_id", "text")).where(size > 0).select(
            "item_id", F.col("shingles").alias("item"), size.alias("item_shingles"), _needed(size).alias("needed"),
            F.floor(F.log2(size)).cast("int").alias("partition"),
            F.slice(F.array_sort("shingles"), F.lit(1), size - _needed(size) + 1).alias("sketch"),
        ).distinct(),
        "benchmark-sketches",
    )
    # One row per power of two in the items' sizes.
    partitions = sketched.groupBy("partition").agg(
        F.min("needed").alias("least"), F.max(F.array_max("sketch")).alias("reach")
    ).collect()
    nothing = F.lit(-(1 << 63))
    reach = reduce(
        F.greatest, [F.when(size >= p["least"], F.lit(p["reach"])).otherwise(nothing) for p in partitions] + [nothing, nothing]
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    minima = shingles(texts).select("doc_id", "text_key", "shingles", size.alias("n"), reach.alias("reach")).select(
        "doc_id", "text_key", "n", F.explode(F.filter("shingles", lambda h: h <= F.col("reach"))).alias("hash")
    )
    asked = sketched.select("item_id", "needed", F.explode("sketch").alias("hash"))
    pairs = settle(
        minima.join(asked, "hash").where("n >= needed").select("doc_id", "text_key", "item_id").distinct(),
        "benchmark-candidates",
    )
    wanted = pairs.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = texts["doc_id"].eqNullSafe(wanted["_id"]) & (texts["text_key"] == wanted["_key"])
    sets = shingles(texts.join(wanted, same, "left_semi")).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "shingles"
    )
    same = pairs["doc_id"].eqNullSafe(sets["_id"]) & (pairs["text_key"] == sets["_key"])
    whole = sketched.select(F.col("item_id").alias("_item"), "item", "item_shingles", "needed")
    held = F.size(F.array_intersect("item", "shingles")).alias("held_shingles")
    return (
        pairs.join(sets, same).join(whole, pairs["item_id"].eqNullSafe(whole["_item"]))
        .select("doc_id", "text_key", "item_id", "item_shingles", "needed", held)
        .where("held_shingles >= needed").drop("needed").distinct()
    )


def without_benchmarks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns as they came."""
    bad = contained_items(docs, items).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"])
    return docs.join(bad, same, "left_anti")


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contained_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark")).drop("text_key")
