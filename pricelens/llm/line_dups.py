"""Repeated blocks of lines, found by a rolling hash.

The hash rolls over a text two lines at a time, from every line on.  A block of
two or more lines that stood elsewhere before consists of such pairs, so it is
found whole wherever it starts and ends and whatever stands around it.  Hashes
propose the repeated pairs, their text decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sources.tables import read, settle


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text_key", F.xxhash64("text"))


def _pairs(docs: DataFrame) -> DataFrame:
    """Every line with the next one: ``(doc_id, text_key, start, key)``, counted from line 0."""
    hashed = _keyed(docs).where("text is not null").select(
        F.col("doc_id").cast("long"), F.col("_text_key").alias("text_key"),
        F.transform(F.split("text", "\n", -1), lambda x: F.xxhash64(x)).alias("hashes"),
    ).where("size(hashes) > 1")
    keys = F.transform(F.sequence(F.lit(0), F.size("hashes") - 2), lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + 1)))
    return hashed.select("doc_id", "text_key", F.posexplode(keys).alias("start", "key"))


def _with_lines(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``lines``, their text; pairs of blank lines are left out."""
    wanted = pairs.groupBy(F.col("doc_id").alias("_id"), "text_key").agg(F.collect_set(F.struct("start", "key")).alias("pairs"))
    keyed = _keyed(docs).select(F.col("doc_id").cast("long"), "_text_key", "text")
    same = keyed["doc_id"].eqNullSafe(wanted["_id"]) & (keyed["_text_key"] == wanted["text_key"])
    split = keyed.join(wanted, same).select("doc_id", "text_key", "pairs", F.split("text", "\n", -1).alias("all"))
    text = F.transform("pairs", lambda p: p.withField(
        "lines", F.concat_ws("\n", F.get("all", p["start"]), F.get("all", p["start"] + 1))
    ))
    return split.select("doc_id", "text_key", F.explode(text).alias("p")).select("doc_id", "text_key", "p.*").where(
        F.trim(F.translate("lines", "\n\t\r", "")) != ""
    )


def repeated_pairs(docs: DataFrame) -> DataFrame:
    """Every two neighbouring lines that stood earlier: ``(doc_id, text_key, start, first_doc_id)``.

    Earlier means in a document with a smaller id, or further up in the same
    one without a line in common; a null id comes last.  Repeated rows are one
    document here.
    """
    pairs = _pairs(docs)
    often = settle(pairs.groupBy("key").count().where("count > 1").select("key"), "line-keys")
    copies = settle(_with_lines(docs, pairs.join(often, "key", "left_semi")), "line-copies")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start")
    first = settle(copies.groupBy("key", "lines").agg(F.min(place).alias("first")), "line-firsts")
    # Of three equal lines, the second and third are no copy of the first and second.
    overlaps = place.eqNullSafe(F.col("first").withField("start", F.col("first.start") + 1))
    return copies.join(first, ["key", "lines"]).where(~place.eqNullSafe(F.col("first")) & ~overlaps).select(
        "doc_id", "text_key", "start", F.col("first.doc_id").alias("first_doc_id")
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated blocks of lines; all rows and columns stay, with ``removed_lines`` added.

    A null text stays null and an empty one empty.
    """
    blocks = (
        repeated_pairs(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.array_distinct(F.flatten(F.collect_set(F.array(F.col("start"), F.col("start") + 1)))).alias("_gone"))
    )
    keyed = _keyed(docs)
    same = keyed["doc_id"].eqNullSafe(blocks["_id"]) & (keyed["_text_key"] == blocks["_key"])
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    clean = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return keyed.join(blocks, same, "left").select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).otherwise(clean).alias(c) if c == "text" else keyed[c] for c in docs.columns],
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )


def document_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without blocks of lines that stand in an earlier one."""
    return without_repeated_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
