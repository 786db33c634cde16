"""Personal data in texts, and terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Terms near such a value can reveal it even when the value itself is
taken out.  How much a term tells about a value is measured over the whole
corpus: their pointwise mutual information, against the information that the
value itself carries.  A term that tells most of it is generalised, one that
tells practically all of it is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.spans import SPANS, Pattern, all_matches, apart_from, count_of, listed, matches, no_spans
from pricelens.sources.tables import read, settle


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _small_parts(found: Column) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _luhn(found: Column) -> Column:
    """From the right, every second digit counts double, less 9 above 9; the sum must end in 0."""
    digits = F.reverse(_digits(found))

    def worth(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return d - F.when(d > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + worth(i))
    return F.length(digits).between(14, 19) & (total % 10 == 0)


# The local part starts where no such character stands before, or where the last address ended.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PATTERNS = [
    Pattern("email", EMAIL, "@", lambda m: F.length(m) > 0),
    Pattern("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _small_parts),
    Pattern("card", r"[0-9](?:[\x20-]?+[0-9])++", None, _luhn),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda m: F.length(_digits(m)).between(10, 15)),
]
WORD = r"\p{L}{4,}+"
TERM = Pattern("term", WORD, None, lambda m: F.length(m) >= 4)
# Characters on either side of a value in which terms count as near it.
NEAR = 60
# Documents in which a term must stand near a value before their connection is judged.
LEAST_TOGETHER = 3
# Shares of a value's information that a term may tell before it is generalised, or removed.
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95


def _scanned(docs: DataFrame) -> DataFrame:
    """Pattern matches of every text, each with the part of the text around it."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.withColumn("base", all_matches(F.col("text"), PATTERNS))

    def around(v: Column) -> Column:
        offset = F.greatest(v["start"] - NEAR, F.lit(0))
        part = F.substring(F.col("text"), offset + 1, v["end"] + NEAR - offset)
        return F.struct(
            v["found"].alias("value"), offset.alias("offset"), part.alias("part"),
            (v["end"] + NEAR >= F.length("text")).alias("at_end"),
        )

    return found.select("doc_id", F.xxhash64("text").alias("text_key"), "base", F.transform("base", around).alias("parts"))


def _near_terms(scanned: DataFrame) -> DataFrame:
    """Occurrences of terms near values: ``(doc_id, text_key, value, term, span)``."""
    parts = scanned.select("doc_id", "text_key", "base", F.explode("parts").alias("p")).select("*", "p.*")
    # A word at the edge of the part may have been cut.
    whole = F.filter(
        matches(F.col("part"), TERM, len(PATTERNS)),
        lambda s: ((s["start"] > 0) | (F.col("offset") == 0)) & ((s["end"] < F.length("part")) | F.col("at_end")),
    )
    placed = F.transform(
        whole, lambda s: s.withField("start", s["start"] + F.col("offset")).withField("end", s["end"] + F.col("offset"))
    )
    spans = parts.select("doc_id", "text_key", "value", F.explode(apart_from(placed, F.col("base"))).alias("span"))
    return spans.withColumn("term", F.lower("span.found"))


def _telling_terms(docs: DataFrame, scanned: DataFrame, near: DataFrame) -> DataFrame:
    """``(value, term, share)``: the share of a value's information that a term near it tells."""
    n_docs = scanned.count()
    together = (
        near.select("value", "term", "doc_id", "text_key").distinct().groupBy("value", "term")
        .agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_TOGETHER)
    )
    of_value = (
        scanned.select("doc_id", "text_key", F.explode(F.array_distinct("base.found")).alias("value")).distinct()
        .groupBy("value").agg(F.count("*").alias("with_value"))
    )
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    of_term = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    information = F.log(n_docs / F.col("with_value"))
    mutual = F.log(n_docs * F.col("together") / (F.col("with_value") * F.col("with_term")))
    return (
        together.join(of_value, "value").join(of_term, "term")
        .withColumn("share", F.when(information > 0, mutual / information).otherwise(0.0))
        .where(F.col("share") >= GENERALISE_FROM).select("value", "term", "share")
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text: ``doc_id``, ``text_key``, ``base`` (pattern matches) and ``terms``.

    Both are arrays of ``(start, rank, end, kind, found)``.  A term's kind is
    ``term`` if it is to be generalised and ``removed`` if it is to go.  A
    null text counts as empty; null ids and repeated rows pass through, and
    repeated rows count once where terms meet values.  Other columns than
    ``doc_id`` and ``text`` are not read.
    """
    scanned = settle(_scanned(docs), "pii-spans")
    near = _near_terms(scanned)
    telling = _telling_terms(docs, scanned, near)
    kind = F.when(F.max("share") >= REMOVE_FROM, "removed").otherwise("term")
    terms = (
        near.join(telling, ["value", "term"]).groupBy("doc_id", "text_key", "span").agg(kind.alias("kind"))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.array_sort(F.collect_list(F.col("span").withField("kind", F.col("kind")))).cast(SPANS).alias("terms"))
    )
    same = scanned["doc_id"].eqNullSafe(terms["_id"]) & (scanned["text_key"] == terms["_key"])
    return scanned.join(terms, same, "left").select(
        "doc_id", "text_key", "base", F.coalesce("terms", no_spans()).alias("terms")
    )


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans of the kind ``removed`` leave nothing.

    Where spans overlap, the first one counts.
    """
    def step(acc: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == "removed", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        between = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        return F.when(s["start"] < acc["at"], acc).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["out"], between, mark).alias("out"))
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """The documents with personal data masked and telling terms generalised or removed; all columns stay."""
    found = find_personal_data(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
        F.array_sort(F.concat("base", "terms")).alias("_spans"),
    ).where("size(_spans) > 0").dropDuplicates(["_id", "_key"])
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_key"])
    spans = found["_spans"]
    clean = F.when(spans.isNull(), docs["text"]).otherwise(masked(docs["text"], spans))
    return docs.join(found, same, "left").select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_personal_data_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, a digest of the pattern matches' spans and all spans as text."""
    found = find_personal_data(read(spark, base_dir, "documents"))
    return found.select(
        "doc_id", *[count_of(F.col("base"), p.kind).alias(f"n_{p.kind}") for p in PATTERNS],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "terms"))).alias("spans"),
    )
