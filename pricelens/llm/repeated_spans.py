"""Passages that stand in several places, found as runs of sentences.

Every run of consecutive sentences that is long enough is hashed and looked
up over all documents.  Sentences covered by a run that stood elsewhere
before are taken out.  A first pass counts the hashes alone; only runs whose
hash repeats are then written with their place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import text_batches
from pricelens.sources.tables import read, settle

# A run starts at any sentence and ends with the first one that brings it to both limits.
LEAST_SENTENCES, LEAST_WORDS = 2, 25
# In what has no sentence end for more words than this (tables, lists), every word counts as a sentence,
# so that a passage is found wherever it stands in there.
LONGEST_SENTENCE = 40
# Odd factors of the two hashes of a run; a character counts with the factor's power at its place.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RunHasher:
    """Finds and hashes all runs of a text at once, on arrays of its characters."""

    def __init__(self) -> None:
        every = [chr(i) for i in range(0x110000)]
        self.space = np.array([c.isspace() for c in every])
        self.lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in every], np.uint64)
        self.powers = [np.ones(1, np.uint64)] * 4

    def _powers(self, length: int) -> list[np.ndarray]:
        """Powers of both factors and of their inverses, in 64 bits."""
        if len(self.powers[0]) <= length:
            factors = [f for factor in FACTORS for f in (factor, pow(factor, -1, 1 << 64))]
            self.powers = [np.cumprod(np.r_[np.uint64(1), np.full(2 * length, f, np.uint64)], dtype=np.uint64) for f in factors]
        return self.powers

    def runs(self, text: str) -> np.ndarray:
        """``start, end, hash, second hash`` of the shortest sufficient run from every sentence on, in columns.

        A sentence ends at a full stop, exclamation or question mark or line
        end.  Case and white space do not matter to the hashes.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        seen = np.flatnonzero(~self.space[codes])  # all that follows counts visible characters
        if not len(seen):
            return np.zeros((4, 0), np.int64)
        shown = codes[seen]
        mark = (shown == ord(".")) | (shown == ord("!")) | (shown == ord("?"))
        ended = np.r_[True, mark[:-1]]
        word = (np.diff(seen, prepend=-2) > 1) | (ended & ~mark)
        lines = np.cumsum(codes == ord("\n"))[seen]
        words = np.flatnonzero(word)
        opens = (ended | (np.diff(lines, prepend=-1) > 0))[words]
        sentence = np.cumsum(opens) - 1
        first = np.flatnonzero(opens | (np.bincount(sentence)[sentence] > LONGEST_SENTENCE))  # the word that starts each sentence
        stop = np.maximum(np.arange(len(first)) + LEAST_SENTENCES, np.searchsorted(np.r_[first, len(words)], first + LEAST_WORDS))
        stop = stop[stop <= len(first)]
        edges = np.r_[words[first], len(seen)]
        a, b = edges[: len(stop)], edges[stop]
        places = np.r_[seen, len(text)]
        columns = [places[a], places[b]]
        value = (self.lower[shown] * np.uint64(2) + word) * np.uint64(FACTORS[1])
        value = (value ^ (value >> np.uint64(29))) * np.uint64(FACTORS[0])
        value ^= value >> np.uint64(32)
        powers = self._powers(len(seen))
        for power, inverse in (powers[:2], powers[2:]):
            sums = np.r_[np.uint64(0), np.cumsum(value * power[: len(seen)], dtype=np.uint64)]
            columns.append(((sums[b] - sums[a]) * inverse[a]).view(np.int64))
        return np.array(columns)


_hashers: list[RunHasher] = []


def runs(text: str) -> np.ndarray:
    if not _hashers:
        _hashers.append(RunHasher())  # in the worker, once
    return _hashers[0].runs(text)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "start", "end", "h1", "h2"]
    for batch in batches:
        found = [runs(t) for t in batch.column(2).to_pylist()]
        row = pa.array(np.repeat(np.arange(len(found)), [r.shape[1] for r in found]))
        columns = np.concatenate([*found, np.zeros((4, 0), np.int64)], axis=1)
        yield pa.RecordBatch.from_arrays([batch.column(0).take(row), batch.column(1).take(row), *map(pa.array, columns)], names=names)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [runs(t)[2] for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))], names=["h1"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Every run that stood earlier: ``(doc_id, text_key, start, end, first_doc_id)``, in characters from 0.

    Earlier means in a document with a smaller id, or further up in the same
    one without a character in common; a null id comes last.  Repeated rows
    are one document here; null and empty texts have no runs.
    """
    text_batches(docs.sparkSession)
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    columns = "doc_id long, text_key long, start long, end long, h1 long, h2 long"
    often = settle(texts.select("text").mapInArrow(_hashes, "h1 long").groupBy("h1").count().where("count > 1").select("h1"), "span-hashes")
    copies = settle(texts.mapInArrow(_runs, columns).join(often, "h1", "left_semi"), "span-copies")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "start", "end")
    first = copies.groupBy("h1", "h2").agg(F.min(place).alias("first"))
    overlaps = (
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
        & (F.col("start") < F.col("first.end"))
    )
    return copies.join(first, ["h1", "h2"]).where(~overlaps).select(
        "doc_id", "text_key", "start", "end", F.col("first.doc_id").alias("first_doc_id")
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, gone = [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            merged: list[list[int]] = []
            for s in sorted(spans, key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s["end"])
                else:
                    merged.append([s["start"], s["end"]])
            edges = [0, *(e for pair in merged for e in pair), len(text)]
            kept.append("".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            gone.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.string()), batch.column(3),
             pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
            names=["doc_id", "text", "first_doc_ids", "removed"],
        )


def documents_with_repeats(docs: DataFrame) -> DataFrame:
    """The documents that repeat an earlier passage, with their text without it.

    Returns ``doc_id``, ``text``, ``first_doc_ids`` (where the passages stood
    first) and ``removed`` (spans of the old text).  Documents without such
    a passage are not in the result.
    """
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.array_sort(F.collect_set("first_doc_id")).alias("first_doc_ids")
    )
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text_key"))
    same = keyed["doc_id"].eqNullSafe(spans["_id"]) & (keyed["_text_key"] == spans["_key"])
    return keyed.join(spans, same).select("doc_id", "text", "spans", "first_doc_ids").mapInArrow(
        _cut, "doc_id long, text string, first_doc_ids array<long>, removed array<struct<start:long,end:long>>"
    )


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that repeats a passage of an earlier one, and its text without it."""
    return documents_with_repeats(read(spark, base_dir, "documents"))
