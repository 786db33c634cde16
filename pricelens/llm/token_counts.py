"""Token counts of texts of any length with a merge-type SentencePiece vocabulary.

A huge text is cut into chunks that overlap, so that many tasks encode it.
Neighbouring chunks are spliced at the first token that both have at the same
place.  This is exact: in such a vocabulary a sequence of tokens encodes a
text if and only if each pair of neighbouring tokens encodes its own part, and
every pair of the spliced sequence stands in one of the two encodings.  A text
with an overlap that holds no common token is cut anew into longer chunks with
wider overlaps, at last into a single one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import text_batches
from pricelens.sources.tables import read, settle

CHUNK_CHARACTERS = 1 << 16
OVERLAP_CHARACTERS = 1 << 9
WIDER = 4
CHARACTERS_PER_CALL = 1 << 20
TOKEN_LIMIT = 4096
_TOKENS = pa.list_(pa.struct([("at", pa.int32()), ("id", pa.int32())]))


class Library:
    """The sentencepiece library with the number of characters that each id stands for."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.encode = (sp := sentencepiece.SentencePieceProcessor(model_proto=model)).encode
        # The first byte of a character that is written in bytes stands for it, the others for nothing.
        self.characters = np.array([
            not 0x80 <= int(sp.id_to_piece(i)[3:-1], 16) < 0xC0 if sp.is_byte(i) else len(sp.id_to_piece(i)) for i in range(len(sp))
        ], np.int64)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids and where in the text they start; all start at -1 where the library has changed the text's length."""
        ids = np.array(self.encode(text), np.int64)
        ends = self.characters[ids].cumsum() - 1  # the library puts a space before the text
        if not len(ids) or ends[-1] != len(text):
            return ids, np.full(len(ids), -1)
        return ids, ends - self.characters[ids]


_libraries: dict[int, Library] = {}


def library(model: bytes) -> Library:
    key = hash(model)
    if key not in _libraries:
        _libraries[key] = Library(model)
    return _libraries[key]


def _whole_texts(texts: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of texts that are encoded in one piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library(model).encode
        for batch in batches:
            strings, counts, at = batch.column(2).to_pylist(), [], 0
            while at < len(strings):
                stop, size = at, 0
                while stop < len(strings) and size < CHARACTERS_PER_CALL:
                    size += len(strings[stop])
                    stop += 1
                counts += map(len, encode(strings[at:stop], num_threads=1))
                at = stop
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return texts.select("doc_id", "n_bytes", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``text_key, place, last, chunk`` of every distinct text; a chunk reaches ``overlap`` characters into the next one."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))
    cut = texts.select("text_key", pieces.alias("pieces"))
    following = F.slice("pieces", F.lit(2), F.size("pieces"))
    each = cut.select("text_key", F.posexplode(F.arrays_zip(F.col("pieces").alias("own"), following.alias("next"))))
    whole = F.concat("col.own", F.coalesce(F.left("col.next", F.lit(overlap)), F.lit("")))
    rows = each.select("text_key", F.col("pos").alias("place"), F.col("col.next").isNull().alias("last"), whole.alias("chunk"))
    return rows.groupBy("text_key", "place", "last").agg(F.any_value("chunk").alias("chunk"))


def _seams(chunks: DataFrame, model: bytes, chunk: int, overlap: int) -> DataFrame:
    """The tokens on either side of every seam between two chunks, and the length of the last chunk.

    ``seam`` numbers the cut before a chunk; ``before`` says how many tokens
    of the chunk come before those listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lib = library(model)
        for batch in batches:
            out = []
            for key, place, last, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids, starts = lib.tokens(text)
                zones = [(place, True, (starts >= 0) & (starts < overlap))] if place else []
                zones += [] if last else [(place + 1, False, starts >= chunk)]
                for seam, right, inside in zones:
                    listed = np.flatnonzero(inside)
                    at = starts[listed] - (0 if right else chunk)
                    tokens = [{"at": a, "id": i} for a, i in zip(at.tolist(), ids[listed].tolist())]
                    out.append((key, seam, right, int(listed[0]) if len(listed) else 0, tokens))
                if last:
                    out.append((key, None, True, len(ids), []))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.string(), pa.int32(), pa.bool_(), pa.int64(), _TOKENS]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], names=["text_key", "seam", "right", "before", "tokens"]
            )

    schema = "text_key string, seam int, right boolean, before long, tokens array<struct<at:int,id:int>>"
    return chunks.mapInArrow(run, schema)


def _spliced(seams: DataFrame) -> DataFrame:
    """``text_key, n_tokens``; null where a seam has no token that both chunks share."""
    left, right = ~F.col("right"), F.col("right")
    sides = seams.groupBy("text_key", "seam").agg(*[
        F.any_value(F.when(side, F.col(c)), True).alias(f"{c}_{name}")
        for side, name in ((left, "left"), (right, "right")) for c in ("before", "tokens")
    ])
    common = F.get(F.array_intersect("tokens_left", "tokens_right"), F.lit(0))
    sides = sides.withColumn("common", common)
    # Up to the common token the left chunk counts, from it on the right one.
    gain = (
        F.col("before_left") + F.array_position("tokens_left", F.col("common"))
        - F.col("before_right") - F.array_position("tokens_right", F.col("common"))
    )
    gain = F.when(F.col("seam").isNull(), F.col("before_right")).otherwise(gain)
    total = F.when(F.count("*") == F.count(gain), F.sum(gain))
    return sides.groupBy("text_key").agg(total.alias("n_tokens"))


def huge_text_counts(texts: DataFrame, model: bytes, chunk: int, overlap: int) -> DataFrame:
    """``text_key, n_tokens`` for every distinct text of ``(text_key, text)``, encoded in overlapping chunks."""
    done = []
    while True:
        counted = settle(_spliced(_seams(_chunks(texts, chunk, overlap), model, chunk, overlap)), "token-counts")
        done.append(counted.where("n_tokens is not null"))
        open_ = counted.where("n_tokens is null").select("text_key")
        if open_.isEmpty():
            return reduce(DataFrame.union, done)
        texts = texts.join(open_, "text_key", "left_semi")
        chunk, overlap = chunk * WIDER, overlap * WIDER


def token_counts(docs: DataFrame, model_path: str, chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (no begin or end token) for every row of ``docs(doc_id, text)``.

    Null texts count as empty and have no tokens; null ids and repeated rows
    pass through; other columns are not read.  Texts of more than ``chunk``
    characters are encoded in chunks, each distinct text once.
    """
    text_batches(docs.sparkSession)
    with open(model_path, "rb") as f:
        model = f.read()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    huge = F.char_length("text") > chunk
    keyed = rows.where(huge).withColumn("text_key", F.sha2("text", 256))
    counts = huge_text_counts(keyed.select("text_key", "text"), model, chunk, overlap)
    return _whole_texts(rows.where(~huge), model).union(
        keyed.drop("text").join(counts, "text_key").select("doc_id", "n_bytes", "n_tokens")
    )


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and whether it is longer than a model's context."""
    counts = token_counts(read(spark, base_dir, "documents"), default_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
