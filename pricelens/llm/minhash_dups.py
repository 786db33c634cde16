"""Near-duplicate documents by circulant MinHash.

Two fixed permutations make all coordinates of a signature: the first one
scatters a document's shingles over the universe of 32-bit numbers, the
second one, shifted by one more place for each coordinate, orders them.
Documents that agree in a band of coordinates are compared on their full
shingle sets.

A group of thousands of near copies is not compared pair by pair.  In every
band bucket the members are compared with a few leaders, one after another;
members that are already connected need no comparison any more.  What stays
apart is gathered in tiles of members with similar set sizes.  A pair of tiles
is compared at once and returns one link for each component that it connects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components, smallest_reachable
from pricelens.llm.shared import text_batches
from pricelens.sources.tables import read, settle

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# At a similarity of 0.75, 32 bands of 4 coordinates miss a pair once in about 200,000 times.
BANDS, ROWS = 32, 4
LEADER_ROUNDS = 2
TILE_MEMBERS, TILE_SHINGLES = 256, 1 << 18
TILE_PAIRS_PER_BATCH = 8
TILE = (
    "key long, tile binary, low long, high long, only binary, components array<binary>, sizes array<long>, shingles binary"
)
_ARROW_TILE = pa.schema(
    [("key", pa.int64()), ("tile", pa.binary()), ("low", pa.int64()), ("high", pa.int64()), ("only", pa.binary()),
     ("components", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("shingles", pa.binary())]
)

_rng = np.random.default_rng(20240229)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_WEIGHTS = _rng.integers(1 << 62, size=SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _rng.integers(1 << 63, size=256, dtype=np.uint64)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse, as far as the longest text so far needs them."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            for name, base in (("up", _ODD), ("down", _INVERSE)):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return, with A-Z in lower case.  A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _Powers.up[: len(data)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _Powers.down[starts] + (ends - starts).astype(np.uint64))
    n = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        total += words[i : len(words) - n + 1 + i] * _WEIGHTS[i]
    return np.unique(_mixed(total))


def _permuted(x: np.ndarray, first: int, second: int) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, first), (13, second), (16, 1)):
        x ^= x >> np.uint32(shift)
        if factor != 1:
            x *= np.uint32(factor)
    return x


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the circulant MinHash signature."""
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    shifts = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]
    signature = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 4096):
        placed = _permuted(scattered[None, at : at + 4096] + shifts, 0x7FEB352D, 0x846CA68B)
        np.minimum(signature, placed.min(axis=1), out=signature)
    rows = signature.astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = _mixed(key * _ODD + rows[:, i])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
        keys = [band_keys(s) if len(s) else None for s in sets]
        nodes = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(nodes, pa.binary()), pa.array(list(map(len, sets)), pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))],
            names=["doc_id", "text_key", "node", "n_shingles", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).view(np.int64) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"]
        )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    both = pairs.join(a, "a").join(b, "b").withColumn("common", common)
    return both.where(100 * F.col("common") >= SIMILAR_PERCENT * union).select("a", "b")


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted rows ``(key, n, node, component, shingles)`` into tiles of one bucket."""
    def tile(rows: list[tuple]) -> dict:
        components = sorted({r[3] for r in rows})
        return {
            "key": rows[0][0], "tile": rows[0][2], "low": rows[0][1], "high": rows[-1][1],
            "only": components[0] if len(components) == 1 else None, "components": [r[3] for r in rows],
            "sizes": [r[1] for r in rows], "shingles": np.concatenate([r[4] for r in rows]).tobytes(),
        }

    waiting: list[tuple] = []
    held = 0
    for batch in batches:
        done = []
        columns = [c.to_pylist() for c in batch.columns[:4]]
        for *row, shingles in zip(*columns, (v.values.to_numpy() for v in batch.column(4))):
            full = len(waiting) == TILE_MEMBERS or held + len(shingles) > TILE_SHINGLES
            if waiting and (full or waiting[0][0] != row[0]):
                done.append(tile(waiting))
                waiting, held = [], 0
            waiting.append((*row, shingles))
            held += len(shingles)
        yield pa.RecordBatch.from_pylist(done, _ARROW_TILE)
    if waiting:
        yield pa.RecordBatch.from_pylist([tile(waiting)], _ARROW_TILE)


def common_counts(a: np.ndarray, of_a: np.ndarray, b: np.ndarray, of_b: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``a`` shares with each of ``b``; ``of_a`` and ``of_b`` name the set of a shingle."""
    counts = np.zeros((of_a[-1] + 1, of_b[-1] + 1), np.float32)
    shared = np.intersect1d(a, b)
    for at in range(0, len(shared), 4096):
        part = shared[at : at + 4096]
        held = []
        for values, owner in ((a, of_a), (b, of_b)):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            rows = np.zeros((owner[-1] + 1, len(part)), np.float32)
            rows[owner[hit], place[hit]] = 1
            held.append(rows)
        counts += held[0] @ held[1].T
    return counts.astype(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = [], []
        for row in batch.to_pylist():
            sizes, sizes_b = np.array(row["sizes"]), np.array(row["sizes_b"])
            common = common_counts(
                np.frombuffer(row["shingles"], np.int64), np.repeat(np.arange(len(sizes)), sizes),
                np.frombuffer(row["shingles_b"], np.int64), np.repeat(np.arange(len(sizes_b)), sizes_b),
            )
            i, j = np.nonzero(100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes_b - common))
            names = sorted({*row["components"], *row["components_b"]})
            place = {name: k for k, name in enumerate(names)}
            of_a, of_b = (np.array([place[c] for c in row[k]]) for k in ("components", "components_b"))
            least = smallest_reachable(len(names), of_a[i], of_b[j])
            moved = np.flatnonzero(least != np.arange(len(names)))
            left += [names[k] for k in moved]
            right += [names[least[k]] for k in moved]
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["a", "b"])


def _tile_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the components of ``members(key, node, n, component)`` that hold similar sets of one bucket."""
    spark = members.sparkSession
    rows = members.join(sets, "node").select("key", "n", "node", "component", "shingles")
    order = ["key", "n", "node"]
    tiles = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_tiles, TILE), "dup-tiles")
    other = tiles.select("key", *[F.col(c).alias(f"{c}_b") for c in tiles.columns if c != "key"])
    near_sizes = (100 * F.col("high") >= SIMILAR_PERCENT * F.col("low_b")) & (100 * F.col("high_b") >= SIMILAR_PERCENT * F.col("low"))
    apart = F.col("only").isNull() | F.col("only_b").isNull() | (F.col("only") != F.col("only_b"))
    pairs = tiles.join(other, "key").where((F.col("tile") <= F.col("tile_b")) & near_sizes & apart)
    content = ["components", "sizes", "shingles", "components_b", "sizes_b", "shingles_b"]
    # A row holds two tiles, so a worker gets a few rows at a time.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(TILE_PAIRS_PER_BATCH))
    try:
        return settle(pairs.select(content).mapInArrow(_compare, "a binary, b binary"), "dup-links")
    finally:
        spark.conf.set(setting, before)


def _still_apart(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members, with their components by the links found, of buckets that hold more than one component."""
    named = members.join(connected_components(found), "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = named.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    return settle(named.join(apart.select("key"), "key", "left_semi"), "dup-buckets")


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect every similar pair of ``members(key, node, n, c)`` within a key, directly or by a chain.

    A leader leaves its bucket once it has been compared with all members
    that are not connected with it; a bucket is done when one component is left.
    """
    state, found = members.withColumn("component", F.col("node")), None
    for round_ in range(LEADER_ROUNDS):
        # First the member leads that meets most others over all buckets, later another one in every bucket.
        rank = F.xxhash64("key", "node", F.lit(round_))
        ranked = state
        if not round_:
            rank = F.col("met")
            ranked = state.join(state.groupBy("node").agg(F.sum("c").alias("met")), "node")
        best = ranked.groupBy("key").agg(F.max(F.struct(rank.alias("r"), "node", "n", "component")).alias("m"))
        leaders = settle(
            best.select("key", F.col("m.node").alias("node_b"), F.col("m.n").alias("n_b"), F.col("m.component").alias("component_b")),
            "dup-leaders",
        )
        near_size = 100 * F.least("n", "n_b") >= SIMILAR_PERCENT * F.greatest("n", "n_b")
        pairs = (
            state.join(leaders, "key").where((F.col("component") != F.col("component_b")) & near_size)
            .select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()
        )
        new = settle(_linked(pairs, sets), "dup-links")
        found = new if found is None else found.union(new)
        left = state.join(leaders, "key").where("node != node_b").select("key", "node", "n", "c")
        state = _still_apart(left, found)
    return found.union(_tile_links(state, sets))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents, one row per document.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links lead to) and
    ``kept``.  Documents without words link with nothing.  Repeated rows
    count as copies of one another; a row with a null id takes part, but
    never names a group unless all ids in it are null.  Other columns than
    ``doc_id`` and ``text`` are not read.
    """
    text_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.xxhash64("text").alias("text_key"))
    sketches = settle(
        texts.mapInArrow(_sketch, "doc_id long, text_key long, node binary, n_shingles long, bands array<long>"),
        "dup-sketches",
    )
    worded = sketches.where("n_shingles > 0")
    distinct = worded.groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n_shingles", "bands")).alias("d")
    )
    keys = distinct.select(
        "node", F.col("d.n_shingles").alias("n"), "d.doc_id", "d.text_key", F.explode("d.bands").alias("key")
    )
    shared = keys.groupBy("key").agg(F.count("*").alias("c")).where("c > 1")
    members = settle(keys.join(shared, "key"), "dup-members")
    wanted = members.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("hash")).distinct()
    of_wanted = texts["doc_id"].eqNullSafe(wanted["id"]) & (texts["text_key"] == wanted["hash"])
    sets = settle(
        texts.join(wanted.hint("shuffle_hash"), of_wanted).select("node", "text").dropDuplicates(["node"])
        .mapInArrow(_full_sets, "node binary, shingles array<long>"),
        "dup-sets",
    )
    groups = worded.groupBy("node").agg(F.min("doc_id").alias("smallest"))
    links = _links(members.select("key", "node", "n", "c"), sets)
    linked = groups.join(connected_components(links), "node")
    names = linked.groupBy("component").agg(F.min("smallest").alias("name"))
    linked = linked.join(names, "component").select("node", "name")
    groups = groups.join(linked, "node", "left").select("node", F.coalesce("name", "smallest").alias("smallest"))
    return (
        sketches.drop("bands").join(groups, "node", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")))
        .select(
            "doc_id", "text_key", "n_shingles", "component_id",
            F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
        )
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near duplicates, all columns as they came; repeated rows stay once."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_text_key"] == kept["_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, base_dir, "documents")).drop("text_key")
