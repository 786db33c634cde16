"""Near-duplicate vectors by a subspace pigeonhole join.

For unit vectors a cosine is a squared distance.  The vectors are rotated and
split into blocks of a few dimensions; two vectors within the total squared
distance must be within a block's proportional share of it in at least one
block.  Vectors are gathered in tiles of near ones.  Pairs of tiles whose
bounds are apart in every block are never joined; in the others each block
gives its candidates, and all candidates are checked on the full vectors.

A pair of tiles returns the number of links of each vector and one link to
its component within the two tiles, so that a large group of copies costs a
row per vector and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.components import connected_components, smallest_reachable
from pricelens.session import ship_package
from pricelens.sources.tables import read, settle

LEAST_COSINE = 0.93
BLOCK_DIMENSIONS = 8
TILE_VECTORS = 1024
TILE_PAIRS_PER_BATCH = 8
NODE = "struct<unnamed:boolean,id:long,hash:long>"
_ARROW_NODE = pa.struct([("unnamed", pa.bool_()), ("id", pa.int64()), ("hash", pa.int64())])


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads the vectors' differences evenly over the blocks."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(dimensions, dimensions)))[0]


def blocks(dimensions: int) -> list[tuple[slice, float]]:
    """Each block's dimensions and its share of the squared distance that still links two vectors."""
    total = 2 * (1 - LEAST_COSINE) + 1e-9
    starts = range(0, dimensions, BLOCK_DIMENSIONS)
    return [(slice(a, min(a + BLOCK_DIMENSIONS, dimensions)), total * min(BLOCK_DIMENSIONS, dimensions - a) / dimensions) for a in starts]


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A code that is equal for vectors on the same sides of the rotated axes that start the blocks."""
    for batch in batches:
        codes = []
        for v in batch.column(4).to_pylist():
            x = np.array(v) @ rotation_of(len(v))[:, ::BLOCK_DIMENSIONS]
            codes.append(int("".join("1" if c > 0 else "0" for c in x[:62]) or "0", 2))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int64())], names=[*batch.schema.names, "code"])


_rotations: dict[int, np.ndarray] = {}


def rotation_of(dimensions: int) -> np.ndarray:
    if dimensions not in _rotations:
        _rotations[dimensions] = rotation(dimensions)
    return _rotations[dimensions]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted rows ``(label, size, node, weight, vector)`` into tiles with their bounds in rotated space."""
    names = ["label", "size", "low", "high", "nodes", "weights", "vectors"]

    def tile(rows: list[tuple]) -> pa.RecordBatch:
        x = np.array([r[4] for r in rows])
        turned = x @ rotation_of(x.shape[1])
        columns = [
            pa.array([rows[0][0]], pa.string()), pa.array([rows[0][1]], pa.int32()),
            pa.array([turned.min(axis=0)], pa.list_(pa.float64())), pa.array([turned.max(axis=0)], pa.list_(pa.float64())),
            pa.array([[r[2] for r in rows]], pa.list_(_ARROW_NODE)), pa.array([[r[3] for r in rows]], pa.list_(pa.int64())),
            pa.array([x.tobytes()], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    waiting: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if waiting and (len(waiting) == TILE_VECTORS or waiting[0][:2] != row[:2]):
                yield tile(waiting)
                waiting = []
            waiting.append(row)
    if waiting:
        yield tile(waiting)


def linked_rows(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is high enough: candidates of any block, then the full vectors."""
    turn = rotation_of(a.shape[1])
    ra, rb = a @ turn, b @ turn
    candidate = np.zeros((len(a), len(b)), bool)
    for part, budget in blocks(a.shape[1]):
        x, y = ra[:, part], rb[:, part]
        distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
        candidate |= distance <= budget + 1e-9
    i, j = np.nonzero(candidate)
    near = np.concatenate(
        [np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) >= LEAST_COSINE for k in range(0, len(i), 65536)]
        or [np.zeros(0, bool)]
    )
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            d = row["size"]
            a, b = (np.frombuffer(row[k]).reshape(-1, d) for k in ("vectors", "vectors_b"))
            wa, wb = np.array(row["weights"]), np.array(row["weights_b"])
            i, j = linked_rows(a, b)
            if row["same"]:
                i, j = i[i != j], j[i != j]
                nodes, links = row["nodes"], np.bincount(i, wb[j], len(a))
            else:
                nodes = row["nodes"] + row["nodes_b"]
                links = np.concatenate([np.bincount(i, wb[j], len(a)), np.bincount(j, wa[i], len(b))])
                j = j + len(a)
            least = smallest_reachable(len(nodes), i, j)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[k] for k in found], _ARROW_NODE), pa.array(links[found].astype(np.int64)),
                 pa.array([nodes[least[k]] for k in found], _ARROW_NODE)],
                names=["node", "links", "partner"],
            )


def _within_a_block() -> Column:
    """Whether the bounds of two tiles allow a link: near enough in at least one block."""
    apart = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: F.pow(F.greatest(F.get("low", i) - F.get("high_b", i), F.get("low_b", i) - F.get("high", i), F.lit(0.0)), F.lit(2)),
    )

    def near(k: Column) -> Column:
        part = F.slice(apart, k * BLOCK_DIMENSIONS + 1, F.lit(BLOCK_DIMENSIONS))
        return F.aggregate(part, F.lit(0.0), lambda s, x: s + x) <= (2 * (1 - LEAST_COSINE) + 1e-9) * F.size(part) / F.col("size")

    return F.exists(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / BLOCK_DIMENSIONS).cast("int")), near)


def _tile_links(distinct: DataFrame) -> DataFrame:
    """``(node, links, partner)`` for every pair of tiles in which a vector has links."""
    spark = distinct.sparkSession
    units = distinct.select("label", F.size("v").alias("size"), "node", "weight", F.transform("v", lambda x: x / F.col("norm")).alias("unit"))
    placed = units.mapInArrow(_place, f"label string, size int, node {NODE}, weight long, unit array<double>, code long")
    ordered = placed.repartitionByRange("label", "size", "code").sortWithinPartitions("label", "size", "code").drop("code")
    tile = (
        f"label string, size int, low array<double>, high array<double>, nodes array<{NODE}>, weights array<long>, vectors binary"
    )
    tiles = settle(ordered.mapInArrow(_tiles, tile).withColumn("tile", F.get("nodes", F.lit(0))), "vector-tiles")
    bounds = tiles.select("label", "size", "tile", "low", "high")
    other = bounds.toDF("label", "size", "tile_b", "low_b", "high_b")
    pairs = bounds.join(other, ["label", "size"]).where((F.col("tile") <= F.col("tile_b")) & _within_a_block())
    left = tiles.select("tile", "nodes", "weights", "vectors")
    both = (
        pairs.select("size", "tile", "tile_b", (F.col("tile") == F.col("tile_b")).alias("same"))
        .join(left, "tile").join(left.toDF("tile_b", "nodes_b", "weights_b", "vectors_b"), "tile_b").drop("tile", "tile_b")
    )
    # A row holds two tiles, so a worker gets a few rows at a time.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(TILE_PAIRS_PER_BATCH))
    try:
        return settle(both.mapInArrow(_compare, f"node {NODE}, links long, partner {NODE}"), "vector-links")
    finally:
        spark.conf.set(setting, before)


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links between near vectors of equal label, one row per row of ``vectors(vec_id, embedding, label)``.

    Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id that links lead to) and ``kept``.  Vectors
    that are null, empty, zero or hold null or non-finite numbers, and those
    without a label, link with nothing; so do vectors of different length.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("norm", F.when(finite, F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    usable = F.col("label").isNotNull() & F.coalesce(F.col("norm") > 0, F.lit(False))
    node = F.struct(F.col("vec_id").isNull().alias("unnamed"), F.col("vec_id").alias("id"), F.xxhash64("label", "v").alias("hash"))
    distinct = settle(
        rows.where(usable).groupBy("label", "v").agg(F.min(node).alias("node"), F.count("*").alias("weight"), F.first("norm").alias("norm")),
        "vector-distinct",
    )
    found = _tile_links(distinct)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("partner").alias("b")))
    named = (
        distinct.join(links, "node", "left").join(components, "node", "left")
        .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), F.coalesce("component", "node")["id"].alias("component"))
    )
    return rows.drop("norm").join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id").eqNullSafe(F.col("vec_id"))).alias("kept"),
    )


def near_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return near_vectors(read(spark, base_dir, "embeddings"))
