"""Centroid clustering of embeddings over dictionaries of subvectors.

Vectors are gathered in tiles where they lie.  In a tile each block of a few
dimensions becomes a dictionary of its distinct subvectors and one code per
vector, without loss.  A round then measures each distinct subvector against
the centroids once and adds the partial distances up by code; the sums of a
cluster come from how often it uses each code.  All numbers are whole, so
neither tiles nor tasks change a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import matrix, whole_vectors
from pricelens.session import ship_package
from pricelens.sources.tables import read, settle

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
BLOCK_DIMENSIONS = 2
TILE_VECTORS = 1 << 16  # codes fit 16 bits
TILE = "ids array<long>, codes binary, sizes array<int>, subvectors binary"
SCHEMA = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _blocks(dimensions: int) -> list[slice]:
    return [slice(a, a + BLOCK_DIMENSIONS) for a in range(0, dimensions, BLOCK_DIMENSIONS)]


def encoded(ids: list, x: np.ndarray) -> pa.RecordBatch:
    """A tile as one row: a code per vector and block, and each block's distinct subvectors one after another."""
    codes, sizes, subvectors = [], [], []
    for part in _blocks(x.shape[1]):
        distinct, code = np.unique(x[:, part], axis=0, return_inverse=True)
        codes.append(code.ravel().astype(np.uint16))
        sizes.append(len(distinct))
        subvectors.append(distinct.astype(np.int32).tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(pa.int64())), pa.array([np.array(codes).tobytes()], pa.binary()),
         pa.array([sizes], pa.list_(pa.int32())), pa.array([b"".join(subvectors)], pa.binary())],
        names=["ids", "codes", "sizes", "subvectors"],
    )


def decoded(row: dict, dimensions: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The codes of a tile by block, and the distinct subvectors of every block."""
    codes = np.frombuffer(row["codes"], np.uint16).reshape(-1, len(row["ids"]))
    numbers, subvectors, at = np.frombuffer(row["subvectors"], np.int32).astype(np.int64), [], 0
    for part, size in zip(_blocks(dimensions), row["sizes"]):
        width = min(part.stop, dimensions) - part.start
        subvectors.append(numbers[at : at + size * width].reshape(size, width))
        at += size * width
    return codes, subvectors


def nearest(codes: np.ndarray, subvectors: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller of equals, and the squared distance to it."""
    distance = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for part, code, distinct in zip(_blocks(centroids.shape[1]), codes, subvectors):
        apart = distinct[:, None, :] - centroids[None, :, part]
        distance += (apart * apart).sum(axis=2)[code]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster]


def _tiles(rows: DataFrame, tile_vectors: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            for a in range(0, len(batch), tile_vectors):
                some = batch.slice(a, tile_vectors)
                if len(ids) + len(some) > tile_vectors:
                    yield encoded(ids, np.concatenate(parts))
                    ids, parts = [], []
                ids += some.column(0).to_pylist()
                parts.append(matrix(some.column(1)))
        if ids:
            yield encoded(ids, np.concatenate(parts))

    return rows.select("vec_id", "x").mapInArrow(run, TILE)


def _totals(tiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid the number of its vectors, their summed squared distance and their sum in every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), 2 + centroids.shape[1]), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                codes, subvectors = decoded(row, centroids.shape[1])
                cluster, distance = nearest(codes, subvectors, centroids)
                total[:, 0] += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total[:, 1], cluster, distance)
                for part, code, distinct in zip(_blocks(centroids.shape[1]), codes, subvectors):
                    used = np.bincount(cluster * len(distinct) + code, minlength=len(centroids) * len(distinct))
                    total[:, 2:][:, part] += used.reshape(len(centroids), -1) @ distinct
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], names=["entry", "total"])

    sums = tiles.mapInArrow(run, "entry int, total long").groupBy("entry").agg(F.sum("total"))
    return np.array([t for _, t in sorted(map(tuple, sums.collect()))], np.int64).reshape(len(centroids), -1)


def clusters(
    vectors: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """The cluster of every vector of ``vectors(vec_id, embedding)`` after ``rounds`` of moving centroids to their means.

    Numbers are taken in steps of 1/256, rounded down.  The first centroids
    are the ``count`` vectors whose ids have the smallest SHA-256 of
    ``2:<vec_id>``; of fewer vectors, all.  Returns ``vec_id``, ``cluster``,
    ``distance`` (squared), ``cluster_inertia``, ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256``.  Vectors that are
    null, hold a null or non-finite number or have another number of
    dimensions are left out; repeated rows count as often as they occur; null
    ids start no cluster while others do.  A centroid without vectors stays
    where it is, and an empty table gives no row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors).where(F.size("x") == dimensions)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(count).select("x").collect()
    if not first:
        return spark.createDataFrame([], SCHEMA)
    centroids = np.array([r["x"] for r in first], np.int64)
    tiles = settle(_tiles(rows, tile_vectors), "vector-tiles")
    for _ in range(rounds):
        total = _totals(tiles, centroids)
        moved = total[:, 2:] // np.maximum(total[:, :1], 1)
        centroids = np.where(total[:, :1] > 0, moved, centroids)
    inertia = _totals(tiles, centroids)[:, 1]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = nearest(*decoded(row, dimensions), centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance), pa.array(inertia[cluster]),
                     pa.array(np.full(len(cluster), inertia.sum())), pa.array(digests[cluster].tolist(), pa.string())],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
                )

    return tiles.mapInArrow(run, SCHEMA)


def embedding_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 dimensions."""
    return clusters(read(spark, base_dir, "embeddings"))
