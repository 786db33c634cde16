"""Whitened principal components of embeddings by slicing the spectrum of their covariance.

Spark counts distinct vectors, their sums and their centred products as whole
numbers, so the covariance does not depend on how the rows are dealt out.  Of
this small matrix each leading eigenvalue is isolated by counting the positive
pivots of shifted factorisations, refined by Rayleigh quotient iteration and
numbered with certainty by two more counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import matrix, whole_vectors
from pricelens.session import ship_package
from pricelens.sources.tables import read, settle

COMPONENTS = 4
EXACT_IN_DOUBLE = 1 << 53
# A pivot of one row is stable if it is at least this share of the largest entry beside the diagonal.
SINGLE_PIVOT = (1 + 17**0.5) / 8
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double"


def eigenvalues_above(a: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of an LDLᵀ factorisation."""
    rest, positive = a - shift * np.eye(len(a)), 0
    while len(rest):
        diagonal = np.diagonal(rest)
        beside = np.abs(rest - np.diag(diagonal))
        k = int(np.abs(diagonal).argmax())
        i, j = divmod(int(beside.argmax()), len(rest))
        if diagonal[k] == 0 and beside[i, j] == 0:
            break
        single = abs(diagonal[k]) >= SINGLE_PIVOT * beside[i, j]
        pivot = [k] if single else [i, j]
        positive += int(diagonal[k] > 0) if single else 1  # a double pivot has one eigenvalue of each sign
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return positive


def rayleigh_iteration(a: np.ndarray, near: float, known: list[np.ndarray], tiny: float) -> tuple[float, np.ndarray, float]:
    """Eigenvalue, unit eigenvector and residual from a start near an eigenvalue, at right angles to known vectors."""
    basis = np.array(known).reshape(-1, len(a))
    v, value = np.random.default_rng(3).normal(size=len(a)), near
    best = (near, v, np.inf)
    for step in range(40):
        v = np.linalg.solve(a - (value + tiny / 8) * np.eye(len(a)), v)
        v /= np.linalg.norm(v)
        v -= basis.T @ (basis @ v)
        v /= np.linalg.norm(v)
        quotient = float(v @ a @ v)
        residual = float(np.linalg.norm(a @ v - quotient * v))
        if step > 3 and residual >= best[2]:
            break
        best = min(best, (quotient, v, residual), key=lambda found: found[2])
        value = quotient if step > 1 else near  # the first steps only turn the start towards the nearest eigenvector
    return best


def leading_eigenpairs(a: np.ndarray, count: int) -> list[tuple[float, np.ndarray]]:
    """Up to ``count`` largest eigenvalues above rounding error, with their unit eigenvectors."""
    bound = float(np.abs(a).sum(axis=1).max()) if len(a) else 0.0
    tiny = bound * len(a) * np.finfo(float).eps
    found: list[tuple[float, np.ndarray]] = []
    usable = min(count, eigenvalues_above(a, tiny)) if bound else 0
    for number in range(1, usable + 1):
        low, high, above_low, above_high = tiny, bound + tiny, len(a), 0
        while True:
            middle = (low + high) / 2
            narrow = high - low <= 2 * tiny
            if narrow or (above_low == number and above_high == number - 1):
                value, vector, residual = rayleigh_iteration(a, middle, [v for _, v in found], tiny)
                margin = 2 * (tiny + residual)
                if eigenvalues_above(a, value + margin) < number <= eigenvalues_above(a, value - margin) and margin < 64 * tiny:
                    found.append((value, vector))
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
            above = eigenvalues_above(a, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
    return found


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of rows in whole numbers; the driver gets one number per entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.atleast_1d(sum(part(matrix(b.column(0))) for b in batches if len(b)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(total)), pa.int32()), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], names=["entry", "total"]
        )

    sums = vectors.select("x").mapInArrow(run, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total"))
    return np.array([int(total) for _, total in sorted(map(tuple, sums.collect()))], object)


def covariance(distinct: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors, their sums per dimension and their covariance, rounded once per entry."""
    n, *sums = _summed(distinct, lambda x: np.array([len(x), *x.sum(axis=0).tolist()], object)).tolist()
    centre = np.array([round(s / n) for s in sums])
    left_over = np.array([s - n * int(c) for s, c in zip(sums, centre)], object)

    def products(x: np.ndarray) -> np.ndarray:
        y = x - centre
        exact = int(np.abs(y).max()) ** 2 * len(y) < EXACT_IN_DOUBLE
        y = y.astype(float if exact else object)
        return (y.T @ y).ravel().astype(np.int64 if exact else object).astype(object)

    centred = n * _summed(distinct, products).reshape(len(sums), -1) - np.outer(left_over, left_over)
    return n, sums, (centred / (n * n)).astype(float)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``vectors(vec_id, embedding)`` on the leading components, each scaled to variance 1.

    Numbers are taken in steps of 1/256, rounded down.  The components are
    those of the distinct vectors; ``n`` is their number.  Returns one row per
    vector and component: ``deviation`` (squared distance from the mean times
    ``n`` squared, a whole number), ``whitened``, ``explained`` (share of all
    variance) and ``identity_error`` (largest entry of the whitened vectors'
    covariance beside the identity).  Vectors that are null, empty or hold a
    null or non-finite number are left out, and so are those of another length
    than most.  Repeated rows and null ids keep their rows.  Components without
    variance are not returned, so an empty table or one distinct vector gives
    no row.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors).where(F.size("x") > 0)
    distinct = settle(rows.select("x").distinct(), "vectors-distinct")
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], SCHEMA + ", identity_error double")
    same_length = F.size("x") == lengths["size"]
    rows, distinct = rows.where(same_length), distinct.where(same_length)
    n, sums, spread = covariance(distinct)
    pairs = leading_eigenpairs(spread, components)
    mean = np.array([s / n for s in sums])
    axes = np.array([v / np.sqrt(e) for e, v in pairs]).reshape(-1, len(sums)).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            values = pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))
            columns = [batch.column(0), pa.array((x * x).sum(axis=1)), pa.array(x @ np.array(sums)), values]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "square", "product", "values"])

    def projected(some: DataFrame) -> DataFrame:
        return some.select("vec_id", "x").mapInArrow(project, "vec_id long, square long, product long, values array<double>")

    values = projected(distinct.withColumn("vec_id", F.lit(None).cast("long")))
    at = [(i, j) for i in range(len(pairs)) for j in range(i + 1)]
    errors = values.agg(F.lit(0.0), *[F.covar_pop(F.get("values", F.lit(i)), F.get("values", F.lit(j))) for i, j in at]).first()[1:]
    identity_error = max((abs(e - (i == j)) for e, (i, j) in zip(errors, at)), default=0.0)

    def whole(number: int) -> Column:
        return F.lit(Decimal(number)).cast("decimal(38,0)")

    # The sum of (n x - S)^2 over the dimensions, in decimals, which hold it whole.
    deviation = whole(n * n) * F.col("square") - whole(2 * n) * F.col("product") + whole(sum(s * s for s in sums))
    shares = F.array(*[F.lit(float(e / np.trace(spread))) for e, _ in pairs]) if pairs else F.array().cast("array<double>")
    each = projected(rows).select("vec_id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("values").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(identity_error)).alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones."""
    return whitened(read(spark, base_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
