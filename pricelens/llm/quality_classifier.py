"""Text quality from document statistics.

A Gaussian kernel over a few statistics of each text is approximated by
random Fourier features, on which ridge regression is fitted: every partition
sums its part of the normal equations, the driver adds the sums and solves
them.  Isotonic regression on labelled rows kept aside turns the result into
the share of good texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.shared import text_batches
from pricelens.sources.tables import read, settle

FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1.0
# Tasks that sum the normal equations; their sums are all that reaches the driver.
FIT_TASKS = 16
SCORE_BINS = 1000
ACCEPT_FROM = 0.3
# Of five folds by the id's checksum, one is held out and one calibrates the scores.
FOLDS, HELD_OUT, CALIBRATION = 5, 0, 4

_KINDS = np.full(256, 7)
_KINDS[128:] = 0
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[ord(c) for c in " \t"]] = 4
_KINDS[[ord(c) for c in "\r\n"]] = 5
_KINDS[[ord(c) for c in ".,;:'\"!?()-"]] = 6


def statistics(text: str | None) -> list[float]:
    """Shares of character kinds, and how long, varied and repetitive words, lines and sentences are."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    shares = counts[counts > 0] / max(1, len(data))
    kinds = np.bincount(_KINDS, weights=counts, minlength=8) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    sentences = 1 + counts[[ord(c) for c in ".!?"]].sum()
    return [
        *kinds.tolist(), float(-(shares * np.log(shares)).sum()), float(np.log1p(len(words))),
        min(len(text) / n, 40.0), len(set(words)) / n, len(set(lines)) / len(lines),
        float(np.log(n / sentences)), float(np.log(n / len(lines))), len(set(text.lower().split())) / n,
        float(shares.max(initial=0.0)), float((counts[33:128] > 0).sum()) / 94,
    ]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"]
        )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), float).reshape(len(column), -1)


class Model:
    """Centre and scale of the statistics, ridge weights, and the steps of the calibration."""

    def __init__(self, centre: np.ndarray, scale: np.ndarray) -> None:
        rng = np.random.default_rng(7)
        self.centre, self.scale = centre, scale
        self.directions = rng.normal(size=(len(centre), FOURIER_FEATURES)) / KERNEL_WIDTH
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)
        self.steps = (np.array([0.0]), np.array([0.5]))

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -10, 10)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(x), *self.steps)


def isotonic(at: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising function of ``at`` closest to the shares ``good / total``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for x, g, t in zip(at, good, total):
        pools.append([x, x, g, t])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, end, g1, t1 = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + g1, pools[-1][3] + t1]
    return (
        np.array([x for a, b, _, _ in pools for x in (a, b)]),
        np.array([g / t for _, _, g, t in pools for _ in range(2)]),
    )


def fit(labelled: DataFrame) -> Model | None:
    """Fit on ``(fold, statistics, quality)``; None without a row to learn from.

    The driver receives one matrix of ``FOURIER_FEATURES`` squared per task
    and one row per score bin, however many labels there are.
    """
    training = labelled.where((F.col("fold") != HELD_OUT) & (F.col("fold") != CALIBRATION))
    n = len(statistics(""))
    items = [F.get("statistics", F.lit(i)) for i in range(n)]
    moments = training.agg(*[f(c) for c in items for f in (F.avg, F.stddev_pop)]).first()
    if moments[0] is None:
        return None
    scale = np.array(moments[1::2], float)
    model = Model(np.array(moments[::2], float), np.where(scale > 1e-9, scale, 1.0))

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
        for batch in batches:
            z = model.features(_matrix(batch.column(0)))
            total += z.T @ np.column_stack([z, batch.column(1).to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["sums"])

    parts = training.select("statistics", F.col("quality").cast("double")).repartition(FIT_TASKS)
    sums = sum(np.frombuffer(r[0]) for r in parts.mapInArrow(normal_equations, "sums binary").collect())
    sums = sums.reshape(FOURIER_FEATURES + 1, -1)
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(len(sums)), sums[:, -1])

    aside = _scored(labelled.where(F.col("fold") == CALIBRATION), model.raw, ["quality"])
    binned = aside.groupBy(F.round(F.col("score") * SCORE_BINS).alias("bin")).agg(F.sum("quality"), F.count("*"))
    rows = np.array(sorted(map(tuple, binned.collect())), float)
    if len(rows):
        model.steps = isotonic(rows[:, 0] / SCORE_BINS, rows[:, 1], rows[:, 2])
    else:
        model.steps = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    return model


def _scored(described: DataFrame, score, keep: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score(_matrix(batch.column(0))) if len(batch) else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*keep, "score"])

    rows = described.select("statistics", *keep)
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), "score double"]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Rows with a
    null id or label teach nothing; a null text counts as empty and is
    scored too.  Without any usable label all scores are 0.5.
    """
    text_batches(docs.sparkSession)
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key")).alias("doc_id"), "text")
    described = settle(
        texts.mapInArrow(_describe, "doc_id struct<id:long,key:long>, statistics array<double>"), "quality-statistics"
    ).select(F.col("doc_id.id").alias("doc_id"), F.col("doc_id.key").alias("text_key"), "statistics")
    described = described.withColumn("fold", F.crc32(F.col("doc_id").cast("string")) % FOLDS)
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    model = fit(described.join(known, "doc_id").select("fold", "statistics", "quality"))
    described = described.withColumn("held_out", F.coalesce(F.col("fold") == HELD_OUT, F.lit(False)))
    keep = ["doc_id", "text_key", "held_out"]
    scores = _scored(described, model.score, keep) if model else described.select(*keep, F.lit(0.5).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text is predicted to be good, all columns as they came."""
    bad = quality_scores(docs, labels).where("predicted = 0").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_key"])
    return docs.join(bad, same, "left_anti")


def document_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "labels")).drop("text_key")
