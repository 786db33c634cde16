"""What several operators of this package need."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package

TEXTS_PER_BATCH = 1000
STEPS_PER_UNIT = 256
LARGEST_NUMBER = 1 << 20


def text_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers that know this package, in batches that stay small when texts are long."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: each number of ``embedding`` in steps of 1/256, rounded down.

    Left out are null vectors and those with a null or non-finite number or
    one of a million or more, whose squared distances would leave 64 bits.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_NUMBER))
    return vectors.where(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(v, lambda c: F.floor(c * STEPS_PER_UNIT)).alias("x")
    )


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of one matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)
