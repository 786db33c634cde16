"""Pick one row per key by an ordering, as a partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Nulls in the ordering sort lowest, like ``ORDER BY ... DESC NULLS LAST``.
    Expressed as ``max(struct(order..., payload))`` so Spark combines
    partially before the shuffle: a hot key costs one small buffer per
    map task instead of one huge sorted partition.
    """
    payload = [c for c in (columns or df.columns) if c not in keys]
    ordered = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, F.struct(*[F.col(c) for c in payload]).alias("_p")))
    return df.groupBy(*keys).agg(best.alias("_m")).select(*keys, "_m._p.*")


def earliest_per(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest (nulls lowest)."""
    payload = [c for c in (columns or df.columns) if c not in keys]
    ordered = [_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*ordered, F.struct(*[F.col(c) for c in payload]).alias("_p")))
    return df.groupBy(*keys).agg(best.alias("_m")).select(*keys, "_m._p.*")
