"""Greedy cooldown per key, as a scan over composed functions.

A match fires if the key's last firing is more than ``gap`` earlier, and only
fired matches move that clock.  What a day does to the clock is a function of
the clock on entry, and only matches in the first ``gap`` of the day can tell
two entries apart.  So every key and day is reduced to a small table of this
function, the tables of a key are chained in order, and then all days mark
their matches at once, each from the clock that it was entered with.  A key
with very many matches is spread over its days.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import ship_package
from pricelens.sources.tables import settle

HOUR = 3_600_000_000
DAY = 24 * HOUR
NEVER = -(1 << 62)


def last_firing(times: np.ndarray, gap: int) -> np.ndarray:
    """For every match of a sorted day, the last one to fire if that match fires first."""
    following = np.searchsorted(times, times + gap, "right")
    last = np.arange(len(times))
    while (following[last] < len(times)).any():  # once per gap that fits the day
        last = np.where(following[last] < len(times), following[last], last)
    return last


def _tables(gap: int) -> Callable:
    """``(key, day, times)`` to ``(key, day, starts, exits)``: entered before a start less the gap, the day is left at its exit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, exits = [], []
            for day, times in zip(batch.column(1).to_pylist(), batch.column(2)):
                times = times.values.to_numpy()
                exit_at = times[last_firing(times, gap)]
                head = min(int(np.searchsorted(times, day * DAY + gap, "right")) + 1, len(times))
                # Of neighbours with one exit the later is enough.
                kept = np.append(np.flatnonzero(exit_at[: head - 1] != exit_at[1:head]), head - 1)
                starts.append(times[kept])
                exits.append(exit_at[kept])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(starts, kind), pa.array(exits, kind)], names=["key", "day", "starts", "exits"])

    return run


def _chained(gap: int) -> Callable:
    """``(key, day, starts, exits)`` in order to ``(key, day, clock)``, the last firing before the day."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, clock = None, NEVER
        for batch in batches:
            clocks = []
            for key, starts, exits in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3)):
                if key != current:
                    current, clock = key, NEVER
                clocks.append(clock)
                at = int(np.searchsorted(starts.values.to_numpy(), clock + gap, "right"))
                clock = exits.values[at].as_py() if at < len(starts.values) else clock
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(clocks, pa.int64())], names=["key", "day", "clock"])

    return run


def _marked(gap: int) -> Callable:
    """``(key, times, ids, clock)`` to the ``(key, id)`` that fire."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at_ids = [], []
            for row, (times, ids, clock) in enumerate(zip(batch.column(1), batch.column(2), batch.column(3).to_pylist())):
                times = times.values.to_numpy()
                while (at := int(np.searchsorted(times, clock + gap, "right"))) < len(times):
                    clock = int(times[at])
                    rows.append(row)
                    at_ids.append(ids.values[at].as_py())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(at_ids, batch.column(2).type.value_type)], names=["key", "id"])

    return run


def cooldown_fired(matches: DataFrame, initial: DataFrame, key: str, time: str, match_id: str, gap_hours: int = 6) -> DataFrame:
    """Add boolean ``fired`` to ``matches``, whose ``(key, match_id)`` are unique.

    ``initial`` holds ``(key, last_fired)`` of keys that fired before.  Matches
    of a key are taken in order of time, then id; those without a time never
    fire.  The matches are written once and read from there.
    """
    ship_package(matches.sparkSession)
    gap = gap_hours * HOUR
    matches = settle(matches, "matches")
    # What a key's earlier firing suppresses is left out, so the first match of the rest fires.
    first = initial.select(F.col(key), F.unix_micros("last_fired").alias("first"))
    at = F.unix_micros(time)
    free = matches.select(key, at.alias("t"), F.col(match_id).alias("id")).join(first, key, "left").where(
        F.col("t").isNotNull() & (F.col("first").isNull() | (F.col("t") > F.col("first") + gap))
    )
    sorted_day = F.array_sort(F.collect_list(F.struct("t", "id")))
    days = free.groupBy(F.col(key).alias("key"), F.floor(F.col("t") / DAY).alias("day")).agg(sorted_day.alias("m"))
    days = settle(days.select("key", "day", F.col("m.t").alias("times"), F.col("m.id").alias("ids")), "match-days")
    kinds = dict(days.dtypes)
    named = f"key {kinds['key']}, day long"
    tables = days.select("key", "day", "times").mapInArrow(_tables(gap), f"{named}, starts array<long>, exits array<long>")
    ordered = tables.repartition("key").sortWithinPartitions("key", "day")
    clocks = ordered.mapInArrow(_chained(gap), f"{named}, clock long")
    fired = days.join(clocks, ["key", "day"]).select("key", "times", "ids", "clock").mapInArrow(
        _marked(gap), f"key {kinds['key']}, id {kinds['ids'].removeprefix('array<').removesuffix('>')}"
    )
    fired = fired.select(F.col("key").alias(key), F.col("id").alias(match_id), F.lit(True).alias("fired"))
    return matches.join(fired, [key, match_id], "left").withColumn("fired", F.coalesce("fired", F.lit(False)))
