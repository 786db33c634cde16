"""Events shown to the watchers of their key, each with a cooldown, without a table of all pairs.

A popular key has many events and many watchers, so its pairs grow with the
square of the data, while a watcher fires at most once per cooldown.  The
watchers of a key are dealt into parts; a task holds one part as arrays and
takes the key's events past it in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.parts import dealt_by, in_parts
from pricelens.session import ship_package

HOUR = 3_600_000_000
NEVER = -(1 << 62)
WATCHERS = 2048
BATCH = 1 << 20


def _decisions(batches: Iterator[pa.RecordBatch], gap: int) -> Iterator[tuple]:
    """``(event, time, matched watchers, whether each fires)`` of every part's events, whose watchers come before them."""
    group, watchers, ids = None, [], None
    for batch in batches:
        for key, part, is_event, row_id, at, drop, price in zip(*(c.to_pylist() for c in batch.columns)):
            if (key, part) != group:
                group, watchers, ids, event = (key, part), [], None, None
            if not is_event:
                watchers.append((row_id, NEVER if at is None else at + gap, drop, price))
                continue
            if ids is None:
                ids, free_from = (np.array([w[i] for w in watchers], np.int64) for i in (0, 1))
                least_drop, target = (np.array([w[i] for w in watchers], np.float64) for i in (2, 3))
            if row_id != event:  # copies of an event are decided alike
                event, ready = row_id, free_from < (NEVER if at is None else at)
            matched = np.flatnonzero((drop >= least_drop) | (price <= target))
            fires = ready[matched]
            free_from[matched[fires]] = (at or 0) + gap
            if len(matched):
                yield row_id, at, ids[matched], fires


def _matches(gap: int):
    """One row per match, with whether it fires."""

    def packed(events, times, ids, fired) -> pa.RecordBatch:
        sizes = [len(i) for i in ids]
        at = pa.array(times, pa.int64()).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.repeat(events, sizes)), at, pa.array(np.concatenate(fired))], names=["item", "event", "at", "fired"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in _decisions(batches, gap):
            rows.append(row)
            size += len(row[2])
            if size >= BATCH:
                yield packed(*zip(*rows))
                rows, size = [], 0
        if rows:
            yield packed(*zip(*rows))

    return run


def _counts(gap: int):
    """One row per event and part: the number of matches and the watchers that fire."""

    def packed(rows: list) -> pa.RecordBatch:
        events, matched, fired = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(events, pa.int64()), pa.array(matched, pa.int64()), pa.array(fired, pa.list_(pa.int64()))], names=["event", "matched", "fired"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for event, _, ids, fires in _decisions(batches, gap):
            rows.append((event, len(ids), ids[fires]))
            size += 64 + len(rows[-1][2])
            if size >= BATCH:
                yield packed(rows)
                rows, size = [], 0
        if rows:
            yield packed(rows)

    return run


def _in_order(events: DataFrame, watchers: DataFrame) -> DataFrame:
    ship_package(watchers.sparkSession)
    watchers, events = in_parts(watchers, "id", events, "key", WATCHERS)
    columns = ["key", "part", "is_event", "id", F.unix_micros("at").alias("at"), "drop", "price"]
    both = watchers.withColumn("is_event", F.lit(False)).select(*columns).unionByName(events.withColumn("is_event", F.lit(True)).select(*columns))
    # No number is NaN, which compares as false there; a drop that is NaN is above any other.
    both = both.withColumns({"drop": F.coalesce(F.nanvl("drop", F.lit(float("inf"))), F.lit(float("nan"))), "price": F.coalesce("price", F.lit(float("nan")))})
    return dealt_by(both, "key", "part").sortWithinPartitions("key", "part", "is_event", "at", "id")


def watcher_matches(events: DataFrame, watchers: DataFrame, gap_hours: int) -> DataFrame:
    """``(item, event, at, fired)`` of every match.

    ``events`` and ``watchers`` have ``key``, ``id``, ``at``, ``drop`` and
    ``price``; a watcher's are its last firing, the least drop and the highest
    price that match.  A watcher's matches are taken by time, then event; one
    fires if the last firing is more than ``gap_hours`` earlier.
    """
    found = _in_order(events, watchers).mapInArrow(_matches(gap_hours * HOUR), "item long, event long, at long, fired boolean")
    return found.withColumn("at", F.timestamp_micros("at"))


def watcher_firings(events: DataFrame, watchers: DataFrame, gap_hours: int) -> DataFrame:
    """``(event, matched, fired)``: the number of an event's matches and the watchers that fire, in one row or several."""
    return _in_order(events, watchers).mapInArrow(_counts(gap_hours * HOUR), "event long, matched long, fired array<long>")
