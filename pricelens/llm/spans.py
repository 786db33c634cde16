"""Spans of pattern matches in whole texts, with Spark's own functions.

Spark returns the matches of a pattern but not where they are.  The text
between the matches, as ``split`` gives it, tells: a match starts after all
the text and the matches before it.  Positions count characters from 0; the
end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Pattern(NamedTuple):
    """A kind of span: its pattern, a text that every match contains, and what a match must fulfil."""

    kind: str
    regex: str
    marker: str | None
    valid: Callable[[Column], Column]


SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def matches(text: Column, pattern: Pattern, rank: int = 0) -> Column:
    """All valid matches of one kind, in order, as ``array<struct<start, rank, end, kind, found>>``."""
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    gaps = F.transform(F.split(text, pattern.regex, -1), lambda x: F.length(x))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
            F.lit(pattern.kind).alias("kind"), x["found"].alias("found"),
        )
        more = F.when(x["found"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.cast(SPANS).alias("spans"))

    placed = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("found")),
        F.struct(F.lit(0).alias("at"), no_spans().alias("spans")), step, lambda acc: acc["spans"],
    )
    present = F.regexp_like(text, F.lit(pattern.regex))
    if pattern.marker:
        present = text.contains(pattern.marker) & present
    return F.when(present, F.filter(placed, lambda s: pattern.valid(s["found"]))).otherwise(no_spans())


def all_matches(text: Column, patterns: Sequence[Pattern]) -> Column:
    """Matches of all kinds by start, then in the order of ``patterns``."""
    return F.array_sort(F.concat(*[matches(text, p, i) for i, p in enumerate(patterns)]))


def apart_from(spans: Column, taken: Column) -> Column:
    """The spans that overlap with none of ``taken``."""
    return F.filter(spans, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
