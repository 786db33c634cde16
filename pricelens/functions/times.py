"""Scrape time parsing and formatting (all times UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone-less 'yyyy-MM-ddTHH:mm:ss[.fraction]' as the catalogue service reads it.
STRICT_TS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
ISO_DATE_OR_TIME = (
    r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
)


def parse_iso(c: Column) -> Column:
    """ISO-8601 date or date-time; naive means UTC, offsets honoured; else null."""
    s = F.trim(c)
    return F.when(s.rlike(ISO_DATE_OR_TIME), F.try_to_timestamp(s))


def parse_strict(c: Column) -> Column:
    """Only the zone-less pattern parses (as UTC); anything else is null."""
    return F.when(c.rlike(STRICT_TS), F.try_to_timestamp(c))


def utc_key_text(ts: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.ffffff]Z' with the fraction only when non-zero."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit("")),
        F.lit("Z"),
    )


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
