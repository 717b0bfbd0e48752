"""Time keys computed without reference to the session time zone.

Timestamps here are instants whose UTC wall clock is the meaningful value (poll
times are stored that way), so day and hour are derived arithmetically from
epoch seconds rather than through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_ymd(ts: Column) -> Column:
    """``yyyyMMdd`` of the UTC wall clock."""
    return F.date_format(utc_day(ts), "yyyyMMdd")


def utc_hh(ts: Column) -> Column:
    """Two-digit hour of the UTC wall clock."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def utc_hour_floor(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``; whole days are included."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def elapsed_seconds_exact(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as DOUBLE."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / 1_000_000.0
