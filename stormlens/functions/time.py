"""UTC calendar arithmetic on instants.

Computed from epoch microseconds, so the results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FIRST = r"^\s*\d{1,2}/\d{1,2}/\d{4}"
HAS_ZONE = r"(?:Z|UTC|GMT|[+-]\d{2}:?\d{2})\s*$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(micros: Column, unit: int) -> Column:
    return (micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)


def hour_of(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def day_of(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date(_floor_div(m, MICROS_PER_DAY).cast("int"))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down, as bigint."""
    d = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return _floor_div(d, MICROS_PER_SECOND).cast("long")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double."""
    d = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return d.cast("double") / F.lit(float(MICROS_PER_HOUR))


def parse_time(c: Column | str) -> Column:
    """A timestamp from text, whatever the session time zone; NULL if it cannot be read.

    Reads ISO dates and times, and month/day/year with hours and minutes. A
    time without a zone is UTC.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    utc = F.when(text.rlike(HAS_ZONE), text).otherwise(F.concat(text, F.lit(" UTC")))
    month_first = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("M/d/yyyy H:mm[:ss] xx"))
    return F.when(text.rlike(MONTH_FIRST), month_first).otherwise(utc.try_cast("timestamp"))
