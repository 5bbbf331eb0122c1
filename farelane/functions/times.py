"""Arithmetic on local timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `unix_timestamp` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight saving time gap. Subtraction and casts to and from dates do not,
so this module relies on those instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import explode, expr, floor, hour, lit, sequence

from farelane.functions.codes import as_column
from farelane.schemas import EVENT_TIME

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)
WEEK = dt.timedelta(weeks=1)


def event_date(timestamp: Column | str = EVENT_TIME) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def event_hour(timestamp: Column | str = EVENT_TIME) -> Column:
    """Return the hour of day (0-23) of a timestamp."""
    return hour(timestamp)


def explode_hours() -> Column:
    """Generate one row per hour of day (0-23)."""
    return explode(sequence(lit(0), lit(23)))


def midnight(day: Column | str | dt.date) -> Column:
    """Return the start-of-day timestamp for a date."""
    if isinstance(day, dt.date):
        return expr(f"TIMESTAMP_NTZ '{day.year:04d}-{day:%m-%d} 00:00:00'")
    return as_column(day).cast("timestamp_ntz")


def interval(duration: dt.timedelta) -> Column:
    """Return an interval literal that can be added to timestamps or compared with timestamp differences."""
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so sums are exact and order-independent."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket(
    timestamp: Column | str = EVENT_TIME, width: dt.timedelta = HOUR
) -> Column:
    """Return the index of the bucket of size `width` containing a timestamp. Indices increase with time."""
    seconds = (as_column(timestamp) - midnight(dt.date.min)).cast("bigint")
    return floor(seconds / width.total_seconds())
