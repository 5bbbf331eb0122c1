"""Event filters by type, fare product and date.

Time filters compare the raw timestamp with literals to allow predicate pushdown. Parquet cannot skip
row groups on a timestamp without a time zone, so the filters use the event date `fecha` when the input
has it. On a date-partitioned table, this enables partition pruning.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from farelane.functions import periods
from farelane.functions.times import event_date, interval, midnight
from farelane.schemas import EVENT_TIME

# The event type of a fare tap, the types that indicate a vehicle is in operation, and the fare products
# whose taps are reported as validations.
FARE_TAP = 4
OPERATING_TYPES = (4, 8)
REPORTED_PRODUCTS = ("4d4f", "4553")

_REPORT_DAY_END = dt.timedelta(hours=23, minutes=59, seconds=59)


def filter_event_types(tx: DataFrame, event_types: Iterable[int]) -> DataFrame:
    """Keep events of the given types."""
    return tx.filter(col("tipoevento").isin(*event_types))


def filter_products(
    tx: DataFrame, products: Iterable[str] = REPORTED_PRODUCTS
) -> DataFrame:
    """Keep events for the given fare products (case-sensitive)."""
    return tx.filter(col("idproducto").isin(*products))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return df.filter(reduce(operator.and_, (col(name).isNotNull() for name in columns)))


def operating_events(tx: DataFrame) -> DataFrame:
    """Keep events that indicate a vehicle is in operation."""
    return filter_event_types(tx, OPERATING_TYPES)


def device_observations(tx: DataFrame) -> DataFrame:
    """Keep operating events with a non-null device ID and event time."""
    return filter_not_null(operating_events(tx), "idsam", EVENT_TIME)


def is_validation() -> Column:
    """Return a predicate that matches fare taps of a reported product."""
    return (col("tipoevento") == FARE_TAP) & col("idproducto").isin(*REPORTED_PRODUCTS)


def timed_validations(tx: DataFrame) -> DataFrame:
    """Keep validations with a non-null event time."""
    return filter_not_null(tx.filter(is_validation()), EVENT_TIME)


def reported_validations(tx: DataFrame) -> DataFrame:
    """Keep the validations counted in daily reports, where a day ends at exactly 23:59:59."""
    day_end = midnight(event_date()) + interval(_REPORT_DAY_END)
    return tx.filter(is_validation() & (col(EVENT_TIME) <= day_end))


def filter_previous_day(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Keep events from 00:00:00 on the day before `as_of` to 00:00:00 on `as_of`, inclusive."""
    yesterday, today = periods.previous_period_bounds(as_of, "day")
    events = tx.filter(col(EVENT_TIME).between(midnight(yesterday), midnight(today)))
    return _prune_partitions(events, col("fecha").between(yesterday, today))


def filter_calendar_days(tx: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Keep events from 00:00:00 to exactly 23:59:59, inclusive, on each of the given days."""
    event_time = col(EVENT_TIME)
    duration = interval(_REPORT_DAY_END)
    events = tx.filter(
        _any_of(
            [
                event_time.between(start, start + duration)
                for start in map(midnight, days)
            ]
        )
    )
    return _prune_partitions(events, col("fecha").isin(list(days)))


def filter_dates(df: DataFrame, *ranges: tuple[dt.date, dt.date]) -> DataFrame:
    """Keep rows in any of the half-open `[start, end)` date ranges, by `fecha` if present or else event time."""
    if "fecha" in df.columns:
        return df.filter(
            _any_of(
                [
                    (col("fecha") >= start) & (col("fecha") < end)
                    for start, end in ranges
                ]
            )
        )
    event_time = col(EVENT_TIME)
    return df.filter(
        _any_of(
            [
                (event_time >= midnight(start)) & (event_time < midnight(end))
                for start, end in ranges
            ]
        )
    )


def filter_before(tx: DataFrame, day: dt.date) -> DataFrame:
    """Keep events dated before `day`, with no lower bound."""
    return tx.filter(
        col("fecha") < day if "fecha" in tx.columns else col(EVENT_TIME) < midnight(day)
    )


def filter_previous_period(
    df: DataFrame, unit: str | Iterable[str], as_of: dt.date
) -> DataFrame:
    """Keep rows in the last complete year, month or week. With several units, keep rows in any of them."""
    units = [unit] if isinstance(unit, str) else unit
    return filter_dates(
        df,
        *(periods.previous_period_bounds(as_of, period_unit) for period_unit in units),
    )


def filter_day_type(df: DataFrame, day_type: str) -> DataFrame:
    """Keep rows of one day type (`lun_vie`, `sab` or `dom`), by `fecha` if present or else event time."""
    if day_type not in periods.DAY_TYPES:
        raise ValueError(
            f"Unknown day type {day_type!r}: use one of {periods.DAY_TYPES}"
        )
    return df.filter(
        periods.day_type("fecha" if "fecha" in df.columns else EVENT_TIME) == day_type
    )


def split_by_dates(
    df: DataFrame, time_col: str, cutoffs: Sequence[dt.date]
) -> list[DataFrame]:
    """Split `df` into consecutive batches at the cutoff dates. Rows with a null timestamp go in the first batch."""
    starts = [midnight(day) for day in sorted(cutoffs)]
    lower_bounds = [lit(True), *(col(time_col) >= start for start in starts)]
    upper_bounds = [
        *(col(time_col).isNull() | (col(time_col) < start) for start in starts),
        lit(True),
    ]
    return [
        df.filter(lower & upper)
        for lower, upper in zip(lower_bounds, upper_bounds, strict=True)
    ]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, as a balanced tree to limit expression depth for long lists."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])


def _prune_partitions(events: DataFrame, partition_filter: Column) -> DataFrame:
    return events.filter(partition_filter) if "fecha" in events.columns else events
