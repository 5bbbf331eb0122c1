"""Day types and calendar periods. Weeks start on Monday and holidays are treated as regular days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    date_add,
    datediff,
    dayofweek,
    floor,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from farelane.functions.codes import as_column

# Period and day type labels used in published output.
PERIOD_LABELS = {"year": "anual", "month": "mensual", "week": "semanal"}
DAY_TYPES = ("lun_vie", "sab", "dom")

UNITS = tuple(PERIOD_LABELS)

# Fixed-point scale for decay weights: the weight at age zero.
WEIGHT_SCALE = 1 << 16

_MONTHS_PER_UNIT = {"year": 12, "month": 1}
_DAYS_PER_UNIT = {"week": 7, "day": 1}

Day = Column | str | dt.date


def _as_date(day: Day) -> Column:
    return lit(day) if isinstance(day, dt.date) else as_column(day).cast("date")


def _validate_unit(unit: str) -> str:
    if unit not in _MONTHS_PER_UNIT | _DAYS_PER_UNIT:
        raise ValueError(f"Unknown period {unit!r}: use year, month, week or day")
    return unit


def day_of_week(day: Day) -> Column:
    """Return the day of the week of a date or timestamp, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(_as_date(day)) - 1


def day_type(day: Day) -> Column:
    """Return `lun_vie` for Monday to Friday, `sab` for Saturday, `dom` for Sunday, or null for a null date."""
    weekday, saturday, sunday = DAY_TYPES
    dow = day_of_week(day)
    return when(dow == 0, sunday).when(dow < 6, weekday).when(dow == 6, saturday)


def decay_weight(day: Day, reference_date: Day, half_life_days: float) -> Column:
    """Return an exponential decay weight of at least 1. Integer weights keep sums exact and order-independent."""
    return (
        floor(
            (WEIGHT_SCALE - 1)
            * F.pow(
                0.5, datediff(_as_date(reference_date), _as_date(day)) / half_life_days
            )
        )
        + 1
    )


def period_start(day: Day, unit: str) -> Column:
    """Truncate a date or timestamp to the start date of its year, month, week or day."""
    return (
        _as_date(day) if unit == "day" else trunc(_as_date(day), _validate_unit(unit))
    )


def shift_period(day: Day, unit: str, offset: int) -> Column:
    """Return the start date of the period `offset` periods after the one containing `day`."""
    start = period_start(day, unit)
    if unit in _MONTHS_PER_UNIT:
        return add_months(start, offset * _MONTHS_PER_UNIT[unit])
    return date_add(start, offset * _DAYS_PER_UNIT[unit])


def previous_period(as_of: Day, unit: str) -> Column:
    """Return the last complete period before `as_of` as a struct of dates: `lo` (inclusive), `hi` (exclusive)."""
    return struct(
        shift_period(as_of, unit, -1).alias("lo"), period_start(as_of, unit).alias("hi")
    )


def explode_periods(day: Day) -> Column:
    """Explode a date into one row each for the year, month and week containing it.

    The output columns are `periodo`, `period_start` and `period_end` (exclusive).
    """
    periods = (
        struct(
            lit(label).alias("periodo"),
            period_start(day, unit).alias("period_start"),
            shift_period(day, unit, 1).alias("period_end"),
        )
        for unit, label in PERIOD_LABELS.items()
    )
    return inline(array(*periods))


def previous_period_bounds(as_of: dt.date, unit: str) -> tuple[dt.date, dt.date]:
    """Return the `previous_period` bounds for a run date as Python dates, for use as filter literals."""
    end = _period_start_date(as_of, unit)
    return _period_start_date(end - dt.timedelta(days=1), unit), end


def _period_start_date(day: dt.date, unit: str) -> dt.date:
    elapsed_days = {
        "year": day.timetuple().tm_yday - 1,
        "month": day.day - 1,
        "week": day.weekday(),
        "day": 0,
    }
    return day - dt.timedelta(days=elapsed_days[_validate_unit(unit)])


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from `start` (inclusive) to `end` (exclusive)."""
    return [start + dt.timedelta(days=offset) for offset in range((end - start).days)]
