"""Timestamp correction for events from devices whose clock was reset or ran ahead.

A clock is *ahead* if the event time is after the first arrival time, and *reset* if it precedes the
arrival by more than the maximum upload delay. Faulty readings between the same two valid neighbours
in a device's counter sequence form an *episode* and are shifted together to preserve their spacing.
An episode must end before both its arrival and the next valid reading, and start after the previous
one. Within those bounds, a reset clock is shifted by whole days (wrong date) and a clock that is
ahead by whole hours (wrong time zone). If no such offset fits, or the clock has only drifted by a
few minutes, the episode is shifted to the latest allowed time.

A reading without an arrival time is checked against its neighbours only. It is faulty if it is far
from all of the device's trusted dates while the previous and next readings in counter order are
consistent with each other.

A clock that is ahead by less than its upload delay cannot be detected and is not corrected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    lag,
    least,
    make_dt_interval,
    struct,
    when,
)

from farelane.functions.times import DAY, HOUR, event_date, interval, seconds_between
from farelane.operators.filters import filter_not_null
from farelane.operators.lookups import join_lookup, join_null_safe
from farelane.operators.sequences import assign_range_partitions, with_running_aggregate
from farelane.schemas import ARRIVAL_TIME, EVENT_TIME
from farelane.workspace import materialize

MAX_UPLOAD_DELAY = dt.timedelta(days=90)
MAX_CLOCK_DRIFT = dt.timedelta(minutes=5)

_COUNTER_COLUMN = "consecutivoevento"
_READING_COLUMNS = ["idsam", _COUNTER_COLUMN, EVENT_TIME, "unplaced_arrival"]
_EPISODE_KEYS = [
    "idsam",
    "clock_fault",
    "before",
    "after",
    "days_off",
    "unplaced_arrival",
]


def clock_fault(longest_delay: dt.timedelta = MAX_UPLOAD_DELAY) -> Column:
    """Classify a row as `ahead` or `reset` from its event and arrival times; null if no fault is detected."""
    delay = col(ARRIVAL_TIME) - col(EVENT_TIME)
    return when(col(EVENT_TIME) > col(ARRIVAL_TIME), "ahead").when(
        delay > interval(longest_delay), "reset"
    )


def repair_device_clocks(
    received: DataFrame, longest_delay: dt.timedelta = MAX_UPLOAD_DELAY
) -> DataFrame:
    """Return all rows with `fechahoraevento` corrected for clock faults, usable as input to any report.

    `device_time` preserves the original timestamp. Corrected rows have a `clock_fault`, and
    `repaired_from` indicates whether the correction was bounded by `neighbours` in the counter sequence
    or only by the `arrival` time. All duplicates of an event get the same timestamp.
    """
    # Without a device ID or counter, only the arrival time distinguishes readings with the same timestamp.
    is_missing_key = col("idsam").isNull() | col(_COUNTER_COLUMN).isNull()
    events = received.withColumn(
        "unplaced_arrival", when(is_missing_key, col(ARRIVAL_TIME))
    )
    faulty_readings = materialize(_find_faulty_readings(events, longest_delay))
    shifts = materialize(_episode_shifts(faulty_readings))
    repaired_time = greatest(
        col(EVENT_TIME) + make_dt_interval(secs=col("shift")), "before.time"
    ).alias("repaired")
    repairs = join_null_safe(faulty_readings, shifts, _EPISODE_KEYS).select(
        *_READING_COLUMNS, "clock_fault", "repaired_from", repaired_time
    )
    return (
        join_null_safe(events, materialize(repairs), _READING_COLUMNS, "left")
        .withColumns(
            {
                "device_time": col(EVENT_TIME),
                EVENT_TIME: coalesce("repaired", EVENT_TIME),
            }
        )
        .select(*received.columns, "device_time", "clock_fault", "repaired_from")
    )


def _find_faulty_readings(events: DataFrame, longest_delay: dt.timedelta) -> DataFrame:
    """Return each faulty reading with the nearest valid readings `before` and `after` it in counter order.

    Device counters can restart, so a neighbour is used only if it is from the weeks around the reading's arrival.
    """
    is_suspect = clock_fault(longest_delay).isNotNull() | col(ARRIVAL_TIME).isNull()
    suspect_devices = materialize(events.filter(is_suspect).select("idsam").distinct())
    readings = (
        join_lookup(
            filter_not_null(events, EVENT_TIME).select(*_READING_COLUMNS, ARRIVAL_TIME),
            suspect_devices,
            ["idsam"],
            "inner",
        )
        .groupBy(*_READING_COLUMNS)
        .agg(F.min(ARRIVAL_TIME).alias(ARRIVAL_TIME))
        .withColumn("clock_fault", clock_fault(longest_delay))
    )
    asc_order = [_COUNTER_COLUMN, EVENT_TIME]
    desc_order = [desc(_COUNTER_COLUMN), desc(EVENT_TIME)]
    event_time = col(EVENT_TIME)
    arrival_time = col(ARRIVAL_TIME)
    max_delay = interval(longest_delay)
    readings = assign_range_partitions(readings, keys=["idsam"], order=asc_order)
    sequenced = filter_not_null(readings, "idsam", _COUNTER_COLUMN)
    range_id = col("range_no")
    outlier_days = materialize(_find_outlier_days(sequenced, longest_delay))
    sequenced = _flag_uploads_ahead(sequenced).withColumn("fecha", event_date())
    sequenced = sequenced.join(outlier_days, ["idsam", "fecha"], "left")
    valid_reading = when(
        coalesce("clock_fault", "stray").isNull(),
        struct(_COUNTER_COLUMN, event_time.alias("time"), ARRIVAL_TIME),
    )
    sequenced = with_running_aggregate(
        sequenced,
        "before",
        F.max,
        valid_reading,
        keys=["idsam"],
        order=asc_order,
        slice_by=range_id,
    )
    sequenced = with_running_aggregate(
        sequenced,
        "after",
        F.min,
        valid_reading,
        keys=["idsam"],
        order=desc_order,
        slice_by=-range_id,
    )

    # A counter value shared with a valid reading indicates a counter restart, so it is not evidence of a fault.
    before = col("before")
    after = col("after")
    counter = col(_COUNTER_COLUMN)
    neighbours_agree = after["time"].between(before["time"], before["time"] + max_delay)
    is_confirmed_outlier = (
        col("stray").isNotNull()
        & neighbours_agree
        & (before[_COUNTER_COLUMN] < counter)
        & (counter < after[_COUNTER_COLUMN])
    )
    sequenced = sequenced.withColumns(
        {
            "clock_fault": coalesce(
                "clock_fault", when(is_confirmed_outlier, col("stray"))
            ),
            ARRIVAL_TIME: coalesce(
                arrival_time, when(is_confirmed_outlier, after["time"])
            ),
        }
    )
    return (
        sequenced.unionByName(
            filter_not_null(readings, "unplaced_arrival"), allowMissingColumns=True
        )
        .filter(col("clock_fault").isNotNull())
        .withColumn(
            "before",
            when(
                before["time"].between(arrival_time - max_delay, arrival_time), before
            ),
        )
        .withColumn(
            "after",
            when(
                after["time"] >= coalesce(before["time"], arrival_time - max_delay),
                after,
            ),
        )
        .withColumn(
            "days_off",
            (seconds_between(EVENT_TIME, ARRIVAL_TIME) / DAY.total_seconds()).cast(
                "int"
            ),
        )
    )


def _find_outlier_days(readings: DataFrame, longest_delay: dt.timedelta) -> DataFrame:
    """Find dates more than `longest_delay` from a device's trusted dates, with the candidate fault in `stray`.

    Dates are sessionized (`spell`) with `longest_delay` as the maximum gap. Sessions with a reading
    confirmed by its arrival time are trusted; if there are none, the session with the most readings is.
    """
    date_window = Window.partitionBy("idsam").orderBy("fecha")
    session_window = Window.partitionBy("idsam", "spell")
    session_priority = struct(
        (F.sum("confirmed").over(session_window) > 0).alias("trusted"),
        F.sum("readings").over(session_window),
        "spell",
    )
    return (
        readings.filter(col("clock_fault").isNull())
        .groupBy("idsam", event_date().alias("fecha"))
        .agg(count("*").alias("readings"), count(ARRIVAL_TIME).alias("confirmed"))
        .withColumn(
            "apart",
            datediff("fecha", lag("fecha").over(date_window)) > longest_delay.days,
        )
        .withColumn("spell", count_if("apart").over(date_window))
        .withColumn("standing", session_priority)
        .withColumn(
            "main", F.max("standing").over(Window.partitionBy("idsam"))["spell"]
        )
        .filter(~col("standing.trusted") & (col("spell") != col("main")))
        .select(
            "idsam",
            "fecha",
            when(col("spell") < col("main"), "reset").otherwise("ahead").alias("stray"),
        )
    )


def _flag_uploads_ahead(readings: DataFrame) -> DataFrame:
    """Propagate the `ahead` flag to earlier readings in the same upload, unless the clock jumped after them."""
    event_time = col(EVENT_TIME)
    is_ahead = col("clock_fault") == "ahead"
    gap_seconds = seconds_between(
        F.max(when(col("clock_fault").isNull(), event_time)),
        F.min(when(is_ahead, event_time)),
    )
    max_seconds_ahead = F.max(seconds_between(ARRIVAL_TIME, event_time))
    ahead_uploads = (
        readings.groupBy("idsam", ARRIVAL_TIME)
        .agg((gap_seconds < max_seconds_ahead).alias("all_ahead"))
        .filter("all_ahead")
    )
    return (
        readings.join(materialize(ahead_uploads), ["idsam", ARRIVAL_TIME], "left")
        .withColumn(
            "clock_fault", coalesce("clock_fault", when(col("all_ahead"), "ahead"))
        )
        .drop("all_ahead")
    )


def _episode_shifts(faulty_readings: DataFrame) -> DataFrame:
    """Compute each episode's timestamp correction, `shift`, in seconds."""
    episodes = faulty_readings.groupBy(*_EPISODE_KEYS).agg(
        F.min(EVENT_TIME).alias("started"),
        F.min(seconds_between(EVENT_TIME, least(ARRIVAL_TIME, "after.time"))).alias(
            "most"
        ),
        F.max(seconds_between(EVENT_TIME, col("before.time"))).alias("least"),
    )
    is_reset = col("clock_fault") == "reset"
    step = when(is_reset, int(DAY.total_seconds())).otherwise(int(HOUR.total_seconds()))
    max_shift = floor(col("most") / step) * step
    min_shift = ceil(col("least") / step) * step
    # If the previous reading was in the same upload backlog, the arrival time is uninformative, so use counter order.
    in_same_backlog = is_reset & (
        seconds_between("started", col(f"before.{ARRIVAL_TIME}")) >= max_shift
    )
    is_drift = ~is_reset & (-col("most") <= MAX_CLOCK_DRIFT.total_seconds())
    shift = (
        when(is_drift | (min_shift > max_shift), col("most"))
        .when(in_same_backlog, min_shift)
        .otherwise(max_shift)
    )
    repair_source = when(coalesce("before", "after").isNull(), "arrival").otherwise(
        "neighbours"
    )
    return episodes.select(
        *_EPISODE_KEYS,
        repair_source.alias("repaired_from"),
        shift.cast("decimal(18,6)").alias("shift"),
    )
