"""Intraday service metrics: runs, shifts, headways, gaps and peaks.

No window partition spans all the events of a device or route. Events are sorted within time slices,
and only per-slice aggregates, whose count is bounded by the date range, are sorted across slices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    upper,
    when,
)

from farelane.functions.codes import normalize_route
from farelane.functions.times import (
    HOUR,
    event_date,
    interval,
    seconds_between,
    time_bucket,
)
from farelane.operators.filters import (
    device_observations,
    filter_not_null,
    operating_events,
)
from farelane.operators.sequences import with_bounded_lag, with_running_aggregate
from farelane.schemas import EVENT_TIME
from farelane.workspace import materialize

MAX_RUN_GAP = dt.timedelta(minutes=30)
MAX_SHIFT_GAP = dt.timedelta(minutes=120)


def _get_bucket_width(pause: dt.timedelta) -> dt.timedelta:
    """Return a slice width at which about 1 in 12 events is replicated to the next slice and few runs span slices."""
    return max(12 * pause, dt.timedelta(minutes=1))


def _get_device_positions(tx: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Return each device's distinct `time` and `route` observations, with `begins` flagging the start of a run."""
    events_df = device_observations(tx).select(
        "idsam", col(EVENT_TIME).alias("time"), normalize_route().alias("route")
    )
    order_cols = ["time", "route"]
    width = _get_bucket_width(pause)
    lagged_df = with_bounded_lag(
        events_df,
        "before",
        "route",
        keys=["idsam"],
        order=order_cols,
        within=pause,
        width=width,
        distinct=True,
    )
    return lagged_df.withColumn("begins", ~col("before").eqNullSafe(col("route"))).drop(
        "before"
    )


def device_runs(tx: DataFrame, pause: dt.timedelta = MAX_RUN_GAP) -> DataFrame:
    """Sessionize each device's events into numbered runs on one route, with no gap longer than `pause`.

    Each slice is first aggregated into run segments, where segment 0 continues a run from the previous slice.
    Most segments are complete runs. Only boundary segments, at most two per slice, are shuffled and merged.
    """
    width = _get_bucket_width(pause)
    slice_window = Window.partitionBy("idsam", "slice").orderBy("time", "route")
    segment_no = count_if("begins").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_near_end = time_bucket(col("time") + interval(pause), width) > col("slice")
    segments_df = materialize(
        _get_device_positions(tx, pause)
        .withColumns(
            {
                "piece_no": segment_no,
                "may_go_on": lead("time").over(slice_window).isNull() & is_near_end,
            }
        )
        .groupBy("idsam", "slice", "piece_no", "route")
        .agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            count("*").alias("instants"),
            bool_or("may_go_on").alias("may_go_on"),
        )
    )
    is_boundary = (col("piece_no") == 0) | col("may_go_on")
    device_window = Window.partitionBy("idsam").orderBy("slice", "piece_no")
    merged_df = materialize(
        segments_df.filter(is_boundary)
        .withColumn("chain", count_if(col("piece_no") > 0).over(device_window))
        .groupBy("idsam", "chain", "route")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("instants").alias("instants"),
        )
        .drop("chain")
    )
    runs_df = (
        segments_df.filter(~is_boundary)
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
    order_cols = ["started", "route"]
    start_slice = time_bucket("started", width)
    numbered_df = with_running_aggregate(
        runs_df,
        "run_no",
        F.sum,
        lit(1),
        keys=["idsam"],
        order=order_cols,
        slice_by=start_slice,
    )
    return numbered_df.select(
        "idsam", "run_no", "route", "started", "ended", "instants"
    )


def route_headways(tx: DataFrame, pause: dt.timedelta = MAX_RUN_GAP) -> DataFrame:
    """Compute headways (seconds between run starts) and a randomly arriving rider's expected wait, per route and day."""
    hour_window = Window.partitionBy("route", "fecha", "hora").orderBy("time")
    day_window = Window.partitionBy("route", "fecha").orderBy("hora")
    span_seconds = seconds_between(F.min("first"), F.max("last")).cast("double")
    return (
        _get_device_positions(tx, pause)
        .filter("begins")
        .groupBy("route", "time")
        .agg(count("*").alias("departures"))
        .withColumns({"fecha": event_date("time"), "hora": hour("time")})
        .withColumn("headway", _seconds_since(lag("time").over(hour_window), "time"))
        .groupBy("route", "fecha", "hora")
        .agg(
            F.sum("departures").alias("departures"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.max("headway").alias("longest"),
            F.sum(col("headway") ** 2).alias("squares"),
        )
        .withColumn("headway", _seconds_since(lag("last").over(day_window), "first"))
        .groupBy("route", "fecha")
        .agg(
            F.sum("departures").alias("departures"),
            try_divide(span_seconds, F.sum("departures") - 1).alias("mean_headway"),
            F.max(greatest("longest", "headway")).alias("max_headway"),
            try_divide(
                F.sum(col("squares") + col("headway") ** 2), 2 * span_seconds
            ).alias("expected_wait"),
        )
        .filter(col("departures") > 1)
    )


def _seconds_since(previous_time: Column, time_col: str) -> Column:
    return coalesce(seconds_between(previous_time, time_col).cast("double"), lit(0.0))


def service_gaps(tx: DataFrame, longer_than: dt.timedelta = HOUR) -> DataFrame:
    """Return gaps exceeding `longer_than` between consecutive operating events on the same route and day.

    Such a gap cannot fit inside a slice of that width, so only each slice's first and last timestamps are needed.
    """
    day_window = Window.partitionBy("route", "fecha").orderBy("gap_end")
    return (
        filter_not_null(operating_events(tx), EVENT_TIME)
        .groupBy(
            normalize_route().alias("route"),
            event_date().alias("fecha"),
            time_bucket(width=longer_than),
        )
        .agg(F.min(EVENT_TIME).alias("gap_end"), F.max(EVENT_TIME).alias("last"))
        .select("route", lag("last").over(day_window).alias("gap_start"), "gap_end")
        .filter(col("gap_end") - col("gap_start") > interval(longer_than))
        .withColumn(
            "gap_seconds", seconds_between("gap_start", "gap_end").cast("double")
        )
    )


def peak_concurrent_fleet(tx: DataFrame) -> DataFrame:
    """Return the peak number of concurrent devices per route and day, and when it was first reached.

    A device is in service from its first event on the route that day to its last, inclusive.
    """
    endpoints = array(
        struct(F.min(EVENT_TIME).alias("time"), lit(True).alias("enters")),
        struct(F.max(EVENT_TIME).alias("time"), lit(False).alias("enters")),
    )
    hour_window = Window.partitionBy("route", "fecha", "hora")
    day_window = Window.partitionBy("route", "fecha")
    net_change = F.sum(col("entered") - col("left"))
    agg_exprs = [
        F.sum("entered").alias("entered"),
        F.sum("left").alias("left"),
        F.max("level").alias("level"),
        F.min(when(col("level") == col("highest"), col("time"))).alias("time"),
    ]
    hourly_df = (
        device_observations(tx)
        .groupBy(normalize_route().alias("route"), event_date().alias("fecha"), "idsam")
        .agg(endpoints.alias("ends"))
        .select("route", "fecha", inline("ends"))
        .groupBy("route", "fecha", "time")
        .agg(
            count_if("enters").alias("entered"), count_if(~col("enters")).alias("left")
        )
        .withColumn("hora", hour("time"))
        .withColumn("level", net_change.over(hour_window.orderBy("time")) + col("left"))
        .withColumn("highest", F.max("level").over(hour_window))
        .groupBy("route", "fecha", "hora")
        .agg(*agg_exprs)
    )
    prior_hours_offset = net_change.over(
        day_window.orderBy("hora").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_df.withColumn(
            "level", col("level") + coalesce(prior_hours_offset, lit(0))
        )
        .withColumn("highest", F.max("level").over(day_window))
        .groupBy("route", "fecha")
        .agg(*agg_exprs)
        .drop("left")
        .withColumnsRenamed(
            {"entered": "devices", "level": "peak_devices", "time": "peak_at"}
        )
    )


def build_shift_legs(tx: DataFrame, pause: dt.timedelta = MAX_SHIFT_GAP) -> DataFrame:
    """Aggregate events into legs with `started`, `ended` and `events`, per device, route and slice of width `pause`."""
    return (
        device_observations(tx)
        .groupBy(
            "idsam",
            upper("idrutaestacion").alias("route"),
            time_bucket(width=pause).alias("slice"),
        )
        .agg(
            F.min(EVENT_TIME).alias("started"),
            F.max(EVENT_TIME).alias("ended"),
            count("*").alias("events"),
        )
        .drop("slice")
    )


def merge_shift_legs(
    legs_df: DataFrame, pause: dt.timedelta = MAX_SHIFT_GAP
) -> DataFrame:
    """Merge legs at most `pause` apart into one row per shift and route, with the whole shift's start and end.

    The result can be merged again with new legs, which lets late-arriving events extend existing shifts.
    """
    sliced_df = legs_df.withColumn("slice", time_bucket("started", pause))
    device_window = Window.partitionBy("idsam").orderBy("slice")
    gap = col("started") - F.max("ended").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shift_window = Window.partitionBy("idsam", "shift_no")
    shifts_df = (
        sliced_df.groupBy("idsam", "slice")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
        .withColumn("begins", gap > interval(pause))
        .withColumn("shift_no", count_if("begins").over(device_window))
        .withColumns(
            {
                "started": F.min("started").over(shift_window),
                "ended": F.max("ended").over(shift_window),
            }
        )
    )
    return (
        sliced_df.select("idsam", "slice", "route", "events")
        .join(shifts_df, ["idsam", "slice"])
        .groupBy("idsam", "route", "started", "ended")
        .agg(F.sum("events").alias("events"))
    )


def summarize_shifts(merged_legs_df: DataFrame) -> DataFrame:
    """Return one row per shift with its total `events` and its count of non-null `routes`."""
    return merged_legs_df.groupBy("idsam", "started", "ended").agg(
        F.sum("events").alias("events"), count("route").alias("routes")
    )
