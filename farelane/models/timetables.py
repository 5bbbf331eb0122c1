"""Inference of each route's typical timetable from historical device runs.

The network publishes no timetables, so the inferred ones are the baseline for evaluating daily service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    format_string,
    lag,
    least,
    lit,
    log,
    percentile,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from farelane.functions.periods import day_type, decay_weight, previous_period_bounds
from farelane.functions.times import (
    DAY,
    HOUR,
    event_date,
    interval,
    midnight,
    seconds_between,
)
from farelane.operators.filters import filter_before, filter_dates
from farelane.operators.joins import catalogued_routes
from farelane.operators.lookups import join_lookup
from farelane.plans.runs import device_runs
from farelane.workspace import materialize

# Inference uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 28

# A route with no runs for this long is considered retired and is not evaluated.
RETIRED_AFTER = dt.timedelta(weeks=5)

# Service is flagged as under-served if the p-value of its departure count is below this level.
SIGNIFICANCE_LEVEL = 0.05

# The service day starts at this hour, so a run at 01:10 belongs to the previous day, as 25:10.
SERVICE_DAY_START_HOUR = 3

# Maximum mean headway, in minutes, for each frequency class; longer headways are classed as occasional.
HEADWAY_MINUTES = {"frequent": 15, "regular": 30, "hourly": 60, "sparse": 180}

_TIMETABLE_KEYS = ["route", "tipo_dia"]


def scheduled_runs(tx: DataFrame, routes: DataFrame, end_day: dt.date) -> DataFrame:
    """Return runs on catalogued routes whose service date, `fecha`, is before `end_day`.

    `minute` is the departure time in minutes after midnight of the service date. `minutes` is the
    running time, or null for a run observed at only one timestamp.
    """
    runs = device_runs(filter_before(tx, end_day + DAY))
    service_date = event_date(col("started") - interval(SERVICE_DAY_START_HOUR * HOUR))
    dated_runs = join_lookup(
        runs, catalogued_routes(routes), ["route"], "inner"
    ).select(
        "route",
        service_date.alias("fecha"),
        day_type(service_date).alias("tipo_dia"),
        floor(seconds_between(midnight(service_date), "started") / 60)
        .cast("int")
        .alias("minute"),
        when(
            col("instants") > 1,
            F.round(seconds_between("started", "ended") / 60).cast("int"),
        ).alias("minutes"),
    )
    return filter_before(dated_runs, end_day)


def infer_route_timetables(
    tx: DataFrame, routes: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return one row per route, day type and band of consecutive hours with the same `frequency`.

    Uses all complete weeks before `as_of`, weighted towards each route's most recent days. The service
    hours, `first_departure` to `last_departure`, are the 20th percentile of daily first departures and
    the 80th percentile of daily last departures. The bands cover those hours, each from `from_hour` to
    `to_hour` (exclusive), with its mean `departures_per_hour` and `headway_minutes`. `running_minutes`
    is the median running time. `service_days` counts the days of that type on which the network ran
    between the route's `first_day` and `last_day`. `days_run` counts those on which the route itself
    ran, and indicates how reliable the estimates are.
    """
    _, week_start = previous_period_bounds(as_of, "week")
    runs = materialize(scheduled_runs(tx, routes, week_start))
    date_ranges = runs.groupBy("route").agg(
        F.min("fecha").alias("first_day"), F.max("fecha").alias("last_day")
    )
    date_ranges = materialize(date_ranges)
    weight = decay_weight("fecha", "last_day", HALF_LIFE_DAYS)
    # The network's service dates are bounded by the calendar, so they are safe to broadcast.
    service_days = (
        date_ranges.withColumn("fecha", explode(sequence("first_day", "last_day")))
        .join(broadcast(runs.select("fecha", "tipo_dia").distinct()), "fecha")
        .groupBy(*_TIMETABLE_KEYS, "first_day", "last_day")
        .agg(F.count("*").alias("service_days"), F.sum(weight).alias("exposure"))
    )
    runs = join_lookup(runs, date_ranges, ["route"], "inner").withColumn(
        "weight", weight
    )
    # An exact percentile stores one count per distinct value, which is cheap as whole minutes have low cardinality.
    running_times = runs.groupBy(*_TIMETABLE_KEYS).agg(
        percentile("minutes", 0.5, col("weight")).alias("running_minutes")
    )
    timetables = (
        runs.groupBy(*_TIMETABLE_KEYS, "fecha", "weight")
        .agg(F.min("minute").alias("earliest"), F.max("minute").alias("latest"))
        .groupBy(*_TIMETABLE_KEYS)
        .agg(
            percentile("earliest", 0.2, col("weight"))
            .cast("int")
            .alias("first_departure"),
            percentile("latest", 0.8, col("weight"))
            .cast("int")
            .alias("last_departure"),
            F.count("*").alias("days_run"),
        )
        .join(service_days, _TIMETABLE_KEYS)
        .join(running_times, _TIMETABLE_KEYS)
    )
    bands = _build_frequency_bands(timetables, runs).drop("exposure")
    return bands.withColumns(
        {name: _format_time(name) for name in ("first_departure", "last_departure")}
    )


def _minute_to_hour(minute_col: str) -> Column:
    return floor(col(minute_col) / 60).cast("int")


def _format_time(minute_col: str) -> Column:
    return format_string("%02d:%02d", _minute_to_hour(minute_col), col(minute_col) % 60)


def _hourly_departures(runs: DataFrame, weight: Column) -> DataFrame:
    return runs.groupBy(*_TIMETABLE_KEYS, _minute_to_hour("minute").alias("hour")).agg(
        F.sum(weight).alias("departures")
    )


def _build_frequency_bands(timetables: DataFrame, runs: DataFrame) -> DataFrame:
    """Split the service hours into frequency bands, classifying each hour by a centred three-hour rolling median."""
    hour_window = Window.partitionBy(*_TIMETABLE_KEYS).orderBy("hour")
    window_departures = [
        coalesce(lag("departures", offset).over(hour_window), "departures")
        for offset in (-1, 0, 1)
    ]
    rolling_median = sort_array(array(*window_departures))[1]
    frequency_cases = (
        when(rolling_median * max_headway >= 60 * col("exposure"), name)
        for name, max_headway in HEADWAY_MINUTES.items()
    )
    departure_rate = avg("departures") / col("exposure")
    return (
        timetables.withColumn(
            "hour",
            explode(
                sequence(
                    _minute_to_hour("first_departure"),
                    _minute_to_hour("last_departure"),
                )
            ),
        )
        .join(
            _hourly_departures(runs, col("weight")), [*_TIMETABLE_KEYS, "hour"], "left"
        )
        .fillna(0, ["departures"])
        .withColumn("frequency", coalesce(*frequency_cases, lit("occasional")))
        .withColumn("changes", col("frequency") != lag("frequency").over(hour_window))
        .withColumn("band", count_if("changes").over(hour_window))
        .groupBy(*timetables.columns, "frequency", "band")
        .agg(
            F.min("hour").alias("from_hour"),
            (F.max("hour") + 1).alias("to_hour"),
            departure_rate.alias("departures_per_hour"),
            try_divide(lit(60), departure_rate).alias("headway_minutes"),
        )
        .drop("band")
    )


def timetable_adherence(tx: DataFrame, routes: DataFrame, as_of: dt.date) -> DataFrame:
    """Compare yesterday's `departures` with those `expected` in each band of the timetable inferred from earlier data.

    A band is `under_served` if its lower-tail Poisson p-value, `chance`, is below `SIGNIFICANCE_LEVEL`.
    `route_under_served` applies the same test to the route's whole day, which detects outages that
    low-frequency bands cannot. Either flag is null if even zero departures would not be significant,
    or if the route is retired.
    """
    yesterday = as_of - DAY
    bands = infer_route_timetables(tx, routes, yesterday).filter(
        col("tipo_dia") == day_type(yesterday)
    )
    runs = scheduled_runs(filter_dates(tx, (yesterday, as_of + DAY)), routes, as_of)
    actual_departures = _hourly_departures(
        runs.filter(col("fecha") == yesterday), lit(1)
    )
    route_totals = {
        f"route_{name}": F.sum(name).over(Window.partitionBy("route"))
        for name in ("expected", "departures")
    }

    def is_under_served(p_value: Column, expected_col: str) -> Column:
        is_testable = (exp(-col(expected_col)) < SIGNIFICANCE_LEVEL) & (
            col("last_day") >= yesterday - RETIRED_AFTER
        )
        return when(is_testable, p_value < SIGNIFICANCE_LEVEL)

    return (
        bands.withColumn("hour", explode(sequence("from_hour", col("to_hour") - 1)))
        .join(actual_departures, [*_TIMETABLE_KEYS, "hour"], "left")
        .groupBy(
            "route",
            lit(yesterday).alias("fecha"),
            "from_hour",
            "to_hour",
            "frequency",
            "last_day",
        )
        .agg(
            (F.max("departures_per_hour") * F.count("*")).alias("expected"),
            coalesce(F.sum("departures"), lit(0)).alias("departures"),
        )
        .withColumn("chance", poisson_cdf("departures", "expected"))
        .withColumn("under_served", is_under_served(col("chance"), "expected"))
        .withColumns(route_totals)
        .withColumn("route_chance", poisson_cdf("route_departures", "route_expected"))
        .withColumn(
            "route_under_served", is_under_served(col("route_chance"), "route_expected")
        )
    )


def poisson_cdf(count: str, mean: str) -> Column:
    """Return the exact probability that a Poisson variable is at most `count`, computing terms in log space."""
    mean = col(mean)

    def add_term(acc: Column, k: Column) -> Column:
        next_log_term = acc["log_term"] + log(mean / (k + 1))
        return struct(
            next_log_term.alias("log_term"),
            (acc["total"] + exp(acc["log_term"])).alias("total"),
        )

    initial = struct((-mean).alias("log_term"), lit(0.0).alias("total"))
    return least(
        aggregate(sequence(lit(0), count), initial, add_term)["total"], lit(1.0)
    )
