"""One-week forecasts of validations per route and day, and of devices per route and hour.

Both use the same model. A *slot* is a day type, or a day type and hour. A route's forecast for a
slot is its recency-weighted mean, shrunk towards a prior based on its overall share of network
traffic, so routes with little data follow the network profile. Outages and holidays are excluded
from training. Weights are integers, so sums are exact and results are reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    inline,
    lit,
    percentile,
    struct,
    unix_date,
)

from farelane.functions.periods import (
    WEIGHT_SCALE,
    dates_between,
    day_type,
    decay_weight,
)
from farelane.functions.times import DAY, WEEK, explode_hours
from farelane.operators.activity import count_devices
from farelane.operators.filters import device_observations, filter_before, filter_dates
from farelane.operators.lookups import join_null_safe
from farelane.plans.services import with_route_and_hour
from farelane.plans.validations import daily_validations
from farelane.workspace import materialize

# Training uses the full history, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 21

# Only routes with traffic in this many days before the forecast period are forecast.
ACTIVE_DAYS = 30

# A day below this fraction of the median traffic for its day type within NEARBY_DAYS is treated as an outage or holiday.
NORMAL_DAY_MIN_RATIO = 0.55
NEARBY_DAYS = 35

# Weight of the network prior, expressed as an equivalent number of recent days of route data.
PRIOR_DAYS = 30


def forecast_route_validations(tx: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast daily validations (`predicted`) per active route for the seven days from `first_day`.

    The model is trained on earlier days only. `actual` is the count observed for the day so far, and
    `baseline` is the route's unweighted daily mean over the preceding `ACTIVE_DAYS`.
    """
    route_col = "idrutaestacion"
    counts = materialize(
        daily_validations(
            _filter_through_forecast_week(tx, first_day)
        ).withColumnRenamed("validaciones", "actual")
    )
    active_routes = (
        _filter_recent(counts, first_day)
        .groupBy(route_col)
        .agg((F.sum("actual") / ACTIVE_DAYS).alias("baseline"))
    )
    forecast = _forecast(
        _explode_forecast_dates(active_routes, first_day),
        counts,
        route_col,
        [],
        first_day,
    )
    return forecast.select(route_col, "fecha", "actual", "baseline", "predicted")


def forecast_hourly_fleet(tx: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast hourly device counts (`predicted`) per active route for the seven days from `first_day`.

    The model is trained on earlier days only. `actual` is the count observed for the hour so far, and
    `baseline` is the count for the same hour one week earlier.
    """
    hourly_keys = ["route", "fecha", "hora"]
    device_counts = count_devices(
        with_route_and_hour(
            device_observations(_filter_through_forecast_week(tx, first_day))
        ),
        hourly_keys,
    )
    counts = materialize(device_counts.withColumnRenamed("devices", "actual"))
    grid = _explode_forecast_dates(
        _filter_recent(counts, first_day).select("route").distinct(), first_day
    ).withColumn("hora", explode_hours())
    previous_week = counts.withColumn("fecha", date_add("fecha", 7)).withColumnRenamed(
        "actual", "baseline"
    )
    forecast = _forecast(grid, counts, "route", ["hora"], first_day).join(
        previous_week, hourly_keys, "left"
    )
    return forecast.fillna(0, ["baseline"]).select(
        *hourly_keys, "actual", "baseline", "predicted"
    )


def _filter_through_forecast_week(tx: DataFrame, first_day: dt.date) -> DataFrame:
    return filter_before(tx, first_day + WEEK)


def _filter_recent(counts: DataFrame, first_day: dt.date) -> DataFrame:
    return filter_dates(counts, (first_day - ACTIVE_DAYS * DAY, first_day))


def _explode_forecast_dates(routes: DataFrame, first_day: dt.date) -> DataFrame:
    return routes.withColumn(
        "fecha", explode(lit(dates_between(first_day, first_day + WEEK)))
    )


def _forecast(
    grid: DataFrame,
    counts: DataFrame,
    route_col: str,
    intraday_keys: Sequence[str],
    first_day: dt.date,
) -> DataFrame:
    """Add `actual` and `predicted` columns for each route and time period in `grid`."""
    slot_keys = ["tipo_dia", *intraday_keys]
    training_days = materialize(_weighted_training_days(counts, first_day))
    # The training days and network slots are bounded by the calendar, so both are safe to broadcast.
    route_totals = (
        counts.join(broadcast(training_days), "fecha")
        .groupBy(route_col, *slot_keys, "exposure", "network_total")
        .agg(F.sum(col("actual") * col("weight")).alias("own"))
    )
    network_rates = route_totals.groupBy(*slot_keys, "exposure").agg(
        (F.sum("own") / col("exposure")).alias("network_rate")
    )
    route_shares = route_totals.groupBy(route_col).agg(
        (F.sum("own") / F.max("network_total")).alias("share")
    )
    prior_weight = PRIOR_DAYS * WEIGHT_SCALE
    smoothed_total = coalesce("own", lit(0)) + prior_weight * col("share") * col(
        "network_rate"
    )

    joined = grid.withColumn("tipo_dia", day_type("fecha")).join(
        broadcast(network_rates), slot_keys, "left"
    )
    joined = join_null_safe(joined, route_shares, [route_col], "left")
    joined = join_null_safe(
        joined,
        route_totals.select(route_col, *slot_keys, "own"),
        [route_col, *slot_keys],
        "left",
    )
    joined = join_null_safe(
        joined,
        counts.filter(col("fecha") >= first_day),
        [route_col, "fecha", *intraday_keys],
        "left",
    )
    predicted = smoothed_total / (col("exposure") + prior_weight)
    return joined.withColumn("predicted", predicted).fillna(0, ["actual", "predicted"])


def _weighted_training_days(counts: DataFrame, first_day: dt.date) -> DataFrame:
    """Return non-outlier training days with their `weight`, day-type `exposure` and total weighted traffic."""
    day_type_window = Window.partitionBy("tipo_dia")
    rolling_window = day_type_window.orderBy(unix_date("fecha")).rangeBetween(
        -NEARBY_DAYS, NEARBY_DAYS
    )
    training_days = (
        counts.filter(col("fecha") < first_day)
        .groupBy("fecha")
        .agg(F.sum("actual").alias("traffic"))
        .withColumns(
            {
                "tipo_dia": day_type("fecha"),
                "weight": decay_weight("fecha", first_day, HALF_LIFE_DAYS),
            }
        )
        .withColumn("typical", percentile("traffic", 0.5).over(rolling_window))
        .filter(col("traffic") >= NORMAL_DAY_MIN_RATIO * col("typical"))
        .withColumn("exposure", F.sum("weight").over(day_type_window))
    )
    return training_days.agg(
        collect_list(struct("fecha", "tipo_dia", "weight", "exposure")).alias("days"),
        F.sum(col("traffic") * col("weight")).alias("network_total"),
    ).select(inline("days"), "network_total")
