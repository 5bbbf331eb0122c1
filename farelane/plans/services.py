"""Hourly device activity by route."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
    try_divide,
    upper,
    when,
)

from farelane.functions.codes import normalize_route
from farelane.functions.times import (
    DAY,
    HOUR,
    WEEK,
    event_date,
    event_hour,
    explode_hours,
    interval,
    midnight,
)
from farelane.operators.activity import count_devices, hourly_activity
from farelane.operators.filters import (
    device_observations,
    filter_dates,
    filter_not_null,
    filter_previous_day,
    filter_previous_period,
    operating_events,
)
from farelane.operators.joins import catalogued_routes, enrich_activity
from farelane.operators.lookups import join_lookup
from farelane.operators.ordering import sort_by_company
from farelane.schemas import ARRIVAL_TIME, EVENT_TIME


def get_previous_day_activity(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the previous day's device-hours.

    Resent events do not affect the result, so no separate deduplication step is needed.
    """
    return hourly_activity(operating_events(filter_previous_day(tx, as_of)))


def with_route_details(activity_df: DataFrame, routes: DataFrame) -> DataFrame:
    """Enrich activity with descriptive catalogue columns, matching route codes case-insensitively.

    Codes that normalise to the same value can produce duplicate rows, which are kept.
    """
    details_df = routes.drop("id_eot_catalogo").withColumn(
        "ruta_hex", normalize_route("ruta_hex")
    )
    return enrich_activity(
        activity_df.withColumn("idrutaestacion", normalize_route()), details_df
    )


def daily_services(tx: DataFrame, routes: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the previous day's device-hours with route details, sorted by company."""
    return sort_by_company(
        with_route_details(get_previous_day_activity(tx, as_of), routes)
    )


def service_history(tx: DataFrame, routes: DataFrame) -> DataFrame:
    """Backfill the daily job's output for every `service_day` in a single pass.

    A service day includes the midnight that ends it, so an event at exactly midnight belongs to two days.
    """
    event_day = event_date()
    is_midnight = col(EVENT_TIME) == midnight(event_day)
    service_days = when(
        is_midnight, array(event_day, date_sub(event_day, 1))
    ).otherwise(array(event_day))
    activity_df = filter_not_null(operating_events(tx), EVENT_TIME).select(
        explode(service_days).alias("service_day"),
        "idsam",
        "idrutaestacion",
        event_day.alias("fecha"),
        event_hour().alias("hora"),
    )
    return with_route_details(activity_df.distinct(), routes)


def with_route_and_hour(events_df: DataFrame) -> DataFrame:
    """Add the normalised `route`, the event date (`fecha`) and the event hour (`hora`)."""
    return events_df.withColumns(
        {"route": normalize_route(), "fecha": event_date(), "hora": event_hour()}
    )


def company_services(tx: DataFrame, routes: DataFrame, as_of: dt.date) -> DataFrame:
    """Return last month's device-hours, once per company that lists the route, or with a null company if none does."""
    events_df = with_route_and_hour(
        operating_events(filter_previous_period(tx, "month", as_of))
    )
    owners_df = routes.select(
        normalize_route("ruta_hex").alias("route"), "id_eot_catalogo"
    ).distinct()
    return join_lookup(
        events_df.select("route", "fecha", "hora", "idsam").distinct(),
        owners_df,
        ["route"],
    )


def hourly_fleet_by_trunk(tx: DataFrame, routes: DataFrame) -> DataFrame:
    """Count distinct devices and routes per company, trunk and hour."""
    group_cols = ["id_eot_catalogo", "troncal"]
    owners_df = routes.select(
        normalize_route("ruta_hex"), "id_eot_catalogo", "identificador_troncal"
    )
    activity_df = with_route_and_hour(device_observations(tx)).select(
        "fecha", "hora", "route", "idsam"
    )
    return (
        join_lookup(
            activity_df, owners_df.toDF("route", *group_cols).distinct(), ["route"]
        )
        .groupBy("fecha", "hora", *group_cols)
        .agg(
            count_distinct("idsam").alias("devices"),
            count_distinct("route").alias("routes"),
        )
    )


def hourly_fleet_vs_usual(
    tx: DataFrame, routes: DataFrame, as_of: dt.date, weeks: int = 4
) -> DataFrame:
    """Compare the previous day's device counts with a baseline, for every catalogued route and hour.

    The baseline, `usual`, is the mean for the same weekday and hour over the preceding `weeks` weeks.
    """
    yesterday = as_of - DAY
    dates = [yesterday - weeks_ago * WEEK for weeks_ago in range(weeks + 1)]
    events_df = device_observations(
        filter_dates(tx, *((day, day + DAY) for day in dates))
    )
    group_cols = [
        upper("idrutaestacion").alias("route"),
        event_date().alias("fecha"),
        event_hour().alias("hora"),
    ]
    counts_df = (
        count_devices(events_df, group_cols)
        .groupBy("route", "hora")
        .agg(
            F.sum(when(col("fecha") == yesterday, col("devices"))).alias("devices"),
            (F.sum(when(col("fecha") < yesterday, col("devices"))) / weeks).alias(
                "usual"
            ),
        )
    )
    return (
        catalogued_routes(routes)
        .withColumn("hora", explode_hours())
        .join(counts_df, ["route", "hora"], "left")
        .fillna(0, ["devices", "usual"])
        .withColumn("ratio", try_divide("devices", "usual"))
    )


def daily_services_missed(
    received: DataFrame, runs_at: dt.timedelta = 6 * HOUR
) -> DataFrame:
    """Count, per day and route, the device-hours whose events all arrived after the next morning's job ran."""
    cutoff = midnight("fecha") + interval(DAY + runs_at)
    is_late = coalesce(col(ARRIVAL_TIME) > cutoff, lit(False))
    return (
        with_route_and_hour(device_observations(received))
        .withColumn("hour_bit", expr("shiftleft(1, hora)"))
        .groupBy("fecha", "route", "idsam")
        .agg(
            bit_count(bit_or("hour_bit")).alias("hours"),
            bit_count(bit_or(when(is_late, 0).otherwise(col("hour_bit")))).alias(
                "known_hours"
            ),
        )
        .groupBy("fecha", "route")
        .agg(
            F.sum("hours").alias("device_hours"),
            F.sum(col("hours") - col("known_hours")).alias("missed_hours"),
            count_if(col("known_hours") == 0).alias("missed_devices"),
        )
        .filter(col("missed_hours") > 0)
    )
