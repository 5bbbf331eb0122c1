"""Demand metrics: validations by route, day, hour and owner. Duplicate (resent) rows are counted unless noted."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    row_number,
    struct,
    try_divide,
    try_element_at,
    when,
)

from farelane.functions.periods import (
    dates_between,
    day_type,
    period_start,
    previous_period_bounds,
)
from farelane.functions.times import event_date, event_hour
from farelane.operators.activity import count_validations, observed_dates
from farelane.operators.filters import (
    FARE_TAP,
    device_observations,
    filter_before,
    filter_calendar_days,
    filter_event_types,
    filter_not_null,
    filter_previous_period,
    is_validation,
    reported_validations,
    timed_validations,
)
from farelane.operators.joins import (
    align_daily_counts,
    day_column,
    reconcile_routes,
    route_hierarchy,
)
from farelane.operators.lookups import join_null_safe
from farelane.operators.ordering import sort_by_route
from farelane.operators.rollups import roll_up
from farelane.plans.services import with_route_and_hour
from farelane.schemas import EVENT_COLUMNS, EVENT_TIME


def _month_start(date_col: str = EVENT_TIME) -> Column:
    return period_start(date_col, "month").alias("month_start")


def daily_validations(tx: DataFrame) -> DataFrame:
    """Count `validaciones` per raw route code and `fecha`, using the daily report's filters."""
    return count_validations(
        reported_validations(tx), ["idrutaestacion", event_date().alias("fecha")]
    )


def monthly_validations(tx: DataFrame) -> DataFrame:
    """Count `validaciones` per `month_start` and raw route code."""
    return count_validations(timed_validations(tx), [_month_start(), "idrutaestacion"])


def validation_report(
    tx: DataFrame,
    routes: DataFrame,
    companies: DataFrame,
    associations: DataFrame,
    days: Sequence[dt.date],
) -> DataFrame:
    """Return validations per route with one column per day, including idle and uncatalogued routes."""
    return build_report_from_counts(
        daily_validations(filter_calendar_days(tx, days)),
        routes,
        companies,
        associations,
        days,
    )


def build_report_from_counts(
    daily_counts: DataFrame,
    routes: DataFrame,
    companies: DataFrame,
    associations: DataFrame,
    days: Sequence[dt.date],
) -> DataFrame:
    """Build the `validation_report` from counts that are already aggregated by route and day."""
    counts = align_daily_counts(daily_counts, days)
    hierarchy = route_hierarchy(routes, companies, associations).select(
        "gre_nombre", "eot", "ruta_hex"
    )
    return sort_by_route(reconcile_routes(hierarchy, counts))


def validation_month_matrix(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Pivot last month's validations into one row per route, with one column per day and a `total`."""
    days = dates_between(*previous_period_bounds(as_of, "month"))
    matrix = align_daily_counts(
        daily_validations(filter_previous_period(tx, "month", as_of)), days
    )
    counts = array_compact(array(*map(day_column, days)))
    return matrix.withColumn(
        "total", aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)
    )


def validation_rollup(
    tx: DataFrame, routes: DataFrame, companies: DataFrame, associations: DataFrame
) -> DataFrame:
    """Roll up monthly validations to the route, company, association and network levels.

    Each route is assigned to the lowest company and association id that lists it, so all levels have the same total.
    """
    levels = {
        "association": "gre_id",
        "company": "cod_catalogo",
        "route": "idrutaestacion",
    }
    route_owners = (
        route_hierarchy(routes, companies, associations)
        .groupBy(col("ruta_hex").alias("idrutaestacion"))
        .agg(F.min(struct("cod_catalogo", "gre_id")).alias("owner"))
        .select("idrutaestacion", "owner.*")
    )
    counts_with_owner = join_null_safe(
        monthly_validations(tx), route_owners, ["idrutaestacion"], "left"
    )
    totals = roll_up(
        counts_with_owner,
        ["month_start"],
        levels,
        F.sum("validaciones").alias("validaciones"),
    )
    return totals.select("month_start", "scope", *levels.values(), "validaciones")


def top_routes_per_company(
    tx: DataFrame, routes: DataFrame, places: int = 3
) -> DataFrame:
    """Return the top `places` routes per company and month, with their `share` of the company's validations."""
    company_routes = (
        filter_not_null(routes, "id_eot_catalogo")
        .select("id_eot_catalogo", "ruta_hex")
        .distinct()
    )
    company_window = Window.partitionBy("id_eot_catalogo", "month_start")
    return (
        monthly_validations(tx)
        .join(company_routes, col("idrutaestacion") == col("ruta_hex"))
        .select(
            "id_eot_catalogo",
            "month_start",
            row_number()
            .over(company_window.orderBy(desc("validaciones"), "ruta_hex"))
            .alias("place"),
            "ruta_hex",
            "validaciones",
            (col("validaciones") / F.sum("validaciones").over(company_window)).alias(
                "share"
            ),
        )
        .filter(col("place") <= places)
    )


def hourly_demand_profile(tx: DataFrame) -> DataFrame:
    """Compute the hourly distribution of validations per route and day type, and flag the peak hour."""
    group_cols = [
        "idrutaestacion",
        day_type(EVENT_TIME).alias("tipo_dia"),
        event_hour().alias("hora"),
    ]
    days_per_type = (
        observed_dates(tx)
        .groupBy(day_type("fecha").alias("tipo_dia"))
        .agg(count("*").alias("days"))
    )
    profile_window = Window.partitionBy("idrutaestacion", "tipo_dia")
    counts = count_validations(timed_validations(tx), group_cols)
    return counts.join(broadcast(days_per_type), "tipo_dia").select(
        *counts.columns,
        (col("validaciones") / col("days")).alias("per_day"),
        (col("validaciones") / F.sum("validaciones").over(profile_window)).alias(
            "share"
        ),
        (
            row_number().over(profile_window.orderBy(desc("validaciones"), "hora")) == 1
        ).alias("is_peak"),
    )


def weekly_validation_change(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute the week-over-week change in daily validations per route, including routes that drop to zero."""
    return (
        daily_validations(filter_before(tx, as_of))
        .withColumn("days_later", explode(lit([0, 7])))
        .groupBy("idrutaestacion", date_add("fecha", "days_later").alias("fecha"))
        .agg(
            F.sum(when(col("days_later") == 0, col("validaciones")).otherwise(0)).alias(
                "validaciones"
            ),
            F.sum(when(col("days_later") == 7, col("validaciones")).otherwise(0)).alias(
                "week_before"
            ),
        )
        .filter(col("fecha") < as_of)
        .withColumn(
            "relative_change",
            try_divide(col("validaciones") - col("week_before"), "week_before"),
        )
    )


def abnormal_route_days(tx: DataFrame, spreads: float = 5) -> DataFrame:
    """Find days on which a route's validation count is an outlier for that month and day type.

    An outlier is more than `spreads` median absolute deviations (MAD) from the median, with the MAD floored
    at 1. Days with data for the network but not for the route are zero-filled so that outages are detected.
    """
    baseline_keys = ["month_start", "tipo_dia"]
    baseline_cols = _month_start("fecha"), day_type("fecha").alias("tipo_dia")
    # Both collect_list results are bounded by the number of days in a month.
    calendar = (
        observed_dates(tx)
        .groupBy(*baseline_cols)
        .agg(collect_list("fecha").alias("dates"))
    )
    counts_by_date = map_from_entries(
        collect_list(struct("fecha", "validaciones"))
    ).alias("counts")
    baseline_window = Window.partitionBy("idrutaestacion", *baseline_keys)
    deviation = F.abs(col("validaciones") - col("usual"))
    return (
        daily_validations(tx)
        .groupBy("idrutaestacion", *baseline_cols)
        .agg(counts_by_date)
        .join(calendar, baseline_keys)
        .withColumn("fecha", explode("dates"))
        .withColumn("validaciones", coalesce(try_element_at("counts", "fecha"), lit(0)))
        .withColumn("usual", median("validaciones").over(baseline_window))
        .withColumn("spread", median(deviation).over(baseline_window))
        .filter(deviation > spreads * greatest("spread", lit(1)))
        .select(
            "idrutaestacion", "fecha", "tipo_dia", "validaciones", "usual", "spread"
        )
    )


def validations_per_device_hour(tx: DataFrame) -> DataFrame:
    """Compute the mean and exact 90th percentile of validations per operating device-hour, by route and month.

    The percentile is derived from a histogram of loads, so no task has to hold all of a route's device-hours.
    """
    route_window = Window.partitionBy("route", "month_start")
    reaches_p90 = (
        F.sum("hours").over(route_window.orderBy("load")) * 10
        >= F.sum("hours").over(route_window) * 9
    )
    total_validations = F.sum(col("load") * col("hours"))
    return (
        with_route_and_hour(device_observations(tx))
        .groupBy("route", "fecha", "hora", "idsam")
        .agg(count_if(is_validation()).alias("load"))
        .groupBy("route", _month_start("fecha"), "load")
        .agg(count("*").alias("hours"))
        .withColumn("covered", reaches_p90)
        .groupBy("route", "month_start")
        .agg(
            F.sum("hours").alias("device_hours"),
            total_validations.alias("validaciones"),
            (total_validations / F.sum("hours")).alias("mean_load"),
            F.min(when(col("covered"), col("load"))).alias("p90_load"),
        )
    )


def fare_totals(tx: DataFrame) -> DataFrame:
    """Sum the exact fares of deduplicated taps by month, operator, product and route, including all products."""
    taps = filter_event_types(tx, [FARE_TAP]).select(*EVENT_COLUMNS).distinct()
    return taps.groupBy(
        _month_start(), "identidad", "idproducto", "idrutaestacion"
    ).agg(
        count("*").alias("taps"),
        count_if(col("montoevento").isNull()).alias("unpriced_taps"),
        F.sum("montoevento").alias("amount"),
    )
