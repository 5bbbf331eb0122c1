"""Operating averages: device counts per route, by period and day type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lit,
    sequence,
    size,
    when,
)

from farelane.functions.periods import (
    DAY_TYPES,
    PERIOD_LABELS,
    UNITS,
    day_type,
    explode_periods,
    period_start,
    shift_period,
)
from farelane.functions.times import event_date, midnight
from farelane.operators.activity import (
    count_devices,
    daily_activity,
    event_date_column,
    observed_dates,
)
from farelane.operators.averages import (
    CELL_KEYS,
    ROUTE_CELL_KEYS,
    assign_cells,
    cell_events,
    count_device_days,
    operating_average,
    truncated_average,
    with_observed_days,
)
from farelane.operators.filters import (
    OPERATING_TYPES,
    device_observations,
    filter_before,
    filter_not_null,
    filter_previous_period,
    operating_events,
)
from farelane.operators.joins import attach_hierarchy, route_hierarchy
from farelane.operators.lookups import join_lookup
from farelane.operators.rollups import roll_up
from farelane.schemas import ARRIVAL_TIME, EVENT_TIME

_PERIOD_GROUP_KEYS = ["periodo", "period_start", "tipo_dia"]
_WEEK_GROUP_KEYS = ["week_start", "tipo_dia"]


def join_route_hierarchy(
    metrics_df: DataFrame,
    routes: DataFrame,
    companies: DataFrame,
    associations: DataFrame,
) -> DataFrame:
    """Enrich per-route metrics with their association, company and trunk names."""
    hierarchy_df = route_hierarchy(routes, companies, associations)
    return attach_hierarchy(
        hierarchy_df.select("gre_nombre", "eot", "troncal", "ruta_hex"), metrics_df
    )


def regularity_report(
    tx: DataFrame,
    routes: DataFrame,
    companies: DataFrame,
    associations: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Return each route's nine averages (three periods by three day types) with its hierarchy and the run date."""
    report_df = join_route_hierarchy(
        operating_average(tx, UNITS, as_of), routes, companies, associations
    )
    return report_df.withColumn("fecha_calculo", lit(as_of))


def regularity_without_holidays(
    tx: DataFrame, holidays: DataFrame, as_of: dt.date
) -> DataFrame:
    """Compute each route's operating averages, treating every `fecha` in `holidays` as a Sunday.

    Returns `promedio` with its `devices` and `observed_days`, and how many of those days are `holidays`.
    """
    events_df = filter_previous_period(tx, UNITS, as_of)
    # Both broadcasts are small: holidays are limited to the three periods, and day counts to nine cells.
    holidays_df = filter_previous_period(
        holidays.select("fecha"), UNITS, as_of
    ).distinct()
    holidays_df = holidays_df.withColumn("holiday", lit(True))

    def assign_adjusted_cells(df: DataFrame) -> DataFrame:
        cells_df = assign_cells(
            df.join(broadcast(holidays_df), "fecha", "left"), UNITS, as_of
        )
        return cells_df.withColumn(
            "tipo_dia", when(col("holiday"), "dom").otherwise(col("tipo_dia"))
        )

    day_counts = assign_adjusted_cells(observed_dates(events_df)).groupBy(*CELL_KEYS)
    day_counts = day_counts.agg(
        count("*").alias("observed_days"), count("holiday").alias("holidays")
    )
    activity_df = assign_adjusted_cells(
        operating_events(events_df).select(
            "idsam", "idrutaestacion", event_date_column(events_df)
        )
    )
    metrics_df = count_devices(activity_df, ROUTE_CELL_KEYS).join(
        broadcast(day_counts), CELL_KEYS
    )
    return metrics_df.select(
        *ROUTE_CELL_KEYS,
        "devices",
        "observed_days",
        "holidays",
        truncated_average().alias("promedio"),
    )


def daily_mean_devices(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the arithmetic mean of devices per day, the published average and the counts used for both."""
    return count_device_days(tx, UNITS, as_of).withColumns(
        {
            "promedio": truncated_average(),
            "daily_mean": col("device_days") / col("observed_days"),
        }
    )


def regularity_wide(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Pivot the nine averages to one row per route, with null where the route did not operate."""
    pivot_key = concat_ws("_", *CELL_KEYS)
    pivot_values = [
        f"{periodo}_{tipo_dia}"
        for periodo in PERIOD_LABELS.values()
        for tipo_dia in DAY_TYPES
    ]
    agg_exprs = (
        F.max(when(pivot_key == name, col("promedio"))).alias(f"promedio_{name}")
        for name in pivot_values
    )
    return operating_average(tx, UNITS, as_of).groupBy("idrutaestacion").agg(*agg_exprs)


def _explode_periods(df: DataFrame) -> DataFrame:
    return df.select("*", explode_periods("fecha"), day_type("fecha").alias("tipo_dia"))


def observed_days(tx: DataFrame) -> DataFrame:
    """Count observed, operating and calendar days per day type for every year, month and week.

    `observed_days` is the denominator of the operating average.
    """
    dates_df = (
        filter_not_null(tx, EVENT_TIME)
        .groupBy(event_date().alias("fecha"))
        .agg(bool_or(col("tipoevento").isin(*OPERATING_TYPES)).alias("operating"))
    )
    all_dates = sequence("period_start", date_sub("period_end", 1))
    return (
        _explode_periods(dates_df)
        .groupBy(*_PERIOD_GROUP_KEYS, "period_end")
        .agg(
            count("*").alias("observed_days"),
            count_if("operating").alias("operating_days"),
        )
        .withColumn(
            "calendar_days",
            size(
                F.filter(all_dates, lambda day: day_type(day) == col("tipo_dia"))
            ).cast("bigint"),
        )
        .drop("period_end")
    )


def regularity_history(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute the averages for every year, month and week that was complete on `as_of`."""
    history_df = filter_before(tx, as_of)
    is_complete = col("period_end") <= as_of
    activity_df = daily_activity(operating_events(history_df))
    devices_df = count_devices(
        _explode_periods(activity_df).filter(is_complete),
        [*_PERIOD_GROUP_KEYS, "idrutaestacion"],
    )
    days_df = (
        _explode_periods(observed_dates(history_df))
        .groupBy(*_PERIOD_GROUP_KEYS)
        .agg(count("*").alias("observed_days"))
    )
    return devices_df.join(days_df, _PERIOD_GROUP_KEYS).withColumn(
        "promedio", truncated_average()
    )


def _with_week_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"week_start": period_start("fecha", "week"), "tipo_dia": day_type("fecha")}
    )


def daily_presence(tx: DataFrame) -> DataFrame:
    """Reduce events to the input the averages need: distinct `operating` route-device pairs per `fecha`.

    Non-operating events collapse to one row per date, since they only affect the denominator.
    """
    is_operating = coalesce(col("tipoevento").isin(*OPERATING_TYPES), lit(False))
    id_cols = (
        when(is_operating, col(col_name)).alias(col_name)
        for col_name in ("idrutaestacion", "idsam")
    )
    events_df = filter_not_null(tx, EVENT_TIME)
    return events_df.select(
        event_date().alias("fecha"), is_operating.alias("operating"), *id_cols
    ).distinct()


def weekly_regularity(presence_df: DataFrame) -> DataFrame:
    """Compute the averages for every week, including incomplete ones, from the output of `daily_presence`."""
    weeks_df = _with_week_columns(presence_df)
    days_df = weeks_df.groupBy(*_WEEK_GROUP_KEYS).agg(
        count_distinct("fecha").alias("observed_days")
    )
    devices_df = count_devices(
        weeks_df.filter("operating"), [*_WEEK_GROUP_KEYS, "idrutaestacion"]
    )
    return devices_df.join(days_df, _WEEK_GROUP_KEYS).withColumn(
        "promedio", truncated_average()
    )


def regularity_restatement(received: DataFrame) -> DataFrame:
    """Return the weekly metrics that changed because events arrived after their week had closed."""
    week_cutoff = midnight(shift_period("fecha", "week", 1))
    events_df = _with_week_columns(
        filter_not_null(received, EVENT_TIME).withColumn("fecha", event_date())
    )
    any_on_time = bool_or(coalesce(col(ARRIVAL_TIME) < week_cutoff, lit(True))).alias(
        "on_time"
    )
    days_df = (
        _with_week_columns(events_df.groupBy("fecha").agg(any_on_time))
        .groupBy(*_WEEK_GROUP_KEYS)
        .agg(count_if("on_time").alias("closing_days"), count("*").alias("final_days"))
    )
    has_id = col("idsam").isNotNull().cast("int")
    devices_df = (
        operating_events(events_df)
        .groupBy(*_WEEK_GROUP_KEYS, "idrutaestacion", "idsam")
        .agg(any_on_time)
        .groupBy(*_WEEK_GROUP_KEYS, "idrutaestacion")
        .agg(
            F.sum(when(col("on_time"), has_id)).alias("closing_devices"),
            F.sum(has_id).alias("final_devices"),
        )
    )
    closing_average = when(
        col("closing_days") > 0, truncated_average("closing_devices", "closing_days")
    )
    metrics_df = devices_df.join(days_df, _WEEK_GROUP_KEYS).select(
        *devices_df.columns,
        closing_average.alias("closing_promedio"),
        truncated_average("final_devices", "final_days").alias("final_promedio"),
    )
    same_device_count = col("closing_devices").eqNullSafe(col("final_devices"))
    return metrics_df.filter(
        ~(same_device_count & col("closing_promedio").eqNullSafe(col("final_promedio")))
    )


def regularity_rollup(
    tx: DataFrame,
    routes: DataFrame,
    companies: DataFrame,
    associations: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Roll up device counts and averages to company trunk, company, association and network level.

    A device is counted once per group, even if it served several of the group's routes.
    """
    levels = {"association": "gre_id", "company": "cod_catalogo", "trunk": "troncal"}
    hierarchy_df = (
        route_hierarchy(routes, companies, associations)
        .select("ruta_hex", *levels.values())
        .distinct()
    )
    devices_df = (
        filter_not_null(cell_events(tx, UNITS, as_of), "idsam")
        .select(*ROUTE_CELL_KEYS, "idsam")
        .distinct()
    )
    enriched_df = join_lookup(
        devices_df, hierarchy_df, {"idrutaestacion": "ruta_hex"}, "inner"
    )
    rollup_df = roll_up(
        enriched_df, CELL_KEYS, levels, count_distinct("idsam").alias("devices")
    )
    return with_observed_days(rollup_df, tx, UNITS, as_of).select(
        "scope",
        *levels.values(),
        *CELL_KEYS,
        "devices",
        truncated_average().alias("promedio"),
    )


def regularity_shortfall(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Return routes with fewer devices per day last week than last month, ranked within each day type."""
    units = ("week", "month")

    def count_per_unit(suffix: str) -> list[Column]:
        return [
            count_if(col("periodo") == PERIOD_LABELS[unit]).alias(f"{unit}_{suffix}")
            for unit in units
        ]

    events_df = filter_previous_period(tx, units, as_of)
    activity_df = assign_cells(
        daily_activity(device_observations(events_df)), units, as_of
    )
    days_df = (
        assign_cells(observed_dates(events_df), units, as_of)
        .groupBy("tipo_dia")
        .agg(*count_per_unit("days"))
    )
    # All routes of a day type share both denominators, so the integer `deficit` ranks them without rounding error.
    deficit = col("month_device_days") * col("week_days") - col(
        "week_device_days"
    ) * col("month_days")
    shortfall_df = (
        activity_df.groupBy("idrutaestacion", "tipo_dia")
        .agg(*count_per_unit("device_days"))
        .join(broadcast(days_df), "tipo_dia")
        .withColumn("deficit", deficit)
        .filter(col("deficit") > 0)
    )
    rank_window = Window.partitionBy("tipo_dia").orderBy(desc("deficit"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks_df = (
        shortfall_df.groupBy("tipo_dia", "deficit")
        .count()
        .withColumn("shortfall_rank", rank.cast("int"))
    )
    return shortfall_df.join(ranks_df, ["tipo_dia", "deficit"]).select(
        "idrutaestacion",
        "tipo_dia",
        *(
            (col(f"{unit}_device_days") / col(f"{unit}_days")).alias(f"{unit}_mean")
            for unit in units
        ),
        "shortfall_rank",
    )
