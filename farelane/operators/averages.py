"""Operating averages per route, period and day type.

A *cell* is a (period, day type) pair, where the period is last year, last month or last week. Periods
overlap, so an event can belong to several cells. Distinct counts are not additive, so no cell can be
derived from another.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    when,
)

from farelane.functions.periods import PERIOD_LABELS, day_type, previous_period_bounds
from farelane.operators.activity import (
    count_devices,
    daily_activity,
    event_date_column,
    observed_dates,
)
from farelane.operators.filters import (
    filter_not_null,
    filter_previous_period,
    operating_events,
)

CELL_KEYS = ["periodo", "tipo_dia"]
ROUTE_CELL_KEYS = ["idrutaestacion", *CELL_KEYS]


def truncated_average(
    devices_col: str = "devices", days_col: str = "observed_days"
) -> Column:
    """Return the published average: a period's distinct devices divided by its days, using integer division."""
    return call_function("div", col(devices_col), col(days_col))


def assign_cells(df: DataFrame, units: Sequence[str], as_of: dt.date) -> DataFrame:
    """Explode each row into one row per cell containing its `fecha`, adding `periodo` and `tipo_dia`."""
    fecha = col("fecha")
    bounds = {
        PERIOD_LABELS[unit]: previous_period_bounds(as_of, unit) for unit in units
    }
    labels = [
        when((fecha >= start) & (fecha < end), label)
        for label, (start, end) in bounds.items()
    ]
    periodo = explode(array(*labels).cast("array<string>")).alias("periodo")
    return filter_not_null(
        df.select("*", periodo, day_type(fecha).alias("tipo_dia")), "periodo"
    )


def cell_events(tx: DataFrame, units: Sequence[str], as_of: dt.date) -> DataFrame:
    """Return the device, route and date of each operating event, once per cell it belongs to."""
    events = operating_events(filter_previous_period(tx, units, as_of))
    return assign_cells(
        events.select("idsam", "idrutaestacion", event_date_column(events)),
        units,
        as_of,
    )


def count_observed_days(
    tx: DataFrame, units: Sequence[str], as_of: dt.date
) -> DataFrame:
    """Count each cell's dates with an event of any type on any route, as the denominator `observed_days`."""
    dates = observed_dates(filter_previous_period(tx, units, as_of))
    return (
        assign_cells(dates, units, as_of)
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("observed_days"))
    )


def with_observed_days(
    measures: DataFrame, tx: DataFrame, units: Sequence[str], as_of: dt.date
) -> DataFrame:
    """Add `observed_days` to per-cell measures, using a broadcast join since there are at most nine cells."""
    day_counts = broadcast(count_observed_days(tx, units, as_of))
    return measures.join(day_counts, CELL_KEYS).select(
        *measures.columns, "observed_days"
    )


def count_device_days(tx: DataFrame, units: Sequence[str], as_of: dt.date) -> DataFrame:
    """Count distinct `devices`, distinct `device_days` and `observed_days` per route and cell."""
    activity = daily_activity(
        operating_events(filter_previous_period(tx, units, as_of))
    )
    counts = (
        assign_cells(activity, units, as_of)
        .groupBy(*ROUTE_CELL_KEYS)
        .agg(
            count_distinct("idsam").alias("devices"),
            count("idsam").alias("device_days"),
        )
    )
    return with_observed_days(counts, tx, units, as_of)


def operating_average(
    tx: DataFrame, units: Sequence[str], as_of: dt.date, metric: str = "published"
) -> DataFrame:
    """Compute `promedio` for each route and cell with operating events.

    The `published` metric divides the distinct devices of the whole cell by its days and truncates,
    so ten devices that ran on all five weekdays give 2. The `daily_mean` metric gives 10.0.
    """
    if metric == "published":
        device_counts = count_devices(cell_events(tx, units, as_of), ROUTE_CELL_KEYS)
        counts = with_observed_days(device_counts, tx, units, as_of)
        average = truncated_average()
    elif metric == "daily_mean":
        counts = count_device_days(tx, units, as_of)
        average = col("device_days") / col("observed_days")
    else:
        raise ValueError(f"Unknown metric {metric!r}: use published or daily_mean")
    return counts.select(*ROUTE_CELL_KEYS, average.alias("promedio"))


def union_measures(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames of labelled measures by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
