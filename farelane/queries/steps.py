"""Queries that each demonstrate one operator or column function on the full input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit

from farelane.functions import codes, periods, times
from farelane.operators import (
    activity,
    averages,
    columns,
    filters,
    joins,
    ordering,
    staleness,
)
from farelane.operators.lookups import join_null_safe
from farelane.plans.services import with_route_details, get_previous_day_activity
from farelane.plans.validations import daily_validations
from farelane.queries.common import (
    DAY_COUNTS_CTE,
    EVENT_FIELDS,
    EVENT_KEY,
    HIERARCHY_CTE,
    LAST_YEAR,
    MEASURES_CTE,
    REPORT_DAYS,
    RUN_DATE,
    WITH_EVENTS,
    measures_sql,
)
from farelane.queries.regularity import RECOMPUTED_OR_SKIPPED_QUERY, staleness_sql
from farelane.queries.services import DAILY_SERVICES_SQL
from farelane.schemas import EVENT_TIME
from farelane.sources.inputs import Inputs


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs.from_folder(spark, data_dir).events()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each event's device, route and timestamp, aliased to English column names."""
    column_mapping = {
        "idsam": "device",
        "idrutaestacion": "route_code",
        EVENT_TIME: "event_time",
    }
    return columns.project_columns(_read_events(spark, data_dir), column_mapping)


PROJECT_COLUMNS_SQL = """
SELECT idsam AS device, idrutaestacion AS route_code, fechahoraevento AS event_time FROM c_transacciones
"""


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the types that indicate a vehicle is in operation."""
    return filters.filter_event_types(
        _read_events(spark, data_dir), filters.OPERATING_TYPES
    )


FILTER_EVENT_TYPES_SQL = f"{WITH_EVENTS} SELECT {EVENT_FIELDS} FROM e WHERE operating"


def filter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the reported fare products."""
    return filters.filter_products(_read_events(spark, data_dir))


FILTER_PRODUCTS_SQL = (
    f"SELECT {EVENT_FIELDS} FROM c_transacciones WHERE idproducto IN ('4d4f', '4553')"
)


def filter_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the previous day, including those at exactly 00:00:00 on the run date."""
    return filters.filter_previous_day(_read_events(spark, data_dir), RUN_DATE)


FILTER_PREVIOUS_DAY_SQL = f"{WITH_EVENTS} SELECT {EVENT_FIELDS} FROM e WHERE yesterday"


def filter_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the three report days, each ending at exactly 23:59:59 (inclusive)."""
    return filters.filter_calendar_days(_read_events(spark, data_dir), REPORT_DAYS)


FILTER_CALENDAR_DAYS_SQL = f"""{WITH_EVENTS}
SELECT {EVENT_FIELDS} FROM e
WHERE fecha IN ('2024-06-24', '2024-06-29', '2024-06-30') AND CAST(t AS TIME) <= TIME '23:59:59'
"""


def filter_previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the last complete month."""
    return filters.filter_previous_period(
        _read_events(spark, data_dir), "month", RUN_DATE
    )


FILTER_PREVIOUS_PERIOD_SQL = (
    f"{WITH_EVENTS} SELECT {EVENT_FIELDS} FROM e WHERE month_start = '2024-06-01'"
)


def filter_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to Saturdays."""
    return filters.filter_day_type(_read_events(spark, data_dir), "sab")


FILTER_DAY_TYPE_SQL = (
    f"{WITH_EVENTS} SELECT {EVENT_FIELDS} FROM e WHERE tipo_dia = 'sab'"
)


def route_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every route with its trunk, company and association, left-joined to validation counts by route code."""
    inputs = Inputs.from_folder(spark, data_dir)
    counts = activity.count_validations(
        inputs.events(), [col("idrutaestacion").alias("ruta_hex")]
    )
    return join_null_safe(
        joins.route_hierarchy(*inputs.dimensions()), counts, ["ruta_hex"], "left"
    )


_ROUTE_COUNTS_CTE = "counts AS (SELECT idrutaestacion, count(*) AS validaciones FROM e WHERE validation GROUP BY ALL)"

ROUTE_HIERARCHY_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE}, {_ROUTE_COUNTS_CTE}
SELECT hierarchy.*, validaciones FROM hierarchy LEFT JOIN counts ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def enrich_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join all device-hours to the route catalogue on the raw route code."""
    inputs = Inputs.from_folder(spark, data_dir)
    return joins.enrich_activity(
        activity.hourly_activity(filters.operating_events(inputs.events())),
        inputs.routes(),
    )


ENRICH_ACTIVITY_SQL = f"""{WITH_EVENTS}
FROM (SELECT DISTINCT idsam, idrutaestacion, fecha, hora FROM e WHERE operating)
LEFT JOIN catalogo_rutas ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def attach_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join validation counts to the route hierarchy, keeping uncatalogued routes."""
    inputs = Inputs.from_folder(spark, data_dir)
    counts = activity.count_validations(inputs.events(), ["idrutaestacion"])
    return joins.attach_hierarchy(joins.route_hierarchy(*inputs.dimensions()), counts)


ATTACH_HIERARCHY_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE}, {_ROUTE_COUNTS_CTE}
FROM hierarchy RIGHT JOIN counts ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def reconcile_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join validation counts to the route hierarchy, keeping inactive and uncatalogued routes."""
    inputs = Inputs.from_folder(spark, data_dir)
    counts = activity.count_validations(inputs.events(), ["idrutaestacion"])
    return joins.reconcile_routes(joins.route_hierarchy(*inputs.dimensions()), counts)


RECONCILE_ROUTES_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE}, {_ROUTE_COUNTS_CTE}
FROM hierarchy FULL JOIN counts ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def align_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each route's validation counts into one column for each of the three report days."""
    counts = daily_validations(
        filters.filter_calendar_days(_read_events(spark, data_dir), REPORT_DAYS)
    )
    return joins.align_daily_counts(counts, REPORT_DAYS)


ALIGN_DAILY_COUNTS_SQL = f"{WITH_EVENTS}, {DAY_COUNTS_CTE} FROM day_counts"


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (device, route, date, hour) combinations of all operating events."""
    return activity.hourly_activity(
        filters.operating_events(_read_events(spark, data_dir))
    )


HOURLY_ACTIVITY_SQL = f"{WITH_EVENTS} SELECT DISTINCT idsam, idrutaestacion, fecha, hora FROM e WHERE operating"


def count_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validations per route over the full history."""
    return activity.count_validations(_read_events(spark, data_dir), ["idrutaestacion"])


COUNT_VALIDATIONS_SQL = f"{WITH_EVENTS}, {_ROUTE_COUNTS_CTE} FROM counts"


def count_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct operating devices per route over the full history."""
    return activity.count_devices(
        filters.operating_events(_read_events(spark, data_dir)), ["idrutaestacion"]
    )


COUNT_DEVICES_SQL = f"""{WITH_EVENTS}
SELECT idrutaestacion, count(DISTINCT idsam) AS devices FROM e WHERE operating GROUP BY ALL
"""


def count_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days with data per period and day type (the denominators of the nine averages)."""
    return averages.count_observed_days(
        _read_events(spark, data_dir), periods.UNITS, RUN_DATE
    )


COUNT_OBSERVED_DAYS_SQL = f"""{WITH_EVENTS}
SELECT 'anual' AS periodo, tipo_dia, count(DISTINCT fecha) AS observed_days FROM e WHERE year(t) = 2023 GROUP BY ALL
UNION ALL SELECT 'mensual', tipo_dia, count(DISTINCT fecha) FROM e WHERE month_start = '2024-06-01' GROUP BY ALL
UNION ALL SELECT 'semanal', tipo_dia, count(DISTINCT fecha) FROM e WHERE week_start = '2024-06-24' GROUP BY ALL
"""


def operating_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's nine published averages, one per period and day type."""
    return averages.operating_average(
        _read_events(spark, data_dir), periods.UNITS, RUN_DATE
    )


OPERATING_AVERAGE_SQL = f"{WITH_EVENTS}, {MEASURES_CTE} SELECT idrutaestacion, periodo, tipo_dia, promedio FROM measures"


def stack_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union last week's published averages and daily means, labelled by `metric`."""
    events = _read_events(spark, data_dir)
    return averages.union_measures(
        averages.operating_average(events, ["week"], RUN_DATE, metric).withColumn(
            "metric", lit(metric)
        )
        for metric in ("published", "daily_mean")
    )


STACK_MEASURES_SQL = f"""{WITH_EVENTS}, {MEASURES_CTE}
SELECT idrutaestacion, periodo, tipo_dia,
       unnest([promedio, device_days / observed_days]) AS promedio, unnest(['published', 'daily_mean']) AS metric
FROM measures WHERE periodo = 'semanal'
"""


def _compute_last_week_averages(events: DataFrame) -> DataFrame:
    """Compute the averages as of a refresh one week before the run date."""
    as_of_date = RUN_DATE - times.WEEK
    return staleness.merge_refreshed(
        None,
        averages.operating_average(events, periods.UNITS, as_of_date),
        periods.UNITS,
        as_of_date,
    )


def stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stale periods using both the stored refresh dates and those of the week-old averages."""
    inputs = Inputs.from_folder(spark, data_dir)
    states = {
        "stamps": inputs.refresh_stamps(),
        "averages": _compute_last_week_averages(inputs.events()),
    }
    return averages.union_measures(
        staleness.stale_periods(state, RUN_DATE).withColumn("judged_by", lit(name))
        for name, state in states.items()
        if state is not None
    )


_LAST_WEEK_MEASURES_CTE = measures_sql(
    LAST_YEAR,
    ("mensual", "2024-05-01", "2024-05-31"),
    ("semanal", "2024-06-17", "2024-06-23"),
)

STALE_PERIODS_SQL = f"""{WITH_EVENTS}, {_LAST_WEEK_MEASURES_CTE}, {staleness_sql("2024-01-01", "2024-07-01", "2024-07-01")}
SELECT *, 'stamps' AS judged_by FROM staleness
UNION ALL
SELECT periodo, periodo <> 'anual' OR periodo NOT IN (SELECT periodo FROM measures), 'averages' FROM staleness
"""


def recompute_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the averages that were stale a week before the run date, with placeholder rows for the rest."""
    inputs = Inputs.from_folder(spark, data_dir)
    return staleness.recompute_stale(
        inputs.events(), inputs.refresh_stamps(), RUN_DATE - times.WEEK
    )


RECOMPUTE_STALE_SQL = f"""{WITH_EVENTS}, {_LAST_WEEK_MEASURES_CTE},
{staleness_sql("2024-01-01", "2024-06-01", "2024-06-24")} {RECOMPUTED_OR_SKIPPED_QUERY}"""


def merge_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the monthly and weekly rows of the week-old averages with recomputed ones."""
    events = _read_events(spark, data_dir)
    stale_units = ["month", "week"]
    recomputed_df = averages.operating_average(events, stale_units, RUN_DATE)
    return staleness.merge_refreshed(
        _compute_last_week_averages(events), recomputed_df, stale_units, RUN_DATE
    )


MERGE_REFRESHED_SQL = f"""{WITH_EVENTS}, {MEASURES_CTE}
SELECT idrutaestacion, periodo, tipo_dia, promedio,
       CASE periodo WHEN 'anual' THEN DATE '2024-06-26' ELSE DATE '2024-07-03' END AS fecha_calculo
FROM measures
"""


def sort_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort yesterday's device-hours by company name."""
    inputs = Inputs.from_folder(spark, data_dir)
    enriched_df = with_route_details(
        get_previous_day_activity(inputs.events(), RUN_DATE), inputs.routes()
    )
    return ordering.sort_by_company(
        enriched_df.select("eot", "idsam", "idrutaestacion", "fecha", "hora")
    )


SORT_BY_COMPANY_SQL = f"""
SELECT eot, idsam, idrutaestacion, fecha, hora FROM ({DAILY_SERVICES_SQL}) ORDER BY eot NULLS LAST
"""


def sort_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the reconciled routes by catalogue route code, falling back to the event route code."""
    return ordering.sort_by_route(reconcile_routes(spark, data_dir))


SORT_BY_ROUTE_SQL = f"FROM ({RECONCILE_ROUTES_SQL}) ORDER BY coalesce(ruta_hex, idrutaestacion) NULLS LAST"


def event_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's composite key alongside its three source columns."""
    key_columns = "idsam", "consecutivoevento", "serialmediopago"
    return _read_events(spark, data_dir).select(
        *key_columns, codes.event_key(*key_columns).alias("evento")
    )


EVENT_KEY_SQL = f"SELECT idsam, consecutivoevento, serialmediopago, {EVENT_KEY} AS evento FROM c_transacciones"


def _count_events_by(
    spark: SparkSession, data_dir: str, **group_exprs: Column
) -> DataFrame:
    group_columns = (expr.alias(name) for name, expr in group_exprs.items())
    return (
        _read_events(spark, data_dir)
        .groupBy(*group_columns)
        .agg(count("*").alias("events"))
    )


def normalize_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per raw route code, alongside its normalized form."""
    return _count_events_by(
        spark,
        data_dir,
        idrutaestacion=col("idrutaestacion"),
        route=codes.normalize_route(),
    )


NORMALIZE_ROUTE_SQL = f"{WITH_EVENTS} SELECT idrutaestacion, route, count(*) AS events FROM e GROUP BY ALL"


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per date."""
    return _count_events_by(spark, data_dir, fecha=times.event_date())


EVENT_DATE_SQL = f"{WITH_EVENTS} SELECT fecha, count(*) AS events FROM e GROUP BY ALL"


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour of day."""
    return _count_events_by(spark, data_dir, hora=times.event_hour())


EVENT_HOUR_SQL = f"{WITH_EVENTS} SELECT hora, count(*) AS events FROM e GROUP BY ALL"


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day of week, alongside its day type."""
    weekday = periods.day_of_week(EVENT_TIME)
    day_type = periods.day_type(EVENT_TIME)
    return _count_events_by(spark, data_dir, dia_semana=weekday, tipo_dia=day_type)


DAY_OF_WEEK_SQL = f"""{WITH_EVENTS}
SELECT CAST(isodow(t) % 7 AS INTEGER) AS dia_semana, tipo_dia, count(*) AS events FROM e GROUP BY ALL
"""


def period_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per week, splitting weeks that span a month boundary."""
    period_starts = {
        f"{unit}_start": periods.period_start(EVENT_TIME, unit)
        for unit in periods.UNITS
    }
    return _count_events_by(spark, data_dir, **period_starts)


PERIOD_START_SQL = f"""{WITH_EVENTS}
SELECT make_date(year(t), 1, 1) AS year_start, month_start, week_start, count(*) AS events FROM e GROUP BY ALL
"""


def previous_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds of the previous day, week, month and year for each distinct event date."""
    bounds = (
        periods.previous_period("fecha", unit).withField("unit", lit(unit))
        for unit in ("day", *periods.UNITS)
    )
    return activity.observed_dates(_read_events(spark, data_dir)).select(
        "fecha", inline(array(*bounds))
    )


PREVIOUS_PERIOD_SQL = f"""{WITH_EVENTS}
SELECT fecha, CAST(date_trunc(unit, date_trunc(unit, fecha) - INTERVAL 1 DAY) AS DATE) AS lo,
       CAST(date_trunc(unit, fecha) AS DATE) AS hi, unit
FROM (SELECT DISTINCT fecha, unnest(['day', 'week', 'month', 'year']) AS unit FROM e WHERE t IS NOT NULL)
"""
