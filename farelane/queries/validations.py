"""Queries on validations and fares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farelane.jobs import validations as jobs
from farelane.operators.filters import split_by_dates
from farelane.operators.ordering import sort_by_route
from farelane.plans import validations
from farelane.queries.common import (
    DAY_COUNTS_CTE,
    EVENT_FIELDS,
    HIERARCHY_CTE,
    REPORT_DAYS,
    RUN_DATE,
    WITH_EVENTS,
)
from farelane.schemas import ARRIVAL_TIME
from farelane.sources.inputs import Inputs
from farelane.sources.tables import read_source
from farelane.workspace import new_scratch_path


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the workbook of validations per route for the three report days and return its rows."""
    path = f"{new_scratch_path(spark, 'validation-report')}/validaciones.xlsx"
    return sort_by_route(
        jobs.export_validation_report(
            Inputs.from_folder(spark, data_dir), REPORT_DAYS, path
        ).rows
    )


VALIDATION_REPORT_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE}, {DAY_COUNTS_CTE}
SELECT gre_nombre, eot, ruta_hex, day_counts.*
FROM hierarchy FULL JOIN day_counts ON ruta_hex IS NOT DISTINCT FROM idrutaestacion
"""


def upsert_daily_validations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily validations per route in three incremental loads, replaying the second to check idempotency."""
    events_df = Inputs.from_folder(spark, data_dir).received_events()
    path = new_scratch_path(spark, "daily-validations")
    loads = split_by_dates(
        events_df, ARRIVAL_TIME, [dt.date(2024, 6, 24), dt.date(2024, 7, 1)]
    )
    for load_no in (1, 2, 2, 3):
        jobs.upsert_daily_validations(loads[load_no - 1], load_no, path)
    return read_source(spark, path).drop("month_start")


UPSERT_DAILY_VALIDATIONS_SQL = f"""{WITH_EVENTS}
SELECT fecha, idrutaestacion, count(*) AS validaciones, min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT *, CASE WHEN fecharecepcion >= '2024-07-01' THEN 3 WHEN fecharecepcion >= '2024-06-24' THEN 2 ELSE 1 END
          AS load_no FROM e)
WHERE reported GROUP BY ALL
"""


def validation_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot last month's validations to one row per route, with one column per day and a total."""
    return validations.validation_month_matrix(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


_JUNE_COLUMNS = ", ".join(
    f"nullif(count(*) FILTER (day(t) = {day}), 0) AS validaciones_202406{day:02d}"
    for day in range(1, 31)
)
VALIDATION_MONTH_MATRIX_SQL = f"""{WITH_EVENTS}
SELECT idrutaestacion, {_JUNE_COLUMNS}, count(*) AS total
FROM e WHERE reported AND month_start = '2024-06-01' GROUP BY ALL
"""


def validation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly validations by route, company, association and network without double counting."""
    inputs = Inputs.from_folder(spark, data_dir)
    return validations.validation_rollup(inputs.events(), *inputs.dimensions())


VALIDATION_ROLLUP_SQL = f"""{WITH_EVENTS}, {HIERARCHY_CTE},
owners AS (FROM hierarchy QUALIFY row_number() OVER (PARTITION BY ruta_hex ORDER BY cod_catalogo, gre_id) = 1),
owned AS (
    SELECT month_start, gre_id, cod_catalogo, idrutaestacion
    FROM e LEFT JOIN owners ON ruta_hex IS NOT DISTINCT FROM idrutaestacion WHERE validation AND t IS NOT NULL
)
SELECT month_start, 'route' AS scope, gre_id, cod_catalogo, idrutaestacion, count(*) AS validaciones
FROM owned GROUP BY ALL
UNION ALL SELECT month_start, 'company', gre_id, cod_catalogo, NULL, count(*) FROM owned GROUP BY ALL
UNION ALL SELECT month_start, 'association', gre_id, NULL, NULL, count(*) FROM owned GROUP BY ALL
UNION ALL SELECT month_start, 'network', NULL, NULL, NULL, count(*) FROM owned GROUP BY ALL
"""


def top_routes_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three routes per month, with their share of its validations."""
    inputs = Inputs.from_folder(spark, data_dir)
    return validations.top_routes_per_company(inputs.events(), inputs.routes())


TOP_ROUTES_PER_COMPANY_SQL = f"""{WITH_EVENTS},
counts AS (
    SELECT id_eot_catalogo, month_start, ruta_hex, count(*) AS validaciones
    FROM e JOIN (SELECT DISTINCT id_eot_catalogo, ruta_hex FROM catalogo_rutas) ON ruta_hex = idrutaestacion
    WHERE validation AND t IS NOT NULL AND id_eot_catalogo IS NOT NULL GROUP BY ALL
)
SELECT id_eot_catalogo, month_start,
       CAST(row_number() OVER (w ORDER BY validaciones DESC, ruta_hex) AS INTEGER) AS place,
       ruta_hex, validaciones, validaciones / sum(validaciones) OVER w AS share
FROM counts WINDOW w AS (PARTITION BY id_eot_catalogo, month_start) QUALIFY place <= 3
"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly distribution of validations per route and day type."""
    return validations.hourly_demand_profile(
        Inputs.from_folder(spark, data_dir).events()
    )


HOURLY_DEMAND_PROFILE_SQL = f"""{WITH_EVENTS},
counts AS (
    SELECT idrutaestacion, tipo_dia, hora, count(*) AS validaciones
    FROM e WHERE validation AND t IS NOT NULL GROUP BY ALL
)
SELECT *, validaciones / (SELECT count(DISTINCT fecha) FROM e WHERE e.tipo_dia = counts.tipo_dia) AS per_day,
       validaciones / sum(validaciones) OVER w AS share,
       hora = first_value(hora) OVER (w ORDER BY validaciones DESC, hora) AS is_peak
FROM counts WINDOW w AS (PARTITION BY idrutaestacion, tipo_dia)
"""


def weekly_validation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in each route's daily validations."""
    return validations.weekly_validation_change(
        Inputs.from_folder(spark, data_dir).events(), RUN_DATE
    )


_DAILY_COUNTS_CTE = "daily AS (SELECT idrutaestacion, fecha, count(*) AS n FROM e WHERE reported GROUP BY ALL)"

WEEKLY_VALIDATION_CHANGE_SQL = f"""{WITH_EVENTS}, {_DAILY_COUNTS_CTE}
SELECT coalesce(a.idrutaestacion, b.idrutaestacion) AS idrutaestacion, coalesce(a.fecha, b.fecha + 7) AS fecha,
       coalesce(a.n, 0) AS validaciones, coalesce(b.n, 0) AS week_before, (validaciones - b.n) / b.n AS relative_change
FROM daily a FULL JOIN daily b ON a.idrutaestacion IS NOT DISTINCT FROM b.idrutaestacion AND a.fecha = b.fecha + 7
WHERE coalesce(a.fecha, b.fecha + 7) < '2024-07-03'
"""


def abnormal_route_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier days, when a route's validations were far from its median for that month and day type."""
    return validations.abnormal_route_days(Inputs.from_folder(spark, data_dir).events())


ABNORMAL_ROUTE_DAYS_SQL = f"""{WITH_EVENTS}, {_DAILY_COUNTS_CTE},
series AS (
    SELECT g.idrutaestacion, d.fecha, tipo_dia, coalesce(n, 0) AS validaciones, month_start,
           median(coalesce(n, 0)) OVER (PARTITION BY g.idrutaestacion, month_start, tipo_dia) AS usual
    FROM (SELECT DISTINCT idrutaestacion, month_start, tipo_dia FROM e WHERE reported) g
    JOIN (SELECT DISTINCT fecha, month_start, tipo_dia FROM e) d USING (month_start, tipo_dia)
    LEFT JOIN daily ON daily.fecha = d.fecha AND daily.idrutaestacion IS NOT DISTINCT FROM g.idrutaestacion
)
SELECT * EXCLUDE (month_start),
       median(abs(validaciones - usual)) OVER (PARTITION BY idrutaestacion, month_start, tipo_dia) AS spread
FROM series QUALIFY abs(validaciones - usual) > 5 * greatest(spread, 1)
"""


def validations_per_device_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validations per operating device-hour for each route and month."""
    return validations.validations_per_device_hour(
        Inputs.from_folder(spark, data_dir).events()
    )


VALIDATIONS_PER_DEVICE_HOUR_SQL = f"""{WITH_EVENTS}
SELECT route, month_start, count(*) AS device_hours, CAST(sum(n) AS BIGINT) AS validaciones, avg(n) AS mean_load,
       list_sort(list(n))[(9 * count(*) + 9) // 10] AS p90_load
FROM (SELECT route, month_start, fecha, hora, idsam, count(*) FILTER (validation) AS n
      FROM e WHERE sighting GROUP BY ALL)
GROUP BY ALL
"""


def fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the fares of deduplicated taps by month, ticketing operator, product and route."""
    return validations.fare_totals(Inputs.from_folder(spark, data_dir).events())


FARE_TOTALS_SQL = f"""{WITH_EVENTS}
SELECT month_start, identidad, idproducto, idrutaestacion,
       count(*) AS taps, count(*) - count(montoevento) AS unpriced_taps,
       CAST(sum(montoevento) AS DECIMAL(28, 2)) AS amount
FROM (SELECT DISTINCT month_start, {EVENT_FIELDS} FROM e WHERE tipoevento = 4) GROUP BY ALL
"""
