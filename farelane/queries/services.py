"""Queries for the hourly services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.functions.times import DAY
from farelane.jobs import services as jobs
from farelane.plans import services
from farelane.queries.common import CATALOGUED_ROUTES_CTE, RUN_DATE, WITH_EVENTS
from farelane.sources.inputs import Inputs
from farelane.workspace import new_scratch_path

ROUTE_DETAILS_CTE = """
details AS (
    SELECT * EXCLUDE (id_eot_catalogo) REPLACE (coalesce(upper(ruta_hex), 'NONE') AS ruta_hex) FROM catalogo_rutas
)"""


def daily_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yesterday's hourly device activity per route, enriched with route details."""
    target_path = f"{new_scratch_path(spark, 'services')}/servicios_diarios"
    return jobs.publish_daily_services(
        Inputs.from_folder(spark, data_dir), RUN_DATE, target_path
    )


DAILY_SERVICES_SQL = f"""{WITH_EVENTS}, {ROUTE_DETAILS_CTE},
hours AS (SELECT DISTINCT idsam, idrutaestacion, route, fecha, hora FROM e WHERE operating AND yesterday)
SELECT idsam, route AS idrutaestacion, fecha, hora, details.* FROM hours LEFT JOIN details ON ruta_hex = route
"""


def daily_services_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily services for the full history, then reprocess yesterday only."""
    inputs = Inputs.from_folder(spark, data_dir)
    path = new_scratch_path(spark, "service-history")
    jobs.backfill_daily_services(inputs, path)
    jobs.rerun_service_day(inputs, RUN_DATE - DAY, path)
    return jobs.service_history_table(spark, path).read()


DAILY_SERVICES_BACKFILL_SQL = f"""{WITH_EVENTS}, {ROUTE_DETAILS_CTE},
hours AS (
    SELECT fecha AS service_day, idsam, idrutaestacion, route, fecha, hora FROM e WHERE operating AND t IS NOT NULL
    UNION
    SELECT fecha - 1, idsam, idrutaestacion, route, fecha, hora FROM e WHERE operating AND t = fecha
)
SELECT service_day, idsam, route AS idrutaestacion, fecha, hora, details.*
FROM hours LEFT JOIN details ON ruta_hex = route
"""


def daily_services_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yesterday's services using the routes in each company's latest valid workbook."""
    inputs = Inputs.from_folder(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "services")
    catalog_path = f"{scratch_dir}/catalogo_rutas"
    target_path = f"{scratch_dir}/servicios_diarios"
    return jobs.publish_services_from_workbooks(
        inputs, RUN_DATE, catalog_path, target_path
    )


def export_company_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export last month's hourly services to per-company workbooks, and return the file manifest."""
    inputs = Inputs.from_folder(spark, data_dir)
    return jobs.export_company_workbooks(
        inputs, RUN_DATE, new_scratch_path(spark, "company-workbooks")
    )


# Expected rows across all exported company workbooks.
COMPANY_SERVICES_SQL = f"""{WITH_EVENTS}
SELECT DISTINCT route, fecha, hora, idsam, id_eot_catalogo
FROM e LEFT JOIN catalogo_rutas ON coalesce(upper(ruta_hex), 'NONE') = route
WHERE operating AND month_start = '2024-06-01'
"""


def hourly_fleet_by_trunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices and routes per company, trunk, date and hour over the full history."""
    inputs = Inputs.from_folder(spark, data_dir)
    return services.hourly_fleet_by_trunk(inputs.events(), inputs.routes())


HOURLY_FLEET_BY_TRUNK_SQL = f"""{WITH_EVENTS}
SELECT fecha, hora, id_eot_catalogo, identificador_troncal AS troncal,
       count(DISTINCT idsam) AS devices, count(DISTINCT route) AS routes
FROM e LEFT JOIN catalogo_rutas ON coalesce(upper(ruta_hex), 'NONE') = route
WHERE sighting GROUP BY ALL
"""


def hourly_fleet_vs_usual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yesterday's hourly device count per catalogued route with its prior four-week, same-weekday mean."""
    inputs = Inputs.from_folder(spark, data_dir)
    return services.hourly_fleet_vs_usual(inputs.events(), inputs.routes(), RUN_DATE)


HOURLY_FLEET_VS_USUAL_SQL = f"""{WITH_EVENTS}, {CATALOGUED_ROUTES_CTE},
grid AS (SELECT route, CAST(unnest(range(24)) AS INTEGER) AS hora FROM catalogued)
SELECT g.route, g.hora,
       count(DISTINCT idsam) FILTER (fecha = '2024-07-02') AS devices,
       count(DISTINCT (idsam, fecha)) FILTER (fecha IN ('2024-06-04', '2024-06-11', '2024-06-18', '2024-06-25')) / 4
           AS usual,
       devices / nullif(usual, 0) AS ratio
FROM grid g LEFT JOIN (FROM e WHERE sighting) s ON upper(s.idrutaestacion) = g.route AND s.hora = g.hora
GROUP BY g.route, g.hora
"""


def daily_services_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the device-hours that each morning's job missed due to late-arriving events."""
    return services.daily_services_missed(
        Inputs.from_folder(spark, data_dir).received_events()
    )


DAILY_SERVICES_MISSED_SQL = f"""{WITH_EVENTS},
hours AS (
    SELECT fecha, route, idsam, hora, bool_and(coalesce(fecharecepcion > fecha + INTERVAL 30 HOUR, false)) AS missed
    FROM e WHERE sighting GROUP BY ALL
)
SELECT fecha, route, count(*) AS device_hours, count(*) FILTER (missed) AS missed_hours,
       count(DISTINCT idsam) - count(DISTINCT idsam) FILTER (NOT missed) AS missed_devices
FROM hours GROUP BY ALL HAVING bool_or(missed)
"""
