"""Fleet queries for routes and companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import fleet
from farelane.queries.common import CATALOGUED_ROUTES_CTE, RUN_DATE, WITH_EVENTS
from farelane.sources.inputs import Inputs


def rolling_route_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct devices per route for each day and over rolling 7- and 28-day windows."""
    return fleet.rolling_route_fleet(Inputs.from_folder(spark, data_dir).events())


ROLLING_ROUTE_FLEET_SQL = f"""{WITH_EVENTS},
served AS (SELECT DISTINCT idrutaestacion, fecha, idsam FROM e WHERE sighting)
SELECT d.idrutaestacion, d.fecha,
       count(DISTINCT idsam) FILTER (s.fecha = d.fecha) AS devices_1d,
       count(DISTINCT idsam) FILTER (s.fecha > d.fecha - 7) AS devices_7d,
       count(DISTINCT idsam) AS devices_28d
FROM (SELECT DISTINCT idrutaestacion, fecha FROM served) d
JOIN served s ON s.idrutaestacion IS NOT DISTINCT FROM d.idrutaestacion AND s.fecha BETWEEN d.fecha - 27 AND d.fecha
GROUP BY ALL
"""


def fleet_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices that each route retained, gained and lost month over month."""
    return fleet.fleet_turnover(Inputs.from_folder(spark, data_dir).events(), RUN_DATE)


FLEET_TURNOVER_SQL = f"""{WITH_EVENTS},
a AS (SELECT DISTINCT idrutaestacion, month_start, idsam FROM e WHERE sighting),
b AS (SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM a)
SELECT coalesce(a.idrutaestacion, b.idrutaestacion) AS idrutaestacion,
       coalesce(a.month_start, b.month_start) AS month_start,
       count(a.idsam) AS devices, count(*) FILTER (a.idsam = b.idsam) AS kept,
       count(*) FILTER (b.idsam IS NULL) AS gained, count(*) FILTER (a.idsam IS NULL) AS lost
FROM a FULL JOIN b
    ON a.idrutaestacion IS NOT DISTINCT FROM b.idrutaestacion AND a.month_start = b.month_start AND a.idsam = b.idsam
WHERE coalesce(a.month_start, b.month_start) < '2024-07-01' GROUP BY 1, 2
"""


def device_service_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's streaks of consecutive operating days and the number of idle days before each."""
    return fleet.device_service_streaks(Inputs.from_folder(spark, data_dir).events())


DEVICE_SERVICE_STREAKS_SQL = f"""{WITH_EVENTS},
days AS (SELECT DISTINCT idsam, fecha FROM e WHERE sighting),
firsts AS (FROM days EXCEPT SELECT idsam, fecha + 1 FROM days),
lasts AS (FROM days EXCEPT SELECT idsam, fecha - 1 FROM days)
SELECT f.idsam, f.fecha AS first_date, l.fecha AS last_date, CAST(l.fecha - f.fecha + 1 AS INTEGER) AS active_days,
       CAST(f.fecha - lag(l.fecha) OVER (PARTITION BY f.idsam ORDER BY f.fecha) - 1 AS INTEGER) AS idle_days_before
FROM firsts f ASOF JOIN lasts l ON l.idsam = f.idsam AND f.fecha <= l.fecha
"""


def devices_across_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per company pair, the devices that served both on the same day and so are double-counted."""
    inputs = Inputs.from_folder(spark, data_dir)
    return fleet.devices_across_companies(inputs.events(), inputs.routes())


DEVICES_ACROSS_COMPANIES_SQL = f"""{WITH_EVENTS},
owners AS (
    SELECT upper(ruta_hex) AS code, min(id_eot_catalogo) AS company
    FROM catalogo_rutas GROUP BY ALL HAVING count(DISTINCT id_eot_catalogo) = 1
),
served AS (SELECT DISTINCT idsam, fecha, company FROM e JOIN owners ON code = upper(idrutaestacion) WHERE sighting)
SELECT a.company AS company_a, b.company AS company_b,
       count(DISTINCT idsam) AS devices, count(*) AS device_days, max(fecha) AS last_date
FROM served a JOIN served b USING (idsam, fecha) WHERE a.company < b.company GROUP BY ALL
"""


def _connected_components_sql(edges_sql: str) -> str:
    """Build CTEs in which `grouped` labels each (`member`, `via`) edge with its component's smallest member."""
    return f"""
links AS ({edges_sql}),
hubs AS (SELECT member, min(member) OVER (PARTITION BY via) AS hub FROM links WHERE via IS NOT NULL),
steps AS (SELECT member, hub AS other FROM hubs UNION SELECT hub, member FROM hubs),
reached AS (
    SELECT member, member AS origin FROM links WHERE member NOT IN (SELECT member FROM steps WHERE other < member)
    UNION
    SELECT other, origin FROM reached JOIN steps USING (member) WHERE other > origin
),
grouped AS (FROM links JOIN (SELECT member, min(origin) AS smallest FROM reached GROUP BY ALL) USING (member)),
sizes AS (SELECT smallest, count(DISTINCT member) AS members, count(DISTINCT via) AS vias FROM grouped GROUP BY ALL)"""


def vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of SAM modules, linked by the validators they were installed in."""
    return fleet.vehicle_groups(Inputs.from_folder(spark, data_dir).events())


VEHICLE_GROUPS_SQL = f"""{WITH_EVENTS},
{_connected_components_sql("SELECT DISTINCT idsam AS member, iddispositivo AS via FROM e WHERE idsam IS NOT NULL")}
SELECT DISTINCT member AS idsam, smallest AS group_id, members AS modules, vias AS validators
FROM grouped JOIN sizes USING (smallest)
"""


def shared_route_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each shared route's device-hours to the companies whose vehicles operated it."""
    inputs = Inputs.from_folder(spark, data_dir)
    return fleet.shared_route_split(inputs.events(), inputs.routes())


SHARED_ROUTE_SPLIT_SQL = f"""{WITH_EVENTS},
listed AS (
    SELECT upper(ruta_hex) AS route, count(DISTINCT id_eot_catalogo) AS owners, min(id_eot_catalogo) AS id_eot_catalogo
    FROM catalogo_rutas GROUP BY ALL
),
hours AS (
    SELECT DISTINCT month_start, idsam, route, fecha, hora, id_eot_catalogo, owners,
           route = '00A0' OR owners > 1 AS shared
    FROM e LEFT JOIN listed USING (route) WHERE sighting AND idrutaestacion IS NOT NULL
),
employers AS (
    SELECT month_start, idsam, id_eot_catalogo FROM hours WHERE owners = 1 AND NOT shared
    GROUP BY month_start, idsam, id_eot_catalogo
    QUALIFY row_number() OVER (PARTITION BY month_start, idsam ORDER BY count(*) DESC, id_eot_catalogo) = 1
)
SELECT month_start, route, employers.id_eot_catalogo, count(DISTINCT idsam) AS devices, count(*) AS device_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, route) AS share
FROM hours LEFT JOIN employers USING (month_start, idsam) WHERE shared
GROUP BY month_start, route, employers.id_eot_catalogo
"""


def fleet_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes that shared vehicles last month into pools and count each pool's distinct devices."""
    inputs = Inputs.from_folder(spark, data_dir)
    return fleet.fleet_pools(inputs.events(), inputs.routes(), RUN_DATE)


FLEET_POOLS_SQL = f"""{WITH_EVENTS}, {CATALOGUED_ROUTES_CTE},
june AS (SELECT upper(idrutaestacion) AS route, idsam FROM e WHERE sighting AND month_start = '2024-06-01'),
{_connected_components_sql("SELECT DISTINCT route AS member, idsam AS via FROM june JOIN catalogued USING (route)")}
SELECT DISTINCT member AS route, smallest AS pool, members AS pool_routes, vias AS pool_devices
FROM grouped JOIN sizes USING (smallest)
"""
