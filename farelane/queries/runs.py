"""Queries for intraday service metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import runs
from farelane.queries.common import WITH_EVENTS
from farelane.sources.inputs import Inputs

_POSITIONS_CTE = """
positions AS (
    SELECT *, coalesce(route <> lag(route) OVER w OR t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS begins
    FROM (SELECT DISTINCT idsam, t, route FROM e WHERE sighting) WINDOW w AS (PARTITION BY idsam ORDER BY t, route)
)"""


def device_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events into continuous runs on a single route."""
    return runs.device_runs(Inputs.from_folder(spark, data_dir).events())


DEVICE_RUNS_SQL = f"""{WITH_EVENTS}, {_POSITIONS_CTE}
SELECT idsam, run_no, route, min(t) AS started, max(t) AS ended, count(*) AS instants
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY idsam ORDER BY t, route) AS run_no FROM positions)
GROUP BY ALL
"""


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure headways and the expected rider wait time per route and day."""
    return runs.route_headways(Inputs.from_folder(spark, data_dir).events())


ROUTE_HEADWAYS_SQL = f"""{WITH_EVENTS}, {_POSITIONS_CTE},
headways AS (
    SELECT route, CAST(t AS DATE) AS fecha,
           (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY route, CAST(t AS DATE) ORDER BY t))) / 1e6 AS h
    FROM positions WHERE begins
)
SELECT route, fecha, count(*) AS departures, avg(h) AS mean_headway, max(h) AS max_headway,
       sum(h * h) / nullif(2 * sum(h), 0) AS expected_wait
FROM headways GROUP BY ALL HAVING count(*) > 1
"""


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps longer than an hour in which no device operated on a route."""
    return runs.service_gaps(Inputs.from_folder(spark, data_dir).events())


SERVICE_GAPS_SQL = f"""{WITH_EVENTS}
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT route, lag(t) OVER (PARTITION BY route, fecha ORDER BY t) AS gap_start, t AS gap_end
      FROM e WHERE operating)
WHERE gap_seconds > 3600
"""


def peak_concurrent_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak concurrent device count per route and day, and the time it was first reached."""
    return runs.peak_concurrent_fleet(Inputs.from_folder(spark, data_dir).events())


PEAK_CONCURRENT_FLEET_SQL = f"""{WITH_EVENTS},
spans AS (SELECT route, fecha, idsam, min(t) AS started, max(t) AS ended FROM e WHERE sighting GROUP BY ALL),
levels AS (
    SELECT route, fecha, count(*) AS devices,
           count(*) FILTER (peak_at BETWEEN started AND ended) AS peak_devices, peak_at
    FROM (SELECT DISTINCT route, fecha, started AS peak_at FROM spans) JOIN spans USING (route, fecha) GROUP BY ALL
)
FROM levels QUALIFY row_number() OVER (PARTITION BY route, fecha ORDER BY peak_devices DESC, peak_at) = 1
"""
