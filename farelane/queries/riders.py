"""Queries for rider transfers and journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import riders
from farelane.queries.common import WITH_EVENTS
from farelane.sources.inputs import Inputs

_TAPS_CTE = """
taps AS (
    SELECT DISTINCT serialmediopago AS card, t, route
    FROM e WHERE validation AND serialmediopago IS NOT NULL AND t IS NOT NULL AND idrutaestacion IS NOT NULL
)"""


def route_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count and mean transfer time for each pair of routes."""
    return riders.route_transfers(Inputs.from_folder(spark, data_dir).events())


ROUTE_TRANSFERS_SQL = f"""{WITH_EVENTS}, {_TAPS_CTE},
steps AS (
    SELECT card, route AS from_route, lead(route) OVER w AS to_route,
           (epoch_us(lead(t) OVER w) - epoch_us(t)) / 60e6 AS waited
    FROM taps WINDOW w AS (PARTITION BY card ORDER BY t, route)
)
SELECT from_route, to_route, count(*) AS transfers, count(DISTINCT card) AS cards, avg(waited) AS mean_minutes
FROM steps WHERE from_route <> to_route AND waited <= 120 GROUP BY ALL
"""


def card_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journeys by date and first route, using a two-hour transfer window."""
    return riders.card_journeys(Inputs.from_folder(spark, data_dir).events())


CARD_JOURNEYS_SQL = f"""{WITH_EVENTS}, {_TAPS_CTE},
instants AS (SELECT DISTINCT card, t FROM taps),
successors AS MATERIALIZED (
    SELECT a.card, a.t, b.t AS successor
    FROM instants a ASOF JOIN instants b ON a.card = b.card AND a.t + INTERVAL 120 MINUTE < b.t
),
openings AS (
    SELECT card, min(t) AS t FROM taps GROUP BY card
    UNION ALL
    SELECT card, successor FROM openings JOIN successors USING (card, t)
),
journeys AS (
    SELECT o.card, o.t, min(route) FILTER (taps.t = o.t) AS first_route, count(*) AS n, count(DISTINCT route) AS routes
    FROM taps ASOF JOIN openings o ON o.card = taps.card AND taps.t >= o.t GROUP BY ALL
)
SELECT CAST(t AS DATE) AS fecha, first_route AS route, count(*) AS journeys, CAST(sum(n) AS BIGINT) AS taps,
       count(*) FILTER (routes > 1) AS multi_route_journeys
FROM journeys GROUP BY ALL
"""


def route_transfer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by importance in the transfer graph, to show where service loss has the most impact."""
    return riders.route_transfer_rank(Inputs.from_folder(spark, data_dir).events())
