"""Ingestion and data quality queries for card events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from farelane.functions.times import event_date
from farelane.jobs import events as jobs
from farelane.operators import activity
from farelane.operators.filters import operating_events, split_by_dates
from farelane.plans import integrity
from farelane.queries.common import (
    CATALOGUED_ROUTES_CTE,
    EVENT_FIELDS,
    EVENT_KEY,
    WITH_EVENTS,
)
from farelane.schemas import ARRIVAL_TIME
from farelane.sources.inputs import Inputs
from farelane.sources.tables import overwrite_table, read_source
from farelane.workspace import new_scratch_path


def land_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw events to a table partitioned by event date and return its daily totals."""
    received = Inputs.from_folder(spark, data_dir).received_events()
    output_dir = new_scratch_path(spark, "landing")
    return jobs.land_events(
        received, f"{output_dir}/events", f"{output_dir}/quarantine"
    )


LAND_EVENTS_BY_DATE_SQL = f"""{WITH_EVENTS}
SELECT fecha, count(*) AS row_count, count(DISTINCT idsam) AS devices,
       CAST(sum(montoevento) AS DECIMAL(28, 2)) AS amount
FROM e GROUP BY ALL
"""


def merge_received_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three batches into a deduplicated event table, replaying the second, and return its totals."""
    received = Inputs.from_folder(spark, data_dir).received_events()
    path = new_scratch_path(spark, "merged-events")
    batches = split_by_dates(
        received, ARRIVAL_TIME, [dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    )
    for batch_id in (1, 2, 2, 3):
        jobs.merge_received_events(batches[batch_id - 1], batch_id, path)
    return (
        read_source(spark, path)
        .groupBy(event_date().alias("fecha"), "first_load")
        .agg(count("*").alias("events"), F.sum("copies").alias("copies"))
    )


MERGE_RECEIVED_EVENTS_SQL = f"""{WITH_EVENTS},
stored AS (
    SELECT fecha, {EVENT_FIELDS}, count(*) AS n,
           min(CASE WHEN fecharecepcion >= '2024-07-01' THEN 3 WHEN fecharecepcion >= '2024-06-01' THEN 2 ELSE 1 END)
               AS first_load
    FROM e GROUP BY ALL
)
SELECT fecha, first_load, count(*) AS events, CAST(sum(n) AS BIGINT) AS copies FROM stored GROUP BY ALL
"""


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the full history of operating events and write it to a table."""
    events = operating_events(Inputs.from_folder(spark, data_dir).events())
    return overwrite_table(
        activity.distinct_events(events), new_scratch_path(spark, "distinct-events")
    )


DISTINCT_EVENTS_SQL = f"""
SELECT DISTINCT {EVENT_KEY} AS evento, * EXCLUDE (consecutivoevento, fecharecepcion)
FROM c_transacciones WHERE tipoevento IN (4, 8)
"""


def event_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event keys with conflicting records and list the columns that differ."""
    return integrity.event_key_conflicts(Inputs.from_folder(spark, data_dir).events())


_CONFLICTING_FIELDS_EXPR = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(EVENT_FIELDS.split(", "))
)
EVENT_KEY_CONFLICTS_SQL = f"""
SELECT {EVENT_KEY} AS evento, count(DISTINCT ({EVENT_FIELDS})) AS versions, count(*) AS copies,
       concat_ws(',', {_CONFLICTING_FIELDS_EXPR}) AS differing_columns
FROM c_transacciones WHERE evento IS NOT NULL GROUP BY evento HAVING versions > 1
"""


def resend_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows and double taps inflate the reported validations per route and day."""
    return integrity.resend_inflation(Inputs.from_folder(spark, data_dir).events())


RESEND_INFLATION_SQL = f"""{WITH_EVENTS},
taps AS (
    SELECT *, idsam IS NOT NULL AND serialmediopago IS NOT NULL AND t - INTERVAL 60 SECOND
                  <= lag(t) OVER (PARTITION BY fecha, idrutaestacion, idsam, serialmediopago ORDER BY t) AS again
    FROM (SELECT fecha, t, {EVENT_FIELDS}, count(*) AS n FROM e WHERE reported GROUP BY ALL)
)
SELECT fecha, idrutaestacion, CAST(sum(n) AS BIGINT) AS validaciones, count(*) AS distinct_validations,
       count(*) FILTER (again IS NOT TRUE) AS boardings, validaciones / boardings AS inflation
FROM taps GROUP BY fecha, idrutaestacion
"""


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing event sequence numbers for each device."""
    return integrity.sequence_gaps(Inputs.from_folder(spark, data_dir).events())


SEQUENCE_GAPS_SQL = """
SELECT idsam, n + 1 AS first_missing, next_n - 1 AS last_missing, next_n - n - 1 AS missing
FROM (SELECT idsam, consecutivoevento AS n,
             lead(consecutivoevento) OVER (PARTITION BY idsam ORDER BY consecutivoevento) AS next_n
      FROM c_transacciones WHERE idsam IS NOT NULL)
WHERE next_n - n > 1
"""


def quarantine_unusable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid rows, quarantine those the reports would drop or misattribute, and count rows per `verdict`."""
    inputs = Inputs.from_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "screening")
    return jobs.quarantine_events(
        inputs.received_events(),
        inputs.routes(),
        f"{output_dir}/usable",
        f"{output_dir}/quarantine",
    )


QUARANTINE_UNUSABLE_EVENTS_SQL = f"""{WITH_EVENTS}, {CATALOGUED_ROUTES_CTE}
SELECT CAST(fecharecepcion AS DATE) AS received_on, identidad,
       CASE WHEN t IS NULL THEN 'no_time'
            WHEN t > fecharecepcion THEN 'future_time'
            WHEN tipoevento IS NULL THEN 'no_type'
            WHEN idsam IS NULL OR idsam SIMILAR TO ' *' THEN 'no_device'
            WHEN idrutaestacion IS NULL OR idrutaestacion SIMILAR TO ' *' THEN 'no_route'
            WHEN catalogued.route IS NULL THEN 'unknown_route'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM e LEFT JOIN catalogued ON catalogued.route = upper(idrutaestacion) GROUP BY ALL
"""
