"""Queries for writing, backing up, restoring and exporting tables, plus the end-to-end nightly run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, substring_index

from farelane.jobs import nightly
from farelane.operators.activity import count_devices, daily_activity
from farelane.operators.filters import (
    FARE_TAP,
    filter_event_types,
    filter_previous_period,
    operating_events,
)
from farelane.plans.services import get_previous_day_activity
from farelane.plans.validations import monthly_validations
from farelane.queries.common import RUN_DATE, WITH_EVENTS
from farelane.schemas import RECEIVED_EVENTS
from farelane.sources import export, tables
from farelane.sources.errors import MissingBackupError
from farelane.sources.inputs import Inputs
from farelane.sources.parquet import ParquetTable
from farelane.workspace import new_scratch_path

MONTHLY_RUN_DATES = (dt.date(2024, 6, 1), dt.date(2024, 7, 1))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue load and the three reports, stopping after two jobs and resuming."""
    inputs = Inputs.from_folder(spark, data_dir)
    targets = nightly.NightlyTargets.in_folder(new_scratch_path(spark, "nightly"))
    nightly.run_nightly(inputs, RUN_DATE, targets, stop_after="daily_services")
    return nightly.run_nightly(inputs, RUN_DATE, targets)


def union_live_and_backup(live_df: DataFrame, backup_df: DataFrame) -> DataFrame:
    """Union a table with its backup, labelling each row's source in `stored_as`."""
    labelled_df = live_df.select(lit("live").alias("stored_as"), "*")
    return labelled_df.unionByName(backup_df.withColumn("stored_as", lit("backup")))


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the card events with their declared schema."""
    return tables.read_source(
        spark, f"{data_dir}/c_transacciones.parquet", RECEIVED_EVENTS
    )


READ_SOURCE_SQL = "SELECT * FROM c_transacciones"


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of a monthly validations table with yesterday's device-hours."""
    events = Inputs.from_folder(spark, data_dir).events()
    target_path = new_scratch_path(spark, "replaced")
    tables.overwrite_table(monthly_validations(events), target_path)
    return tables.overwrite_table(
        get_previous_day_activity(events, RUN_DATE), target_path
    )


OVERWRITE_TABLE_SQL = f"""{WITH_EVENTS}
SELECT DISTINCT idsam, idrutaestacion, fecha, hora FROM e WHERE operating AND yesterday
"""


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the events table, filter it to fare taps, request the snapshot again, and aggregate both tables."""
    scratch_dir = new_scratch_path(spark, "snapshot")
    table_path = f"{scratch_dir}/events"
    backup_path = f"{scratch_dir}/events_backup"
    live_df = tables.overwrite_table(
        Inputs.from_folder(spark, data_dir).received_events(), table_path
    )
    tables.snapshot_table(spark, table_path, backup_path)
    live_df = tables.overwrite_table(
        filter_event_types(live_df, [FARE_TAP]), table_path
    )
    return (
        union_live_and_backup(
            live_df, tables.snapshot_table(spark, table_path, backup_path)
        )
        .groupBy("stored_as", "tipoevento")
        .agg(count("*").alias("row_count"), F.sum("montoevento").alias("amount"))
    )


SNAPSHOT_TABLE_SQL = """
SELECT stored_as, tipoevento, count(*) AS row_count, CAST(sum(montoevento) AS DECIMAL(28, 2)) AS amount
FROM (SELECT 'backup' AS stored_as, * FROM c_transacciones
      UNION ALL SELECT 'live', * FROM c_transacciones WHERE tipoevento = 4)
GROUP BY ALL
"""


def _publish_monthly_fleets(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Publish device counts per day and route for May and then June, and return the table."""
    events = operating_events(Inputs.from_folder(spark, data_dir).events())
    table = ParquetTable(spark, new_scratch_path(spark, "monthly-fleet"))
    for run_date in MONTHLY_RUN_DATES:
        activity = daily_activity(filter_previous_period(events, "month", run_date))
        tables.publish_table(
            count_devices(activity, ["fecha", "idrutaestacion"]), table
        )
    return table


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two months of daily device counts in sequence, and return the live and backup rows."""
    table = _publish_monthly_fleets(spark, data_dir)
    return union_live_and_backup(table.read(), table.read_backup())


PUBLISH_TABLE_SQL = f"""{WITH_EVENTS}
SELECT CASE month(t) WHEN 6 THEN 'live' ELSE 'backup' END AS stored_as, fecha, idrutaestacion,
       count(DISTINCT idsam) AS devices
FROM e WHERE operating AND month_start IN ('2024-05-01', '2024-06-01') GROUP BY ALL
"""


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two months of daily device counts, roll back the second, and check that another restore fails."""
    table = _publish_monthly_fleets(spark, data_dir)
    tables.restore_table(spark, table)
    try:
        tables.restore_table(spark, table)
    except MissingBackupError:
        return table.read()
    raise RuntimeError(f"{table} was restored twice from one backup")


RESTORE_TABLE_SQL = f"""{WITH_EVENTS}
SELECT fecha, idrutaestacion, count(DISTINCT idsam) AS devices
FROM e WHERE operating AND month_start = '2024-05-01' GROUP BY ALL
"""


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a workbook of validations per route for each month, and return the manifest with file names."""
    counts = monthly_validations(Inputs.from_folder(spark, data_dir).events())
    manifest = export.export_report(
        counts,
        new_scratch_path(spark, "monthly-workbooks"),
        ["month_start"],
        ["idrutaestacion"],
    )
    return manifest.withColumn("file_name", substring_index("path", "/", -1)).drop(
        "path"
    )


EXPORT_REPORT_SQL = f"""{WITH_EVENTS},
placed AS (
    SELECT month_start, CAST((row_number() OVER (PARTITION BY month_start) - 1) // 1048566 + 1 AS INTEGER) AS file_no
    FROM (SELECT DISTINCT month_start, idrutaestacion FROM e WHERE validation AND t IS NOT NULL)
)
SELECT month_start, file_no, count(*) AS row_count,
       concat('month_start=', month_start, '-', file_no, '.xlsx') AS file_name
FROM placed GROUP BY ALL
"""
