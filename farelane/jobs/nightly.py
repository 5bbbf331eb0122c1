"""Resumable nightly pipeline that loads the catalog and publishes the three reports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farelane.functions.periods import previous_period_bounds
from farelane.functions.times import DAY
from farelane.jobs.catalog import load_route_catalog
from farelane.jobs.regularity import publish_regularity_report
from farelane.jobs.services import publish_daily_services
from farelane.jobs.validations import export_validation_report
from farelane.schemas import PRESENCE_COLUMNS
from farelane.sources.inputs import Inputs
from farelane.sources.parquet import ParquetTable
from farelane.sources.tables import Target

log = logging.getLogger(__name__)

JOBS = (
    "load_route_catalog",
    "daily_services",
    "regularity_report",
    "validation_report",
)


@dataclass(frozen=True)
class NightlyTargets:
    """Output locations for the nightly run: three tables, a workbook and the ledger of completed jobs."""

    catalog: Target
    services: Target
    averages: Target
    validations: str
    ledger: str

    @classmethod
    def in_folder(cls, base_dir: str) -> NightlyTargets:
        return cls(
            catalog=f"{base_dir}/catalogo_rutas",
            services=f"{base_dir}/servicios_diarios",
            averages=f"{base_dir}/promedio_diario_operacion",
            validations=f"{base_dir}/validaciones.xlsx",
            ledger=f"{base_dir}/ledger",
        )


def report_days(as_of: dt.date) -> list[dt.date]:
    """Return one report date per day type: the previous week's Monday, Saturday and Sunday."""
    monday, _ = previous_period_bounds(as_of, "week")
    return [monday, monday + 5 * DAY, monday + 6 * DAY]


def run_nightly(
    inputs: Inputs, as_of: dt.date, targets: NightlyTargets, stop_after: str = JOBS[-1]
) -> DataFrame:
    """Run the jobs not yet completed for `as_of`, up to and including `stop_after`.

    Each job fully overwrites its output before it is recorded in the ledger, so an interrupted run is
    always safe to retry. Returns one row per completed `job`, with the `attempt` that wrote its output
    and the output's `row_count`.
    """
    requested_jobs = JOBS[: JOBS.index(stop_after) + 1]
    jobs = _prepare_jobs(inputs, as_of, targets)
    ledger = ParquetTable(inputs.spark, targets.ledger, partition_by="run_date")
    completed_jobs = (
        dict(ledger.read([as_of]).select("job", "attempt").collect())
        if ledger.exists()
        else {}
    )
    attempt = max(completed_jobs.values(), default=0) + 1
    for name in requested_jobs:
        if name in completed_jobs:
            log.info("Skipping %s: attempt %d finished it", name, completed_jobs[name])
            continue
        ledger_columns = {
            "run_date": lit(as_of),
            "job": lit(name),
            "attempt": lit(attempt),
        }
        ledger.append(jobs[name]().withColumns(ledger_columns))
        log.info("Finished %s", name)
    return ledger.read([as_of]).select("job", "attempt", "row_count")


def _prepare_jobs(
    inputs: Inputs, as_of: dt.date, targets: NightlyTargets
) -> dict[str, Callable[[], DataFrame]]:
    """Build the jobs, each returning its `row_count`. Opens all inputs first to fail fast before any write."""
    workbooks = inputs.workbooks()
    inputs.require_events([*PRESENCE_COLUMNS, "idproducto"])
    inputs.dimensions()
    count_expr = count("*").alias("row_count")
    sum_expr = F.sum("row_count").alias("row_count")
    days = report_days(as_of)
    return {
        "load_route_catalog": lambda: load_route_catalog(
            inputs.spark, workbooks, targets.catalog
        ).rows.agg(count_expr),
        "daily_services": lambda: publish_daily_services(
            inputs, as_of, targets.services
        ).agg(count_expr),
        "regularity_report": lambda: publish_regularity_report(
            inputs, as_of, targets.averages
        ).agg(count_expr),
        "validation_report": lambda: export_validation_report(
            inputs, days, targets.validations
        ).manifest.agg(sum_expr),
    }
