"""Run the fare-card jobs from the command line."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from farelane.functions.times import DAY
from farelane.jobs import (
    analyses,
    catalog,
    events,
    nightly,
    regularity,
    services,
    syncing,
    validations,
)
from farelane.plans.estimates import approx_cards_rollup
from farelane.schemas import EVENTS
from farelane.settings import Settings
from farelane.sources.parquet import ParquetTable
from farelane.sources.submissions import read_workbook_files
from farelane.sources.tables import (
    publish_table,
    read_source,
    restore_table,
    snapshot_table,
)
from farelane.streaming.catalog import start_catalog_workbooks
from farelane.streaming.devices import start_device_shifts, start_device_status
from farelane.streaming.events import start_distinct_events, start_validation_counts
from farelane.streaming.routes import (
    start_hourly_services,
    start_sliding_fleet,
    start_weekly_regularity,
)
from farelane.streaming.runner import read_inbox

_EVENT_STREAMS = {
    "device_shifts": start_device_shifts,
    "device_status": start_device_status,
    "distinct_events": start_distinct_events,
    "sliding_fleet": start_sliding_fleet,
    "validation_counts": start_validation_counts,
    "weekly_regularity": start_weekly_regularity,
}


def _run_nightly(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Load the catalog and publish the three reports, skipping jobs already completed for the run date."""
    targets = nightly.NightlyTargets(
        catalog=settings.target("catalogo_rutas"),
        services=settings.target("servicios_diarios"),
        averages=settings.target("promedio_diario_operacion"),
        validations=settings.path("validaciones.xlsx"),
        ledger=settings.path("ledger"),
    )
    nightly.run_nightly(
        settings.inputs(), args.run_date, targets, args.stop_after
    ).show(truncate=False)


def _load_catalog(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Overwrite the route catalog with the rows from the submitted workbooks."""
    as_of = args.run_date if args.current else None
    catalog.load_route_catalog(
        spark, settings.inputs().workbooks(), settings.target("catalogo_rutas"), as_of
    )


def _merge_catalog(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Upsert the submitted workbooks into the master catalog of all current and historical routes."""
    catalog.upsert_route_catalog(
        settings.inputs().workbooks(), settings.target("master_catalog")
    )


def _publish_daily_services(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Publish the active devices per route and hour for the day before the run date."""
    inputs = settings.inputs()
    target = settings.target("servicios_diarios")
    if args.from_workbooks:
        services.publish_services_from_workbooks(
            inputs, args.run_date, settings.target("catalogo_rutas"), target
        )
    else:
        services.publish_daily_services(inputs, args.run_date, target)


def _backfill_services(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Backfill the daily services history, or reprocess a single day."""
    if args.day:
        services.rerun_service_day(
            settings.inputs(), args.day, settings.path("service_history")
        )
    else:
        services.backfill_daily_services(
            settings.inputs(), settings.path("service_history")
        )


def _refresh_regularity_report(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Refresh the published operating averages."""
    job = (
        regularity.publish_regularity_report
        if args.full
        else regularity.refresh_regularity
    )
    job(settings.inputs(), args.run_date, settings.target("promedio_diario_operacion"))


def _write_validation_report(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Export validations per route to a workbook."""
    days = args.days or nightly.report_days(args.run_date)
    validations.export_validation_report(
        settings.inputs(), days, settings.path("validaciones.xlsx")
    )


def _write_company_workbooks(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Export last month's hourly services as per-company workbooks, in a directory named for that month."""
    output_dir = f"{settings.path('company_workbooks')}/{args.run_date.replace(day=1) - DAY:%Y-%m}"
    services.export_company_workbooks(settings.inputs(), args.run_date, output_dir)


def _extract_events(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Extract recent days, plus any other days with new rows, from the ticketing database to the event store."""
    start_date = args.run_date - args.days_back * DAY
    events.land_extract(
        spark,
        settings.database(args.database),
        start_date,
        args.run_date,
        settings.path("events"),
    )


def _sync_events(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Incrementally load rows added to the ticketing database since the last sync into the event store."""
    syncing.sync_event_store(
        spark, settings.database(args.database), settings.path("events")
    )


def _rebuild_event_store(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Rebuild the date-partitioned event store from all raw events."""
    events.land_events(
        settings.inputs().received_events(),
        settings.path("events"),
        settings.target("untimed_events"),
    )


def _merge_load(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Merge a numbered batch of received events into the deduplicated events and daily validations tables."""
    batch_df = read_source(spark, args.folder, EVENTS)
    events.merge_received_events(batch_df, args.number, settings.path("merged_events"))
    validations.upsert_daily_validations(
        batch_df, args.number, settings.path("daily_validations")
    )


def _publish_rider_estimates(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Store the daily card sketches and publish the approximate distinct rider counts derived from them."""
    sketches = validations.store_card_sketches(
        settings.inputs().events(), settings.path("card_sketches"), args.month
    )
    publish_table(approx_cards_rollup(sketches), settings.target("approx_cards_rollup"))


def _quarantine_events(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Store valid events and quarantine those that the reports would drop or misattribute."""
    inputs = settings.inputs()
    valid = settings.target("usable_events")
    quarantine = settings.target("quarantine")
    events.quarantine_events(
        inputs.received_events(), inputs.routes(), valid, quarantine
    )


def _publish_analyses(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Publish each requested analysis or model to the table of the same name."""
    for name in args.names:
        analyses.publish_analysis(
            name, settings.inputs(), args.run_date, settings.target(name)
        )


def _stream(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Stream new files from an inbox directory into the live_NAME table."""
    path = settings.path(f"live_{args.name}")
    trigger_interval = args.every and dt.timedelta(seconds=args.every)
    if args.name == "catalog":
        query = start_catalog_workbooks(
            read_workbook_files(spark, args.inbox, streaming=True),
            path,
            trigger_interval,
        )
    elif args.name == "hourly_services":
        query = start_hourly_services(
            read_inbox(spark, args.inbox),
            settings.inputs().routes(),
            path,
            trigger_interval,
        )
    else:
        query = _EVENT_STREAMS[args.name](
            read_inbox(spark, args.inbox), path, trigger_interval
        )
    query.awaitTermination()


def _snapshot_table(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Snapshot an output table to another target, unless the snapshot already exists."""
    snapshot_table(spark, settings.target(args.table), settings.target(args.copy))


def _restore_table(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Roll back the last publish of an output table, or restore it from a snapshot."""
    restore_table(
        spark,
        settings.target(args.table),
        args.snapshot and settings.target(args.snapshot),
    )


def _compact_table(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Compact all small files in a table with no active writers. Streaming jobs compact their own tables."""
    ParquetTable(spark, settings.path(args.table)).compact(max_files=1)


def _list_unused_folders(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """List the directories of an output table that are no longer needed."""
    for folder in ParquetTable(spark, settings.path(args.table)).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parse_date = dt.date.fromisoformat
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--settings",
            default="farelane.toml",
            help="the settings file (default: %(default)s)",
        )
        subparser.add_argument(
            "--run-date",
            type=parse_date,
            default=dt.date.today(),
            help="YYYY-MM-DD (default: today)",
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("nightly", _run_nightly).add_argument(
        "--stop-after", choices=nightly.JOBS, default=nightly.JOBS[-1]
    )
    load = add_command("load-catalog", _load_catalog)
    load.add_argument(
        "--current",
        action="store_true",
        help="load only each company's newest sound file",
    )
    add_command("merge-catalog", _merge_catalog)
    daily = add_command("daily-services", _publish_daily_services)
    daily.add_argument(
        "--from-workbooks",
        action="store_true",
        help="load the current workbooks as the catalogue",
    )
    add_command("backfill-services", _backfill_services).add_argument(
        "--day", type=parse_date, help="rerun only this day"
    )
    add_command("regularity", _refresh_regularity_report).add_argument(
        "--full", action="store_true", help="recompute fresh periods too"
    )
    report = add_command("validation-report", _write_validation_report)
    report.add_argument(
        "--days",
        type=parse_date,
        nargs="+",
        help="default: last week's Monday, Saturday and Sunday",
    )
    add_command("company-workbooks", _write_company_workbooks)
    extract = add_command("extract", _extract_events)
    extract.add_argument(
        "--database",
        default="ticketing",
        help="its name in the settings (default: %(default)s)",
    )
    extract.add_argument(
        "--days-back",
        type=int,
        default=1,
        help="the days to copy in any case (default: %(default)s)",
    )
    sync = add_command("sync", _sync_events)
    sync.add_argument(
        "--database",
        default="ticketing",
        help="its name in the settings (default: %(default)s)",
    )
    add_command("land-events", _rebuild_event_store)
    merge = add_command("merge-load", _merge_load)
    merge.add_argument(
        "number", type=int, help="a load whose number has been merged before is ignored"
    )
    merge.add_argument("folder", help="the load's Parquet files")
    add_command("riders", _publish_rider_estimates).add_argument(
        "--month", type=parse_date, help="redo only the month that holds this date"
    )
    add_command("quarantine", _quarantine_events)
    analyse = add_command("analyse", _publish_analyses)
    analyse.add_argument(
        "names",
        nargs="+",
        choices=analyses.ANALYSES,
        metavar="NAME",
        help="%(choices)s",
    )
    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=sorted([*_EVENT_STREAMS, "catalog", "hourly_services"])
    )
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder in which Parquet files or workbooks appear",
    )
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; otherwise stop when caught up",
    )
    snapshot = add_command("snapshot", _snapshot_table)
    snapshot.add_argument("table")
    snapshot.add_argument("copy")
    restore = add_command("restore", _restore_table)
    restore.add_argument("table")
    restore.add_argument(
        "--snapshot", metavar="COPY", help="the target of an earlier snapshot"
    )
    add_command("compact", _compact_table).add_argument("table")
    add_command("unused", _list_unused_folders).add_argument("table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master, memory and `spark.checkpoint.dir` come from `spark-submit`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelane").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("farelane").getOrCreate()
    args.run(spark, Settings.load(spark, args.settings), args)
