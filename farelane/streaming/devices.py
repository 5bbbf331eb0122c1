"""Live tables of device status and device shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.periods import period_start
from farelane.functions.times import event_date, interval, midnight
from farelane.operators.filters import device_observations
from farelane.plans.runs import (
    MAX_SHIFT_GAP,
    merge_shift_legs,
    build_shift_legs,
    summarize_shifts,
)
from farelane.schemas import EVENT_TIME
from farelane.sources.merging import merge_into, upsert
from farelane.sources.parquet import LiveTable, Load
from farelane.streaming.runner import start_batches
from farelane.workspace import scratch_table


def start_device_status(
    events: DataFrame, path: str, every: dt.timedelta | None = None
) -> StreamingQuery:
    """Upsert one row per device with its first and last seen times, latest route and `events` count.

    The table is partitioned by the month of `last_seen`, so retired devices are not rewritten.
    """
    table = LiveTable(events.sparkSession, path, "month_start")
    latest_event = F.max(struct(EVENT_TIME, "consecutivoevento", "idrutaestacion"))
    status = (
        device_observations(events)
        .groupBy("idsam")
        .agg(
            F.min(EVENT_TIME).alias("first_seen"),
            latest_event[EVENT_TIME].alias("last_seen"),
            latest_event["idrutaestacion"].alias("idrutaestacion"),
            count("*").alias("events"),
        )
        .withColumn("month_start", period_start("last_seen", "month"))
    )
    return start_batches(
        status, path, lambda batch, _: upsert(table, batch, ["idsam"]), every, "update"
    )


def with_silent_flag(status: DataFrame, day: dt.date) -> DataFrame:
    """Add a `silent` flag to the status table for devices not seen since the start of `day`.

    A silent device sends no events that could trigger an update, so the flag is computed at read time.
    """
    return status.drop("month_start").withColumn(
        "silent", col("last_seen") < midnight(day)
    )


def start_device_shifts(
    events: DataFrame,
    path: str,
    every: dt.timedelta | None = None,
    pause: dt.timedelta = MAX_SHIFT_GAP,
) -> StreamingQuery:
    """Sessionize each device's events into shifts, extending and merging them when late events fill a gap.

    `_state/legs` stores each shift's events per route, so its distinct route count can be recomputed.
    Both tables are partitioned by shift start date. The small `_state/spans` index maps each start date to
    the dates its shifts cover, so a micro-batch can find the affected shifts without a full scan.
    """
    table = LiveTable(events.sparkSession, path, "fecha")
    legs = LiveTable(events.sparkSession, f"{path}/_state/legs", "fecha")
    spans = LiveTable(events.sparkSession, f"{path}/_state/spans")
    start_date = event_date("started")

    def process_batch(batch: DataFrame, load: Load) -> None:
        with scratch_table(build_shift_legs(batch, pause)) as new_legs:
            padded_range = _explode_date_range(
                col("started") - interval(pause), col("ended") + interval(pause)
            )
            batch_dates = new_legs.select(padded_range.alias("day")).distinct()
            affected_dates = (
                batch_dates.union(spans.read().join(batch_dates, "day").select("fecha"))
                if spans.exists()
                else batch_dates
            )
            partitions = legs.partitions_in(affected_dates.toDF("fecha"))
            if not legs.includes(load):
                combined_legs = (
                    legs.read(partitions).drop("fecha").unionByName(new_legs)
                    if legs.exists()
                    else new_legs
                )
                legs.update(
                    merge_shift_legs(combined_legs, pause).withColumn(
                        "fecha", start_date
                    ),
                    partitions,
                    load,
                )
        shifts = summarize_shifts(legs.read(partitions)).withColumn("fecha", start_date)
        table.update(shifts, replacing=partitions)
        covered_dates = (
            table.read(partitions)
            .select("fecha", _explode_date_range("started", "ended").alias("day"))
            .distinct()
        )
        merge_into(spans, covered_dates, DataFrame.distinct)

    return start_batches(events, path, process_batch, every)


def _explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    return explode(sequence(event_date(start), event_date(end)))
