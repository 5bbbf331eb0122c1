"""Live tables of route service: device-hours, sliding-window fleet size and weekly averages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.codes import normalize_route
from farelane.functions.periods import period_start
from farelane.functions.times import event_date
from farelane.operators.activity import hourly_activity
from farelane.operators.filters import (
    device_observations,
    filter_not_null,
    operating_events,
)
from farelane.plans.regularity import daily_presence, weekly_regularity
from farelane.plans.services import with_route_details
from farelane.schemas import EVENT_TIME
from farelane.sources.merging import merge_into, missing_from
from farelane.sources.parquet import LiveTable, Load
from farelane.streaming.runner import start_batches
from farelane.workspace import scratch_table


def start_hourly_services(
    events: DataFrame, routes: DataFrame, path: str, every: dt.timedelta | None = None
) -> StreamingQuery:
    """Append each device-hour, enriched with route details, as soon as its first event arrives.

    The table also stores `route_as_written`, which is needed to deduplicate device-hours. Existing rows keep
    the details they were published with; restart the stream to use a newer catalogue for subsequent rows.
    """
    table = LiveTable(events.sparkSession, path, "fecha")

    def process_batch(batch: DataFrame, load: Load) -> None:
        device_hours = hourly_activity(batch).withColumnRenamed(
            "idrutaestacion", "route_as_written"
        )
        with missing_from(table, device_hours, near=["idsam", "fecha"]) as new_rows:
            table.append(
                with_route_details(
                    new_rows.withColumn("idrutaestacion", col("route_as_written")),
                    routes,
                ),
                load,
            )

    return start_batches(
        filter_not_null(operating_events(events), EVENT_TIME),
        path,
        process_batch,
        every,
    )


def start_sliding_fleet(
    events: DataFrame,
    path: str,
    every: dt.timedelta | None = None,
    length: str = "60 minutes",
    step: str = "15 minutes",
) -> StreamingQuery:
    """Maintain the exact distinct count of `devices` per route in windows of `length` that slide by `step`.

    `_state/members` tracks the devices already counted in each window. It is committed last, so a replayed
    micro-batch still finds its new members, while the counts table skips a load it has already applied.
    Both tables are partitioned by window start date.
    """
    table = LiveTable(events.sparkSession, path, "fecha")
    members = LiveTable(events.sparkSession, f"{path}/_state/members", "fecha")
    group_keys = ["route", "window_start", "window_end", "fecha"]

    def sum_device_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(F.sum("devices").alias("devices"))

    def process_batch(batch: DataFrame, load: Load) -> None:
        batch_members = (
            batch.select(
                normalize_route().alias("route"),
                window(EVENT_TIME, length, step),
                "idsam",
            )
            .select("route", "window.*", "idsam")
            .withColumnsRenamed({"start": "window_start", "end": "window_end"})
            .distinct()
            .withColumn("fecha", event_date("window_start"))
        )
        if not members.includes(load):
            with missing_from(
                members, batch_members, near=["idsam", "fecha"]
            ) as new_members:
                staged_version = members.stage(new_members)
            counts = (
                members.read_version(staged_version)
                .groupBy(*group_keys)
                .agg(count("*").alias("devices"))
            )
            merge_into(table, counts, sum_device_counts, load)
            members.update(staged_version, replacing=(), load=load)

    return start_batches(device_observations(events), path, process_batch, every)


def start_weekly_regularity(
    events: DataFrame, path: str, every: dt.timedelta | None = None
) -> StreamingQuery:
    """Maintain the weekly operating averages.

    A single event can change the denominator for every route, so each affected week is fully recomputed from
    the device-days in `_state/presence`.
    """
    table = LiveTable(events.sparkSession, path, "week_start")
    presence = LiveTable(events.sparkSession, f"{path}/_state/presence", "week_start")

    def process_batch(batch: DataFrame, load: Load) -> None:
        with scratch_table(
            daily_presence(batch).withColumn(
                "week_start", period_start("fecha", "week")
            )
        ) as device_days:
            with missing_from(
                presence, device_days, near=["idsam", "fecha"]
            ) as new_rows:
                presence.append(new_rows, load)
            affected_weeks = presence.partitions_in(device_days)
        table.update(
            weekly_regularity(presence.read(affected_weeks)), replacing=affected_weeks
        )

    return start_batches(events, path, process_batch, every)
