"""Event deduplication, activity and counts. Activity and counts use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from farelane.functions.codes import event_key
from farelane.functions.periods import day_of_week
from farelane.functions.times import event_date, event_hour
from farelane.operators.filters import filter_not_null, is_validation
from farelane.operators.spreading import repartition_by_day
from farelane.schemas import EVENT_COLUMNS


def event_date_column(tx: DataFrame) -> Column:
    """Return `fecha`, using the event store's partition column if present to avoid reading timestamps."""
    return col("fecha") if "fecha" in tx.columns else event_date().alias("fecha")


def distinct_events(tx: DataFrame) -> DataFrame:
    """Deduplicate resent events and replace the counter with the event key, `evento`.

    The key is not unique: rows that share it but differ in other columns are all kept. Duplicates are
    rare, so map-side deduplication would buffer each task's entire input without reducing the shuffle.
    """
    other_columns = [name for name in EVENT_COLUMNS if name != "consecutivoevento"]
    # Given the device and card, the counter is equivalent to the much longer key, except where the key is null.
    counter = when(event_key().isNotNull(), col("consecutivoevento")).alias(
        "consecutivoevento"
    )
    deduplicated = repartition_by_day(
        tx.select(counter, *other_columns), EVENT_COLUMNS
    ).distinct()
    # A device's keys differ in only a few digits, so sorting them improves compression on write.
    return deduplicated.sortWithinPartitions("idsam", "consecutivoevento").select(
        event_key().alias("evento"), *other_columns
    )


def count_copies(tx: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count how many times each event was received (`copies`), optionally also grouping on `by`."""
    return tx.groupBy(*by, *EVENT_COLUMNS).agg(count("*").alias("copies"))


def hourly_activity(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of device, raw route code, `fecha` and `hora`."""
    date_col = event_date().alias("fecha")
    hour_col = event_hour().alias("hora")
    return events.select("idsam", "idrutaestacion", date_col, hour_col).distinct()


def daily_activity(events: DataFrame) -> DataFrame:
    """Return the distinct combinations of device, raw route code and `fecha`, with `dia_semana` (0 is Sunday)."""
    active_days = events.select(
        "idsam", "idrutaestacion", event_date_column(events)
    ).distinct()
    return active_days.withColumn("dia_semana", day_of_week("fecha"))


def observed_dates(tx: DataFrame) -> DataFrame:
    """Return each distinct `fecha` with at least one event of any type."""
    return filter_not_null(tx.select(event_date_column(tx)), "fecha").distinct()


def count_validations(tx: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Count `validaciones` per group. Resent duplicates are included, as in every published report."""
    return tx.filter(is_validation()).groupBy(*by).agg(count("*").alias("validaciones"))


def count_devices(activity: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Return the exact number of distinct `devices` per group, or 0 if all its device IDs are null."""
    return activity.groupBy(*by).agg(count_distinct("idsam").alias("devices"))
