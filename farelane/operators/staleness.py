"""Staleness detection and incremental refresh for the published averages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from farelane.functions.periods import DAY_TYPES, PERIOD_LABELS, UNITS, period_start
from farelane.operators.averages import CELL_KEYS, operating_average, union_measures


def stale_periods(state: DataFrame, as_of: dt.date) -> DataFrame:
    """Flag each `periodo` as `stale` if its earliest computation date is null or precedes the current period.

    `state` has either `periodo` and `fecha_calculo`, or one `fecha_calculo_<periodo>` column per period.
    """
    min_dates = state.agg(
        *(
            F.min(_computed_at_column(state, label)).alias(label)
            for label in PERIOD_LABELS.values()
        )
    )
    stale_flags = (
        (col(label).isNull() | (col(label) < period_start(as_of, unit))).alias(label)
        for unit, label in PERIOD_LABELS.items()
    )
    return min_dates.select(*stale_flags).unpivot(
        [], list(PERIOD_LABELS.values()), "periodo", "stale"
    )


def _computed_at_column(state: DataFrame, label: str) -> Column:
    if "periodo" in state.columns:
        return when(col("periodo") == label, col("fecha_calculo"))
    return col(f"fecha_calculo_{label}")


def stale_units(state: DataFrame | None, as_of: dt.date) -> list[str]:
    """Return the units (year, month, week) that must be recomputed, or all three if `state` is None."""
    if state is None:
        return list(UNITS)
    stale_by_label = dict(stale_periods(state, as_of).take(len(UNITS)))
    return [unit for unit in UNITS if stale_by_label[PERIOD_LABELS[unit]]]


def skipped_period_placeholder(spark: SparkSession, unit: str) -> DataFrame:
    """Build placeholder rows for a period that was not recomputed, with one null measure per day type."""
    return spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("idrutaestacion"),
        lit(PERIOD_LABELS[unit]).alias("periodo"),
        explode(lit(list(DAY_TYPES))).alias("tipo_dia"),
        lit(None).cast("bigint").alias("promedio"),
    )


def recompute_stale(
    tx: DataFrame, state: DataFrame | None, as_of: dt.date
) -> DataFrame:
    """Return new averages for stale periods and placeholders for fresh ones, distinguished by `recomputed`.

    Only the dates of stale periods are read from `tx`.
    """
    stale = stale_units(state, as_of)
    fresh = [unit for unit in UNITS if unit not in stale]
    dfs = [
        skipped_period_placeholder(tx.sparkSession, unit).withColumn(
            "recomputed", lit(False)
        )
        for unit in fresh
    ]
    if stale:
        dfs.append(
            operating_average(tx, stale, as_of).withColumn("recomputed", lit(True))
        )
    return union_measures(dfs).select(
        *CELL_KEYS, "idrutaestacion", "promedio", "recomputed"
    )


def merge_refreshed(
    previous: DataFrame | None,
    recomputed: DataFrame,
    stale: Sequence[str],
    as_of: dt.date,
) -> DataFrame:
    """Set `fecha_calculo` to `as_of` on the recomputed rows and union them with the previous rows of fresh periods."""
    refreshed = recomputed.withColumn("fecha_calculo", lit(as_of))
    if previous is None:
        return refreshed
    fresh_labels = [label for unit, label in PERIOD_LABELS.items() if unit not in stale]
    return union_measures(
        [refreshed, previous.filter(col("periodo").isin(fresh_labels))]
    )
