"""Ranking of devices for inspection by how far their fault rates exceed the fleet baseline.

Each signal is a rate of faults per event. It is compared with the fleet rate after an arcsine
transform, so a device with few events needs a larger excess to be flagged. Faults occur in bursts,
so the variance is also estimated, from winsorized deviations that faulty devices cannot inflate
(funnel plots with overdispersion; Spiegelhalter, 2005).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc,
    asin,
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from farelane.functions.codes import is_blank
from farelane.functions.times import DAY, interval
from farelane.models.clocks import clock_fault
from farelane.operators.filters import filter_not_null
from farelane.operators.sequences import with_row_number
from farelane.plans.integrity import sequence_gaps
from farelane.schemas import ARRIVAL_TIME, EVENT_COLUMNS, EVENT_TIME
from farelane.workspace import materialize

FAULT_SIGNALS = ("resend", "counter_gap", "clock_fault", "late", "incomplete")

# Minimum score, in standard deviations, at which a device is flagged for inspection.
INSPECTION_THRESHOLD = 4.0


def fault_counts(received: DataFrame) -> DataFrame:
    """Count each device's distinct `events` and the occurrences of each of the `FAULT_SIGNALS`."""
    device_rows = filter_not_null(received, "idsam")
    events = device_rows.groupBy(*EVENT_COLUMNS).agg(
        count("*").alias("copies"), F.min(ARRIVAL_TIME).alias(ARRIVAL_TIME)
    )
    is_late = clock_fault().isNull() & (
        col(ARRIVAL_TIME) - col(EVENT_TIME) > interval(DAY)
    )
    is_incomplete = greatest(
        is_blank("idrutaestacion"), *(col(name).isNull() for name in EVENT_COLUMNS)
    )
    counts = events.groupBy("idsam").agg(
        count("*").alias("events"),
        count_if(col("copies") > 1).alias("resend"),
        count(clock_fault()).alias("clock_fault"),
        count_if(is_late).alias("late"),
        count_if(is_incomplete).alias("incomplete"),
    )
    gap_counts = (
        sequence_gaps(device_rows).groupBy("idsam").agg(count("*").alias("counter_gap"))
    )
    return counts.join(gap_counts, "idsam", "left").fillna(0, ["counter_gap"])


def score_faulty_devices(received: DataFrame) -> DataFrame:
    """Return each device with its fault rates, `score`, `main_fault`, `inspection_rank` and `inspect` flag.

    The score is the Euclidean norm of the device's positive z-scores across all signals.
    """
    rate_columns = (
        (col(signal) / col("events")).alias(f"{signal}_rate")
        for signal in FAULT_SIGNALS
    )
    rates = materialize(fault_counts(received).select("idsam", "events", *rate_columns))
    z_scores = _fit_z_scores(rates)
    top_signal = array_max(
        array(
            *(struct(z.alias("z"), lit(s).alias("signal")) for s, z in z_scores.items())
        )
    )
    scored = rates.withColumns(
        {
            "score": F.round(sqrt(sum(z**2 for z in z_scores.values())), 4),
            "main_fault": when(top_signal["z"] > 0, top_signal["signal"]),
        }
    )
    ranked = with_row_number(
        scored, "inspection_rank", keys=[], order=[desc("score"), asc("idsam")]
    )
    return ranked.withColumn("inspect", col("score") >= INSPECTION_THRESHOLD)


def _fit_z_scores(rates: DataFrame) -> dict[str, Column]:
    """Estimate each signal's baseline rate and variance, and return its z-score expression, clipped at zero."""

    def collect_stats(aggregations: dict[str, Column]) -> dict[str, float]:
        stats = rates.agg(
            *(agg_expr.alias(signal) for signal, agg_expr in aggregations.items())
        ).first()
        return {signal: round(stats[signal] or 0.0, 9) for signal in FAULT_SIGNALS}

    # Weight by the square root of the event count so that one high-volume device cannot dominate the baseline.
    weight = sqrt("events")
    baseline = collect_stats(
        {s: F.sum(col(f"{s}_rate") * weight) / F.sum(weight) for s in FAULT_SIGNALS}
    )
    z = {
        s: 2 * weight * (asin(sqrt(f"{s}_rate")) - math.asin(math.sqrt(baseline[s])))
        for s in FAULT_SIGNALS
    }
    cap = collect_stats(
        {s: avg(F.abs(z[s])) * INSPECTION_THRESHOLD for s in FAULT_SIGNALS}
    )
    variance = collect_stats(
        {s: avg(least(F.abs(z[s]), lit(cap[s])) ** 2) for s in FAULT_SIGNALS}
    )
    return {
        s: greatest(z[s], lit(0.0)) / math.sqrt(max(variance[s], 1.0))
        for s in FAULT_SIGNALS
    }
