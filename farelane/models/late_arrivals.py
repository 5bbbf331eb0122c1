"""Estimation of how many of a day's validations have not yet arrived when the morning report runs.

Each morning's data shows how many validations from earlier days missed their report cutoff. An
operator's cumulative ratio of late to on-time rows is applied to the current report's count to
estimate the missing rows. For operators with little history, it is shrunk towards the network ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from farelane.functions.times import event_date, interval
from farelane.models.clocks import MAX_UPLOAD_DELAY
from farelane.operators.filters import reported_validations
from farelane.schemas import ARRIVAL_TIME
from farelane.workspace import materialize

REPORT_TIME = dt.timedelta(hours=6)

# Weight of the network prior, expressed as an equivalent number of the operator's validations.
PRIOR_VALIDATIONS = 200


def estimate_unreceived_validations(
    received: DataFrame, report_time: dt.timedelta = REPORT_TIME
) -> DataFrame:
    """Estimate the validations outstanding at `report_time` the next day, per day and ticketing operator.

    `seen` counts the rows received by that cutoff, including rows without an arrival time. `predicted`
    uses only rows that had arrived by then; `unreceived` counts those that have arrived since. Days with
    no on-time rows for an operator are omitted. Rows delayed beyond `MAX_UPLOAD_DELAY` come from reset
    clocks and are excluded from the late ratio.
    """
    # The cutoff is inclusive: a row that arrives exactly at report time is included in that report.
    first_report_date = event_date(
        col(ARRIVAL_TIME) - interval(report_time + dt.timedelta.resolution)
    )
    lag_days = greatest(datediff(first_report_date, event_date()), lit(0))
    counts = (
        reported_validations(received)
        .groupBy("identidad", event_date().alias("fecha"), lag_days.alias("lag"))
        .count()
    )

    # Late rows count as `unreceived` on their event date, and as `caught_up` on the first report date that includes them.
    is_late = col("lag") > 0
    row_count = col("count")
    zero = lit(0)
    event_date_entry = struct(
        "fecha", when(is_late, "unreceived").otherwise("seen").alias("kind")
    )
    report_date_entry = struct(
        date_add("fecha", "lag").alias("fecha"), lit("caught_up").alias("kind")
    )
    entries = array_compact(
        array(
            event_date_entry,
            when(is_late & (col("lag") <= MAX_UPLOAD_DELAY.days), report_date_entry),
        )
    )
    kinds = ("seen", "unreceived", "caught_up")
    daily_counts = materialize(
        counts.select("identidad", row_count, inline(entries))
        .groupBy("fecha", "identidad")
        .agg(
            *(
                F.sum(when(col("kind") == kind, row_count).otherwise(zero)).alias(kind)
                for kind in kinds
            )
        )
    )

    # The network totals have one row per date, so the unpartitioned window and the broadcast are safe.
    network_window = Window.orderBy("fecha")
    operator_window = Window.partitionBy("identidad").orderBy("fecha")
    network_ratios = (
        daily_counts.groupBy("fecha")
        .agg(F.sum("caught_up").alias("caught_up"), F.sum("seen").alias("seen"))
        .select(
            "fecha",
            try_divide(
                F.sum("caught_up").over(network_window),
                F.sum("seen").over(network_window),
            ).alias("usual"),
        )
    )
    smoothed_late_count = F.sum("caught_up").over(
        operator_window
    ) + PRIOR_VALIDATIONS * col("usual")
    return (
        daily_counts.join(broadcast(network_ratios), "fecha")
        .withColumn(
            "predicted",
            col("seen")
            * smoothed_late_count
            / (F.sum("seen").over(operator_window) + PRIOR_VALIDATIONS),
        )
        .filter("seen > 0")
        .drop("caught_up", "usual")
    )
