"""Rider metrics derived from card taps: transfers, journeys and route centrality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from farelane.functions.times import event_date, midnight, seconds_between
from farelane.operators.filters import filter_not_null, timed_validations
from farelane.operators.graphs import page_rank
from farelane.operators.sequences import assign_overlapping_slices, with_bounded_lag
from farelane.operators.spreading import shuffles_for, estimate_task_count
from farelane.schemas import EVENT_TIME
from farelane.workspace import materialize

TRANSFER_WINDOW = dt.timedelta(minutes=120)


def _select_taps(tx: DataFrame) -> DataFrame:
    return filter_not_null(
        timed_validations(tx), "serialmediopago", "idrutaestacion"
    ).select(
        col("serialmediopago").alias("card"),
        col(EVENT_TIME).alias("time"),
        upper("idrutaestacion").alias("route"),
    )


def transfers(tx: DataFrame, window: dt.timedelta = TRANSFER_WINDOW) -> DataFrame:
    """Return consecutive taps of a `card` on different routes at most `window` apart, with the gap in `seconds`."""
    order_cols = ["time", "route"]
    taps_df = with_bounded_lag(
        _select_taps(tx).distinct(),
        "before",
        struct(*order_cols),
        keys=["card"],
        order=order_cols,
        within=window,
    )
    return taps_df.filter(col("route") != col("before.route")).select(
        "card",
        col("before.route").alias("from_route"),
        col("route").alias("to_route"),
        seconds_between(col("before.time"), "time").alias("seconds"),
    )


def route_transfers(tx: DataFrame, window: dt.timedelta = TRANSFER_WINDOW) -> DataFrame:
    """Return the transfer count, distinct cards and mean transfer time for each pair of routes."""
    return (
        transfers(tx, window)
        .groupBy("from_route", "to_route")
        .agg(
            count("*").alias("transfers"),
            count_distinct("card").alias("cards"),
            (F.sum("seconds").cast("double") / count("*") / 60).alias("mean_minutes"),
        )
    )


def route_transfer_rank(
    tx: DataFrame, window: dt.timedelta = TRANSFER_WINDOW
) -> DataFrame:
    """Compute PageRank on the transfer graph for every route with a tap. Scores sum to 1."""
    edges_df = materialize(
        transfers(tx, window)
        .groupBy("from_route", "to_route")
        .count()
        .toDF("source", "target", "weight")
    )
    nodes_df = materialize(
        _select_taps(tx).select(col("route").alias("node")).distinct()
    )
    inbound_df = edges_df.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("transfers_in")
    )
    ranked_df = (
        page_rank(nodes_df, edges_df)
        .join(inbound_df, "node", "left")
        .fillna(0, ["transfers_in"])
    )
    return ranked_df.select(col("node").alias("route"), "transfers_in", "score")


def card_journeys(tx: DataFrame, window: dt.timedelta = TRANSFER_WINDOW) -> DataFrame:
    """Count journeys by the date and route of their first tap.

    A journey includes a card's taps up to `window` after its first tap, and the next tap starts a new
    journey. Each start therefore depends on the previous one, but only within a session: a sequence of
    taps with no gap longer than `window`. Window partitions hold at most about a day of one card's taps.
    The taps are counted up front so that the number of tasks scales with the input.
    """
    spark, taps_df = tx.sparkSession, _select_taps(tx)
    tap_count = taps_df.count()
    with shuffles_for(spark, tap_count):
        # Size for twice the tap count, since a tap near a slice boundary is replicated into two slices.
        candidates_df = materialize(
            _build_candidate_journeys(
                taps_df, window, estimate_task_count(spark, 2 * tap_count)
            )
        )
        subsequent_df = candidates_df.filter(~col("opens")).join(
            _find_subsequent_journey_starts(candidates_df),
            ["card", "tick"],
            "left_semi",
        )
        return materialize(
            candidates_df.filter("opens")
            .unionByName(subsequent_df)
            .groupBy("fecha", "route")
            .agg(
                count("*").alias("journeys"),
                F.sum("taps").alias("taps"),
                count_if("multi_route").alias("multi_route_journeys"),
            )
        )


def _build_candidate_journeys(
    taps_df: DataFrame, window: dt.timedelta, num_partitions: int
) -> DataFrame:
    """Build the journey that would start at each distinct tap time of a card (`tick`, in microseconds).

    `opens` is true for the first tap of a session, which always starts a journey. `target` is the `tick`
    at which the next journey in the same session would start, or null if there is none.
    """
    window_micros = window // dt.timedelta.resolution
    tick = col("tick")
    slice_window = Window.partitionBy("card", "slice")
    ordered_window = slice_window.orderBy("tick", "route")
    lookahead_window = slice_window.orderBy("tick").rangeBetween(
        Window.unboundedPreceding, window_micros
    )
    last_tap = col("end")
    return (
        assign_overlapping_slices(taps_df, "time", back=window, ahead=2 * window)
        .repartition(num_partitions, "card", "slice")
        .distinct()
        .withColumn(
            "tick",
            (seconds_between(midnight(dt.date.min), "time") * 10**6).cast("bigint"),
        )
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "pause": coalesce(
                    tick - lag(tick).over(ordered_window), lit(window_micros + 1)
                ),
                "following": lead(tick).over(ordered_window),
                "changed": col("route") != lag("route").over(ordered_window),
            }
        )
        .withColumn("changes", count_if("changed").over(ordered_window))
        .withColumn(
            "end",
            F.max(struct("place", "changes", "tick", "following")).over(
                lookahead_window
            ),
        )
        .filter(col("at_home") & (col("pause") > 0))
        .select(
            "card",
            "tick",
            event_date("time").alias("fecha"),
            "route",
            (last_tap["place"] - col("place") + 1).alias("taps"),
            (last_tap["changes"] > col("changes")).alias("multi_route"),
            (col("pause") > window_micros).alias("opens"),
            when(
                last_tap["following"] - last_tap["tick"] <= window_micros,
                last_tap["following"],
            ).alias("target"),
        )
    )


def _find_subsequent_journey_starts(candidates_df: DataFrame) -> DataFrame:
    """Return the `card` and `tick` of every journey start after the first in its session, using pointer doubling.

    Each iteration marks the targets of the known starts and doubles the pointer distance, so a session of
    n journeys takes log n iterations. Only rows with a target are processed, and each iteration prunes them.
    """
    links_df = filter_not_null(candidates_df, "target").select(
        "card", "tick", "target", "opens"
    )
    starts_df = links_df.select("card", "tick").limit(0)
    while not links_df.filter("opens").isEmpty():
        starts_df = starts_df.union(links_df.filter("opens").select("card", "target"))
        targets_df = links_df.groupBy("card", col("target").alias("tick")).agg(
            bool_or("opens").alias("reached")
        )
        active_df = links_df.join(targets_df, ["card", "tick"], "left").filter(
            col("opens") | col("reached").isNotNull()
        )
        next_hop_df = links_df.select(
            "card", col("tick").alias("target"), col("target").alias("further")
        )
        doubled_df = active_df.join(next_hop_df, ["card", "target"]).withColumn(
            "opens", col("opens") | col("reached")
        )
        links_df = materialize(
            doubled_df.select("card", "tick", col("further").alias("target"), "opens")
        )
    return starts_df
