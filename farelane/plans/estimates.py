"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results would shuffle too much."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    struct,
    xxhash64,
)

from farelane.functions.periods import UNITS, explode_periods, period_start
from farelane.functions.times import event_date, seconds_between
from farelane.operators.averages import (
    ROUTE_CELL_KEYS,
    cell_events,
    truncated_average,
    with_observed_days,
)
from farelane.operators.filters import filter_not_null, is_validation, timed_validations
from farelane.operators.rollups import roll_up
from farelane.schemas import ARRIVAL_TIME, EVENT_TIME

# A HyperLogLog sketch of 2^14 registers has a standard error under 1% and takes 16 KB at most.
SKETCH_BITS = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000


def _hll_sketch(column: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(column), SKETCH_BITS)


def approx_route_devices(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Estimate each route's nine averages from HyperLogLog device counts, with a single shuffle of sketches."""
    estimates = (
        filter_not_null(cell_events(tx, UNITS, as_of), "idsam")
        .groupBy(*ROUTE_CELL_KEYS)
        .agg(hll_sketch_estimate(_hll_sketch("idsam")).alias("devices_estimate"))
    )
    average = truncated_average("devices_estimate").alias("promedio_estimate")
    return with_observed_days(estimates, tx, UNITS, as_of).select(
        *ROUTE_CELL_KEYS, "observed_days", "devices_estimate", average
    )


def card_sketches(tx: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch, `cards`, of the cards validated per route and `fecha`."""
    return (
        filter_not_null(timed_validations(tx), "serialmediopago")
        .groupBy("idrutaestacion", event_date().alias("fecha"))
        .agg(_hll_sketch("serialmediopago").alias("cards"))
    )


def approx_cards_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per route and network-wide for every year, month and week, from `card_sketches`."""
    group_cols = ["scope", "idrutaestacion"]
    daily_sketches = roll_up(
        sketches,
        ["fecha"],
        {"route": "idrutaestacion"},
        hll_union_agg("cards").alias("cards"),
    )
    return (
        daily_sketches.select(*group_cols, "cards", explode_periods("fecha"))
        .groupBy(*group_cols, "periodo", "period_start")
        .agg(
            count("*").alias("active_days"),
            hll_sketch_estimate(hll_union_agg("cards")).alias("cards_estimate"),
        )
    )


def approx_delay_quantiles(
    received: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the arrival delay in seconds, per operator and arrival month."""
    delay = seconds_between(EVENT_TIME, ARRIVAL_TIME).cast("double")
    quantiles = percentile_approx(
        delay, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        filter_not_null(received, EVENT_TIME, ARRIVAL_TIME)
        .groupBy("identidad", period_start(ARRIVAL_TIME, "month").alias("month_start"))
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{percent}": col("quantiles")[i] for i, percent in enumerate(percents)}
        )
        .drop("quantiles")
    )


def approx_heavy_cards(tx: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find heavy hitters: cards that account for at least `1 / one_in` of all validations.

    `freqItems` returns at most `2 * one_in` candidates, with no false negatives. A second scan counts
    only those candidates, so the long tail of infrequent cards is never shuffled.
    """
    card_col = "serialmediopago"
    taps = filter_not_null(tx.filter(is_validation()), card_col).select(card_col)
    candidates = taps.freqItems([card_col], 1 / (2 * one_in)).select(
        explode(f"{card_col}_freqItems").alias("candidate")
    )
    counts = (
        taps.join(broadcast(candidates), col(card_col) == col("candidate"), "left")
        .groupBy("candidate")
        .count()
    )
    entry = struct(
        col("candidate").alias(card_col), col("count").alias("validations_estimate")
    )
    return (
        counts.agg(collect_list(entry).alias("entries"), F.sum("count").alias("total"))
        .select(inline("entries"), "total")
        .filter(
            col(card_col).isNotNull()
            & (col("validations_estimate") * one_in >= col("total"))
        )
    )
