"""Data quality checks for events: duplicates, key conflicts, sequence gaps and invalid rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    bit_or,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    inline,
    lag,
    length,
    lit,
    sequence,
    shiftright,
    transform,
    try_subtract,
    upper,
    when,
    xxhash64,
)

from farelane.functions.codes import event_key, is_blank
from farelane.functions.times import event_date, interval
from farelane.operators.activity import count_copies
from farelane.operators.filters import filter_not_null, reported_validations
from farelane.operators.joins import catalogued_routes
from farelane.operators.lookups import filter_by_hashes, join_lookup
from farelane.operators.sequences import (
    repartition_by_slice,
    assign_overlapping_slices,
    with_adjacent_value,
)
from farelane.schemas import ARRIVAL_TIME, EVENT_COLUMNS, EVENT_TIME
from farelane.workspace import materialize

DOUBLE_TAP_WINDOW = dt.timedelta(seconds=60)
STATUS_OK = "ok"


def event_key_conflicts(tx: DataFrame) -> DataFrame:
    """Return event keys that have several distinct versions, with the columns that differ.

    Most keys are unique, so a first pass over key hashes filters them out before full rows are shuffled.
    """

    def has_conflict(col_name: str) -> Column:
        return (F.min(col_name) != F.max(col_name)) | count(col_name).between(
            1, count("*") - 1
        )

    diff_cols = concat_ws(
        ",",
        *(when(has_conflict(col_name), col_name) for col_name in sorted(EVENT_COLUMNS)),
    )
    keyed_df = filter_not_null(tx, "idsam", "consecutivoevento", "serialmediopago")
    hashed_df = keyed_df.withColumn("hash", xxhash64(event_key()))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    return (
        count_copies(filter_by_hashes(hashed_df, duplicate_hashes_df))
        .groupBy(event_key().alias("evento"))
        .agg(
            count("*").alias("versions"),
            F.sum("copies").alias("copies"),
            diff_cols.alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def resend_inflation(
    tx: DataFrame, double_tap: dt.timedelta = DOUBLE_TAP_WINDOW
) -> DataFrame:
    """Count reported validations, distinct validations and boardings (excluding double taps) per day and route.

    Taps are partitioned by route, device and time slice (30 minutes by default) with a lookback of `double_tap`,
    so one shuffle is enough to detect both duplicates and double taps. Each distinct tap with a null device or
    card counts as a boarding.
    """
    partition_cols = ["idrutaestacion", "idsam"]
    card_window = Window.partitionBy(
        *partition_cols, "slice", "fecha", "serialmediopago"
    ).orderBy(EVENT_TIME)
    tap_gap = col(EVENT_TIME) - lag(EVENT_TIME).over(card_window)
    has_null_id = col("idsam").isNull() | col("serialmediopago").isNull()
    taps_df = reported_validations(tx).select(*EVENT_COLUMNS)
    sliced_df = assign_overlapping_slices(
        taps_df,
        EVENT_TIME,
        back=double_tap,
        ahead=dt.timedelta(0),
        width=30 * double_tap,
    )
    return (
        count_copies(
            repartition_by_slice(sliced_df, partition_cols), by=["slice", "at_home"]
        )
        .withColumn("fecha", event_date())
        .withColumn(
            "boardings",
            when(~has_null_id & (tap_gap <= interval(double_tap)), 0).otherwise(1),
        )
        .filter("at_home")
        .groupBy("fecha", "idrutaestacion")
        .agg(
            F.sum("copies").alias("validaciones"),
            count("*").alias("distinct_validations"),
            F.sum("boardings").alias("boardings"),
        )
        .withColumn("inflation", col("validaciones") / col("boardings"))
    )


def sequence_gaps(tx: DataFrame) -> DataFrame:
    """Return the missing ranges of each device's event counter, between its minimum and maximum value.

    Counter values are packed into 64-bit bitmaps before the shuffle, which also deduplicates them. The
    bitmaps are sorted in slices of at most about a million rows, regardless of the values a device sends.
    """
    bitmaps_df = (
        filter_not_null(tx, "idsam", "consecutivoevento")
        .groupBy("idsam", col("consecutivoevento").bitwiseAND(-64).alias("base"))
        .agg(bit_or(expr("shiftleft(1L, int(consecutivoevento & 63))")).alias("bits"))
        .withColumn("highest", col("base") + (length(F.bin("bits")) - 1))
    )
    slices = [shiftright("base", 25), shiftright("base", 45)]
    lagged_df = with_adjacent_value(
        bitmaps_df, "before", "highest", keys=["idsam"], order=["base"], slices=slices
    )
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit("bits", bit) == 1)
    value_pairs = arrays_zip(
        array_prepend("values", col("before")).alias("lower"),
        col("values").alias("upper"),
    )
    return (
        lagged_df.withColumn(
            "values", transform(set_bits, lambda bit: col("base") + bit)
        )
        .select("idsam", inline(value_pairs))
        .filter(try_subtract("upper", lit(1)) > col("lower"))
        .select(
            "idsam",
            (col("lower") + 1).alias("first_missing"),
            (col("upper") - 1).alias("last_missing"),
            try_subtract(col("upper") - 1, "lower").alias("missing"),
        )
    )


def with_quality_status(received: DataFrame, routes: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first quality check each row fails, or `ok`.

    Reports would drop or misattribute a row that fails a check.
    """
    status = (
        when(col(EVENT_TIME).isNull(), "no_time")
        .when(col(EVENT_TIME) > col(ARRIVAL_TIME), "future_time")
        .when(col("tipoevento").isNull(), "no_type")
        .when(is_blank("idsam"), "no_device")
        .when(is_blank("idrutaestacion"), "no_route")
        .when(col("catalogued").isNull(), "unknown_route")
        .otherwise(STATUS_OK)
    )
    known_routes_df = catalogued_routes(routes).withColumn("catalogued", lit(True))
    joined_df = join_lookup(
        received.withColumn("route", upper("idrutaestacion")),
        known_routes_df,
        ["route"],
    )
    return joined_df.select(*received.columns, status.alias("verdict"))
