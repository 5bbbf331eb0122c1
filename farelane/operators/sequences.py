"""Window functions for skewed keys that are too large for a single task.

A regular window shuffles all rows of a key to one task, and a single house card or faulty device can
account for a large share of all events. These functions split each key's rows into *slices*, such as
hourly buckets, that are processed independently; only one or two rows per slice are combined across the
whole key. A slice expression must be monotonically non-decreasing in the row order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from farelane.functions.codes import as_column
from farelane.functions.times import interval, time_bucket
from farelane.workspace import materialize


def assign_overlapping_slices(
    df: DataFrame,
    time_col: str,
    back: dt.timedelta,
    ahead: dt.timedelta,
    width: dt.timedelta | None = None,
) -> DataFrame:
    """Assign each row a `slice` that also contains all rows up to `back` earlier and `ahead` later.

    Rows near a slice boundary are replicated into the adjacent slice with `at_home` set to false. By default
    a third of the rows are replicated; a larger `width` replicates fewer rows but produces larger slices.
    """
    timestamp = col(time_col)
    width = width or max(3 * (back + ahead), dt.timedelta(minutes=1))
    primary_slice = time_bucket(timestamp, width)
    first_slice = (
        time_bucket(timestamp - interval(ahead), width) if ahead else primary_slice
    )
    slices = explode(
        sequence(first_slice, time_bucket(timestamp + interval(back), width))
    ).alias("slice")
    return df.select("*", slices).withColumn("at_home", col("slice") == primary_slice)


def repartition_by_slice(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and `slice` so that deduplication and sorting need no further shuffle.

    A task that does both buffers its rows three times: in the partial aggregate, the final aggregate and the
    sort. The partition count is therefore three times `spark.sql.shuffle.partitions`.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(3 * shuffle_partitions, *keys, "slice")


def with_bounded_lag(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    within: dt.timedelta,
    width: dt.timedelta | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add `output_col` with the `value` of the key's previous row if it is at most `within` earlier, else null.

    `order` must start with a timestamp column. The result has a `slice` column and is partitioned by `keys`
    and `slice`. `width` is passed to `assign_overlapping_slices`. With `distinct`, rows are deduplicated first,
    in the same shuffle.
    """
    ts = col(order[0])
    window = Window.partitionBy(*keys, "slice").orderBy(*order)
    sliced = assign_overlapping_slices(
        df, order[0], back=within, ahead=dt.timedelta(0), width=width
    )
    if distinct:
        sliced = repartition_by_slice(sliced, keys).distinct()
    return (
        sliced.withColumn(
            output_col,
            when(
                ts - lag(ts).over(window) <= interval(within), lag(value).over(window)
            ),
        )
        .filter("at_home")
        .drop("at_home")
    )


def with_adjacent_value(
    df: DataFrame,
    output_col: str,
    value: Column | str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[Column],
    following: bool = False,
) -> DataFrame:
    """Add `output_col` with the lag of `value` per key, or the lead if `following`, with no limit on the gap.

    `order` must be unique within a key. `slices` is ordered from fine to coarse: the first and last row of
    each slice are passed to the next level, and finally to a window over the whole key.
    """
    ordering = [desc(column) if following else asc(column) for column in order]
    boundary_rows = df.withColumn("_value", as_column(value)).withColumns(
        {output_col: lit(None), "_open": lit(True)}
    )
    interior_dfs = []
    for slice_expr in [*slices, lit(0)]:
        window = Window.partitionBy(*keys, "_slice").orderBy(*ordering)
        flagged = boundary_rows.withColumn("_slice", slice_expr).withColumns(
            {
                output_col: when(col("_open"), lag("_value").over(window)).otherwise(
                    col(output_col)
                ),
                "_open": row_number().over(window) == 1,
                "_last": lead(lit(False), default=True).over(window),
            }
        )
        is_boundary = col("_open") | col("_last")
        interior_dfs.append(flagged.filter(~is_boundary))
        boundary_rows = flagged.filter(is_boundary)
    for interior_df in interior_dfs[:-1]:
        flagged = flagged.unionByName(interior_df)
    return flagged.drop("_value", "_slice", "_open", "_last")


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
) -> DataFrame:
    """Add `output_col` with the running `agg_func` (sum, min or max) of `value` per key, including the current row.

    Each slice is seeded with a temporary row that holds the aggregate of all preceding slices.
    """
    sliced = df.withColumns({"_slice": slice_by, output_col: value, "_own": lit(True)})
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(agg_func(output_col).alias(output_col))
        .withColumns(
            {
                output_col: agg_func(output_col).over(preceding_window),
                "_own": lit(False),
            }
        )
        .filter(col(output_col).isNotNull())
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_own", *order)
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func(output_col).over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("_own")
        .drop("_slice", "_own")
    )


def assign_range_partitions(
    df: DataFrame, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition `df` and add the partition ID as `range_no`.

    This gives balanced slices for an ordering that has no natural ones. Range bounds are sampled, so the
    result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_no", spark_partition_id()
        )
    )


def with_row_number(
    df: DataFrame, output_col: str, *, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each key."""
    total_order = [*order, xxhash64(*map(as_column, df.columns))]
    partitioned = assign_range_partitions(df, keys=keys, order=total_order)
    numbered = with_running_aggregate(
        partitioned,
        output_col,
        F.sum,
        lit(1),
        keys=keys,
        order=total_order,
        slice_by=col("range_no"),
    )
    return numbered.drop("range_no")
