"""Scale shuffle partition counts with the input row count to keep task sizes bounded."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, pmod, xxhash64

from farelane.functions.times import event_date
from farelane.operators.lookups import join_null_safe
from farelane.workspace import session_setting, get_task_count

ROWS_PER_TASK_SETTING = "spark.farelane.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 500_000

TASK_COLUMN = "_task"


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about `spark.farelane.rowsPerTask` rows."""
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(get_task_count(spark), math.ceil(rows / rows_per_task))


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily increase `spark.sql.shuffle.partitions` if it is too low for the given row count."""
    conf_key = "spark.sql.shuffle.partitions"
    with session_setting(
        spark,
        conf_key,
        str(max(int(spark.conf.get(conf_key)), estimate_task_count(spark, rows))),
    ):
        yield


def repartition_by_day(
    events: DataFrame,
    keys: Sequence[str],
    daily_counts: Mapping[str | None, int] | None = None,
) -> DataFrame:
    """Repartition events evenly, spreading each day over as few partitions as its row count requires.

    The partition ID is added as `TASK_COLUMN`. Rows with equal `keys`, which must include the event time, are
    co-located. Grouping by `TASK_COLUMN` and `keys` therefore needs no further shuffle, and the result can be
    written partitioned by day as is. Rows per day are counted in a separate pass unless `daily_counts` provides
    them, keyed by date string. There is only one count per calendar day, so they are safe to collect.
    """
    spark = events.sparkSession
    dated_events = events.withColumn("_day", event_date())
    if daily_counts is None:
        daily_counts = dict(
            dated_events.groupBy("_day")
            .count()
            .select(col("_day").cast("string"), "count")
            .collect()
        )
    daily_counts = dict(sorted(daily_counts.items(), key=lambda item: item[0] or ""))
    *offsets, total_rows = accumulate(daily_counts.values(), initial=0)
    day_ranges = pa.table(
        {
            "_day": list(daily_counts),
            "_rows": list(daily_counts.values()),
            "_start": offsets,
        }
    )
    day_ranges = spark.createDataFrame(
        day_ranges, "_day string, _rows bigint, _start bigint"
    )
    day_ranges = day_ranges.withColumn("_day", col("_day").cast("date"))
    num_tasks = estimate_task_count(spark, total_rows)
    position = col("_start") + pmod(xxhash64(*keys), col("_rows"))
    # A source that is still being appended to may contain an uncounted day; its rows go to partition 0.
    task_id = (
        floor(coalesce(position, lit(0)) / (total_rows // num_tasks + 1))
        .cast("int")
        .alias(TASK_COLUMN)
    )
    joined = join_null_safe(dated_events, broadcast(day_ranges), ["_day"], "left")
    return joined.select(*events.columns, task_id).repartitionById(
        num_tasks, TASK_COLUMN
    )
