"""Sharding by proportional stratified interleaving, so each shard matches the corpus's source mixture.

Rows are ranked within each source in a seeded random order. Sorting all rows by rank divided by source
size spreads every source evenly over one global sequence. Any contiguous range therefore has the
corpus's mixture, and splitting the sequence into equal ranges gives the shards.

No task has to process an entire source. The random order is range-partitioned into buckets, and the
row counts per source and bucket determine every row's global position. Positions are computed from those
counts, so the documents themselves are shuffled only once, by bucket. Everything runs in native Spark SQL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from farelane.functions.codes import as_column, unique_column_name
from farelane.operators.sequences import with_running_aggregate
from farelane.workspace import materialize, get_task_count

ROWS_PER_BUCKET = 20_000


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    by: str = "source",
    key: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's zero-based `shard` and its `slot`, a consecutive zero-based index within the shard.

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The
    result is deterministic given the rows and `seed`. Nulls in `by` form their own stratum.

    Rows with the same `key` get consecutive ranks, ordered by text, and are processed by the same task.
    Including the text in the key avoids skew from null or heavily duplicated ids. If ids are unique,
    using only the id as the key saves one scan of the text column.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    total_rows = docs.count()
    num_buckets = max(
        math.ceil(total_rows / ROWS_PER_BUCKET), 2 * get_task_count(docs.sparkSession)
    )
    bucket_col, row_number_col, positions_col = (
        unique_column_name(docs, name) for name in ("bucket", "turn", "places")
    )
    row_hash = xxhash64(lit(seed), *key)
    bucketed = docs.withColumn(
        bucket_col, floor(_hash_to_unit_interval(row_hash) * num_buckets)
    )
    counts = materialize(
        bucketed.groupBy(bucket_col, as_column(by))
        .count()
        .toDF("bucket", "source", "rows")
    )
    bucket_positions = _assign_global_positions(counts, num_buckets, seed).toDF(
        bucket_col, positions_col
    )

    bucket_window = Window.partitionBy(bucket_col).orderBy(
        as_column(by), row_hash, *key, "text"
    )
    position = element_at(positions_col, col(row_number_col))
    shard = _int_div(position * num_shards, max(total_rows, 1))
    slot = position - _int_div(shard * total_rows + num_shards - 1, num_shards)
    return (
        bucketed.withColumn(row_number_col, row_number().over(bucket_window))
        .join(bucket_positions.hint("merge"), bucket_col)
        .withColumns({"shard": shard.cast("int"), "slot": slot})
        .drop(bucket_col, row_number_col, positions_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, **shard_options
) -> DataFrame:
    """Write the output of `assign_shards` to a new `path` as Parquet partitioned by `shard`, and read it back.

    A bucket's rows are close together in the global order, so each task writes to only a few shards.
    Each file is sorted by `slot`.
    """
    assigned = assign_shards(docs, num_shards, **shard_options)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        str(path)
    )
    return (
        docs.sparkSession.read.schema(assigned.schema)
        .parquet(str(path))
        .select(*map(as_column, assigned.columns))
    )


def _assign_global_positions(
    counts: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Return an array of the global row positions in each bucket, ordered by source and then rank."""
    source_window = Window.partitionBy("source")
    row_count = col("rows")
    rank_ranges = counts.withColumns(
        {
            "size": F.sum(row_count).over(source_window),
            "stop": F.sum(row_count).over(source_window.orderBy("bucket")),
        }
    )
    # Give each source its own offset; otherwise all single-row sources would cluster in the middle of the sequence.
    source_offset = _hash_to_unit_interval(xxhash64(lit(seed), "source"))
    ranks = (
        rank_ranges.repartition(get_task_count(counts.sparkSession), "bucket")
        .withColumn("rank", explode(sequence(col("stop") - row_count, col("stop") - 1)))
        .select(
            "bucket",
            "source",
            "rank",
            ((col("rank") + source_offset) / col("size")).alias("fraction"),
        )
    )
    range_id = floor(col("fraction") * num_buckets)
    sort_cols = ["fraction", "source", "rank"]
    numbered = with_running_aggregate(
        ranks, "count", F.sum, lit(1), keys=[], order=sort_cols, slice_by=range_id
    )
    entry = struct("source", "rank", (col("count") - 1).alias("place"))
    return materialize(
        numbered.groupBy("bucket").agg(
            sort_array(collect_list(entry))["place"].alias("places")
        )
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_value, 32) / float(1 << 32) + 0.5


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
