"""Incremental merges and upserts into a stored table. Only the affected partitions are read or rewritten.

Finding those partitions takes a separate pass over the incoming rows, so they must come from a source
that does not change between passes, such as files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from farelane.operators.lookups import join_lookup, join_null_safe
from farelane.operators.spreading import shuffles_for
from farelane.sources.parquet import Load, ParquetTable
from farelane.workspace import scratch_table


def merge_into(
    table: ParquetTable,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    load: Load | None = None,
    repartition_fn: (
        Callable[[DataFrame, Mapping[str | None, int]], DataFrame] | None
    ) = None,
) -> None:
    """Overwrite the partitions affected by `rows` with `merge_fn` applied to the union of existing and incoming rows.

    Replaying an already applied `load` is a no-op. For a partitioned table, `repartition_fn` can repartition the rows
    before merging, and the result is then written without another shuffle. It receives the row count per partition:
    incoming rows are counted by the pass that finds their partitions, existing rows from their Parquet footers.
    """
    if not table.exists():
        affected_partitions = ()
        combined_df = (
            repartition_fn(rows, table.partitions_in(rows)) if repartition_fn else rows
        )
    elif load is not None and table.includes(load):
        return
    else:
        affected_partitions = table.partitions_in(rows)
        existing_df = table.read(affected_partitions)
        combined_df = existing_df.unionByName(rows)
        if repartition_fn:
            combined_df = repartition_fn(
                combined_df,
                Counter(affected_partitions)
                + Counter(table.partitions_in(existing_df)),
            )
    table.update(
        table.stage(merge_fn(combined_df), arranged=repartition_fn is not None),
        replacing=affected_partitions,
        load=load,
    )


def upsert(table: ParquetTable, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert `rows`, replacing existing rows with the same keys.

    Unless the partition column is one of the keys, the existing keys are scanned for rows that move to
    another partition. `rows` is evaluated exactly once, as a streaming aggregation requires.
    """
    if not table.exists():
        table.append(rows)
        return
    with scratch_table(rows) as incoming_df:
        incoming_keys_df, affected_df = incoming_df.select(*keys), incoming_df
        if table.partition_by not in keys:
            affected_df = incoming_df.unionByName(
                join_null_safe(table.read(), incoming_keys_df, keys, "left_semi")
            )
        affected_partitions = table.partitions_in(affected_df)
        unchanged_df = join_null_safe(
            table.read(affected_partitions), incoming_keys_df, keys, "left_anti"
        )
        table.update(
            unchanged_df.unionByName(incoming_df), replacing=affected_partitions
        )


@contextmanager
def missing_from(
    table: ParquetTable, rows: DataFrame, near: Sequence[Column | str]
) -> Iterator[DataFrame]:
    """Yield `rows` anti-joined on all their columns with a partitioned table. The result is valid only in the block.

    Existing rows are first pruned by a semi join on the coarse keys `near`, such as device and date,
    so shuffle volume scales with the batch size rather than the table size. Within the block, the
    shuffle partition count is sized for the maximum number of rows the anti join can process.
    """
    if not table.exists():
        yield rows
        return
    key_hash = xxhash64(*near).alias("_near")
    with scratch_table(
        rows.groupBy(table.partition_by, key_hash).count()
    ) as key_counts_df:
        existing_df = table.read(table.partitions_in(key_counts_df)).select(
            *rows.columns, key_hash
        )
        max_rows = (
            key_counts_df.agg(F.sum("count")).first()[0] or 0
        ) + existing_df.count()
        existing_df = join_lookup(
            existing_df, key_counts_df.select("_near"), ["_near"], "left_semi"
        ).drop("_near")
        with shuffles_for(rows.sparkSession, max_rows):
            yield join_null_safe(rows, existing_df, rows.columns, "left_anti")
