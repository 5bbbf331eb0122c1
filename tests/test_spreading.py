"""Check that the task count scales with input size so that rows per task stay bounded."""

from pyspark.sql.functions import spark_partition_id

from farelane.functions.times import event_date
from farelane.operators.activity import distinct_events
from farelane.operators.spreading import (
    ROWS_PER_TASK_SETTING,
    TASK_COLUMN,
    repartition_by_day,
)
from farelane.schemas import EVENT_COLUMNS
from farelane.sources.merging import missing_from
from farelane.sources.parquet import ParquetTable
from tests.support.frames import collect_multiset, event, events
from tests.support.stages import recorded_stages


def make_sequenced_events(spark, sequence_numbers, time="2024-07-02"):
    return events(
        spark, *(event(time, consecutivoevento=number) for number in sequence_numbers)
    )


def test_repartition_splits_large_day_evenly_and_keeps_small_day_in_one_partition(
    spark, configure
):
    configure(ROWS_PER_TASK_SETTING, "100")
    events_df = make_sequenced_events(spark, range(3_990)).union(
        make_sequenced_events(spark, range(10), None)
    )
    repartitioned_df = repartition_by_day(events_df, EVENT_COLUMNS)
    partition_sizes = collect_multiset(repartitioned_df, spark_partition_id())
    assert len(partition_sizes) >= 40 and max(partition_sizes.values()) < 150
    assert (
        len(
            collect_multiset(
                repartitioned_df.filter(event_date().isNull()), TASK_COLUMN
            )
        )
        == 1
    )
    assert collect_multiset(repartitioned_df.drop(TASK_COLUMN)) == collect_multiset(
        events_df
    )
    assert repartition_by_day(events(spark), EVENT_COLUMNS).count() == 0


def test_deduplication_bounds_rows_per_task(spark, configure):
    configure(ROWS_PER_TASK_SETTING, "100")
    with recorded_stages(spark) as stages:
        assert (
            len(
                distinct_events(
                    make_sequenced_events(spark, [*range(3_000), *range(200)])
                ).collect()
            )
            == 3_000
        )
    assert max(stage.rows_in / stage.tasks for stage in stages) <= 100


def test_anti_join_with_stored_rows_bounds_rows_per_task(spark, configure, tmp_path):
    configure(ROWS_PER_TASK_SETTING, "100")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = ParquetTable(spark, tmp_path, "fecha")
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    stored_df, batch_df = (
        make_sequenced_events(spark, range(count)).withColumn("fecha", event_date())
        for count in (1_000, 2_000)
    )
    table.append(stored_df)
    with missing_from(
        table, batch_df, near=["idsam", "fecha"]
    ) as new_df, recorded_stages(spark) as stages:
        assert collect_multiset(new_df, "consecutivoevento") == dict.fromkeys(
            range(1_000, 2_000), 1
        )
    assert max(stage.rows_in / stage.tasks for stage in stages) <= 100
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions
