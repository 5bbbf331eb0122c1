"""Per-stage task, shuffle and input metrics, read from Spark's status store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A stage's completed tasks, shuffle read rows, shuffle write rows and bytes, and input rows."""

    tasks: int
    rows_in: int
    rows_out: int
    bytes_out: int
    rows_scanned: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    # A long-running session evicts skipped stages first, even the newest. They ran no tasks, so ignore them.
    for stage_id in filter(
        tracker.getStageInfo,
        {sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds},
    ):
        attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
        if num_tasks := attempt.numCompleteTasks():
            shuffle_metrics = (
                attempt.shuffleReadRecords(),
                attempt.shuffleWriteRecords(),
                attempt.shuffleWriteBytes(),
            )
            stages.append(
                StageMetrics(num_tasks, *shuffle_metrics, attempt.inputRecords())
            )
    completed_tasks = sum(
        jvm_sc.statusStore().job(job_id).numCompletedTasks() for job_id in job_ids
    )
    assert (
        sum(stage.tasks for stage in stages) == completed_tasks
    ), "A stage that ran is no longer recorded"
