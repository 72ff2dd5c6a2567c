"""Collect shuffle statistics for Spark jobs from their task metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle records written, and the maximum shuffle records read or written by a single task."""

    shuffled_rows: int = 0
    largest_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield a :class:`ShuffleMetrics` for the jobs run inside the block, populated when the block exits."""
    sc = spark.sparkContext
    metrics = ShuffleMetrics()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            if (task_metrics := tasks.apply(index).taskMetrics()).isDefined():
                records_written = (
                    task_metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                metrics.shuffled_rows += records_written
                metrics.largest_task = max(
                    metrics.largest_task,
                    records_written,
                    task_metrics.get().shuffleReadMetrics().recordsRead(),
                )
    assert metrics.shuffled_rows > 0
