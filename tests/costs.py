"""Helpers for measuring shuffle and output I/O from Spark task metrics."""

import uuid
from collections.abc import Callable
from typing import NamedTuple


class IoMetrics(NamedTuple):
    shuffled: int
    written: int
    most_rows_in_a_task: int
    rows_shuffled: int
    rows_written: int

    @property
    def moved(self) -> int:
        return self.shuffled + self.written


def measure_io(spark, action: Callable[[], object]) -> IoMetrics:
    """Run ``action`` and return the bytes and rows shuffled and written, and the maximum shuffle rows read per task."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    status_store = context._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_lists = (status_store.taskList(stage, 0, 10_000) for stage in stage_ids)
    task_metrics = [
        task_list.apply(i).taskMetrics().get()
        for task_list in task_lists
        for i in range(task_list.size())
    ]
    return IoMetrics(
        sum(task.shuffleWriteMetrics().bytesWritten() for task in task_metrics),
        sum(task.outputMetrics().bytesWritten() for task in task_metrics),
        max(task.shuffleReadMetrics().recordsRead() for task in task_metrics),
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics),
        sum(task.outputMetrics().recordsWritten() for task in task_metrics),
    )


def make_synthetic_ratings(spark, n_ratings: int, n_members: int):
    """Generate synthetic ratings with uniformly distributed user and profile IDs."""
    member_exprs = (
        f"pmod(xxhash64(id, '{side}'), {n_members}) AS {side}_id"
        for side in ("user", "profile")
    )
    rated_at = (
        "timestamp_ntz'2025-05-31 20:00:00' + make_dt_interval(0, 0, 0, id) AS rated_at"
    )
    rating = "double(1 + pmod(hash(id), 10)) AS rating"
    return spark.range(n_ratings, numPartitions=2).selectExpr(
        "id AS rating_id", *member_exprs, rating, rated_at
    )
