"""Collect Spark input and shuffle metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the Spark jobs started in the block. Values are populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group_id)
    metrics.jobs = len(job_ids)
    # In long sessions Spark evicts skipped stages first. All completed stages must still be stored.
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    retained_stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    completed_stages = [
        stage for stage in retained_stages if stage.status().name() == "COMPLETE"
    ]
    assert len(completed_stages) >= sum(
        store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    metrics.rows_read = sum(stage.inputRecords() for stage in completed_stages)
    metrics.rows_shuffled = sum(
        stage.shuffleWriteRecords() for stage in completed_stages
    )
