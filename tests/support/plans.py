"""Helpers for inspecting shuffle keys in query plans and collecting shuffle metrics."""

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#\d+", keys) for keys in exchanges]


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield the shuffle write `rows` and `bytes` of all jobs in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
