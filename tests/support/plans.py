"""Helpers for inspecting query plans and stage metrics, and temporarily overriding Spark configuration."""

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's stage metrics, set on exit: `rows` (input records) and `shuffled` (shuffle write records)."""
    context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = range(first_job_id, context.dagScheduler().numTotalJobs())
    # Skipped stages may already have been evicted from the status store.
    stages = {
        stage
        for job in jobs
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    attempts = [context.statusStore().lastStageAttempt(stage) for stage in stages]
    metrics.rows = sum(attempt.inputRecords() for attempt in attempts)
    metrics.shuffled = sum(attempt.shuffleWriteRecords() for attempt in attempts)
