"""Collect Spark task metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    collected_bytes: int = 0
    widest_stage: int = 0


@contextmanager
def traffic(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics for the stages run inside the block. Values are populated only when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()

    def get_last_stage_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().nextStageId() - 1

    baseline_stage_id = get_last_stage_id()
    yield metrics
    for stage_id in range(baseline_stage_id + 1, get_last_stage_id() + 1):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.collected_bytes += stage.resultSize()
            metrics.widest_stage = max(metrics.widest_stage, stage.numCompleteTasks())
