"""Measure the Spark resource usage of a callable using stage metrics from the session's status store."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logsmelt.sources.scratch import materialize


class ResourceUsage(NamedTuple):
    shuffled_bytes: int
    written_rows: int
    result_bytes: int
    shuffled_rows_per_task: float


def measure_usage(spark: SparkSession, workload: Callable[[], object]) -> ResourceUsage:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        workload()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return ResourceUsage(
        sum(stage.shuffleWriteBytes() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
        sum(stage.resultSize() for stage in stages),
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages),
    )


def generate_bronze_rows(
    spark: SparkSession, num_rows: int, first: int = 0, status: str = "success"
) -> DataFrame:
    """Generate and materialize distinct synthetic bronze rows for a single source file."""
    payload_expr = f"to_json(named_struct('agent', 'alpha', 'status', '{status}', 'duration_ms', id)) AS raw_payload"
    lineage_exprs = [
        "'a.jsonl' AS source_file",
        "TIMESTAMP_NTZ '2025-04-01' AS ingested_at",
        "'api' AS source_system",
    ]
    return materialize(
        spark.range(first, first + num_rows, 1, 4).selectExpr(
            payload_expr, *lineage_exprs
        )
    )
