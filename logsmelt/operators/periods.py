"""Sessionize agent activity into spans that can be merged incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from logsmelt.functions.runs import is_success
from logsmelt.functions.times import ingest_date


def compute_daily_spans(runs: DataFrame) -> DataFrame:
    """Return one span per agent and date. Gaps within a date are under 24 hours, so a span never crosses periods."""
    return (
        runs.groupBy("agent_id", ingest_date().alias("day"))
        .agg(
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
            count("*").alias("runs"),
            count_if(~is_success()).alias("unsuccessful_runs"),
        )
        .drop("day")
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each agent's spans that overlap or are at most 24 hours apart, summing their counts."""
    agent_window = Window.partitionBy("agent_id").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        agent_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_silence",
            col("first_seen") > previous_end + expr("INTERVAL 24 HOURS"),
        )
        .withColumn("period", count_if("after_silence").over(agent_window))
        .groupBy("agent_id", "period")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("runs").alias("runs"),
            F.sum("unsuccessful_runs").alias("unsuccessful_runs"),
        )
        .drop("period")
    )
