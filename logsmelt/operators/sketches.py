"""Build bounded-size daily sketches and merge them to estimate metrics over longer periods."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ln,
    map_from_entries,
    struct,
    unix_date,
    when,
    xxhash64,
)

from logsmelt.functions.times import ingest_date, week_start
from logsmelt.operators.percentiles import percentile_rank_sql

# Latency buckets grow by this factor (DDSketch: Masson, Rim and Lee, VLDB 2019). This bounds the relative error of
# every percentile at 0.9%, and about 1,200 buckets cover all 32-bit durations.
_BUCKET_GROWTH_FACTOR = 1.018
_ZERO_BUCKET = -1

# A distinct-count sketch has 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
_LOG2_REGISTERS = 14


def build_daily_latency_summaries(silver: DataFrame) -> DataFrame:
    """Build a latency histogram per agent and date. `buckets` maps each latency bucket to its run count."""
    duration = col("duration_ms")
    bucket = when(
        duration > 0, ceil(ln(duration) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
    ).otherwise(_ZERO_BUCKET)
    return (
        silver.groupBy(
            "agent_id", ingest_date().alias("ingest_date"), bucket.alias("bucket")
        )
        .agg(count("*").alias("runs"))
        .groupBy("agent_id", "ingest_date")
        .agg(map_from_entries(collect_list(struct("bucket", "runs"))).alias("buckets"))
    )


def estimate_weekly_latency(
    summaries: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact run counts and approximate percentiles per agent and week, using only the daily summaries."""
    week_keys = ["agent_id", "week_start"]
    running_window = Window.partitionBy(*week_keys).orderBy("bucket")
    week_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = summaries.select(
        "agent_id",
        week_start(col("ingest_date")).alias("week_start"),
        explode("buckets").alias("bucket", "held"),
    ).withColumns(
        {
            "last_rank": F.sum("held").over(running_window),
            "runs": F.sum("held").over(week_window),
        }
    )

    def estimate_percentile(percent: int) -> Column:
        bucket = expr(
            f"min(bucket) FILTER (WHERE last_rank >= {percentile_rank_sql(percent, 'runs')})"
        )
        return when(bucket == _ZERO_BUCKET, 0.0).otherwise(
            F.pow(_BUCKET_GROWTH_FACTOR, bucket) * (2 / (_BUCKET_GROWTH_FACTOR + 1))
        )

    return cumulative_counts.groupBy(*week_keys, "runs").agg(
        *[
            estimate_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def build_daily_agent_summaries(silver: DataFrame) -> DataFrame:
    """Return one row per date with its run count and a HyperLogLog sketch of its agents."""
    # Hash the agent id because the sketch ignores empty strings.
    agent_sketch = hll_sketch_agg(xxhash64("agent_id"), _LOG2_REGISTERS)
    return silver.groupBy(ingest_date().alias("ingest_date")).agg(
        count("*").alias("runs"), agent_sketch.alias("agents")
    )


def estimate_active_agents(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct agent counts, using only the daily summaries."""
    # Unpartitioned windows are safe here because the input has only one row per calendar day.
    date_window = Window.orderBy(unix_date("ingest_date"))
    return summaries.select(
        "ingest_date",
        "runs",
        hll_sketch_estimate("agents").alias("agents_1d"),
        hll_sketch_estimate(
            hll_union_agg("agents").over(date_window.rangeBetween(-6, 0))
        ).alias("agents_7d"),
        hll_sketch_estimate(hll_union_agg("agents").over(date_window)).alias(
            "agents_to_date"
        ),
    )
