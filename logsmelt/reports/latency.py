"""Agent latency reports: exact percentiles, histograms, slowest runs, outliers and latency limit breaches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    struct,
    zeroifnull,
)

from logsmelt.functions.runs import has_status, is_success
from logsmelt.functions.times import ingest_date
from logsmelt.log_format import TIMEOUT
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.percentiles import exact_percentiles
from logsmelt.sources.scratch import materialize

HISTOGRAM_EDGES_MS = (100, 250, 500, 1000, 2500, 5000, 10000, 30000, 60000)


def percentiles_by_outcome(silver: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per agent and status, without interpolation."""
    percentiles = {
        "min_ms": 0,
        "p50_ms": 50,
        "p90_ms": 90,
        "p95_ms": 95,
        "p99_ms": 99,
        "max_ms": 100,
    }
    percentiles_df = exact_percentiles(
        silver, ["agent_id", "execution_status"], "duration_ms", percentiles
    )
    return percentiles_df.withColumnRenamed("value_count", "runs")


def histogram(
    silver: DataFrame, edges_ms: Sequence[int] = HISTOGRAM_EDGES_MS
) -> DataFrame:
    """Count runs per agent and duration bucket, including empty buckets.

    Upper bounds are exclusive, and the last bucket is unbounded.
    """
    edges = sorted(edges_ms)
    cumulative_counts = array(
        *[count_if(col("duration_ms") < edge) for edge in edges], count("*")
    )
    bucket = col("bucket")
    cumulative_runs = col("so_far")
    return (
        silver.groupBy("agent_id")
        .agg(cumulative_counts.alias("runs_below"))
        .select("*", posexplode("runs_below").alias("bucket", "so_far"))
        .select(
            "agent_id",
            "bucket",
            get(lit(edges), bucket).alias("upper_ms"),
            (cumulative_runs - zeroifnull(get("runs_below", bucket - 1))).alias("runs"),
            (cumulative_runs / get("runs_below", len(edges))).alias("cumulative_share"),
        )
    )


def slowest_runs(silver: DataFrame, per_agent: int = 5) -> DataFrame:
    """Return each agent's slowest runs with their lineage. Each task shuffles at most `per_agent` rows per agent."""
    rank_window = Window.partitionBy("agent_id").orderBy(
        desc("duration_ms"), "record_id"
    )
    lineage_columns = [
        "record_id",
        "execution_status",
        "duration_ms",
        "source_file",
        "ingested_at",
        "raw_payload",
    ]
    ranked_df = silver.select(
        "agent_id", row_number().over(rank_window).alias("slow_rank"), *lineage_columns
    )
    return ranked_df.filter(col("slow_rank") <= per_agent)


def outlier_runs(
    silver: DataFrame, min_runs: int = 20, max_score: float = 10
) -> DataFrame:
    """Return successful runs more than `max_score` median absolute deviations (MAD) above their agent's median."""
    success_df = silver.filter(is_success()).select(
        "record_id", "agent_id", "duration_ms"
    )
    medians_df = exact_percentiles(
        success_df, ["agent_id"], "duration_ms", {"median_ms": 50}
    )
    medians_df = materialize(
        medians_df.filter(col("value_count") >= min_runs).drop("value_count")
    )
    deviation = col("duration_ms").cast("long") - col("median_ms")
    deviations_df = join_lookup(success_df, medians_df, "agent_id").withColumn(
        "distance", F.abs(deviation)
    )
    mad_df = materialize(
        exact_percentiles(
            deviations_df, ["agent_id", "median_ms"], "distance", {"mad_ms": 50}
        )
    )
    return (
        join_lookup(success_df, mad_df, "agent_id")
        .select(
            *success_df.columns,
            "median_ms",
            "mad_ms",
            (deviation / greatest("mad_ms", lit(1))).alias("score"),
        )
        .filter(col("score") > max_score)
    )


def timeout_headroom(silver: DataFrame) -> DataFrame:
    """Infer each agent's timeout limit and compute the fraction of it left at the p99 of its successful runs.

    The limit is not logged, but runs that hit it have the same duration, so it is inferred as the mode of the agent's
    timeout durations (the longest on a tie). Agents with no repeated timeout duration are excluded.
    """
    limits_df = (
        silver.filter(has_status(TIMEOUT) & (col("duration_ms") > 0))
        .groupBy("agent_id", col("duration_ms").alias("limit_ms"))
        .agg(count("*").alias("runs_at_limit"))
        .filter("runs_at_limit > 1")
        .groupBy("agent_id")
        .agg(F.max(struct("runs_at_limit", "limit_ms")).alias("commonest"))
    )
    success_p99_df = exact_percentiles(
        silver.filter(is_success()), ["agent_id"], "duration_ms", {"p99_success_ms": 99}
    )
    return limits_df.join(success_p99_df, "agent_id", "left").select(
        "agent_id",
        "commonest.limit_ms",
        "commonest.runs_at_limit",
        zeroifnull("value_count").alias("success_runs"),
        "p99_success_ms",
        (1 - col("p99_success_ms") / col("commonest.limit_ms")).alias("headroom"),
    )


def breach_episodes(silver: DataFrame, limit_ms: int = 10_000) -> DataFrame:
    """Find periods of consecutive days on which an agent's exact p95 exceeded `limit_ms`.

    A day with no runs ends the period.
    """
    daily_df = exact_percentiles(
        silver.withColumn("day", ingest_date()),
        ["agent_id", "day"],
        "duration_ms",
        {"p95_ms": 95},
        sums={"slow_runs": (col("duration_ms") > limit_ms).cast("int")},
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    episode_key = date_sub(
        "day", row_number().over(Window.partitionBy("agent_id").orderBy("day"))
    )
    return (
        daily_df.filter(col("p95_ms") > limit_ms)
        .withColumn("episode", episode_key)
        .groupBy("agent_id", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("breach_days"),
            F.sum("value_count").alias("runs"),
            F.sum("slow_runs").alias("slow_runs"),
            F.max("p95_ms").alias("worst_p95_ms"),
        )
        .drop("episode")
    )
