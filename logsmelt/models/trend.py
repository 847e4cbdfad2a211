"""Detect gradual per-agent latency drift that week-over-week comparisons miss."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, var_pop, when

from logsmelt.functions.runs import log_duration, is_success
from logsmelt.functions.times import ingest_date


def latency_trend(
    silver: DataFrame, min_runs: int = 20, min_days: int = 3
) -> DataFrame:
    """Fit a per-agent least-squares regression of log duration on days since the first successful run.

    Only successful runs are used. Runs on the same day share an x value, so the fit needs only the daily count, mean
    and variance.
    """
    daily_stats = (
        silver.filter(is_success())
        .select("agent_id", ingest_date().alias("day"), log_duration().alias("y"))
        .groupBy("agent_id", "day")
        .agg(
            count("*").alias("runs"),
            avg("y").alias("y"),
            var_pop("y").alias("variance"),
            F.min("y").alias("lowest"),
            F.max("y").alias("highest"),
        )
    )
    window = Window.partitionBy("agent_id")
    runs = col("runs")
    with_means = daily_stats.withColumn(
        "x", datediff("day", F.min("day").over(window))
    ).withColumns(
        {
            f"mean_{name}": F.sum(runs * col(name)).over(window)
            / F.sum(runs).over(window)
            for name in ("x", "y")
        }
    )
    dx = col("x") - col("mean_x")
    dy = col("y") - col("mean_y")
    sums = with_means.groupBy("agent_id", "mean_x", "mean_y").agg(
        F.sum(runs).alias("success_runs"),
        count("*").alias("days"),
        (F.min("lowest") < F.max("highest")).alias("varies"),
        F.sum(runs * dx * dx).alias("sxx"),
        F.sum(runs * dx * dy).alias("sxy"),
        F.sum(runs * (dy * dy + col("variance"))).alias("syy"),
    )
    slope = when(col("varies"), col("sxy") / col("sxx")).otherwise(0.0)
    return sums.filter(
        (col("success_runs") >= min_runs) & (col("days") >= max(min_days, 2))
    ).select(
        "agent_id",
        "success_runs",
        (col("mean_y") - slope * col("mean_x")).alias("intercept"),
        slope.alias("slope_per_day"),
        when(col("varies"), slope * col("sxy") / col("syy")).alias("r_squared"),
    )
