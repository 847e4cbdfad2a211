"""Detect upstream data drift that passes validation, such as a changed time unit, before it reaches silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sqrt, try_divide

from logsmelt.log_format import AGENT_LOG_FORMAT, AGENT_LOG_RULES, PayloadFormat
from logsmelt.operators.merge import LATEST_FIRST, first_per_key
from logsmelt.operators.parse import parse_payloads
from logsmelt.operators.percentiles import BUCKET_WIDTH
from logsmelt.operators.quality import Rules, passes_all_rules
from logsmelt.sources.scratch import materialize

# Kolmogorov-Smirnov critical value coefficient for a 1% significance level.
KS_COEFFICIENT_1_PERCENT = 1.63

_SIDES = ("stored", "incoming")


def duration_drift(
    bronze: DataFrame,
    silver: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
    coefficient: float = KS_COEFFICIENT_1_PERCENT,
) -> DataFrame:
    """Run a two-sample KS test of incoming vs. stored durations for each agent with valid records not yet in silver.

    `distance` is the exact KS statistic: the maximum difference between the two empirical CDFs. `distance`,
    `chance_limit` (the critical value) and `drifted` are null for agents with no stored runs.
    """
    valid = parse_payloads(bronze, payload_format).filter(passes_all_rules(rules))
    valid = valid.select(
        "record_id", "agent_id", "duration_ms", "ingested_at", "source_file"
    )
    incoming = first_per_key(valid, ["record_id"], [LATEST_FIRST, "source_file"]).join(
        silver, "record_id", "left_anti"
    )
    runs = silver.selectExpr(
        "agent_id", "duration_ms", "1 AS stored", "0 AS incoming"
    ).union(incoming.selectExpr("agent_id", "duration_ms", "0", "1"))
    counts = materialize(
        runs.groupBy("agent_id", "duration_ms").agg(
            *[F.sum(side).alias(side) for side in _SIDES]
        )
    )
    critical_value = coefficient * sqrt(
        try_divide(lit(1), "stored_runs") + 1 / col("incoming_runs")
    )
    ks_stats = _compute_max_cdf_gaps(counts).withColumn("chance_limit", critical_value)
    return ks_stats.withColumn("drifted", col("distance") > col("chance_limit"))


def _compute_max_cdf_gaps(counts: DataFrame) -> DataFrame:
    """Compute each agent's KS statistic, using per-bucket cumulative sums plus offsets to avoid skew on `agent_id`."""
    counts = counts.withColumn("cell", expr(f"duration_ms div {BUCKET_WIDTH}"))
    agent_window = Window.partitionBy("agent_id")
    buckets = counts.groupBy("agent_id", "cell").agg(
        *[F.sum(side).alias(side) for side in _SIDES]
    )
    buckets = buckets.select(
        "agent_id",
        "cell",
        *[F.sum(side).over(agent_window).alias(f"{side}_runs") for side in _SIDES],
        *[
            (F.sum(side).over(agent_window.orderBy("cell")) - col(side)).alias(
                f"{side}_before"
            )
            for side in _SIDES
        ],
    )
    bucket_window = Window.partitionBy("agent_id", "cell").orderBy("duration_ms")
    stored_cumsum, incoming_cumsum = (
        (col(f"{side}_before") + F.sum(side).over(bucket_window)).cast("decimal(18)")
        for side in _SIDES
    )
    # Cross-multiply to compare the two CDFs in exact integer arithmetic.
    gap = F.abs(
        stored_cumsum * col("incoming_runs") - incoming_cumsum * col("stored_runs")
    )
    denominator = col("stored_runs").cast("double") * col("incoming_runs")
    return (
        counts.join(buckets.filter("incoming_runs > 0"), ["agent_id", "cell"])
        .withColumn("gap", gap)
        .groupBy("agent_id", "stored_runs", "incoming_runs")
        .agg(try_divide(F.max("gap").cast("double"), denominator).alias("distance"))
    )
