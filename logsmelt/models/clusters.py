"""Cluster agents by failure rate, timeout rate and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    when,
)

from logsmelt.functions.numbers import ratio_or_zero, integer_divide
from logsmelt.functions.runs import has_status, log_duration
from logsmelt.log_format import FAILED, TIMEOUT
from logsmelt.operators.kmeans import refine_clusters
from logsmelt.operators.ranking import with_running_totals
from logsmelt.sources.scratch import materialize

FEATURES = ("failed_share", "timeout_share", "mean_log_ms")


def behaviour_clusters(silver: DataFrame, k: int = 4, min_runs: int = 20) -> DataFrame:
    """Run k-means on the standardised `FEATURES` of agents with at least `min_runs` runs.

    Clusters are initialised from equal-sized latency buckets. This needs no random seed, and the within-cluster
    variance is never worse than that of the initial buckets.
    """
    run_count = count("*")
    # Floating-point sums depend on row order, so round to give identical agents identical features.
    mean_log_ms = F.round(avg(log_duration()), 12)
    agents = (
        silver.groupBy("agent_id")
        .agg(
            run_count.alias("runs"),
            ratio_or_zero(count_if(has_status(FAILED)), run_count).alias(
                "failed_share"
            ),
            ratio_or_zero(count_if(has_status(TIMEOUT)), run_count).alias(
                "timeout_share"
            ),
            mean_log_ms.alias("mean_log_ms"),
        )
        .filter(col("runs") >= min_runs)
    )
    ranked = with_running_totals(agents, ["mean_log_ms", "agent_id"], {"rank": lit(1)})
    latency_bucket = integer_divide((col("rank") - 1) * k, col("rank_overall")).cast(
        "int"
    )
    points = _standardise(
        materialize(
            ranked.select("agent_id", *FEATURES, latency_bucket.alias("cluster_id"))
        )
    )
    return refine_clusters(points, [f"{name}_z" for name in FEATURES], k).select(
        "agent_id", *FEATURES, "cluster_id"
    )


def _standardise(agents: DataFrame) -> DataFrame:
    """Add `<feature>_z` z-score columns using the population standard deviation. Constant features get 0."""
    moments = agents.agg(
        *[
            struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
            for name in FEATURES
        ]
    ).first()
    return agents.withColumns(
        {
            f"{name}_z": (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        }
    )
