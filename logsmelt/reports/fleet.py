"""Agent fleet reports: activity status and agent ID variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    min_by,
    struct,
    when,
    zeroifnull,
)

from logsmelt.functions.text import normalize_name
from logsmelt.functions.times import ingest_date
from logsmelt.sources.scratch import materialize


def liveness(silver: DataFrame, recent_days: int = 7) -> DataFrame:
    """Classify each agent as 'silent', 'new' or 'active' as of the table's latest ingest date, not the system date."""
    active_days = silver.select("agent_id", ingest_date().alias("day")).distinct()
    as_of_date = silver.select(F.max("ingested_at").cast("date")).scalar()
    gap = (
        datediff("day", lag("day").over(Window.partitionBy("agent_id").orderBy("day")))
        - 1
    )
    state = (
        when(col("silent_days") >= recent_days, "silent")
        .when(
            col("silent_days") + datediff("last_day", "first_day") < recent_days, "new"
        )
        .otherwise("active")
    )
    return (
        active_days.withColumn("gap", gap)
        .groupBy("agent_id")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("active_days"),
            zeroifnull(F.max("gap")).alias("longest_gap_days"),
        )
        .withColumn("silent_days", datediff(as_of_date, "last_day"))
        .withColumn("agent_state", state)
    )


def name_variants(silver: DataFrame) -> DataFrame:
    """Find agent IDs that differ only in case, padding or Unicode form, and map each to its most frequent variant."""
    run_counts = silver.groupBy("agent_id").agg(count("*").alias("runs"))
    variants = materialize(
        run_counts.withColumn("folded_name", normalize_name(col("agent_id")))
    )
    groups = variants.groupBy("folded_name").agg(
        min_by("agent_id", struct(-col("runs"), "agent_id")).alias("preferred_id"),
        F.sum("runs").alias("group_runs"),
        count("*").alias("spellings"),
    )
    return variants.join(groups.filter("spellings > 1"), "folded_name").select(
        "agent_id", "folded_name", "preferred_id", "runs", "group_runs", "spellings"
    )
