"""Token usage and error cause reports for silver rows in `WIDE_AGENT_LOG_FORMAT`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, try_divide, when

from logsmelt.functions.runs import is_success
from logsmelt.functions.text import mask_digits


def token_usage(silver: DataFrame) -> DataFrame:
    """Compute total tokens, tokens spent on unsuccessful runs and total tokens per success for each agent.

    Only runs that report tokens are included. `cache_hit_rate` also ignores runs where `cached` is null.
    """
    _require_column(silver, "tokens")
    return (
        silver.filter(col("tokens").isNotNull())
        .groupBy("agent_id")
        .agg(
            count("*").alias("metered_runs"),
            F.sum("tokens").alias("total_tokens"),
            F.sum(when(is_success(), 0).otherwise(col("tokens"))).alias(
                "wasted_tokens"
            ),
            try_divide(F.sum("tokens"), count_if(is_success())).alias(
                "tokens_per_success"
            ),
            try_divide(count_if("cached"), count("cached")).alias("cache_hit_rate"),
        )
    )


def error_causes(silver: DataFrame) -> DataFrame:
    """Count unsuccessful runs by status and digit-masked error message, with the most affected agent for each.

    Runs without a message have a null `cause`.
    """
    _require_column(silver, "error_text")
    agent_errors_df = (
        silver.filter(~is_success())
        .groupBy(
            "execution_status",
            mask_digits(col("error_text")).alias("cause"),
            "agent_id",
        )
        .agg(
            count("*").alias("runs"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
    )
    return agent_errors_df.groupBy("execution_status", "cause").agg(
        F.sum("runs").alias("runs"),
        count("*").alias("agents"),
        min_by("agent_id", struct(-col("runs"), "agent_id")).alias("top_agent_id"),
        F.max("runs").alias("top_agent_runs"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _require_column(silver: DataFrame, column: str) -> None:
    if column not in silver.columns:
        raise ValueError(
            f"Silver has no column '{column}'. Rebuild it with the wide payload format."
        )
