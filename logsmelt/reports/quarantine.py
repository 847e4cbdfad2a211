"""Quarantine triage reports: failure reasons, unknown statuses, rejection rates and frequent line patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count,
    count_distinct,
    explode,
    size,
    struct,
    when,
    xxhash64,
)

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.text import find_closest_word, mask_digits, trim_and_lower_ascii
from logsmelt.log_format import STATUSES


def reason_summary(quarantine: DataFrame) -> DataFrame:
    """Return counts, the time range and an example payload for each stored combination of failed rules."""
    reasons = when(
        size(array_compact("dq_failed_rules")) > 0, array_join("dq_failed_rules", ",")
    )
    return quarantine.groupBy(reasons.otherwise("unrecorded").alias("reasons")).agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("records"),
        count_distinct("source_file").alias("source_files"),
        F.min("quarantined_at").alias("first_quarantined_at"),
        F.max("quarantined_at").alias("last_quarantined_at"),
        F.min(struct("record_id", "raw_payload"))["raw_payload"].alias(
            "example_payload"
        ),
    )


def unknown_statuses(quarantine: DataFrame, max_edits: int = 2) -> DataFrame:
    """List unknown statuses, suggesting the closest known status if one is within `max_edits` edits."""
    status = col("execution_status")
    return (
        quarantine.filter(~status.isin(*STATUSES))
        .groupBy(status)
        .agg(
            count_distinct("record_id").alias("records"),
            count_distinct("agent_id").alias("agents"),
            F.min("ingested_at").alias("first_seen"),
        )
        .withColumn(
            "suggested_status",
            find_closest_word(trim_and_lower_ascii(status), STATUSES, max_edits),
        )
    )


def rejection_rates(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Compute the fraction of each agent's records that was quarantined and is therefore missing from its metrics."""
    accepted_df = silver.groupBy("agent_id").agg(count("*").alias("accepted_records"))
    rejected_df = (
        quarantine.filter(col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(
            count_distinct("record_id").alias("rejected_records"),
            count_distinct("source_file").alias("rejected_files"),
        )
    )
    rejection_rate = ratio_or_zero(
        "rejected_records", col("accepted_records") + col("rejected_records")
    )
    return (
        accepted_df.join(rejected_df, "agent_id", "full")
        .fillna(0)
        .withColumn("rejection_rate", rejection_rate)
    )


def frequent_line_shapes(quarantine: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the line patterns (payloads with digits masked) that account for at least one in `one_in` rows.

    The first pass finds heavy hitters using a fixed number of counters per task, with no false negatives. The second
    pass counts only those candidates, so the long tail of rare patterns is never shuffled and the counts are exact.
    """
    patterns_df = quarantine.select(mask_digits(col("raw_payload")).alias("line_shape"))
    pattern_hash = xxhash64("line_shape")
    candidates_df = patterns_df.select(pattern_hash.alias("shape_hash")).freqItems(
        ["shape_hash"], 1 / (one_in + 1)
    )
    return (
        patterns_df.filter(
            pattern_hash.isin(candidates_df.select(explode("shape_hash_freqItems")))
        )
        .groupBy("line_shape")
        .agg(count("*").alias("estimated_rows"))
        .filter(
            col("estimated_rows") * one_in >= quarantine.select(count("*")).scalar()
        )
    )
