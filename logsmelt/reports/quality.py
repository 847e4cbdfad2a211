"""Bronze data quality reports: overall, by file, by day, by feed and under candidate rules. Duplicates are counted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    rand,
    when,
)

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.times import ingest_date
from logsmelt.log_format import (
    AGENT_LOG_FORMAT,
    AGENT_LOG_RULES,
    MAX_QUARANTINE_RATIO,
    PayloadFormat,
)
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.parse import read_fields
from logsmelt.operators.quality import (
    Rules,
    count_failures,
    failure_column,
    passes_all_rules,
)
from logsmelt.sources.scratch import materialize


def overall_quality(
    bronze: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    threshold: float = MAX_QUARANTINE_RATIO,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Return one row with the totals, the quality gate result and the failure count of each rule.

    An input row can fail more than one rule.
    """
    return count_failures(read_fields(bronze, payload_format), rules).select(
        "total_rows",
        (col("total_rows") - col("invalid_rows")).alias("valid_rows"),
        col("invalid_rows").alias("quarantined_rows"),
        "quarantine_ratio",
        (col("quarantine_ratio") > threshold).alias("gate_tripped"),
        *map(failure_column, rules),
    )


def quality_by_load(
    bronze: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    threshold: float = MAX_QUARANTINE_RATIO,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Evaluate the quality gate for each file load and report the rule with the most failures (the first on a tie)."""
    failures = array(*map(failure_column, rules))
    top_rule = get(
        lit(list(rules)),
        (array_position(failures, array_max(failures)) - 1).cast("int"),
    )
    return count_failures(
        read_fields(bronze, payload_format), rules, ["source_file", "ingested_at"]
    ).select(
        "source_file",
        "ingested_at",
        "total_rows",
        "invalid_rows",
        "quarantine_ratio",
        (col("quarantine_ratio") > threshold).alias("over_threshold"),
        when(col("invalid_rows") > 0, top_rule).alias("top_rule"),
    )


def quality_by_day(
    bronze: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    threshold: float = MAX_QUARANTINE_RATIO,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Compute the daily and cumulative quarantine ratios.

    `hidden_breach` flags days on which the daily ratio exceeds `threshold` but the cumulative ratio does not.
    """
    daily_df = count_failures(
        read_fields(bronze, payload_format), rules, [ingest_date().alias("ingest_date")]
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    window = Window.orderBy("ingest_date")
    return daily_df.select(
        "ingest_date",
        "total_rows",
        "invalid_rows",
        col("quarantine_ratio").alias("day_ratio"),
        ratio_or_zero(
            F.sum("invalid_rows").over(window), F.sum("total_rows").over(window)
        ).alias("running_ratio"),
    ).withColumn(
        "hidden_breach",
        (col("day_ratio") > threshold) & (col("running_ratio") <= threshold),
    )


def compare_rules(
    bronze: DataFrame,
    current: Rules,
    candidate: Rules,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Count the rows per feed whose validity would change if the candidate rules replaced the current ones."""
    passes_current = col("valid_now")
    passes_candidate = col("valid_then")
    return (
        read_fields(bronze, payload_format)
        .select(
            "source_system",
            passes_all_rules(current).alias("valid_now"),
            passes_all_rules(candidate).alias("valid_then"),
        )
        .groupBy("source_system")
        .agg(
            count("*").alias("total_rows"),
            count_if(passes_candidate & ~passes_current).alias("newly_valid"),
            count_if(passes_current & ~passes_candidate).alias("newly_invalid"),
            ratio_or_zero(count_if(~passes_current), count("*")).alias("current_ratio"),
            ratio_or_zero(count_if(~passes_candidate), count("*")).alias(
                "candidate_ratio"
            ),
        )
    )


def estimate_quality_by_feed(
    bronze: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    threshold: float = MAX_QUARANTINE_RATIO,
    sample_rows: int = 25_000,
    seed: int = 0,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Estimate each feed's quarantine ratio by parsing about `sample_rows` rows. Smaller feeds are parsed in full.

    Rows are sampled independently (Bernoulli sampling), so corrupt files are not included or skipped as a block. At
    the default sample size, the standard error is at most 0.0032.
    """
    counts_df = materialize(
        bronze.groupBy("source_system").agg(count("*").alias("feed_rows"))
    )
    random_df = bronze.select("source_system", "raw_payload", rand(seed).alias("draw"))
    sample_df = join_lookup(random_df, counts_df, "source_system").filter(
        col("draw") * col("feed_rows") < sample_rows
    )
    return count_failures(
        read_fields(sample_df, payload_format), rules, ["source_system", "feed_rows"]
    ).select(
        "source_system",
        col("feed_rows").alias("total_rows"),
        col("total_rows").alias("sampled_rows"),
        col("quarantine_ratio").alias("estimated_ratio"),
        (col("quarantine_ratio") > threshold).alias("likely_breach"),
    )
