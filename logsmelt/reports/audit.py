"""Cross-layer audits for unprocessed, missing, deduplicated and double-counted records."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from logsmelt.functions.payload import record_id
from logsmelt.functions.times import hours_between, ingest_hour
from logsmelt.log_format import AGENT_LOG_FORMAT, AGENT_LOG_RULES, PayloadFormat
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.overlap import group_by_jaccard_similarity
from logsmelt.operators.parse import read_fields
from logsmelt.operators.quality import Rules, passes_all_rules
from logsmelt.sources.files import limit_task_size
from logsmelt.sources.scratch import materialize


def compute_control_totals(
    df: DataFrame, group_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute row counts, payload bytes and time ranges per group to verify a table after a rewrite."""
    return df.groupBy(group_col).agg(
        count("*").alias("row_count"),
        *extra_aggs,
        F.sum(octet_length("raw_payload")).alias("payload_bytes"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def file_backlog(landing_lines: DataFrame, bronze: DataFrame) -> DataFrame:
    """Classify each landing file as 'new', 'changed' (has lines missing from bronze) or 'ingested'."""
    # Bronze has the full history but landing has only a few days, so filter to the landing files before the shuffle.
    landing_files = materialize(landing_lines.select("source_file").distinct())
    ingested = join_lookup(bronze, landing_files, "source_file", "left_semi")
    line_stats = (
        landing_lines.select(
            "source_file", col("line_text").alias("raw_payload"), "modified_at"
        )
        .unionByName(
            ingested.select("source_file", "raw_payload", "ingested_at"),
            allowMissingColumns=True,
        )
        .groupBy("source_file", "raw_payload")
        .agg(
            count("modified_at").alias("landed"),
            F.max("modified_at").alias("modified_at"),
            F.max("ingested_at").alias("ingested_at"),
        )
    )
    file_stats = line_stats.groupBy("source_file").agg(
        F.sum("landed").alias("line_count"),
        F.sum(when(col("ingested_at").isNull(), col("landed")).otherwise(0)).alias(
            "missing_lines"
        ),
        F.max("modified_at").alias("modified_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    state = when(col("last_ingested_at").isNull(), "new").when(
        col("missing_lines") > 0, "changed"
    )
    return file_stats.select(
        "source_file",
        state.otherwise("ingested").alias("file_state"),
        *file_stats.columns[1:],
    )


def feed_gaps(bronze: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find ingestion gaps longer than `min_hours` in each feed. Row-level rules cannot detect missing rows.

    `resumed_at` is null if the gap is still open at the table's latest ingest time.
    """
    if min_hours < 1:
        raise ValueError("Silences shorter than an hour are not tracked")
    # These gaps always cross an hour boundary, so pre-aggregate to one row per feed and hour before sorting.
    hourly_bounds = bronze.groupBy("source_system", ingest_hour()).agg(
        F.min("ingested_at").alias("first_ingest"),
        F.max("ingested_at").alias("silent_since"),
    )
    resumed_at = lead("first_ingest").over(
        Window.partitionBy("source_system").orderBy("first_ingest")
    )
    gap_end = coalesce("resumed_at", bronze.select(F.max("ingested_at")).scalar())
    return (
        hourly_bounds.select(
            "source_system", "silent_since", resumed_at.alias("resumed_at")
        )
        .withColumn("silent_hours", hours_between(col("silent_since"), gap_end))
        .filter(col("silent_hours") > min_hours)
    )


def silver_integrity(
    silver: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Count the silver rows per file that fail integrity checks, e.g. after a repair or rule change.

    `wrong_keys` counts rows whose `record_id` does not match their file and payload, `altered_rows` those whose
    fields differ from the reparsed payload, and `invalid_rows` those whose stored fields fail a rule.
    """
    fields = struct(*payload_format.columns)
    stored = silver.select(
        "source_file",
        "raw_payload",
        fields.alias("stored_fields"),
        (col("record_id") == record_id()).alias("has_own_key"),
        passes_all_rules(rules).alias("is_valid"),
    )
    return (
        read_fields(stored, payload_format)
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("has_own_key")).alias("wrong_keys"),
            count_if(fields != col("stored_fields")).alias("altered_rows"),
            count_if(~col("is_valid")).alias("invalid_rows"),
        )
    )


def reconcile_layers(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count each bronze file's records found in silver only, quarantine only, both or neither."""
    records = bronze.groupBy("source_file", record_id().alias("record_id")).agg(
        count("*").alias("copies")
    )
    silver_ids = silver.select("record_id", lit(True).alias("accepted"))
    quarantine_ids = quarantine.select(
        "record_id", lit(True).alias("rejected")
    ).distinct()
    in_silver = col("accepted").isNotNull()
    in_quarantine = col("rejected").isNotNull()
    return (
        records.join(silver_ids, "record_id", "left")
        .join(quarantine_ids, "record_id", "left")
        .groupBy("source_file")
        .agg(
            F.sum("copies").alias("bronze_rows"),
            count("*").alias("records"),
            count_if(in_silver & ~in_quarantine).alias("silver_only"),
            count_if(~in_silver & in_quarantine).alias("quarantine_only"),
            count_if(in_silver & in_quarantine).alias("in_both"),
            count_if(~in_silver & ~in_quarantine).alias("unaccounted"),
        )
    )


def collapsed_runs(
    bronze: DataFrame,
    rules: Rules = AGENT_LOG_RULES,
    payload_format: PayloadFormat = AGENT_LOG_FORMAT,
) -> DataFrame:
    """Count the valid rows per agent that are dropped by deduplication on the record key.

    `reread_rows` are true duplicates from reingesting a file. `repeated_rows` are identical lines within one load,
    which may represent separate runs.
    """
    records = bronze.groupBy("source_file", "raw_payload").agg(
        count("*").alias("copies"), count_distinct("ingested_at").alias("loads")
    )
    with limit_task_size(records):
        records = materialize(records)
    return (
        read_fields(records, payload_format)
        .filter(passes_all_rules(rules))
        .groupBy("agent_id")
        .agg(
            F.sum("copies").alias("valid_rows"),
            count("*").alias("records"),
            F.sum(col("loads") - 1).alias("reread_rows"),
            F.sum(col("copies") - col("loads")).alias("repeated_rows"),
        )
    )


def resent_files(
    bronze: DataFrame, min_overlap: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Transitively group files whose distinct lines have a Jaccard similarity of at least `min_overlap`."""
    # Identify lines by the first 128 bits of SHA-256, the hash function already used for record IDs.
    line_hash = unhex(substring(sha2("raw_payload", 256), 1, 32))
    file_groups = group_by_jaccard_similarity(
        bronze.select(col("source_file").alias("set_id"), line_hash.alias("item")),
        min_overlap,
    )
    group_sizes = materialize(
        file_groups.groupBy("group_id").agg(count("*").alias("group_files"))
    )
    return join_lookup(file_groups, group_sizes, "group_id").select(
        col("set_id").alias("source_file"),
        col("size").alias("distinct_lines"),
        col("group_id").alias("group_file"),
        "group_files",
    )
