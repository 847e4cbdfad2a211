"""Reparse quarantined records, optionally repairing formatting errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, when

from logsmelt.functions.payload import strip_zero_fractions
from logsmelt.functions.text import trim_and_lower_ascii
from logsmelt.log_format import AGENT_LOG_FORMAT, PayloadFormat
from logsmelt.operators.merge import deduplicate_records
from logsmelt.operators.parse import read_fields, with_column_once


def reparse_records(
    quarantine: DataFrame, payload_format: PayloadFormat = AGENT_LOG_FORMAT
) -> DataFrame:
    """Deduplicate and reparse quarantined records, keeping the latest ingested row and earliest `quarantined_at`."""
    lines = quarantine.select(
        "record_id", "raw_payload", "source_file", "ingested_at", "quarantined_at"
    )
    records = deduplicate_records(lines, first_rejected_at="min(quarantined_at)").drop(
        "quarantined_at"
    )
    return read_fields(
        records.withColumnRenamed("first_rejected_at", "quarantined_at"), payload_format
    )


def repair_records(
    quarantine: DataFrame, payload_format: PayloadFormat = AGENT_LOG_FORMAT
) -> DataFrame:
    """Deduplicate, reparse and normalize quarantined records without applying quality rules.

    The status is trimmed and lowercased, and a duration written as "45" or 45.0 becomes 45. The record's key and raw
    payload are unchanged.
    """
    duration_text = from_json(
        strip_zero_fractions(col("raw_payload")), "duration_ms string"
    )["duration_ms"]
    parsed = with_column_once(
        reparse_records(quarantine, payload_format), "duration_text", duration_text
    )
    duration = col("duration_text")
    return parsed.withColumns(
        {
            "execution_status": trim_and_lower_ascii(col("execution_status")),
            "duration_ms": when(
                duration.rlike(r"\A[0-9]+\z"), duration.try_cast("int")
            ),
        }
    ).select(*payload_format.silver_schema.names)
