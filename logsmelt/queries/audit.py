"""Audit queries across the landing folder and the medallion layers."""

from pyspark.sql import DataFrame, SparkSession

from logsmelt.reports import audit, drift
from logsmelt.sources.extract import BRONZE, LANDING_LINES, QUARANTINE, SILVER, read


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List landing files that have not been ingested into bronze or have changed since ingestion."""
    return audit.file_backlog(
        read(spark, data_dir, LANDING_LINES), read(spark, data_dir, BRONZE)
    )


def feed_ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours in each feed's ingestion into bronze."""
    return audit.feed_gaps(read(spark, data_dir, BRONZE))


def silver_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver rows per file whose key or fields do not match their raw payload, or that fail the current rules."""
    return audit.silver_integrity(read(spark, data_dir, SILVER))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze records per file that are in silver, quarantine, both or neither."""
    return audit.reconcile_layers(
        *[read(spark, data_dir, table) for table in (BRONZE, SILVER, QUARANTINE)]
    )


def collapsed_runs_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines dropped by deduplication on the record key, per agent and with the reasons."""
    return audit.collapsed_runs(read(spark, data_dir, BRONZE))


def resent_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group resent or overlapping files with different names, whose runs are double-counted in silver."""
    return audit.resent_files(read(spark, data_dir, BRONZE))


def incoming_duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each agent's pending bronze durations for statistically significant drift from silver."""
    return drift.duration_drift(
        read(spark, data_dir, BRONZE), read(spark, data_dir, SILVER)
    )
