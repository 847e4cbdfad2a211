"""Silver-layer load strategies and table maintenance queries."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from logsmelt.functions.times import ingest_date, utc_timestamp
from logsmelt.lake import Lake
from logsmelt.log_format import AGENT_LOG_RULES, STATUSES, WIDE_AGENT_LOG_FORMAT
from logsmelt.operators.merge import classify_upsert_changes
from logsmelt.operators.parse import parse_payloads
from logsmelt.operators.quality import Rules, passes_all_rules
from logsmelt.plans import maintenance, silver
from logsmelt.queries.sandbox import reporting_gate_failure, sandbox_lake
from logsmelt.reports.audit import compute_control_totals
from logsmelt.sources.extract import BRONZE, QUARANTINE, SILVER, read
from logsmelt.sources.writes import register_external_data, create, restore

# The default rules, with three additional statuses allowed.
RELAXED_RULES = {
    **AGENT_LOG_RULES,
    "status_in_vocabulary": f"execution_status IN {(*STATUSES, 'cancelled', 'rate_limited', 'running')}",
}


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on the existing tables. Return silver, unchanged if the quality gate fails."""
    lake = sandbox_lake(spark, data_dir, BRONZE, SILVER, QUARANTINE)
    with reporting_gate_failure():
        silver.clean_bronze(lake)
    return lake.silver.read()


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, before silver and quarantine exist. Return silver, empty if the quality gate fails."""
    lake = sandbox_lake(spark, data_dir, BRONZE)
    with reporting_gate_failure():
        silver.clean_bronze(lake)
    return lake.silver.read()


def silver_quarantine_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job and return quarantine without `quarantined_at`. Newly rejected records are deduplicated."""
    lake = sandbox_lake(spark, data_dir, BRONZE, QUARANTINE)
    with reporting_gate_failure():
        silver.clean_bronze(lake)
    return lake.quarantine.read().drop("quarantined_at")


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of bronze into silver and return the change for each record."""
    valid = parse_payloads(read(spark, data_dir, BRONZE)).filter(
        passes_all_rules(AGENT_LOG_RULES)
    )
    return classify_upsert_changes(read(spark, data_dir, SILVER), valid)


def silver_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new bronze records into silver without rewriting existing rows. Return silver."""
    lake = sandbox_lake(spark, data_dir, BRONZE, SILVER)
    silver.insert_new_records(lake)
    return lake.silver.read()


def silver_backfill_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 7),
    last_day: date = date(2025, 4, 20),
) -> DataFrame:
    """Backfill a date range from bronze after an outage, without overwriting newer records. Return silver."""
    lake = sandbox_lake(spark, data_dir, BRONZE, SILVER)
    silver.backfill(lake, first_day, last_day)
    return lake.silver.read()


def silver_widen_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze, adding the trace, error, token and cache columns. Return silver."""
    lake = sandbox_lake(spark, data_dir, BRONZE)
    create(lake.silver)
    wide_schema_lake = Lake(
        spark, replace(lake.config, payload_format=WIDE_AGENT_LOG_FORMAT)
    )
    silver.rebuild(wide_schema_lake)
    return lake.silver.read()


def silver_version_history(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2025, 4, 21)
) -> DataFrame:
    """Upsert bronze in two batches and roll back the second. Return a summary of each of the four table versions."""
    lake = sandbox_lake(spark, data_dir, SILVER)
    bronze = read(spark, data_dir, BRONZE)
    is_before_cutoff = col("ingested_at") < utc_timestamp(second_load_from)
    silver.load_without_gate(lake, bronze.filter(is_before_cutoff))
    last_good_version = lake.silver.current()
    silver.load_without_gate(lake, bronze.filter(~is_before_cutoff))
    restore(lake.silver, last_good_version.number)
    return maintenance.get_version_history(lake.silver)


def silver_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a silver table made up of small daily files and return its control totals per agent."""
    lake = sandbox_lake(spark, data_dir)
    daily_loads_dir = lake.folder / "daily_loads"
    by_day = (
        read(spark, data_dir, SILVER)
        .withColumn("day", ingest_date())
        .hint("rebalance", "day")
    )
    by_day.write.partitionBy("day").parquet(daily_loads_dir.path)
    if daily_loads_dir.children():
        register_external_data(lake.silver, daily_loads_dir.path)
    maintenance.compact(lake.silver)
    return compute_control_totals(
        lake.silver.read(), "agent_id", F.sum("duration_ms").alias("total_duration_ms")
    )


def silver_retract_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the silver records of source files that were more than 25% invalid. Return silver."""
    lake = sandbox_lake(spark, data_dir, SILVER, QUARANTINE)
    maintenance.retract_bad_files(lake)
    return lake.silver.read()


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined records that have only formatting errors, replay them into silver and return them."""
    return maintenance.replay_repairable(
        sandbox_lake(spark, data_dir, SILVER, QUARANTINE)
    )


def quarantine_release_on_rule_change(
    spark: SparkSession, data_dir: str, rules: Rules = RELAXED_RULES
) -> DataFrame:
    """Move quarantined records that pass `rules` to silver, twice to check idempotency. Return each record's state."""
    lake = sandbox_lake(spark, data_dir, SILVER, QUARANTINE, rules=rules)
    revalidated = maintenance.release_valid_records(lake)
    maintenance.release_valid_records(lake)
    silver_ids = lake.silver.read().select("record_id", lit(True).alias("in_silver"))
    quarantine_counts = (
        lake.quarantine.read()
        .groupBy("record_id")
        .agg(count("*").alias("quarantine_rows"))
    )
    return (
        revalidated.select(
            *lake.silver.read().drop("raw_payload").columns, "dq_failed_rules"
        )
        .join(silver_ids, "record_id", "left")
        .join(quarantine_counts, "record_id", "left")
        .fillna({"in_silver": False, "quarantine_rows": 0})
    )


def quarantine_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only quarantine table by record, restore its failure reasons and return it."""
    lake = sandbox_lake(spark, data_dir, QUARANTINE)
    maintenance.consolidate_quarantine(lake)
    return lake.quarantine.read()
