"""Queries for bronze data quality, quarantine triage and rule-based validation of the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from logsmelt.log_format import AGENT_LOG_RULES, MAX_QUARANTINE_RATIO, STATUSES
from logsmelt.models.templates import line_templates
from logsmelt.operators.parse import parse_payloads
from logsmelt.operators.quality import Rules, passes_all_rules, tag_failures
from logsmelt.plans.validation import quarantine_schema, split_by_quality
from logsmelt.queries.sandbox import reporting_gate_failure, sandbox_lake
from logsmelt.reports import payloads, quality, quarantine
from logsmelt.sources.extract import BRONZE, QUARANTINE, SILVER, read

# Proposed rules: allow cancelled runs, but reject space-padded agent IDs and runs longer than ten minutes.
CANDIDATE_RULES = {
    **AGENT_LOG_RULES,
    "status_in_vocabulary": f"execution_status IN {(*STATUSES, 'cancelled')}",
    "agent_id_unpadded": "agent_id = trim(agent_id)",
    "duration_plausible": "duration_ms <= 600000",
}

ORDER_RULES = {
    "customer_present": "o_custkey IS NOT NULL",
    "status_in_vocabulary": "o_orderstatus IN ('F', 'O', 'P')",
    "price_non_negative": "o_totalprice >= 0 AND NOT isnan(o_totalprice)",
    "priority_specified": "o_orderpriority IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '5-LOW')",
}


def quality_tag_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each bronze row with the names of the rules it fails."""
    return tag_failures(
        parse_payloads(read(spark, data_dir, BRONZE)), AGENT_LOG_RULES
    ).select(
        "record_id",
        "ingested_at",
        "agent_id",
        "execution_status",
        "duration_ms",
        "dq_failed_rules",
        "is_valid",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row bronze summary: totals, failures per rule, quarantine ratio and quality gate result."""
    return quality.overall_quality(read(spark, data_dir, BRONZE))


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality gate per file and load to detect bad files masked by the overall ratio."""
    return quality.quality_by_load(read(spark, data_dir, BRONZE))


def quality_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily quarantine ratio, flagging bad days that a table-level quality gate would miss."""
    return quality.quality_by_day(read(spark, data_dir, BRONZE))


def approx_gate_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's quarantine ratio from a sample to detect problems before parsing a large backlog."""
    return quality.estimate_quality_by_feed(read(spark, data_dir, BRONZE))


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    current: Rules = AGENT_LOG_RULES,
    candidate: Rules = CANDIDATE_RULES,
) -> DataFrame:
    """Count the bronze rows per feed whose validation result would change under the candidate rules."""
    return quality.compare_rules(read(spark, data_dir, BRONZE), current, candidate)


def payload_defect_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the root causes of invalid lines per feed."""
    return payloads.diagnose_defects(read(spark, data_dir, BRONZE))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payload key and value type, when it was first seen, and whether it matches the declared schema."""
    return payloads.schema_drift(read(spark, data_dir, BRONZE))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quarantined rows by combination of failed rules, with a count, time range and example for each."""
    return quarantine.reason_summary(read(spark, data_dir, QUARANTINE))


def quarantine_unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unknown statuses with the number of agents sending each and the closest known status."""
    return quarantine.unknown_statuses(read(spark, data_dir, QUARANTINE))


def agent_rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each agent's records that were quarantined."""
    return quarantine.rejection_rates(
        read(spark, data_dir, SILVER), read(spark, data_dir, QUARANTINE)
    )


def approx_frequent_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line patterns that each account for at least 0.5% of the quarantine table."""
    return quarantine.frequent_line_shapes(read(spark, data_dir, QUARANTINE))


def corrupt_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from quarantined non-JSON lines, masking variable tokens."""
    return line_templates(read(spark, data_dir, QUARANTINE))


def orders_quality_split(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = ORDER_RULES,
    threshold: float = MAX_QUARANTINE_RATIO,
) -> DataFrame:
    """Validate orders and return their destinations: 'clean', 'quarantine', or 'held' (blocked by the quality gate)."""
    lake = sandbox_lake(spark, data_dir)
    orders = read(spark, data_dir, "orders")
    clean_table = lake.table("silver.orders_clean", orders.schema)
    quarantine_table = lake.table(
        "silver.orders_quarantine", quarantine_schema(orders.schema)
    )
    with reporting_gate_failure():
        split_by_quality(orders, rules, threshold, clean_table, quarantine_table)
    valid, destination = (
        (clean_table.read(), "clean")
        if clean_table.exists()
        else (orders.filter(passes_all_rules(rules)), "held")
    )
    invalid = quarantine_table.read().select(
        "o_orderkey", "dq_failed_rules", lit("quarantine").alias("destination")
    )
    return invalid.union(valid.select("o_orderkey", array(), lit(destination)))
