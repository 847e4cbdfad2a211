"""Queries for agent latency, reliability, activity and cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsmelt.log_format import AGENT_LOG_RULES, WIDE_AGENT_LOG_FORMAT
from logsmelt.models import baseline, change_points, clusters, failure, trend, volume
from logsmelt.operators.parse import read_fields
from logsmelt.operators.quality import passes_all_rules
from logsmelt.reports import fleet, latency, reliability, usage
from logsmelt.sources.extract import BRONZE, SILVER, read


def agent_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per agent and outcome for SLA reports."""
    return latency.percentiles_by_outcome(read(spark, data_dir, SILVER))


def agent_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each agent's runs in ten fixed latency buckets for heat maps."""
    return latency.histogram(read(spark, data_dir, SILVER))


def slowest_runs_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's five slowest runs, for drilling down from a metric to its log lines."""
    return latency.slowest_runs(read(spark, data_dir, SILVER))


def latency_outlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs that are high-latency outliers for their agent."""
    return latency.outlier_runs(read(spark, data_dir, SILVER))


def sla_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which an agent's daily p95 latency exceeded ten seconds."""
    return latency.breach_episodes(read(spark, data_dir, SILVER))


def agent_timeout_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each agent's time limit from its timeouts and report how close its successful runs come to it."""
    return latency.timeout_headroom(read(spark, data_dir, SILVER))


def fleet_incident_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet failures by hour, flagging hours when many agents failed at once, as in a shared outage."""
    return reliability.incident_hours(read(spark, data_dir, SILVER))


def fleet_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up outcome counts and total duration by agent and week, with subtotals and a fleet total."""
    return reliability.status_rollup(read(spark, data_dir, SILVER))


def agent_failure_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by their share of the fleet's unsuccessful runs to prioritize fixes."""
    return reliability.failure_pareto(read(spark, data_dir, SILVER))


def agent_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's success rate, tail latency and error budget usage over a rolling seven-day window."""
    return reliability.rolling_week(read(spark, data_dir, SILVER))


def agent_weekly_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly metrics per agent, flagging week-over-week regressions in reliability or latency."""
    return reliability.weekly_regressions(read(spark, data_dir, SILVER))


def agent_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify agents as new, active or silent. Gold cannot show this: an agent that stops logging keeps its KPIs."""
    return fleet.liveness(read(spark, data_dir, SILVER))


def agent_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the name variants that split an agent's metrics to the most frequent spelling."""
    return fleet.name_variants(read(spark, data_dir, SILVER))


def latency_baseline_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's baseline latency range, excluding outliers, for setting alert thresholds."""
    return baseline.clipped_baseline(read(spark, data_dir, SILVER))


def agent_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each agent's log latency over time to detect gradual drift."""
    return trend.latency_trend(read(spark, data_dir, SILVER))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each agent's history at change points into segments of stable latency."""
    return change_points.latency_levels(read(spark, data_dir, SILVER))


def agent_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into four peer groups by failure profile and latency."""
    return clusters.behaviour_clusters(read(spark, data_dir, SILVER))


def run_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of the latest week's runs with a model trained on earlier runs."""
    return failure.score_latest_week(read(spark, data_dir, SILVER))


def agent_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agent's daily run counts for the latest week from earlier data, alongside the actuals."""
    return volume.backtest_latest_week(read(spark, data_dir, SILVER))


def agent_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize used and wasted tokens per agent from the bronze records that report token counts."""
    return usage.token_usage(_read_wide_records(spark, data_dir))


def run_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure causes from the error messages in bronze, with the most affected agent for each."""
    return usage.error_causes(_read_wide_records(spark, data_dir))


def _read_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid, deduplicated bronze records with the optional fields that the extract's silver table lacks."""
    grouped_lines = read(spark, data_dir, BRONZE).groupBy("source_file", "raw_payload")
    records = grouped_lines.agg(F.max("ingested_at").alias("ingested_at"))
    return read_fields(records, WIDE_AGENT_LOG_FORMAT).filter(
        passes_all_rules(AGENT_LOG_RULES)
    )
