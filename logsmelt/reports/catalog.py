"""Registry of named reports and models that run against a lake's current tables and configuration."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from logsmelt.lake import Lake
from logsmelt.models import (
    baseline,
    change_points,
    clusters,
    failure,
    templates,
    trend,
    volume,
)
from logsmelt.reports import (
    audit,
    drift,
    fleet,
    latency,
    payloads,
    quality,
    quarantine,
    reliability,
    usage,
)

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "quality": quality.overall_quality,
    "quality-by-load": quality.quality_by_load,
    "quality-by-day": quality.quality_by_day,
    "quality-estimate": quality.estimate_quality_by_feed,
    "defects": payloads.diagnose_defects,
    "schema-drift": payloads.schema_drift,
    "duration-drift": drift.duration_drift,
    "rejection-reasons": quarantine.reason_summary,
    "rejection-rates": quarantine.rejection_rates,
    "unknown-statuses": quarantine.unknown_statuses,
    "frequent-bad-lines": quarantine.frequent_line_shapes,
    "line-templates": templates.line_templates,
    "feed-gaps": audit.feed_gaps,
    "reconciliation": audit.reconcile_layers,
    "silver-integrity": audit.silver_integrity,
    "collapsed-runs": audit.collapsed_runs,
    "resent-files": audit.resent_files,
    "latency-percentiles": latency.percentiles_by_outcome,
    "latency-histogram": latency.histogram,
    "latency-baseline": baseline.clipped_baseline,
    "latency-trend": trend.latency_trend,
    "latency-levels": change_points.latency_levels,
    "slowest-runs": latency.slowest_runs,
    "outlier-runs": latency.outlier_runs,
    "timeout-headroom": latency.timeout_headroom,
    "breach-episodes": latency.breach_episodes,
    "status-rollup": reliability.status_rollup,
    "failure-pareto": reliability.failure_pareto,
    "incident-hours": reliability.incident_hours,
    "rolling-week": reliability.rolling_week,
    "weekly-regressions": reliability.weekly_regressions,
    "liveness": fleet.liveness,
    "name-variants": fleet.name_variants,
    "peer-groups": clusters.behaviour_clusters,
    "failure-scores": failure.score_latest_week,
    "volume-backtest": volume.backtest_latest_week,
    "token-usage": usage.token_usage,
    "error-causes": usage.error_causes,
}


def run_report(lake: Lake, name: str) -> DataFrame:
    """Run the named report, injecting tables and config values by parameter name."""
    providers = {
        "bronze": lake.bronze.read,
        "silver": lake.silver.read,
        "quarantine": lake.quarantine.read,
        "rules": lambda: lake.config.rules,
        "threshold": lambda: lake.config.max_quarantine_ratio,
        "payload_format": lambda: lake.config.payload_format,
    }
    report_params = inspect.signature(REPORTS[name]).parameters
    return REPORTS[name](
        **{
            param: provider()
            for param, provider in providers.items()
            if param in report_params
        }
    )
