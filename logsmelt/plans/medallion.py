"""The end-to-end medallion pipeline: setup, bronze, silver, gold."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from logsmelt.config import LakeConfig
from logsmelt.lake import Lake
from logsmelt.operators.quality import QualityCounts
from logsmelt.plans.bronze import ingest_new_files
from logsmelt.plans.gold import rebuild_gold, refresh_daily_gold
from logsmelt.plans.silver import clean_bronze, load_dates


@dataclass(frozen=True)
class RunReport:
    """Metrics from each task of a pipeline run."""

    landed_lines: int
    quality: QualityCounts
    agents: int


def run_medallion(
    spark: SparkSession,
    config: LakeConfig,
    *,
    environment: str | None = None,
    ingest: Callable[[Lake], int] = ingest_new_files,
    on_progress: Callable[[str], None] = lambda step: None,
) -> RunReport:
    """Process the landing files through bronze, quarantine and silver into per-agent KPIs in gold.

    Tasks exchange data only through persisted tables, and any failure (including `QualityGateError`) stops downstream
    tasks. Every write is atomic, so an interrupted run is safe to retry. If the rules in `config` have changed since
    the last run, all of bronze is revalidated. The four tables' catalog entries are updated after each write.

    `ingest` is one of the jobs in `logsmelt.plans.bronze`. `on_progress` is called as each step is committed, with
    'setup', 'bronze', 'quarantine' (if there were rows to validate), 'silver' and 'gold'.
    """
    lake = Lake(spark, config, environment)
    lake.set_up()
    on_progress("setup")
    landed_lines = ingest(lake)
    on_progress("bronze")
    quality_counts = clean_bronze(
        lake, after_quarantine=lambda: on_progress("quarantine")
    )
    on_progress("silver")
    agent_count = rebuild_gold(lake)
    on_progress("gold")
    return RunReport(landed_lines, quality_counts, agent_count)


def run_dates(
    spark: SparkSession,
    config: LakeConfig,
    days: Collection[date],
    *,
    environment: str | None = None,
) -> dict[date, QualityCounts]:
    """Load the given ingest dates into silver and daily gold. Return counts for the dates that failed the quality gate.

    No other bronze partitions are read. In daily gold, only partitions with added or removed runs are overwritten.
    """
    lake = Lake(spark, config, environment)
    lake.set_up()
    counts_by_day = load_dates(lake, days)
    refresh_daily_gold(lake)
    return {
        day: counts
        for day, counts in counts_by_day.items()
        if counts.exceeds(config.max_quarantine_ratio)
    }
