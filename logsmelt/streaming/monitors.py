"""Streaming monitoring tables for on-call: hourly data quality, agent failure alerts and agent active periods.

Late data is never dropped, since archives are backfilled weeks later. Windows are therefore never finalized, and
Spark's state store would grow without bound. These jobs avoid the state store: each adds its micro-batch counts to a
stored table, in the same write that marks the batch as committed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    make_dt_interval,
)

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.runs import has_status, is_success
from logsmelt.functions.times import ingest_hour
from logsmelt.lake import Lake
from logsmelt.log_format import AGENT_LOG_RULES, TIMEOUT
from logsmelt.operators.lookup import join_unique
from logsmelt.operators.parse import read_fields
from logsmelt.operators.periods import compute_daily_spans, merge_spans
from logsmelt.operators.quality import passes_rule, passes_all_rules
from logsmelt.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from logsmelt.session import run_concurrently
from logsmelt.sources.scratch import staged
from logsmelt.sources.table import Table
from logsmelt.sources.writes import replace_rows
from logsmelt.streaming.job import Batch, StreamJob

HOURLY_QUALITY_SCHEMA = schema_of(
    source_system=STRING,
    window_start=TIMESTAMP,
    total_rows=LONG,
    invalid_rows=LONG,
    bad_agent_rows=LONG,
    bad_status_rows=LONG,
    bad_duration_rows=LONG,
    quarantine_ratio=DOUBLE,
    alarm=BOOLEAN,
)
FAILURE_ALERTS_SCHEMA = schema_of(
    agent_id=STRING,
    window_start=TIMESTAMP,
    runs=LONG,
    unsuccessful_runs=LONG,
    timeout_runs=LONG,
    failure_rate=DOUBLE,
)
ACTIVE_PERIODS_SCHEMA = schema_of(
    agent_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    runs=LONG,
    unsuccessful_runs=LONG,
)

# The only run columns the agent monitors need.
RUN_COLUMNS = ("agent_id", "execution_status", "ingested_at")

_WINDOW_HOURS, _SLIDE_HOURS = 24, 6

_FAULT_RULES = {
    "bad_agent_rows": "agent_id_present",
    "bad_status_rows": "status_in_vocabulary",
    "bad_duration_rows": "duration_non_negative",
}


def hourly_quality_table(lake: Lake) -> Table:
    return lake.serving_table("hourly_quality", HOURLY_QUALITY_SCHEMA)


def failure_alerts_table(lake: Lake) -> Table:
    return lake.serving_table("failure_alerts", FAILURE_ALERTS_SCHEMA)


def failure_windows_table(lake: Lake) -> Table:
    """Return the table of run counts per agent and window, including windows that raised no alert."""
    return lake.serving_table("failure_windows", FAILURE_ALERTS_SCHEMA)


def active_periods_table(lake: Lake) -> Table:
    return lake.serving_table("active_periods", ACTIVE_PERIODS_SCHEMA)


def monitor_quality(lake: Lake, bronze: DataFrame) -> StreamJob:
    """Count rule violations in a bronze stream per source and hour, setting an alarm above the lake's threshold."""
    table = hourly_quality_table(lake)
    key = ["source_system", "window_start"]
    violation_counts = [
        count_if(~passes_rule(AGENT_LOG_RULES[rule])).alias(name)
        for name, rule in _FAULT_RULES.items()
    ]
    invalid_count = count_if(~passes_all_rules(lake.config.rules)).alias("invalid_rows")

    def upsert_batch(batch: Batch) -> None:
        if not batch.is_missing_from(table):
            return
        parsed = read_fields(batch.rows, lake.config.payload_format).withColumn(
            "window_start", ingest_hour()
        )
        with staged(
            parsed.groupBy(key).agg(
                count("*").alias("total_rows"), invalid_count, *violation_counts
            ),
            lake.spark,
        ) as counts:
            hourly = _add_stored_counts(table, counts, key).withColumn(
                "quarantine_ratio", ratio_or_zero("invalid_rows", "total_rows")
            )
            hourly = hourly.withColumn(
                "alarm", col("quarantine_ratio") > lake.config.max_quarantine_ratio
            )
            replace_rows(table, counts.select(key), hourly, batch.bookmark)

    return StreamJob(bronze, lake.checkpoint(table.folder.name), upsert_batch)


def alert_on_failures(
    lake: Lake, runs: DataFrame, min_failures: int = 2, max_failure_rate: float = 0.25
) -> StreamJob:
    """From a stream of runs, maintain one alert per agent and 24-hour sliding window (6-hour slide) that breaches
    the failure thresholds. An alert is retracted if later runs bring the failure rate back within the limit.
    """
    alerts = failure_alerts_table(lake)
    windows = failure_windows_table(lake)
    key = ["agent_id", "window_start"]
    is_alert = (col("unsuccessful_runs") >= min_failures) & (
        col("failure_rate") > max_failure_rate
    )

    def upsert_batch(batch: Batch) -> None:
        pending_tables = [
            table for table in (alerts, windows) if batch.is_missing_from(table)
        ]
        if not pending_tables:
            return
        # If the job stopped between the two writes, the stored counts may already include this batch.
        totals = _add_stored_counts(
            windows,
            _count_runs_by_window(batch.rows, weight=int(windows in pending_tables)),
            key,
        )
        with staged(
            totals.withColumn(
                "failure_rate", ratio_or_zero("unsuccessful_runs", "runs")
            ),
            lake.spark,
        ) as totals:
            keys = totals.select(key)
            updates = {alerts: totals.filter(is_alert), windows: totals}
            writes = [
                partial(replace_rows, table, keys, updates[table], batch.bookmark)
                for table in pending_tables
            ]
            run_concurrently(lake.spark, *writes)

    return StreamJob(
        runs.select(*RUN_COLUMNS), lake.checkpoint(alerts.folder.name), upsert_batch
    )


def track_active_periods(lake: Lake, runs: DataFrame) -> StreamJob:
    """Sessionize a stream of runs into active periods per agent, split on inactivity gaps of more than a day.

    A late-arriving run can extend or merge periods, so none is ever final. State is kept in the table because a
    session window would have to either drop late runs or emit all periods in every batch.
    """
    table = active_periods_table(lake)

    def upsert_batch(batch: Batch) -> None:
        if batch.is_missing_from(table):
            with staged(compute_daily_spans(batch.rows), lake.spark) as spans:
                agents = spans.select("agent_id").distinct()
                existing = table.read().join(agents, "agent_id", "left_semi")
                replace_rows(
                    table,
                    agents,
                    merge_spans(existing.unionByName(spans)),
                    batch.bookmark,
                )

    return StreamJob(
        runs.select(*RUN_COLUMNS), lake.checkpoint(table.folder.name), upsert_batch
    )


def _count_runs_by_window(runs: DataFrame, weight: int) -> DataFrame:
    """Count runs per agent and sliding window, pre-aggregating into 6-hour buckets so only the counts are exploded."""
    bucket_start = ingest_hour() - make_dt_interval(
        hours=hour("ingested_at") % _SLIDE_HOURS
    )
    conditions = {
        "runs": lit(True),
        "unsuccessful_runs": ~is_success(),
        "timeout_runs": has_status(TIMEOUT),
    }
    buckets = runs.groupBy("agent_id", bucket_start.alias("slot")).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    starts = [
        col("slot") - make_dt_interval(hours=lit(offset))
        for offset in range(0, _WINDOW_HOURS, _SLIDE_HOURS)
    ]
    windows = buckets.withColumn("window_start", explode(array(*starts))).groupBy(
        "agent_id", "window_start"
    )
    return windows.agg(*[(F.sum(name) * weight).alias(name) for name in conditions])


def _add_stored_counts(table: Table, counts: DataFrame, key: list[str]) -> DataFrame:
    """Add the stored counts for matching keys to a batch's counts, which must have one row per key."""
    existing = join_unique(
        table.read(), counts.select(key), key, "left_semi", count_keys=True
    ).select(*counts.columns)
    return (
        existing.union(counts)
        .groupBy(key)
        .agg(*[F.sum(name).alias(name) for name in counts.drop(*key).columns])
    )
