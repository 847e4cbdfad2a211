"""End-to-end pipeline scenarios: initial load, daily run, reruns, interruptions and bad input."""

import logging
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from logsmelt.config import LakeConfig
from logsmelt.functions.times import utc_timestamp
from logsmelt.lake import Lake
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.quality import QualityCounts, QualityGateError, Rules
from logsmelt.plans.bronze import ingest_all_files
from logsmelt.plans.gold import daily_gold_table, read_gold, refresh_daily_gold
from logsmelt.plans.medallion import run_dates, run_medallion
from logsmelt.queries.quality import CANDIDATE_RULES
from logsmelt.queries.sandbox import PlannedStop, reporting_gate_failure, sandbox_lake
from logsmelt.reports.inventory import (
    lake_totals,
    count_records_lost_since,
    rows_by_agent,
    rows_by_file,
    table_sizes,
)
from logsmelt.sources.extract import BRONZE, LANDING_LINES, QUARANTINE, SILVER, read
from logsmelt.sources.landing import write_files
from logsmelt.sources.scratch import materialize, staged
from logsmelt.sources.writes import overwrite_partitions

logger = logging.getLogger(__name__)

SECOND_DELIVERY_DATE = date(2025, 4, 30)


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landing files in a new lake. Return gold, empty if the quality gate fails."""
    lake = sandbox_lake(spark, data_dir, LANDING_LINES)
    with reporting_gate_failure():
        run_medallion(spark, lake.config)
    return read_gold(lake).drop("computed_at")


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files into existing tables and process the backlog. Return gold, empty if the quality gate fails."""
    lake = sandbox_lake(spark, data_dir, LANDING_LINES, BRONZE, SILVER, QUARANTINE)
    with reporting_gate_failure():
        run_medallion(spark, lake.config, ingest=ingest_all_files)
    return read_gold(lake).drop("computed_at")


def medallion_rerun(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: date = SECOND_DELIVERY_DATE,
) -> DataFrame:
    """Run on the older files, then on the remaining files, then with no new input. Return row counts after each run."""
    lake = sandbox_lake(spark, data_dir)
    run_totals = []
    for run_no in chain(
        _simulate_deliveries(lake, data_dir, second_delivery_from), [3]
    ):
        with reporting_gate_failure():
            run_medallion(spark, lake.config)
        run_totals.append(lake_totals(lake).select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.union, run_totals)


def medallion_named_tables(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: date = SECOND_DELIVERY_DATE,
) -> DataFrame:
    """Run on the older files, then on all files. Return per-agent counts from the catalog tables after each run."""
    lake = sandbox_lake(
        spark,
        data_dir,
        environment=f"trial_{uuid4().hex}",
        catalog_schema=LakeConfig.catalog_schema,
    )
    table_names = lake.config.table_names
    snapshots = []
    try:
        for run_no in _simulate_deliveries(lake, data_dir, second_delivery_from):
            with reporting_gate_failure():
                run_medallion(spark, lake.config)
            agent_counts = rows_by_agent(
                *[spark.table(lake.catalog_name(name)) for name in table_names]
            )
            snapshots.append(
                materialize(agent_counts.select(lit(run_no).alias("run_no"), "*"))
            )
    finally:
        for schema in set(map(lake.schema_of, table_names)):
            spark.sql(f"DROP SCHEMA {schema} CASCADE")
    return reduce(DataFrame.union, snapshots)


def medallion_rule_change(
    spark: SparkSession, data_dir: str, changed_rules: Rules = CANDIDATE_RULES
) -> DataFrame:
    """Run with default, changed, then default rules. Return reclassified record counts and table totals per run."""
    lake = sandbox_lake(spark, data_dir, BRONZE)
    reports = []
    for run_no, rules in enumerate(
        [lake.config.rules, changed_rules, lake.config.rules], start=1
    ):
        quarantine_version = lake.quarantine.current()
        silver_version = lake.silver.current()
        counts = _run_and_get_counts(spark, replace(lake.config, rules=rules))
        reports.append(
            lake_totals(lake).select(
                lit(run_no).alias("run_no"),
                lit(counts.ratio).alias("quarantine_ratio"),
                lit(counts.exceeds(lake.config.max_quarantine_ratio)).alias(
                    "gate_tripped"
                ),
                lit(count_records_lost_since(lake.quarantine, quarantine_version))
                .cast("long")
                .alias("released_records"),
                lit(count_records_lost_since(lake.silver, silver_version))
                .cast("long")
                .alias("withdrawn_records"),
                expr("* EXCEPT (bronze_rows)"),
            )
        )
    return reduce(DataFrame.union, reports)


def medallion_run_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze into the existing silver table in two date batches, later dates first. Return daily gold."""
    lake = sandbox_lake(spark, data_dir, SILVER)
    overwrite_partitions(lake.bronze, read(spark, data_dir, BRONZE))
    refresh_daily_gold(lake)
    dates = sorted(
        date.fromisoformat(lake.bronze.partition_of(part))
        for part in lake.bronze.current().parts
    )
    for date_batch in (dates[len(dates) // 2 :], dates[: len(dates) // 2]):
        run_dates(spark, lake.config, date_batch)
    return daily_gold_table(lake).read().drop("computed_at")


def medallion_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt after the bronze write, again between quarantine and silver, then resume. Return row counts by file."""
    lake = sandbox_lake(spark, data_dir, LANDING_LINES)
    for last_step in ("bronze", "quarantine"):
        with suppress(PlannedStop):
            run_medallion(
                spark, lake.config, on_progress=partial(_stop_after, last_step)
            )
    with reporting_gate_failure():
        run_medallion(spark, lake.config)
    return rows_by_file(
        bronze_rows=lake.bronze,
        quarantine_rows=lake.quarantine,
        silver_rows=lake.silver,
    )


def medallion_gate_halt(
    spark: SparkSession, data_dir: str, threshold: float = 0.02
) -> DataFrame:
    """Run with a strict threshold and return the quarantine ratio, quality gate result and table row counts."""
    lake = sandbox_lake(
        spark, data_dir, LANDING_LINES, SILVER, max_quarantine_ratio=threshold
    )
    counts = _run_and_get_counts(spark, lake.config)
    return lake_totals(lake).select(
        lit(counts.ratio).alias("quarantine_ratio"),
        lit(counts.exceeds(threshold)).alias("gate_tripped"),
        "bronze_rows",
        "quarantine_rows",
        "silver_rows",
        "gold_rows",
    )


def medallion_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up dev and prod, run the pipeline in dev only, then repeat both setups. Return each table's row count."""
    prod = sandbox_lake(spark, data_dir, environment="prod")
    dev = Lake(spark, prod.config, environment="dev")
    dev.set_up()
    write_files(read(spark, data_dir, LANDING_LINES), dev.landing)
    with reporting_gate_failure():
        run_medallion(spark, prod.config, environment="dev")
    dev.set_up()
    prod.set_up()
    return table_sizes(dev).union(table_sizes(prod))


def _stop_after(last_step: str, step: str) -> None:
    if step == last_step:
        raise PlannedStop(f"Stopped after the {step} write")


def _run_and_get_counts(spark: SparkSession, config: LakeConfig) -> QualityCounts:
    try:
        return run_medallion(spark, config).quality
    except QualityGateError as exc:
        logger.error("The run failed. %s", exc)
        return exc.counts


def _simulate_deliveries(lake: Lake, data_dir: str, cutoff_date: date) -> Iterator[int]:
    """Write the landing files in two batches, older files first, yielding the batch number after each."""
    lines = read(lake.spark, data_dir, LANDING_LINES)
    is_before_cutoff = col("modified_at") < utc_timestamp(cutoff_date)
    with staged(
        lines.filter(is_before_cutoff).select("source_file").distinct()
    ) as first_batch_files:
        for batch_no, join_type in enumerate(["left_semi", "left_anti"], start=1):
            write_files(
                join_lookup(lines, first_batch_files, "source_file", join_type),
                lake.landing,
            )
            yield batch_no
