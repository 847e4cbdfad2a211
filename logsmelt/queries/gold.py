"""Gold-layer queries: full rebuilds, incremental refreshes, and daily, sketch-based and supplier metrics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnan, when

from logsmelt.lake import Lake
from logsmelt.operators.performance import compute_entity_performance
from logsmelt.operators.sketches import estimate_active_agents, estimate_weekly_latency
from logsmelt.plans import gold, summaries
from logsmelt.plans.maintenance import retract_bad_files
from logsmelt.plans.silver import load_without_gate
from logsmelt.queries.sandbox import sandbox_lake
from logsmelt.sources.extract import BRONZE, QUARANTINE, SILVER, read


def gold_agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold and return each agent's run count, success rate and latency, ordered by run count descending."""
    lake = sandbox_lake(spark, data_dir, SILVER)
    gold.rebuild_gold(lake)
    return gold.read_gold(lake).drop("computed_at")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, upsert bronze into silver and refresh the affected agents. Return gold with previous run counts."""
    lake = sandbox_lake(spark, data_dir, SILVER)
    return _refresh_gold_after_change(
        lake, lambda: load_without_gate(lake, read(spark, data_dir, BRONZE))
    )


def gold_refresh_after_retraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, retract bad files and refresh the affected agents. Return gold with previous run counts."""
    lake = sandbox_lake(spark, data_dir, SILVER, QUARANTINE)
    return _refresh_gold_after_change(lake, lambda: retract_bad_files(lake))


def agent_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold metrics per agent and ingest date, partitioned by date, and return the table."""
    lake = sandbox_lake(spark, data_dir)
    gold.write_daily_gold(lake, read(spark, data_dir, SILVER))
    return gold.daily_gold_table(lake).read().drop("computed_at")


def approx_latency_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily latency summaries per agent and estimate weekly percentiles from them, accurate to within 1%."""
    lake = sandbox_lake(spark, data_dir)
    summaries.write_latency_summaries(lake, read(spark, data_dir, SILVER))
    return estimate_weekly_latency(
        summaries.latency_summaries_table(lake).read(),
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
    )


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily agent sketches and estimate daily, weekly and all-time distinct agent counts from them."""
    lake = sandbox_lake(spark, data_dir)
    summaries.write_agent_summaries(lake, read(spark, data_dir, SILVER))
    return estimate_active_agents(summaries.agent_summaries_table(lake).read())


def supplier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold metrics per supplier: completion rate and exact statistics of quantities floored to integers."""
    quantity = when(~isnan("l_quantity"), floor("l_quantity").try_cast("int"))
    line_items = read(spark, data_dir, "lineitem").withColumn("quantity", quantity)
    return compute_entity_performance(
        line_items, ["l_suppkey"], "l_linestatus", "F", "quantity"
    ).toDF(
        "l_suppkey",
        "total_lines",
        "finished_lines",
        "finished_rate",
        "avg_quantity",
        "p95_quantity",
        "max_quantity",
    )


def _refresh_gold_after_change(
    lake: Lake, update_silver: Callable[[], object]
) -> DataFrame:
    gold.refresh_gold(lake)
    previous = lake.gold.read().select(
        "agent_id", col("total_runs").alias("previous_runs")
    )
    update_silver()
    gold.refresh_gold(lake)
    return (
        lake.gold.read()
        .drop("computed_at")
        .join(previous, "agent_id", "left")
        .fillna(0, "previous_runs")
    )
