"""Gold layer: per-agent KPIs for dashboards."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from logsmelt.functions.times import ingest_date, ingested_on, utc_now
from logsmelt.lake import Lake
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.performance import agent_performance
from logsmelt.schemas import DAILY_GOLD, INT, LONG, STRING, schema_of
from logsmelt.sources.draft import Bookmarks
from logsmelt.sources.table import ABSENT_VERSION, Table
from logsmelt.sources.writes import (
    append,
    overwrite,
    overwrite_partitions,
    replace_rows,
)

logger = logging.getLogger(__name__)

# Net changes in run counts up to silver version `changed_in`. Negative counts represent removed runs.
RUN_COUNTS_SCHEMA = schema_of(
    agent_id=STRING, execution_status=STRING, duration_ms=INT, runs=LONG, changed_in=INT
)

_RUN_COUNT_KEYS = ("agent_id", "execution_status", "duration_ms")
_SILVER_VERSION_KEY = "silver version"


def rebuild_gold(lake: Lake) -> int:
    """Recompute every agent's KPIs from silver and overwrite gold. Return the number of agents."""
    version = lake.silver.current()
    kpis = agent_performance(lake.silver.read(version))
    agent_count = overwrite(
        lake.gold, _with_computed_at(kpis), {_SILVER_VERSION_KEY: version.number}
    )
    logger.info("Stored %d agents in %s", agent_count, lake.config.gold_table)
    return agent_count


def refresh_gold(lake: Lake) -> None:
    """Incrementally refresh gold for the agents whose runs changed. Other agents keep their `computed_at`.

    Only the silver files changed by an upsert, retraction or restore are read. Their net changes are appended to the
    run counts table, from which the affected agents' KPIs are recomputed exactly. Agents with no remaining runs are
    deleted from gold.
    """
    latest_version = lake.silver.current().number
    processed_version = _get_processed_silver_version(lake.gold)
    if processed_version == latest_version:
        return
    table = run_counts_table(lake)
    bookmarks = {_SILVER_VERSION_KEY: latest_version}
    # After `rebuild_gold`, catch the counts up to gold first so that already processed changes are not treated as new.
    for version in (processed_version, latest_version):
        if (counted_version := _get_processed_silver_version(table)) < version:
            changes = _compute_net_changes(
                lake.silver, counted_version, version
            ).withColumn("changed_in", lit(version))
            append(table, changes, {_SILVER_VERSION_KEY: version})
    counts = table.read()
    if processed_version == ABSENT_VERSION:
        overwrite(lake.gold, _compute_kpis(counts), bookmarks)
    else:
        agents = (
            counts.filter(col("changed_in") > processed_version)
            .select("agent_id")
            .distinct()
        )
        replace_rows(
            lake.gold,
            agents,
            _compute_kpis(join_lookup(counts, agents, "agent_id", "left_semi")),
            bookmarks,
        )


def run_counts_table(lake: Lake) -> Table:
    """Return the `refresh_gold` state table. Compacted, it scales with distinct durations per agent, not with runs."""
    return lake.table(f"{lake.config.gold_table}_run_counts", RUN_COUNTS_SCHEMA)


def compact_run_counts(lake: Lake) -> None:
    """Aggregate the changes appended by refreshes, provided that all of them have been applied to gold."""
    table = run_counts_table(lake)
    if table.exists() and (
        version := _get_processed_silver_version(table)
    ) <= _get_processed_silver_version(lake.gold):
        overwrite(
            table,
            _sum_run_counts(table.read()).withColumn("changed_in", lit(version)),
            {_SILVER_VERSION_KEY: version},
        )


def read_gold(lake: Lake) -> DataFrame:
    """Read gold sorted by total runs, descending. Sorting happens on read because files do not guarantee an order."""
    return lake.gold.read().orderBy(desc("total_runs"), "agent_id")


def daily_gold_table(lake: Lake) -> Table:
    """Return the table of daily per-agent KPIs, partitioned by ingest date."""
    return lake.table(
        f"{lake.config.gold_table}_daily", DAILY_GOLD, partition_by="ingest_date"
    )


def write_daily_gold(
    lake: Lake,
    silver: DataFrame,
    days: Collection[date] = (),
    bookmarks: Bookmarks | None = None,
) -> None:
    """Overwrite the partitions for `days` (even if empty) and the dates in `silver`, which must hold all their runs."""
    kpis = agent_performance(
        silver.withColumn("ingest_date", ingest_date()), ["agent_id", "ingest_date"]
    )
    overwrite_partitions(
        daily_gold_table(lake), _with_computed_at(kpis), days, bookmarks
    )


def refresh_daily_gold(lake: Lake) -> None:
    """Overwrite the partitions changed since the last refresh, including a moved record's old and new dates."""
    table = daily_gold_table(lake)
    version = lake.silver.current()
    processed_version = _get_processed_silver_version(table)
    runs = lake.silver.read(version)
    if processed_version == version.number:
        return
    if processed_version == ABSENT_VERSION:
        days = [
            date.fromisoformat(table.partition_of(part))
            for part in table.current().parts
        ]
    else:
        changes = _compute_net_changes(
            lake.silver, processed_version, version.number, ingest_date().alias("day")
        )
        days = [day for (day,) in changes.select("day").distinct().collect()]
        runs = runs.filter(ingested_on(days))
    write_daily_gold(lake, runs, days, {_SILVER_VERSION_KEY: version.number})


def _get_processed_silver_version(table: Table) -> int:
    return table.current().bookmarks.get(_SILVER_VERSION_KEY, ABSENT_VERSION)


def _compute_net_changes(
    silver: Table, old: int, new: int, *extra_keys: Column
) -> DataFrame:
    """Return the net change in `runs` per key between two silver versions. Rows rewritten unchanged cancel out."""
    removed, added = silver.read_difference(silver.version(old), silver.version(new))
    keys = [*_RUN_COUNT_KEYS, *extra_keys]
    return _sum_run_counts(
        added.select(*keys, lit(1).alias("runs")).union(removed.select(*keys, lit(-1)))
    )


def _sum_run_counts(counts: DataFrame) -> DataFrame:
    keys = counts.drop("runs", "changed_in").columns
    return counts.groupBy(keys).agg(F.sum("runs").alias("runs")).filter("runs != 0")


def _compute_kpis(counts: DataFrame) -> DataFrame:
    """Compute KPIs from signed run counts, which net out in the weighted sums and need no pre-aggregation."""
    return _with_computed_at(
        agent_performance(counts, weight="runs").filter("total_runs > 0")
    )


def _with_computed_at(kpis: DataFrame) -> DataFrame:
    return kpis.withColumn("computed_at", utc_now())
