"""Row count reports for a lake's tables. Each report is pinned to the table versions current when it was created."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, lit, zeroifnull

from logsmelt.functions.payload import compact_record_key
from logsmelt.lake import Lake
from logsmelt.sources.table import Table, Version


def table_sizes(lake: Lake) -> DataFrame:
    """Return one row per main table with its `row_count`, which is 0 if the table does not exist."""
    counts = [
        table.read().agg(
            lit(lake.environment).alias("environment"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )
        for name, table in lake.tables.items()
    ]
    return reduce(DataFrame.union, counts)


def lake_totals(lake: Lake) -> DataFrame:
    """Return a single row with each main table's row count and the total run count in gold."""
    tables = {
        "bronze_rows": lake.bronze,
        "silver_rows": lake.silver,
        "quarantine_rows": lake.quarantine,
        "gold_rows": lake.gold,
    }
    gold_runs = zeroifnull(F.sum("total_runs")).alias("gold_total_runs")
    return _union_with_markers(tables).agg(
        *[count(name).alias(name) for name in tables], gold_runs
    )


def rows_by_file(**tables: Table) -> DataFrame:
    """Count rows per `source_file` in each table, naming each count column after its keyword argument."""
    return (
        _union_with_markers(tables)
        .groupBy("source_file")
        .agg(*[count(name).alias(name) for name in tables])
    )


def rows_by_agent(
    bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return each gold agent's row counts in the other layers. Bronze rows are attributed by joining to silver."""
    join_keys = ["source_file", "raw_payload"]
    agents_by_line = silver.groupBy(join_keys).agg(
        collect_set("agent_id").alias("agents")
    )
    line_counts = agents_by_line.join(bronze.groupBy(join_keys).count(), join_keys)
    counts = {
        "silver_rows": silver.groupBy("agent_id").count(),
        "quarantine_rows": quarantine.groupBy("agent_id").count(),
        "bronze_rows": line_counts.select(explode("agents").alias("agent_id"), "count")
        .groupBy("agent_id")
        .sum("count"),
    }
    agents = gold.select("agent_id", "total_runs", "success_runs", "max_duration_ms")
    for name, layer_counts in counts.items():
        agents = agents.join(layer_counts.toDF("agent_id", name), "agent_id", "left")
    return agents.fillna(0, list(counts))


def count_records_lost_since(table: Table, base_version: Version) -> int:
    """Count the records in `base_version` that are no longer in the table. Only changed files are read."""
    removed, added = table.read_difference(base_version, table.current())
    return (
        removed.select(compact_record_key())
        .join(added.select(compact_record_key()), "record_id", "left_anti")
        .distinct()
        .count()
    )


def _union_with_markers(tables: dict[str, Table]) -> DataFrame:
    """Union the tables, adding a marker column per source table. Column pruning avoids reading unused columns."""
    marked = [
        table.read().withColumn(name, lit(True)) for name, table in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), marked)
