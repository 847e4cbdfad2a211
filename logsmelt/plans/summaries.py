"""Write compact daily summaries of silver, so that queries over longer date ranges need not rescan the runs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, MapType

from logsmelt.lake import Lake
from logsmelt.operators.sketches import (
    build_daily_agent_summaries,
    build_daily_latency_summaries,
)
from logsmelt.schemas import DATE, INT, LONG, STRING, schema_of
from logsmelt.sources.table import Table
from logsmelt.sources.writes import overwrite_partitions

LATENCY_SUMMARIES_SCHEMA = schema_of(
    agent_id=STRING, ingest_date=DATE, buckets=MapType(INT, LONG)
)
AGENT_SUMMARIES_SCHEMA = schema_of(ingest_date=DATE, runs=LONG, agents=BinaryType())


def latency_summaries_table(lake: Lake) -> Table:
    return lake.serving_table(
        "latency_summaries", LATENCY_SUMMARIES_SCHEMA, partition_by="ingest_date"
    )


def agent_summaries_table(lake: Lake) -> Table:
    return lake.serving_table(
        "agent_summaries", AGENT_SUMMARIES_SCHEMA, partition_by="ingest_date"
    )


def write_latency_summaries(
    lake: Lake, silver: DataFrame, days: Collection[date] = ()
) -> None:
    """Overwrite the partitions for `days` (even if empty) and the dates in `silver`, which must hold all their runs."""
    overwrite_partitions(
        latency_summaries_table(lake), build_daily_latency_summaries(silver), days
    )


def write_agent_summaries(
    lake: Lake, silver: DataFrame, days: Collection[date] = ()
) -> None:
    """Write daily sketches of distinct agents, overwriting partitions like `write_latency_summaries`."""
    overwrite_partitions(
        agent_summaries_table(lake), build_daily_agent_summaries(silver), days
    )
