"""Bronze queries: ingestion, date partitioning, payload parsing and deduplication."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from logsmelt.functions.times import ingest_date
from logsmelt.lake import Lake
from logsmelt.operators import parse
from logsmelt.operators.merge import get_latest_records
from logsmelt.plans.bronze import ingest_all_files, ingest_unseen_lines
from logsmelt.queries.sandbox import sandbox_lake
from logsmelt.reports.audit import compute_control_totals
from logsmelt.sources.extract import BRONZE, LANDING_LINES, read
from logsmelt.sources.writes import overwrite_partitions


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every line of every landing file to the existing bronze table and return the appended rows."""
    return _run_ingest(
        ingest_all_files, sandbox_lake(spark, data_dir, LANDING_LINES, BRONZE)
    )


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest new landing files and new lines in existing files, and return the appended rows."""
    return _run_ingest(
        ingest_unseen_lines, sandbox_lake(spark, data_dir, LANDING_LINES, BRONZE)
    )


def bronze_partition_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze partitioned by ingest date and return control totals for each partition."""
    lake = sandbox_lake(spark, data_dir)
    overwrite_partitions(lake.bronze, read(spark, data_dir, BRONZE))
    file_count = count_distinct("source_file").alias("source_files")
    return compute_control_totals(
        lake.bronze.read().withColumn("ingest_date", ingest_date()),
        "ingest_date",
        file_count,
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add typed fields and a record key to each bronze row. Unparseable values become null; no rows are dropped."""
    return parse.parse_payloads(read(spark, data_dir, BRONZE))


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze row per record, removing duplicates from repeated lines and re-ingested files."""
    return get_latest_records(read(spark, data_dir, BRONZE))


def _run_ingest(ingest: Callable[[Lake], int], lake: Lake) -> DataFrame:
    previous_version = lake.bronze.current()
    ingest(lake)
    _, appended = lake.bronze.read_difference(previous_version, lake.bronze.current())
    return appended.drop("ingested_at")
