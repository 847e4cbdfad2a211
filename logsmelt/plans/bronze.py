"""Bronze layer: ingest raw lines with lineage metadata. Nothing is parsed, trimmed or dropped."""

import logging
from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    unix_micros,
    zeroifnull,
)

from logsmelt.functions.times import ingested_on, utc_timestamp
from logsmelt.lake import Lake
from logsmelt.operators.lookup import join_lookup
from logsmelt.schemas import STRING, schema_of
from logsmelt.sources import landing
from logsmelt.sources.draft import Bookmarks
from logsmelt.sources.scratch import staged
from logsmelt.sources.table import ABSENT_VERSION, Table
from logsmelt.sources.writes import append, overwrite

logger = logging.getLogger(__name__)

_LISTED_VERSION_KEY = "listed bronze version"
# Bookmark for the timestamps of incremental loads, which ingest only a file's new lines rather than the whole file.
_PARTIAL_LOADS_KEY = "partial loads"

# File names are hashed into this many buckets to filter for new files without collecting names to the driver.
_NAME_BUCKETS = 2**16
_COPIES_PER_ROW = 100_000


def append_lines(
    lake: Lake,
    lines: DataFrame,
    bookmarks: Bookmarks | None = None,
    ingested_at: datetime | None = None,
) -> int:
    """Append lines to bronze with the ingestion timestamp and source system. Return the number of rows written."""
    metadata_cols = {
        "ingested_at": utc_timestamp(ingested_at or _now()),
        "source_system": lit(lake.config.source_system),
    }
    rows_written = append(
        lake.bronze,
        lines.select("raw_payload", "source_file").withColumns(metadata_cols),
        bookmarks,
    )
    logger.info("Appended %d lines to %s", rows_written, lake.config.bronze_table)
    return rows_written


def ingest_all_files(lake: Lake) -> int:
    """Ingest every file in the landing directory, including previously ingested files."""
    return append_lines(lake, landing.read_lines(lake.spark, lake.landing))


def ingest_new_files(lake: Lake) -> int:
    """Ingest files whose names are not yet in bronze. A no-op run opens no bronze or landing data files."""
    if not lake.bronze.exists():
        rows_written = ingest_all_files(lake)
    else:
        pending_files = landing.list_files(lake.spark, lake.landing).join(
            get_ingested_files(lake), "source_file", "left_anti"
        )
        with staged(pending_files) as new_files:
            rows_written = _ingest(lake, new_files)
    get_ingested_files(lake)
    return rows_written


def ingest_unseen_lines(lake: Lake) -> int:
    """Ingest new files in full, and only the new lines of files that were appended to or overwritten.

    Duplicates are preserved: if a line occurs five times in a file and two were already ingested, three are appended.
    """
    now = _now()
    partial_loads = lake.bronze.current().bookmarks.get(_PARTIAL_LOADS_KEY, [])
    line_keys = ["source_file", "raw_payload"]
    with staged(
        landing.list_files(lake.spark, lake.landing).select("source_file")
    ) as files:
        ingested_counts = _count_ingested_copies(
            join_lookup(lake.bronze.read(), files, "source_file", "left_semi"),
            partial_loads,
        )
        line_counts = (
            landing.read_lines(lake.spark, lake.landing)
            .groupBy(line_keys)
            .count()
            .join(ingested_counts, line_keys, "left")
        )
        missing_counts = line_counts.withColumn(
            "surplus", col("count") - zeroifnull("seen")
        ).filter("surplus > 0")
        chunks = missing_counts.withColumn(
            "rest", explode(sequence("surplus", lit(1), lit(-_COPIES_PER_ROW)))
        )
        new_lines = chunks.select(
            *line_keys, explode(sequence(lit(1), least("rest", lit(_COPIES_PER_ROW))))
        )
        return append_lines(
            lake,
            new_lines,
            {_PARTIAL_LOADS_KEY: [*partial_loads, now.isoformat()]},
            now,
        )


def get_ingested_files(lake: Lake) -> DataFrame:
    """Sync the small file-tracking table with the latest bronze version and return its `source_file` values.

    The table is derived only from bronze, so a crash between the two writes cannot duplicate or skip a file.
    """
    tracking_table = ingested_files_table(lake)
    version = lake.bronze.current()
    synced_version = tracking_table.current().bookmarks.get(
        _LISTED_VERSION_KEY, ABSENT_VERSION
    )
    if synced_version != version.number:
        added_parts = (
            lake.bronze.parts_added(synced_version, version.number)
            if ABSENT_VERSION < synced_version < version.number
            else None
        )
        file_names = (
            lake.bronze.read(version, added_parts).select("source_file").distinct()
        )
        (overwrite if added_parts is None else append)(
            tracking_table, file_names, {_LISTED_VERSION_KEY: version.number}
        )
    return tracking_table.read()


def ingested_files_table(lake: Lake) -> Table:
    return lake.table(
        f"{lake.config.bronze_table}_files", schema_of(source_file=STRING)
    )


def read_dates(lake: Lake, days: Collection[date]) -> DataFrame:
    """Read bronze rows for the given ingest dates, pruning all other partitions."""
    return lake.bronze.read_partitions(
        {day.isoformat() for day in days}.__contains__
    ).filter(ingested_on(days))


def _ingest(lake: Lake, files: DataFrame) -> int:
    bucket_sql = f"pmod(hash(source_file), {_NAME_BUCKETS})"
    min_modified_micros, buckets = files.agg(
        unix_micros(F.min("modified_at")), collect_set(expr(bucket_sql))
    ).first()
    if not buckets:
        logger.info("No new files in %s", lake.landing)
        return 0
    # Both predicates use only file metadata, so Spark prunes files before opening them.
    file_filter = f"modified_at >= timestamp_micros({min_modified_micros}) AND {bucket_sql} IN ({', '.join(map(str, buckets))})"
    lines = landing.read_lines(lake.spark, lake.landing).filter(file_filter)
    return append_lines(
        lake,
        join_lookup(lines, files.select("source_file"), "source_file", "left_semi"),
    )


def _count_ingested_copies(bronze: DataFrame, partial_loads: list[str]) -> DataFrame:
    """Count the ingested occurrences of each line per file as `seen`. Partial loads are additive; full loads are not."""
    line_keys = ["source_file", "raw_payload"]
    timestamps_sql = "".join(
        f", TIMESTAMP_NTZ '{timestamp}'" for timestamp in partial_loads
    )
    partial_count = expr(f"IF(ingested_at IN (NULL{timestamps_sql}), count, 0)")
    load_counts = (
        bronze.groupBy(*line_keys, "ingested_at")
        .count()
        .withColumn("added", partial_count)
    )
    added_since = F.sum("added").over(
        Window.partitionBy(line_keys).orderBy(desc("ingested_at"))
    )
    totals = load_counts.select(
        *line_keys, (col("count") - col("added") + added_since).alias("seen")
    )
    return totals.groupBy(line_keys).agg(F.max("seen").alias("seen"))


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
