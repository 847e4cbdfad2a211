"""File I/O helpers and the read and write options shared by all jobs."""

from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logsmelt.session import overridden, get_shuffle_partitions
from logsmelt.sources.location import Location, literal_pattern

_WRITE_OPTIONS = {
    # Hex keys and JSON text take half as much space as with the default codec.
    "compression": "zstd",
    # Nothing here depends on _SUCCESS markers, so skip the cost of writing them.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # These columns have high cardinality, so Parquet would build a dictionary only to fall back to plain encoding.
    "parquet.enable.dictionary#record_id": "false",
    "parquet.enable.dictionary#raw_payload": "false",
}

# Each limit corresponds to about 500,000 log lines, which take up to 20x as much space in a hash table.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}

# Shuffle data is about 3x the size of the input files, and Spark coalesces partitions but does not split them.
_PARTITIONS_PER_SPLIT = 2

# The size Spark reports for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def stream_options(max_files_per_batch: int | None = None) -> dict[str, str]:
    """Return options for a file stream source.

    `maxFileAge` is increased because by default Spark silently skips files a week older than the newest it has seen.
    """
    return {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": str(max_files_per_batch)} if max_files_per_batch else {}
    )


def write_parquet(rows: DataFrame, folder: Location, *partition_by: str) -> None:
    """Append `rows` to `folder` as Parquet, partitioned by the `partition_by` columns."""
    rows.write.options(**_WRITE_OPTIONS).parquet(
        folder.path, mode="append", partitionBy=partition_by or None
    )


def read_parquet(
    spark: SparkSession, paths: Iterable[Location], schema: StructType, **options: str
) -> DataFrame:
    """Read Parquet files and folders with an explicit schema. Return an empty DataFrame if `paths` is empty."""
    patterns = [literal_pattern(path) for path in paths]
    df = spark.read.schema(schema).options(**options).parquet(*patterns)
    return df if patterns else df.limit(0)


def write_and_read(
    rows: DataFrame, folder: Location, spark: SparkSession | None = None
) -> DataFrame:
    """Materialize `rows` in an empty folder and read them back with `spark`, defaulting to the DataFrame's session."""
    write_parquet(rows, folder)
    return read_parquet(spark or rows.sparkSession, [folder], rows.schema)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the input files of `rows` from Spark's plan statistics. Non-file sources count as huge."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )


def limit_task_size(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size while computing `rows`, so the task count scales with the input.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory needed to group by whole log lines.
    Session settings that already produce smaller tasks are preserved.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in TASK_BYTES.items()
    }
    num_splits = (
        input_bytes // TASK_BYTES["spark.sql.files.maxPartitionBytes"]
        if input_bytes < _UNKNOWN_BYTES
        else 0
    )
    settings["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), _PARTITIONS_PER_SPLIT * num_splits
    )
    return overridden(spark, {key: str(value) for key, value in settings.items()})
