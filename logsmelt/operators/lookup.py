"""Skew-tolerant joins to lookup tables with few rows per key, such as runs to agents or lines to files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)

from logsmelt.session import get_shuffle_partitions
from logsmelt.sources.files import estimate_input_bytes

# Maximum total file size of a lookup table that can be broadcast.
BROADCAST_BYTES = 10 * 1024 * 1024
# Row limit applied with `count_keys`. Keys such as names and hours compress so well that small files can hold millions.
MAX_BROADCAST_KEYS = 250_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    count_keys: bool = False,
) -> DataFrame:
    """Run a skew-tolerant `rows.join(lookup, on, how)`. Supports inner, left, left_semi and left_anti joins.

    `lookup` must be derived from files by transformations that add no rows, so that the file size bounds its size. A
    small lookup is broadcast unless the session disables broadcast joins. Otherwise a salted shuffle join is used: each
    hot key is spread over salt buckets in proportion to its row count, and its lookup row is replicated to each bucket.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup, count_keys):
        return rows.join(broadcast(lookup), keys, how)
    hot_keys = broadcast(_find_hot_keys(rows, keys))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, xxhash64(*keys) == col("__hot_hash"), "left").fillna(
            1, "__slices"
        )

    # Salt by input partition ID, which, unlike a row hash, also spreads exact duplicates.
    salted = with_salt_count(rows).withColumn(
        "__slice", pmod(spark_partition_id(), "__slices")
    )
    replicated = with_salt_count(lookup).withColumn(
        "__slice", explode(expr("sequence(0, __slices - 1)"))
    )
    # Force a sort-merge join, or Spark would use the compressed size and broadcast a lookup that exceeds the key limit.
    replicated = replicated.hint("merge") if count_keys else replicated
    return (
        salted.drop(*hot_keys.columns)
        .join(replicated.drop(*hot_keys.columns), [*keys, "__slice"], how)
        .drop("__slice")
    )


def join_unique(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    *,
    count_keys: bool = False,
) -> DataFrame:
    """Join like `join_lookup` but without salting, for when both sides have few rows per key."""
    return rows.join(
        lookup.hint("broadcast" if fits_broadcast(lookup, count_keys) else "merge"),
        on,
        how,
    )


def fits_broadcast(lookup: DataFrame, count_keys: bool = False) -> bool:
    """Return whether broadcast joins are enabled and the input files of `lookup` are small enough to broadcast.

    With `count_keys`, which triggers a Spark job, `lookup` must also have at most `MAX_BROADCAST_KEYS` rows.
    """
    is_disabled = lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if is_disabled or estimate_input_bytes(lookup) > BROADCAST_BYTES:
        return False
    return not count_keys or lookup.count() <= MAX_BROADCAST_KEYS


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key with more rows than the average shuffle partition.

    There are fewer hot keys than partitions, so they are collected once and reused for both sides of the join.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(xxhash64(*keys).alias("hash")).count()
    salt_count = ceil(
        col("count")
        / counts.select(F.sum("count")).scalar()
        * get_shuffle_partitions(spark)
    )
    hot_keys = (
        counts.select("hash", salt_count.alias("slices")).filter("slices > 1").collect()
    )
    structs_sql = ", ".join(
        f"struct({key_hash}L, {count})" for key_hash, count in hot_keys
    )
    return spark.sql(
        f"SELECT inline(CAST(array({structs_sql}) AS array<struct<__hot_hash: long, __slices: int>>))"
    )
