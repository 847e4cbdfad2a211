"""Exact percentiles of whole numbers, for groups of any size.

Sorting a group to find a rank would send the whole group to one task. Instead, values are counted in ordered cells,
and the counts show which cell holds each wanted rank. A value near zero is a cell of its own, which settles most ranks
at once. Larger values share wide cells, of which only those that hold a rank are opened. A group of 32-bit integers
thus has under 200,000 cells with at most 65,536 distinct values each, however many rows it has.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, struct
from pyspark.sql.types import IntegralType

from logsmelt.functions.times import date_sequence

# Output column -> percent from 0 (the minimum) to 100 (the maximum).
Percentiles = Mapping[str, int]

# Output column -> expression to sum over a group's rows.
Sums = Mapping[str, Column]

BUCKET_WIDTH = 2**16


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Percentiles,
    sums: Sums | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Compute `value_count`, the requested `sums` and nearest-rank percentiles for each group.

    Percentiles are never interpolated. Rows with null values are not ranked but are included in `sums`; null keys
    form their own groups. `weight` names a frequency column: the number of identical rows that each row represents.
    """
    sums = sums or {}
    target_buckets = _locate_ranks(
        _count_by_bucket(df, keys, value, sums, weight), keys, percentiles, sums
    )
    expanded = _expand_buckets(
        target_buckets, _count_wide_values(df, keys, value, weight), keys
    )
    return _select_percentile_values(expanded, keys, percentiles, sums)


def trailing_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    days: int,
    value: str,
    percentiles: Percentiles,
    sums: Sums | None = None,
) -> DataFrame:
    """Compute `exact_percentiles` for each group and `day` with data, over that day and the preceding `days - 1` days.

    Only aggregated counts are replicated across the overlapping windows, not the input rows.
    """
    sums = sums or {}
    day_keys = [*keys, day]
    window_keys = [*keys, "window_end"]
    window_ends = explode(date_sequence(day, days - 1)).alias("window_end")
    last_day_count = count_if(col(day) == col("window_end")).alias("on_last_day")
    bucket_counts = (
        _count_by_bucket(df, day_keys, value, sums)
        .select("*", window_ends)
        .repartition(*window_keys)
        .groupBy(*window_keys, "cell")
        .agg(last_day_count, *[F.sum(name).alias(name) for name in ("in_cell", *sums)])
    )
    target_buckets = _locate_ranks(
        bucket_counts, window_keys, percentiles, [*sums, "on_last_day"]
    ).filter("on_last_day > 0")
    wide_values = _count_wide_values(df, day_keys, value).select("*", window_ends)
    expanded = _expand_buckets(target_buckets, wide_values, window_keys)
    return _select_percentile_values(
        expanded, window_keys, percentiles, sums
    ).withColumnRenamed("window_end", day)


def percentile_rank_sql(percent: int, count: str) -> str:
    """Return SQL for the 1-based rank of a percentile among `count` sorted values: ceil(percent * count / 100)."""
    if percent not in range(101):
        raise ValueError(f"A percentile is a whole number from 0 to 100, not {percent}")
    return f"greatest(({count} * {percent} + 99) div 100, 1)"


def _in_wide_bucket(value: str) -> str:
    return f"`{value}` >= {BUCKET_WIDTH} OR `{value}` <= {-BUCKET_WIDTH}"


def _value_bucket(value: str) -> Column:
    return F.expr(
        f"IF({_in_wide_bucket(value)}, `{value}` - `{value}` % {BUCKET_WIDTH}, `{value}`) AS cell"
    )


def _weighted_sum(expr: Column, weight: str | None) -> Column:
    return F.sum(expr * col(weight) if weight else expr)


def _count_by_bucket(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sums: Sums,
    weight: str | None = None,
) -> DataFrame:
    if not isinstance(df.schema[value].dataType, IntegralType):
        raise TypeError(
            f"Exact percentiles need whole numbers, which '{value}' does not hold"
        )
    exprs = {"in_cell": col(value).isNotNull().cast("int"), **sums}
    return df.groupBy(*keys, _value_bucket(value)).agg(
        *[_weighted_sum(expr, weight).alias(name) for name, expr in exprs.items()]
    )


def _count_wide_values(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    counts = (
        df.filter(_in_wide_bucket(value))
        .groupBy(*keys, value)
        .agg(_weighted_sum(lit(1), weight).alias("occurrences"))
    )
    return counts.select(
        *keys, _value_bucket(value), col(value).alias("wide_value"), "occurrences"
    )


def _locate_ranks(
    bucket_counts: DataFrame,
    keys: Sequence[str],
    percentiles: Percentiles,
    sums: Iterable[str],
) -> DataFrame:
    """Return the buckets containing a target rank, each with the count of lower values and its group's totals."""
    ordered_window = Window.partitionBy(*keys).orderBy("cell")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = bucket_counts.select(
        *keys,
        "cell",
        "in_cell",
        (F.sum("in_cell").over(running_window) - col("in_cell")).alias("below"),
        F.sum("in_cell").over(group_window).alias("value_count"),
        *[F.sum(name).over(group_window).alias(name) for name in sums],
    )
    rank_conditions = [
        f"{percentile_rank_sql(percent, 'value_count')} - below BETWEEN 1 AND in_cell"
        for percent in percentiles.values()
    ]
    return cumulative_counts.filter(" OR ".join(["value_count = 0", *rank_conditions]))


def _expand_buckets(
    target_buckets: DataFrame, wide_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target buckets, with each wide bucket expanded into rows for its individual values."""
    # Struct equality is null-safe for fields, so groups with a null key still match.
    join_key = struct(*keys, "cell").alias("place")
    return target_buckets.select("*", join_key).join(
        wide_values.select(join_key, "wide_value", "occurrences"), "place", "left"
    )


def _select_percentile_values(
    expanded: DataFrame,
    keys: Sequence[str],
    percentiles: Percentiles,
    sums: Iterable[str],
) -> DataFrame:
    bucket_running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "cell").orderBy("wide_value")
    )
    percentile_exprs = [
        F.expr(
            f"min(coalesce(wide_value, cell)) FILTER (WHERE last_rank >= {percentile_rank_sql(percent, 'value_count')})"
        )
        for percent in percentiles.values()
    ]
    return (
        expanded.repartition(*keys)
        .withColumn(
            "last_rank", col("below") + coalesce(bucket_running_count, "in_cell")
        )
        .groupBy(*keys, "value_count", *sums)
        .agg(*[expr.alias(name) for name, expr in zip(percentiles, percentile_exprs)])
    )
