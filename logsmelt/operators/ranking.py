"""Global ranks and running totals, without shuffling the whole table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from logsmelt.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], exprs: Mapping[str, Column]
) -> DataFrame:
    """For each expression, add its inclusive running total as `<name>` and its grand total as `<name>_overall`.

    Summing 1 gives a rank. `order_by` must have no ties. Rows are range-partitioned; running totals are computed
    within each partition and then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize the result to give both downstream reads the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("block").agg(
        *[F.sum(expr).alias(name) for name, expr in exprs.items()]
    )
    offset_window = Window.orderBy("block")
    global_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        "block",
        *[
            (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_before")
            for name in exprs
        ],
        *[F.sum(name).over(global_window).alias(f"{name}_overall") for name in exprs],
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.join(broadcast(offsets), "block").select(
        *df.columns,
        *[
            (col(f"{name}_before") + F.sum(expr).over(running_window)).alias(name)
            for name, expr in exprs.items()
        ],
        *[f"{name}_overall" for name in exprs],
    )
