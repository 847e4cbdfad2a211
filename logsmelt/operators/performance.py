"""Volume, success rate and latency metrics for any entity, outcome and measure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.types import IntegralType

from logsmelt.functions.numbers import divide_rounded
from logsmelt.log_format import SUCCESS
from logsmelt.operators.percentiles import exact_percentiles


def compute_entity_performance(
    df: DataFrame,
    entity_keys: Sequence[str],
    outcome: str,
    success_value: object,
    measure: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute per-entity `total`, `successes`, `success_rate`, and the `mean`, `p95` and `max` of non-null measures.

    The rate and mean are exact quotients rounded to two decimals. `p95` is always an observed value: exact for an
    integer measure, and with a rank error of at most 1 in 10,000 for a fractional one. For integer measures, `weight`
    can name a frequency column: the number of identical rows that each row represents.
    """
    counts = {
        "total": lit(1),
        "successes": col(outcome).eqNullSafe(success_value).cast("int"),
    }
    if weight or isinstance(df.schema[measure].dataType, IntegralType):
        # Counting values outperforms `percentile_approx` here, which would merge all sketches of a hot key in one task.
        sums = {**counts, "measure_sum": col(measure)}
        metrics = exact_percentiles(
            df, entity_keys, measure, {"p95": 95, "max": 100}, sums, weight
        )
    else:
        metrics = df.groupBy(*entity_keys).agg(
            *[F.sum(expr).alias(name) for name, expr in counts.items()],
            F.sum(col(measure).cast("decimal(22, 6)")).alias("measure_sum"),
            count(measure).alias("value_count"),
            percentile_approx(measure, 0.95).alias("p95"),
            F.max(measure).alias("max"),
        )
    return metrics.select(
        *entity_keys,
        "total",
        "successes",
        divide_rounded("successes", "total").alias("success_rate"),
        divide_rounded("measure_sum", "value_count").alias("mean"),
        "p95",
        "max",
    )


def agent_performance(
    silver: DataFrame,
    group_by: Sequence[str] = ("agent_id",),
    weight: str | None = None,
) -> DataFrame:
    """Compute gold KPIs from silver runs. Duration metrics include runs of every status."""
    return compute_entity_performance(
        silver, group_by, "execution_status", SUCCESS, "duration_ms", weight
    ).toDF(
        *group_by,
        "total_runs",
        "success_runs",
        "success_rate",
        "avg_duration_ms",
        "p95_duration_ms",
        "max_duration_ms",
    )
