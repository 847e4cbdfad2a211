"""Per-agent latency baselines computed with iterative outlier removal (sigma clipping).

The retained durations always form a contiguous range, and each pass only trims its tails. Spark therefore aggregates
each agent to its sums and a bounded number of its lowest and highest durations, and one step runs as many passes as
that summary supports. An agent is re-aggregated only if its bounds move past the collected tails, and the job ends
when no such agents remain.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    desc,
    expr,
    row_number,
    sort_array,
)
from pyspark.sql.pandas.types import to_arrow_schema

from logsmelt.functions.runs import is_success
from logsmelt.operators.lookup import join_lookup
from logsmelt.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STRING,
    extend_schema,
    schema_of,
)
from logsmelt.sources.scratch import ScratchSpace, materialize

# Distinct durations collected from each tail. Up to this limit, Spark applies the top-k filter before the shuffle.
END_VALUES = 1000

_BASELINE_SCHEMA = schema_of(
    agent_id=STRING,
    success_runs=LONG,
    kept_runs=LONG,
    rounds=INT,
    mean_ms=DOUBLE,
    stddev_ms=DOUBLE,
    max_kept_ms=INT,
)
_STATE_SCHEMA = extend_schema(_BASELINE_SCHEMA, min_kept_ms=INT, is_done=BOOLEAN)


def clipped_baseline(
    silver: DataFrame, deviations: int = 3, max_passes: int = 10
) -> DataFrame:
    """Return the sigma-clipped mean and standard deviation of each agent's successful run durations.

    Each pass permanently drops runs strictly more than `deviations` standard deviations from the mean, until
    convergence or `max_passes`. `rounds` counts the passes that dropped at least one run.
    """
    successful_runs = silver.where(is_success() & col("duration_ms").isNotNull())
    clip = partial(_sigma_clip_agents, deviations, max_passes)
    with ScratchSpace() as scratch:
        durations = scratch.store(
            successful_runs.groupBy("agent_id", "duration_ms").agg(
                F.count("*").alias("runs")
            )
        )
        inliers, results = (
            durations.selectExpr(
                "*", "CAST(NULL AS long) AS success_runs", "0 AS rounds"
            ),
            [],
        )
        while True:
            states = scratch.store(
                _summarise_durations(inliers).mapInArrow(clip, _STATE_SCHEMA)
            )
            results.append(states.where("is_done").select(*_BASELINE_SCHEMA.names))
            if (pending := states.where("NOT is_done")).isEmpty():
                return materialize(reduce(DataFrame.union, results))
            inliers = join_lookup(durations, pending, "agent_id").where(
                "duration_ms BETWEEN min_kept_ms AND max_kept_ms"
            )


def _summarise_durations(durations: DataFrame) -> DataFrame:
    """Aggregate each agent's sums and collect its tail (duration, run count) pairs into `ends`, sorted ascending."""
    sums = durations.groupBy("agent_id", "success_runs", "rounds").agg(
        F.count("*").alias("n_values"),
        F.sum("runs").alias("runs"),
        expr("sum(runs * duration_ms) AS total"),
        expr(
            "sum(CAST(runs AS decimal(38, 0)) * duration_ms * duration_ms) AS squares"
        ),
    )
    ranks = [
        row_number().over(Window.partitionBy("agent_id").orderBy(order("duration_ms")))
        for order in (asc, desc)
    ]
    lower_tail, upper_tail = (
        durations.withColumn("rank", rank).where(col("rank") <= END_VALUES)
        for rank in ranks
    )
    tails = sort_array(collect_set(array("duration_ms", "runs"))).alias("ends")
    return sums.join(
        lower_tail.union(upper_tail).groupBy("agent_id").agg(tails), "agent_id"
    )


def _sigma_clip_agents(
    deviations: int, max_passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        states = [
            _sigma_clip(agent.as_py(), deviations, max_passes)
            for agent in batch.to_struct_array()
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_STATE_SCHEMA.names, state)) for state in states],
            to_arrow_schema(_STATE_SCHEMA),
        )


def _sigma_clip(agent: dict, deviations: int, max_passes: int) -> tuple:
    """Run as many clipping passes as the agent's collected tails allow and return its updated state.

    Bounds use exact integer arithmetic because runs can fall exactly on them: a run that differs from nine identical
    runs is exactly three standard deviations from the mean and must be retained.
    """
    run_count = agent["runs"]
    total = agent["total"]
    sum_squares = int(agent["squares"])
    tails, passes, is_done = agent["ends"], agent["rounds"], True
    # Durations between these two bounds were not collected; only their sums are available.
    inner_bounds = (
        [tails[len(tails) // 2 + offset][0] for offset in (-1, 0)]
        if len(tails) < agent["n_values"]
        else []
    )
    low, high = tails[0][0], tails[-1][0]
    while passes < max_passes:
        margin = math.isqrt(deviations**2 * (run_count * sum_squares - total**2))
        bounds = max(low, -((margin - total) // run_count)), min(
            high, (margin + total) // run_count
        )
        if bounds == (low, high):
            break
        (low, high), passes = bounds, passes + 1
        if not (is_done := all(low <= duration <= high for duration in inner_bounds)):
            break
        for duration, count in (
            entry for entry in tails if not low <= entry[0] <= high
        ):
            run_count = run_count - count
            total = total - count * duration
            sum_squares = sum_squares - count * duration**2
        tails = [entry for entry in tails if low <= entry[0] <= high]
        low, high = tails[0][0], tails[-1][0]
    stats = (
        total / run_count,
        math.sqrt((run_count * sum_squares - total**2) / run_count**2),
        high,
        low,
    )
    return (
        agent["agent_id"],
        agent["success_runs"] or agent["runs"],
        run_count,
        passes,
        *stats,
        is_done,
    )
