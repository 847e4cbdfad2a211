"""Change point detection for per-agent latency, such as a level shift after a release."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, count, sort_array, struct

from logsmelt.functions.runs import log_duration, is_success
from logsmelt.functions.times import ingest_date


def latency_levels(
    silver: DataFrame, penalty: float = 0.5, min_runs: int = 5
) -> DataFrame:
    """Segment each agent's daily mean log duration, minimising squared error plus `penalty` per segment.

    Only days with at least `min_runs` successful runs are included. Runs are aggregated by day first, so each series
    has at most one point per calendar day regardless of the agent's volume.
    """
    series = (
        silver.where(is_success())
        .groupBy("agent_id", ingest_date().alias("day"))
        .agg(count("*").alias("runs"), avg(log_duration()).alias("value"))
        .where(col("runs") >= min_runs)
        .groupBy("agent_id")
        .agg(sort_array(collect_list(struct("day", "value"))).alias("series"))
        .select("agent_id", "series.day", "series.value")
    )
    return series.mapInPandas(
        partial(_segment_agents, penalty),
        "agent_id string, first_day date, last_day date, points int, level double",
    )


def _segment_agents(
    penalty: float, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        segments = [
            (
                agent_id,
                days[start],
                days[end - 1],
                end - start,
                values[start:end].mean(),
            )
            for agent_id, days, values in batch.itertuples(index=False)
            for start, end in find_optimal_segments(values, penalty)
        ]
        yield pd.DataFrame(
            segments, columns=["agent_id", "first_day", "last_day", "points", "level"]
        )


def find_optimal_segments(values: np.ndarray, penalty: float) -> list[tuple[int, int]]:
    """Return the minimum-cost segments as (start, end) slices, using optimal partitioning (Jackson et al., 2005)."""
    centred = np.concatenate([[0.0], values - values.mean()])
    sums = np.cumsum(centred)
    sum_squares = np.cumsum(centred**2)
    min_cost = np.zeros(len(centred))
    last_start = np.zeros(len(centred), dtype=int)
    for end in range(1, len(centred)):
        squared_error = (
            sum_squares[end]
            - sum_squares[:end]
            - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        )
        costs = min_cost[:end] + squared_error + penalty
        min_cost[end], last_start[end] = costs.min(), costs.argmin()
    segments, end = [], len(values)
    while end:
        segments.append((int(last_start[end]), end))
        end = segments[-1][0]
    return segments[::-1]
