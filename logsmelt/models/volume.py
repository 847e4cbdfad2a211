"""Forecast each agent's daily run volume one week ahead.

Most agents follow the fleet's weekly seasonality, which is far less noisy than their own counts, so they are forecast
from their recent share of fleet volume. For agents with their own seasonality, a seasonal naive forecast (repeating
the last week) works better. A backtest on recent weeks selects the method.
"""

import math
from datetime import date
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    map_from_arrays,
    nullifzero,
    posexplode,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from logsmelt.functions.times import ingest_date, utc_timestamp
from logsmelt.models.holdout import WEEK_DAYS, get_holdout_start
from logsmelt.sources.scratch import materialize, staged

_BACKTEST_WEEKS = 3
# A weekday's baseline volume is its median over this many weeks.
_SEASONALITY_WEEKS = 3
# Daily volume is capped at this multiple of its baseline to dampen spikes, such as after a reload.
_SPIKE_FACTOR = 1.5


def forecast_week(
    silver: DataFrame, start_date: date, half_life_days: float = 5.0
) -> DataFrame:
    """Return `forecast_runs` for seven days from `start_date` for each agent with earlier runs, using only those runs.

    Each agent uses the method with the lower backtest error, with ties broken by fleet-wide error. Falls back to the
    seasonal naive forecast when there are fewer than two full weeks of history.
    """
    # Age 0 is the day before the forecast; ages that differ by whole weeks fall on the same weekday.
    age = (datediff(lit(start_date), ingest_date()) - 1).alias("age")
    with staged(
        silver.filter(col("ingested_at") < utc_timestamp(start_date))
        .groupBy("agent_id", age)
        .count()
    ) as history:
        fleet_runs = dict(history.groupBy("age").sum("count").collect())
        history_weeks = (max(fleet_runs, default=0) + 1) // WEEK_DAYS

        def sum_absolute_errors(forecast: Column, weeks_ago: int) -> Column:
            errors = zip_with(
                forecast,
                _seasonal_naive_forecast(weeks_ago - 1),
                lambda predicted, actual: F.abs(predicted - actual),
            )
            return aggregate(errors, lit(0.0), lambda acc, error: acc + error)

        gains = [
            sum_absolute_errors(_seasonal_naive_forecast(lag), lag)
            - sum_absolute_errors(
                _fleet_seasonal_forecast(fleet_runs, lag, half_life_days), lag
            )
            for lag in range(1, min(history_weeks, _BACKTEST_WEEKS + 1))
        ]
        forecasts = _fleet_seasonal_forecast(fleet_runs, 0, half_life_days).alias(
            "rhythm"
        ), _seasonal_naive_forecast(0).alias("repeat")
        agents = materialize(
            history.groupBy("agent_id").agg(
                *forecasts, sum(gains, lit(0.0)).alias("gain")
            )
        )
    gain = coalesce(nullifzero("gain"), agents.select(F.sum("gain")).scalar())
    selected = agents.select(
        "agent_id", when(gain > 0, col("rhythm")).otherwise(col("repeat")).alias("week")
    )
    return selected.select(
        "agent_id", posexplode("week").alias("day", "forecast_runs")
    ).select(
        "agent_id",
        date_add(lit(start_date), "day").alias("forecast_date"),
        "forecast_runs",
    )


def backtest_latest_week(silver: DataFrame) -> DataFrame:
    """Forecast the seven-day holdout from earlier data and join the result with `actual_runs`."""
    holdout_start = get_holdout_start(silver)
    actuals = (
        silver.filter(col("ingested_at") >= utc_timestamp(holdout_start))
        .groupBy("agent_id", ingest_date().alias("forecast_date"))
        .agg(count("*").alias("actual_runs"))
    )
    return (
        forecast_week(silver, holdout_start)
        .join(actuals, ["agent_id", "forecast_date"], "left")
        .select(
            "agent_id",
            "forecast_date",
            zeroifnull("actual_runs").alias("actual_runs"),
            "forecast_runs",
        )
    )


def _seasonal_naive_forecast(weeks_ago: int) -> Column:
    """Build an aggregate of the agent's daily run counts for the week before the `weeks_ago` cutoff, oldest first."""
    ages = reversed(range(weeks_ago * WEEK_DAYS, (weeks_ago + 1) * WEEK_DAYS))
    return expr(
        f"array({', '.join(f'sum(IF(age = {age}, count, 0D))' for age in ages)})"
    )


def _fleet_seasonal_forecast(
    fleet_runs: dict[int, int], weeks_ago: int, half_life_days: float
) -> Column:
    """Build an aggregate that scales the fleet's weekly baseline by the agent's share, as of the `weeks_ago` cutoff."""
    offset = weeks_ago * WEEK_DAYS
    decay = 0.5 ** (1 / half_life_days)
    history = {age - offset: runs for age, runs in fleet_runs.items() if age >= offset}
    baseline = _compute_baseline_volumes(history)
    age = col("age") - offset
    weights = [
        decay**day * min(1.0, _SPIKE_FACTOR * baseline[day % WEEK_DAYS] / runs)
        for day, runs in history.items()
    ]
    weight = try_element_at(
        map_from_arrays(
            _array_literal(history, "int"), _array_literal(weights, "double")
        ),
        age,
    )
    # Limit exposure to the period since the agent's first run, so a new agent's share is not underestimated.
    weekly_exposure = sum(decay**day * volume for day, volume in enumerate(baseline))
    exposure_days = greatest(F.max(age) + 1, lit(WEEK_DAYS))
    exposure = (
        weekly_exposure * (1 - F.pow(decay, exposure_days)) / (1 - decay**WEEK_DAYS)
    )
    share = zeroifnull(try_divide(F.sum(weight * col("count")), exposure))
    return transform(
        _array_literal(reversed(baseline), "double"),
        lambda volume: _poisson_median(share * volume),
    )


def _compute_baseline_volumes(fleet_runs: dict[int, int]) -> list[int]:
    """Return the fleet's median volume per weekday (ages 0 to 6) from run counts by age. Missing days count as 0."""
    history_days = min(max(fleet_runs, default=0) + 1, _SEASONALITY_WEEKS * WEEK_DAYS)
    return [
        median_low(
            [fleet_runs.get(age, 0) for age in range(weekday, history_days, WEEK_DAYS)]
            or [0]
        )
        for weekday in range(WEEK_DAYS)
    ]


def _array_literal(numbers, element_type: str) -> Column:
    return expr(
        f"CAST(array({', '.join(f'{float(number)!r}D' for number in numbers)}) AS array<{element_type}>)"
    )


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median, which, unlike the mean, minimises absolute forecast error."""
    return when(mean > math.log(2), floor(mean + 1 / 3)).otherwise(0).cast("double")
