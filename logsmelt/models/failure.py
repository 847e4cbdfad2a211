"""Predict the probability that an agent's next run fails or times out.

Each agent's failure rate is shrunk towards the fleet rate, as under a beta prior, with optional time decay. The prior
strength and decay rate are tuned by walk-forward validation on the last weeks of the training data.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from logsmelt.functions.runs import is_success
from logsmelt.functions.times import ingest_date, utc_timestamp
from logsmelt.models.holdout import WEEK_DAYS, get_holdout_start
from logsmelt.operators.lookup import join_lookup
from logsmelt.sources.scratch import materialize


@dataclass(frozen=True)
class SmoothingConfig:
    """Weights the fleet rate as `prior_runs` pseudo-observations and scales run weights by `daily_decay` per day."""

    prior_runs: int
    daily_decay: float


DEFAULT_SMOOTHING = SmoothingConfig(prior_runs=20, daily_decay=1.0)
_PRIOR_RUNS = [2, 5, 10, 20, 50, 200]
_DAILY_DECAYS = [1.0, 0.97, 0.9, 0.7]
_VALIDATION_WEEKS = 3

# Candidates are ranked by median weekly log-likelihood gain over the default, and qualify only if their total gain
# exceeds this many standard errors. Failures are correlated within an agent, so the standard error is computed over
# agents rather than runs. This keeps a single incident, per-agent or fleet-wide, from driving the selection.
_MIN_STANDARD_ERRORS = 3


@dataclass(frozen=True)
class FailureModel:
    smoothing: SmoothingConfig
    fleet_rate: float
    agent_rates: DataFrame

    def score(self, runs: DataFrame) -> DataFrame:
        """Add `failure_probability` based only on `agent_id`. Unseen agents fall back to the fleet rate."""
        probability = coalesce("agent_rate", lit(self.fleet_rate)).alias(
            "failure_probability"
        )
        return join_lookup(runs, self.agent_rates, "agent_id", "left").select(
            *runs.columns, probability
        )


def fit_failure_model(silver: DataFrame, before: date) -> FailureModel:
    """Fit the model on runs ingested before the given date."""
    daily_counts = materialize(
        silver.filter(col("ingested_at") < utc_timestamp(before))
        .groupBy("agent_id", ingest_date().alias("day"))
        .agg(count("*").alias("runs"), count_if(~is_success()).alias("failures"))
    )
    cutoffs = [
        before - timedelta(weeks=weeks) for weeks in range(1, _VALIDATION_WEEKS + 1)
    ]
    fleet_rate, *cutoff_rates = daily_counts.agg(
        *map(_fleet_rate, [before, *cutoffs])
    ).first()
    smoothing = _choose_smoothing(daily_counts, dict(zip(cutoffs, cutoff_rates)))
    rates = _predict(
        daily_counts,
        {before: fleet_rate},
        [smoothing.prior_runs],
        [smoothing.daily_decay],
    )
    return FailureModel(
        smoothing, fleet_rate, materialize(rates.select("agent_id", "agent_rate"))
    )


def score_latest_week(silver: DataFrame) -> DataFrame:
    """Train on all runs before the seven-day holdout and return the scored holdout runs with their labels."""
    holdout_start = get_holdout_start(silver)
    holdout = silver.filter(col("ingested_at") >= utc_timestamp(holdout_start))
    labelled = holdout.select(
        "record_id", "agent_id", (~is_success()).alias("unsuccessful")
    )
    return fit_failure_model(silver, holdout_start).score(labelled)


def _sum_if(condition: Column, value: Column) -> Column:
    return zeroifnull(F.sum(when(condition, value)))


def _fleet_rate(before: date) -> Column:
    is_past = col("day") < before
    return (_sum_if(is_past, col("failures")) + 1) / (_sum_if(is_past, col("runs")) + 2)


def _predict(
    daily_counts: DataFrame,
    fleet_rates: dict[date, float],
    priors: list[int],
    decays: list[float],
) -> DataFrame:
    """Compute `agent_rate` and next-week actuals per agent, hyperparameter pair and cutoff date in `fleet_rates`."""
    cutoffs = [
        struct(lit(cutoff).alias("cut"), lit(rate).alias("fleet_rate"))
        for cutoff, rate in fleet_rates.items()
    ]
    age = datediff("cut", "day") - 1
    runs = col("runs")
    failures = col("failures")
    weight = F.pow("daily_decay", age)
    is_past = age >= 0
    is_next_week = age.between(-WEEK_DAYS, -1)
    return (
        daily_counts.repartition("agent_id")
        .select("*", inline(array(*cutoffs)))
        .withColumn("daily_decay", explode(lit(decays)))
        .groupBy("agent_id", "cut", "fleet_rate", "daily_decay")
        .agg(
            _sum_if(is_past, weight * runs).alias("past_runs"),
            _sum_if(is_past, weight * failures).alias("past_failures"),
            _sum_if(is_next_week, runs).alias("runs"),
            _sum_if(is_next_week, failures).alias("failures"),
        )
        .withColumn("prior_runs", explode(lit(priors)))
        .withColumn(
            "agent_rate",
            expr(
                "(past_failures + prior_runs * fleet_rate) / (past_runs + prior_runs)"
            ),
        )
    )


def _choose_smoothing(
    daily_counts: DataFrame, fleet_rates: dict[date, float]
) -> SmoothingConfig:
    param_cols = ["prior_runs", "daily_decay"]
    default = DEFAULT_SMOOTHING
    gain = col("gain")
    is_default = (col("prior_runs") == default.prior_runs) & (
        col("daily_decay") == default.daily_decay
    )
    log_likelihood = expr(
        "failures * ln(agent_rate) + (runs - failures) * log1p(-agent_rate)"
    )
    weekly_gains = {
        f"gain_{index}": _sum_if(col("cut") == cutoff, gain)
        for index, cutoff in enumerate(fleet_rates)
    }
    best = (
        _predict(daily_counts, fleet_rates, _PRIOR_RUNS, _DAILY_DECAYS)
        .withColumn(
            "gain",
            log_likelihood
            - F.max(when(is_default, log_likelihood)).over(
                Window.partitionBy("agent_id", "cut")
            ),
        )
        .groupBy("agent_id", *param_cols)
        .agg(
            F.sum(gain).alias("gain"),
            *[weekly_gain.alias(name) for name, weekly_gain in weekly_gains.items()],
        )
        .groupBy(*param_cols)
        .agg(
            F.sum(gain).alias("total_gain"),
            sqrt(F.sum(gain * gain)).alias("standard_error"),
            sort_array(array(*map(F.sum, weekly_gains)))[len(weekly_gains) // 2].alias(
                "median_gain"
            ),
        )
        .filter(
            f"median_gain > 0 AND total_gain > {_MIN_STANDARD_ERRORS} * standard_error"
        )
        .orderBy(desc("median_gain"), *param_cols)
        .first()
    )
    return SmoothingConfig(best.prior_runs, best.daily_decay) if best else default
