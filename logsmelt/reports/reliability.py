"""Agent reliability reports: failure rates, top failure contributors, incidents and regressions."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    get,
    grouping_id,
    lag,
    lit,
    sqrt,
    struct,
    when,
)

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.runs import has_status, is_success
from logsmelt.functions.times import ingest_date, ingest_hour, week_start
from logsmelt.log_format import STATUSES
from logsmelt.operators.percentiles import exact_percentiles, trailing_percentiles
from logsmelt.operators.ranking import with_running_totals


def status_rollup(silver: DataFrame) -> DataFrame:
    """Aggregate status counts and duration by agent and week, with agent and week subtotals and a grand total."""
    measures = {
        "total_runs": count("*"),
        **{f"{status}_runs": count_if(has_status(status)) for status in STATUSES},
        "total_duration_ms": F.sum("duration_ms"),
    }
    # The cube replicates its input once per grouping set, so pre-aggregate by agent and week.
    weekly_df = silver.groupBy(
        "agent_id", week_start(ingest_date()).alias("week_start")
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    grain = get(
        lit(["agent_week", "agent", "week", "fleet"]), grouping_id().cast("int")
    )
    return (
        weekly_df.cube("agent_id", "week_start")
        .agg(
            grain.alias("grain"),
            *[F.sum(name).alias(name) for name in measures],
            count_distinct("agent_id").alias("agents"),
        )
        .select("grain", "agent_id", "week_start", *measures, "agents")
    )


def failure_pareto(silver: DataFrame) -> DataFrame:
    """Rank agents with unsuccessful runs by descending count, with their share and cumulative share of those runs."""
    agent_totals_df = silver.groupBy("agent_id").agg(
        count("*").alias("total_runs"),
        count_if(~is_success()).alias("unsuccessful_runs"),
        F.sum(when(~is_success(), col("duration_ms"))).alias("wasted_ms"),
    )
    ranked_df = with_running_totals(
        agent_totals_df.filter("unsuccessful_runs > 0"),
        [desc("unsuccessful_runs"), "agent_id"],
        {"failure_rank": lit(1), "failures": col("unsuccessful_runs")},
    )
    return ranked_df.select(
        "agent_id",
        "failure_rank",
        "total_runs",
        "unsuccessful_runs",
        "wasted_ms",
        ratio_or_zero("unsuccessful_runs", "failures_overall").alias("failure_share"),
        ratio_or_zero("failures", "failures_overall").alias("cumulative_share"),
    )


def incident_hours(
    silver: DataFrame, min_score: float = 3.0, min_agents: int = 3
) -> DataFrame:
    """Compare each hour's unsuccessful runs with the count expected from its active agents' baseline failure rates.

    `score` is the z-score of the observed count. An hour is an incident if its score exceeds `min_score` and at least
    `min_agents` agents exceeded their baseline rate, which suggests a shared cause rather than a single agent.
    """
    hourly_df = silver.groupBy("agent_id", ingest_hour().alias("hour_start")).agg(
        count("*").alias("runs"), count_if(~is_success()).alias("failures")
    )
    agent_window = Window.partitionBy("agent_id")
    runs = col("runs")
    baseline_rate = col("usual_rate")
    excess_failures = col("unsuccessful_runs") - col("expected_unsuccessful")
    return (
        hourly_df.withColumn(
            "usual_rate",
            F.sum("failures").over(agent_window) / F.sum(runs).over(agent_window),
        )
        .groupBy("hour_start")
        .agg(
            F.sum(runs).alias("runs"),
            F.sum("failures").alias("unsuccessful_runs"),
            F.sum(runs * baseline_rate).alias("expected_unsuccessful"),
            count_if(col("failures") / runs > baseline_rate).alias("affected_agents"),
            F.sum(runs * baseline_rate * (1 - baseline_rate)).alias("variance"),
        )
        .withColumn("score", ratio_or_zero(excess_failures, sqrt("variance")))
        .withColumn(
            "is_incident",
            (col("score") > min_score) & (col("affected_agents") >= min_agents),
        )
        .drop("variance")
    )


def rolling_week(silver: DataFrame, error_budget: float = 0.05) -> DataFrame:
    """Compute the trailing seven-day success rate, exact p95 and error budget burn rate for each day an agent ran.

    `budget_burn` is 1 when the fraction of unsuccessful runs equals `error_budget`.
    """
    rolling_df = trailing_percentiles(
        silver.withColumn("ingest_date", ingest_date()),
        ["agent_id"],
        day="ingest_date",
        days=7,
        value="duration_ms",
        percentiles={"p95_ms_7d": 95},
        sums={"successes": is_success().cast("int")},
    )
    return rolling_df.select(
        "agent_id",
        "ingest_date",
        col("value_count").alias("runs_7d"),
        ratio_or_zero("successes", "value_count").alias("success_rate_7d"),
        "p95_ms_7d",
        (
            ratio_or_zero(col("value_count") - col("successes"), "value_count")
            / error_budget
        ).alias("budget_burn"),
    )


def weekly_regressions(
    silver: DataFrame,
    min_runs: int = 10,
    max_rate_drop: Fraction = Fraction(1, 20),
    max_slowdown: float = 1.5,
) -> DataFrame:
    """Compare each agent's success rate and p95 week over week and flag regressions.

    Only consecutive calendar weeks that both have at least `min_runs` runs are compared.
    """
    weekly_df = exact_percentiles(
        silver.withColumn("week_start", week_start(ingest_date())),
        ["agent_id", "week_start"],
        "duration_ms",
        {"p95_ms": 95},
        sums={"successes": is_success().cast("int")},
    ).withColumnRenamed("value_count", "runs")
    week_window = Window.partitionBy("agent_id").orderBy("week_start")
    week_pairs_df = (
        weekly_df.filter(col("runs") >= min_runs)
        .withColumn(
            "previous",
            lag(struct("week_start", "runs", "successes", "p95_ms")).over(week_window),
        )
        .filter(datediff("week_start", "previous.week_start") == 7)
    )
    # Cross-multiply to compare rates: floating-point rounding could misclassify a drop exactly at the threshold.
    runs = col("runs").cast("decimal(18, 0)")
    previous_runs = col("previous.runs").cast("decimal(18, 0)")
    scaled_drop = col("previous.successes") * runs - col("successes") * previous_runs
    return week_pairs_df.select(
        "agent_id",
        "week_start",
        "runs",
        col("previous.runs").alias("previous_runs"),
        ratio_or_zero("successes", "runs").alias("success_rate"),
        ratio_or_zero("previous.successes", "previous.runs").alias(
            "previous_success_rate"
        ),
        "p95_ms",
        col("previous.p95_ms").alias("previous_p95_ms"),
        (
            scaled_drop * max_rate_drop.denominator
            > runs * previous_runs * max_rate_drop.numerator
        ).alias("less_reliable"),
        (col("p95_ms") > col("previous.p95_ms") * max_slowdown).alias("slower"),
    )
