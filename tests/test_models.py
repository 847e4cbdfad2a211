"""Tests for models and estimates against brute-force references, simple baselines and held-out data."""

import math
import random
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from logsmelt.models import (
    baseline,
    change_points,
    clusters,
    failure,
    templates,
    volume,
    volume,
)
from logsmelt.operators.kmeans import refine_clusters
from logsmelt.queries import agents, gold, quality
from logsmelt.reports.quality import estimate_quality_by_feed
from logsmelt.schemas import QUARANTINE, SILVER
from tests.builders import (
    at,
    make_df,
    log_line,
    quarantine_row,
    collect_sorted,
    unique_silver_row,
)
from tests.comparison import assert_same_rows
from tests.extracts import write_edge_case_extract


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "awkward"])
def extract(request, data_root, tmp_path_factory) -> str:
    if request.param == "awkward":
        return str(write_edge_case_extract(tmp_path_factory.mktemp("awkward")))
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def runs(extract) -> pd.DataFrame:
    silver_pdf = pd.read_parquet(Path(extract) / "agent_logs_clean.parquet")
    day = silver_pdf.ingested_at.dt.date
    return silver_pdf.assign(
        day=day,
        held_out=day > day.max() - timedelta(days=7),
        failed=silver_pdf.execution_status != "success",
        log_ms=np.log1p(silver_pdf.duration_ms.clip(lower=0).astype(float)),
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def reference_sigma_clip(durations: list[int]) -> tuple:
    inliers, iterations = durations, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((duration - mean) ** 2 for duration in inliers) / len(inliers)
        next_inliers = [
            duration for duration in inliers if (duration - mean) ** 2 <= 9 * variance
        ]
        if len(next_inliers) == len(inliers) or iterations == 10:
            return (
                len(durations),
                len(inliers),
                iterations,
                float(mean),
                math.sqrt(variance),
                max(inliers),
            )
        inliers, iterations = next_inliers, iterations + 1


@pytest.mark.parametrize("end_values", [4, baseline.END_VALUES])
def test_sigma_clipping_matches_exact_arithmetic(
    spark, either_join, monkeypatch, end_values
):
    monkeypatch.setattr(baseline, "END_VALUES", end_values)
    rng, int_max = random.Random(8), 2**31 - 1
    durations = {
        "single": [5],
        "constant": [int_max] * 30,
        "on the upper limit": [7] * 9 + [1234],
        "on the lower limit": [int_max] * 9 + [int_max - 1],
        "just beyond the limit": [int_max - 1] * 10 + [int_max],
        "never settles": [0] * 40 + [4**power for power in range(16)],
        "both tails": [1000 + n % 3 for n in range(200)]
        + [-(2**31), 0, 990, 1010, int_max],
        **{
            f"skewed {n}": [int(rng.lognormvariate(9, 1.5)) for _ in range(150)]
            for n in range(5)
        },
    }
    silver_df = make_df(
        spark,
        SILVER,
        [
            unique_silver_row(agent, duration_ms=ms)
            for agent, values in durations.items()
            for ms in values
        ],
    )
    expected = [
        (agent, *reference_sigma_clip(values)) for agent, values in durations.items()
    ]
    assert_same_rows(baseline.clipped_baseline(silver_df).collect(), expected)


@pytest.mark.parametrize("seed", range(10))
def test_optimal_segmentation_cost_matches_brute_force_minimum(seed):
    def compute_cost(segments) -> float:
        return sum(
            values[start:end].var() * (end - start) + 0.5 for start, end in segments
        )

    values = np.random.default_rng(seed).normal(7, 0.8, size=seed + 1)
    segmentations = [
        pairwise(
            [
                0,
                *[
                    position
                    for position, is_boundary in enumerate(boundary_mask, start=1)
                    if is_boundary
                ],
                len(values),
            ]
        )
        for boundary_mask in product([False, True], repeat=len(values) - 1)
    ]
    assert compute_cost(
        change_points.find_optimal_segments(values, 0.5)
    ) == pytest.approx(min(map(compute_cost, segmentations)), abs=1e-10)


def test_latency_segments_cover_each_agent_series(spark, extract, runs):
    daily_stats = (
        runs[~runs.failed]
        .groupby(["agent_id", "day"])
        .log_ms.agg(["size", "mean"])
        .query("size >= 5")
        .reset_index()
    )
    expected = [
        (
            agent,
            series.day.iloc[start],
            series.day.iloc[end - 1],
            end - start,
            float(series["mean"][start:end].mean()),
        )
        for agent, series in daily_stats.groupby("agent_id")
        for start, end in change_points.find_optimal_segments(
            series["mean"].to_numpy(), 0.5
        )
    ]
    assert_same_rows(agents.latency_change_points(spark, extract).collect(), expected)


def test_clusters_converge_and_are_no_worse_than_latency_quartiles(
    spark, extract, runs
):
    result = pd.DataFrame(
        collect_sorted(agents.agent_behaviour_clusters(spark, extract))
    ).set_index(0)
    status_flags = {
        status: runs.execution_status == status for status in ("failed", "timeout")
    }
    by_agent = runs.assign(**status_flags).groupby("agent_id")[
        ["failed", "timeout", "log_ms"]
    ]
    features = by_agent.mean()[by_agent.size() >= 20]
    assert list(result.index) == list(features.index)
    np.testing.assert_allclose(result[[1, 2, 3]], features, atol=1e-10)

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    labels = result[4].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    quartiles = (
        4 * (features.log_ms.rank(method="first").to_numpy() - 1) // len(features)
    )
    assert squared_error(points, labels) <= squared_error(points, quartiles) + 1e-9


def test_identical_agents_share_a_cluster_even_with_fewer_than_four_clusters(spark):
    durations = {"a": 10, "b": 10, "c": 10, "d": 10, "e": 900}
    silver_df = make_df(
        spark,
        SILVER,
        [
            unique_silver_row(agent, duration_ms=ms)
            for agent, ms in durations.items()
            for _ in range(20)
        ],
    )
    labels = dict(
        collect_sorted(clusters.behaviour_clusters(silver_df), "agent_id", "cluster_id")
    )
    assert labels["a"] == labels["b"] == labels["c"] == labels["d"] != labels["e"]


@pytest.mark.parametrize("seed", range(8))
def test_kmeans_converges_with_cluster_count_capped_by_distinct_points(spark, seed):
    rng = np.random.default_rng(seed)
    points = (
        rng.integers(0, 3, size=(seed + 1, 2))
        .repeat(rng.integers(1, 5, size=seed + 1), axis=0)
        .astype(float)
    )
    initial_labels = 4 * np.arange(len(points)) // len(points)
    points_df = make_df(
        spark,
        "id long, x double, y double, cluster_id long",
        zip(range(len(points)), *points.T, initial_labels),
    )
    labels = np.array(
        collect_sorted(refine_clusters(points_df, ["x", "y"], k=4), "id", "cluster_id")
    )[:, 1]

    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in set(labels)
        ]
    )
    assert (
        distances[labels, range(len(points))] <= distances.min(axis=0) + 1e-12
    ).all()
    assert (
        squared_error(points, labels) <= squared_error(points, initial_labels) + 1e-12
    )


def test_failure_model_log_loss_is_comparable_to_smoothed_rate_baseline(
    spark, extract, runs
):
    def log_loss(probability: pd.Series) -> float:
        return -np.log(np.where(held_out.failed, probability, 1 - probability)).mean()

    training = runs[~runs.held_out]
    held_out = runs[runs.held_out]
    fleet_rate = (training.failed.sum() + 1) / (len(training) + 2)
    history = training.groupby("agent_id").failed
    baseline_rates = held_out.agent_id.map(
        (history.sum() + 20 * fleet_rate) / (history.size() + 20)
    ).fillna(fleet_rate)

    scored_rows = agents.run_failure_model(spark, extract).collect()
    assert sorted(row[:3] for row in scored_rows) == sorted(
        zip(held_out.record_id, held_out.agent_id, held_out.failed)
    )
    predicted = held_out.record_id.map(
        {row.record_id: row.failure_probability for row in scored_rows}
    )
    assert predicted.between(0, 1, inclusive="neither").all()
    assert log_loss(predicted) <= 1.02 * log_loss(baseline_rates)


def test_failure_model_discounts_history_when_many_agents_drift(spark):
    history = [
        unique_silver_row(
            f"agent-{n}",
            "failed" if (day > 12) == (n % 2 == 0) else "success",
            when=at(day),
        )
        for n, day, _ in product(range(20), range(1, 29), range(4))
    ]
    model = failure.fit_failure_model(
        make_df(spark, SILVER, history), before=at(29).date()
    )
    scores = dict(
        collect_sorted(
            model.score(
                make_df(
                    spark, "agent_id string", [("agent-0",), ("agent-1",), ("unseen",)]
                )
            )
        )
    )
    assert scores["agent-1"] < 0.2 < scores["unseen"] < 0.8 < scores["agent-0"]


def test_failure_model_applies_no_decay_after_single_agent_incident(spark):
    stable_rows = [
        unique_silver_row(f"agent-{n}", when=at(day))
        for n, day in product(range(20), range(1, 29))
    ]
    incident_rows = [
        unique_silver_row("busy", "failed" if day > 19 else "success", when=at(day))
        for day in [*range(1, 29)] * 50
    ]
    model = failure.fit_failure_model(
        make_df(spark, SILVER, stable_rows + incident_rows), before=at(29).date()
    )
    assert model.smoothing.daily_decay == 1


def test_failure_model_avoids_fast_decay_after_fleet_wide_outage(spark):
    rng = random.Random(9)
    history = [
        unique_silver_row(
            f"agent-{n}",
            "failed" if day > 20 or rng.random() < 0.5 * (n % 2) else "success",
            when=at(day),
        )
        for n, day, _ in product(range(40), range(1, 29), range(5))
    ]
    assert (
        failure.fit_failure_model(
            make_df(spark, SILVER, history), before=at(29).date()
        ).smoothing.daily_decay
        > 0.7
    )


def test_predictions_do_not_depend_on_the_held_out_week(spark):
    training = [
        unique_silver_row(agent, "failed" if day % 3 else "success", when=at(day))
        for agent in "aab"
        for day in range(1, 22)
    ]
    predictions = []
    for status, repeats in [("success", 1), ("timeout", 30)]:
        silver_df = make_df(
            spark,
            SILVER,
            training
            + [unique_silver_row("a", status, repeats, at(28)) for _ in range(repeats)],
        )
        scores = set(
            collect_sorted(failure.score_latest_week(silver_df), "failure_probability")
        )
        predictions.append(
            (
                scores,
                collect_sorted(
                    volume.backtest_latest_week(silver_df).drop("actual_runs")
                ),
            )
        )
    assert predictions[0] == predictions[1]


def test_volume_forecast_is_no_worse_than_seasonal_naive_baseline(spark, extract, runs):
    actual = Counter(zip(runs.agent_id, runs.day))
    held_out_dates = [runs.day.max() - timedelta(days=offset) for offset in range(7)]
    result = collect_sorted(agents.agent_volume_forecast(spark, extract))
    expected_keys = sorted(
        product(runs[~runs.held_out].agent_id.unique(), held_out_dates)
    )
    assert [row[:3] for row in result] == [(*key, actual[key]) for key in expected_keys]
    assert all(0 <= row[3] < math.inf for row in result)
    baseline_error = sum(
        abs(actual[agent, day] - actual[agent, day - timedelta(days=7)])
        for agent, day in expected_keys
    )
    assert sum(abs(row[2] - row[3]) for row in result) <= baseline_error


@pytest.mark.parametrize("weeks", [2, 5])
def test_volume_forecast_captures_per_agent_seasonality(spark, weeks):
    days = [at(7 + day) for day in range(7 * weeks)]
    rows = [
        unique_silver_row("weekend" if day.weekday() >= 5 else "weekday", when=day)
        for day in days
        for _ in range(10)
    ]
    forecast = volume.backtest_latest_week(make_df(spark, SILVER, rows)).collect()
    assert len(forecast) == 14 and all(
        row.forecast_runs == row.actual_runs for row in forecast
    )


def test_weekly_percentiles_from_summaries_are_within_one_percent(spark, extract, runs):
    week_starts = runs.day.map(lambda day: day - timedelta(days=day.weekday()))
    weekly_durations = {
        key: sorted(durations)
        for key, durations in runs.duration_ms.clip(lower=0).groupby(
            [runs.agent_id, week_starts]
        )
    }
    result = collect_sorted(gold.approx_latency_from_summaries(spark, extract))
    assert [row[:3] for row in result] == sorted(
        (*key, len(durations)) for key, durations in weekly_durations.items()
    )
    for agent, week_start, count, *estimates in result:
        exact = [
            weekly_durations[agent, week_start][(percentile * count + 99) // 100 - 1]
            for percentile in (50, 95, 99)
        ]
        assert estimates == pytest.approx(exact, rel=0.01)


def test_distinct_agent_counts_from_sketches_are_within_three_percent(
    spark, extract, runs
):
    result = collect_sorted(gold.approx_active_agents(spark, extract))
    assert [row[:2] for row in result] == sorted(Counter(runs.day).items())
    for day, _, *estimates in result:
        exact = [
            runs[
                runs.day.between(day - timedelta(days=lookback), day)
            ].agent_id.nunique()
            for lookback in (0, 6, 9999)
        ]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_sampled_ratio_is_accurate_when_invalid_rows_are_contiguous(spark):
    is_invalid = col("id").between(140_000, 200_000)
    bronze_df = spark.range(200_004).select(
        when(col("id") < 200_000, "large").otherwise("tiny").alias("source_system"),
        when(is_invalid, "").otherwise(log_line()).alias("raw_payload"),
    )
    large_feed, tiny_feed = collect_sorted(estimate_quality_by_feed(bronze_df))
    assert large_feed == (
        "large",
        200_000,
        pytest.approx(25_000, rel=0.05),
        pytest.approx(0.3, abs=0.02),
        True,
    )
    assert tiny_feed == ("tiny", 4, 4, 0.25, False)


def test_templates_mask_numbers_and_learn_variable_tokens(spark):
    # Synthetic unstructured log messages.
    names = ["north", "south", "east", "west"]
    lines = [
        *[f"queue {name} is full after {n}ms" for name in names for n in (5, 70)],
        *[f"at {name}.run(loop:7)" for name in names],
        *[
            "HALT "
            + " <- ".join(f"{names[n % 4]}.step:{n}" for n in range(depth))
            + " end"
            for depth in (5, 6, 9000)
        ],
        *["lost " + ", ".join(names * depth) for depth in (2, 3)],
        *["disk almost full"] * 50,
        "disk quota raised",
        "",
        " ",
        log_line()[:-3],
        log_line(status="??"),
        "[1, 2]",
    ]
    templates_df = templates.line_templates(
        make_df(spark, QUARANTINE, map(quarantine_row, lines))
    )
    assert dict(collect_sorted(templates_df, "template", "row_count")) == {
        "queue <*> is full after <*>": 8,
        "at <*>.run(loop:<*>)": 4,
        "HALT <*> <- <*> end": 3,
        "lost <*>, <*>": 2,
        "disk almost full": 50,
        "disk quota raised": 1,
        templates.BLANK_TEMPLATE: 2,
        templates.BROKEN_JSON_TEMPLATE: 1,
    }


def test_few_templates_cover_the_sample_quarantine(spark, data_root):
    template_rows = quality.corrupt_line_templates(
        spark, str(data_root / "sf0.1")
    ).collect()
    assert len(template_rows) * 20 < sum(row.row_count for row in template_rows)
    assert [
        row.template for row in template_rows if row.template.startswith("PANIC")
    ] == ["PANIC <*> <- <*>"]
    assert max(len(row.template) for row in template_rows) < 200
    assert not any(char.isdigit() for row in template_rows for char in row.template)
