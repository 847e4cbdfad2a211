"""Report tests on small datasets with hand-calculated expected results."""

import math

import pytest
from pyspark.sql import functions as F

from logsmelt.log_format import WIDE_AGENT_LOG_FORMAT
from logsmelt.reports import audit, drift, latency, reliability, usage
from logsmelt.schemas import BRONZE, SILVER
from tests.builders import (
    at,
    bronze_row,
    make_df,
    make_record_id,
    log_line,
    collect_sorted,
    unique_silver_row,
    silver_row,
)


def wide_silver_row(
    agent: str, status: str, *, day=1, error=None, tokens=None, cached=None
) -> tuple:
    return *unique_silver_row(agent, status, when=at(day)), None, error, tokens, cached


def test_feed_gaps_reports_closed_and_ongoing_gaps_over_three_hours(spark):
    hours_by_feed = {
        "steady": [0, 3, 6, 9, 12],
        "gappy": [0, 0.5, 4, 4.25, 12],
        "dead": [0, 2],
        "late": [9],
    }
    rows = [
        bronze_row("", when=at(1, hour), feed=feed)
        for feed, hours in hours_by_feed.items()
        for hour in hours
    ]
    assert collect_sorted(audit.feed_gaps(make_df(spark, BRONZE, rows))) == [
        ("dead", at(1, 2), None, 10.0),
        ("gappy", at(1, 0.5), at(1, 4), 3.5),
        ("gappy", at(1, 4.25), at(1, 12), 7.75),
    ]


def test_integrity_distinguishes_key_mismatches_from_altered_and_invalid_rows(spark):
    repairable_line = log_line(status="FAILED")
    negative_duration_line = log_line(duration_ms=-1)
    rows = [
        silver_row(log_line(), "sound"),
        (
            make_record_id("old name", log_line()),
            "alpha",
            "success",
            100,
            log_line(),
            "renamed",
            at(1),
        ),
        silver_row(log_line("beta"), "renamed"),
        (
            make_record_id("edited", repairable_line),
            "alpha",
            "failed",
            100,
            repairable_line,
            "edited",
            at(1),
        ),
        (
            make_record_id("edited", log_line()),
            "alpha",
            "success",
            None,
            log_line(),
            "edited",
            at(1),
        ),
        silver_row(negative_duration_line, "lax"),
    ]
    assert collect_sorted(audit.silver_integrity(make_df(spark, SILVER, rows))) == [
        ("edited", 2, 0, 2, 1),
        ("lax", 1, 0, 0, 1),
        ("renamed", 2, 1, 0, 0),
        ("sound", 1, 0, 0, 0),
    ]


def test_incident_requires_multiple_affected_agents(spark):
    """Each agent fails all ten runs in one of ten hours, so the baseline is four failures per hour with variance 3.6."""
    failure_hour_by_agent = {"a": 2, "b": 2, "c": 2, "d": 7}
    rows = [
        unique_silver_row(
            agent,
            "failed" if hour == failure_hour else "success",
            when=at(1, hour + minute / 60),
        )
        for agent, failure_hour in failure_hour_by_agent.items()
        for hour in range(10)
        for minute in range(10)
    ]
    hourly_df = reliability.incident_hours(make_df(spark, SILVER, rows))
    actual = collect_sorted(
        hourly_df,
        "hour_start",
        "runs",
        "unsuccessful_runs",
        "affected_agents",
        "is_incident",
    )
    expected_failures = {2: (30, 3, True), 7: (10, 1, False)}
    assert actual == [
        (at(1, hour), 40, *expected_failures.get(hour, (0, 0, False)))
        for hour in range(10)
    ]
    scores = dict(
        collect_sorted(
            hourly_df.withColumn("hour", F.hour("hour_start")), "hour", "score"
        )
    )
    assert [scores[0], scores[2], scores[7]] == pytest.approx(
        [excess / math.sqrt(3.6) for excess in (-4, 26, 6)]
    )
    assert scores[7] > 3


def test_time_limit_is_inferred_from_most_frequent_timeout_duration(spark):
    timeouts = {
        "tight": [1000, 1000, 1000, 5000, 5000],
        "tied": [200, 200, 400, 400],
        "untied": [1, 2],
        "zero": [0, 0],
    }
    rows = [
        unique_silver_row(agent, "timeout", ms)
        for agent, durations in timeouts.items()
        for ms in durations
    ]
    rows += [
        unique_silver_row("tight", duration_ms=ms) for ms in [100] * 98 + [750, 990]
    ] + [unique_silver_row("tight", "failed", 999)]
    assert collect_sorted(latency.timeout_headroom(make_df(spark, SILVER, rows))) == [
        ("tied", 400, 2, 0, None, None),
        ("tight", 1000, 3, 100, 750, 0.25),
    ]


def test_unsuccessful_runs_count_towards_wasted_tokens_and_tokens_per_success(spark):
    rows = [
        wide_silver_row("a", "success", tokens=10, cached=True),
        wide_silver_row("a", "success", tokens=20, cached=False),
        wide_silver_row("a", "timeout", tokens=70),
        wide_silver_row("a", "success", cached=True),
        wide_silver_row("b", "failed", tokens=5),
        wide_silver_row("unmetered", "success"),
    ]
    assert collect_sorted(
        usage.token_usage(make_df(spark, WIDE_AGENT_LOG_FORMAT.silver_schema, rows))
    ) == [
        ("a", 3, 100, 70, 50.0, 0.5),
        ("b", 1, 5, 5, None, None),
    ]


def test_error_causes_groups_messages_differing_only_in_numbers(spark):
    rows = [
        wide_silver_row("b", "failed", day=1, error="gave up after 3 tries"),
        wide_silver_row("b", "failed", day=4, error="gave up after 12 tries"),
        wide_silver_row("a", "failed", day=2, error="gave up after 5 tries"),
        wide_silver_row("b", "timeout", day=2),
        wide_silver_row("a", "timeout", day=3),
        wide_silver_row("a", "success", error="retried 1 time"),
    ]
    assert collect_sorted(
        usage.error_causes(make_df(spark, WIDE_AGENT_LOG_FORMAT.silver_schema, rows))
    ) == [
        ("failed", "gave up after # tries", 3, 2, "b", 2, at(1), at(4)),
        ("timeout", None, 2, 2, "a", 1, at(2), at(3)),
    ]


def test_duration_drift_detects_unit_change_and_handles_ties(spark):
    baseline = {
        "seconds": range(1000, 200_000, 10_000),
        "steady": [5, 5, 70_000, 70_000],
        "gone": [1],
    }
    incoming = {
        "seconds": range(1, 200, 10),
        "steady": [5, 70_000, 70_000, 70_000],
        "new": [9],
    }
    silver_rows = [
        unique_silver_row(agent, duration_ms=ms)
        for agent, durations in baseline.items()
        for ms in durations
    ]
    lines = [
        log_line(agent, duration_ms=ms, n=n)
        for agent, durations in incoming.items()
        for n, ms in enumerate(durations)
    ]
    bronze_df = make_df(
        spark,
        BRONZE,
        map(bronze_row, [*lines, *lines, silver_rows[-1][4], log_line("steady", "??")]),
    )
    assert collect_sorted(
        drift.duration_drift(bronze_df, make_df(spark, SILVER, silver_rows))
    ) == [
        ("new", 0, 1, None, None, None),
        ("seconds", 20, 20, 1.0, pytest.approx(1.63 * math.sqrt(0.1)), True),
        ("steady", 4, 4, 0.25, pytest.approx(1.63 * math.sqrt(0.5)), False),
    ]
