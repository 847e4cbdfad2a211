"""Streaming jobs under replays, restarts and late-arriving data. All corrupt lines are synthetic test data."""

from dataclasses import replace

import pytest

from logsmelt.lake import Lake
from logsmelt.plans.maintenance import compact
from logsmelt.plans.silver import clean_bronze, load_without_gate, rebuild
from logsmelt.queries.sandbox import PlannedStop
from logsmelt.schemas import BRONZE
from logsmelt.sources.table import Table
from logsmelt.sources.writes import register_external_data, append, replace_rows
from logsmelt.streaming import monitors
from tests.builders import (
    at,
    bronze_row,
    make_df,
    log_line,
    collect_sorted,
    unique_silver_row,
)


def add(table: Table, *rows: tuple) -> None:
    append(table, make_df(table.spark, table.schema, rows).coalesce(1))


def test_monitor_does_not_double_count_after_rebuild_or_rule_rollback(spark, lake):
    def refresh_run_counts() -> list[tuple]:
        monitors.track_active_periods(lake, lake.silver.stream()).catch_up()
        return collect_sorted(monitors.active_periods_table(lake).read(), "runs")

    add(lake.bronze, *[bronze_row(log_line(duration_ms=n)) for n in range(4)])
    clean_bronze(lake)
    assert refresh_run_counts() == [(4,)]
    add(lake.bronze, bronze_row(log_line(duration_ms=4)))
    rebuild(lake)
    clean_bronze(
        Lake(spark, replace(lake.config, rules={"took_time": "duration_ms > 0"}))
    )
    clean_bronze(lake)
    assert refresh_run_counts() == [(5,)]


@pytest.mark.parametrize("unwritten", ["failure_windows", "failure_alerts"])
def test_alert_stream_is_stateless_and_recovers_from_failure_between_writes(
    lake, monkeypatch, unwritten
):
    def replace_rows_or_fail(table: Table, *args) -> None:
        if table.folder.name == unwritten:
            raise PlannedStop
        replace_rows(table, *args)

    add(lake.silver, *[unique_silver_row("shaky", "failed") for _ in range(2)])
    job = monitors.alert_on_failures(lake, lake.silver.stream())
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(monitors, "replace_rows", replace_rows_or_fail)
        job.catch_up()
    job.catch_up()
    assert (
        collect_sorted(monitors.failure_alerts_table(lake).read(), "runs") == [(2,)] * 4
    )
    assert not (job.checkpoint / "state").exists()
