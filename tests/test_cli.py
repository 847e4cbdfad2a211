"""End-to-end CLI tests covering operator workflows. The corrupt log lines are synthetic."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from logsmelt.cli import EXIT_QUALITY_GATE_FAILED, main
from logsmelt.config import LakeConfig
from logsmelt.lake import Lake
from logsmelt.log_format import WIDE_AGENT_LOG_FORMAT
from logsmelt.plans.bronze import ingest_all_files
from logsmelt.reports.catalog import REPORTS, run_report
from tests.builders import write_landing_file, log_line, collect_sorted

DATE_RANGE_AROUND_TODAY = [
    str(date.today() + timedelta(days=offset)) for offset in (-2, 2)
]


@pytest.fixture
def logsmelt(lake, tmp_path):
    config_path = tmp_path / "lake.toml"
    config_path.write_text(f'root = "{lake.config.root}"\nmax_quarantine_ratio = 0.5\n')
    return lambda *args: main(["--config", str(config_path), *args])


def test_daily_operations_end_to_end(spark, lake, logsmelt, tmp_path, capsys):
    write_landing_file(lake, "a.jsonl", log_line("alpha"), log_line("beta", "FAILED"))
    for command in (
        "run",
        "repair",
        "release",
        "consolidate",
        "retract",
        "compact",
        "gold --changed-only",
    ):
        assert logsmelt(*command.split()) == 0
    assert collect_sorted(lake.gold.read(), "agent_id") == [("alpha",), ("beta",)]

    logsmelt("report", "quality", "--output", str(tmp_path / "quality"))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quality")),
        "quarantine_ratio",
        "gate_tripped",
    ) == [(0.5, False)]

    logsmelt("restore", "silver", "0")
    capsys.readouterr()
    logsmelt("history", "silver")
    operations = [row.split("\t")[2] for row in capsys.readouterr().out.splitlines()]
    assert operations == ["upsert", "upsert", "compact", "restore version 0"]

    logsmelt("sql", "SELECT agent_id FROM agent_logs_clean")
    stdout = capsys.readouterr().out
    assert "alpha" in stdout and "beta" not in stdout


def test_serving_tables_are_refreshed_after_each_run(spark, lake, logsmelt):
    for n_runs in (1, 2):
        write_landing_file(lake, f"{n_runs}.jsonl", log_line(status="failed"))
        for command in (["stream"], ["monitor"], ["daily", *DATE_RANGE_AROUND_TODAY]):
            assert logsmelt(*command) == 0
        assert collect_sorted(
            spark.newSession().table("prod_gold.agent_performance"), "total_runs"
        ) == [(n_runs,)]

    logsmelt("sql", "SELECT * FROM hourly_quality")
    count_columns = {
        "agent_performance_daily": "total_runs",
        "hourly_quality": "total_rows",
        "active_periods": "runs",
    }
    assert [
        spark.table(name).groupBy().sum(column).first()[0]
        for name, column in count_columns.items()
    ] == [2, 2, 2]
    assert not spark.table("failure_alerts").isEmpty()


@pytest.mark.parametrize("command", ["run", "stream"])
def test_quality_gate_failure_sets_exit_code_and_is_isolated_to_its_environment(
    spark, lake, logsmelt, command
):
    logsmelt("--environment", "dev", "setup")
    dev_lake = Lake(spark, lake.config, "dev")
    write_landing_file(dev_lake, "a.jsonl", "junk")
    assert logsmelt("--environment", "dev", command) == EXIT_QUALITY_GATE_FAILED
    assert dev_lake.quarantine.read().count() == 1
    assert not any(table.exists() for table in lake.tables.values())


def test_every_report_can_be_built_from_a_lake(spark, lake):
    wide_lake = Lake(spark, replace(lake.config, payload_format=WIDE_AGENT_LOG_FORMAT))
    for name in REPORTS:
        assert run_report(wide_lake, name).columns
    with pytest.raises(ValueError, match="wide payload format"):
        run_report(lake, "token-usage")


def test_reports_apply_rules_on_wide_format_columns(spark, lake):
    wide_lake = Lake(
        spark,
        replace(
            lake.config,
            payload_format=WIDE_AGENT_LOG_FORMAT,
            rules={"metered": "tokens > 0"},
        ),
    )
    write_landing_file(wide_lake, "a.jsonl", log_line(usage={"tokens": 3}), log_line())
    ingest_all_files(wide_lake)
    assert collect_sorted(run_report(wide_lake, "quality"), "metered_failures") == [
        (1,)
    ]
    for name in (
        "quality-by-load",
        "quality-by-day",
        "quality-estimate",
        "collapsed-runs",
        "duration-drift",
    ):
        assert run_report(wide_lake, name).count() == 1


def test_rejected_date_returns_quality_gate_exit_code(lake, logsmelt):
    write_landing_file(lake, "a.jsonl", "junk")
    logsmelt("bronze")
    assert logsmelt("run-dates", *DATE_RANGE_AROUND_TODAY) == EXIT_QUALITY_GATE_FAILED


def test_example_config_matches_defaults():
    example = LakeConfig.from_toml(Path(__file__).parents[1] / "lake.example.toml")
    assert example == LakeConfig(root=example.root)
