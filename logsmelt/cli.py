"""Command-line interface with one subcommand per job, for schedulers and on-call engineers."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from logsmelt.config import LakeConfig
from logsmelt.functions.times import days_between, ingested_on
from logsmelt.lake import Lake
from logsmelt.operators.quality import QualityCounts, QualityGateError
from logsmelt.plans import bronze, gold, maintenance, silver, summaries
from logsmelt.plans.medallion import run_dates, run_medallion
from logsmelt.reports.catalog import REPORTS, run_report
from logsmelt.session import build_session
from logsmelt.sources import writes
from logsmelt.streaming import layers, monitors

logger = logging.getLogger(__name__)

EXIT_QUALITY_GATE_FAILED = 3

_INGEST_JOBS = {
    "new-files": bronze.ingest_new_files,
    "unseen-lines": bronze.ingest_unseen_lines,
    "all-files": bronze.ingest_all_files,
}
_SILVER_SORT_ORDERS = {
    "agent": maintenance.AGENT_ORDER,
    "source": maintenance.SOURCE_ORDER,
}
_TABLES = ("bronze", "silver", "quarantine", "gold")

# Maps each command parameter to its argparse argument. Names without leading dashes are positional.
_PARAMETERS = {
    "table": ("table", {"choices": _TABLES}),
    "version": ("version", {"type": int}),
    "path": ("path", {}),
    "name": ("name", {"choices": REPORTS}),
    "statement": ("statement", {}),
    "first_day": ("first_day", {"type": date.fromisoformat}),
    "last_day": ("last_day", {"type": date.fromisoformat}),
    "land": (
        "--land",
        {
            "choices": _INGEST_JOBS,
            "default": "new-files",
            "help": "what to add to bronze",
        },
    ),
    "recheck_all": (
        "--recheck-all",
        {"action": "store_true", "help": "also check rows that were cleaned before"},
    ),
    "changed_only": (
        "--changed-only",
        {"action": "store_true", "help": "recompute only agents whose runs changed"},
    ),
    "silver_by": ("--silver-by", {"choices": _SILVER_SORT_ORDERS, "default": "agent"}),
    "output": (
        "--output",
        {"help": "a new folder for the whole result as Parquet, in place of a preview"},
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0, or `EXIT_QUALITY_GATE_FAILED` so a scheduler can distinguish bad data from a crash."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    config = LakeConfig.from_toml(options.pop("config"))
    lake = Lake(build_session(), config, options.pop("environment"))
    try:
        options.pop("command")(lake, **options)
    except QualityGateError as error:
        logger.error("%s", error)
        return EXIT_QUALITY_GATE_FAILED
    return 0


def _setup(lake: Lake) -> None:
    """Create the namespaces and the landing directory, and refresh the tables' catalog views."""
    lake.set_up()


def _adopt(lake: Lake, table: str, path: str) -> None:
    """Register existing Parquet data with a table without copying it."""
    writes.register_external_data(getattr(lake, table), path)


def _run(lake: Lake, land: str) -> None:
    """Run setup, bronze, silver and gold in order."""
    run_medallion(
        lake.spark, lake.config, environment=lake.environment, ingest=_INGEST_JOBS[land]
    )


def _bronze(lake: Lake, land: str) -> None:
    """Ingest log lines from the landing directory into bronze."""
    _INGEST_JOBS[land](lake)


def _silver(lake: Lake, recheck_all: bool) -> None:
    """Validate bronze, quarantine invalid records and upsert valid ones into silver."""
    silver.clean_bronze(lake, recheck_all=recheck_all)


def _gold(lake: Lake, changed_only: bool) -> None:
    """Recompute the per-agent metrics."""
    (gold.refresh_gold if changed_only else gold.rebuild_gold)(lake)


def _stream(lake: Lake) -> None:
    """Run the streams from landing to gold, with the quality gate enabled, until all available data is processed."""
    lake.set_up()
    layers.landing_to_bronze(lake).catch_up()
    layers.bronze_to_silver(
        lake, lake.bronze.stream(), gated=True, with_gold=True
    ).catch_up()


def _monitor(lake: Lake) -> None:
    """Update the streaming tables hourly_quality, failure_alerts and active_periods."""
    monitors.monitor_quality(lake, lake.bronze.stream()).catch_up()
    monitors.alert_on_failures(lake, lake.silver.stream()).catch_up()
    monitors.track_active_periods(lake, lake.silver.stream()).catch_up()


def _daily(lake: Lake, first_day: date, last_day: date) -> None:
    """Write the daily metrics and summaries for a range of ingest dates."""
    days = days_between(first_day, last_day)
    runs_df = lake.silver.read().filter(ingested_on(days))
    gold.write_daily_gold(lake, runs_df, days)
    summaries.write_latency_summaries(lake, runs_df, days)
    summaries.write_agent_summaries(lake, runs_df, days)


def _run_dates(lake: Lake, first_day: date, last_day: date) -> None:
    """Process a range of ingest dates from bronze to silver and daily gold, applying the quality gate per date."""
    rejected_by_date = run_dates(
        lake.spark,
        lake.config,
        days_between(first_day, last_day),
        environment=lake.environment,
    )
    if rejected_by_date:
        counts = sum(rejected_by_date.values(), QualityCounts())
        raise QualityGateError(
            counts,
            lake.config.max_quarantine_ratio,
            ", ".join(map(str, rejected_by_date)),
        )


def _backfill(lake: Lake, first_day: date, last_day: date) -> None:
    """Backfill silver from bronze for a range of ingest dates."""
    silver.backfill(lake, first_day, last_day)


def _rebuild(lake: Lake) -> None:
    """Rebuild silver, including its schema, from all of bronze using the configured format and rules."""
    silver.rebuild(lake)


def _repair(lake: Lake) -> None:
    """Move quarantined records that have only formatting errors into silver."""
    logger.info("Recovered %d records", maintenance.replay_repairable(lake).count())


def _release(lake: Lake) -> None:
    """Move quarantined records that pass the configured rules into silver."""
    logger.info(
        "Released %d records",
        maintenance.release_valid_records(lake).filter("is_valid").count(),
    )


def _consolidate(lake: Lake) -> None:
    """Deduplicate the quarantine table and restore each record's rejection reasons."""
    maintenance.consolidate_quarantine(lake)


def _retract(lake: Lake) -> None:
    """Remove silver records whose source file would fail the quality gate on its own."""
    maintenance.retract_bad_files(lake)


def _compact(lake: Lake, silver_by: str) -> None:
    """Compact recent bronze, silver and quarantine files into large, sorted files."""
    maintenance.compact(lake.bronze, maintenance.LOAD_ORDER)
    maintenance.compact(lake.silver, _SILVER_SORT_ORDERS[silver_by])
    maintenance.compact(lake.quarantine, maintenance.SOURCE_ORDER)
    maintenance.compact(bronze.ingested_files_table(lake), ["source_file"])
    gold.compact_run_counts(lake)


def _history(lake: Lake, table: str) -> None:
    """List the versions of a table."""
    for version in getattr(lake, table).history():
        print(
            version.number,
            version.published_at,
            version.operation,
            f"{version.size} bytes",
            sep="\t",
        )


def _restore(lake: Lake, table: str, version: int) -> None:
    """Restore a table to an earlier version."""
    writes.restore(getattr(lake, table), version)


def _report(lake: Lake, name: str, output: str | None) -> None:
    """Compute a report from the current tables."""
    _write_or_show(run_report(lake, name), output)


def _sql(lake: Lake, statement: str, output: str | None) -> None:
    """Query the main, daily and streaming tables by their unqualified names."""
    lake.register_views(
        gold.daily_gold_table(lake),
        monitors.hourly_quality_table(lake),
        monitors.failure_alerts_table(lake),
        monitors.active_periods_table(lake),
    )
    _write_or_show(lake.spark.sql(statement), output)


_COMMANDS: dict[str, Callable[..., None]] = {
    "setup": _setup,
    "adopt": _adopt,
    "run": _run,
    "run-dates": _run_dates,
    "bronze": _bronze,
    "silver": _silver,
    "gold": _gold,
    "stream": _stream,
    "monitor": _monitor,
    "daily": _daily,
    "backfill": _backfill,
    "rebuild": _rebuild,
    "repair": _repair,
    "release": _release,
    "consolidate": _consolidate,
    "retract": _retract,
    "compact": _compact,
    "history": _history,
    "restore": _restore,
    "report": _report,
    "sql": _sql,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="logsmelt", description="Turn raw agent logs into trusted metrics."
    )
    parser.add_argument("--config", required=True, help="the lake's TOML file")
    parser.add_argument("--environment", help="overrides the configured environment")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters)[1:]:
            arg_name, arg_options = _PARAMETERS[parameter]
            subparser.add_argument(arg_name, **arg_options)
    return parser


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)
