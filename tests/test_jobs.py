"""Tests for the batch jobs on a lake. The corrupt lines are synthetic test data."""

import gzip
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from logsmelt.config import LakeConfig
from logsmelt.lake import Lake
from logsmelt.log_format import AGENT_LOG_RULES, WIDE_AGENT_LOG_FORMAT
from logsmelt.operators.quality import QualityCounts, QualityGateError
from logsmelt.plans import bronze, gold, maintenance, silver
from logsmelt.plans.medallion import RunReport, run_dates, run_medallion
from logsmelt.plans.validation import quarantine_schema, split_by_quality
from logsmelt.queries.sandbox import PlannedStop
from logsmelt.schemas import BRONZE, QUARANTINE, SILVER
from logsmelt.sources.writes import (
    register_external_data,
    append,
    restore,
    upsert_records,
)
from tests.builders import (
    at,
    bronze_row,
    list_data_files,
    make_df,
    write_landing_file,
    log_line,
    quarantine_row,
    collect_sorted,
    unique_silver_row,
    silver_row,
    corrupt_files,
)

# Six valid and two invalid lines: exactly the maximum quarantine ratio the quality gate allows.
SAMPLE = [
    log_line("alpha", "success", 120),
    log_line("beta", "failed", 300),
    log_line("alpha", "success", 115),
    log_line("gamma", "success", 140),
    log_line("beta", "timeout", 5000),
    log_line("gamma", "success", 138),
    "not a log line",
    log_line("delta", "??", -5),
]
SAMPLE_GOLD = [
    ("alpha", 2, 2, 1.0, 117.5, 120, 120),
    ("beta", 2, 0, 0.0, 2650.0, 5000, 5000),
    ("gamma", 2, 2, 1.0, 139.0, 140, 140),
]


def gold_rows(lake: Lake) -> list[tuple]:
    return collect_sorted(lake.gold.read().drop("computed_at"))


def table_row_counts(lake: Lake) -> list[int]:
    return [
        table.read().count()
        for table in (lake.bronze, lake.quarantine, lake.silver, lake.gold)
    ]


def load(lake: Lake, *rows: tuple) -> QualityCounts:
    return silver.load_without_gate(lake, make_df(lake.spark, BRONZE, rows))


def test_pipeline_passes_at_quarantine_threshold_and_is_idempotent(spark, lake):
    write_landing_file(lake, "sample.jsonl", *SAMPLE)
    for ingested_count in (8, 0):
        assert run_medallion(spark, lake.config) == RunReport(
            ingested_count, QualityCounts(8, 2), agents=3
        )
        assert gold_rows(lake) == SAMPLE_GOLD
        assert collect_sorted(
            lake.quarantine.read(), "agent_id", "dq_failed_rules"
        ) == [
            (None, list(AGENT_LOG_RULES)),
            ("delta", ["status_in_vocabulary", "duration_non_negative"]),
        ]
    assert (
        lake.bronze.read().select("ingested_at", "source_system").distinct().count()
        == 1
    )


def test_full_reingest_duplicates_rows_only_in_bronze(spark, lake):
    write_landing_file(lake, "sample.jsonl", *SAMPLE)
    for _ in range(2):
        run_medallion(spark, lake.config, ingest=bronze.ingest_all_files)
    assert table_row_counts(lake) == [16, 2, 6, 3]
    assert gold_rows(lake) == SAMPLE_GOLD


def test_ingests_late_files_and_appended_lines(lake, either_join):
    write_landing_file(lake, "a.jsonl", "one", modified_at=at(20))
    assert bronze.ingest_new_files(lake) == 1
    write_landing_file(lake, "a.jsonl", "one", "two", "two", modified_at=at(21))
    write_landing_file(lake, "late.jsonl", "one", modified_at=at(1))
    assert bronze.ingest_new_files(lake) == 1
    assert bronze.ingest_unseen_lines(lake) == 2
    assert bronze.ingest_unseen_lines(lake) == 0


def test_ingests_appended_duplicate_lines_without_counting_full_reingests(lake):
    write_landing_file(lake, "a.jsonl", "junk", "junk")
    assert bronze.ingest_all_files(lake) + bronze.ingest_all_files(lake) == 4
    write_landing_file(lake, "a.jsonl", *["junk"] * 53)
    assert bronze.ingest_unseen_lines(lake) == 51
    assert bronze.ingest_all_files(lake) == 53
    write_landing_file(lake, "a.jsonl", *["junk"] * 200_060)
    assert [bronze.ingest_unseen_lines(lake) for _ in range(2)] == [200_007, 0]


def test_rerun_without_new_data_reads_no_bronze_files(spark, lake):
    config = LakeConfig(lake.config.root)
    write_landing_file(lake, "a.jsonl", log_line())
    run_medallion(spark, config)
    corrupt_files(list_data_files(lake.bronze))
    assert run_medallion(spark, config) == RunReport(0, QualityCounts(1, 0), agents=1)


def test_late_file_is_ingested_without_reading_bronze_or_newer_files(lake):
    newer_file = Path(lake.landing.path.removeprefix("file:")) / "a.jsonl.gz"
    newer_file.write_bytes(gzip.compress(log_line().encode()))
    assert bronze.ingest_new_files(lake) == 1
    corrupt_files([*list_data_files(lake.bronze), newer_file])
    write_landing_file(lake, "late.jsonl", log_line("beta"), modified_at=at(-900))
    assert bronze.ingest_new_files(lake) == 1


def test_catalog_tables_are_current_after_successful_and_failed_runs(spark, lake):
    def get_catalog_row_counts() -> list[int]:
        names = [
            "bronze.agent_logs_raw",
            "silver.agent_logs_quarantine",
            "silver.agent_logs_clean",
        ]
        return [
            reader_session.table(f"prod_{name}").count()
            for name in [*names, "gold.agent_performance"]
        ]

    reader_session = spark.newSession()
    lake = Lake(spark, LakeConfig(lake.config.root))
    lake.set_up()
    assert get_catalog_row_counts() == [0, 0, 0, 0]
    write_landing_file(lake, "sample.jsonl", *SAMPLE)
    for bronze_count in (8, 16):
        run_medallion(spark, lake.config, ingest=bronze.ingest_all_files)
        assert get_catalog_row_counts() == [bronze_count, 2, 6, 3]
    write_landing_file(lake, "bad.jsonl", "junk")
    with pytest.raises(QualityGateError):
        run_medallion(spark, lake.config)
    assert get_catalog_row_counts() == [17, 3, 6, 3]


def test_failed_quality_gate_keeps_quarantine_and_passes_after_enough_valid_lines(
    spark, lake
):
    write_landing_file(lake, "bad.jsonl", log_line(), "junk", "junk")
    with pytest.raises(QualityGateError, match=r"0\.6667.*0\.25"):
        run_medallion(spark, lake.config)
    assert table_row_counts(lake) == [3, 1, 0, 0]
    assert not lake.silver.exists() and not lake.gold.exists()

    write_landing_file(lake, "good.jsonl", *SAMPLE[:5])
    assert run_medallion(spark, lake.config).quality == QualityCounts(8, 2)
    assert table_row_counts(lake) == [8, 1, 6, 3]


@pytest.mark.parametrize("last_step", ["bronze", "quarantine", "silver"])
def test_rerun_recovers_from_failure_after_any_step(spark, lake, last_step):
    def inject_failure(step: str) -> None:
        if step == last_step:
            raise PlannedStop

    write_landing_file(lake, "sample.jsonl", *SAMPLE)
    with pytest.raises(PlannedStop):
        run_medallion(spark, lake.config, on_progress=inject_failure)
    assert lake.silver.exists() == (last_step == "silver")
    run_medallion(spark, lake.config)
    assert table_row_counts(lake) == [8, 2, 6, 3]


def test_task_retries_do_not_duplicate_counts_or_rows(spark, lake, set_conf):
    def fail_on_first_attempt(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    bronze_df = make_df(spark, BRONZE, map(bronze_row, SAMPLE)).mapInArrow(
        fail_on_first_attempt, BRONZE
    )
    assert append(lake.bronze, bronze_df) == 8
    assert silver.load_without_gate(lake, bronze_df) == QualityCounts(8, 2)
    assert table_row_counts(lake) == [8, 2, 6, 0]


def test_quarantine_table_is_created_without_rejected_rows(spark, lake):
    write_landing_file(lake, "good.jsonl", log_line())
    run_medallion(spark, lake.config)
    assert lake.quarantine.exists()
    assert lake.quarantine.read().schema == QUARANTINE


def test_bronze_compaction_does_not_trigger_reprocessing(spark, lake):
    write_landing_file(lake, "a.jsonl", *SAMPLE)
    run_medallion(spark, lake.config)
    quarantined_rows = collect_sorted(lake.quarantine.read())
    write_landing_file(lake, "b.jsonl", log_line())
    bronze.ingest_new_files(lake)
    maintenance.compact(lake.bronze, maintenance.LOAD_ORDER)
    assert silver.clean_bronze(lake) == QualityCounts(9, 2)
    assert lake.silver.read().count() == 7
    assert collect_sorted(lake.quarantine.read()) == quarantined_rows


def test_bronze_rollback_resets_quality_gate_counts(spark, lake):
    for name in ("a.jsonl", "b.jsonl"):
        write_landing_file(lake, name, *SAMPLE)
        run_medallion(spark, lake.config)
    restore(lake.bronze, 0)
    assert silver.clean_bronze(lake) == QualityCounts(8, 2)
    assert bronze.ingest_new_files(lake) == 8


def test_rule_change_reclassifies_existing_records_and_is_idempotent(spark, lake):
    write_landing_file(lake, "a.jsonl", *SAMPLE[:3], log_line("new", "cancelled"))
    run_medallion(spark, lake.config)
    updated_config = replace(lake.config, rules={"is_quick": "duration_ms < 200"})
    assert run_medallion(spark, updated_config) == RunReport(
        0, QualityCounts(4, 1), agents=2
    )
    assert collect_sorted(lake.silver.read(), "agent_id") == [
        ("alpha",),
        ("alpha",),
        ("new",),
    ]
    assert collect_sorted(lake.quarantine.read(), "agent_id", "dq_failed_rules") == [
        ("beta", ["is_quick"])
    ]

    versions = lake.silver.current(), lake.quarantine.current()
    run_medallion(spark, updated_config)
    assert (lake.silver.current(), lake.quarantine.current()) == versions


def test_reverting_rules_after_gate_failure_clears_their_quarantined_rows(spark, lake):
    write_landing_file(lake, "a.jsonl", *SAMPLE)
    run_medallion(spark, lake.config)
    with pytest.raises(QualityGateError):
        run_medallion(spark, replace(lake.config, rules={"impossible": "false"}))
    assert table_row_counts(lake) == [8, 8, 6, 3]
    run_medallion(spark, lake.config)
    assert table_row_counts(lake) == [8, 2, 6, 3]


def test_interrupted_rule_change_completes_on_next_run(spark, lake, monkeypatch):
    def inject_failure(*args) -> None:
        raise PlannedStop

    write_landing_file(lake, "a.jsonl", *SAMPLE)
    run_medallion(spark, lake.config)
    lenient_config = replace(lake.config, rules={"has_agent": "agent_id IS NOT NULL"})
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(maintenance, "delete_rows", inject_failure)
        run_medallion(spark, lenient_config)
    assert table_row_counts(lake) == [8, 2, 7, 3]
    run_medallion(spark, lenient_config)
    assert table_row_counts(lake) == [8, 1, 7, 4]


def test_run_dates_reads_only_requested_dates_and_moves_records_between_partitions(
    spark, lake
):
    rows = [
        (log_line("moves"), 1),
        (log_line("stays"), 2),
        (log_line("moves"), 3),
        (log_line("refused"), 4),
        ("junk", 4),
    ]
    append(
        lake.bronze,
        make_df(spark, BRONZE, [bronze_row(text, when=at(day)) for text, day in rows]),
    )
    assert run_dates(spark, lake.config, [at(1).date(), at(2).date()]) == {}
    daily_table = gold.daily_gold_table(lake)
    untouched_files = {
        file for file in list_data_files(daily_table) if "04-02" in str(file)
    }
    corrupt_files(file for file in list_data_files(lake.bronze) if "04-02" in str(file))

    rejected_dates = run_dates(
        spark, lake.config, [at(day).date() for day in (1, 3, 4)]
    )
    assert rejected_dates == {at(4).date(): QualityCounts(2, 1)}
    assert collect_sorted(daily_table.read(), "agent_id", "ingest_date") == [
        ("moves", at(3).date()),
        ("stays", at(2).date()),
    ]
    assert untouched_files < list_data_files(daily_table)
    assert collect_sorted(lake.quarantine.read(), "raw_payload") == [("junk",)]
    assert silver.backfill(lake, at(3).date(), at(9).date()) == QualityCounts(3, 1)


def test_valid_and_invalid_lines_can_share_a_key(lake):
    assert load(
        lake, bronze_row(log_line(), "a||b"), bronze_row(f"b||{log_line()}", "a", at(2))
    ) == QualityCounts(2, 1)
    assert collect_sorted(lake.silver.read()) == [silver_row(log_line(), "a||b")]
    assert collect_sorted(lake.quarantine.read(), "source_file") == [("a",)]


def test_colliding_keys_are_deduplicated_in_silver_and_quarantine(lake):
    first = log_line("alpha")
    second = log_line("beta")
    valid = [
        bronze_row(f"{first}||{second}", "a"),
        bronze_row(second, f"a||{first}", at(2)),
    ]
    invalid = [bronze_row("b||junk", "a", at(2)), bronze_row("junk", "a||b")]
    assert load(lake, *valid, *invalid, bronze_row(first, "plain")) == QualityCounts(
        5, 2
    )
    assert set(collect_sorted(lake.silver.read())) == {
        silver_row(second, f"a||{first}", at(2)),
        silver_row(first, "plain"),
    }
    assert table_row_counts(lake)[1:3] == [1, 2]
    assert collect_sorted(lake.quarantine.read(), "source_file", "raw_payload") == [
        ("a", "b||junk")
    ]


def test_insert_only_preserves_existing_files_and_first_seen_timestamps(
    spark, lake, either_join
):
    load(lake, bronze_row(log_line("old"), when=at(5)))
    existing_files = list_data_files(lake.silver)
    rows = [
        bronze_row(log_line(agent), when=at(day))
        for agent in ("old", "new")
        for day in (3, 9)
    ]
    append(lake.bronze, make_df(spark, BRONZE, rows))
    for _ in range(2):
        assert silver.insert_new_records(lake) == QualityCounts(4, 0)
        assert collect_sorted(lake.silver.read(), "agent_id", "ingested_at") == [
            ("new", at(3)),
            ("old", at(5)),
        ]
    assert existing_files <= list_data_files(lake.silver)


def test_upsert_locates_matches_by_source_file(lake, either_join):
    load(lake, bronze_row(log_line(), "other"), bronze_row("junk", "other"))
    untouched_files = [
        list_data_files(table) for table in (lake.silver, lake.quarantine)
    ]
    load(lake, bronze_row(log_line(), "a"), bronze_row("junk", "a||b"))
    load(lake, bronze_row(log_line(), "a", at(2)), bronze_row("b||junk", "a", at(2)))
    for table, files in zip((lake.silver, lake.quarantine), untouched_files):
        assert collect_sorted(table.read(), "source_file", "ingested_at") == [
            ("a", at(2)),
            ("other", at(1)),
        ]
        assert files <= list_data_files(table)


def test_compaction_by_source_limits_reingest_rewrite_to_one_data_file(lake):
    lines = [log_line(duration_ms=n) for n in range(200)]
    load(lake, *[bronze_row(text, f"file-{n}") for text in lines for n in range(10)])
    maintenance.compact(
        lake.silver,
        maintenance.SOURCE_ORDER,
        target_bytes=lake.silver.current().size // 5,
    )
    files_before = list_data_files(lake.silver)
    load(lake, *[bronze_row(text, "file-0", at(2)) for text in lines])
    assert len(files_before) >= 5
    assert len(files_before - list_data_files(lake.silver)) == 1


@pytest.mark.parametrize("way_in", ["append", "adopt", "upsert"])
def test_upsert_matches_record_with_renamed_source_file(spark, lake, tmp_path, way_in):
    renamed_df = make_df(spark, SILVER, [silver_row(log_line())]).withColumn(
        "source_file", lit("renamed")
    )
    if way_in == "adopt":
        renamed_df.write.parquet(str(tmp_path / "old"))
        register_external_data(lake.silver, str(tmp_path / "old"))
    else:
        (append if way_in == "append" else upsert_records)(lake.silver, renamed_df)
    load(lake, bronze_row(log_line()))
    assert collect_sorted(lake.silver.read()) == [silver_row(log_line())]


def test_rebuild_widens_schema_and_preserves_previous_version(spark, lake):
    write_landing_file(lake, "a.jsonl", log_line(usage={"tokens": 7}))
    run_medallion(spark, lake.config)
    silver.rebuild(
        Lake(spark, replace(lake.config, payload_format=WIDE_AGENT_LOG_FORMAT))
    )
    assert collect_sorted(lake.silver.read(), "tokens") == [(7,)]
    assert lake.silver.read(lake.silver.version(0)).schema == SILVER


def test_refresh_recomputes_only_changed_agents(lake, either_join):
    def get_computed_at_by_agent() -> dict:
        return dict(collect_sorted(lake.gold.read(), "agent_id", "computed_at"))

    load(lake, bronze_row(log_line("quiet")), bronze_row(log_line("busy")))
    gold.rebuild_gold(lake)
    initial_metrics = gold_rows(lake)
    initial_timestamps = get_computed_at_by_agent()

    load(lake, bronze_row(log_line("busy", "failed", 300)), bronze_row(log_line("new")))
    gold.refresh_gold(lake)
    assert [row[:3] for row in gold.read_gold(lake).collect()] == [
        ("busy", 2, 1),
        ("new", 1, 1),
        ("quiet", 1, 1),
    ]
    assert get_computed_at_by_agent()["busy"] > initial_timestamps["busy"]

    restore(lake.silver, 0)
    gold.refresh_gold(lake)
    assert gold_rows(lake) == initial_metrics
    assert get_computed_at_by_agent()["quiet"] == initial_timestamps["quiet"]


def test_refresh_does_not_reread_silver_files(spark, lake):
    append(
        lake.silver,
        make_df(
            spark,
            SILVER,
            [unique_silver_row("a", duration_ms=70_000) for _ in range(19)],
        ),
    )
    gold.refresh_gold(lake)
    corrupt_files(list_data_files(lake.silver))
    append(
        lake.silver, make_df(spark, SILVER, [unique_silver_row("a", "failed", 70_020)])
    )
    gold.refresh_gold(lake)
    assert gold_rows(lake) == [("a", 20, 19, 0.95, 70_001.0, 70_000, 70_020)]


def test_refresh_does_not_rewrite_counts_of_unchanged_agents(spark, lake):
    append(
        lake.silver,
        make_df(spark, SILVER, [unique_silver_row("quiet"), unique_silver_row("busy")]),
    )
    gold.refresh_gold(lake)
    counts_table = gold.run_counts_table(lake)
    for run_count in (2, 3):
        previous_version = counts_table.current()
        append(lake.silver, make_df(spark, SILVER, [unique_silver_row("busy")]))
        gold.refresh_gold(lake)
        removed_df, added_df = counts_table.read_difference(
            previous_version, counts_table.current()
        )
        assert removed_df.isEmpty() and collect_sorted(
            added_df, "agent_id", "runs"
        ) == [("busy", 1)]
        gold.compact_run_counts(lake)
        for table, column in [(counts_table, "runs"), (lake.gold, "total_runs")]:
            assert collect_sorted(table.read(), "agent_id", column) == [
                ("busy", run_count),
                ("quiet", 1),
            ]


def test_interrupted_refresh_recovers_on_next_run(lake, monkeypatch):
    def inject_failure(*args) -> None:
        raise PlannedStop

    load(lake, bronze_row(log_line("stays")))
    load(lake, bronze_row(log_line("leaves")))
    gold.refresh_gold(lake)
    restore(lake.silver, 0)
    with monkeypatch.context() as patch, pytest.raises(PlannedStop):
        patch.setattr(gold, "replace_rows", inject_failure)
        gold.refresh_gold(lake)
    load(lake, bronze_row(log_line("comes")))
    gold.refresh_gold(lake)
    assert collect_sorted(lake.gold.read(), "agent_id", "total_runs") == [
        ("comes", 1),
        ("stays", 1),
    ]


def test_daily_gold_overwrites_only_given_date_partitions(spark, lake):
    gold.write_daily_gold(
        lake,
        make_df(
            spark,
            SILVER,
            [unique_silver_row("a", when=at(1)), unique_silver_row("a", when=at(2))],
        ),
    )
    gold.write_daily_gold(
        lake, make_df(spark, SILVER, [unique_silver_row("b", when=at(2, 23.9))])
    )
    daily_df = gold.daily_gold_table(lake).read()
    assert collect_sorted(daily_df, "agent_id", "ingest_date") == [
        ("a", at(1).date()),
        ("b", at(2).date()),
    ]
    gold.write_daily_gold(lake, make_df(spark, SILVER, []), [at(1).date()])
    assert collect_sorted(gold.daily_gold_table(lake).read(), "agent_id") == [("b",)]


def test_retraction_archives_removed_records(lake, either_join):
    valid_lines = [log_line(duration_ms=n) for n in range(3)]
    at_limit = [*valid_lines, "junk", "junk"]
    above_limit = [*valid_lines[:2], "junk"]
    load(
        lake,
        *[bronze_row(text, "at limit") for text in at_limit],
        *[bronze_row(text, "above") for text in above_limit],
    )
    for _ in range(2):
        maintenance.retract_bad_files(lake)
        assert collect_sorted(lake.silver.read()) == sorted(
            silver_row(text, "at limit") for text in valid_lines
        )
        withdrawn_df = maintenance.withdrawn_table(lake).read()
        assert collect_sorted(withdrawn_df) == sorted(
            silver_row(text, "above") for text in valid_lines[:2]
        )


def test_repaired_records_move_from_quarantine_to_silver_once(spark, lake):
    repairable_line = log_line(status="FAILED", duration_ms="45")
    quarantined_rows = [
        quarantine_row(repairable_line),
        quarantine_row(repairable_line, when=at(2)),
        *[quarantine_row("junk")] * 2,
    ]
    append(lake.quarantine, make_df(spark, QUARANTINE, quarantined_rows))
    for recovered_count in (1, 0):
        assert maintenance.replay_repairable(lake).count() == recovered_count
        assert collect_sorted(
            lake.silver.read(), "execution_status", "duration_ms", "ingested_at"
        ) == [("failed", 45, at(2))]
        assert collect_sorted(lake.quarantine.read(), "raw_payload") == [
            ("junk",),
            ("junk",),
        ]


def test_quality_gate_failure_blocks_write_for_arbitrary_table(spark, lake):
    df = make_df(spark, "id int, price int", [(1, 5), (2, None)])
    clean_table = lake.table("shop.clean", df.schema)
    quarantine_table = lake.table("shop.rejects", quarantine_schema(df.schema))
    with pytest.raises(QualityGateError):
        split_by_quality(
            df, {"priced": "price > 0"}, 0.25, clean_table, quarantine_table
        )
    assert not clean_table.exists()
    assert collect_sorted(quarantine_table.read(), "id", "dq_failed_rules") == [
        (2, ["priced"])
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"max_quarantine_ratio": 25},
        {"gold_table": "gold"},
        {"gold_table": "bronze.agent_logs_raw"},
    ],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        LakeConfig(root="lake", **settings)
