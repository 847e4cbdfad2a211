"""Scalability tests for shuffle size, rows written, driver result size and task size. All log lines are synthetic."""

from contextlib import ExitStack
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from logsmelt.lake import Lake
from logsmelt.operators import lookup
from logsmelt.operators.merge import OnMatch
from logsmelt.plans import maintenance, silver
from logsmelt.reports.audit import collapsed_runs
from logsmelt.schemas import BRONZE, SILVER
from logsmelt.session import overridden, get_shuffle_partitions
from logsmelt.sources import files
from logsmelt.sources.scratch import materialize
from logsmelt.sources.writes import append, create, replace_rows
from tests.builders import (
    at,
    bronze_row,
    make_df,
    make_record_id,
    log_line,
    collect_sorted,
    silver_row,
)
from tests.usage import generate_bronze_rows, measure_usage

LINE_COUNT = 20_000


@pytest.fixture
def small_tasks(monkeypatch, set_conf) -> None:
    """Scale the per-task size limits down to suit the small test tables."""
    size_limits = {
        "spark.sql.files.maxPartitionBytes": 1024,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024,
    }
    monkeypatch.setattr(files, "TASK_BYTES", size_limits, raising=False)
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")


def test_upsert_too_large_to_broadcast_does_not_shuffle_existing_payloads(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 50_000)
    silver.load_without_gate(lake, generate_bronze_rows(spark, LINE_COUNT))
    updates_df = generate_bronze_rows(
        spark, LINE_COUNT, first=LINE_COUNT // 2
    ).withColumn("ingested_at", expr("TIMESTAMP_NTZ '2025-04-02'"))
    usage = measure_usage(
        spark, lambda: silver.load_without_gate(lake, updates_df, OnMatch.KEEP_LATEST)
    )
    assert collect_sorted(lake.silver.read(), "duration_ms", "ingested_at") == [
        (n, at(1 if n < LINE_COUNT // 2 else 2)) for n in range(LINE_COUNT * 3 // 2)
    ]
    assert usage.shuffled_bytes < 150 * LINE_COUNT


def test_rule_change_writes_only_reclassified_records(spark, lake):
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT, first=-1))
    silver.clean_bronze(lake)
    lenient_lake = Lake(
        spark, replace(lake.config, rules={"has_agent": "agent_id IS NOT NULL"})
    )
    usage = measure_usage(spark, lambda: silver.clean_bronze(lenient_lake))
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (
        LINE_COUNT,
        0,
    )
    assert usage.written_rows < 100


def test_recheck_corrects_altered_rows_and_resolves_key_collisions(
    spark, lake, either_join
):
    alpha_line = log_line("alpha")
    beta_line = log_line("beta")
    expected = [silver_row(log_line(duration_ms=n)) for n in range(3)]
    expected.append(
        (
            make_record_id("a", f"{alpha_line}||{beta_line}"),
            "alpha",
            "success",
            100,
            f"{alpha_line}||{beta_line}",
            "a",
            at(2),
        )
    )
    altered = [(*expected[0][:3], None, *expected[0][4:]), (*expected[1][:6], at(9))]
    append(lake.silver, make_df(spark, SILVER, altered + expected[2:]))
    for rows in (
        [bronze_row(*row[4:]) for row in expected],
        [bronze_row(beta_line, f"a||{alpha_line}")],
    ):
        append(lake.bronze, make_df(spark, BRONZE, rows))
        silver.clean_bronze(lake, recheck_all=True)
        assert collect_sorted(lake.silver.read()) == sorted(expected)


def test_many_keys_in_small_files_are_not_collected_to_driver(spark, lake):
    n_rows = 600_000
    df = materialize(
        spark.range(n_rows).selectExpr(
            "string(id div 100) AS agent", "id % 100 AS hour", "1 AS runs"
        )
    )
    table = lake.table("gold.hours", df.schema)
    append(table, df)
    usage = measure_usage(
        spark,
        lambda: replace_rows(table, df.drop("runs"), df.withColumn("runs", lit(2))),
    )
    assert collect_sorted(table.read().groupBy("runs").count()) == [(2, n_rows)]
    assert usage.result_bytes < 2 * n_rows


def test_collapsed_runs_task_count_scales_with_input(spark, small_tasks):
    bronze_df = generate_bronze_rows(spark, LINE_COUNT)
    actual = []
    usage = measure_usage(
        spark, lambda: actual.extend(collect_sorted(collapsed_runs(bronze_df)))
    )
    assert actual == [("alpha", LINE_COUNT, LINE_COUNT, 0, 0)]
    assert usage.shuffled_rows_per_task < LINE_COUNT / 5


def test_rebuild_task_count_scales_with_input(spark, lake, small_tasks):
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    assert (
        measure_usage(spark, lambda: silver.rebuild(lake)).shuffled_rows_per_task
        < LINE_COUNT / 5
    )
    assert lake.silver.read().count() == LINE_COUNT


def test_versions_are_compared_without_shuffling_hex_keys(spark, lake):
    create(lake.silver)
    silver.load_without_gate(lake, generate_bronze_rows(spark, LINE_COUNT))
    history_df = maintenance.get_version_history(lake.silver)
    assert measure_usage(spark, history_df.collect).shuffled_bytes < 40 * LINE_COUNT
    assert collect_sorted(history_df) == [
        (0, 0, 0, 0, 0, None),
        (1, LINE_COUNT, LINE_COUNT, 0, 0, at(1)),
    ]


def test_load_by_date_shuffles_and_writes_each_row_once(spark, lake):
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    usage = measure_usage(spark, lambda: silver.load_dates(lake, [at(1).date()]))
    assert usage.written_rows == lake.silver.read().count() == LINE_COUNT
    assert usage.shuffled_bytes < 50 * LINE_COUNT


def test_rejected_date_leaves_silver_unchanged_but_updates_quarantine_ingest_time(
    spark, lake
):
    rows = [
        *[bronze_row(log_line())] * 3,
        bronze_row("junk"),
        *[bronze_row(text, when=at(2)) for text in (log_line(), "junk")],
    ]
    append(lake.bronze, make_df(spark, BRONZE, rows))
    silver.load_dates(lake, [at(1).date(), at(2).date()])
    assert collect_sorted(lake.silver.read()) == [silver_row(log_line())]
    assert collect_sorted(lake.quarantine.read(), "raw_payload", "ingested_at") == [
        ("junk", at(2))
    ]


def test_quarantined_keys_from_new_files_are_not_collected_to_driver(spark, lake):
    recurring_df = make_df(spark, BRONZE, [bronze_row("junk", "daily.jsonl")])
    silver.load_without_gate(lake, recurring_df)
    batch_df = generate_bronze_rows(spark, 3 * LINE_COUNT, status="unheard of").union(
        recurring_df
    )
    usage = measure_usage(spark, lambda: silver.load_without_gate(lake, batch_df))
    assert lake.quarantine.read().count() == 3 * LINE_COUNT + 1
    assert usage.result_bytes < 3 * LINE_COUNT * 15


def test_initial_load_scales_task_count_and_preserves_spark_conf(
    spark, lake, small_tasks
):
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    original_conf = {
        key: spark.conf.get(key)
        for key in ("spark.sql.shuffle.partitions", *files.TASK_BYTES)
    }
    assert (
        measure_usage(spark, lambda: silver.clean_bronze(lake)).shuffled_rows_per_task
        < LINE_COUNT / 5
    )
    assert lake.silver.read().count() == LINE_COUNT
    assert {key: spark.conf.get(key) for key in original_conf} == original_conf


def test_insert_task_count_scales_with_new_records(spark, lake, small_tasks):
    silver.load_without_gate(lake, generate_bronze_rows(spark, 10))
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    assert (
        measure_usage(
            spark, lambda: silver.insert_new_records(lake)
        ).shuffled_rows_per_task
        < LINE_COUNT / 5
    )
    assert lake.silver.read().count() == LINE_COUNT


def test_initial_load_distributes_each_input_split_across_tasks(
    spark, lake, small_tasks, monkeypatch
):
    n_splits = 8
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    monkeypatch.setitem(
        files.TASK_BYTES,
        "spark.sql.files.maxPartitionBytes",
        lake.bronze.current().size // n_splits,
    )
    assert (
        measure_usage(spark, lambda: silver.clean_bronze(lake)).shuffled_rows_per_task
        < 0.6 * LINE_COUNT / n_splits
    )
    assert collect_sorted(lake.silver.read(), "duration_ms") == [
        (n,) for n in range(LINE_COUNT)
    ]


def test_conf_override_persists_until_last_overlapping_context_exits(spark):
    original_partitions = get_shuffle_partitions(spark)
    key = "spark.sql.shuffle.partitions"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(overridden(spark, {key: "7"}))
        second.enter_context(overridden(spark, {key: "9"}))
        with overridden(spark, {key: str(original_partitions)}):
            assert get_shuffle_partitions(spark) == original_partitions
        first.close()
        assert get_shuffle_partitions(spark) == 9
    assert get_shuffle_partitions(spark) == original_partitions


def test_insert_limits_rows_written_per_task(
    spark, lake, small_tasks, monkeypatch, set_conf
):
    monkeypatch.setitem(
        files.TASK_BYTES, "spark.sql.files.maxPartitionBytes", 64 * 1024
    )
    set_conf("spark.sql.shuffle.partitions", 20)
    silver.load_without_gate(lake, generate_bronze_rows(spark, 10))
    append(lake.bronze, generate_bronze_rows(spark, LINE_COUNT))
    silver.insert_new_records(lake)
    rows_per_file_df = lake.silver.read().groupBy("_metadata.file_path").count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < LINE_COUNT / 8
    assert collect_sorted(lake.silver.read(), "duration_ms") == [
        (n,) for n in range(LINE_COUNT)
    ]


def test_existing_record_lookup_for_one_file_is_distributed_across_tasks(
    spark, lake, small_tasks, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 200_000)
    monkeypatch.setitem(
        files.TASK_BYTES, "spark.sql.files.maxPartitionBytes", 64 * 1024
    )
    silver.load_without_gate(lake, generate_bronze_rows(spark, LINE_COUNT))
    append(
        lake.bronze,
        generate_bronze_rows(spark, LINE_COUNT // 4, first=LINE_COUNT * 7 // 8),
    )
    assert (
        measure_usage(
            spark, lambda: silver.insert_new_records(lake)
        ).shuffled_rows_per_task
        < LINE_COUNT / 5
    )
    assert collect_sorted(lake.silver.read(), "duration_ms") == [
        (n,) for n in range(LINE_COUNT * 9 // 8)
    ]
