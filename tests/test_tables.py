"""Table storage: atomic writes, time travel, and minimal file rewrites for keyed writes."""

import math
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, struct

from logsmelt.plans.maintenance import CompactionResult, compact
from logsmelt.plans.validation import append_batches
from logsmelt.schemas import INT, SILVER, STRING, schema_of
from logsmelt.sources import search, writes
from logsmelt.sources.draft import SchemaMismatchError, new_version
from logsmelt.sources.names import publish_view
from logsmelt.sources.scratch import ScratchSpace, materialize, get_scratch_root, staged
from logsmelt.sources.table import Table
from tests.builders import (
    at,
    list_data_files,
    make_df,
    log_line,
    collect_sorted,
    unique_silver_row,
    silver_row,
)

KEY_VALUE_SCHEMA = schema_of(key=STRING, value=INT)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "a table [1] +%20 ü"


@pytest.fixture
def table(spark, folder) -> Table:
    return Table(spark, str(folder), KEY_VALUE_SCHEMA)


def append(table: Table, *rows: tuple) -> int:
    return writes.append(table, make_df(table.spark, table.schema, rows).coalesce(1))


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().schema == KEY_VALUE_SCHEMA
    assert table.read().collect() == []


def test_versions_stay_readable_and_can_be_restored(spark, table, folder):
    assert append(table, ("a", 1), ("a", 1)) == 2
    snapshot_df = table.read()
    writes.overwrite(table, make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_sorted(snapshot_df) == [("a", 1), ("a", 1)]
    writes.restore(table, 0)

    reopened = Table(spark, str(folder), KEY_VALUE_SCHEMA)
    assert [reopened.read(version).count() for version in reopened.history()] == [
        2,
        1,
        2,
    ]
    for invalid_version in (-1, 7):
        with pytest.raises(LookupError):
            writes.restore(table, invalid_version)


@pytest.mark.parametrize(
    ("schema", "column"),
    [
        ("key string", "value"),
        ("key string, value long", "value"),
        ("key string, value int, note string", "note"),
    ],
)
def test_schema_mismatch_is_rejected_even_for_empty_input(spark, table, schema, column):
    with pytest.raises(SchemaMismatchError, match=f"'{column}'"):
        writes.append(table, make_df(spark, schema, []))
    assert not table.exists()


def test_column_order_does_not_matter(spark, table):
    writes.append(table, make_df(spark, "value int, key string", [(1, "a")]))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, folder):
    append(table, ("a", 1))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "'b' AS key", "int(IF(id < 99, id, raise_error('boom'))) AS value"
    )
    with pytest.raises(SparkRuntimeException, match="boom"):
        writes.overwrite(table, failing_df)
    assert table.current().number == 0
    assert collect_sorted(table.read()) == [("a", 1)]


def test_concurrent_write_conflict_fails_later_commit(spark, table, folder):
    with pytest.raises(FileExistsError), new_version(table, "slow") as draft:
        draft.write(make_df(spark, KEY_VALUE_SCHEMA, [("slow", 1)]))
        assert table.read().collect() == []
        append(Table(spark, str(folder), KEY_VALUE_SCHEMA), ("fast", 2))
    assert collect_sorted(table.read()) == [("fast", 2)]
    assert [entry.name for entry in folder.iterdir()] == ["table_version=0"]


def test_replace_and_delete_rewrite_only_files_with_matching_keys(
    spark, table, either_join
):
    append(table, ("c", 3))
    unaffected_files = list_data_files(table)
    append(table, ("a", 1), ("a", 1), ("b", 2), (None, 0))
    keys_df = materialize(make_df(spark, "key string", [("a",), ("z",)]))

    writes.replace_rows(table, keys_df, make_df(spark, KEY_VALUE_SCHEMA, [("a", 9)]))
    assert collect_sorted(table.read()) == [(None, 0), ("a", 9), ("b", 2), ("c", 3)]
    writes.delete_rows(table, keys_df)
    assert collect_sorted(table.read()) == [(None, 0), ("b", 2), ("c", 3)]
    assert unaffected_files <= list_data_files(table)


def test_upsert_rewrites_only_file_with_matching_record(spark, folder, either_join):
    table = Table(spark, str(folder), SILVER)
    existing_rows = [silver_row(log_line(duration_ms=n)) for n in range(12)]
    writes.append(table, make_df(spark, SILVER, existing_rows).repartition(4))
    files_before = list_data_files(table)

    incoming_rows = [silver_row(log_line(duration_ms=n), when=at(9)) for n in (0, 50)]
    writes.upsert_records(table, make_df(spark, SILVER, incoming_rows * 2))

    assert collect_sorted(table.read()) == sorted(existing_rows[1:] + incoming_rows)
    assert len(files_before) == 4
    assert len(files_before - list_data_files(table)) == 1


@pytest.mark.parametrize("write", [writes.upsert_records, writes.replace_records])
def test_updating_recurring_source_does_not_rewrite_other_sources(
    spark, folder, either_join, write
):
    table = Table(spark, str(folder), SILVER)
    batches = [
        [
            silver_row(log_line(duration_ms=n), file)
            for file in ("daily.jsonl", f"{n}.jsonl")
        ]
        for n in range(3)
    ]
    for rows in batches:
        write(table, materialize(make_df(spark, SILVER, rows).coalesce(1)))

    def list_files_for_other_sources() -> list[tuple]:
        return collect_sorted(
            table.read().filter("source_file != 'daily.jsonl'"), "_metadata.file_path"
        )

    files_before = list_files_for_other_sources()
    updated_rows = [
        silver_row(log_line(duration_ms=n), "daily.jsonl", at(9)) for n in (1, 2)
    ]
    write(table, materialize(make_df(spark, SILVER, updated_rows)))

    assert collect_sorted(table.read()) == sorted(
        [*batches[0], batches[1][1], batches[2][1], *updated_rows]
    )
    assert list_files_for_other_sources() == files_before


def test_match_candidates_are_limited_to_overlapping_sources(
    spark, folder, either_join
):
    table = Table(spark, str(folder), SILVER)
    existing_rows = [silver_row(log_line(), f"{n}.jsonl") for n in range(1000)]
    writes.append(table, make_df(spark, SILVER, existing_rows).coalesce(1))
    with new_version(table, "search") as draft:
        candidates = search.find_match_candidates(
            draft, materialize(make_df(spark, SILVER, existing_rows[:120]))
        )
        assert collect_sorted(candidates.stored, *SILVER.names) == sorted(
            existing_rows[:120]
        )


def test_upsert_finds_all_matches_with_many_overlapping_sources(
    spark, folder, either_join
):
    table = Table(spark, str(folder), SILVER)
    existing_rows = [silver_row(log_line(), f"{n}.jsonl") for n in range(300)]
    incoming_rows = [
        silver_row(log_line(), f"{n}.jsonl", at(9)) for n in range(150, 450)
    ]
    writes.append(table, make_df(spark, SILVER, existing_rows))
    writes.upsert_records(table, make_df(spark, SILVER, incoming_rows))
    assert collect_sorted(table.read()) == sorted(existing_rows[:150] + incoming_rows)


def test_registered_external_files_are_never_modified(spark, table, tmp_path):
    external_dir = tmp_path / "old data [x]"
    make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]).write.parquet(
        str(external_dir)
    )
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    writes.register_external_data(table, str(external_dir))
    writes.delete_rows(table, materialize(make_df(spark, "key string", [("a",)])))

    assert collect_sorted(table.read()) == [("b", 2)]
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents


def test_partition_overwrite_preserves_other_partitions(spark, folder):
    table = Table(spark, str(folder), KEY_VALUE_SCHEMA, partition_by="key")
    writes.overwrite_partitions(
        table, make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)])
    )
    writes.overwrite_partitions(
        table, make_df(spark, KEY_VALUE_SCHEMA, [("b", 3), ("c", 4)])
    )
    assert collect_sorted(table.read()) == [("a", 1), ("b", 3), ("c", 4)]

    for file in folder.glob("*/*/key=a/*.parquet"):
        file.write_bytes(
            b"spoiled by the test, to show that the next read never opens it"
        )
    assert collect_sorted(table.read().filter("key = 'b'")) == [("b", 3)]


def test_compaction_sorts_rows_and_skips_already_compacted_files(spark, folder):
    table = Table(spark, str(folder), SILVER)
    initial_rows = [
        unique_silver_row(f"agent-{n % 7}", when=at(n % 5 + 1)) for n in range(3000)
    ]
    writes.append(table, make_df(spark, SILVER, initial_rows).repartition(9))
    target_bytes = math.ceil(table.current().size / 3)

    assert compact(table, target_bytes=target_bytes) == CompactionResult(
        files_before=9, files_after=3
    )
    sort_key = struct("agent_id", "ingested_at")
    file_bounds_df = (
        table.read().groupBy(input_file_name()).agg(F.min(sort_key), F.max(sort_key))
    )
    key_ranges = sorted(row[1:] for row in file_bounds_df.collect())
    assert key_ranges[0][1] <= key_ranges[1][0] and key_ranges[1][1] <= key_ranges[2][0]

    compacted_files = list_data_files(table)
    assert compact(table, target_bytes=target_bytes) == CompactionResult(
        files_before=0, files_after=0
    )
    assert list_data_files(table) == compacted_files

    late_rows = [unique_silver_row("late"), unique_silver_row("later")]
    for row in late_rows:
        append(table, row)
    assert compact(table, target_bytes=target_bytes) == CompactionResult(
        files_before=2, files_after=1
    )
    assert len(list_data_files(table)) == 4
    assert compacted_files <= list_data_files(table)
    assert collect_sorted(table.read()) == sorted(initial_rows + late_rows)


def test_replaced_files_are_tracked_until_entire_directory_is_replaced(
    spark, table, either_join
):
    writes.append(
        table,
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]).repartitionByRange(
            2, "key"
        ),
    )
    first_version, (folder,) = table.current(), table.current().parts
    writes.delete_rows(table, materialize(make_df(spark, "key string", [("a",)])))
    assert (
        folder in table.current().parts and len(table.current().replaced[folder]) == 1
    )
    assert [
        collect_sorted(df)
        for df in table.read_difference(first_version, table.current())
    ] == [[("a", 1)], []]
    assert [
        collect_sorted(df)
        for df in table.read_difference(table.current(), first_version)
    ] == [[], [("a", 1)]]

    writes.delete_rows(table, materialize(make_df(spark, "key string", [("b",)])))
    assert folder not in table.current().parts and not table.current().replaced


def test_published_view_returns_current_rows_from_managed_and_external_files(
    spark, table, tmp_path
):
    external_dir = tmp_path / "it's {old}, [data]"
    make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)]).repartitionByRange(
        2, "key"
    ).write.parquet(str(external_dir))
    table = Table(spark, table.folder / "pairs", KEY_VALUE_SCHEMA)
    table.on_change = partial(
        publish_view, schema="awkward_paths", home=table.folder / "catalog"
    )
    writes.register_external_data(table, str(external_dir))
    append(table, ("c", 3))
    writes.delete_rows(table, materialize(make_df(spark, "key string", [("a",)])))
    assert (
        collect_sorted(spark.table("awkward_paths.pairs"))
        == collect_sorted(table.read())
        == [("b", 2), ("c", 3)]
    )


def test_only_batches_with_the_declared_schema_are_appended(spark, table):
    valid_df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 2)])
    wrong_type_df = make_df(spark, "key string, value long", [("c", 3)])
    attempts_df = append_batches(
        table,
        {
            "first": valid_df,
            "mistyped": wrong_type_df,
            "short": valid_df.drop("key"),
            "second": valid_df,
        },
    )
    assert collect_sorted(attempts_df) == [
        (1, "first", True, None, 2),
        (2, "mistyped", False, "value", 2),
        (3, "short", False, "key", 2),
        (4, "second", True, None, 4),
    ]


def test_scratch_space_deletes_replaced_results_and_cleans_up_on_exit(spark):
    with ScratchSpace() as scratch:
        first_df = scratch.store(spark.range(5))
        first_files = [
            Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()
        ]
        second_df = scratch.store(first_df.filter("id > 2"), replacing=first_df)
        assert collect_sorted(second_df) == [(3,), (4,)] and not any(
            map(Path.exists, first_files)
        )
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in second_df.inputFiles()
    )


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_scratch_root(spark).path == f"file:{checkpoint_dir}"
    with staged(spark.range(5)) as staged_df:
        files = [Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()]
        assert files and all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert checkpoint_dir.exists() and not any(file.exists() for file in files)
