"""Table write operations. Each commits one version, and key-based writes rewrite only the affected files."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit, when

from logsmelt.functions.payload import compact_record_key
from logsmelt.operators.lookup import join_unique
from logsmelt.operators.merge import OnMatch, deduplicate_records
from logsmelt.sources.draft import Bookmarks, Draft, new_version
from logsmelt.sources.files import limit_task_size
from logsmelt.sources.location import Location, literal_pattern
from logsmelt.sources.marks import ROW_POSITION, RowBitmaps, with_row_position
from logsmelt.sources.search import (
    HAS_MISMATCHED_KEYS,
    OUTDATED,
    MatchCandidates,
    all_rows_as_candidates,
    find_files_containing,
    any_mismatched_keys,
    mark_matching,
    find_match_candidates,
)
from logsmelt.sources.table import ADOPT, NEW, ORIGIN_COLUMN, REWRITTEN, Table


def create(table: Table) -> None:
    """Create an empty table with the declared schema if it does not exist."""
    if not table.exists():
        with new_version(table, "create") as draft:
            draft.start_empty()


def register_external_data(table: Table, path: str) -> None:
    """Register existing Parquet data with the table in place. The data is never copied or modified.

    Record keys are validated once, at registration, and the result is stored in the table's bookmarks.
    """
    if table.partition_by and not table.partition_value:
        raise ValueError(
            "A table that keeps a column in its folder names cannot adopt outside files"
        )
    source = Location(table.spark, path)
    with new_version(table, ADOPT) as draft:
        rows = table.spark.read.parquet(
            literal_pattern(source), recursiveFileLookup=True
        )
        draft.check_schema(rows)
        if (
            "record_id" in rows.columns
            and rows.agg(any_mismatched_keys(rows)).first()[0]
        ):
            draft.bookmarks[HAS_MISMATCHED_KEYS] = True
        draft.parts[source.path.removeprefix(f"{table.folder}/")] = source.size()


def append(table: Table, rows: DataFrame, bookmarks: Bookmarks | None = None) -> int:
    """Append rows without rewriting existing files. Returns the number of rows written."""
    with new_version(table, "append", bookmarks) as draft:
        return _write_and_check_keys(draft, rows, NEW)


def overwrite(
    table: Table, rows: DataFrame, bookmarks: Bookmarks | None = None, origin: str = NEW
) -> int:
    """Overwrite all rows and reset the stored schema to the declared one. Returns the number of rows written."""
    with new_version(table, "overwrite", bookmarks) as draft:
        draft.start_empty()
        return _write_and_check_keys(draft, rows, origin)


def overwrite_partitions(
    table: Table,
    rows: DataFrame,
    partition_values: Iterable[object] = (),
    bookmarks: Bookmarks | None = None,
) -> None:
    """Overwrite only the partitions in `rows` or `partition_values`. Listed partitions with no new rows are emptied."""
    if not table.partition_by:
        raise ValueError(f"{table.folder} is not partitioned")
    with new_version(table, "overwrite partitions", bookmarks) as draft:
        existing_partitions = {part: table.partition_of(part) for part in draft.parts}
        if None in existing_partitions.values():
            raise ValueError(
                f"{table.folder} has adopted files, which belong to no partition. Compact it first."
            )
        written_parts = draft.write(rows, rebalance=True)
        replaced_partitions = {
            *map(table.partition_of, written_parts),
            *map(str, partition_values),
        }
        draft.drop_parts(
            [
                part
                for part, value in existing_partitions.items()
                if value in replaced_partitions
            ]
        )


def upsert_records(
    table: Table,
    records: DataFrame,
    on_match: OnMatch = OnMatch.REPLACE,
    bookmarks: Bookmarks | None = None,
    former: DataFrame | None = None,
) -> None:
    """Deduplicate `records` and upsert them by `record_id`."""
    with new_version(table, "upsert", bookmarks) as draft:
        observation = Observation()
        staged, _ = draft.stage(
            deduplicate_records(records, on_match).observe(
                observation, any_mismatched_keys(records)
            )
        )
        if observation.get[HAS_MISMATCHED_KEYS]:
            draft.bookmarks[HAS_MISMATCHED_KEYS] = True
        merge_staged(draft, staged, on_match, former)


def merge_staged(
    draft: Draft, staged: DataFrame, on_match: OnMatch, former: DataFrame | None = None
) -> None:
    """Upsert the deduplicated records from `draft.stage`, using `record_id` as the only merge key.

    If all their source files are new, the staged files are added to the table as is. Otherwise a second write rewrites
    the files that contain superseded rows. `former` holds distinct keys that were previously in the table; records
    with these keys do not count as inserts.
    """
    candidates = find_match_candidates(draft, staged)
    if candidates is None and former is None:
        draft.add_staged()
        return
    staged = with_row_position(staged)
    rows = staged.withColumn(ORIGIN_COLUMN, lit(NEW))
    if former is not None:
        known_keys_df = former.select("record_id", lit(True).alias("__known"))
        rows = _mark_as_rewritten(
            join_unique(rows, known_keys_df, "record_id", "left"), "__known"
        )
    if candidates is not None:
        marks = _find_matches(draft, candidates, staged, on_match)
        rows = _union_rewritten_rows(
            draft,
            candidates,
            marks,
            candidates.apart(rows, partial(_apply_match_results, marks)),
        )
    draft.write_mixed(rows.drop(ROW_POSITION))


def replace_records(
    table: Table,
    records: DataFrame,
    bookmarks: Bookmarks | None = None,
    *,
    has_foreign_keys: bool = False,
) -> None:
    """Write `records`, replacing all rows with the same `record_id`. They must be materialized and deduplicated."""
    with new_version(table, "replace", bookmarks) as draft:
        if has_foreign_keys:
            draft.bookmarks[HAS_MISMATCHED_KEYS] = True
        candidates = find_match_candidates(draft, records)
        candidate_records_df = (
            records if candidates is None else candidates.among(records)
        )
        _replace_matching_rows(
            draft, candidates, candidate_records_df.select("record_id"), records
        )


def replace_rows(
    table: Table, keys: DataFrame, rows: DataFrame, bookmarks: Bookmarks | None = None
) -> None:
    """Delete the existing rows that match `keys` on all its columns, and insert `rows`.

    `keys` must be a valid lookup table for `join_lookup`. The existing rows may contain duplicate keys.
    """
    with new_version(table, "replace", bookmarks) as draft:
        if (
            "record_id" in rows.columns
            and rows.agg(any_mismatched_keys(rows)).first()[0]
        ):
            draft.bookmarks[HAS_MISMATCHED_KEYS] = True
        _replace_matching_rows(draft, all_rows_as_candidates(draft), keys, rows)


def delete_rows(table: Table, keys: DataFrame) -> None:
    """Delete the rows that match `keys` on all its columns. `keys` must be a valid lookup table for `join_lookup`."""
    with new_version(table, "delete") as draft:
        if candidates := all_rows_as_candidates(draft):
            marks = mark_matching(draft, candidates, keys)
            if files := candidates.outdated_files(marks):
                draft.write(
                    marks.without(
                        OUTDATED, with_row_position(draft.take_out(files))
                    ).drop(ROW_POSITION),
                    REWRITTEN,
                )


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows for which `condition` is true. Unlike deleting by key, this requires no join."""
    should_delete = condition.eqNullSafe(True)
    with new_version(table, "delete") as draft:
        if files := find_files_containing(draft.read().filter(should_delete)):
            draft.write(draft.take_out(files).filter(~should_delete), REWRITTEN)


def set_bookmarks(table: Table, bookmarks: Bookmarks) -> None:
    """Commit a metadata-only version that updates the bookmarks, unless nothing would change."""
    if not table.exists() or any(
        table.current().bookmarks.get(name) != value
        for name, value in bookmarks.items()
    ):
        with new_version(table, "bookmark") as draft:
            draft.bookmarks |= bookmarks


def restore(table: Table, version_number: int) -> None:
    """Restore the rows, schema and bookmarks of an earlier version as a new version. No data is copied."""
    if version_number < 0:
        raise LookupError(
            f"Versions are numbered from 0, so there is no version {version_number}"
        )
    with new_version(table, f"restore version {version_number}") as draft:
        draft.start_from(table.version(version_number))


def _write_and_check_keys(draft: Draft, rows: DataFrame, origin: str) -> int:
    observation = Observation()
    draft.write(
        rows.observe(
            observation, count("*").alias("written"), any_mismatched_keys(rows)
        ),
        origin,
    )
    if observation.get[HAS_MISMATCHED_KEYS]:
        draft.bookmarks[HAS_MISMATCHED_KEYS] = True
    return observation.get["written"]


def _find_matches(
    draft: Draft, candidates: MatchCandidates, staged: DataFrame, on_match: OnMatch
) -> RowBitmaps:
    """Mark matched staged rows as `winning` or `losing` per `on_match`, and the rows they replace as `outdated`."""
    existing_df = candidates.stored.select(
        compact_record_key(),
        col("ingested_at").alias("stored_at"),
        col(ROW_POSITION).alias("old"),
    )
    matches_df = join_unique(
        existing_df,
        candidates.among(staged).select(
            compact_record_key(), "ingested_at", ROW_POSITION
        ),
        "record_id",
    )
    should_replace = on_match.replaces(col("ingested_at"), col("stored_at"))
    with limit_task_size(matches_df):
        return RowBitmaps(
            matches_df,
            draft.workspace / "marks",
            outdated=when(should_replace, col("old")),
            winning=when(should_replace, col(ROW_POSITION)),
            losing=when(~should_replace, col(ROW_POSITION)),
        )


def _apply_match_results(marks: RowBitmaps, rows: DataFrame) -> DataFrame:
    """Mark matched rows as rewritten if they replace an existing record, and drop the other matched rows."""
    flagged_df = marks.flag(marks.flag(rows, "winning"), "losing")
    return _mark_as_rewritten(
        flagged_df.filter("__winning OR NOT __losing").drop("__losing"), "__winning"
    )


def _mark_as_rewritten(rows: DataFrame, flag_column: str) -> DataFrame:
    return rows.withColumn(
        ORIGIN_COLUMN, when(col(flag_column), REWRITTEN).otherwise(col(ORIGIN_COLUMN))
    ).drop(flag_column)


def _replace_matching_rows(
    draft: Draft, candidates: MatchCandidates | None, keys: DataFrame, rows: DataFrame
) -> None:
    draft.check_schema(rows)
    if candidates is None:
        draft.write(rows)
        return
    rows = candidates.apart(rows).withColumn(ORIGIN_COLUMN, lit(NEW))
    draft.write_mixed(
        _union_rewritten_rows(
            draft, candidates, mark_matching(draft, candidates, keys), rows
        )
    )


def _union_rewritten_rows(
    draft: Draft, candidates: MatchCandidates, marks: RowBitmaps, rows: DataFrame
) -> DataFrame:
    """Union the rows retained from outdated files with `rows`.

    Those files tend to be the largest, so they go first in the union to have their tasks scheduled first.
    """
    if not (files := candidates.outdated_files(marks)):
        return rows
    retained_df = candidates.apart(
        with_row_position(draft.take_out(files)), partial(marks.without, OUTDATED)
    )
    return (
        retained_df.withColumn(ORIGIN_COLUMN, lit(REWRITTEN))
        .drop(ROW_POSITION)
        .unionByName(rows.drop(ROW_POSITION))
    )
