"""Find the data files affected by a key-based write, so that all other files can be skipped.

Only key columns are read and joined. The driver receives the path and size of each file that may contain a match. The
matching source files and the bitmaps of matching rows stay in Spark as lookup tables.
"""

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    to_json,
    xxhash64,
)

from logsmelt.functions.payload import record_id, source_file_prefix, compact_record_key
from logsmelt.operators.lookup import fits_broadcast, join_lookup
from logsmelt.sources.draft import Draft, Files
from logsmelt.sources.files import write_and_read
from logsmelt.sources.marks import FILE_ID, ROW_POSITION, RowBitmaps, with_row_position

# Bookmark set on tables with at least one `record_id` that is not derived from the row's source file and payload.
HAS_MISMATCHED_KEYS = "has foreign keys"

# Name of the bitmap of existing rows that a write removes.
OUTDATED = "outdated"

_KEY_HASH = "__key_hash"


def any_mismatched_keys(df: DataFrame) -> Column:
    """Return an aggregate that is true if any `record_id` is not derived from its row's source file and payload."""
    has_key_columns = {"record_id", "source_file", "raw_payload"} <= set(df.columns)
    is_mismatched = (
        ~col("record_id").eqNullSafe(record_id())
        if has_key_columns
        else lit("record_id" in df.columns)
    )
    return (count_if(is_mismatched) > 0).alias(HAS_MISMATCHED_KEYS)


class MatchCandidates(NamedTuple):
    """The `stored` rows that may share a key with a batch, with their row positions, and the `files` containing them.

    On both sides, only rows whose source file hash is in `sources` can match. If `sources` is None, any row can match.
    """

    stored: DataFrame
    files: list[dict]
    sources: DataFrame | None = None

    def outdated_files(self, bitmaps: RowBitmaps) -> Files:
        """Return the files that contain at least one outdated row."""
        outdated_file_ids = bitmaps.file_ids(OUTDATED)
        return _sizes(
            [file for file in self.files if file["file_id"] in outdated_file_ids]
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows that may match."""
        return (
            df if self.sources is None else _join_sources(df, self.sources, "left_semi")
        )

    def apart(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Apply `transform` to the rows that may match. Other rows pass through unchanged and skip its shuffles.

        The two groups are written by separate tasks, so a source file that recurs in every load spans few data files.
        """
        if self.sources is None:
            return transform(df)
        return _join_sources(df, self.sources, "left_anti").unionByName(
            transform(self.among(df))
        )


def find_match_candidates(
    draft: Draft, incoming_df: DataFrame
) -> MatchCandidates | None:
    """Return the existing rows that may share a key with `incoming_df`, or None if there are none.

    Unless there are mismatched keys, only rows from the same source file can match. That column is far cheaper to read
    than the key, and it prunes the whole table when all source files are new.
    """
    if not draft.parts:
        return None
    if draft.bookmarks.get(HAS_MISMATCHED_KEYS):
        return all_rows_as_candidates(draft)
    matches_df, observation = _observe_files(
        _find_shared_sources(draft.read(), incoming_df)
    )
    sources_df = write_and_read(
        matches_df.select(_KEY_HASH), draft.workspace / "sources"
    )
    if not (files := json.loads(observation.get["files"])):
        return None
    existing_df = with_row_position(draft.read(draft.names_of(_sizes(files))))
    return MatchCandidates(
        _join_sources(existing_df, sources_df, "left_semi"), files, sources_df
    )


def all_rows_as_candidates(draft: Draft) -> MatchCandidates | None:
    """Return the whole table as match candidates, or None if it is empty."""
    if not draft.parts:
        return None
    existing_df = draft.read()
    return MatchCandidates(
        with_row_position(existing_df),
        _list_files(existing_df.filter("_metadata.row_index = 0")),
    )


def mark_matching(
    draft: Draft, candidates: MatchCandidates, keys_df: DataFrame
) -> RowBitmaps:
    """Mark existing rows as outdated if they match `keys_df` on all its columns. Both sides may have duplicate keys."""
    key_columns = [
        compact_record_key() if name == "record_id" else name
        for name in keys_df.columns
    ]
    existing_df = candidates.stored.select(*key_columns, ROW_POSITION)
    matches_df = join_lookup(
        existing_df,
        keys_df.select(*key_columns),
        keys_df.columns,
        "left_semi",
        count_keys=True,
    )
    return RowBitmaps(matches_df, draft.workspace / "marks", outdated=col(ROW_POSITION))


def find_files_containing(df: DataFrame) -> Files:
    """Return the files that contribute at least one row to `df` after filtering."""
    return _sizes(_list_files(df))


def _file_metadata_column() -> Column:
    return expr(
        f"struct(_metadata.file_path, _metadata.file_size, {FILE_ID} AS file_id) AS file"
    )


def _sizes(files: list[dict]) -> Files:
    return {file["file_path"]: file["file_size"] for file in files}


def _list_files(df: DataFrame) -> list[dict]:
    files_df, observation = _observe_files(df.select(_file_metadata_column()))
    files_df.write.save(format="noop", mode="append")
    return json.loads(observation.get["files"])


def _find_shared_sources(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the source hashes present on both sides, once for each `file` of `existing_df` that contains them."""
    join_key = xxhash64(source_file_prefix()).alias(_KEY_HASH)
    existing_df = existing_df.select(join_key, _file_metadata_column())
    incoming_df = incoming_df.select(join_key).distinct()
    if fits_broadcast(incoming_df):
        return existing_df.join(
            broadcast(incoming_df), _KEY_HASH, "left_semi"
        ).distinct()
    # Force a sort-merge join: Spark badly underestimates the size of one narrow column from well-compressed files.
    # Avoid a semi-join, which could be pushed below `distinct` and shuffle every row of a source to a single task.
    return existing_df.distinct().join(incoming_df.hint("merge"), _KEY_HASH)


def _observe_files(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the distinct `file` values as a JSON array, so they transfer from the JVM to Python in a single call."""
    observation = Observation()
    return (
        df.observe(observation, to_json(collect_set("file")).alias("files")),
        observation,
    )


def _join_sources(df: DataFrame, sources_df: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        df.withColumn(_KEY_HASH, xxhash64(source_file_prefix())),
        sources_df,
        _KEY_HASH,
        how,
    ).drop(_KEY_HASH)
