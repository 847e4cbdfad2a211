"""Table maintenance: compaction, retraction of bad files, quarantine reprocessing and version auditing."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, xxhash64

from logsmelt import schemas
from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.payload import compact_record_key
from logsmelt.lake import Lake
from logsmelt.operators.lookup import join_lookup
from logsmelt.operators.merge import OnMatch
from logsmelt.operators.parse import read_fields
from logsmelt.operators.quality import passes_all_rules, split_rows, tag_failures
from logsmelt.operators.repair import repair_records, reparse_records
from logsmelt.sources.draft import new_version
from logsmelt.sources.scratch import materialize, staged
from logsmelt.sources.search import HAS_MISMATCHED_KEYS
from logsmelt.sources.table import COMPACT, REWRITTEN, Table, Version
from logsmelt.sources.writes import (
    delete_rows,
    delete_where,
    overwrite,
    replace_records,
    upsert_records,
)

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Compaction sort orders: for reads by agent and time, for upserts of re-ingested source files, and for reads by time.
# The most granular key comes last, so that even a single agent's or source's rows can be split across many files.
AGENT_ORDER = ("agent_id", "ingested_at", "record_id")
SOURCE_ORDER = ("source_file", "record_id")
LOAD_ORDER = ("ingested_at", "source_file", "raw_payload")


@dataclass(frozen=True)
class CompactionResult:
    """The number of files that a compaction replaced and wrote."""

    files_before: int = 0
    files_after: int = 0


def compact(
    table: Table,
    order: Sequence[str] = AGENT_ORDER,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionResult:
    """Rewrite a table into files near the target size, sorted by `order` to enable data skipping.

    Parts already compacted in the same order are kept unless they are under half the target size. The cost of a
    regular run therefore scales with the data written since the last one, not with the table size.
    """
    version = table.current()
    bookmark_key = f"compactions by {', '.join(order)}"
    compacted_versions = version.bookmarks.get(bookmark_key, [])
    sorted_folders = tuple(
        f"{table.version_folder(number).name}/" for number in compacted_versions
    )
    unsorted_parts = {
        part: size
        for part, size in version.parts.items()
        if not part.startswith(sorted_folders)
    }
    if not sum(unsorted_parts.values()):
        return CompactionResult()
    parts_to_compact = unsorted_parts | {
        part: size for part, size in version.parts.items() if 2 * size < target_bytes
    }
    num_files = math.ceil(sum(parts_to_compact.values()) / target_bytes)
    rows = table.read(version, parts_to_compact)
    with new_version(table, COMPACT) as draft:
        draft.drop_parts(parts_to_compact)
        written_parts = draft.write(
            rows.repartitionByRange(num_files, *order), REWRITTEN, order=order
        )
        draft.bookmarks[bookmark_key] = [*compacted_versions, draft.number]
    result = CompactionResult(
        _count_files(rows), _count_files(table.read(parts=written_parts))
    )
    logger.info(
        "Compacted %d files of %s into %d",
        result.files_before,
        table.folder.name,
        result.files_after,
    )
    return result


def withdrawn_table(lake: Lake) -> Table:
    """Return the table of rows removed from silver because they came from a bad file or failed a newer rule."""
    return lake.table(f"{lake.config.silver_table}_withdrawn", schemas.SILVER)


def read_withdrawn_keys(lake: Lake) -> DataFrame | None:
    """Return the keys withdrawn from silver, if any, so that downstream streams do not treat reinserts as new."""
    table = withdrawn_table(lake)
    return table.read().select("record_id") if table.exists() else None


def retract_bad_files(lake: Lake) -> None:
    """Withdraw from silver the source files that would fail the quality gate on their own.

    Their rows are upserted into the withdrawn table before deletion, so an interrupted run is safe to retry.
    """
    silver = lake.silver.read()
    accepted = silver.groupBy("source_file").agg(count("*").alias("accepted"))
    rejected = (
        lake.quarantine.read()
        .groupBy("source_file")
        .agg(count_distinct("record_id").alias("rejected"))
    )
    is_bad = (
        ratio_or_zero("rejected", col("accepted") + col("rejected"))
        > lake.config.max_quarantine_ratio
    )
    with staged(
        accepted.join(rejected, "source_file").filter(is_bad).select("source_file")
    ) as bad_files:
        if not bad_files.isEmpty():
            withdrawn = join_lookup(silver, bad_files, "source_file", "left_semi")
            upsert_records(
                withdrawn_table(lake), withdrawn.select(*schemas.SILVER.names)
            )
            delete_rows(lake.silver, bad_files)


def replay_repairable(lake: Lake) -> DataFrame:
    """Move the quarantined records that pass the rules after repair into silver, and return them.

    Records are deleted from quarantine only after the upsert into silver, so an interruption loses no data.
    """
    repaired = repair_records(lake.quarantine.read(), lake.config.payload_format)
    recovered = materialize(repaired.filter(passes_all_rules(lake.config.rules)))
    if not recovered.isEmpty():
        upsert_records(lake.silver, recovered)
        delete_rows(lake.quarantine, recovered.select("record_id"))
    return recovered


def quarantine_invalid_records(lake: Lake) -> None:
    """Move silver rows that fail the lake's rules to quarantine. The delete runs last to prevent data loss."""
    has_mismatched_keys = lake.silver.current().bookmarks.get(
        HAS_MISMATCHED_KEYS, False
    )
    with staged(
        split_rows(lake.silver.read(), lake.config.rules).rejected
    ) as invalid_df:
        if not invalid_df.isEmpty():
            rejects = invalid_df.select(*schemas.QUARANTINE.names)
            replace_records(
                lake.quarantine, rejects, has_foreign_keys=has_mismatched_keys
            )
            upsert_records(
                withdrawn_table(lake), invalid_df.select(*schemas.SILVER.names)
            )
            delete_where(lake.silver, ~passes_all_rules(lake.config.rules))


@contextmanager
def rejects_that_may_pass(lake: Lake) -> Iterator[DataFrame]:
    """Yield all quarantined rows for the records with at least one valid row. Only these can be released."""
    rejects = lake.quarantine.read().withColumn("__key_hash", xxhash64("record_id"))
    reparsed = read_fields(
        rejects.drop(*lake.config.payload_format.columns), lake.config.payload_format
    )
    with staged(
        reparsed.filter(passes_all_rules(lake.config.rules))
        .select("__key_hash")
        .distinct()
    ) as keys:
        yield join_lookup(rejects, keys, "__key_hash", "left_semi").drop("__key_hash")


def release_valid_records(
    lake: Lake, on_match: OnMatch = OnMatch.REPLACE, rejects: DataFrame | None = None
) -> DataFrame:
    """Move quarantined records that pass the lake's rules to silver, even if their lines are no longer in bronze.

    Records are deleted from quarantine only after the upsert into silver. Returns every record that was in quarantine,
    reparsed, with `dq_failed_rules` and `is_valid` under the current rules. Pass `rejects` to limit both the release
    and the result to a subset of records.
    """
    records = reparse_records(
        lake.quarantine.read() if rejects is None else rejects,
        lake.config.payload_format,
    )
    tagged_df = materialize(tag_failures(records, lake.config.rules))
    valid_df = tagged_df.filter("is_valid").select(*lake.silver.schema.names)
    if not valid_df.isEmpty():
        upsert_records(
            lake.silver, valid_df, on_match, former=read_withdrawn_keys(lake)
        )
        delete_rows(lake.quarantine, valid_df.select("record_id"))
    return tagged_df


def consolidate_quarantine(lake: Lake) -> tuple[int, int]:
    """Deduplicate an append-only quarantine, reparsing each record and recomputing its failed rules.

    Each record keeps its first rejection time and is retained even if it now passes every rule. Returns the row counts
    before and after.
    """
    version = lake.quarantine.current()
    existing_df = lake.quarantine.read(version)
    records = tag_failures(
        reparse_records(existing_df, lake.config.payload_format), lake.config.rules
    )
    count_before = existing_df.count()
    count_after = overwrite(
        lake.quarantine,
        records.select(*schemas.QUARANTINE.names),
        version.bookmarks,
        REWRITTEN,
    )
    logger.info(
        "Consolidated %d rows of %s into %d",
        count_before,
        lake.config.quarantine_table,
        count_after,
    )
    return count_before, count_after


def get_version_history(table: Table) -> DataFrame:
    """Return each version's row count and the number of records added, removed or given a new `ingested_at`.

    Consecutive versions are compared using only the files that they do not share.
    """
    versions = table.history() or [table.current()]
    version_stats = [
        table.read(version).agg(
            lit(version.number).alias("version_no"),
            count("*").alias("row_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for version in versions
    ]
    diffs = [
        _diff_versions(table, old, new)
        for old, new in pairwise([versions[0], *versions])
    ]
    before, after = col("before"), col("after")
    changes = (
        reduce(DataFrame.union, diffs)
        .groupBy("version_no", "record_id")
        .agg(F.max(before).alias("before"), F.max(after).alias("after"))
        .groupBy("version_no")
        .agg(
            count_if(before.isNull()).alias("added_rows"),
            count_if(after.isNull()).alias("removed_rows"),
            count_if(before != after).alias("retimed_rows"),
        )
    )
    return (
        reduce(DataFrame.union, version_stats)
        .filter("version_no >= 0")
        .join(changes, "version_no", "left")
        .fillna(0)
        .select(
            "version_no",
            "row_count",
            "added_rows",
            "removed_rows",
            "retimed_rows",
            "last_ingested_at",
        )
    )


def _diff_versions(table: Table, old: Version, new: Version) -> DataFrame:
    removed, added = table.read_difference(old, new)
    before = removed.select(compact_record_key(), col("ingested_at").alias("before"))
    after = added.select(compact_record_key(), col("ingested_at").alias("after"))
    return before.unionByName(after, allowMissingColumns=True).withColumn(
        "version_no", lit(new.number)
    )


def _count_files(rows: DataFrame) -> int:
    return rows.select("_metadata.file_path").distinct().count()
