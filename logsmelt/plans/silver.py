"""Silver layer: valid, deduplicated records. Invalid records are always quarantined first, with their failed rules."""

import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, struct

from logsmelt import schemas
from logsmelt.functions.payload import KEY_IS_AMBIGUOUS, record_id
from logsmelt.functions.times import days_between, ingest_date
from logsmelt.lake import Lake
from logsmelt.operators.lookup import join_unique
from logsmelt.operators.merge import (
    OnMatch,
    deduplicate_lines_with_counts,
    deduplicate_colliding_keys,
    deduplicate_records,
)
from logsmelt.operators.parse import read_fields
from logsmelt.operators.quality import (
    QualityCounts,
    count_failures,
    passes_all_rules,
    split_rows,
)
from logsmelt.plans import maintenance
from logsmelt.plans.bronze import read_dates
from logsmelt.session import run_concurrently
from logsmelt.sources.draft import Bookmarks, Draft, new_version
from logsmelt.sources.files import limit_task_size, write_and_read
from logsmelt.sources.table import ABSENT_VERSION, Version
from logsmelt.sources.writes import merge_staged, replace_records, set_bookmarks

logger = logging.getLogger(__name__)

_CLEANED_VERSION_KEY = "cleaned bronze version"
_CLEANED_COUNTS_KEY = "cleaned bronze rows"
# Bookmark for the digest of the rules and format used to validate a table's rows. Set to _MIXED during revalidation.
_JUDGED_BY = "judged by"
_MIXED = "several rule sets"


@dataclass(frozen=True)
class StagedLoad:
    """Deduplicated bronze records staged in a silver draft, split into `admitted` (accepted) and `rest` (excluded)."""

    admitted: DataFrame
    rest: DataFrame
    counts: QualityCounts


def stage_bronze(
    lake: Lake,
    draft: Draft,
    bronze: DataFrame,
    on_match: OnMatch,
    hold_back: Column | None = None,
    *,
    skip_unchanged: bool = False,
) -> StagedLoad:
    """Deduplicate, parse, key, validate and stage bronze rows in a single pass with one shuffle.

    Rows matching `hold_back` are excluded and counted as invalid. Metrics are observed in the write tasks, which Spark
    counts once even after a retry. Distinct lines can collide on a key only if a file name overlaps the key separator.
    The same tasks detect this case, and only an affected load is staged again.

    Use `skip_unchanged` for loads that repeat most of silver. Valid records that match an existing row in every column
    are then validated and counted but not staged, unless the load has potential key collisions.
    """
    is_held = (lit(False) if hold_back is None else hold_back).alias("is_held")
    observation = Observation()
    is_valid = passes_all_rules(lake.config.rules)
    checked = _deduplicate_and_parse(lake, bronze, on_match, is_held).withColumn(
        "admitted", is_valid & ~col("is_held")
    )
    checked = checked.observe(
        observation,
        *_row_count_aggregates(),
        expr(f"count_if({KEY_IS_AMBIGUOUS}) AS ambiguous"),
    )
    records = checked.select(*lake.silver.schema.names, "admitted")
    if skip_unchanged and draft.parts:
        records = _drop_unchanged(draft, records)
    with limit_task_size(records):
        accepted, excluded = draft.stage(records, "admitted")
    metrics = observation.get
    if metrics["ambiguous"]:
        if skip_unchanged and draft.parts:
            return stage_bronze(lake, draft, bronze, on_match, hold_back)
        # Deduplicate each group separately so that a valid line is never merged with an invalid one.
        groups = [
            (accepted, True),
            (excluded.filter(is_valid), False),
            (excluded.filter(~is_valid), False),
        ]
        deduped = [
            deduplicate_colliding_keys(df, on_match).withColumn("admitted", lit(flag))
            for df, flag in groups
        ]
        accepted, excluded = draft.stage(reduce(DataFrame.union, deduped), "admitted")
    return StagedLoad(
        accepted, excluded, QualityCounts(metrics["total"], metrics["invalid"])
    )


def write_staged_load(
    lake: Lake,
    draft: Draft,
    load: StagedLoad,
    on_match: OnMatch,
    *,
    admit: bool = True,
    bookmarks: Bookmarks | None = None,
    former: DataFrame | None = None,
) -> None:
    """Commit rejects and `bookmarks` to quarantine. If `admit`, concurrently merge accepted records into the draft."""
    write_quarantine = partial(quarantine_invalid, lake, load.rest, bookmarks)
    if not load.counts.invalid:
        write_quarantine = partial(set_bookmarks, lake.quarantine, bookmarks or {})
    run_concurrently(
        lake.spark,
        write_quarantine,
        *[partial(merge_staged, draft, load.admitted, on_match, former)] * admit,
    )


def quarantine_invalid(
    lake: Lake, records: DataFrame, bookmarks: Bookmarks | None = None
) -> None:
    """Upsert the invalid rows of the staged, deduplicated `records` into quarantine."""
    rejected = split_rows(records, lake.config.rules).rejected.select(
        *schemas.QUARANTINE.names
    )
    replace_records(lake.quarantine, rejected, bookmarks)


def clean_bronze(
    lake: Lake,
    *,
    recheck_all: bool = False,
    after_quarantine: Callable[[], None] = lambda: None,
) -> QualityCounts:
    """Validate bronze, quarantine invalid records, apply the quality gate and upsert valid records into silver.

    The gate and the returned counts cover all of bronze. If the gate fails, `QualityGateError` is raised and silver is
    unchanged. Previously processed rows are not reparsed: their counts are stored in silver's bookmarks, along with a
    digest of the rules and format. If the digest changes or `recheck_all` is set, all rows are revalidated. Records
    that now fail are then removed from silver, and those that now pass are released from quarantine.
    """
    version = lake.bronze.current()
    scope = f"all of {lake.config.bronze_table}"
    digest = lake.config.rules_digest
    threshold = lake.config.max_quarantine_ratio
    tables = (lake.silver, lake.quarantine)
    recheck_all |= any(
        table.current().bookmarks.get(_JUDGED_BY, digest) != digest for table in tables
    )
    pending_parts, counts = (
        (version.parts, QualityCounts())
        if recheck_all
        else _get_unprocessed_parts(lake, version)
    )
    if not pending_parts and not recheck_all and lake.silver.exists():
        counts.enforce(threshold, scope)
        return counts

    rules_bookmark = {_JUDGED_BY: _MIXED if recheck_all else digest}
    with new_version(lake.silver, "upsert", rules_bookmark) as draft:
        bronze = lake.bronze.read(version, pending_parts)
        load = stage_bronze(
            lake, draft, bronze, OnMatch.REPLACE, skip_unchanged=recheck_all
        )
        counts += load.counts
        logger.info("Checked %s, %s", scope, counts)
        gate_passed = not counts.exceeds(threshold)
        withdrawn_keys = maintenance.read_withdrawn_keys(lake) if recheck_all else None
        write_staged_load(
            lake,
            draft,
            load,
            OnMatch.REPLACE,
            admit=gate_passed,
            bookmarks=rules_bookmark,
            former=withdrawn_keys,
        )
        after_quarantine()
        counts.enforce(threshold, scope)
        draft.bookmarks |= _build_cleaned_bookmarks(version, counts)
    if recheck_all:
        _reapply_rules(lake)
    return counts


def load_without_gate(
    lake: Lake, bronze: DataFrame, on_match: OnMatch = OnMatch.REPLACE
) -> QualityCounts:
    """Quarantine the invalid rows of `bronze` and merge the valid ones into silver, skipping the quality gate."""
    with new_version(lake.silver, "upsert") as draft:
        load = stage_bronze(lake, draft, bronze, on_match)
        write_staged_load(lake, draft, load, on_match)
    logger.info("Loaded %s", load.counts)
    return load.counts


def load_dates(lake: Lake, days: Collection[date]) -> dict[date, QualityCounts]:
    """Load the given ingest dates from bronze, applying the quality gate to each. Return counts for non-empty dates.

    Invalid records are quarantined for every date; valid records are merged only for dates that pass. Older records
    never overwrite newer ones, so loading into silver is idempotent and order-independent.
    """
    bronze = read_dates(lake, days)
    rules = lake.config.rules
    daily_stats = count_failures(
        read_fields(bronze, lake.config.payload_format),
        rules,
        [ingest_date().alias("day")],
    )
    totals = daily_stats.select("day", "total_rows", "invalid_rows").collect()
    counts_by_day = {day: QualityCounts(*counts) for day, *counts in sorted(totals)}
    failed_days = [
        day
        for day, counts in counts_by_day.items()
        if counts.exceeds(lake.config.max_quarantine_ratio)
    ]
    with new_version(lake.silver, "upsert") as draft:
        load = stage_bronze(
            lake,
            draft,
            bronze,
            OnMatch.KEEP_LATEST,
            hold_back=ingest_date().isin(failed_days),
        )
        rejects = load.rest
        if failed_days:
            # A line ingested on both a failing and a passing date was staged twice, so deduplicate again.
            rejects = write_and_read(
                deduplicate_records(rejects.filter(~passes_all_rules(rules))),
                draft.workspace / "rejects",
            )
        quarantine_invalid(lake, rejects)
        for day in failed_days:
            logger.error("The gate refused %s with %s", day, counts_by_day[day])
        merge_staged(draft, load.admitted, OnMatch.KEEP_LATEST)
    return counts_by_day


def backfill(lake: Lake, first_day: date, last_day: date) -> QualityCounts:
    """Reprocess an inclusive range of ingest dates. Safe to rerun, as older records never overwrite newer ones."""
    return load_without_gate(
        lake, read_dates(lake, days_between(first_day, last_day)), OnMatch.KEEP_LATEST
    )


def insert_new_records(lake: Lake) -> QualityCounts:
    """Insert the records missing from silver with their first-seen timestamps, without rewriting existing files."""
    return load_without_gate(lake, lake.bronze.read(), OnMatch.KEEP_STORED)


def rebuild(lake: Lake) -> QualityCounts:
    """Rebuild silver and its schema from all of bronze using the lake's payload format, skipping the quality gate.

    Records already in silver are not emitted as new to downstream streams, so monitors do not double-count them.
    """
    version = lake.bronze.current()
    previous_silver = lake.silver.read() if lake.silver.current().parts else None
    had_rejects = lake.quarantine.exists()
    rules_bookmark = {_JUDGED_BY: _MIXED if had_rejects else lake.config.rules_digest}
    with new_version(lake.silver, "rebuild", rules_bookmark) as draft:
        draft.start_empty()
        load = stage_bronze(lake, draft, lake.bronze.read(version), OnMatch.REPLACE)
        write_staged_load(
            lake,
            draft,
            load,
            OnMatch.REPLACE,
            bookmarks=rules_bookmark,
            former=previous_silver,
        )
        draft.bookmarks |= _build_cleaned_bookmarks(version, load.counts)
    if had_rejects:
        _reapply_rules(lake)
    logger.info("Rebuilt %s from %s", lake.config.silver_table, load.counts)
    return load.counts


def _deduplicate_and_parse(
    lake: Lake, bronze: DataFrame, on_match: OnMatch, extra_key: Column
) -> DataFrame:
    """Parse the output of `deduplicate_lines_with_counts`. Deduplicating first avoids parsing repeated lines."""
    return read_fields(
        deduplicate_lines_with_counts(bronze, on_match, [extra_key]),
        lake.config.payload_format,
    )


def _drop_unchanged(draft: Draft, records: DataFrame) -> DataFrame:
    """Drop accepted records that already exist in the draft with identical values."""
    draft.check_schema(records, "admitted")
    existing_df = draft.read().filter(col("record_id") == record_id())
    values = struct(
        *existing_df.drop("record_id", "source_file", "raw_payload").columns
    )
    lookup_df = existing_df.select("source_file", "raw_payload", values).toDF(
        "__file", "__line", "__values"
    )
    is_same_line = (col("source_file") == col("__file")) & (
        col("raw_payload") == col("__line")
    )
    # Records are already partitioned by line. `between` keeps the values out of the join keys to avoid another shuffle.
    is_unchanged = col("admitted") & values.between(col("__values"), col("__values"))
    return join_unique(records, lookup_df, is_same_line & is_unchanged, "left_anti")


def _row_count_aggregates() -> list[Column]:
    return [
        expr("zeroifnull(sum(copies)) AS total"),
        expr("zeroifnull(sum(IF(admitted, 0, copies))) AS invalid"),
    ]


def _reapply_rules(lake: Lake) -> None:
    """Route records to silver or quarantine by the current rules. Every run revalidates until the digest is saved."""
    maintenance.quarantine_invalid_records(lake)
    with maintenance.rejects_that_may_pass(lake) as rejects:
        maintenance.release_valid_records(lake, OnMatch.KEEP_STORED, rejects)
    for table in (lake.quarantine, lake.silver):
        set_bookmarks(table, {_JUDGED_BY: lake.config.rules_digest})


def _build_cleaned_bookmarks(version: Version, counts: QualityCounts) -> Bookmarks:
    return {_CLEANED_VERSION_KEY: version.number, _CLEANED_COUNTS_KEY: asdict(counts)}


def _get_unprocessed_parts(
    lake: Lake, version: Version
) -> tuple[Collection[str], QualityCounts]:
    """Return the unprocessed parts of a bronze version and the quality counts of the rows already processed."""
    bookmarks = lake.silver.current().bookmarks
    last_cleaned = bookmarks.get(_CLEANED_VERSION_KEY, ABSENT_VERSION)
    added = (
        lake.bronze.parts_added(last_cleaned, version.number)
        if ABSENT_VERSION < last_cleaned <= version.number
        else None
    )
    return (
        (version.parts, QualityCounts())
        if added is None
        else (added, QualityCounts(**bookmarks[_CLEANED_COUNTS_KEY]))
    )
