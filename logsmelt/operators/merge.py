"""Deduplicate records by key and compare them with stored records."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from logsmelt.functions.payload import KEY_MAY_COLLIDE, record_id

# Sorting ascending by this expression orders rows by `ingested_at` descending.
LATEST_FIRST = "TIMESTAMP_NTZ '1970-01-01' - ingested_at"


class OnMatch(Enum):
    """Conflict resolution policy for an upsert when an incoming record already exists."""

    REPLACE = "replace the stored row, even with an older one"
    KEEP_LATEST = "replace the stored row only with a strictly later one"
    KEEP_STORED = "keep the stored row, and of a new record the row first seen"

    def replaces(self, incoming_at: Column, stored_at: Column) -> Column:
        """Return whether an incoming row replaces the stored row, given their ingestion timestamps."""
        if self is OnMatch.KEEP_LATEST:
            return (incoming_at > stored_at).eqNullSafe(True)
        return lit(self is OnMatch.REPLACE)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key in ascending `order`, with key columns first and per-key `extra_aggs` last.

    `order` and `extra_aggs` are SQL expressions. Partial aggregation removes duplicates before the shuffle, so a hot
    key contributes only one row per task.
    """
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in key)
    aggregates = {
        "first_row": f"min_by(struct({value_cols}), struct({', '.join(order)}))",
        **extra_aggs,
    }
    grouped = rows.groupBy(*key).agg(
        *[expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()]
    )
    return grouped.selectExpr(*key, "first_row.*", *extra_aggs)


def deduplicate_records(
    records: DataFrame, on_match: OnMatch = OnMatch.REPLACE, **extra_aggs: str
) -> DataFrame:
    """Keep the latest row per `record_id` (earliest for `KEEP_STORED`), breaking ties by file name, then payload."""
    time_order = "ingested_at" if on_match is OnMatch.KEEP_STORED else LATEST_FIRST
    tiebreakers = [
        name for name in ("source_file", "raw_payload") if name in records.columns
    ]
    return first_per_key(
        records, ["record_id"], [time_order, *tiebreakers], **extra_aggs
    )


def deduplicate_lines_with_counts(
    bronze: DataFrame,
    on_match: OnMatch = OnMatch.REPLACE,
    extra_keys: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate lines by file, payload and `extra_keys`, adding `record_id` and a `copies` count.

    Duplicates differ only in timestamp, so Spark uses hash aggregation and avoids sorting payloads. The result has one
    row per record unless some rows match `KEY_IS_AMBIGUOUS`; use `deduplicate_colliding_keys` to resolve those.
    """
    ingested_at = expr(
        f"{'min' if on_match is OnMatch.KEEP_STORED else 'max'}(ingested_at) AS ingested_at"
    )
    grouped = bronze.groupBy("source_file", "raw_payload", *extra_keys)
    return grouped.agg(
        ingested_at, record_id().alias("record_id"), expr("count(*) AS copies")
    )


def deduplicate_colliding_keys(
    lines: DataFrame, on_match: OnMatch = OnMatch.REPLACE
) -> DataFrame:
    """Apply `deduplicate_records` to distinct, stored lines, shuffling only the few whose keys may collide."""
    may_collide = expr(KEY_MAY_COLLIDE)
    return lines.filter(~may_collide).unionByName(
        deduplicate_records(lines.filter(may_collide), on_match)
    )


def get_latest_records(bronze: DataFrame) -> DataFrame:
    """Return the latest bronze row for each record, with its first ingestion timestamp and occurrence count."""
    return first_per_key(
        bronze.select(
            record_id().alias("record_id"),
            "raw_payload",
            "source_file",
            "source_system",
            "ingested_at",
        ),
        ["record_id"],
        [LATEST_FIRST, "source_file", "source_system"],
        first_ingested_at="min(ingested_at)",
        copies="count(*)",
    )


def classify_upsert_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming record by the effect an upsert would have: 'insert', 'update' or 'unchanged'."""
    values = struct(*[name for name in stored.columns if name != "record_id"])
    new = deduplicate_records(incoming).select("record_id", values.alias("new"))
    old = stored.select("record_id", values.alias("old"))
    return new.join(old, "record_id", "left").selectExpr(
        "record_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN old = new THEN 'unchanged' ELSE 'update' END AS change_type",
        "new.agent_id",
        "old.ingested_at AS old_ingested_at",
        "new.ingested_at AS new_ingested_at",
    )
