"""UTC date and time expressions, independent of the session time zone."""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

EPOCH = date(1970, 1, 1)


def utc_timestamp(value: date | datetime) -> Column:
    """Convert a UTC date or naive UTC datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that all rows and task retries get the same timestamp."""
    return utc_timestamp(datetime.now(timezone.utc).replace(tzinfo=None))


def ingest_date() -> Column:
    """Return the UTC date of `ingested_at`. Log lines have no event time, so all date logic uses ingestion time."""
    return col("ingested_at").cast("date")


def ingest_hour() -> Column:
    """Truncate `ingested_at` to the hour."""
    return ingest_date().cast("timestamp_ntz") + make_dt_interval(
        hours=hour("ingested_at")
    )


def hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def ingested_between(first_day: date, last_day: date) -> Column:
    """Check whether `ingested_at` is in the inclusive date range, in a form that allows Parquet predicate pushdown."""
    ingested_at = col("ingested_at")
    return (ingested_at >= utc_timestamp(first_day)) & (
        ingested_at < utc_timestamp(last_day + timedelta(days=1))
    )


def ingested_on(days: Collection[date]) -> Column:
    """Check whether `ingested_at` falls on any of `days`. Parquet statistics prune by the earliest and latest date."""
    if not days:
        return lit(False)
    in_range = ingested_between(min(days), max(days))
    return (
        in_range
        if (max(days) - min(days)).days < len(set(days))
        else in_range & ingest_date().isin(*days)
    )


def days_between(first_day: date, last_day: date) -> list[date]:
    """List the dates from `first_day` to `last_day`, inclusive."""
    if first_day > last_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def date_sequence(day: Column | str, offset: int) -> Column:
    """Return an array of the dates from `day` to `offset` days later (or earlier, if negative), inclusive."""
    return array(
        *[date_add(day, delta) for delta in range(min(offset, 0), max(offset, 0) + 1)]
    )
