"""Builders for small test tables. All agents, files and log lines in the tests are synthetic."""

import hashlib
import json
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsmelt.lake import Lake
from logsmelt.sources.table import Table

_serial_numbers = count()


def at(day: int, hours: float = 0) -> datetime:
    """Return a timestamp on the given day of April 2025; days past the month's end roll over."""
    return datetime(2025, 4, 1) + timedelta(days=day - 1, hours=hours)


def log_line(
    agent: object = "alpha",
    status: object = "success",
    duration_ms: object = 100,
    **extras: object,
) -> str:
    return json.dumps(
        {"agent": agent, "status": status, "duration_ms": duration_ms, **extras}
    )


def make_record_id(file: str, payload: str) -> str:
    return hashlib.sha256(f"{file}||{payload}".encode()).hexdigest()


def bronze_row(
    payload: str, file: str = "a.jsonl", when: datetime = at(1), feed: str = "api"
) -> tuple:
    return payload, file, when, feed


def silver_row(payload: str, file: str = "a.jsonl", when: datetime = at(1)) -> tuple:
    fields = json.loads(payload)
    return (
        make_record_id(file, payload),
        fields["agent"],
        fields["status"],
        fields["duration_ms"],
        payload,
        file,
        when,
    )


def unique_silver_row(
    agent: str, status: str = "success", duration_ms: int = 100, when: datetime = at(1)
) -> tuple:
    """Build a silver row with a unique payload and record ID."""
    return silver_row(
        log_line(agent, status, duration_ms, serial=next(_serial_numbers)), when=when
    )


def quarantine_row(
    payload: str,
    file: str = "a.jsonl",
    when: datetime = at(1),
    agent: str | None = None,
    status: str | None = None,
    reasons: tuple | None = ("valid_json",),
) -> tuple:
    return (
        agent,
        status,
        None,
        payload,
        file,
        when,
        make_record_id(file, payload),
        reasons,
        when,
    )


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_landing_file(
    lake: Lake, name: str, *lines: str, modified_at: datetime | None = None
) -> None:
    path = Path(lake.landing.path.removeprefix("file:")) / name
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    if modified_at:
        os.utime(path, (modified_at.timestamp(),) * 2)


def list_data_files(table: Table) -> set[Path]:
    """Return the data files that contain the table's current rows."""
    uris = table.read().select("_metadata.file_path").distinct().collect()
    return {Path(unquote(uri).removeprefix("file:")) for (uri,) in uris}


def corrupt_files(files: Iterable[Path]) -> None:
    for file in files:
        file.write_bytes(b"spoiled by the test, to show that it is not opened again")
