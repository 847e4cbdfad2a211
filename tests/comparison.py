"""Compare a Spark result with a DuckDB one: same columns, same types, same rows in any order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB database with a view for each table in the extract."""
    connection = duckdb.connect()
    for dataset in Path(data_dir).glob("*.parquet"):
        files = dataset / "*.parquet" if dataset.is_dir() else dataset
        connection.read_parquet(str(files)).create_view(dataset.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.dtypes == list(
            zip(
                expected.columns, [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
            )
        )
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def _sort_key(row) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the order."""
    return [repr(value) for value in row if not isinstance(value, float)], repr(
        tuple(row)
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
