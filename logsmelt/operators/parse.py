"""Parse raw log lines into typed columns."""

import json
from functools import lru_cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, regexp_extract, stack, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from logsmelt.functions.payload import record_id, prefix_json_strings
from logsmelt.log_format import AGENT_LOG_FORMAT, PayloadFormat
from logsmelt.schemas import STRING, extend_schema

# Populated by the JSON parser when any part of a line does not match the schema.
_CORRUPT_RECORD_COLUMN = "_faulty_line"


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream transformations.

    Catalyst pushes a filter through a projection by inlining the projected expression at every reference in the
    filter. A generator blocks this predicate pushdown, and `stack` does so without building an array for each row.
    """
    return df.withColumn(name, stack(lit(1), expr))


def read_fields(
    lines: DataFrame, payload_format: PayloadFormat = AGENT_LOG_FORMAT
) -> DataFrame:
    """Parse the format's columns from `raw_payload` and prepend them to the existing columns.

    No rows are dropped. A missing or mistyped field is null without affecting the others; a line that is not a JSON
    object yields all nulls. Keys are case-sensitive, and the last value of a duplicate key is used.
    """
    parsed_payload, validated_payload, fields = _build_parse_expressions(
        payload_format.schema.json(), tuple(payload_format.columns.items())
    )
    parsed_df = with_column_once(
        with_column_once(lines, "unchecked", parsed_payload),
        "payload",
        validated_payload,
    )
    return parsed_df.select(*fields, F.expr("* EXCEPT (unchecked, payload)"))


def parse_payloads(
    bronze: DataFrame, payload_format: PayloadFormat = AGENT_LOG_FORMAT
) -> DataFrame:
    """Parse bronze rows into records with the format's columns, the raw payload, lineage columns and `record_id`."""
    lines = bronze.select("raw_payload", "source_file", "ingested_at")
    return read_fields(lines, payload_format).withColumn("record_id", record_id())


@lru_cache
def _build_parse_expressions(
    schema_json: str, paths: tuple[tuple[str, str], ...]
) -> tuple[Column, Column, list[Column]]:
    """Build the parsed payload, validated payload and field expressions. Cached to avoid per-micro-batch overhead."""
    payload_format = PayloadFormat(
        StructType.fromJson(json.loads(schema_json)), dict(paths)
    )
    schema = extend_schema(payload_format.schema, **{_CORRUPT_RECORD_COLUMN: STRING})
    # Malformed lines cause expensive exceptions in the parser. Most have no closing brace, so skip those up front.
    prefiltered = F.expr("IF(contains(raw_payload, '}'), raw_payload, NULL)")
    parsed_payload = from_json(
        prefiltered, schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    fields = [
        _extract_field(path, payload_format.column_type(name)).alias(name)
        for name, path in paths
    ]
    return parsed_payload, _null_if_malformed(col("unchecked")), fields


def _null_if_malformed(payload: Column) -> Column:
    """Return the payload, or null if the line is malformed JSON.

    The parser returns partial results both for a type mismatch and for a syntax error inside a nested value. Only
    lines flagged as corrupt are parsed again, untyped, to distinguish the two.
    """
    return when(
        payload[_CORRUPT_RECORD_COLUMN].isNull()
        | from_json("raw_payload", "map<string, string>").isNotNull(),
        payload,
    )


def _extract_field(path: str, data_type: DataType) -> Column:
    """Extract the field at a dotted path from the parsed `payload`.

    When a duplicate key has a value of the wrong type, the JSON parser keeps the earlier value. So if the field is
    non-null in a line flagged as corrupt, the path is parsed again as text, taking the last value at each level.
    """
    segments = path.split(".")
    value = reduce(getitem, segments, col("payload"))
    is_string = isinstance(data_type, StringType)
    if not isinstance(data_type, (IntegralType, BooleanType)) and not (
        is_string and segments[1:]
    ):
        return value
    last_value = prefix_json_strings(col("raw_payload"))
    for segment in segments:
        last_value = from_json(last_value, f"`s{segment}` string")[f"s{segment}"]
    if is_string:
        validated = when(last_value.isNotNull(), value)
    else:
        pattern = "true|false" if isinstance(data_type, BooleanType) else "-?[0-9]+"
        validated = regexp_extract(last_value, rf"\A(?:{pattern})\z", 0).try_cast(
            data_type
        )
    return when(
        col("payload")[_CORRUPT_RECORD_COLUMN].isNull() | value.isNull(), value
    ).otherwise(validated)
