"""Explicit schemas for the stored tables. Schemas are never inferred; timestamps are UTC, stored without a zone."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with `columns` appended."""
    return StructType([*schema, *schema_of(**columns)])


LANDING_LINES = schema_of(
    source_file=STRING, line_no=LONG, line_text=STRING, modified_at=TIMESTAMP
)

BRONZE = schema_of(
    raw_payload=STRING, source_file=STRING, ingested_at=TIMESTAMP, source_system=STRING
)

BRONZE_BY_DATE = extend_schema(BRONZE, ingest_date=DATE)

SILVER = schema_of(
    record_id=STRING,
    agent_id=STRING,
    execution_status=STRING,
    duration_ms=INT,
    raw_payload=STRING,
    source_file=STRING,
    ingested_at=TIMESTAMP,
)

QUARANTINE = schema_of(
    agent_id=STRING,
    execution_status=STRING,
    duration_ms=INT,
    raw_payload=STRING,
    source_file=STRING,
    ingested_at=TIMESTAMP,
    record_id=STRING,
    dq_failed_rules=ArrayType(STRING),
    quarantined_at=TIMESTAMP,
)

_KPI_COLUMNS = {
    "total_runs": LONG,
    "success_runs": LONG,
    "success_rate": DOUBLE,
    "avg_duration_ms": DOUBLE,
    "p95_duration_ms": INT,
    "max_duration_ms": INT,
}

GOLD = schema_of(agent_id=STRING, **_KPI_COLUMNS, computed_at=TIMESTAMP)

DAILY_GOLD = schema_of(
    agent_id=STRING, ingest_date=DATE, **_KPI_COLUMNS, computed_at=TIMESTAMP
)
