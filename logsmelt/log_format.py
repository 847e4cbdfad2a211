"""Payload schemas and validation rules for agent log lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType, StructType

from logsmelt.schemas import BOOLEAN, INT, SILVER, STRING, extend_schema, schema_of

# Valid execution statuses.
STATUSES = ("success", "failed", "timeout")
SUCCESS, FAILED, TIMEOUT = STATUSES

# A run fails when its fraction of invalid rows exceeds this threshold.
MAX_QUARANTINE_RATIO = 0.25

# Rule names and their order are stored with every quarantined row, so both are part of the table's format.
AGENT_LOG_RULES = {
    "valid_json": "agent_id IS NOT NULL",
    "agent_id_present": "trim(agent_id) != ''",
    "status_in_vocabulary": f"execution_status IN {STATUSES}",
    "duration_non_negative": "duration_ms >= 0",
}


@dataclass(frozen=True)
class PayloadFormat:
    """A log line's JSON schema and a mapping from table columns to dotted source field paths."""

    schema: StructType
    columns: Mapping[str, str]

    def column_type(self, column: str) -> DataType:
        data_type = self.schema
        for field in self.columns[column].split("."):
            data_type = data_type[field].dataType
        return data_type

    @property
    def silver_schema(self) -> StructType:
        """The standard silver schema, extended with this format's additional columns."""
        return extend_schema(
            SILVER,
            **{
                name: self.column_type(name)
                for name in self.columns
                if name not in SILVER.names
            },
        )


AGENT_LOG_FORMAT = PayloadFormat(
    schema=schema_of(agent=STRING, status=STRING, duration_ms=INT),
    columns={
        "agent_id": "agent",
        "execution_status": "status",
        "duration_ms": "duration_ms",
    },
)

# The standard format plus the optional fields that newer producers send.
WIDE_AGENT_LOG_FORMAT = PayloadFormat(
    schema=extend_schema(
        AGENT_LOG_FORMAT.schema,
        trace=STRING,
        error=STRING,
        usage=schema_of(tokens=INT),
        cached=BOOLEAN,
    ),
    columns={
        **AGENT_LOG_FORMAT.columns,
        "trace_id": "trace",
        "error_text": "error",
        "tokens": "usage.tokens",
        "cached": "cached",
    },
)

PAYLOAD_FORMATS = {"standard": AGENT_LOG_FORMAT, "wide": WIDE_AGENT_LOG_FORMAT}
