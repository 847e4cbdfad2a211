"""Lake configuration: storage locations, table names and data quality settings."""

import hashlib
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from logsmelt.log_format import (
    AGENT_LOG_FORMAT,
    AGENT_LOG_RULES,
    MAX_QUARANTINE_RATIO,
    PAYLOAD_FORMATS,
    PayloadFormat,
)
from logsmelt.operators.quality import Rules


@dataclass(frozen=True)
class LakeConfig:
    """Configuration shared by all environments, each of which has its own directory under `root`.

    Tables are named `namespace.table`. `landing_folder` is relative to the environment's directory unless it is an
    absolute path or a URI.

    `catalog_schema` is the template for a namespace's schema name in the session catalog. If it is empty, the tables
    are not registered in the catalog.
    """

    root: str
    environment: str = "prod"
    landing_folder: str = "landing"
    bronze_table: str = "bronze.agent_logs_raw"
    silver_table: str = "silver.agent_logs_clean"
    quarantine_table: str = "silver.agent_logs_quarantine"
    gold_table: str = "gold.agent_performance"
    source_system: str = "ai_agent_logs"
    max_quarantine_ratio: float = MAX_QUARANTINE_RATIO
    rules: Rules = field(default_factory=AGENT_LOG_RULES.copy)
    payload_format: PayloadFormat = AGENT_LOG_FORMAT
    catalog_schema: str = "{environment}_{namespace}"

    def __post_init__(self):
        if not 0 <= self.max_quarantine_ratio <= 1:
            raise ValueError(
                f"max_quarantine_ratio must lie between 0 and 1, not {self.max_quarantine_ratio}"
            )
        for name in self.table_names:
            if len(name.split(".")) != 2 or not all(name.split(".")):
                raise ValueError(
                    f"A table name has the form namespace.table, not '{name}'"
                )
        if len(set(self.table_names)) < len(self.table_names):
            raise ValueError(f"Each table needs a name of its own: {self.table_names}")

    @classmethod
    def from_toml(cls, path: Path | str) -> "LakeConfig":
        """Load a TOML file keyed by field name. Rules are SQL predicates, and the payload format is given by name."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        format_name = settings.pop("payload_format", "standard")
        if format_name not in PAYLOAD_FORMATS:
            raise ValueError(
                f"payload_format must be one of {list(PAYLOAD_FORMATS)}, not '{format_name}'"
            )
        return cls(**settings, payload_format=PAYLOAD_FORMATS[format_name])

    @property
    def table_names(self) -> tuple[str, ...]:
        return (
            self.bronze_table,
            self.silver_table,
            self.quarantine_table,
            self.gold_table,
        )

    @property
    def rules_digest(self) -> str:
        """A hash of the rules and payload format, which changes if a line could be parsed or validated differently."""
        rules = [(name, str(rule)) for name, rule in self.rules.items()]
        format_spec = self.payload_format.schema.json(), sorted(
            self.payload_format.columns.items()
        )
        return hashlib.sha256(repr((rules, format_spec)).encode()).hexdigest()
