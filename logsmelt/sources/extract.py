"""Read tables from an extract, a folder containing one `<table>.parquet` dataset per table."""

from pyspark.sql import DataFrame, SparkSession

from logsmelt import schemas
from logsmelt.sources.location import literal_pattern

LANDING_LINES = "landing_lines"
BRONZE = "agent_logs_raw"
SILVER = "agent_logs_clean"
QUARANTINE = "agent_logs_quarantine"

_SCHEMAS = {
    LANDING_LINES: schemas.LANDING_LINES,
    BRONZE: schemas.BRONZE,
    SILVER: schemas.SILVER,
    QUARANTINE: schemas.QUARANTINE,
}


def dataset_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the extract, using its declared schema if it has one."""
    reader = spark.read.schema(_SCHEMAS[table]) if table in _SCHEMAS else spark.read
    return reader.parquet(literal_pattern(dataset_path(data_dir, table)))
