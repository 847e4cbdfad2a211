"""Column expressions over a single agent run (one silver row)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log1p

from logsmelt.log_format import SUCCESS


def has_status(status: str) -> Column:
    return col("execution_status") == status


def is_success() -> Column:
    return has_status(SUCCESS)


def log_duration() -> Column:
    """Return ln(1 + duration). Latencies are skewed, and a log scale turns equal ratios into equal differences."""
    return log1p(greatest("duration_ms", lit(0)))
