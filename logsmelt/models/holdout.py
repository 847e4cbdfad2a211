"""Time-based train/test split for the predictive models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsmelt.functions.times import EPOCH

WEEK_DAYS = 7


def get_holdout_start(silver: DataFrame) -> date:
    """Return the start of the seven-day window ending on the latest ingest date, or on `EPOCH` for an empty table."""
    last_day = silver.agg(F.max("ingested_at").cast("date")).first()[0] or EPOCH
    return last_day - timedelta(days=WEEK_DAYS - 1)
