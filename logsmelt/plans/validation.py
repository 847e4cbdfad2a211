"""Validation for any table: check rows against named quality rules and batches against the declared schema."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import ArrayType, StructType

from logsmelt.operators.quality import (
    QualityCounts,
    Rules,
    passes_all_rules,
    split_rows,
)
from logsmelt.schemas import STRING, TIMESTAMP, extend_schema
from logsmelt.sources.draft import SchemaMismatchError, new_version
from logsmelt.sources.table import Table
from logsmelt.sources.writes import append, overwrite

logger = logging.getLogger(__name__)


def quarantine_schema(schema: StructType) -> StructType:
    """Return `schema` extended with the quarantine metadata columns."""
    return extend_schema(
        schema, dq_failed_rules=ArrayType(STRING), quarantined_at=TIMESTAMP
    )


def split_by_quality(
    df: DataFrame, rules: Rules, threshold: float, target: Table, quarantine: Table
) -> QualityCounts:
    """Overwrite `quarantine` with the invalid rows and then, if the quality gate passes, `target` with the valid rows.

    `df` is scanned once: the same pass writes the valid rows, stages the invalid ones and counts both.
    """
    is_valid = col("is_valid")
    observation = Observation()
    checked = df.withColumn("is_valid", passes_all_rules(rules)).observe(
        observation, count("*").alias("total"), count_if(~is_valid).alias("invalid")
    )
    with new_version(target, "overwrite") as draft:
        draft.start_empty()
        _, invalid_df = draft.stage(checked, "is_valid")
        overwrite(quarantine, split_rows(invalid_df, rules).rejected)
        counts = QualityCounts(**observation.get)
        counts.enforce(threshold, target.folder.name)
        draft.add_staged()
    return counts


def append_batches(table: Table, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Append named batches to a table in order, rejecting any with a schema mismatch and continuing with the rest.

    Returns one row per attempt, with the offending column (if any) and the table's row count afterwards.
    """
    attempts = []
    for attempt, (name, batch) in enumerate(batches.items(), start=1):
        offending_column = None
        try:
            append(table, batch)
        except SchemaMismatchError as error:
            logger.warning("Refused batch '%s'. %s", name, error)
            offending_column = error.column
        attempts.append(
            table.read().agg(
                lit(attempt).alias("attempt"),
                lit(name).alias("batch_name"),
                lit(offending_column is None).alias("accepted"),
                lit(offending_column).cast("string").alias("offending_column"),
                count("*").alias("table_rows"),
            )
        )
    return reduce(DataFrame.union, attempts)
