"""Named data-quality rules: tag rows with failed rules, count failures and enforce the quarantine ratio threshold."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, count, count_if, expr, lit, when

from logsmelt.functions.numbers import ratio_or_zero
from logsmelt.functions.times import utc_now

# Rule name -> predicate that a valid row satisfies, as a Column or a SQL string.
Rules = Mapping[str, Column | str]


class QualityGateError(ValueError):
    """Raised when the ratio of invalid rows exceeds the threshold."""

    def __init__(self, counts: "QualityCounts", threshold: float, scope: str):
        super().__init__(
            f"Quality gate tripped for {scope}: quarantine ratio {counts.ratio:.4f} "
            f"({counts.invalid} of {counts.total} rows) is above the threshold {threshold}"
        )
        self.counts = counts
        self.threshold = threshold


@dataclass(frozen=True)
class QualityCounts:
    """Total and invalid row counts for a quality check, including duplicates."""

    total: int = 0
    invalid: int = 0

    @property
    def valid(self) -> int:
        return self.total - self.invalid

    @property
    def ratio(self) -> float:
        return self.invalid / max(self.total, 1)

    def __add__(self, other: "QualityCounts") -> "QualityCounts":
        return QualityCounts(self.total + other.total, self.invalid + other.invalid)

    def __str__(self) -> str:
        return f"{self.total} rows: {self.valid} valid, {self.invalid} quarantined, ratio {self.ratio:.4f}"

    def exceeds(self, threshold: float) -> bool:
        """Return whether the invalid ratio exceeds the threshold. A ratio equal to the threshold passes."""
        return self.ratio > threshold

    def enforce(self, threshold: float, scope: str) -> None:
        """Raise `QualityGateError` if the threshold is exceeded. `scope` describes the data that was checked."""
        if self.exceeds(threshold):
            raise QualityGateError(self, threshold, scope)


def passes_rule(rule: Column | str) -> Column:
    """Check whether a row satisfies the rule. A null result is a failure, so a valid/rejected split loses no rows."""
    return passes_all_rules({"": rule})


def passes_all_rules(rules: Rules) -> Column:
    # Combine SQL rules as strings: each Column operation is a JVM call, repeated for every micro-batch.
    sql_predicates = [
        f"({rule}\n) <=> true" for rule in rules.values() if isinstance(rule, str)
    ]
    column_predicates = [
        rule.eqNullSafe(True) for rule in rules.values() if not isinstance(rule, str)
    ]
    return reduce(and_, column_predicates, expr(" AND ".join(sql_predicates) or "true"))


def failed_rule_names(rules: Rules) -> Column:
    """Return the names of the rules that a row fails, in rule order."""
    empty_array = expr("CAST(array() AS array<string>)")
    return concat(
        empty_array,
        *[
            when(passes_rule(rule), empty_array).otherwise(array(lit(name)))
            for name, rule in rules.items()
        ],
    )


def tag_failures(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `dq_failed_rules` and `is_valid`. Neither is ever null."""
    return df.withColumns(
        {
            "dq_failed_rules": failed_rule_names(rules),
            "is_valid": passes_all_rules(rules),
        }
    )


class QualitySplit(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def split_rows(df: DataFrame, rules: Rules) -> QualitySplit:
    """Split all rows into either valid or rejected. Add `dq_failed_rules` and `quarantined_at` to rejected rows."""
    is_valid = passes_all_rules(rules)
    rejected = df.filter(~is_valid).withColumn(
        "dq_failed_rules", failed_rule_names(rules)
    )
    return QualitySplit(
        df.filter(is_valid), rejected.withColumn("quarantined_at", utc_now())
    )


def failure_column(rule_name: str) -> str:
    return f"{rule_name}_failures"


def count_failures(
    df: DataFrame, rules: Rules, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute `total_rows`, `invalid_rows`, `<rule>_failures` for each rule, and `quarantine_ratio` per group."""
    failure_counts = [
        count_if(~passes_rule(rule)).alias(failure_column(name))
        for name, rule in rules.items()
    ]
    return (
        df.groupBy(*group_by)
        .agg(
            count("*").alias("total_rows"),
            count_if(~passes_all_rules(rules)).alias("invalid_rows"),
            *failure_counts,
        )
        .withColumn("quarantine_ratio", ratio_or_zero("invalid_rows", "total_rows"))
    )
