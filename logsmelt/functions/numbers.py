"""Arithmetic expressions that avoid floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit, try_divide


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", numerator, denominator)


def divide_rounded(total_col: str, count_col: str) -> Column:
    """Divide two columns, rounding half away from zero to two decimals. Return null if `count_col` is 0."""
    hundredths = f"(abs(CAST({total_col} AS decimal(32, 6))) * 200 + {count_col}) div (2 * nullif({count_col}, 0))"
    return expr(f"IF({total_col} < 0, -1, 1) * ({hundredths}) / 100")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
