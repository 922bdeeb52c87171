"""Numeric helpers that guard against division by zero and precision loss."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is zero."""
    return F.try_divide(numerator, denominator).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers and round half away from zero, using decimal arithmetic so that ties are exact."""
    return F.round(
        F.try_divide(numerator.cast("decimal(19,0)"), denominator), scale
    ).cast("double")


def total(column: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values. Overflow returns null instead of failing the job."""
    return F.when(F.count(column) == 0, 0).otherwise(F.try_sum(column))
