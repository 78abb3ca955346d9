"""Arithmetic that is safe on empty groups, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide, when


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0.0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def value_range(value: Column | str) -> Column:
    """Aggregate: return max minus min, or null if there are no non-null values."""
    return F.max(value) - F.min(value)


def mean_where(condition: Column, value: Column) -> Column:
    """Aggregate: return the mean over rows matching ``condition``, or null if none has a value."""
    return avg(when(condition, value))
