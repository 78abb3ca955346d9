"""Expressions for nullable boolean flags (three-valued logic)."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit


def any_flag(*flags: str) -> Column:
    """Return true if any flag is true, false if all are false, and null otherwise."""
    return reduce(operator.or_, map(col, flags))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def flag_to_double(flag: Column | str) -> Column:
    """Return 1.0 for true and 0.0 for false or null."""
    return is_true(flag).cast("double")
