"""Control where Spark evaluates expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def select_with_pushdown_barrier(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Select columns while preventing Spark from inlining their expressions downstream.

    Predicate pushdown duplicates a projected expression for every reference to it in the filter.
    Passing the row through a single-element generator prevents that. It also ends the generated
    method at that point, which keeps wide projections small enough for the JVM to compile.
    """
    return df.select(inline(array(struct(*cols))))
