"""Order-dependent statistics for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id, struct, zeroifnull

from snapsight.workspace import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``<count>_before`` and ``<count>_total`` for each column in ``count_cols``.

    The first sums the preceding rows of the group and the second sums the whole group.
    ``order_cols`` must be unique within a group. Null keys form their own group.

    A window partitioned by group would send each group to a single task, so the rows are range
    partitioned instead. Each range computes a local running sum, offset by the subtotals of the
    group's preceding ranges (at most one per partition). Range boundaries are sampled, so the
    partitioned data is materialized before it is read twice.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    partitioned = materialize(
        partitioned.withColumn(
            "_range", struct(*group_cols, spark_partition_id().alias("_number"))
        )
    )

    group_window = Window.partitionBy(*(col("_range")[name] for name in group_cols))
    preceding_window = group_window.orderBy("_range._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = subtotals.select(
        "_range",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in count_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in count_cols),
    )

    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + F.sum(name).over(cumulative_window)
        - col(name)
        for name in count_cols
    }
    return partitioned.join(offsets, "_range").withColumns(prefix_sums).drop("_range")


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` per group, ignoring nulls and omitting all-null groups.

    For an even count it is the mean of the two middle values. Spark's built-in ``median`` collects
    a group's distinct values in one task; this locates the middle values by cumulative count.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative_counts = running_totals(value_counts, group_cols, [value_col], ["count"])
    count_before = col("count_before")
    count_total = col("count_total")
    is_middle_value = (2 * count_before <= count_total) & (
        2 * (count_before + col("count")) >= count_total
    )
    return (
        cumulative_counts.filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )
