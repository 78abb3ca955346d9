"""Circular statistics for headings, which wrap around so that 350 and 10 degrees are close."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count,
    degrees,
    floor,
    greatest,
    hypot,
    isnotnull,
    lead,
    least,
    lit,
    pmod,
    radians,
    sin,
    when,
)

FULL_TURN = 360.0
ANGLE_DECIMALS = 4

# Below this mean resultant length, the circular mean is treated as undefined.
MIN_RESULTANT_LENGTH = 1e-6

# Each sector is narrower than half a unit in the last reported decimal place.
_SECTORS_PER_DEGREE = 20_480


def circular_statistics(
    df: DataFrame, group_cols: Sequence[str], heading_col: str
) -> DataFrame:
    """Aggregate the non-null headings of each group, interpreted as degrees modulo 360.

    ``circular_mean`` and ``steadiness`` are the direction and the length of the mean unit vector.
    ``heading_span`` is the smallest arc containing all headings: 360 degrees minus the largest gap
    between adjacent headings.

    Headings are pre-aggregated per sector before the shuffle, so the rows that one task has to sort
    are bounded by the number of sectors, regardless of group size. Gaps within a sector are not
    detected, but are too small to change the rounded span.
    """
    angles = df.filter(isnotnull(heading_col)).withColumn(
        "angle", pmod(heading_col, lit(FULL_TURN))
    )
    sector = floor(col("angle") * _SECTORS_PER_DEGREE)
    sector_stats = angles.groupBy(*group_cols, sector.alias("sector")).agg(
        count("*").alias("headings"),
        F.sum(sin(radians("angle"))).alias("sines"),
        F.sum(cos(radians("angle"))).alias("cosines"),
        F.min("angle").alias("lowest"),
        F.max("angle").alias("highest"),
    )

    next_heading = lead("lowest").over(
        Window.partitionBy(*group_cols).orderBy("sector")
    )
    wraparound_gap = FULL_TURN - (F.max("highest") - F.min("lowest"))
    span = FULL_TURN - greatest(F.max("gap"), wraparound_gap)
    sin_sum = F.sum("sines")
    cos_sum = F.sum("cosines")
    resultant_length = least(hypot(sin_sum, cos_sum) / F.sum("headings"), lit(1.0))
    direction = pmod(degrees(atan2(sin_sum, cos_sum)), lit(FULL_TURN))
    is_mean_defined = resultant_length >= MIN_RESULTANT_LENGTH
    circular_mean = when(
        is_mean_defined, F.round(direction, ANGLE_DECIMALS) % FULL_TURN
    )
    return (
        sector_stats.withColumn("gap", next_heading - col("highest"))
        .groupBy(*group_cols)
        .agg(
            F.sum("headings").alias("headings"),
            circular_mean.alias("circular_mean"),
            when(is_mean_defined, resultant_length).otherwise(0.0).alias("steadiness"),
            F.round(span, ANGLE_DECIMALS).alias("heading_span"),
        )
    )
