"""Expressions over tracking rows: dates, positions, movement and field direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bitwise_not, col, floor, struct, when

from snapsight.functions.arithmetic import value_range

STRETCH_FRAMES = 4096


def play_date() -> Column:
    """Return the date of ``frame_time``, which is timezone-naive and ignores the session zone."""
    return col("frame_time").cast("date")


def track_segment_id() -> Column:
    """Bucket a track into segments of ``STRETCH_FRAMES`` frame ids for ordered processing."""
    return floor(col("frame_id") / STRETCH_FRAMES)


def last_position(where: Column | None = None) -> Column:
    """Aggregate: return a struct with ``frame_id``, ``x`` and ``y`` of the latest frame.

    If that frame has several rows, the latest file takes precedence so that corrections apply.
    Remaining ties are broken by the larger coordinates, making the result independent of row order.
    """
    return _greatest(struct("frame_id", "file_week", "x", "y"), where)


def first_position(where: Column | None = None) -> Column:
    """Aggregate: like :func:`last_position`, but for the earliest frame."""
    inverted_frame_id = bitwise_not("frame_id").alias("earliness")
    return _greatest(
        struct(inverted_frame_id, "file_week", "x", "y", "frame_id"), where
    )


def _greatest(position: Column, where: Column | None) -> Column:
    return F.max(position if where is None else when(where, position))


def movement_measures() -> list[Column]:
    """Return speed, acceleration, distance and heading aggregates for a group of frames.

    Headings are treated as linear values, so 350 and 10 degrees have mean 180 and range 340.
    See :mod:`snapsight.operators.headings` for circular statistics.
    """
    return [
        avg("s").alias("mean_speed"),
        F.max("s").alias("max_speed"),
        avg("a").alias("mean_acceleration"),
        F.max("a").alias("max_acceleration"),
        F.sum("dis").alias("total_distance"),
        avg("dir").alias("mean_direction"),
        value_range("dir").alias("change_in_direction"),
    ]


def normalize_play_direction(offset: Column) -> Column:
    """Normalize a field offset by ``play_direction`` so every offence attacks toward higher x."""
    direction = col("play_direction")
    return when(direction == "right", offset).when(direction == "left", 0.0 - offset)
