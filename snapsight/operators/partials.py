"""Mergeable partial aggregates of frames, for computing track measures incrementally."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, first, lit, try_divide

from snapsight.columns import TRACK_KEY
from snapsight.functions.kinematics import last_position, track_segment_id
from snapsight.workspace import materialize_as_parquet

PARTIAL_FIELDS = (
    "last struct<frame_id long, file_week int, x double, y double>, "
    "count_s long, sum_s double, max_s double, count_a long, sum_a double, max_a double, "
    "sum_dis double, count_dir long, sum_dir double, min_dir double, max_dir double"
)
# Statistics computed for each tracking column.
_STATISTICS = {
    "s": ("count", "sum", "max"),
    "a": ("count", "sum", "max"),
    "dis": ("sum",),
    "dir": ("count", "sum", "min", "max"),
}
_PARTIAL_AGG_FUNCTIONS = {"count": count, "sum": F.sum, "min": F.min, "max": F.max}
_MERGE_AGG_FUNCTIONS = {**_PARTIAL_AGG_FUNCTIONS, "count": F.sum}


def to_partials(frames: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one partial aggregate per group of frames."""
    agg_exprs = (
        _PARTIAL_AGG_FUNCTIONS[stat](col_name).alias(f"{stat}_{col_name}")
        for col_name, stats in _STATISTICS.items()
        for stat in stats
    )
    return frames.groupBy(*group_cols).agg(last_position().alias("last"), *agg_exprs)


def merge_partials(partials: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one per group."""
    return partials.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in _merge_expressions().items())
    )


def running_partials(
    frames: DataFrame,
    *passthrough_cols: str,
    describe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute each track's cumulative partial aggregate up to and including each ``frame_id``.

    Tracks are split into segments so that no task sorts a whole track. Each segment starts with a
    seed row that aggregates all earlier segments. ``passthrough_cols`` must be constant per track.

    ``describe`` can join track attributes onto the seed rows, which propagate them to the frames
    without a frame-level join. Tracks that it filters out are excluded from the result.
    """
    per_frame = to_partials(frames, [*TRACK_KEY, "frame_id", *passthrough_cols])
    per_frame = materialize_as_parquet(
        per_frame.withColumn("stretch", track_segment_id())
    )
    track_window = Window.partitionBy(*TRACK_KEY).orderBy("stretch")
    seed_rows = _merge_over_window(
        merge_partials(per_frame, [*TRACK_KEY, "stretch"]),
        track_window.rowsBetween(Window.unboundedPreceding, -1),
    )
    seed_rows = (describe(seed_rows) if describe else seed_rows).withColumn(
        "_is_kept", lit(True)
    )
    attribute_cols = [
        name for name in seed_rows.columns if name not in per_frame.columns
    ]
    segment_window = Window.partitionBy(*TRACK_KEY, "stretch").orderBy(
        asc_nulls_first("frame_id")
    )
    cumulative = _merge_over_window(
        per_frame.unionByName(seed_rows, allowMissingColumns=True), segment_window
    )
    cumulative = cumulative.withColumns(
        {name: first(name).over(segment_window) for name in attribute_cols}
    )
    return cumulative.dropna(subset=["frame_id", "_is_kept"]).drop(
        "stretch", "_is_kept"
    )


def finalize_partials(partials: DataFrame) -> DataFrame:
    """Convert each partial aggregate to its final position and movement measures."""

    def mean(col_name: str) -> Column:
        return try_divide(f"sum_{col_name}", f"count_{col_name}")

    measures = {
        "final_x": col("last.x"),
        "final_y": col("last.y"),
        "mean_speed": mean("s"),
        "max_speed": col("max_s"),
        "mean_acceleration": mean("a"),
        "max_acceleration": col("max_a"),
        "total_distance": col("sum_dis"),
        "mean_direction": mean("dir"),
        "change_in_direction": col("max_dir") - col("min_dir"),
    }
    return partials.withColumns(measures).drop(*_merge_expressions())


def _merge_expressions() -> dict[str, Column]:
    agg_exprs = {
        f"{stat}_{col_name}": _MERGE_AGG_FUNCTIONS[stat](f"{stat}_{col_name}")
        for col_name, stats in _STATISTICS.items()
        for stat in stats
    }
    return {"last": F.max("last"), **agg_exprs}


def _merge_over_window(partials: DataFrame, window: WindowSpec) -> DataFrame:
    return partials.withColumns(
        {name: expr.over(window) for name, expr in _merge_expressions().items()}
    )
