"""Resample and normalize the pre-snap paths of players in motion so they can be compared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, transform, when

from snapsight.columns import DATED_PLAY_KEY, PLAY_KEY, PLAYER_PLAY_KEY, TRACK_KEY
from snapsight.functions.arithmetic import ratio_or_zero
from snapsight.functions.kinematics import (
    first_position,
    last_position,
    normalize_play_direction,
)
from snapsight.operators.formation import ball_position, play_directions
from snapsight.operators.frames import DimensionJoin, before_snap
from snapsight.operators.joins import lookup_join
from snapsight.sources.season import Season
from snapsight.workspace import materialize, materialize_as_parquet

WAYPOINTS = 6


def resample_tracks(frames: DataFrame, num_waypoints: int = WAYPOINTS) -> DataFrame:
    """Resample each track into ``x_path`` and ``y_path``, its positions at evenly spaced times.

    Samples span the track's first to last frame with non-null coordinates, and positions between
    frames are linearly interpolated. The frames on either side of each sample are found by
    aggregation, so no track is collected or sorted, regardless of its length.
    """
    valid_frames = materialize(
        frames.select(*TRACK_KEY, "frame_id", "file_week", "x", "y").dropna()
    )
    frame_id = col("frame_id").cast("double")
    frame_ranges = valid_frames.groupBy(*TRACK_KEY).agg(
        F.min(frame_id).alias("start"),
        (F.max(frame_id) - F.min(frame_id)).alias("length"),
    )
    positions = []
    for i in range(num_waypoints):
        target_frame = col("start") + col("length") * (i / (num_waypoints - 1))
        prev_pos = last_position(frame_id <= target_frame)
        next_pos = first_position(frame_id >= target_frame)
        positions.append(_interpolate_position(prev_pos, next_pos, target_frame))
    return (
        lookup_join(valid_frames, frame_ranges, TRACK_KEY, "inner")
        .groupBy(*TRACK_KEY, "start", "length")
        .agg(
            *(
                array(*(pos[axis] for pos in positions)).alias(f"{axis}_path")
                for axis in "xy"
            )
        )
        .drop("start", "length")
    )


def motion_paths(season: Season) -> DataFrame:
    """Return the full ball-relative pre-snap path of each eligible player in motion at the snap.

    ``forward_path`` is measured in the direction of attack. ``outward_path`` is measured toward the
    sideline on the player's starting side, so it becomes negative when they cross behind the ball,
    and mirrored paths are identical. Plays missing a ball position or direction are excluded.
    """
    rules = season.rules
    in_motion = season.player_plays("in_motion_at_ball_snap").filter(
        "in_motion_at_ball_snap"
    )
    eligible = lookup_join(
        in_motion, season.roster().filter(rules.is_eligible), ["player_id"], "inner"
    )
    motion_players = eligible.join(season.plays(), list(PLAY_KEY))
    motion_players = materialize_as_parquet(
        motion_players.select(*PLAYER_PLAY_KEY, "roster_position")
    )
    motion_filter = DimensionJoin(
        motion_players.select(*PLAYER_PLAY_KEY), PLAYER_PLAY_KEY
    )
    paths = (
        resample_tracks(
            before_snap(season, season.frames().filter(rules.is_player), motion_filter)
        )
        .join(ball_position(season).dropna(), list(DATED_PLAY_KEY))
        .join(play_directions(season), list(PLAY_KEY))
        .join(motion_players, list(PLAYER_PLAY_KEY))
    )
    side_sign = when(col("y_path")[0] < col("ball_y"), -1.0).otherwise(1.0)
    return paths.select(
        *TRACK_KEY,
        "roster_position",
        transform(
            "x_path", lambda x: normalize_play_direction(x - col("ball_x"))
        ).alias("forward_path"),
        transform("y_path", lambda y: (y - col("ball_y")) * side_sign).alias(
            "outward_path"
        ),
    )


def _interpolate_position(
    prev_pos: Column, next_pos: Column, target_frame: Column
) -> dict[str, Column]:
    start_frame = prev_pos["frame_id"].cast("double")
    fraction = ratio_or_zero(
        target_frame - start_frame, next_pos["frame_id"] - start_frame
    )
    return {
        axis: prev_pos[axis] + fraction * (next_pos[axis] - prev_pos[axis])
        for axis in "xy"
    }
