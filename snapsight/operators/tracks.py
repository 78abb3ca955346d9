"""Aggregate each player's pre-snap frames into one row of final position and movement measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from snapsight.columns import MOVEMENT_MEASURES, PLAY_KEY, TRACK_KEY
from snapsight.functions.kinematics import last_position, movement_measures
from snapsight.operators.frames import (
    DimensionJoin,
    before_snap,
    eligible_presnap_frames,
)
from snapsight.sources.season import Season


def summarize_tracks(frames: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per track, with its frame count, final position and movement measures.

    Uses a single aggregation with map-side combine, so even a very long track shuffles only one
    row per task. Measures that the caller doesn't select are pruned.
    ``passthrough_cols`` lists additional columns that are constant within a track.
    """
    final_pos = last_position()
    return frames.groupBy(*TRACK_KEY, *passthrough_cols).agg(
        count("*").alias("frames"),
        final_pos["frame_id"].alias("final_frame"),
        final_pos["x"].alias("final_x"),
        final_pos["y"].alias("final_y"),
        *movement_measures(),
    )


def eligible_tracks(season: Season, *play_cols: str) -> DataFrame:
    """Summarize eligible players' pre-snap tracks and inner join the plays table for ``play_cols``."""
    tracks = summarize_tracks(eligible_presnap_frames(season), "roster_position")
    return tracks.join(season.plays(*play_cols), list(PLAY_KEY))


def final_positions(season: Season) -> DataFrame:
    """Return the last pre-snap position of every tracked player, including those not on the roster."""
    frames = _player_presnap_frames(
        season, DimensionJoin(season.roster(), ["player_id"], "left")
    )
    tracks = summarize_tracks(frames, "roster_position")
    return tracks.select(
        *TRACK_KEY, "final_frame", "final_x", "final_y", "roster_position"
    )


def movement_summary(season: Season) -> DataFrame:
    """Summarize pre-snap movement for all tracked players on both teams, without deduplicating rows."""
    tracks = summarize_tracks(_player_presnap_frames(season))
    return tracks.select(*TRACK_KEY, "frames", *MOVEMENT_MEASURES)


def _player_presnap_frames(
    season: Season, *dimension_joins: DimensionJoin
) -> DataFrame:
    return before_snap(
        season, season.frames().filter(season.rules.is_player), *dimension_joins
    )
