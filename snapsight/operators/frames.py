"""Frame-level operators that find each play's snap and select the pre-snap frames.

Frames can be heavily skewed towards a single play, for instance when a warm-up was recorded under
it, so this module avoids windows partitioned by play. Snaps are aggregated first, then joined back
to the frames along with the other dimensions by :func:`join_dimensions`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from snapsight.columns import (
    DATED_PLAY_KEY,
    MOTION_FLAGS,
    PLAY_CATEGORIES,
    PLAY_KEY,
    PLAYER_PLAY_KEY,
    TRACK_KEY,
)
from snapsight.operators.joins import lookup_join
from snapsight.sizing import broadcast_limit, estimated_bytes, partitions_for
from snapsight.sources.season import Season

BEFORE_SNAP = "before_snap"


class DimensionJoin(NamedTuple):
    """An ``inner`` or ``left`` join of frames to a dimension table on a subset of the track key.

    ``keep`` is an optional post-join filter, applied before any later shuffle.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "inner"
    keep: Column | None = None

    def joined(self, rows: DataFrame, **join_options) -> DataFrame:
        """Join ``rows`` to this dimension, forwarding ``join_options`` to :func:`lookup_join`."""
        return lookup_join(rows, self.table, self.keys, self.how, **join_options)

    def kept(self, frames: DataFrame) -> DataFrame:
        """Filter the joined frames by ``keep``, if it is set."""
        return frames if self.keep is None else frames.filter(self.keep)


def join_dimensions(
    season: Season, frames: DataFrame, *dimensions: DimensionJoin
) -> DataFrame:
    """Join a subset of the season's frames to all the given dimensions.

    In a large season, separate joins on player, play and date would each shuffle the frames and
    scan for hot keys. Instead, dimensions too large to broadcast are first joined to the tracks
    table, whose row counts also identify the hot keys, and the frames are shuffled once, by track.
    The partition count scales with the season to keep the sort size per task bounded. If the only
    large dimension is at play level, it is joined directly to the frames.
    """
    large_dims = []
    for dim in dimensions:
        if _is_large_join(season, dim):
            large_dims.append(dim)
        else:
            frames = dim.kept(dim.joined(frames, key_source=season.frames()))
    if not large_dims:
        return frames

    join_options = dict(
        key_weight="row_count", partitions=partitions_for(season.table("tracking"))
    )
    if len(large_dims) == 1 and "player_id" not in large_dims[0].keys:
        (dim,) = large_dims
        return dim.kept(
            dim.joined(
                frames, key_source=season.dated_plays, hashed=True, **join_options
            )
        )

    # Wrapping player and date in a struct makes the join on them null-safe.
    track_struct = struct("player_id", "play_date")
    tracks = season.tracks.withColumn("_track", track_struct)
    enriched_tracks = tracks.select(*TRACK_KEY, "_track")
    for dim in large_dims:
        enriched_tracks = dim.joined(enriched_tracks, key_source=tracks)
    frames = lookup_join(
        frames.withColumn("_track", track_struct),
        enriched_tracks.drop("player_id", "play_date"),
        [*PLAY_KEY, "_track"],
        "inner" if any(dim.how == "inner" for dim in large_dims) else "left",
        key_source=tracks,
        **join_options,
    ).drop("_track")
    for dim in large_dims:
        frames = dim.kept(frames)
    return frames


def eligible_players(season: Season, how: str = "inner") -> DimensionJoin:
    """Return a join that adds ``roster_position`` for players eligible to receive the ball."""
    return DimensionJoin(
        season.roster().filter(season.rules.is_eligible), ["player_id"], how
    )


def with_play_dates(season: Season, rows: DataFrame) -> DataFrame:
    """Add ``play_date``, with one row per date the play was tracked, or null if there is none."""
    return lookup_join(
        rows, season.frames().select(*DATED_PLAY_KEY).distinct(), PLAY_KEY
    )


def snap_frames(season: Season) -> DataFrame:
    """Return ``snap_frame``, the first frame tagged as a snap, for each dated play that has one."""
    if season.is_large:
        plays_with_snap = season.dated_plays.dropna(subset="first_snap")
        return plays_with_snap.select(
            *DATED_PLAY_KEY, col("first_snap").alias("snap_frame")
        )
    return _first_snap_frames(season.frames().filter(season.rules.is_snap), "frame_id")


def precedes_snap() -> Column:
    """Return a predicate for frames strictly before ``snap_frame``; null if there is no snap."""
    return col("frame_id") < col("snap_frame")


def with_snap(
    season: Season, frames: DataFrame, *dimensions: DimensionJoin, how: str = "left"
) -> DataFrame:
    """Join the dimensions and ``snap_frame`` to a subset of the season's frames.

    Undated frames have no snap. Snaps are always computed from the whole season, because the tag
    may appear only on the ball's row.
    """
    if any(_is_large_join(season, dim) for dim in dimensions):
        # Large dimensions are joined through the tracks table, so reuse it to avoid another scan.
        snaps = _first_snap_frames(
            season.tracks.dropna(subset="first_snap"), "first_snap"
        )
    else:
        snaps = snap_frames(season)
    return join_dimensions(
        season, frames, *dimensions, DimensionJoin(snaps, DATED_PLAY_KEY, how)
    )


def before_snap(
    season: Season, frames: DataFrame, *dimensions: DimensionJoin
) -> DataFrame:
    """Like :func:`with_snap`, keeping only the frames that precede the snap of their dated play."""
    return with_snap(season, frames, *dimensions, how="inner").filter(precedes_snap())


def tag_presnap_frames(season: Season) -> DataFrame:
    """Return all frames, with ``frame_type`` set to ``before_snap`` or null."""
    frames = with_snap(season, season.frames())
    return frames.withColumn("frame_type", when(precedes_snap(), BEFORE_SNAP)).drop(
        "snap_frame"
    )


def eligible_presnap_frames(season: Season, *dimensions: DimensionJoin) -> DataFrame:
    """Return eligible players' pre-snap frames, joined to roster position and the dimensions."""
    player_frames = season.frames().filter(season.rules.is_player)
    return before_snap(season, player_frames, eligible_players(season), *dimensions)


def offense_presnap_frames(season: Season) -> DataFrame:
    """Return eligible players' pre-snap frames in listed plays, with context and motion flags."""
    plays_join = DimensionJoin(season.plays(*PLAY_CATEGORIES), PLAY_KEY)
    flags_join = DimensionJoin(
        season.player_plays(*MOTION_FLAGS), PLAYER_PLAY_KEY, "left"
    )
    return eligible_presnap_frames(season, plays_join, flags_join).select(
        *TRACK_KEY,
        "frame_id",
        "club",
        "x",
        "y",
        "s",
        "a",
        "dis",
        "dir",
        "roster_position",
        *PLAY_CATEGORIES,
        *MOTION_FLAGS,
    )


def frames_per_position(season: Season) -> DataFrame:
    """Count total and pre-snap dated frames for each eligible position in listed plays."""
    dated_frames = season.frames().filter(
        season.rules.is_player & col("play_date").isNotNull()
    )
    counts_per_play = (
        with_snap(season, dated_frames, eligible_players(season))
        .groupBy(*PLAY_KEY, "roster_position")
        .agg(
            count("*").alias("frames"),
            count_if(precedes_snap()).alias("presnap_frames"),
        )
    )
    return (
        counts_per_play.join(season.plays(), list(PLAY_KEY))
        .groupBy("roster_position")
        .agg(
            F.sum("frames").alias("frames"),
            F.sum("presnap_frames").alias("presnap_frames"),
        )
    )


def _is_large_join(season: Season, dim: DimensionJoin) -> bool:
    threshold = broadcast_limit(dim.table.sparkSession)
    return season.is_large and estimated_bytes(dim.table) > threshold


def _first_snap_frames(snap_rows: DataFrame, frame_col: str) -> DataFrame:
    return snap_rows.groupBy(*DATED_PLAY_KEY).agg(F.min(frame_col).alias("snap_frame"))
