"""Pre-snap distance (cushion) between a player and the nearest opponent."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    inline_outer,
    isnotnull,
    last,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from snapsight.columns import DATED_PLAY_KEY, PLAY_KEY, TRACK_KEY
from snapsight.functions.kinematics import track_segment_id
from snapsight.operators.frames import DimensionJoin, before_snap, eligible_players
from snapsight.sources.season import Season

# Squared distances are compared at this many decimals. Ties go to the lower player id.
TIE_DECIMALS = 6


def nearest_defenders(season: Season) -> DataFrame:
    """Return the nearest opponent and distance (``cushion``) per eligible player and pre-snap frame.

    An opponent is any player of another club in the same frame. Rows are deduplicated per player
    and frame, preferring the latest correction that has coordinates. ``defender_id`` and
    ``cushion`` are null if the player has no coordinates or no opponent.
    """
    rules = season.rules
    roster_join = eligible_players(season, "left")
    plays_join = DimensionJoin(season.plays(), PLAY_KEY)
    frames = before_snap(
        season, season.frames().filter(rules.is_player), roster_join, plays_join
    )
    has_coords = (isnotnull("x") & isnotnull("y")).alias("located")
    version = struct(
        "player_id", has_coords, "file_week", "x", "y", "club", "roster_position"
    )
    versions_by_frame = frames.groupBy(*DATED_PLAY_KEY, "frame_id").agg(
        sort_array(collect_set(version)).alias("versions")
    )

    def is_latest(row: Column, index: Column) -> Column:
        return ~get("versions", index + 1)["player_id"].eqNullSafe(row["player_id"])

    def is_opponent(other: Column) -> Column:
        return other["located"] & col("located") & (other["club"] != col("club"))

    def build_distance_struct(opponent: Column) -> Column:
        dx = opponent["x"] - col("x")
        dy = opponent["y"] - col("y")
        squared_dist = dx * dx + dy * dy
        sort_keys = F.round(squared_dist, TIE_DECIMALS), opponent["player_id"].alias(
            "defender_id"
        )
        return struct(*sort_keys, sqrt(squared_dist).alias("cushion"))

    eligible = F.filter("on_field", lambda row: row["roster_position"].isNotNull())
    nearest = array_min(
        transform(F.filter("on_field", is_opponent), build_distance_struct)
    )
    return (
        versions_by_frame.withColumn("on_field", F.filter("versions", is_latest))
        .select(*DATED_PLAY_KEY, "frame_id", "on_field", inline(eligible))
        .select(*TRACK_KEY, "frame_id", inline_outer(array(nearest)))
        .select(*TRACK_KEY, "frame_id", "defender_id", "cushion")
    )


def defender_features(defenders: DataFrame) -> DataFrame:
    """Aggregate :func:`nearest_defenders` per track, over the frames that have an opponent.

    ``defender_changes`` counts the frames whose nearest opponent differs from the previous one. It
    is counted within short segments and then across their boundaries, so no task sorts a whole track.
    """
    observation = when(
        isnotnull("cushion"), struct("frame_id", "defender_id", "cushion")
    )
    segment_window = Window.partitionBy(*TRACK_KEY, "stretch").orderBy("frame_id")
    segment_stats = (
        defenders.withColumn("stretch", track_segment_id())
        .withColumn(
            "changed",
            col("defender_id") != _previous_non_null("defender_id", segment_window),
        )
        .groupBy(*TRACK_KEY, "stretch")
        .agg(
            count("cushion").alias("frames"),
            F.sum("cushion").alias("cushions"),
            F.min("cushion").alias("min_cushion"),
            count_if("changed").alias("changes"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
    )
    prev_defender_id = _previous_non_null(
        "last.defender_id", Window.partitionBy(*TRACK_KEY).orderBy("stretch")
    )
    return (
        segment_stats.withColumn(
            "changed", col("first.defender_id") != prev_defender_id
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.sum("frames").alias("frames"),
            try_divide(F.sum("cushions"), F.sum("frames")).alias("mean_cushion"),
            F.min("min_cushion").alias("min_cushion"),
            F.max("last")["cushion"].alias("final_cushion"),
            F.max("last")["defender_id"].alias("defender_id"),
            (F.sum("changes") + count_if("changed")).alias("defender_changes"),
        )
    )


def _previous_non_null(column: str, window: WindowSpec) -> Column:
    """Return the last non-null value before the current row in the window."""
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
