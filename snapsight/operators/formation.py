"""Offensive formations and pre-snap alignment relative to the ball."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, struct, when

from snapsight.columns import (
    DATED_PLAY_KEY,
    PLAY_CATEGORIES,
    PLAY_KEY,
    PLAYER_PLAY_KEY,
    TEAM_MEASURES,
    TRACK_KEY,
)
from snapsight.functions.arithmetic import mean_where, value_range
from snapsight.functions.kinematics import (
    first_position,
    last_position,
    normalize_play_direction,
)
from snapsight.operators.frames import DimensionJoin, before_snap
from snapsight.operators.ordered import exact_median
from snapsight.operators.tracks import eligible_tracks
from snapsight.sources.season import Season
from snapsight.workspace import materialize

SUMMARY_DECIMALS = 6


def ball_position(season: Season) -> DataFrame:
    """Return the ball's earliest pre-snap position for each dated play with ball tracking."""
    frames = before_snap(season, season.frames().filter(season.rules.is_ball))
    initial_position = first_position()
    return frames.groupBy(*DATED_PLAY_KEY).agg(
        initial_position["frame_id"].alias("ball_frame"),
        initial_position["x"].alias("ball_x"),
        initial_position["y"].alias("ball_y"),
    )


def ball_relative_positions(season: Season) -> DataFrame:
    """Return each eligible player's last pre-snap position as a signed offset from the ball."""
    players = _presnap_alignment(season, season.rules.is_eligible).join(
        season.plays(), list(PLAY_KEY)
    )
    return players.select(
        *TRACK_KEY,
        "roster_position",
        "final_x",
        "final_y",
        "ball_x",
        "ball_y",
        "x_relative",
        "y_relative",
    )


def play_directions(season: Season) -> DataFrame:
    """Return the most frequent ``play_direction`` in each play's frames; ``right`` on a tie."""
    tracks_with_direction = season.tracks.filter(
        col("left_rows") + col("right_rows") > 0
    )
    majority = when(F.sum("left_rows") > F.sum("right_rows"), "left").otherwise("right")
    return tracks_with_direction.groupBy(*PLAY_KEY).agg(
        majority.alias("play_direction")
    )


def mirrored_alignment(season: Season) -> DataFrame:
    """Return offsets from the ball, normalized for play direction.

    A player behind the ball has a negative ``forward_offset``.
    """
    players = ball_relative_positions(season).join(
        play_directions(season), list(PLAY_KEY), "left"
    )
    return players.select(
        *TRACK_KEY,
        "roster_position",
        "play_direction",
        normalize_play_direction(col("x_relative")).alias("forward_offset"),
        normalize_play_direction(col("y_relative")).alias("lateral_offset"),
    )


def formation_summary(
    season: Season, measures: tuple[str, ...] = TEAM_MEASURES
) -> DataFrame:
    """Return formation measures for each dated play with an eligible player.

    Offsets use the field axes and are not normalized for play direction. Linemen contribute only
    through ``avg_ol_x``. All other measures describe the eligible players.
    """
    rules = season.rules
    players = _presnap_alignment(season, rules.is_eligible | rules.is_lineman)
    if "num_players_in_motion" in measures:
        in_motion = season.player_plays("in_motion_at_ball_snap").filter(
            "in_motion_at_ball_snap"
        )
        players = players.join(in_motion, list(PLAYER_PLAY_KEY), "left")
    agg_exprs = _formation_aggregates(rules.is_eligible, rules.is_lineman)
    summary = players.groupBy(*DATED_PLAY_KEY).agg(
        bool_or(rules.is_eligible).alias("has_eligible_player"),
        *(agg_exprs[name].alias(name) for name in measures),
    )
    return (
        summary.filter("has_eligible_player")
        .join(season.plays(*PLAY_CATEGORIES), list(PLAY_KEY))
        .select(*DATED_PLAY_KEY, *measures, *PLAY_CATEGORIES)
    )


def formation_profiles(summary: DataFrame) -> DataFrame:
    """Aggregate :func:`formation_summary` by charted formation and alignment."""
    keyed_summary = materialize(summary.withColumn("chart", struct(*PLAY_CATEGORIES)))
    means = keyed_summary.groupBy("chart").agg(
        count("*").alias("play_count"),
        (count_if(col("num_players_in_motion") > 0) / count("*")).alias("motion_share"),
        avg("offense_horizontal_spread").alias("mean_spread"),
        avg(F.abs("rb_avg_depth")).alias("mean_rb_distance"),
    )
    medians = exact_median(keyed_summary, ["chart"], "team_total_distance")
    return means.join(medians, "chart", "left").select(
        "chart.*", *means.columns[1:], col("median").alias("median_team_distance")
    )


def plays_with_position_count(season: Season, position: str, players: int) -> DataFrame:
    """Return dated plays where the count of eligible players at ``position`` equals ``players``."""
    tracks = eligible_tracks(season).filter(_has_position(position))
    player_counts = tracks.groupBy(*DATED_PLAY_KEY).agg(count("*").alias("players"))
    return player_counts.filter(col("players") == players)


def personnel_groupings(season: Season) -> DataFrame:
    """Return how often each club uses each grouping of backs, tight ends and wide receivers."""
    lineups = (
        eligible_tracks(season, "possession_club")
        .groupBy(*DATED_PLAY_KEY, "possession_club")
        .agg(
            count_if(_has_position("RB", "FB")).alias("backs"),
            count_if(_has_position("TE")).alias("tight_ends"),
            count_if(_has_position("WR")).alias("wide_receivers"),
        )
    )
    groupings = lineups.groupBy(
        "possession_club", "backs", "tight_ends", "wide_receivers"
    ).agg(count("*").alias("play_count"))
    # Each window partition has one row per grouping, regardless of the club's play count.
    club_play_count = F.sum("play_count").over(Window.partitionBy("possession_club"))
    return groupings.withColumn("club_share", col("play_count") / club_play_count)


def _has_position(*positions: str) -> Column:
    return col("roster_position").isin(*positions)


def _presnap_alignment(season: Season, roster_filter: Column) -> DataFrame:
    """Return final position, distance moved and ball offset for players matching ``roster_filter``.

    The ball is aggregated as an extra track with a null ``player_id``, which avoids a second scan
    of the frames.
    """
    rules = season.rules
    roster_join = DimensionJoin(
        season.roster().filter(roster_filter),
        ["player_id"],
        "left",
        rules.is_ball | roster_filter,
    )
    frames = before_snap(
        season, season.frames().filter(rules.is_ball | rules.is_player), roster_join
    )
    player_cols = {
        name: when(~rules.is_ball, col(name))
        for name in ("player_id", "roster_position")
    }
    tracks = materialize(
        frames.withColumns(player_cols)
        .groupBy(*TRACK_KEY, "roster_position")
        .agg(
            first_position(rules.is_ball).alias("ball"),
            last_position().alias("final"),
            F.sum("dis").alias("total_distance"),
        )
    )
    is_ball = col("player_id").isNull()
    ball_tracks = tracks.filter(is_ball).select(*DATED_PLAY_KEY, "ball")
    players = (
        tracks.filter(~is_ball)
        .drop("ball")
        .join(ball_tracks, list(DATED_PLAY_KEY), "left")
    )
    for axis in ("x", "y"):
        final = col("final")[axis]
        ball = col("ball")[axis]
        players = players.withColumns(
            {
                f"final_{axis}": final,
                f"ball_{axis}": ball,
                f"{axis}_relative": final - ball,
            }
        )
    return players.drop("final", "ball")


def _formation_aggregates(is_eligible: Column, is_lineman: Column) -> dict[str, Column]:
    dx, dy = col("x_relative"), col("y_relative")
    avg_ol_x = mean_where(is_lineman, dx)
    avg_te_x = mean_where(_has_position("TE"), dx)
    distance_exprs = {
        "rb_avg_depth": mean_where(_has_position("RB"), dx),
        "offense_horizontal_spread": value_range(when(is_eligible, dy)),
        "team_total_distance": F.sum(when(is_eligible, col("total_distance"))),
        "avg_ol_x": avg_ol_x,
        "avg_te_x": avg_te_x,
        "te_position_relative_to_ol": avg_te_x - avg_ol_x,
    }
    return {
        "num_wr_left": count_if(_has_position("WR") & (dy < 0)),
        "num_wr_right": count_if(_has_position("WR") & (dy > 0)),
        "num_players_in_motion": count_if(is_eligible & col("in_motion_at_ball_snap")),
        **{
            name: F.round(expr, SUMMARY_DECIMALS)
            for name, expr in distance_exprs.items()
        },
    }
