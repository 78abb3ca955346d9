"""Build the feature table and the labelled examples used for model training."""

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from snapsight.columns import (
    CATEGORIES,
    MEASURES,
    MOTION_FLAGS,
    OUTCOME_FLAGS,
    PLAY_CATEGORIES,
    PLAY_KEY,
    PLAYER_PLAY_KEY,
    TRACK_KEY,
)
from snapsight.functions.flags import flag_to_double, is_true
from snapsight.operators.frames import (
    eligible_players,
    eligible_presnap_frames,
    with_play_dates,
)
from snapsight.operators.joins import unskewed_join, lookup_join
from snapsight.operators.partials import running_partials, finalize_partials
from snapsight.operators.tracks import summarize_tracks
from snapsight.sizing import broadcast_limit, estimated_bytes, is_safe_to_broadcast
from snapsight.sources.season import Season
from snapsight.workspace import materialize

logger = logging.getLogger(__name__)

FEATURE_COLUMNS = (*TRACK_KEY, *MEASURES, *MOTION_FLAGS, *CATEGORIES)


def presnap_features(season: Season, *extra_cols: str) -> DataFrame:
    """Return final position, movement, flags and context per eligible player and dated play.

    Frames are aggregated before play context and player flags are joined. ``extra_cols`` names
    additional ``player_play`` columns to include; outcomes are read only if listed there.
    """
    tracks = summarize_tracks(eligible_presnap_frames(season), "roster_position")
    return features_from_tracks(season, tracks, *extra_cols)


def features_from_tracks(
    season: Season, tracks: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build feature rows from eligible track summaries, keeping only listed plays."""
    return join_play_context(season, tracks, *extra_cols).select(
        *FEATURE_COLUMNS, *extra_cols
    )


def join_play_context(season: Season, tracks: DataFrame, *extra_cols: str) -> DataFrame:
    """Join play categories and player flags to eligible tracks, keeping only listed plays."""
    listed_tracks = unskewed_join(tracks, season.plays(*PLAY_CATEGORIES), PLAY_KEY)
    flags = season.player_plays(*MOTION_FLAGS, *extra_cols)
    roster = eligible_players(season).table
    can_broadcast_roster = estimated_bytes(roster) <= broadcast_limit(
        tracks.sparkSession
    )
    if can_broadcast_roster and not is_safe_to_broadcast(flags):
        # Spark pushes this semi join down, dropping ineligible players before deduplication.
        flags = flags.join(broadcast(roster), "player_id", "left_semi")
    return unskewed_join(listed_tracks, flags, PLAYER_PLAY_KEY, "left")


def with_numeric_flags(features: DataFrame) -> DataFrame:
    """Add numeric versions of the two motion flags for use as model inputs."""
    return features.withColumns(
        {
            "in_motion_numeric": flag_to_double("in_motion_at_ball_snap"),
            "shift_numeric": flag_to_double("shift_since_lineset"),
        }
    )


def labeled_examples(season: Season) -> DataFrame:
    """Return the feature table with outcomes and a 0/1 ``label``. Unknown outcomes get 0."""
    return with_label(season, presnap_features(season, *OUTCOME_FLAGS))


def examples_by_frame(season: Season) -> DataFrame:
    """Return each labelled example as of each of its pre-snap frames, with ``frames_to_snap``."""
    partials = running_partials(
        eligible_presnap_frames(season),
        "snap_frame",
        "roster_position",
        describe=lambda tracks: join_play_context(season, tracks, *OUTCOME_FLAGS),
    )
    with_snap_offset = partials.withColumn(
        "frames_to_snap", col("snap_frame") - col("frame_id")
    )
    return with_label(season, finalize_partials(with_snap_offset))


def with_label(season: Season, features: DataFrame) -> DataFrame:
    """Add ``got_ball``, the numeric flags and ``label`` to feature rows that include outcomes."""
    with_outcome = features.withColumn("got_ball", is_true(season.rules.got_ball))
    return with_numeric_flags(with_outcome).withColumn(
        "label", flag_to_double("got_ball")
    )


def has_complete_measures() -> Column:
    """Return a predicate that is true when all measures are non-null, as the model requires."""
    return reduce(operator.and_, (col(name).isNotNull() for name in MEASURES))


def scorable_features(season: Season) -> DataFrame:
    """Return the complete feature rows, ready for scoring. Outcomes are not required."""
    return with_numeric_flags(presnap_features(season).filter(has_complete_measures()))


def filter_complete_examples(examples: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the examples for reuse and return the complete rows and the number dropped."""
    materialized = materialize(examples)
    dropped_count = materialized.filter(~has_complete_measures()).count()
    logger.info("Set aside %d examples with a null measure.", dropped_count)
    return materialized.filter(has_complete_measures()), dropped_count


def complete_examples(season: Season) -> DataFrame:
    """Return the season's labelled examples with no null measures, materialized for reuse."""
    return filter_complete_examples(labeled_examples(season))[0]


def complete_examples_by_week(season: Season) -> DataFrame:
    """Like :func:`complete_examples`, with the ``week_no`` of each example's game."""
    return filter_complete_examples(with_week(season, labeled_examples(season)))[0]


def with_week(season: Season, features: DataFrame) -> DataFrame:
    """Add the ``week_no`` of each feature row's game; null for an unknown game."""
    return lookup_join(
        features, season.weeks(), ["game_id"], key_source=season.table("plays")
    )


def got_ball_outcomes(season: Season) -> DataFrame:
    """Return dated outcomes for all charted players. ``got_ball`` stays null where unknown."""
    outcomes = with_play_dates(season, season.player_plays(*OUTCOME_FLAGS))
    return outcomes.select(
        *TRACK_KEY, *OUTCOME_FLAGS, season.rules.got_ball.alias("got_ball")
    )
