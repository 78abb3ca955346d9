"""Jobs that transform tracking data into labelled feature rows."""

from pyspark.sql import DataFrame, SparkSession

from snapsight.columns import DATED_PLAY_KEY, PLAY_CATEGORIES, PLAY_KEY, TRACK_KEY
from snapsight.operators import defenders, examples, frames, headings, tracks
from snapsight.sources.season import Season

PREVIEW_ROWS = 10


def play_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play in the plays table with every date on which it was tracked."""
    season = Season.from_parquet(spark, data_dir)
    dated_plays = frames.with_play_dates(season, season.plays(*PLAY_CATEGORIES))
    return dated_plays.select(*DATED_PLAY_KEY, *PLAY_CATEGORIES)


def snap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame of each play's first snap event."""
    return frames.snap_frames(Season.from_parquet(spark, data_dir))


def tag_presnap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracking rows, tagging those before the play's first snap as ``before_snap``."""
    tagged = frames.tag_presnap_frames(Season.from_parquet(spark, data_dir))
    return tagged.select(
        *TRACK_KEY,
        "frame_id",
        "club",
        "x",
        "y",
        "event_name",
        "file_week",
        "frame_type"
    )


def offense_presnap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible players' pre-snap frames, with position, play context and motion flags."""
    return frames.offense_presnap_frames(Season.from_parquet(spark, data_dir))


def frames_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and pre-snap frames per eligible position, as a sanity check on the filters."""
    return frames.frames_per_position(Season.from_parquet(spark, data_dir))


def final_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last pre-snap position of every tracked player, including linemen and defenders."""
    return tracks.final_positions(Season.from_parquet(spark, data_dir))


def movement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pre-snap speed, acceleration, distance and heading for every tracked player."""
    return tracks.movement_summary(Season.from_parquet(spark, data_dir))


def circular_heading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the circular mean and range of each eligible player's heading."""
    season = Season.from_parquet(spark, data_dir)
    heading_stats = headings.circular_statistics(
        frames.eligible_presnap_frames(season), TRACK_KEY, "dir"
    )
    return heading_stats.join(season.plays(), list(PLAY_KEY))


def presnap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute final pre-snap position and movement features per eligible player and play."""
    return examples.presnap_features(Season.from_parquet(spark, data_dir))


def nearest_defender_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each eligible player's nearest-defender distance and number of defender changes."""
    season = Season.from_parquet(spark, data_dir)
    return defenders.defender_features(defenders.nearest_defenders(season))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten feature rows, ordered by key."""
    return presnap_features(spark, data_dir).orderBy(*TRACK_KEY).limit(PREVIEW_ROWS)


def got_ball_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all player-play outcomes with play dates, leaving unknown outcomes null, not false."""
    return examples.got_ball_outcomes(Season.from_parquet(spark, data_dir))


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row with whether the player was the pass target or had a rush attempt."""
    return examples.labeled_examples(Season.from_parquet(spark, data_dir))
