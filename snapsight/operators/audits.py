"""Data quality audits that explain which rows the feature job would drop, duplicate or miss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    size,
    when,
    xxhash64,
)

from snapsight.columns import (
    FRAME_KEY,
    MEASURES,
    OUTCOME_FLAGS,
    PLAY_KEY,
    PLAYER_PLAY_KEY,
    TRACK_KEY,
)
from snapsight.operators.examples import has_complete_measures
from snapsight.operators.frames import DimensionJoin, precedes_snap, with_snap
from snapsight.operators.joins import lookup_join, union_all
from snapsight.operators.tracks import eligible_tracks
from snapsight.sources.season import Season

# The expected unique key of each table.
UNIQUE_KEYS = {
    "tracking": FRAME_KEY,
    "plays": PLAY_KEY,
    "player_play": PLAYER_PLAY_KEY,
    "players": ("player_id",),
}


def count_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate keys and how many have conflicting values.

    Non-key columns are shuffled as a single 64-bit fingerprint. Spark's hash skips nulls, so the
    fingerprint also includes a null indicator for each column.
    """
    value_cols = [F.col(name) for name in df.columns if name not in keys]
    fingerprint = xxhash64(lit(0), *value_cols, *(col.isNull() for col in value_cols))
    key_stats = (
        df.select(*keys, fingerprint.alias("fingerprint"))
        .groupBy(*keys)
        .agg(
            count("*").alias("rows"),
            (F.min("fingerprint") != F.max("fingerprint")).alias("conflicts"),
        )
    )
    return key_stats.agg(
        F.sum("rows").alias("row_count"),
        count("*").alias("key_count"),
        count_if(F.col("rows") > 1).alias("repeated_keys"),
        count_if("conflicts").alias("conflicting_keys"),
        F.max("rows").alias("max_rows_per_key"),
    ).fillna(0)


def repeated_key_audit(season: Season) -> DataFrame:
    """Run :func:`count_duplicate_keys` on each table.

    ``file_week`` is ignored, so a row redelivered in a later file is a duplicate but not a conflict.
    """
    return union_all(
        count_duplicate_keys(season.table(name).drop("file_week"), keys).select(
            lit(name).alias("table_name"), "*"
        )
        for name, keys in UNIQUE_KEYS.items()
    )


def dropped_frame_audit(season: Season) -> DataFrame:
    """Count each weekly file's rows by the first reason they are excluded from the features."""
    rules = season.rules
    plays_join = DimensionJoin(
        season.plays().withColumn("is_listed", lit(True)), PLAY_KEY, "left"
    )
    roster_join = DimensionJoin(
        season.roster().withColumn("is_on_roster", lit(True)), ["player_id"], "left"
    )
    outcome = (
        when(isnull("play_date"), "no_time")
        .when(isnull("is_listed"), "unknown_play")
        .when(rules.is_ball, "ball")
        .when(isnull("club"), "no_club")
        .when(isnull("player_id"), "no_player_id")
        .when(isnull("is_on_roster"), "not_on_roster")
        .when(isnull("roster_position") | ~rules.is_eligible, "other_position")
        .when(precedes_snap().isNull(), "no_snap")
        .when(~precedes_snap(), "from_snap_on")
        .otherwise("used")
    )
    return (
        with_snap(season, season.frames(), plays_join, roster_join)
        .groupBy("file_week", outcome.alias("outcome"))
        .agg(count("*").alias("row_count"))
    )


def play_coverage_audit(season: Season) -> DataFrame:
    """Return one row per play found in any source, with its coverage in each source."""
    rules = season.rules
    track_stats = (
        season.frames()
        .groupBy(*TRACK_KEY, "file_week")
        .agg(
            count("*").alias("rows"),
            bool_or(rules.is_snap).alias("has_snap"),
            bool_or(rules.is_ball).alias("has_ball"),
        )
    )
    tracked_plays = (
        lookup_join(
            track_stats, season.weeks(), ["game_id"], key_source=season.frames()
        )
        .groupBy(*PLAY_KEY)
        .agg(
            F.sum("rows").alias("tracking_rows"),
            count_distinct("player_id").alias("tracked_players"),
            count_distinct("play_date").alias("date_count"),
            F.sum(when(F.col("file_week") > F.col("week_no"), F.col("rows"))).alias(
                "late_rows"
            ),
            bool_or("has_snap").alias("has_snap"),
            bool_or("has_ball").alias("has_ball"),
        )
    )
    listed_plays = season.plays().withColumn("in_plays", lit(True))
    charted_plays = (
        season.player_plays()
        .groupBy(*PLAY_KEY)
        .agg(count("*").alias("charted_players"))
    )
    games = season.weeks().select("game_id", lit(True).alias("in_games"))
    all_plays = tracked_plays.join(listed_plays, list(PLAY_KEY), "full").join(
        charted_plays, list(PLAY_KEY), "full"
    )
    return (
        lookup_join(
            all_plays, games, ["game_id"], key_source=season.table("player_play")
        )
        .select(
            *PLAY_KEY,
            "in_plays",
            "in_games",
            "charted_players",
            *tracked_plays.columns[2:],
        )
        .fillna(0)
        .fillna(False)
    )


def missing_feature_audit(examples: DataFrame) -> DataFrame:
    """Return the incomplete examples with the names of their null measures."""
    null_measures = array_compact(
        array(*(when(isnull(name), name) for name in MEASURES))
    )
    return examples.filter(~has_complete_measures()).select(
        *TRACK_KEY,
        "roster_position",
        "label",
        array_join(null_measures, ",").alias("missing_features"),
        size(null_measures).alias("missing_count"),
    )


def lost_label_audit(season: Season) -> DataFrame:
    """Count listed plays by number of ball recipients and how many of those have a feature row."""
    recipients = season.player_plays(*OUTCOME_FLAGS).filter(season.rules.got_ball)
    feature_keys = eligible_tracks(season).select(
        *PLAYER_PLAY_KEY, lit(True).alias("has_features")
    )
    recipient_counts = (
        recipients.join(feature_keys.distinct(), list(PLAYER_PLAY_KEY), "left")
        .groupBy(*PLAY_KEY)
        .agg(
            count("*").alias("recipients"),
            count("has_features").alias("labeled_recipients"),
        )
    )
    return (
        season.plays()
        .join(recipient_counts, list(PLAY_KEY), "left")
        .fillna(0)
        .groupBy("recipients", "labeled_recipients")
        .agg(count("*").alias("play_count"))
    )
