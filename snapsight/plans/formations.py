"""Jobs that analyze offensive formations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapsight.models import clusters
from snapsight.operators import formation
from snapsight.sources.season import Season
from snapsight.workspace import materialize


def ball_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one pre-snap ball position per play, used as the origin for formation coordinates."""
    return formation.ball_position(Season.from_parquet(spark, data_dir))


def ball_relative_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible player's last pre-snap position as an offset from the ball."""
    return formation.ball_relative_positions(Season.from_parquet(spark, data_dir))


def mirrored_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offsets from the ball, normalized to a common play direction."""
    return formation.mirrored_alignment(Season.from_parquet(spark, data_dir))


def formation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each play's receivers per side, RB depth, motion, spread, distance and TE offset."""
    return formation.formation_summary(Season.from_parquet(spark, data_dir))


def formation_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate formation metrics by charted formation and receiver alignment."""
    return formation.formation_profiles(formation_summary(spark, data_dir))


def two_tight_end_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plays with exactly two pre-snap tight ends, with the count of such plays on each row."""
    season = Season.from_parquet(spark, data_dir)
    plays = materialize(formation.plays_with_position_count(season, "TE", players=2))
    play_count = lit(plays.count()).cast("long")
    return plays.withColumnRenamed("players", "num_tes").withColumn(
        "two_te_count", play_count
    )


def personnel_groupings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each club's plays by personnel grouping (backs, tight ends and wide receivers)."""
    return formation.personnel_groupings(Season.from_parquet(spark, data_dir))


def formation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group formations into six clusters using tracked positions rather than charted labels."""
    return clusters.formation_clusters(Season.from_parquet(spark, data_dir))


def motion_path_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pre-snap motion paths and report each cluster's mean path and ball recipient rate."""
    return clusters.motion_path_clusters(Season.from_parquet(spark, data_dir))
