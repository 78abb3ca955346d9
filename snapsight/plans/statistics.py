"""Jobs that profile the data before model training."""

from pyspark.sql import DataFrame, SparkSession

from snapsight.operators import drift, profiles
from snapsight.operators.examples import (
    complete_examples_by_week,
    has_complete_measures,
)
from snapsight.plans.features import labeled_examples
from snapsight.sources.season import Season, read_table


def got_ball_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ball recipient rates by position, formation and alignment, with subtotals."""
    return profiles.got_ball_rates(labeled_examples(spark, data_dir))


def motion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ball recipient rates for players with and without pre-snap motion or a shift."""
    return profiles.motion_effect(labeled_examples(spark, data_dir))


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by univariate AUC for separating ball recipients from other players."""
    return profiles.feature_auc_ranking(labeled_examples(spark, data_dir))


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute edges of 128 quantile bins per measure, matching the forest's split resolution."""
    return profiles.feature_bin_edges(
        labeled_examples(spark, data_dir).filter(has_complete_measures())
    )


def speed_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed quantiles per position, separately for pre-snap and other frames."""
    return profiles.speed_quantiles_by_position(Season.from_parquet(spark, data_dir))


def weekly_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct play, player and track counts for each weekly file and the full season."""
    return profiles.weekly_distinct_counts(read_table(spark, data_dir, "tracking"))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly feature drift against weeks 1-7 to indicate when to retrain."""
    examples = complete_examples_by_week(Season.from_parquet(spark, data_dir))
    return drift.weekly_feature_drift(examples)
