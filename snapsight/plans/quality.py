"""Jobs that audit data quality in the input tables and the feature job's output."""

from pyspark.sql import DataFrame, SparkSession

from snapsight.operators import audits
from snapsight.operators.examples import labeled_examples
from snapsight.sources.season import Season


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness, distinguishing exact duplicates from conflicting rows."""
    return audits.repeated_key_audit(Season.from_parquet(spark, data_dir))


def dropped_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracking rows used for features and those dropped, by drop reason."""
    return audits.dropped_frame_audit(Season.from_parquet(spark, data_dir))


def play_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plays that are untracked, unlisted or late, span midnight, or lack snap or ball rows."""
    return audits.play_coverage_audit(Season.from_parquet(spark, data_dir))


def missing_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List examples excluded from the model due to null measures, with their missing features."""
    return audits.missing_feature_audit(
        labeled_examples(Season.from_parquet(spark, data_dir))
    )


def lost_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by number of ball recipients and how many of those have a labeled example."""
    return audits.lost_label_audit(Season.from_parquet(spark, data_dir))
