"""Jobs that encode, split and weight the examples for a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapsight.columns import CATEGORIES, PLAY_CATEGORIES, PLAY_KEY, TRACK_KEY
from snapsight.functions.flags import is_true
from snapsight.functions.splits import in_training_weeks, assign_split
from snapsight.models import balance, encoding
from snapsight.operators.examples import complete_examples, labeled_examples, with_week
from snapsight.operators.tracks import eligible_tracks
from snapsight.sources.season import Season
from snapsight.workspace import materialize


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index formations, alignments and positions by descending frequency, with null indexed last."""
    season = Season.from_parquet(spark, data_dir)
    return encoding.category_index(eligible_tracks(season, *PLAY_CATEGORIES))


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categories of all feature rows, using training-week vocabularies."""
    season = Season.from_parquet(spark, data_dir)
    tracks = with_week(season, eligible_tracks(season, *PLAY_CATEGORIES))
    is_training = is_true(in_training_weeks()).alias("is_training")
    categories = materialize(tracks.select(*TRACK_KEY, *CATEGORIES, is_training))
    encoder = encoding.FeatureEncoding.learn(categories.filter(col("is_training")))
    return encoder.with_indexes(categories).select(
        *TRACK_KEY,
        "is_training",
        encoder.block("offense_formation").alias("formation_vec"),
        encoder.block("receiver_alignment").alias("alignment_vec"),
        encoder.block("roster_position").alias("position_vec"),
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a vector of 11 numeric and 3 one-hot encoded features for each complete example."""
    examples = complete_examples(Season.from_parquet(spark, data_dir))
    encoder = encoding.FeatureEncoding.learn(examples)
    return encoder.with_indexes(examples).select(
        *TRACK_KEY, encoder.array.alias("features"), "label"
    )


def row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labeled examples by row into about 80% ``train`` and 20% ``test``."""
    return _split_examples(spark, data_dir, TRACK_KEY)


def play_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the examples 80/20 by play to prevent train/test leakage between teammates."""
    return _split_examples(spark, data_dir, PLAY_KEY)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of positive and negative examples."""
    return balance.class_balance(labeled_examples(Season.from_parquet(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each complete example so that both classes have the same total weight."""
    examples = complete_examples(Season.from_parquet(spark, data_dir))
    return balance.with_class_weight(examples).select(
        *TRACK_KEY, "label", "class_weight"
    )


def _split_examples(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    examples = labeled_examples(Season.from_parquet(spark, data_dir))
    return examples.select(*TRACK_KEY, "label", assign_split(keys).alias("split"))
