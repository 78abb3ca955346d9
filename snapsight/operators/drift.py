"""Feature drift between a model's training data and later weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from snapsight.columns import CATEGORIES, COMPARISON_DECIMALS, NUMERIC_FEATURES
from snapsight.functions.splits import in_training_weeks
from snapsight.operators.ordered import running_totals


def weekly_feature_drift(examples: DataFrame) -> DataFrame:
    """Compute the exact, unbinned drift of each feature in each later week against training.

    ``drift`` is the Kolmogorov-Smirnov distance for numeric features and the total variation
    distance for categorical ones, both from 0 to 1. ``unseen_rows`` counts rows outside the training
    range or with a category absent from training. ``examples`` should be materialized first. The
    result is empty if there are no training rows.
    """
    week_rows = (
        examples.filter(~in_training_weeks()).select("week_no").distinct().collect()
    )
    later_weeks = lit([week_no for (week_no,) in week_rows]).cast("array<int>")
    is_training = col("is_training")
    comparison_weeks = when(is_training, later_weeks).otherwise(array("week_no"))
    value_counts = (
        examples.dropna(subset="week_no")
        .select(
            "week_no",
            inline(array(*map(_feature_value_struct, NUMERIC_FEATURES + CATEGORIES))),
        )
        .withColumn("is_training", in_training_weeks())
        .withColumn("week_no", explode(comparison_weeks))
        .groupBy("week_no", "feature", "number", "category")
        .agg(count_if(is_training).alias("train"), count_if(~is_training).alias("week"))
    )
    group_cols = ["week_no", "feature"]
    order_cols = ["number", "category"]
    cumulative_counts = running_totals(
        value_counts, group_cols, order_cols, ["train", "week"]
    )

    train_count, train_before, train_total = map(
        col, ("train", "train_before", "train_total")
    )
    week_count, week_before, week_total = map(
        col, ("week", "week_before", "week_total")
    )
    cdf_diff = (train_before + train_count) / train_total - (
        week_before + week_count
    ) / week_total
    pmf_diff = train_count / train_total - week_count / week_total
    is_numeric = col("feature").isin(*NUMERIC_FEATURES)
    drift = when(is_numeric, F.max(F.abs(cdf_diff))).otherwise(
        F.sum(F.abs(pmf_diff)) / 2
    )
    is_out_of_range = (train_before == 0) | (train_before == train_total)
    can_be_unseen = when(is_numeric, is_out_of_range).otherwise(isnotnull("category"))
    return (
        cumulative_counts.filter(train_total > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum(train_count).alias("train_rows"),
            F.sum(week_count).alias("week_rows"),
            least(drift, lit(1.0)).alias("drift"),
            F.sum(
                when((train_count == 0) & can_be_unseen, week_count).otherwise(0)
            ).alias("unseen_rows"),
        )
    )


def _feature_value_struct(feature: str) -> Column:
    number = lit(None).cast("double")
    category = lit(None).cast("string")
    if feature in CATEGORIES:
        category = col(feature)
    else:
        number = F.round(feature, COMPARISON_DECIMALS)
    feature_name = lit(feature).alias("feature")
    return struct(feature_name, number.alias("number"), category.alias("category"))
