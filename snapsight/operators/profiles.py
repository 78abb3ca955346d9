"""Descriptive statistics for the tracking data and the labelled examples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from snapsight.columns import (
    COMPARISON_DECIMALS,
    MEASURES,
    PLAY_CATEGORIES,
    PLAY_KEY,
    PLAYER_PLAY_KEY,
)
from snapsight.functions.arithmetic import sum_or_zero
from snapsight.functions.flags import is_true
from snapsight.operators.frames import (
    BEFORE_SNAP,
    DimensionJoin,
    precedes_snap,
    with_snap,
)
from snapsight.operators.metrics import curve_areas
from snapsight.sources.literals import create_small_dataframe
from snapsight.sources.season import Season
from snapsight.workspace import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct counts are exact up to 2**14, and beyond that have a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14

# Each input partition builds its own sketches. The first merge uses this many shards per week.
SKETCH_SHARDS = 256


def got_ball_rates(examples: DataFrame) -> DataFrame:
    """Compute the positive rate overall and rolled up by position, formation and alignment.

    ``detail`` is the number of grouping columns, which distinguishes subtotals from null categories.
    """
    rollup_cols = ("roster_position", *PLAY_CATEGORIES)
    rollup_depth = len(rollup_cols) - bit_count(grouping_id())
    rates = examples.rollup(*rollup_cols).agg(
        rollup_depth.alias("detail"), *_label_rate_aggregates()
    )
    return rates.select(
        "detail", *rollup_cols, "examples", "positives", "got_ball_rate"
    )


def motion_effect(examples: DataFrame) -> DataFrame:
    """Compute the positive rate by position, motion and shift, with ``lift`` over the position's rate."""
    group_stats = examples.groupBy(
        "roster_position",
        is_true("in_motion_at_ball_snap").alias("in_motion"),
        is_true("shift_since_lineset").alias("shifted"),
    ).agg(*_label_rate_aggregates(), avg("total_distance").alias("mean_total_distance"))
    position_window = Window.partitionBy("roster_position")
    position_rate = F.sum("positives").over(position_window) / F.sum("examples").over(
        position_window
    )
    lift = try_divide("got_ball_rate", position_rate).alias("lift")
    return group_stats.select(*group_stats.columns[:-1], lift, "mean_total_distance")


def feature_auc_ranking(
    examples: DataFrame, feature_cols: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature over its non-null values.

    ``separation`` is ``max(AUC, 1 - AUC)``, so it is independent of the direction of the effect.
    """
    feature_values = examples.unpivot("label", list(feature_cols), "feature", "value")
    feature_values = feature_values.withColumn(
        "value", F.round("value", COMPARISON_DECIMALS)
    )
    names_df = create_small_dataframe(
        examples.sparkSession, [{"feature": f} for f in feature_cols], "feature string"
    )
    return names_df.join(
        curve_areas(feature_values, "value", ["feature"]), "feature", "left"
    ).select(
        "feature",
        zeroifnull("positives").alias("positives"),
        zeroifnull("negatives").alias("negatives"),
        "roc_auc",
        greatest("roc_auc", 1 - col("roc_auc")).alias("separation"),
    )


def feature_bin_edges(
    examples: DataFrame, feature_cols: Sequence[str] = MEASURES, num_bins: int = 128
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for all features in one pass."""
    quantiles = lit([edge_no / num_bins for edge_no in range(1, num_bins)])
    edges_df = examples.agg(
        count("*").alias("n"),
        *(
            percentile_approx(name, quantiles, QUANTILE_ACCURACY).alias(name)
            for name in feature_cols
        ),
    )
    return (
        edges_df.unpivot("n", list(feature_cols), "feature", "edges")
        .select("feature", posexplode("edges").alias("place", "edge"), "n")
        .select("feature", (col("place") + 1).alias("edge_no"), "edge", "n")
    )


def speed_quantiles_by_position(season: Season) -> DataFrame:
    """Compute p50, p90, p99 and maximum speed by position and phase (pre-snap or other)."""
    frames_with_speed = season.frames().filter(col("s").isNotNull())
    frames = with_snap(
        season, frames_with_speed, DimensionJoin(season.roster(), ["player_id"])
    )
    phase = when(precedes_snap(), BEFORE_SNAP).otherwise("other")
    quantiles = percentile_approx("s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return frames.groupBy("roster_position", phase.alias("phase")).agg(
        count("*").alias("frames"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        F.max("s").alias("max_speed"),
    )


def weekly_distinct_counts(tracking: DataFrame) -> DataFrame:
    """Estimate distinct plays, players and tracks per weekly file and overall (null week).

    The rows are sketched once; the total is the union of the weekly sketches. A theta sketch keeps
    the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    has_player = col("player_id").isNotNull()
    sketch_inputs = {
        "approx_plays": xxhash64(*PLAY_KEY),
        "approx_players": col("player_id"),
        "approx_tracks": when(has_player, xxhash64(*PLAYER_PLAY_KEY)),
    }
    shard_id = spark_partition_id() % SKETCH_SHARDS
    shard_sketches = (
        tracking.select("file_week", shard_id.alias("shard"), *PLAYER_PLAY_KEY)
        .withColumns(sketch_inputs)
        .groupBy("file_week", "shard")
        .agg(
            count("*").alias("row_count"),
            *(
                theta_sketch_agg(name, SKETCH_SIZE_LOG2).alias(name)
                for name in sketch_inputs
            ),
        )
    )
    merge_exprs = [
        sum_or_zero("row_count").alias("row_count"),
        *(
            theta_union_agg(name, SKETCH_SIZE_LOG2).alias(name)
            for name in sketch_inputs
        ),
    ]
    weekly_sketches = materialize(shard_sketches.groupBy("file_week").agg(*merge_exprs))
    sketches = weekly_sketches.unionByName(
        weekly_sketches.agg(*merge_exprs), allowMissingColumns=True
    )
    return sketches.withColumns(
        {name: theta_sketch_estimate(name) for name in sketch_inputs}
    )


def _label_rate_aggregates() -> list[Column]:
    positives = count_if(col("label") == 1)
    return [
        count("*").alias("examples"),
        positives.alias("positives"),
        (positives / count("*")).alias("got_ball_rate"),
    ]
