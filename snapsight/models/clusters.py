"""K-means clustering of formations and pre-snap motion paths."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    element_at,
    lit,
    mode,
    row_number,
    try_divide,
)

from snapsight.columns import DATED_PLAY_KEY, OUTCOME_FLAGS, PLAYER_PLAY_KEY, TRACK_KEY
from snapsight.functions.splits import SEED
from snapsight.functions.vectors import euclidean_distance
from snapsight.models.layout import repartition_deterministically
from snapsight.models.scaling import standardize_features
from snapsight.operators.formation import formation_summary
from snapsight.operators.paths import WAYPOINTS, motion_paths
from snapsight.sources.season import Season
from snapsight.workspace import materialize

_FORMATION_MEASURES = (
    "num_wr_left",
    "num_wr_right",
    "rb_avg_depth",
    "offense_horizontal_spread",
)


def cluster_points(
    df: DataFrame,
    key_cols: Sequence[str],
    features: Column,
    k: int,
    *,
    standardize: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Cluster rows on the ``features`` array into at most ``k`` clusters.

    Adds ``cluster_no``, ``cluster_size`` and the ``distance`` to the centroid. ``key_cols`` must
    uniquely identify a row; they make the result independent of the input's partitioning.
    """
    points_df = materialize(df.withColumn("point", features.cast("array<double>")))
    num_rows = points_df.count()
    if num_rows == 0:
        dtypes = {"cluster_no": "int", "cluster_size": "long", "distance": "double"}
        return points_df.drop("point").withColumns(
            {n: lit(None).cast(t) for n, t in dtypes.items()}
        )

    if standardize:
        points_df = points_df.withColumn(
            "point", standardize_features(points_df, col("point"))
        )
    repartitioned_df = repartition_deterministically(points_df, num_rows, key_cols)
    vectors_df = materialize(
        repartitioned_df.withColumn("features", array_to_vector("point"))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=k, seed=seed, maxIter=100, solver="row", predictionCol="cluster_no"
    )
    clustered_df = k_means.fit(vectors_df).transform(vectors_df)

    centroids_df = clustered_df.groupBy("cluster_no").agg(
        count("*").alias("cluster_size"),
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
    )
    return clustered_df.join(broadcast(centroids_df), "cluster_no").select(
        *df.columns,
        "cluster_no",
        "cluster_size",
        euclidean_distance("point", "centre").alias("distance"),
    )


def formation_clusters(season: Season, k: int = 6) -> DataFrame:
    """Cluster dated plays by player alignment, regardless of their charted formation.

    The features are the receiver count on each side, the backs' distance from the ball and the
    width of the offence, each standardised. Plays with no back or no ball position are excluded.
    """
    formations_df = formation_summary(season, _FORMATION_MEASURES).dropna(
        subset=_FORMATION_MEASURES
    )
    features = array(*(F.abs(name) for name in _FORMATION_MEASURES))
    clustered_df = cluster_points(
        formations_df, DATED_PLAY_KEY, features, k, standardize=True
    )
    return clustered_df.select(
        *DATED_PLAY_KEY, "cluster_no", "cluster_size", "distance"
    )


def motion_path_clusters(season: Season, k: int = 6) -> DataFrame:
    """Return one row per pre-snap motion cluster, with its mean path and ``got_ball`` rate.

    Paths come from :func:`~snapsight.operators.paths.motion_paths` and are compared in yards.
    Clusters are numbered from 0 by descending size. ``lift`` is a cluster's rate divided by that of
    all players in motion. ``outward_travel`` is the mean displacement toward the near sideline,
    ``crossing_share`` is the fraction of paths that end on the other side of the ball, and
    ``mean_distance`` is the mean distance to the cluster's mean path.
    """
    outcomes_df = season.player_plays(*OUTCOME_FLAGS)
    paths_df = motion_paths(season).join(outcomes_df, list(PLAYER_PLAY_KEY))
    clustered_df = cluster_points(
        paths_df, TRACK_KEY, concat("forward_path", "outward_path"), k
    )

    def mean_path(name: str) -> Column:
        return array(*(avg(col(name)[step]) for step in range(WAYPOINTS))).alias(name)

    start = element_at("outward_path", 1)
    end = element_at("outward_path", -1)
    cluster_stats_df = clustered_df.groupBy("cluster_no").agg(
        count("*").alias("paths"),
        count_if(season.rules.got_ball).alias("got_ball"),
        mode("roster_position", deterministic=True).alias("usual_position"),
        avg(end - start).alias("outward_travel"),
        avg((end < 0).cast("double")).alias("crossing_share"),
        avg("distance").alias("mean_distance"),
        mean_path("forward_path"),
        mean_path("outward_path"),
    )
    # An unpartitioned window is safe here because there is only one row per cluster.
    global_window = Window.partitionBy()
    rate = col("got_ball") / col("paths")
    overall_rate = F.sum("got_ball").over(global_window) / F.sum("paths").over(
        global_window
    )
    size_rank = row_number().over(global_window.orderBy(desc("paths"), "cluster_no"))
    return cluster_stats_df.select(
        (size_rank - 1).alias("cluster_no"),
        "paths",
        "got_ball",
        rate.alias("got_ball_rate"),
        try_divide(rate, overall_rate).alias("lift"),
        "usual_position",
        "outward_travel",
        "crossing_share",
        "mean_distance",
        "forward_path",
        "outward_path",
    )
