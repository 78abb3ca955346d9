import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, lit, xxhash64

from snapsight import Season
from snapsight.columns import DATED_PLAY_KEY, TEAM_MEASURES
from snapsight.models.clusters import (
    cluster_points,
    formation_clusters,
    motion_path_clusters,
)
from snapsight.operators import formation
from snapsight.operators.paths import motion_paths, resample_tracks
from tests.helpers import assert_same_rows, rows_by, values
from tests.samples import (
    HANDCRAFTED_TABLES,
    player_play_row,
    frame,
    play,
    roster,
    make_season,
    snap,
)


@pytest.fixture(scope="module")
def season(spark):
    return make_season(spark, **HANDCRAFTED_TABLES)


def test_formation_summary_on_handcrafted_plays(season):
    assert values(formation.formation_summary(season), "play_id", *TEAM_MEASURES) == [
        (10, 1, 0, -6, 2, 18, 1.5, -0.5, -1.75, -1.25),
        (20, 0, 0, None, 0, None, 0.25, None, None, None),
        (50, 0, 0, None, 0, None, 0.5, None, None, None),
    ]


def test_filters_plays_by_position_count(season):
    assert values(formation.plays_with_position_count(season, "TE", 2), "play_id") == [
        (10,)
    ]
    assert values(formation.plays_with_position_count(season, "WR", 1), "play_id") == [
        (20,)
    ]


def test_ball_position_uses_latest_correction_of_earliest_frame(spark):
    tracking = [
        frame(1, None, -(2**63), 9, 9),
        frame(1, 7, -(2**63), 5, None, club="football", file_week=2),
        frame(1, None, 2, 1, 1, file_week=3),
        snap(1, 3),
    ]
    position_df = formation.ball_position(make_season(spark, tracking=tracking))
    assert values(position_df, "ball_frame", "ball_x", "ball_y") == [
        (-(2**63), 5, None)
    ]


def test_mirrored_alignment_normalizes_play_direction(spark):
    tracking = []
    for play_id, direction, x, y in [
        (1, "right", 45, 22),
        (2, "left", 55, 18),
        (3, None, 45, 22),
    ]:
        rows = [
            frame(play_id, None, 1, 50, 20),
            frame(play_id, 1, 1, x, y),
            snap(play_id, 2),
        ]
        tracking += [{**row, "play_direction": direction} for row in rows]
    plays = [play(1), play(2), play(3)]
    mirrored_df = formation.mirrored_alignment(
        make_season(spark, tracking=tracking, plays=plays, players=roster("RB"))
    )
    offsets = values(mirrored_df, "play_id", "forward_offset", "lateral_offset")
    assert offsets == [(1, -5, 2), (2, -5, 2), (3, None, None)]


def test_formation_clusters_are_a_k_means_solution(spark, small_dir):
    season = Season.from_parquet(spark, small_dir)
    feature_cols = [
        "num_wr_left",
        "num_wr_right",
        "rb_avg_depth",
        "offense_horizontal_spread",
    ]
    summary = formation.formation_summary(season).toPandas().dropna(subset=feature_cols)
    actual = (
        formation_clusters(season)
        .toPandas()
        .merge(summary, on=DATED_PLAY_KEY, how="outer")
    )
    assert len(actual) == len(summary) and set(actual.cluster_no) == set(range(6))

    points = actual[feature_cols].abs().to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[actual.cluster_no == i].mean(axis=0) for i in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    np.testing.assert_allclose(
        actual.distance, distances[range(len(actual)), actual.cluster_no]
    )
    assert (
        actual.cluster_size == actual.groupby("cluster_no").distance.transform("size")
    ).all()
    assert np.mean(distances.argmin(axis=1) == actual.cluster_no) >= 0.99
    assert np.mean(actual.distance**2) <= 2.2


def test_clusters_do_not_depend_on_partitioning(spark):
    df = spark.range(3_000)
    point = array(F.hash("id") % 5, xxhash64("id") % 3)
    assert_same_rows(
        cluster_points(df.repartition(5), ["id"], point, 4),
        cluster_points(df.orderBy(desc("id")).coalesce(1), ["id"], point, 4),
    )


@pytest.mark.parametrize(("points", "dimensions"), [(3, 2), (1, 12)])
def test_identical_points_form_one_cluster(spark, points, dimensions):
    point = lit([0.1] * dimensions)
    result_df = cluster_points(spark.range(points), ["id"], point, 6, standardize=True)
    assert (
        values(result_df, "cluster_no", "cluster_size", "distance")
        == [(0, points, 0.0)] * points
    )


def test_empty_season_has_no_clusters(spark):
    assert formation_clusters(make_season(spark)).count() == 0
    assert motion_path_clusters(make_season(spark)).count() == 0


def test_resampling_matches_linear_interpolation(spark, like_large_data):
    rng = np.random.default_rng(5)
    tracks = {
        player: (
            np.sort(rng.choice(5_000, size, replace=False)),
            *rng.random((2, size)),
        )
        for player, size in enumerate([1, 2, 3, 6, 17, 900], start=1)
    }
    tracking = [
        frame(1, player, int(frame_id), x, y)
        for player, track in tracks.items()
        for frame_id, x, y in zip(*track)
    ]
    tracking += tracking[:20] + [frame(1, 2, 9_999, None, 1)]
    paths = rows_by(
        resample_tracks(make_season(spark, tracking=tracking).frames()), "player_id"
    )
    for player, (frame_ids, xs, ys) in tracks.items():
        sample_frames = np.linspace(frame_ids[0], frame_ids[-1], 6)
        np.testing.assert_allclose(
            paths[player].x_path, np.interp(sample_frames, frame_ids, xs)
        )
        np.testing.assert_allclose(
            paths[player].y_path, np.interp(sample_frames, frame_ids, ys)
        )


def test_mirrored_motion_paths_share_a_cluster(spark):
    """Twelve receivers cross behind the ball and get it; eight drift outward and don't."""
    tracking, plays, player_play = [], [], []
    for play_id in range(20):
        is_crossing = play_id < 12
        side, direction = (-1) ** play_id, (-1) ** (play_id // 2)
        rows = [frame(play_id, None, 0, 50, 25), snap(play_id, 6)]
        for step in range(7):
            outward_offset = 10 - 3 * step if is_crossing else 10 + step
            rows.append(
                frame(play_id, 1, step, 50 - 2 * direction, 25 + side * outward_offset)
            )
            rows.append(frame(play_id, 2, step, 45, 25))
        tracking += [
            {**row, "play_direction": "right" if direction > 0 else "left"}
            for row in rows
        ]
        plays.append(play(play_id))
        player_play.append(player_play_row(play_id, 1, True, False, False, is_crossing))
        player_play.append(player_play_row(play_id, 2, False))
    season = make_season(
        spark,
        tracking=tracking,
        plays=plays,
        player_play=player_play,
        players=roster("WR", "RB"),
    )

    assert (
        motion_paths(season).select("forward_path", "outward_path").distinct().count()
        == 2
    )
    crossing, drifting = sorted(motion_path_clusters(season).collect())
    assert (crossing.cluster_no, crossing.paths, crossing.got_ball_rate) == (0, 12, 1.0)
    assert (drifting.cluster_no, drifting.paths, drifting.got_ball_rate) == (1, 8, 0.0)
    assert crossing.lift == pytest.approx(20 / 12)
    assert (crossing.outward_travel, crossing.crossing_share) == (-15, 1)
    assert (drifting.outward_travel, drifting.crossing_share) == (5, 0)
    assert crossing.forward_path == pytest.approx([-2] * 6)
    assert crossing.outward_path == pytest.approx([10, 7, 4, 1, -2, -5])
