"""Tests for per-frame track calculations, with a chunk size small enough to split every track."""

import pytest
from pyspark.sql.functions import col

from snapsight import Season
from snapsight.columns import MEASURES, TRACK_KEY
from snapsight.functions import kinematics
from snapsight.operators.defenders import defender_features, nearest_defenders
from snapsight.operators.examples import examples_by_frame
from snapsight.operators.frames import eligible_presnap_frames, offense_presnap_frames
from snapsight.operators.tracks import summarize_tracks
from snapsight.plans import features, features_sql
from tests.helpers import assert_same_rows, run_sql, values
from tests.samples import frame, play, roster, make_season, snap


@pytest.fixture(autouse=True)
def short_stretches(monkeypatch):
    monkeypatch.setattr(kinematics, "STRETCH_FRAMES", 3)


def test_defender_features_handle_corrections_ties_and_gaps(spark):
    def make_defender_frame(player_id, frame_id, x, y, **overrides):
        return frame(1, player_id, frame_id, x, y, club="BBB", **overrides)

    tracking = [
        *(frame(1, 1, frame_id) for frame_id in (1, 2, 4, 7)),
        frame(1, 2, 1, x=None),
        # A tie in frame 1, a correction in frame 2, and no opponent in frame 4.
        *(make_defender_frame(9, 1, 3, 4), make_defender_frame(8, 1, 4, 3)),
        *(
            make_defender_frame(8, 2, 1, 0),
            make_defender_frame(8, 2, 9, 0, file_week=2),
            make_defender_frame(9, 2, 0, 1),
        ),
        make_defender_frame(8, 7, 3, 0),
        snap(1, 9),
    ]
    season = make_season(
        spark, tracking=tracking, plays=[play(1)], players=roster("WR", "QB")
    )
    actual = defender_features(nearest_defenders(season)).drop(
        "game_id", "play_id", "play_date"
    )
    assert values(actual) == [(1, 3, 3, 1, 3, 8, 2), (2, 0, None, None, None, None, 0)]


def test_defender_changes_are_counted_across_chunks(spark, messy_dir):
    expected = run_sql(features_sql.NEAREST_DEFENDER_FEATURES, messy_dir)
    assert_same_rows(features.nearest_defender_features(spark, messy_dir), expected)


def test_running_measures_match_cumulative_aggregates(spark, messy_dir):
    season = Season.from_parquet(spark, messy_dir)
    cutoffs_df = offense_presnap_frames(season).select(
        *TRACK_KEY, col("frame_id").alias("now")
    )
    joined_df = eligible_presnap_frames(season).join(
        cutoffs_df.distinct(), list(TRACK_KEY)
    )
    expected = summarize_tracks(
        joined_df.filter("frame_id <= now"), "now", "snap_frame"
    ).withColumns(
        {"frame_id": col("now"), "frames_to_snap": col("snap_frame") - col("now")}
    )
    columns = *TRACK_KEY, "frame_id", "frames_to_snap", *MEASURES
    assert_same_rows(
        examples_by_frame(season).select(*columns), expected.select(*columns)
    )
