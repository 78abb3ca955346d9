"""Tests for features and labels of handcrafted plays against manually computed values."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from snapsight import Rules, Season
from snapsight.columns import MEASURES
from snapsight.operators.examples import (
    labeled_examples,
    presnap_features,
    filter_complete_examples,
)
from snapsight.operators.frames import snap_frames, tag_presnap_frames
from snapsight.operators.headings import circular_statistics
from snapsight.operators.tracks import final_positions, movement_summary
from snapsight.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, rows_by, values
from tests.samples import HANDCRAFTED_TABLES, frame, make_season, snap


@pytest.fixture(scope="module")
def season(spark):
    return make_season(spark, **HANDCRAFTED_TABLES)


def test_measures_and_labels(season):
    assert values(
        labeled_examples(season), "play_id", "player_id", *MEASURES, "label"
    ) == [
        (10, 1, 45, 25, 0, 0, 0, 0, 0, 90, 0, 0),
        (10, 2, 44, 26, 2, 3, 1, 1.5, 0.75, 180, 340, 1),
        (10, 3, 49, 12, 3, 4, 1.5, 2, 0.75, 54.875, 90.75, 0),
        (10, 4, 47, 25, 0, 0, 0, 0, 0, None, None, 0),
        (10, 5, 48.5, 30, 0, 0, 0, 0, 0, 90, 0, 0),
        (10, 6, 48, 20, 0, 0, 0, 0, 0, 90, 0, 0),
        (20, 3, 30, 40, 1, 1, 1, 1, 0.25, 180, 0, 1),
        (50, 2, 71, 20, 2, 2, 1, 1, 0.5, 90, 0, 1),
    ]


def test_missing_flags_stay_null_but_count_as_zero(season):
    row_without_flags = rows_by(labeled_examples(season), "play_id", "player_id")[10, 6]
    assert (
        row_without_flags.in_motion_at_ball_snap,
        row_without_flags.had_rush_attempt,
    ) == (None, None)
    assert (row_without_flags.in_motion_numeric, row_without_flags.got_ball) == (
        0.0,
        False,
    )


def test_incomplete_examples_are_dropped_and_counted(season):
    complete_df, dropped_count = filter_complete_examples(labeled_examples(season))
    assert (complete_df.count(), dropped_count) == (7, 1)


def test_snap_frames_use_first_snap_event_and_its_date(season):
    assert values(snap_frames(season), "play_id", "play_date", "snap_frame") == [
        (10, date(2024, 9, 8), 3),
        (20, date(2024, 9, 8), 2),
        (50, date(2024, 9, 9), 3),
        (60, date(2024, 9, 8), 2),
    ]


def test_tagging_keeps_every_row(season):
    counts_df = tag_presnap_frames(season).groupBy("frame_type").count()
    assert values(counts_df) == [(None, 8), ("before_snap", 17)]


def test_snap_with_null_timestamp_tags_no_frames(spark):
    tracking = [
        frame(1, 1, 1, frame_time=None),
        frame(1, 1, 1),
        snap(1, 5, frame_time=None),
    ]
    tagged_df = tag_presnap_frames(make_season(spark, tracking=tracking))
    assert values(tagged_df, "frame_type") == [(None,)] * 3


def test_final_position_takes_both_coordinates_from_latest_correction(spark):
    tracking = [
        *(
            frame(1, 1, 2, 9, 9),
            frame(1, 1, 2, 1, None, file_week=2),
            frame(1, 1, 1, file_week=3),
        ),
        *(frame(1, 2, 2, None, 9), frame(1, 2, 2, 3, 1), frame(1, 2, 2, 3, 2)),
        snap(1, 3),
    ]
    positions_df = final_positions(make_season(spark, tracking=tracking))
    assert values(positions_df, "player_id", "final_x", "final_y") == [
        (1, 1, None),
        (2, 3, 2),
    ]


def test_play_rows_are_deduplicated_but_frames_are_not(spark, season):
    duplicated_tables = {
        name: HANDCRAFTED_TABLES[name] * 2 for name in ("plays", "player_play")
    }
    assert_same_rows(
        labeled_examples(
            make_season(spark, **{**HANDCRAFTED_TABLES, **duplicated_tables})
        ),
        labeled_examples(season),
    )
    duplicate_frame_season = make_season(
        spark, tracking=[frame(1, 1, 1, dis=0.5)] * 2 + [snap(1, 2)]
    )
    assert values(
        movement_summary(duplicate_frame_season), "frames", "total_distance"
    ) == [(2, 1.0)]


def test_rules_configure_snap_events_positions_and_outcomes(season):
    rules = Rules(
        snap_events=("ball_snap",),
        eligible_positions=("RB", "CB"),
        outcome_flags=("was_targeted_receiver",),
    )
    examples_df = labeled_examples(Season(season.table, rules))
    assert values(examples_df, "play_id", "player_id", "final_x", "label") == [
        (10, 2, 46, 0),
        (10, 8, 55, 0),
        (50, 2, 71, 0),
    ]


def test_features_use_only_presnap_frames_and_ignore_row_order(spark, tiny_dir):
    season = Season.from_parquet(spark, tiny_dir)
    is_not_presnap = col("frame_type").isNull()
    outlier_cols = {
        name: when(is_not_presnap, 1e6).otherwise(col(name))
        for name in "x y s a dis dir".split()
    }
    perturbed_df = (
        tag_presnap_frames(season).withColumns(outlier_cols).repartition(7, "frame_id")
    )
    other_tables = {
        name: season.table(name) for name in ("plays", "player_play", "players")
    }
    assert_same_rows(
        presnap_features(Season.from_tables(tracking=perturbed_df, **other_tables)),
        presnap_features(season),
    )


def test_heading_statistics_handle_angle_wraparound(spark):
    headings = {
        "across north": [350, 10],
        "single": [45, None],
        "opposed": [90, 270],
        "wound up": [-10, 730, 360],
        "almost north": [359.99999],
        "all around": [step / 100 for step in range(36_000) if step != 9_002],
    }
    records = [
        {"name": name, "dir": angle}
        for name, angles in headings.items()
        for angle in angles
    ]
    headings_df = create_small_dataframe(
        spark, records + [{"name": "no heading"}], "name string, dir double"
    )
    stats = rows_by(circular_statistics(headings_df, ["name"], "dir"), "name")
    assert {
        name: (row.circular_mean, row.heading_span) for name, row in stats.items()
    } == {
        "across north": (0, 20),
        "single": (45, 0),
        "opposed": (None, 180),
        "wound up": (0, 20),
        "almost north": (0, 0),
        "all around": (270.02, 359.98),
    }
    assert (stats["single"].headings, stats["single"].steadiness) == (
        1,
        pytest.approx(1),
    )
    assert stats["opposed"].steadiness == 0
