"""Compare job output on the handcrafted season with manually calculated results."""

import pytest

from snapsight.plans.catalog import JOBS
from tests.helpers import values
from tests.samples import (
    EVENING,
    HANDCRAFTED_TABLES,
    MIDNIGHT,
    player_play_row,
    frame,
    play,
    write_tables,
)

SUNDAY, MONDAY = EVENING.date(), MIDNIGHT.date()

# For each job, the columns to compare and the expected rows in ascending order, nulls first.
EXPECTED = {
    "play_dates": (
        "play_id play_date",
        [
            (10, SUNDAY),
            (20, SUNDAY),
            (30, SUNDAY),
            (40, None),
            (50, SUNDAY),
            (50, MONDAY),
        ],
    ),
    "got_ball_outcomes": (
        "play_id player_id play_date got_ball",
        [
            (10, 1, SUNDAY, False),
            (10, 2, SUNDAY, True),
            (10, 3, SUNDAY, None),
            (10, 4, SUNDAY, False),
            (10, 5, SUNDAY, False),
            (20, 3, SUNDAY, True),
            (40, 3, None, True),
            (50, 2, SUNDAY, True),
            (50, 2, MONDAY, True),
        ],
    ),
    "frames_per_position": (
        "roster_position frames presnap_frames",
        [("QB", 1, 1), ("RB", 6, 3), ("TE", 2, 2), ("WR", 6, 4)],
    ),
    "offense_presnap_frames": (
        "play_id player_id frame_id x roster_position offense_formation in_motion_at_ball_snap",
        [
            (10, 1, 2, 45, "QB", "SHOTGUN", False),
            (10, 2, 1, 43, "RB", "SHOTGUN", True),
            (10, 2, 2, 44, "RB", "SHOTGUN", True),
            (10, 3, 1, 49, "WR", "SHOTGUN", True),
            (10, 3, 2, 49, "WR", "SHOTGUN", True),
            (10, 4, 2, 47, "WR", "SHOTGUN", None),
            (10, 5, 2, 48.5, "TE", "SHOTGUN", False),
            (10, 6, 2, 48, "TE", "SHOTGUN", None),
            (20, 3, 1, 30, "WR", None, False),
            (50, 2, 2, 71, "RB", "I_FORM", False),
        ],
    ),
    "usage_baseline_scores": (
        "player_id play_id earlier_plays earlier_positives score label",
        [
            (1, 10, 0, 0, 0, 0),
            (2, 10, 0, 0, 0, 1),
            (2, 50, 1, 1, 1, 1),
            (3, 10, 0, 0, 0, 0),
            (3, 20, 1, 0, 0, 1),
            (3, 40, 2, 1, 0.5, 1),
            (4, 10, 0, 0, 0, 0),
            (5, 10, 0, 0, 0, 0),
        ],
    ),
    "metrics_by_week_and_formation": (
        "week_no offense_formation n tp fp tn fn precision recall f1",
        [
            (1, None, 1, 0, 0, 0, 1, 0, 0, 0),
            (1, "I_FORM", 1, 1, 0, 0, 0, 1, 1, 1),
            (1, "PISTOL", 1, 1, 0, 0, 0, 1, 1, 1),
            (1, "SHOTGUN", 5, 0, 0, 4, 1, 0, 0, 0),
        ],
    ),
    "got_ball_rates": (
        "detail roster_position offense_formation receiver_alignment examples got_ball_rate",
        [
            (0, None, None, None, 8, 3 / 8),
            (1, "QB", None, None, 1, 0),
            (1, "RB", None, None, 2, 1),
            (1, "TE", None, None, 2, 0),
            (1, "WR", None, None, 3, 1 / 3),
            (2, "QB", "SHOTGUN", None, 1, 0),
            (2, "RB", "I_FORM", None, 1, 1),
            (2, "RB", "SHOTGUN", None, 1, 1),
            (2, "TE", "SHOTGUN", None, 2, 0),
            (2, "WR", None, None, 1, 1),
            (2, "WR", "SHOTGUN", None, 2, 0),
            (3, "QB", "SHOTGUN", "2x2", 1, 0),
            (3, "RB", "I_FORM", "2x1", 1, 1),
            (3, "RB", "SHOTGUN", "2x2", 1, 1),
            (3, "TE", "SHOTGUN", "2x2", 2, 0),
            (3, "WR", None, None, 1, 1),
            (3, "WR", "SHOTGUN", "2x2", 2, 0),
        ],
    ),
    "motion_effect": (
        "roster_position in_motion shifted examples got_ball_rate lift mean_total_distance",
        [
            ("QB", False, False, 1, 0, None, 0),
            ("RB", False, False, 1, 1, 1, 0.5),
            ("RB", True, False, 1, 1, 1, 0.75),
            ("TE", False, False, 2, 0, None, 0),
            ("WR", False, False, 2, 0.5, 1.5, 0.125),
            ("WR", True, True, 1, 0, 0, 0.75),
        ],
    ),
    "feature_auc_ranking": (
        "feature positives negatives roc_auc separation",
        [
            ("change_in_direction", 3, 4, 7 / 12, 7 / 12),
            ("final_x", 3, 5, 5 / 15, 10 / 15),
            ("final_y", 3, 5, 10.5 / 15, 10.5 / 15),
            ("max_acceleration", 3, 5, 0.8, 0.8),
            ("max_speed", 3, 5, 0.8, 0.8),
            ("mean_acceleration", 3, 5, 0.8, 0.8),
            ("mean_direction", 3, 4, 10.5 / 12, 10.5 / 12),
            ("mean_speed", 3, 5, 0.8, 0.8),
            ("total_distance", 3, 5, 12.5 / 15, 12.5 / 15),
        ],
    ),
    "personnel_groupings": (
        "backs tight_ends wide_receivers play_count club_share",
        [(0, 0, 1, 1, 1 / 3), (1, 0, 0, 1, 1 / 3), (1, 2, 2, 1, 1 / 3)],
    ),
    "formation_profiles": (
        "offense_formation play_count motion_share mean_spread mean_rb_distance "
        "median_team_distance",
        [(None, 1, 0, None, None, 0.25), ("I_FORM", 1, 0, None, None, 0.5)]
        + [("SHOTGUN", 1, 1, 18, 6, 1.5)],
    ),
    "dropped_frame_audit": (
        "outcome row_count",
        [
            ("ball", 4),
            ("from_snap_on", 3),
            ("no_club", 1),
            ("no_snap", 2),
            ("not_on_roster", 1),
            ("other_position", 2),
            ("unknown_play", 2),
            ("used", 10),
        ],
    ),
    "play_coverage_audit": (
        "play_id in_plays charted_players tracking_rows tracked_players date_count has_snap "
        "has_ball",
        [
            (10, True, 5, 16, 9, 1, True, True),
            (20, True, 1, 3, 2, 1, True, False),
            (30, True, 0, 1, 1, 1, False, False),
            (40, True, 1, 0, 0, 0, False, False),
            (50, True, 1, 3, 1, 2, True, False),
            (60, False, 0, 2, 1, 1, True, False),
        ],
    ),
    "missing_feature_audit": (
        "play_id player_id label missing_features missing_count",
        [(10, 4, 0, "mean_direction,change_in_direction", 2)],
    ),
    "lost_label_audit": (
        "recipients labeled_recipients play_count",
        [(0, 0, 1), (1, 0, 1), (1, 1, 3)],
    ),
}


@pytest.fixture(scope="module")
def hand_made_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hand_made"), HANDCRAFTED_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, hand_made_dir, name):
    columns, expected = EXPECTED[name]
    actual = values(JOBS[name](spark, hand_made_dir), *columns.split())
    assert actual == [pytest.approx(row) for row in expected]


def test_duplicate_key_audit_distinguishes_exact_duplicates_from_conflicts(
    spark, tmp_path
):
    duplicate = frame(1, 1, 1, file_week=2)
    corrected = frame(1, None, 1, x=1)
    tables = {
        "tracking": [
            frame(1, 1, 1),
            frame(1, 1, 1),
            duplicate,
            frame(1, None, 1),
            corrected,
        ],
        "plays": [play(1), play(1, None), play(2)],
        "player_play": [player_play_row(1, 1, True), player_play_row(1, 1, True)],
    }
    assert values(
        JOBS["repeated_key_audit"](spark, write_tables(tmp_path, tables))
    ) == [
        ("player_play", 2, 1, 1, 0, 2),
        ("players", 0, 0, 0, 0, 0),
        ("plays", 3, 2, 1, 1, 2),
        ("tracking", 5, 2, 2, 1, 3),
    ]
