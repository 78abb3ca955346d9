"""Tests on synthetic seasons with many frames and a roster small enough to broadcast."""

import pytest

from snapsight import Season
from snapsight.operators.examples import labeled_examples
from snapsight.operators.formation import formation_summary
from snapsight.operators.frames import snap_frames, tag_presnap_frames
from tests import test_work_done
from tests.helpers import assert_same_rows
from tests.samples import MIDNIGHT, frame, play, roster, snap, write_tables

measured = test_work_done.measured

PLAYS, PLAYERS = 300, 20
SNAPS_FIT, ONLY_THE_ROSTER_FITS = "6000", "2000"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a season with a QB, a centre and defenders. One defender makes play 0 a hot key."""
    tracking = [
        frame(play_id, player_id, frame_id, x=player_id + frame_id, dis=1.0)
        for play_id in range(PLAYS)
        for player_id in range(1, PLAYERS + 1)
        for frame_id in range(5)
    ]
    tracking += [frame(0, 3, -i) for i in range(5_000)]
    tracking += [frame(play_id, None, 0) for play_id in range(PLAYS)]
    tracking += [snap(play_id, 1 + play_id % 4) for play_id in range(PLAYS - 1)]
    tracking += [frame(1, 1, 0, frame_time=time) for time in (None, MIDNIGHT)]
    tracking += [snap(1, 9), snap(1, 1, frame_time=None)]
    players = roster("QB", "C", *["CB"] * (PLAYERS - 2))
    tables = {
        "tracking": tracking,
        "players": players,
        "plays": list(map(play, range(PLAYS))),
    }
    return write_tables(tmp_path_factory.mktemp("season"), tables)


@pytest.fixture
def large_season(spark, folder):
    season = Season.from_parquet(spark, folder)
    season.is_large = True
    return season


@pytest.mark.parametrize("limit", [SNAPS_FIT, ONLY_THE_ROSTER_FITS])
@pytest.mark.parametrize("build", [labeled_examples, snap_frames, tag_presnap_frames])
def test_joins_snaps_to_frames_without_building_tracks_table(
    spark, folder, large_season, set_conf, build, limit
):
    expected = build(Season.from_parquet(spark, folder)).toArrow()
    set_conf("spark.sql.autoBroadcastJoinThreshold", limit)
    assert_same_rows(build(large_season), expected)
    assert "tracks" not in vars(large_season)


def test_formation_summary_does_not_shuffle_defender_frames(
    spark, folder, large_season, set_conf, measured
):
    expected = formation_summary(Season.from_parquet(spark, folder)).toArrow()
    set_conf("spark.sql.autoBroadcastJoinThreshold", ONLY_THE_ROSTER_FITS)
    with measured() as metrics:
        assert_same_rows(formation_summary(large_season), expected)
    assert 10 * PLAYS < metrics.shuffled < 40 * PLAYS
