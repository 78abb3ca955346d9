"""Tests for the shuffle cost of flags that match no example, using synthetic data."""

from snapsight import Season
from snapsight.operators.examples import labeled_examples
from tests import test_work_done
from tests.helpers import assert_same_rows
from tests.samples import HANDCRAFTED_TABLES, player_play_row, make_season, write_tables

measured = test_work_done.measured


def test_unmatched_player_flags_are_filtered_before_shuffle(
    spark, tmp_path, set_conf, measured
):
    expected = labeled_examples(make_season(spark, **HANDCRAFTED_TABLES)).toArrow()
    unmatched_rows = [
        player_play_row(10, 1_000 + i, True, False) for i in range(20_000)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            **HANDCRAFTED_TABLES,
            "player_play": HANDCRAFTED_TABLES["player_play"] + unmatched_rows,
        },
    )
    set_conf("spark.sql.autoBroadcastJoinThreshold", "200000")
    with measured() as metrics:
        assert_same_rows(
            labeled_examples(Season.from_parquet(spark, data_dir)), expected
        )
    assert metrics.shuffled < len(unmatched_rows) / 10
