"""Tests that tables are not broadcast when only their compressed size is below the threshold."""

import re

import pytest

from snapsight import Season
from snapsight.columns import MOTION_FLAGS, OUTCOME_FLAGS
from snapsight.operators import examples
from snapsight.sizing import estimated_bytes, measured_bytes
from tests.helpers import assert_same_rows, physical_plan
from tests.samples import HANDCRAFTED_TABLES, write_tables


@pytest.mark.parametrize(
    "build", [examples.labeled_examples, examples.examples_by_frame]
)
def test_highly_compressed_player_flags_are_not_broadcast(
    spark, tmp_path, set_conf, build
):
    base_rows = HANDCRAFTED_TABLES["player_play"]
    extra_rows = [
        {**base_rows[0], "play_id": 900 + n // 200, "player_id": n % 200}
        for n in range(40_000)
    ]
    data_dir = write_tables(
        tmp_path, {**HANDCRAFTED_TABLES, "player_play": base_rows + extra_rows}
    )
    season = Season.from_parquet(spark, data_dir)
    expected = build(season).toArrow()

    flags_df = season.player_plays(*MOTION_FLAGS, *OUTCOME_FLAGS)
    assert estimated_bytes(flags_df) < 200_000 < measured_bytes(flags_df)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "200000")
    actual = build(season)
    join_strategies = re.findall(
        r"(\w+Join) \[game_id#\w+, play_id#\w+, player_id#", physical_plan(actual)
    )
    assert join_strategies == ["SortMergeJoin"]
    assert_same_rows(actual, expected)
