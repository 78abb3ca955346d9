"""Tests for the micro-batches a stream passes to a live table, using synthetic frames."""

from snapsight import Season
from snapsight.streaming.live_tables import LiveFeatures
from snapsight.streaming.source import tracking_stream
from tests.helpers import values
from tests.samples import frame, play, roster, write_tables


def test_micro_batch_contains_only_eligible_frames_and_snap_events(spark, tmp_path):
    tracking = [
        frame(1, player, n, dis=1) for player in (1, 2, 3, None) for n in range(4)
    ]
    tracking.append(frame(1, 2, 3, event_name="ball_snap"))
    tables = {"tracking": tracking, "plays": [play(1)], "players": roster("QB", "CB")}
    data_dir = write_tables(tmp_path, tables)
    captured_rows = []

    class LiveFeaturesSpy(LiveFeatures):
        def apply(self, batch, batch_id):
            captured_rows.extend(values(batch, "player_id", "frame_id"))
            super().apply(batch, batch_id)

    table = LiveFeaturesSpy(
        spark, f"{data_dir}/table", Season.from_parquet(spark, data_dir)
    )
    table.start(
        tracking_stream(spark, f"{data_dir}/tracking.parquet")
    ).awaitTermination()
    assert captured_rows == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 3)]
    assert values(table.read(), "player_id", "total_distance") == [(1, 3)]
