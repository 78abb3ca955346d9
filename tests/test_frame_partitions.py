"""The number of frames sorted per task must not grow with season size. Uses synthetic data."""

import pytest
from pyspark.sql.functions import spark_partition_id

from snapsight import Season, sizing
from snapsight.operators.frames import eligible_presnap_frames
from tests.helpers import assert_same_rows, physical_plan
from tests.samples import frame, roster, snap, write_tables


@pytest.mark.parametrize("hot_frames", [0, 2_000])
def test_large_season_uses_more_partitions_than_session_default(
    spark, tmp_path, like_large_data, set_conf, monkeypatch, hot_frames
):
    tracking = [
        frame(play_id, 1, frame_id) for play_id in range(400) for frame_id in range(5)
    ]
    tracking += [frame(0, 1, -i) for i in range(hot_frames)]
    tracking += [snap(play_id, 9) for play_id in range(400)]
    data_dir = write_tables(tmp_path, {"tracking": tracking, "players": roster("QB")})
    season = Season.from_parquet(spark, data_dir)
    set_conf("spark.sql.shuffle.partitions", "1")
    expected_df = eligible_presnap_frames(season)

    monkeypatch.setattr(sizing, "_FILE_BYTES_PER_PARTITION", 100, raising=False)
    actual_df = eligible_presnap_frames(season)
    assert physical_plan(actual_df).count("Exchange hashpartitioning") == 2
    sizes = [
        size for _, size in actual_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 2
    assert_same_rows(actual_df, expected_df)


def test_partition_count_uses_input_splits_when_size_is_unknown(spark):
    unknown_size_df = spark.sparkContext.parallelize([(1,)], 100).toDF("id long")
    assert sizing.partitions_for(unknown_size_df) == 400
    assert sizing.partitions_for(spark.range(5)) == sizing.shuffle_partitions(spark)
