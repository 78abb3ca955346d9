"""Check input and shuffle record counts, summed over all Spark jobs including eager actions."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from snapsight import Season
from snapsight.plans.catalog import JOBS
from snapsight.streaming.live_tables import LiveFeatures
from snapsight.streaming.weekly import CorrectedTracking, WeeklyExamples
from tests.helpers import physical_plan, values
from tests.samples import (
    HANDCRAFTED_TABLES,
    frame,
    play,
    roster,
    make_season,
    snap,
    write_tables,
)

NUM_FRAMES = 30_000


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Provide a context manager that writes a Spark event log and sums its task metrics on exit."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        metrics = SimpleNamespace(read=0, shuffled=0)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "work").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.read += task_metrics["Input Metrics"]["Records Read"]
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]

    return capture_metrics


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    """Write data heavily skewed toward one defender, so small-table row counts are negligible."""
    hot_key_rows = [frame(10, 8, -i, file_week=i % 3 + 1) for i in range(NUM_FRAMES)]
    tracking = sorted(
        HANDCRAFTED_TABLES["tracking"] + hot_key_rows, key=lambda row: row["file_week"]
    )
    return write_tables(
        tmp_path_factory.mktemp("hot"), {**HANDCRAFTED_TABLES, "tracking": tracking}
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("presnap_features", 2),
        ("formation_summary", 2),
        ("offense_presnap_frames", 2),
        ("speed_quantiles_by_position", 2),
        ("motion_path_clusters", 3),
    ],
)
def test_large_input_is_shuffled_once(
    spark, hot_dir, measured, like_large_data, name, passes
):
    with measured() as metrics:
        assert JOBS[name](spark, hot_dir).collect()
    assert NUM_FRAMES < metrics.read < (passes + 0.1) * NUM_FRAMES
    assert metrics.shuffled < 1.1 * NUM_FRAMES


def test_rows_read_per_batch_stay_constant_for_long_play(spark, tmp_path, measured):
    season = make_season(spark, plays=[play(1)], players=roster("QB"))
    table = LiveFeatures(spark, str(tmp_path / "table"), season)
    rows_read = []
    for batch_id in range(10):
        (tmp_path / str(batch_id)).mkdir()
        rows = [
            frame(1, 1, 2_000 * batch_id + offset, dis=1) for offset in range(2_000)
        ]
        rows += [] if batch_id else [snap(1, 99_999)]
        batch_dir = write_tables(tmp_path / str(batch_id), {"tracking": rows})
        with measured() as metrics:
            table.apply(
                Season.from_parquet(spark, batch_dir).table("tracking"), batch_id
            )
        rows_read.append(metrics.read)
    assert values(table.read(), "total_distance") == [(20_000,)]
    assert max(rows_read) < 1.05 * min(rows_read)


def test_merge_shuffles_frames_once_and_read_avoids_shuffle(
    spark, hot_dir, tmp_path, measured, like_large_data
):
    table = CorrectedTracking(spark, str(tmp_path), Season.from_parquet(spark, hot_dir))
    with measured() as metrics:
        table.catch_up()
    assert NUM_FRAMES < metrics.shuffled < 1.1 * NUM_FRAMES
    assert "Exchange" not in physical_plan(table.read())


def test_weekly_load_does_not_rescan_earlier_files(spark, hot_dir, tmp_path, measured):
    season = Season.from_parquet(spark, hot_dir)
    all_eligible_df = season.table("players").withColumn("roster_position", lit("WR"))
    table = WeeklyExamples(
        spark, str(tmp_path), season.with_tables(players=all_eligible_df)
    )
    rows_read = []
    for week in (1, 2, 3):
        with measured() as metrics:
            table.apply(week)
        rows_read.append(metrics.read)
    assert max(rows_read) < 1.1 * min(rows_read)
