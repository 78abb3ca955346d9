"""Incremental tables match their batch equivalents despite late data, failures and restarts."""

import random
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from snapsight.columns import OUTCOME_FLAGS
from snapsight.models.forest import ForestSettings, TrainingSet
from snapsight.operators.examples import (
    complete_examples,
    labeled_examples,
    scorable_features,
)
from snapsight.plans import incremental, incremental_sql
from snapsight.sources import files
from snapsight.streaming import scope
from snapsight.streaming.archive import TrackingArchive
from snapsight.streaming.live_tables import LiveFeatures, LiveScores, LiveSnaps
from snapsight.streaming.source import tracking_stream
from snapsight.streaming.weekly import CorrectedTracking, WeeklyExamples
from tests.helpers import assert_same_rows, run_sql, values
from tests.samples import frame, play, roster, make_season, snap, write_table


class LandingFolder:
    """A landing directory that feeds tracking files to a streaming query."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def add(self, rows):
        file_index = len(list(self.folder.iterdir()))
        write_table(self.folder / f"{file_index}.parquet", "tracking", rows)

    def drain_into(self, table):
        stream_df = tracking_stream(self.spark, str(self.folder), files_per_batch=1)
        table.start(stream_df).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture(scope="module")
def season(spark, messy):
    return make_season(spark, **messy)


@pytest.fixture(scope="module")
def parts(messy):
    """Split the messy tracking rows, in random order, into three batches."""
    rows = random.Random(9).sample(messy["tracking"], len(messy["tracking"]))
    return [rows[:600], rows[600:3_000], rows[3_000:]]


@contextmanager
def stopping_at_commit(committed: bool, table: str = "rows"):
    """Inject a failure just before or just after a batch is committed to the given table."""
    original_touch = files.touch

    def failing_touch(spark, path):
        is_target_commit = f"/{table}/_commits/" in path
        if committed or not is_target_commit:
            original_touch(spark, path)
        if is_target_commit:
            raise InterruptedError("made-up stop")

    expect_error = pytest.raises(
        (InterruptedError, StreamingQueryException), match="made-up stop"
    )
    with pytest.MonkeyPatch.context() as patch, expect_error:
        patch.setattr(files, "touch", failing_touch)
        yield


def ingest_with_restarts(inbox, batches, table_factory):
    inbox.add(batches[0])
    with stopping_at_commit(committed=True):
        inbox.drain_into(table_factory())
    inbox.add(batches[1])
    with stopping_at_commit(committed=False):
        inbox.drain_into(table_factory())
    inbox.add([])
    inbox.add(batches[2])
    inbox.drain_into(table_factory())
    return table_factory().read()


def test_archive_writes_rows_exactly_once_across_restarts(
    spark, inbox, folder, parts, season
):
    for batch in parts:
        inbox.add(batch)
        inbox.drain_into(TrackingArchive(spark, folder))
    inbox.drain_into(TrackingArchive(spark, folder))
    assert_same_rows(TrackingArchive(spark, folder).read(), season.frames())


def test_snaps_handle_late_data_and_restarts(spark, inbox, folder, parts, messy_dir):
    snaps_df = ingest_with_restarts(inbox, parts, lambda: LiveSnaps(spark, folder))
    assert_same_rows(snaps_df, run_sql(incremental_sql.STREAM_SNAP_FRAMES, messy_dir))


def test_features_handle_late_data_and_restarts(
    spark, inbox, folder, parts, season, messy_dir
):
    features_df = ingest_with_restarts(
        inbox, parts, lambda: LiveFeatures(spark, folder, season)
    )
    assert_same_rows(
        features_df, run_sql(incremental_sql.STREAM_PRESNAP_FEATURES, messy_dir)
    )


def test_scores_handle_late_data_and_restarts_without_outcomes(
    spark, inbox, folder, parts, season
):
    model = TrainingSet(complete_examples(season)).fit(
        ForestSettings(5, 4, min_child_rows=5)
    )
    unlabeled = season.with_tables(
        player_play=season.table("player_play").drop(*OUTCOME_FLAGS)
    )
    scores_df = ingest_with_restarts(
        inbox, parts, lambda: LiveScores(spark, folder, unlabeled, model)
    )
    assert_same_rows(
        scores_df, model.score(scorable_features(season)).select(*scores_df.columns)
    )
    assert scores_df.select("probability").distinct().count() > 10


def test_late_arriving_earlier_snap_updates_and_retracts_rows(spark, inbox, folder):
    season = make_season(spark, plays=[play(1)], players=roster("QB", "WR"))
    table = LiveFeatures(spark, folder, season)
    steps = [
        ([frame(1, 1, 1, x=10), frame(1, 1, 4, x=40), frame(1, 2, 3, x=30)], []),
        ([snap(1, 5)], [(1, 40), (2, 30)]),
        ([snap(1, 3)], [(1, 10)]),
        ([snap(1, 1)], []),
    ]
    for rows, expected in steps:
        inbox.add(rows)
        inbox.drain_into(table)
        assert values(table.read(), "player_id", "final_x") == expected


@pytest.mark.parametrize("table", ["frames", "partials"])
def test_failure_between_state_commits_does_not_double_count_frames(
    spark, folder, table
):
    sink = LiveFeatures(
        spark, folder, make_season(spark, plays=[play(1)], players=roster("QB"))
    )
    initial_rows = [frame(1, 1, 1, dis=1), frame(1, 1, 7, dis=10)]
    sink.apply(make_season(spark, tracking=initial_rows).table("tracking"), 0)
    late_df = make_season(spark, tracking=[frame(1, 1, 2, dis=2), snap(1, 5)]).table(
        "tracking"
    )
    with stopping_at_commit(committed=False, table=table):
        sink.apply(late_df, 1)
    sink.apply(late_df, 1)
    assert values(sink.read(), "total_distance") == [(3,)]


def test_job_resumes_after_weekly_partitions_are_added(
    spark, tmp_path, folder, season, messy_dir
):
    for weeks in ([3], [1, 2]):
        batch_df = (
            season.table("tracking").filter(col("file_week").isin(weeks)).coalesce(1)
        )
        batch_df.write.parquet(
            f"{tmp_path}/tracking.parquet", "append", partitionBy="file_week"
        )
        result_df = incremental.stream_tracking_append(spark, str(tmp_path), folder)
    assert_same_rows(
        result_df, run_sql(incremental_sql.STREAM_TRACKING_APPEND, messy_dir)
    )
    assert_same_rows(TrackingArchive(spark, folder).read(), season.frames())


def test_stream_with_trigger_interval_stays_active(spark, inbox, folder):
    table = LiveSnaps(spark, folder)
    inbox.add([snap(1, 5)])
    query = table.start(
        tracking_stream(spark, str(inbox.folder)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and values(table.read(), "snap_frame") == [(5,)]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("most_listed", "kept"), [(3, [2, 5, 7]), (2, [2, 3, 4, 5, 6, 7])]
)
def test_game_filter_uses_id_list_or_range(spark, monkeypatch, most_listed, kept):
    monkeypatch.setattr(scope, "MAX_LISTED_GAMES", most_listed)
    games_df = spark.range(10).toDF("game_id")
    game_filter = scope.build_game_filter(games_df.filter("game_id IN (2, 5, 7)"))
    assert values(games_df.filter(game_filter)) == [(game_id,) for game_id in kept]


def test_weekly_examples_match_full_recompute_after_each_file(spark, folder, season):
    for week in (1, 2, 3):
        with stopping_at_commit(committed=week == 2):
            WeeklyExamples(spark, folder, season).catch_up()
        table = WeeklyExamples(spark, folder, season)
        table.apply(week)
        table.apply(1)
        assert table.applied_weeks() == list(range(1, week + 1))
        cumulative_df = season.table("tracking").filter(col("file_week") <= week)
        expected_df = labeled_examples(season.with_tables(tracking=cumulative_df))
        assert_same_rows(table.read().drop("last_file_week"), expected_df)


def test_weekly_file_rewrites_only_affected_plays(spark, folder):
    tracking = [
        row
        for play_id in (1, 2, 3)
        for row in (frame(play_id, 1, 2, x=5), snap(play_id, 3))
    ]
    tracking += [frame(1, 1, 2, x=4, file_week=3), snap(3, 1, file_week=3)]
    plays = [play(1), play(2), play(3)]
    season = make_season(spark, tracking=tracking, plays=plays, players=roster("RB"))
    table = WeeklyExamples(spark, folder, season)
    table.catch_up()
    assert values(table.read(), "play_id", "final_x", "last_file_week") == [
        (1, 4, 3),
        (2, 5, 1),
    ]
    rewritten_df = spark.read.parquet(table.table.log.batches()[-1].folder)
    assert values(rewritten_df.select("play_id").distinct()) == [(1,), (3,)]
    with pytest.raises(ValueError, match="Week 2 cannot be applied after week 3"):
        table.apply(2)


def test_correction_merge_is_order_independent(spark, folder, season, messy_dir):
    table = CorrectedTracking(spark, folder, season)
    table.apply(3)
    with stopping_at_commit(committed=False):
        table.apply(1)
    for week in (3, 1, 2, 1):
        table.apply(week)
    assert table.applied_weeks() == [3, 1, 2]
    assert_same_rows(
        table.read(), run_sql(incremental_sql.TRACKING_MERGE_CORRECTIONS, messy_dir)
    )
    null_player_id_sql = (
        "FROM tracking WHERE player_id IS NULL AND club IS DISTINCT FROM 'football'"
    )
    assert_same_rows(table.quarantine.read(), run_sql(null_player_id_sql, messy_dir))
