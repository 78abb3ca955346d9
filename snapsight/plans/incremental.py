"""Jobs that incrementally build tables from incoming tracking rows and return their final state.

Each job stores its tables in ``folder``. Rerun it with the same folder to resume after a stop or to
process new data. If omitted, the job starts from an empty scratch path in the shared folder.
Streaming jobs process the backlog in micro-batches of ``files_per_batch`` files.
"""

from pyspark.sql import DataFrame, SparkSession

from snapsight.functions.splits import in_training_weeks
from snapsight.models.forest import RecipientModel, TrainingSet
from snapsight.operators.examples import complete_examples_by_week
from snapsight.sources.batches import BatchLog
from snapsight.sources.season import Season, table_path
from snapsight.streaming.archive import TrackingArchive
from snapsight.streaming.live_tables import LiveFeatures, LiveScores, LiveSnaps
from snapsight.streaming.source import tracking_stream
from snapsight.streaming.weekly import CorrectedTracking, WeeklyExamples
from snapsight.workspace import new_scratch_path

FILES_PER_BATCH = 1_000


def stream_tracking_append(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming rows to a table exactly once, and count them by game and date."""
    archive = TrackingArchive(spark, folder or new_scratch_path(spark, "tracking"))
    archive.start(
        _read_tracking_stream(spark, data_dir, files_per_batch)
    ).awaitTermination()
    return archive.contents()


def stream_snap_frames(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the first snap frame of each play, accepting arbitrarily late snap events."""
    snaps = LiveSnaps(spark, folder or new_scratch_path(spark, "snaps"))
    snaps.start(
        _read_tracking_stream(spark, data_dir, files_per_batch)
    ).awaitTermination()
    return snaps.read()


def stream_presnap_features(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the feature table, handling out-of-order frames and snap events."""
    season = Season.from_parquet(spark, data_dir)
    features = LiveFeatures(
        spark, folder or new_scratch_path(spark, "features"), season
    )
    features.start(
        _read_tracking_stream(spark, data_dir, files_per_batch)
    ).awaitTermination()
    return features.read()


def stream_recipient_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score players as their rows arrive, using a saved forest trained on weeks 1-7.

    The forest is fitted on the first run only, so that all scores in the table come from one model.
    """
    season = Season.from_parquet(spark, data_dir)
    folder = folder or new_scratch_path(spark, "scores")
    model_log = BatchLog(spark, f"{folder}/model")
    if not model_log.batches():
        with model_log.commit("fit") as batch:
            training_set = TrainingSet(
                complete_examples_by_week(season).filter(in_training_weeks())
            )
            training_set.fit().save(spark, batch.folder)

    model = RecipientModel.load(spark, model_log.batches()[0].folder)
    scores = LiveScores(spark, folder, season, model)
    scores.start(
        _read_tracking_stream(spark, data_dir, files_per_batch)
    ).awaitTermination()
    return scores.read()


def weekly_examples_upsert(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Upsert examples one weekly file at a time, recomputing only the affected plays."""
    season = Season.from_parquet(spark, data_dir)
    examples = WeeklyExamples(
        spark, folder or new_scratch_path(spark, "examples"), season
    )
    examples.catch_up()
    return examples.read()


def tracking_merge_corrections(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Merge the weekly files into one row per frame and player, with corrections applied."""
    season = Season.from_parquet(spark, data_dir)
    tracking = CorrectedTracking(
        spark, folder or new_scratch_path(spark, "corrected"), season
    )
    tracking.catch_up()
    return tracking.read()


def _read_tracking_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    return tracking_stream(spark, table_path(data_dir, "tracking"), files_per_batch)
