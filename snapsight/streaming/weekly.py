"""Keyed tables loaded incrementally, one weekly tracking file at a time."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from snapsight.columns import FRAME_KEY, OUTCOME_FLAGS, TRACK_KEY
from snapsight.functions.flags import is_true
from snapsight.operators.examples import features_from_tracks, with_label
from snapsight.sources import schemas
from snapsight.sources.season import Season
from snapsight.sources.stored import AppendTable, CombiningTable, KeyedTable
from snapsight.streaming.track_state import TrackState

# A frame's value columns, in order of precedence when comparing its versions.
_VERSION_COLUMNS = ("file_week", "x", "y", "s", "a", "dis", "dir")


class WeeklyTable(ABC):
    """A keyed table loaded from the season's tracking rows, one ``file_week`` per commit.

    The commit log records which files were applied, so loads are idempotent and an interrupted
    run resumes at the first unprocessed file.
    """

    def __init__(self, season: Season, table: KeyedTable | CombiningTable):
        self.season = season
        self.table = table

    def applied_weeks(self) -> list[int]:
        """Return the applied weeks in commit order."""
        return [
            int(batch_name.removeprefix("week-")) for batch_name in self.table.merged()
        ]

    def apply(self, week: int) -> None:
        """Process one weekly file unless it has already been applied."""
        if week not in self.applied_weeks():
            self._revise(f"week-{week}", week)

    def catch_up(self) -> None:
        """Process all pending weekly files in ascending order."""
        is_applied = col("file_week").isin(self.applied_weeks())
        pending = self.season.table("tracking").filter(~is_applied)
        for (week,) in sorted(pending.select("file_week").distinct().collect()):
            self.apply(week)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()

    def _file(self, week: int) -> DataFrame:
        return self.season.table("tracking").filter(col("file_week") == week)

    @abstractmethod
    def _revise(self, batch_name: str, week: int) -> None:
        """Compute a weekly file's changes and merge them into the table as ``batch_name``."""


class WeeklyExamples(WeeklyTable):
    """Labelled examples from all applied files, with each play's ``last_file_week``.

    Late frames, corrections and late snaps insert, update or delete rows of earlier plays.
    Unaffected plays are not recomputed or rewritten. Files must be applied in ascending order.
    """

    def __init__(self, spark: SparkSession, folder: str, season: Season):
        table = KeyedTable(spark, f"{folder}/rows", schemas.WEEKLY_EXAMPLES, TRACK_KEY)
        super().__init__(season, table)
        self.state = TrackState(spark, folder, season)

    def _revise(self, batch_name: str, week: int) -> None:
        applied = self.applied_weeks()
        if applied and week < applied[-1]:
            raise ValueError(f"Week {week} cannot be applied after week {applied[-1]}.")
        changes = self.state.absorb(batch_name, self._file(week))
        features = features_from_tracks(changes.season, changes.tracks, *OUTCOME_FLAGS)
        examples = with_label(self.season, features).withColumn(
            "last_file_week", lit(week)
        )
        self.table.merge(batch_name, examples, replacing=changes.replaced)


class CorrectedTracking(WeeklyTable):
    """Tracking deduplicated to one row per frame and player or ball, with corrections applied.

    Each key keeps its maximum version by ``_VERSION_COLUMNS``, so files can be applied in any
    order. Rows that identify neither a player nor the ball are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str, season: Season):
        table_path = f"{folder}/rows"
        schema = schemas.CORRECTED_TRACKING
        super().__init__(
            season, CombiningTable(spark, table_path, schema, FRAME_KEY, self._greatest)
        )
        self.quarantine = AppendTable(spark, f"{folder}/quarantine", schemas.TRACKING)

    def _revise(self, batch_name: str, week: int) -> None:
        week_df = self._file(week)
        is_identified = col("player_id").isNotNull() | is_true(
            self.season.rules.is_ball
        )
        self.quarantine.append(batch_name, week_df.filter(~is_identified))

        valid_df = week_df.filter(is_identified).withColumn(
            "first_file_week", col("file_week")
        )
        self.table.merge(batch_name, valid_df)

    @staticmethod
    def _greatest(versions: DataFrame) -> DataFrame:
        merged = versions.groupBy(*FRAME_KEY).agg(
            F.max(struct(*_VERSION_COLUMNS)).alias("reading"),
            F.min("first_file_week").alias("first_file_week"),
        )
        return merged.select(*FRAME_KEY, "reading.*", "first_file_week")
