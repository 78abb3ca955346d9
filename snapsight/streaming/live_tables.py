"""Keyed tables updated incrementally from a tracking stream.

Rows can arrive weeks late, and a late snap can retract previously emitted results. No watermark
would be safe, and Spark's state store would have to hold the whole season. State is therefore
persisted in tables, and each micro-batch updates only the affected plays. Commits are keyed by
batch ID, so replaying a micro-batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from snapsight.columns import DATED_PLAY_KEY, TRACK_KEY
from snapsight.functions.kinematics import play_date
from snapsight.models.forest import RecipientModel
from snapsight.operators.examples import (
    features_from_tracks,
    has_complete_measures,
    with_numeric_flags,
)
from snapsight.rules import Rules
from snapsight.sizing import ensure_parallelism
from snapsight.sources import schemas
from snapsight.sources.season import Season
from snapsight.sources.stored import KeyedTable
from snapsight.streaming.scope import AffectedPlays
from snapsight.streaming.source import start_query
from snapsight.streaming.track_state import TrackState
from snapsight.workspace import materialize, materialize_as_parquet


class LiveTable(ABC):
    """A keyed table in ``folder`` that is updated by each micro-batch of a tracking stream."""

    def __init__(self, folder: str, table: KeyedTable):
        self.folder = folder
        self.table = table

    def start(self, tracking: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        return start_query(
            tracking.writeStream.foreachBatch(self.apply), self.folder, every
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of tracking rows unless it is already committed."""
        batch_name = f"batch-{batch_id}"
        if not self.table.has(batch_name):
            self._revise(batch_name, batch_df)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.table.read()

    @abstractmethod
    def _revise(self, batch_name: str, batch_df: DataFrame) -> None:
        """Compute a micro-batch's changes and merge them into the table as ``batch_name``."""


class LiveSnaps(LiveTable):
    """A table of the first known ``snap_frame`` per dated play, with its earliest ``snap_time``."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules | None = None):
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/rows", schemas.SNAPS, DATED_PLAY_KEY)
        )
        self.rules = rules or Rules()

    def _revise(self, batch_name: str, batch_df: DataFrame) -> None:
        snap_events = (
            batch_df.filter(self.rules.is_snap & col("frame_time").isNotNull())
            .withColumn("play_date", play_date())
            .withColumnsRenamed({"frame_id": "snap_frame", "frame_time": "snap_time"})
        )
        incoming_snaps = materialize_as_parquet(self._earliest(snap_events))
        existing_snaps = self.table.read(among=AffectedPlays(incoming_snaps).rows_of)
        self.table.merge(
            batch_name, self._earliest(incoming_snaps.unionByName(existing_snaps))
        )

    @staticmethod
    def _earliest(snaps: DataFrame) -> DataFrame:
        first_snap = F.min(struct("snap_frame", "snap_time")).alias("first")
        return (
            snaps.groupBy(*DATED_PLAY_KEY)
            .agg(first_snap)
            .select(*DATED_PLAY_KEY, "first.*")
        )


class LiveFeatures(LiveTable):
    """Pre-snap features for all ingested tracking rows. ``season`` provides the other tables."""

    schema = schemas.FEATURES

    def __init__(self, spark: SparkSession, folder: str, season: Season):
        super().__init__(
            folder, KeyedTable(spark, f"{folder}/rows", self.schema, TRACK_KEY)
        )
        self.season = season
        self.state = TrackState(spark, folder, season)

    def start(self, tracking: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, pre-filtered to rows that can affect a feature."""
        return super().start(self.state.narrowed(tracking), every)

    def _revise(self, batch_name: str, batch_df: DataFrame) -> None:
        changes = self.state.absorb(batch_name, batch_df)
        upserts = self._derive(features_from_tracks(changes.season, changes.tracks))
        self.table.merge(batch_name, upserts, replacing=changes.replaced)

    def _derive(self, features: DataFrame) -> DataFrame:
        return features


class LiveScores(LiveFeatures):
    """Scores from a fixed model for every complete feature row. Outcome columns are not read."""

    schema = schemas.SCORES

    def __init__(
        self, spark: SparkSession, folder: str, season: Season, model: RecipientModel
    ):
        super().__init__(spark, folder, season)
        self.model = model

    def _derive(self, features: DataFrame) -> DataFrame:
        model_input = with_numeric_flags(features.filter(has_complete_measures()))
        return self.model.score(ensure_parallelism(materialize(model_input)))
