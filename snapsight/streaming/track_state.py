"""Persisted state for incrementally updating pre-snap track summaries.

Sums, counts, minima and maxima are mergeable, so new frames of a play with a known snap are merged
into its tracks' partial aggregates (*partials*). Historical frames are reread only when the snap of
a previously seen play arrives or moves to an earlier frame. The cost of a batch is therefore
roughly proportional to its size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull, isnull, least, lit
from pyspark.sql.types import StructType

from snapsight.columns import DATED_PLAY_KEY, FRAME_KEY, TRACK_KEY
from snapsight.operators.frames import (
    DimensionJoin,
    eligible_players,
    precedes_snap,
    join_dimensions,
)
from snapsight.operators.joins import lookup_join
from snapsight.operators.partials import (
    PARTIAL_FIELDS,
    merge_partials,
    to_partials,
    finalize_partials,
)
from snapsight.sizing import broadcast_limit, estimated_bytes
from snapsight.sources.season import Season
from snapsight.sources.stored import AppendTable, KeyedTable
from snapsight.streaming.scope import AffectedPlays, build_game_filter
from snapsight.workspace import materialize_as_parquet

_TRACK_FIELDS = (
    "game_id long, play_id long, player_id long, play_date date, roster_position string"
)
_FRAMES_SCHEMA = (
    f"{_TRACK_FIELDS}, snap_frame long, frame_id long, file_week int, "
    "x double, y double, s double, a double, dis double, dir double"
)
_PARTIALS_SCHEMA = f"{_TRACK_FIELDS}, snap_frame long, {PARTIAL_FIELDS}"
_TRACK_GROUP_KEY = (*TRACK_KEY, "roster_position")


class BatchChanges(NamedTuple):
    """The changes from one batch, used to update tables derived from the tracks.

    Attributes:
        season: The season, with its play-level tables filtered to the batch's games.
        tracks: Updated summaries of all eligible tracks in the affected plays.
        replaced: The track keys of those plays before the batch was applied.
    """

    season: Season
    tracks: DataFrame
    replaced: DataFrame


class TrackState:
    """Track state persisted in ``folder``. The roster of ``season`` must not change during use.

    ``partials`` has one row per eligible player's track with pre-snap frames, plus one row with a
    null ``player_id`` per dated play seen, which stores its ``snap_frame`` if known.
    ``frames`` stores those players' frames, except any already known to be at or after the snap.
    """

    def __init__(self, spark: SparkSession, folder: str, season: Season):
        self.season = season
        self.frames = AppendTable(
            spark, f"{folder}/frames", StructType.fromDDL(_FRAMES_SCHEMA), FRAME_KEY
        )
        schema = StructType.fromDDL(_PARTIALS_SCHEMA)
        self.partials = KeyedTable(spark, f"{folder}/partials", schema, TRACK_KEY)

    def narrowed(self, tracking: DataFrame) -> DataFrame:
        """Filter to rows that can affect the state: snap events and eligible players' frames.

        Spark does not push filters down into a ``foreachBatch`` DataFrame, so each pass would copy
        all of its rows. If the roster is too large to broadcast, the input is returned unfiltered.
        """
        eligible_ids = (
            eligible_players(self.season).table.select("player_id").distinct()
        )
        if estimated_bytes(eligible_ids) > broadcast_limit(tracking.sparkSession):
            return tracking
        eligibility = broadcast(eligible_ids.withColumn("_is_eligible", lit(True)))
        is_relevant = self.season.rules.is_snap | col("_is_eligible")
        return (
            tracking.join(eligibility, "player_id", "left")
            .filter(is_relevant)
            .select(*tracking.columns)
        )

    def absorb(self, batch_name: str, batch_df: DataFrame) -> BatchChanges:
        """Apply a batch of tracking rows idempotently and return its changes."""
        batch_season = self.season.with_tables(tracking=batch_df)
        batch_plays = batch_season.dated_plays
        affected = AffectedPlays(batch_plays)
        if not self.partials.has(batch_name):
            self._revise(
                batch_name,
                batch_season,
                batch_plays,
                self.partials.read(among=affected.rows_of),
            )
        partials, replaced_keys = (
            df.dropna(subset="player_id") for df in self.partials.changes(batch_name)
        )
        return BatchChanges(
            affected.season(self.season), finalize_partials(partials), replaced_keys
        )

    def _revise(
        self,
        batch_name: str,
        batch_season: Season,
        batch_plays: DataFrame,
        prior_state: DataFrame,
    ) -> None:
        is_first_batch = not self.partials.live()
        prior_state = (
            prior_state if is_first_batch else materialize_as_parquet(prior_state)
        )
        snaps = materialize_as_parquet(_merge_snap_frames(batch_plays, prior_state))
        snap_frames = snaps.select(*DATED_PLAY_KEY, "snap_frame")

        dated_frames = batch_season.frames().filter(
            batch_season.rules.is_player & isnotnull("play_date")
        )
        enriched_frames = join_dimensions(
            batch_season,
            dated_frames,
            eligible_players(batch_season),
            DimensionJoin(snap_frames, DATED_PLAY_KEY, "left"),
        )
        self.frames.append(
            batch_name, enriched_frames.filter(isnull("snap_frame") | precedes_snap())
        )
        new_frames = self.frames.read(batch_name).filter(precedes_snap())

        if is_first_batch:
            partials = to_partials(new_frames, _TRACK_GROUP_KEY)
        else:
            changed_snaps = snaps.filter("moved").drop("moved")
            prior_frames = (
                self.frames.read_before(batch_name)
                .drop("snap_frame")
                .filter(build_game_filter(changed_snaps))
            )
            replayed_frames = lookup_join(
                prior_frames, changed_snaps, DATED_PLAY_KEY, "inner"
            ).filter(precedes_snap())
            new_partials = to_partials(
                new_frames.unionByName(replayed_frames), _TRACK_GROUP_KEY
            )
            reusable_partials = prior_state.dropna(subset="player_id").join(
                changed_snaps, [*DATED_PLAY_KEY], "left_anti"
            )
            partials = merge_partials(
                new_partials.unionByName(reusable_partials.drop("snap_frame")),
                _TRACK_GROUP_KEY,
            )
        new_state = partials.unionByName(snap_frames, allowMissingColumns=True)
        self.partials.merge(batch_name, new_state, replacing=prior_state)


def _merge_snap_frames(batch_plays: DataFrame, prior_state: DataFrame) -> DataFrame:
    """Return the ``snap_frame`` of each affected dated play.

    ``moved`` is true if the play was seen before and its snap frame has changed.
    """
    prior_snaps = prior_state.filter(isnull("player_id")).withColumn(
        "was_seen", lit(True)
    )
    combined = batch_plays.dropna(subset="play_date").unionByName(
        prior_snaps, allowMissingColumns=True
    )
    old_snap = F.min("snap_frame")
    new_snap = least(old_snap, F.min("first_snap"))
    has_changed = (count("was_seen") > 0) & ~new_snap.eqNullSafe(old_snap)
    return combined.groupBy(*DATED_PLAY_KEY).agg(
        new_snap.alias("snap_frame"), has_changed.alias("moved")
    )
