"""Access to a season's five input tables and the rules used to interpret them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from snapsight.columns import DATED_PLAY_KEY, PLAY_KEY, PLAYER_PLAY_KEY, TRACK_KEY
from snapsight.functions.kinematics import play_date
from snapsight.rules import Rules
from snapsight.sizing import broadcast_limit, estimated_bytes
from snapsight.sources.schemas import INPUT_TABLES
from snapsight.workspace import materialize_as_parquet

# Minimum size ratio of a play's stored tracking frames to a single play-level row.
_FRAME_BYTES_PER_PLAY_BYTE = 100


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


class Season:
    """Input tables for the football operators. Each table is loaded lazily on first access."""

    def __init__(
        self, table_loader: Callable[[str], DataFrame], rules: Rules | None = None
    ):
        self.table = cache(table_loader)
        self.rules = rules or Rules()

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, rules: Rules | None = None
    ) -> Season:
        """Create a season from tables stored at ``<data_dir>/<table>.parquet``."""
        return cls(partial(read_table, spark, data_dir), rules)

    @classmethod
    def from_tables(cls, rules: Rules | None = None, **tables: DataFrame) -> Season:
        """Create a season from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__, rules)

    def with_tables(self, **tables: DataFrame) -> Season:
        """Return a copy of the season with the given tables replaced."""
        return Season(
            lambda name: tables[name] if name in tables else self.table(name),
            self.rules,
        )

    def frames(self) -> DataFrame:
        """Return all tracking rows with a derived ``play_date`` column."""
        return self.table("tracking").withColumn("play_date", play_date())

    @cached_property
    def is_large(self) -> bool:
        """Whether a table with one row per tracked play is likely too large to broadcast."""
        tracking_df = self.table("tracking")
        threshold = broadcast_limit(tracking_df.sparkSession)
        return estimated_bytes(tracking_df) > _FRAME_BYTES_PER_PLAY_BYTE * threshold

    @cached_property
    def tracks(self) -> DataFrame:
        """One row per track, including null players and dates, materialized in one column-pruned scan.

        Contains the track's ``row_count``, its ``first_snap`` frame, and its row count for
        each play direction: ``left_rows`` and ``right_rows``.
        """
        direction = col("play_direction")
        direction_counts = (
            count_if(direction == side).alias(f"{side}_rows")
            for side in ("left", "right")
        )
        return self._tallies(TRACK_KEY, *direction_counts)

    @cached_property
    def dated_plays(self) -> DataFrame:
        """Like :attr:`tracks`, with ``row_count`` and ``first_snap`` per play and date."""
        return self._tallies(DATED_PLAY_KEY)

    def plays(self, *columns: str) -> DataFrame:
        """Return deduplicated ``plays`` rows. Rows that share a key are assumed identical."""
        return self.table("plays").select(*PLAY_KEY, *columns).distinct()

    def player_plays(self, *columns: str) -> DataFrame:
        """Return deduplicated ``player_play`` rows. Rows that share a key are assumed identical."""
        return self.table("player_play").select(*PLAYER_PLAY_KEY, *columns).distinct()

    def roster(self) -> DataFrame:
        """Return each player's ``roster_position``."""
        return self.table("players").select("player_id", "roster_position")

    def weeks(self) -> DataFrame:
        """Return each game's ``week_no``."""
        return self.table("games").select("game_id", "week_no")

    def _tallies(self, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
        summary_df = (
            self.frames()
            .groupBy(*keys)
            .agg(
                count("*").alias("row_count"),
                F.min(when(self.rules.is_snap, col("frame_id"))).alias("first_snap"),
                *extra_aggs,
            )
        )
        return materialize_as_parquet(summary_df)
