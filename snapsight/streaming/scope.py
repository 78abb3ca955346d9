"""Filters that restrict incremental processing to the plays affected by a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snapsight.columns import PLAY_KEY
from snapsight.operators.joins import lookup_join
from snapsight.sources.season import Season

# Maximum number of game IDs in an IN filter; beyond this, a range filter is used.
MAX_LISTED_GAMES = 1_000


def build_game_filter(rows: DataFrame) -> Column:
    """Build a predicate matching at least the games in ``rows``, which is evaluated eagerly.

    The predicate is pushed down to the Parquet scan, which uses statistics to skip files of other
    games. Game IDs increase with date, so even a range filter skips older data.
    """
    games = rows.select("game_id").distinct()
    collected_games = games.take(MAX_LISTED_GAMES + 1)
    if len(collected_games) <= MAX_LISTED_GAMES:
        return col("game_id").isin([game.game_id for game in collected_games])
    return col("game_id").between(
        *games.agg(F.min("game_id"), F.max("game_id")).first()
    )


class AffectedPlays:
    """The plays affected by a batch, from a small materialized table with few rows per play."""

    def __init__(self, plays: DataFrame):
        self._plays = plays.select(*PLAY_KEY)
        self._nearby = build_game_filter(plays)

    def rows_of(self, table: DataFrame) -> DataFrame:
        """Filter ``table`` to the affected plays."""
        return lookup_join(
            table.filter(self._nearby), self._plays, PLAY_KEY, "left_semi"
        )

    def season(self, season: Season) -> Season:
        """Return the season with the game filter applied to its play-level tables."""
        return season.with_tables(
            plays=season.table("plays").filter(self._nearby),
            player_play=season.table("player_play").filter(self._nearby),
        )
