"""Football domain rules used to filter and label rows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from snapsight.columns import OUTCOME_FLAGS
from snapsight.functions.flags import any_flag


@dataclass(frozen=True)
class Rules:
    """League-specific event tags and position codes. All strings are matched exactly.

    Attributes:
        snap_events: Values of ``event_name`` that mark a snap.
        ball_club: The value of ``club`` that identifies ball tracking rows.
        eligible_positions: Roster positions eligible to receive the ball. They define the offence,
            regardless of which club has possession.
        line_positions: Roster positions of the offensive line.
        outcome_flags: The ``player_play`` flags that are combined with OR to derive ``got_ball``.
    """

    snap_events: tuple[str, ...] = ("ball_snap", "autoevent_ballsnap")
    ball_club: str = "football"
    eligible_positions: tuple[str, ...] = ("QB", "RB", "FB", "TE", "WR")
    line_positions: tuple[str, ...] = ("C", "G", "T")
    outcome_flags: tuple[str, ...] = OUTCOME_FLAGS

    @property
    def is_snap(self) -> Column:
        """Whether the tracking row is tagged with a snap event, for either a player or the ball."""
        return col("event_name").isin(*self.snap_events)

    @property
    def is_ball(self) -> Column:
        """Whether the tracking row belongs to the ball, even if it also has a player ID."""
        return col("club") == self.ball_club

    @property
    def is_player(self) -> Column:
        """Whether the tracking row has a player ID and a club other than ``ball_club``."""
        return ~self.is_ball & col("player_id").isNotNull()

    @property
    def is_eligible(self) -> Column:
        """Whether the row's roster position is eligible to receive the ball."""
        return col("roster_position").isin(*self.eligible_positions)

    @property
    def is_lineman(self) -> Column:
        """Whether the row's roster position belongs to the offensive line."""
        return col("roster_position").isin(*self.line_positions)

    @property
    def got_ball(self) -> Column:
        """Whether any outcome flag is true; null if none is true and at least one is null."""
        return any_flag(*self.outcome_flags)
