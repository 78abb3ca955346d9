"""Schemas for the input tables and for results written incrementally in batches."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snapsight.columns import CATEGORIES, MEASURES, MOTION_FLAGS, OUTCOME_FLAGS


def _build_schema(required: tuple[str, ...] = (), **columns: DataType) -> StructType:
    return StructType(
        [
            StructField(name, dtype, nullable=name not in required)
            for name, dtype in columns.items()
        ]
    )


TRACKING = _build_schema(
    required=("game_id", "play_id", "frame_id", "file_week"),
    game_id=LongType(),
    play_id=LongType(),
    player_id=LongType(),
    frame_id=LongType(),
    frame_time=TimestampNTZType(),
    club=StringType(),
    play_direction=StringType(),
    x=DoubleType(),
    y=DoubleType(),
    s=DoubleType(),
    a=DoubleType(),
    dis=DoubleType(),
    dir=DoubleType(),
    event_name=StringType(),
    file_week=IntegerType(),
)

PLAYS = _build_schema(
    required=("game_id", "play_id"),
    game_id=LongType(),
    play_id=LongType(),
    play_description=StringType(),
    quarter_no=IntegerType(),
    down_no=IntegerType(),
    yards_to_go=IntegerType(),
    possession_club=StringType(),
    offense_formation=StringType(),
    receiver_alignment=StringType(),
)

PLAYER_PLAY = _build_schema(
    required=("game_id", "play_id", "player_id"),
    game_id=LongType(),
    play_id=LongType(),
    player_id=LongType(),
    club=StringType(),
    in_motion_at_ball_snap=BooleanType(),
    shift_since_lineset=BooleanType(),
    was_targeted_receiver=BooleanType(),
    had_rush_attempt=BooleanType(),
)

PLAYERS = _build_schema(
    required=("player_id",),
    player_id=LongType(),
    display_name=StringType(),
    height=StringType(),
    weight=IntegerType(),
    birth_date=DateType(),
    roster_position=StringType(),
)

GAMES = _build_schema(
    required=("game_id",),
    game_id=LongType(),
    week_no=IntegerType(),
    game_date=DateType(),
    kickoff_time=TimestampNTZType(),
    home_club=StringType(),
    visitor_club=StringType(),
)

CSV_LINES = _build_schema(
    required=("delivery_id", "file_name", "line_no", "line_text"),
    delivery_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    line_text=StringType(),
)

SEASON_TABLES = {
    "tracking": TRACKING,
    "plays": PLAYS,
    "player_play": PLAYER_PLAY,
    "players": PLAYERS,
    "games": GAMES,
}

INPUT_TABLES = {**SEASON_TABLES, "csv_lines": CSV_LINES}

_PLAY = {"game_id": LongType(), "play_id": LongType()}
_TRACK = {**_PLAY, "player_id": LongType(), "play_date": DateType()}
_FEATURES = {
    **_TRACK,
    **dict.fromkeys(MEASURES, DoubleType()),
    **dict.fromkeys(MOTION_FLAGS, BooleanType()),
    **dict.fromkeys(CATEGORIES, StringType()),
}

SNAPS = _build_schema(
    **_PLAY, play_date=DateType(), snap_frame=LongType(), snap_time=TimestampNTZType()
)

FEATURES = _build_schema(**_FEATURES)

SCORES = _build_schema(
    **_TRACK,
    roster_position=StringType(),
    probability=DoubleType(),
    prediction=DoubleType(),
)

WEEKLY_EXAMPLES = _build_schema(
    **_FEATURES,
    **dict.fromkeys((*OUTCOME_FLAGS, "got_ball"), BooleanType()),
    **dict.fromkeys(("in_motion_numeric", "shift_numeric", "label"), DoubleType()),
    last_file_week=IntegerType(),
)

CORRECTED_TRACKING = _build_schema(
    **_PLAY,
    player_id=LongType(),
    frame_id=LongType(),
    **dict.fromkeys(("x", "y", "s", "a", "dis", "dir"), DoubleType()),
    file_week=IntegerType(),
    first_file_week=IntegerType(),
)
