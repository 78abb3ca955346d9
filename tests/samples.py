"""Synthetic test data: a small handcrafted season and a random one with data quality issues."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from snapsight import Season
from snapsight.columns import MOTION_FLAGS, OUTCOME_FLAGS
from snapsight.sources.literals import create_small_dataframe
from snapsight.sources.schemas import INPUT_TABLES, SEASON_TABLES

EVENING = datetime(2024, 9, 8, 20)
MIDNIGHT = datetime(2024, 9, 9)
FRAME_INTERVAL = timedelta(milliseconds=100)

Tables = dict[str, list[dict]]


def frame(
    play_id, player_id, frame_id, x=0.0, y=0.0, s=0.0, a=0.0, dis=0.0, dir=90.0, **more
):
    """Build a tracking row for game 1. A row without a player ID represents the ball."""
    return {
        **dict(
            game_id=1,
            play_id=play_id,
            player_id=player_id,
            frame_id=frame_id,
            file_week=1,
        ),
        **dict(
            frame_time=EVENING,
            club="AAA" if player_id else "football",
            play_direction="right",
        ),
        **dict(x=x, y=y, s=s, a=a, dis=dis, dir=dir, event_name=None),
        **more,
    }


def snap(play_id, frame_id, **more):
    """Build a tracking row for the ball, tagged with a snap event."""
    return frame(play_id, None, frame_id, **{"event_name": "ball_snap", **more})


def play(play_id, formation="SHOTGUN", alignment="2x2", **more):
    """Build a row of the plays table for game 1."""
    categories = dict(offense_formation=formation, receiver_alignment=alignment)
    return {"game_id": 1, "play_id": play_id, **categories, **more}


def player_play_row(play_id, player_id, *flags, **more):
    """Build a player_play row for game 1, with flags for motion, shift, target and rush."""
    row = dict(game_id=1, play_id=play_id, player_id=player_id)
    return {**row, **dict(zip(MOTION_FLAGS + OUTCOME_FLAGS, flags)), **more}


def roster(*positions):
    """Build one player row per position, with player IDs starting at 1."""
    return [
        dict(player_id=n, roster_position=p) for n, p in enumerate(positions, start=1)
    ]


def make_season(spark: SparkSession, **tables: list[dict]) -> Season:
    """Build a Season from the given rows; omitted tables are empty."""
    return Season(
        lambda name: create_small_dataframe(
            spark, tables.get(name, []), SEASON_TABLES[name]
        )
    )


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file with many row groups."""
    schema = to_arrow_schema(INPUT_TABLES[table_name].toNullable())
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=500)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write all input tables to a directory and return its path; omitted tables are empty."""
    for name in INPUT_TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


HANDCRAFTED_TABLES: Tables = {
    "tracking": [
        # Play 10 has two snap events, both on the ball's rows, and the ball moves before them.
        frame(10, None, 1, 50, 25, dir=None),
        frame(10, None, 2, 50.5, 25.5, dir=None),
        snap(10, 3, event_name="autoevent_ballsnap"),
        snap(10, 4),
        frame(10, 1, 2, 45, 25),
        frame(10, 2, 1, 43, 25, 1, 0.5, 0.25, 350),
        frame(10, 2, 2, 44, 26, 3, 1.5, 0.5, 10),
        frame(10, 2, 3, 46, 27, 9, 4, 1, 20),
        frame(10, 3, 1, 49, 10, 2, 1, 0.25, 9.5),
        frame(10, 3, 2, 49, 12, 4, 2, 0.5, 100.25),
        frame(10, 4, 2, 47, 25, dir=None),
        frame(10, 5, 2, 48.5, 30),
        frame(10, 6, 2, 48, 20),
        frame(10, 7, 2, 49.5, 25, 1, 0, 0.125),
        frame(10, 8, 2, 55, 12, 1, 1, 0.25, 270, club="BBB"),
        frame(10, 9, 2, 49, 40, 1, 1, 0.25),
        # Play 20 has no ball rows, and one row has a null club. Play 30 has no snap.
        frame(20, 2, 1, 25, 25, 1, 1, 0.25, club=None),
        frame(20, 3, 1, 30, 40, 1, 1, 0.25, 180),
        frame(20, 3, 2, 31, 40, 2, 1, 0.25, 180, event_name="ball_snap"),
        frame(30, 3, 1, 60, 10, 1, 1, 0.25, 0),
        # Play 50 crosses midnight. Play 60 is missing from the plays table.
        frame(50, 2, 1, 70, 20, 1, 1, 0.25, 45, frame_time=MIDNIGHT - FRAME_INTERVAL),
        frame(50, 2, 2, 71, 20, 2, 1, 0.5, frame_time=MIDNIGHT),
        frame(
            50,
            2,
            3,
            72,
            20,
            3,
            1,
            0.5,
            frame_time=MIDNIGHT + FRAME_INTERVAL,
            event_name="ball_snap",
        ),
        frame(60, 2, 1, 80, 20, 1, 1, 0.25),
        frame(60, 2, 2, 81, 20, 1, 1, 0.25, event_name="ball_snap"),
    ],
    "players": roster("QB", "RB", "WR", "WR", "TE", "TE", "C", "CB"),
    "plays": [
        play(10),
        play(20, None, None),
        play(30, "PISTOL", "3x1"),
        play(40, "PISTOL", "2x2"),
        play(50, "I_FORM", "2x1"),
    ],
    "player_play": [
        player_play_row(10, 1, False, False, False, False),
        player_play_row(10, 2, True, False, None, True),
        player_play_row(10, 3, True, True, False, None),
        player_play_row(10, 4, None, None, False, False),
        player_play_row(10, 5, False, False, False, False),
        player_play_row(20, 3, False, None, True, False),
        player_play_row(40, 3, False, False, True, False),
        player_play_row(50, 2, False, False, False, True),
    ],
    "games": [dict(game_id=1, week_no=1)],
}


def messy_tables(seed: int) -> Tables:
    """Generate tables with nulls, duplicates, ties and skew (a third of the frames in one play)."""
    rng = random.Random(seed)

    def maybe_null(value, null_probability=0.1):
        return None if rng.random() < null_probability else value

    def random_measure(low, high):
        return maybe_null(rng.randint(4 * low, 4 * high) / 4, 0.15)

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    play_keys = [
        dict(game_id=2**40 + game, play_id=play_id)
        for game in range(6)
        for play_id in range(8)
    ]
    events = [None] * 40 + [
        "ball_snap",
        "autoevent_ballsnap",
        "BALL_SNAP",
        "ball_snap ",
        "handoff",
    ]
    tracking = []
    for key in rng.choices(play_keys[:-3], k=4000) + [play_keys[0]] * 2000:
        frame_id = rng.randint(-2, 12)
        start_time = MIDNIGHT - 4 * FRAME_INTERVAL if key["play_id"] == 3 else EVENING
        tracking.append(
            {
                **key,
                "player_id": maybe_null(rng.randint(1, 16)),
                "frame_id": frame_id,
                "frame_time": maybe_null(start_time + frame_id * FRAME_INTERVAL, 0.03),
                "club": rng.choice(
                    ["AAA"] * 12 + ["football", "football", "Football", "", None]
                ),
                "play_direction": rng.choice(
                    ["left", "right", "LEFT"][key["play_id"] % 3 :]
                ),
                **dict(
                    x=random_measure(0, 3),
                    y=random_measure(0, 3),
                    s=random_measure(0, 9),
                    a=random_measure(0, 4),
                ),
                **dict(dis=random_measure(0, 2), dir=random_measure(-400, 800)),
                "event_name": rng.choice(events) if frame_id > 5 else None,
                "file_week": rng.randint(1, 3),
            }
        )

    formations = ["SHOTGUN"] * 3 + ["Shotgun", "SHOTGUN ", "", "Ａ", "\U0001d400", None]
    alignments = ["2x2", "2x2", "3x1", "3×1", None]
    plays = [
        play(key["play_id"], rng.choice(formations), rng.choice(alignments))
        | key
        | dict(
            possession_club=rng.choice(["AAA", "BBB", None]),
            play_description='a "b", c\\',
        )
        for key in play_keys
        if key["play_id"] != 5
    ]
    player_play = [
        player_play_row(
            key["play_id"],
            player_id,
            *(maybe_null(rng.random() < 0.2, 0.2) for _ in range(4)),
        )
        | key
        for key in play_keys
        for player_id in rng.sample(range(1, 17), rng.choice([0, 10, 14, 14, 16]))
    ]
    positions = "QB RB RB FB TE TE TE WR WR C T CB wr".split()
    weeks = [1, 2, None, 8, 9]
    tables = {
        "tracking": add_duplicates(tracking),
        "plays": add_duplicates(plays),
        "player_play": add_duplicates(player_play),
        "players": roster(*positions, "WR ", None),
        "games": [
            dict(game_id=2**40 + game, week_no=week) for game, week in enumerate(weeks)
        ],
    }
    return {**tables, "csv_lines": corrupt_lines(as_csv_lines(tables, rng), rng)}


def as_csv_lines(tables: Tables, rng: random.Random) -> list[dict]:
    """Serialize tables as two CSV deliveries with random column order, quoting and value formats."""

    def format_field(value) -> str:
        if value is None:
            text = rng.choice(["", "NA"])
        elif isinstance(value, bool):
            text = rng.choice(
                [str(value), str(value).upper(), str(value).lower(), str(int(value))]
            )
        else:
            text = str(value)
        needs_quotes = "," in text or '"' in text or rng.random() < 0.05
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = {
        f"{name}.csv": (name, tables[name])
        for name in SEASON_TABLES
        if name != "tracking"
    }
    for week in range(1, 10):
        rows = [row for row in tables["tracking"] if row["file_week"] == week]
        files[f"tracking_week_{week}.csv"] = ("tracking", rows)

    lines = []
    for delivery_index in (0, 1):
        for file_name, (name, rows) in files.items():
            header = [
                column for column in SEASON_TABLES[name].names if column != "file_week"
            ]
            header = rng.sample([*header, "note"], len(header) + 1)
            line_texts = [",".join(header)]
            line_texts += [
                ",".join(format_field(row.get(c)) for c in header)
                for row in rows[delivery_index::2]
            ]
            lines += csv_file(file_name, *line_texts, delivery_id=delivery_index + 1)
    return lines


def corrupt_lines(lines: list[dict], rng: random.Random) -> list[dict]:
    """Corrupt about 5% of data lines by truncating them, blanking them or inserting a character."""

    def corrupt_text(text: str) -> str:
        offset = rng.randint(0, len(text))
        return rng.choice(
            [text[:offset], "", text[:offset] + rng.choice('", x-.9') + text[offset:]]
        )

    return [
        (
            {**line, "line_text": corrupt_text(line["line_text"])}
            if line["line_no"] > 1 and rng.random() < 0.05
            else line
        )
        for line in lines
    ]


def csv_file(file_name: str, *line_texts: str, delivery_id: int = 1) -> list[dict]:
    """Build the csv_lines rows for one file, with line numbers starting at 1."""
    return [
        dict(
            delivery_id=delivery_id,
            file_name=file_name,
            line_no=line_no,
            line_text=text,
        )
        for line_no, text in enumerate(line_texts, start=1)
    ]
