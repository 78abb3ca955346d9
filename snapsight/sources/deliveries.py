"""Parse CSV deliveries into typed tables, accepting each line or rejecting it with a reason.

A delivery is one league's folder of ``games.csv``, ``players.csv``, ``plays.csv``,
``player_play.csv`` and weekly ``tracking_week_<n>.csv`` files. Each line is parsed using its own
file's header, so files may reorder, add or omit columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    coalesce,
    col,
    count,
    create_map,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_substr,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField

from snapsight.columns import PLAY_KEY, PLAYER_PLAY_KEY
from snapsight.functions.csv_text import parse_value, split_fields
from snapsight.operators.joins import lookup_join, union_all
from snapsight.operators.projections import select_with_pushdown_barrier
from snapsight.sizing import ensure_parallelism
from snapsight.sources import files
from snapsight.sources.csv_folder import read_csv_lines
from snapsight.sources.schemas import SEASON_TABLES
from snapsight.sources.season import read_table, table_path

FILE_KEY = ("delivery_id", "file_name")
LINE_KEY = (*FILE_KEY, "line_no")
REJECTION_COLUMNS = (*LINE_KEY, "reason", "column_name", "line_text")

# Deduplication keys by table: a later line replaces an earlier one with the same key.
TABLE_KEYS = {
    "games": ("game_id",),
    "players": ("player_id",),
    "plays": PLAY_KEY,
    "player_play": PLAYER_PLAY_KEY,
}

# Maps the commonly used camelCase headers to schema column names.
CAMEL_CASE_HEADERS = {
    "gameId": "game_id",
    "playId": "play_id",
    "nflId": "player_id",
    "frameId": "frame_id",
    "time": "frame_time",
    "playDirection": "play_direction",
    "event": "event_name",
    "offenseFormation": "offense_formation",
    "receiverAlignment": "receiver_alignment",
    "inMotionAtBallSnap": "in_motion_at_ball_snap",
    "shiftSinceLineset": "shift_since_lineset",
    "wasTargettedReceiver": "was_targeted_receiver",
    "hadRushAttempt": "had_rush_attempt",
    "position": "roster_position",
    "week": "week_no",
}


@dataclass(frozen=True)
class CsvLayout:
    """CSV format settings for a data provider.

    Attributes:
        null_token: String to parse as null, in addition to empty fields.
        header_aliases: Mapping from header names to schema column names.
        weeks: The number of weekly tracking files. Files with other names are ignored.
    """

    null_token: str = "NA"
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    weeks: int = 9

    def belongs_to(self, *tables: str) -> Column:
        """Check whether the row's ``file_name`` belongs to one of the given tables."""
        file_names = []
        for table in tables:
            weekly_files = [
                f"tracking_week_{week}.csv" for week in range(1, self.weeks + 1)
            ]
            file_names += weekly_files if table == "tracking" else [f"{table}.csv"]
        return col("file_name").isin(file_names)

    def without_nulls(self, text: Column) -> Column:
        """Replace empty strings and the null token with null."""
        return when(~text.isin("", self.null_token), text)

    def positions_of(self, columns: list[str]) -> Column:
        """Return each column's zero-based index in the row's ``header``, or -1 if missing."""
        header = col("header")
        if self.header_aliases:
            aliases = create_map(*map(lit, chain(*self.header_aliases.items())))
            header = transform(header, lambda name: coalesce(aliases[name], name))
        positions = transform(
            lit(columns), lambda name: array_position(header, name) - 1
        )
        return positions.cast("array<int>")


@dataclass(frozen=True)
class Deliveries:
    """CSV files as rows of ``delivery_id``, ``file_name``, ``line_no`` and ``line_text``.

    Attributes:
        lines: The raw lines. Line 1 of each file is its header, and multiline records are not
            supported. An optional ``source`` column identifies each delivery's origin.
        layout: CSV format settings.
        skipped_files: ``delivery_id`` and ``file_name`` of files to skip, if any.
    """

    lines: DataFrame
    layout: CsvLayout = field(default_factory=CsvLayout)
    skipped_files: DataFrame | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, layout: CsvLayout | None = None
    ) -> Deliveries:
        """Load deliveries from a folder, detecting the storage format.

        Reads the ``csv_lines.parquet`` table if it exists, and otherwise the raw CSV files, located
        either directly in the folder or in one subfolder per delivery.
        """
        parquet_path = table_path(folder, "csv_lines")
        if files.exists(spark, parquet_path):
            source = lit(files.qualified(spark, parquet_path))
            lines_df = read_table(spark, folder, "csv_lines").withColumn(
                "source", source
            )
        else:
            lines_df = read_csv_lines(spark, folder)
        return cls(lines_df, layout or CsvLayout())

    def manifest(self) -> DataFrame:
        """Return one row per season table file, with its ``source`` and content ``fingerprint``."""
        source = (
            col("source")
            if "source" in self.lines.columns
            else lit(None).cast("string")
        )
        return (
            self.lines.filter(self.layout.belongs_to(*SEASON_TABLES))
            .groupBy(*FILE_KEY, source.alias("source"))
            .agg(bit_xor(xxhash64("line_no", "line_text")).alias("fingerprint"))
        )

    def headers(self, *tables: str) -> DataFrame:
        """Return one row per file of the given tables, with its ``header`` fields as an array."""
        headers_df = self.lines.filter(
            self.layout.belongs_to(*tables) & (col("line_no") == 1)
        )
        if self.skipped_files is not None:
            headers_df = headers_df.join(
                self.skipped_files, list(FILE_KEY), "left_anti"
            )
        return headers_df.select(
            *FILE_KEY, split_fields(col("line_text")).alias("header")
        )

    def split_lines(self, *tables: str, **header_exprs: Column) -> DataFrame:
        """Split non-empty data lines into a ``fields`` array, which is null for malformed lines.

        ``header_exprs`` are evaluated once per file against its ``header`` and joined to each line.
        """
        is_data = (col("line_no") > 1) & (col("line_text") != "")
        lines_df = self.lines.filter(self.layout.belongs_to(*tables) & is_data)
        headers_df = self.headers(*tables).withColumns(
            {"width": size("header"), **header_exprs}
        )
        partitioned_df = (
            ensure_parallelism(lines_df) if "tracking" in tables else lines_df
        )
        return (
            lookup_join(
                partitioned_df,
                headers_df.drop("header"),
                FILE_KEY,
                "inner",
                key_source=lines_df,
            )
            .withColumn("fields", split_fields(col("line_text")))
            .withColumn("fields", when(size("fields") == col("width"), col("fields")))
        )

    def judge(self, table: str) -> DataFrame:
        """Return every data line of one table with its parsed values and validation result.

        ``reason`` is null for accepted lines. Otherwise it is the first failed check, in the order
        ``malformed``, ``bad_value``, ``missing_key``. ``column_name`` is the first column to fail
        that check. Only rejected lines retain their ``line_text``.
        """
        schema = SEASON_TABLES[table]
        csv_columns = [column for column in schema if column.name != "file_week"]
        lines_df = self.split_lines(
            table,
            positions=self.layout.positions_of([column.name for column in csv_columns]),
            file_week=regexp_substr("file_name", lit(r"\d+")).cast("int"),
        )
        ordered_fields = transform(
            "positions", lambda pos: self.layout.without_nulls(get("fields", pos))
        )
        raw_values = {
            column.name: get("texts", i) for i, column in enumerate(csv_columns)
        }
        validated_df = (
            lines_df.withColumns(
                {"texts": ordered_fields, "malformed": isnull("fields")}
            )
            .withColumns(
                {
                    c.name: parse_value(raw_values[c.name], c.dataType)
                    for c in csv_columns
                }
            )
            .withColumns(_first_invalid_columns(csv_columns, raw_values))
            .withColumns(_rejection_expressions())
        )
        return select_with_pushdown_barrier(
            validated_df, *REJECTION_COLUMNS, *schema.names
        )

    def accepted(self, table: str) -> DataFrame:
        """Return one typed row per accepted line of the table, with ``LINE_KEY`` columns first."""
        return accepted_lines(self.judge(table), table)

    def rejected(self, *tables: str) -> DataFrame:
        """Return rejected lines with their reason and failing column. Defaults to all tables."""
        return union_all(
            rejected_lines(self.judge(name)) for name in tables or SEASON_TABLES
        )


def accepted_lines(validated_df: DataFrame, table: str) -> DataFrame:
    """Return the line keys and typed values of the table's lines that passed validation."""
    return validated_df.filter(col("reason").isNull()).select(
        *LINE_KEY, *SEASON_TABLES[table].names
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their reason and failing column."""
    return validated_df.filter(col("reason").isNotNull()).select(*REJECTION_COLUMNS)


def latest_lines(accepted_df: DataFrame, table: str) -> DataFrame:
    """Return the latest row per key by delivery and line number, with a ``source_lines`` count."""
    keys = TABLE_KEYS[table]
    value_columns = [name for name in SEASON_TABLES[table].names if name not in keys]
    latest = max_by(struct(*value_columns), struct("delivery_id", "line_no"))
    return (
        accepted_df.groupBy(*keys)
        .agg(latest.alias("latest"), count("*").alias("source_lines"))
        .select(*keys, "latest.*", "source_lines")
    )


def _first_invalid_columns(
    columns: list[StructField], raw_values: dict[str, Column]
) -> dict[str, Column]:
    """Build expressions naming the first unparseable column and the first null required column."""
    parse_errors = [
        when(isnull(c.name) & isnotnull(raw_values[c.name]), c.name)
        for c in columns
        if c.dataType != StringType()
    ]
    missing_required = [when(isnull(c.name), c.name) for c in columns if not c.nullable]
    return {
        "unreadable": coalesce(*parse_errors),
        "missing": coalesce(*missing_required),
    }


def _rejection_expressions() -> dict[str, Column]:
    is_malformed = col("malformed")
    reason = (
        when(is_malformed, "malformed")
        .when(col("unreadable").isNotNull(), "bad_value")
        .when(col("missing").isNotNull(), "missing_key")
    )
    return {
        "reason": reason,
        "column_name": when(~is_malformed, coalesce("unreadable", "missing")),
        "line_text": when(reason.isNotNull(), col("line_text")),
    }
