"""Tests for reading CSV deliveries. All input lines, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from itertools import groupby
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DataType, StringType

from snapsight.functions.csv_text import parse_value, split_fields
from snapsight.operators.examples import labeled_examples
from snapsight.plans import ingest
from snapsight.sources import files
from snapsight.sources.csv_folder import DeliveryIdConflictError, read_csv_lines
from snapsight.sources.csv_inference import infer_column_types
from snapsight.sources.csv_scan import read_csv, read_csv_shards
from snapsight.sources.deliveries import (
    CAMEL_CASE_HEADERS,
    CsvLayout,
    Deliveries,
    latest_lines,
)
from snapsight.sources.literals import create_small_dataframe
from snapsight.sources.schemas import CSV_LINES, PLAYERS, SEASON_TABLES
from snapsight.sources.warehouse import Warehouse, load_warehouse
from tests.helpers import assert_same_rows, rows_by, values
from tests.samples import (
    HANDCRAFTED_TABLES,
    as_csv_lines,
    csv_file,
    corrupt_lines,
    make_season,
)


def make_deliveries(spark, lines, **layout):
    return Deliveries(
        create_small_dataframe(spark, lines, CSV_LINES), CsvLayout(**layout)
    )


def make_text_df(spark, texts):
    records = [{"no": index, "text": text} for index, text in enumerate(texts)]
    return create_small_dataframe(spark, records, "no int, text string")


def write_files(root_dir: Path, lines: list[dict], line_end: str = "\n") -> str:
    for (delivery_id, file_name), file_lines in groupby(
        lines, lambda x: (x["delivery_id"], x["file_name"])
    ):
        (root_dir / str(delivery_id)).mkdir(parents=True, exist_ok=True)
        content = "".join(line["line_text"] + line_end for line in file_lines)
        (root_dir / str(delivery_id) / file_name).write_bytes(content.encode())
    return str(root_dir)


def test_fields_from_python_csv_writer_round_trip(spark):
    rng = random.Random(4)
    records = [
        [
            "".join(rng.choices('a",\\ é\U0001f3c8 ', k=rng.randint(0, 6)))
            for _ in range(4)
        ]
        for _ in range(2_000)
    ]
    records.append(['say "go", ' * 20_000, "x" * 200_000, *["1"] * 5_000])
    lines = []
    for record in records:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        lines.append(buffer.getvalue())
    fields = transform(
        split_fields(col("text")), lambda text: parse_value(text, StringType())
    )
    assert values(make_text_df(spark, lines).select("no", fields.alias("f"))) == list(
        enumerate(records)
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_lines = [
        '1,"open',
        '"a"b,2',
        'a"b,2',
        ' "a",2',
        '"a" ,2',
        '"',
        '"a""',
        '"x' + "y" * 100_000,
    ]
    assert (
        make_text_df(spark, malformed_lines)
        .filter(split_fields(col("text")).isNotNull())
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "int",
            {"7": 7, "-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", " 1", "٣"],
        ),
        (
            "long",
            {"-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1e3", "-", "1\n"],
        ),
        (
            "double",
            {"3": 3.0, "-0.25": -0.25},
            ["1..2", "1e3", "NaN", "1.5d", "9" * 400, "1 "],
        ),
        (
            "boolean",
            {"TRUE": True, "fAlSe": False, "1": True, "0": False},
            ["t", "yes", "2", "01"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-9-8",
                "09/08/2024",
                "0000-01-01",
                "2024-09-08 00:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2024-09-08 17:04:22": datetime(2024, 9, 8, 17, 4, 22),
                "2024-09-29 02:30:00.3": datetime(2024, 9, 29, 2, 30, 0, 300_000),
                "2024-09-08 23:59:59.9999999999": datetime(
                    2024, 9, 8, 23, 59, 59, 999_999
                ),
            },
            [
                "2024-09-08",
                "2024-09-08T17:04:22",
                "2024-09-08 24:00:00",
                "2024-09-08 17:04:22.",
            ],
        ),
    ],
)
def test_parse_value_enforces_strict_format_per_type(spark, kind, accepted, refused):
    value_col = parse_value(col("text"), DataType.fromDDL(kind)).alias("value")
    parsed_df = make_text_df(spark, [*accepted, *refused]).select("text", value_col)
    assert dict(values(parsed_df)) == {**accepted, **dict.fromkeys(refused)}


def test_rejected_lines_report_first_error_reason_and_column(spark):
    header = "birth_date,weight,extra,player_id"
    expected_errors = {
        "2000-01-02,200,anything,1": None,
        'NA,"",NA,"2"': None,
        "": None,
        "2000-01-02,200,3": ("malformed", None),
        'soon,200,"x,4': ("malformed", None),
        "soon,heavy,,5": ("bad_value", "weight"),
        "soon,200,,NA": ("bad_value", "birth_date"),
        ',,,"NA"': ("missing_key", "player_id"),
        header: ("bad_value", "player_id"),
    }
    lines = csv_file("players.csv", header, *expected_errors) + csv_file(
        "notes.csv", "a", '"'
    )
    deliveries = make_deliveries(
        spark, lines + csv_file("tracking_week_10.csv", "a", '"')
    )
    rejected_by_text = rows_by(deliveries.rejected(), "line_text")
    assert {
        text: (row.reason, row.column_name) for text, row in rejected_by_text.items()
    } == {text: error for text, error in expected_errors.items() if error}
    assert values(
        deliveries.accepted("players"), "line_no", "player_id", "weight", "height"
    ) == [
        (2, 1, 200, None),
        (3, 2, None, None),
    ]


def test_deduplication_keeps_entire_latest_accepted_row_per_key(spark):
    header = "player_id,weight,roster_position"
    lines = csv_file(
        "players.csv", header, "1,200,QB", "1,210,QB", "1,220,QB", delivery_id=1
    )
    lines += csv_file("players.csv", header, "1,NA,TE", "1,heavy,WR", delivery_id=2)
    latest_df = latest_lines(
        make_deliveries(spark, lines).accepted("players"), "players"
    )
    assert values(latest_df, "weight", "roster_position", "source_lines") == [
        (None, "TE", 4)
    ]


def test_tables_round_trip_with_varied_column_order_quoting_and_formats(spark):
    lines = as_csv_lines(HANDCRAFTED_TABLES, random.Random(1))
    loaded_season = load_warehouse(make_deliveries(spark, lines)).season()
    for name in SEASON_TABLES:
        assert_same_rows(
            loaded_season.table(name),
            make_season(spark, **HANDCRAFTED_TABLES).table(name),
        )


def test_camel_case_headers_produce_same_examples(spark):
    alias_by_column = {column: alias for alias, column in CAMEL_CASE_HEADERS.items()}
    lines = as_csv_lines(HANDCRAFTED_TABLES, random.Random(2))
    for line in lines:
        if line["line_no"] == 1:
            line["line_text"] = ",".join(
                alias_by_column.get(n, n) for n in line["line_text"].split(",")
            )
    loaded_season = load_warehouse(
        make_deliveries(spark, lines, header_aliases=CAMEL_CASE_HEADERS)
    ).season()
    assert_same_rows(
        labeled_examples(loaded_season),
        labeled_examples(make_season(spark, **HANDCRAFTED_TABLES)),
    )


def test_types_are_inferred_from_all_values(spark):
    lines = csv_file(
        "games.csv",
        'count,ratio,huge,flag,bit,day,moment,mixed,"a ""b"""',
        "1,1,1234567890123456789,TRUE,1,2024-02-29,2024-09-08 17:04:22,2024-02-29,",
        "NA,2.5,1,false,true,,2024-09-08 17:04:22.5,2024-09-08 17:04:22,",
        "a line cut short",
    )
    inferred_df = infer_column_types(make_deliveries(spark, lines)).drop(
        "delivery_id", "file_name"
    )
    assert values(inferred_df) == [
        (1, "count", "bigint", "string", 1),
        (2, "ratio", "double", "double", 0),
        (3, "huge", "double", "double", 0),
        (4, "flag", "boolean", "boolean", 0),
        (5, "bit", "string", "string", 0),
        (6, "day", "date", "date", 1),
        (7, "moment", "timestamp", "timestamp", 0),
        (8, "mixed", "string", "string", 0),
        (9, 'a "b"', "string", "string", 2),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, line_end, like_large_data
):
    line_texts = [
        f"{no},{'é' * (no % 50)}" if no % 97 else "" for no in range(1, 9_000)
    ]
    lines = csv_file("plays.csv", *line_texts, delivery_id=7) + csv_file(
        "games.csv", "header only"
    )
    lines += csv_file("plays.csv", *line_texts[:2_000], delivery_id=12)
    input_dir = write_files(tmp_path / "with space", lines, line_end)
    actual = read_csv_lines(spark, input_dir).drop("source")
    assert_same_rows(actual, create_small_dataframe(spark, lines, CSV_LINES))


def test_each_subdirectory_gets_distinct_delivery_id(spark, tmp_path):
    input_dir = tmp_path / "a+b c"
    for player_id, subdir in enumerate([".", "1", "west", "1 old", "east/late"]):
        write_files(
            input_dir,
            csv_file("players.csv", "player_id", str(player_id), delivery_id=subdir),
        )
    accepted_df = Deliveries.open(spark, str(input_dir)).accepted("players")
    delivery_ids = [
        delivery_id
        for _, delivery_id in values(accepted_df, "player_id", "delivery_id")
    ]
    assert delivery_ids[:2] == [0, 1] and len(set(delivery_ids)) == 5

    write_files(input_dir, csv_file("players.csv", "player_id", delivery_id="01"))
    with pytest.raises(DeliveryIdConflictError, match="Delivery 1 lies in both"):
        Deliveries.open(spark, str(input_dir))


def test_warehouse_loads_second_source_and_reloads_corrected_file(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)

    def load_league(league, *lines):
        write_files(
            tmp_path, csv_file("players.csv", "player_id", *lines, delivery_id=league)
        )
        ledger_df = ingest.csv_load_tables(spark, str(tmp_path / league), warehouse_dir)
        return [
            row[1:]
            for row in values(ledger_df, "delivery_id", "loaded_rows", "rejected_lines")
        ]

    assert load_league("league_a", "1", "two") == [(1, 1)]
    assert load_league("league_b", "7") == [(1, 1), (1, 0)]
    assert values(warehouse.quarantine(), "line_text") == [("two",)]
    assert (
        load_league("league_a", "1", "2", "3")
        == load_league("league_b", "7")
        == [(3, 0), (1, 0)]
    )
    assert values(warehouse.table("players"), "player_id") == [(1,), (2,), (3,), (7,)]
    assert warehouse.quarantine().count() == 0 and len(warehouse.log.batches()) == 3


def test_delivery_id_used_by_another_source_raises_conflict(spark, tmp_path):
    north_dir, south_dir = (
        write_files(tmp_path / name, csv_file("players.csv", "player_id", player_id))
        for name, player_id in (("north", "1"), ("south", "2"))
    )
    ingest.csv_load_tables(spark, north_dir, str(tmp_path / "warehouse"))
    with pytest.raises(
        DeliveryIdConflictError, match="Delivery 1 was loaded from .*north"
    ):
        ingest.csv_load_tables(spark, south_dir, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("table", ["tracking", "plays", "player_play"])
def test_rejected_lines_are_counted_and_quarantined(
    spark, messy_dir, tmp_path, caplog, table
):
    with caplog.at_level("INFO", "snapsight"):
        getattr(ingest, f"{table}_csv_load")(spark, messy_dir, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/{table}/rejected")
    assert_same_rows(rejected_df, Deliveries.open(spark, messy_dir).rejected(table))
    assert f"Set aside {rejected_df.count()} rejected lines" in caplog.text
    assert (
        spark.read.parquet(f"{tmp_path}/{table}/judged").count() > rejected_df.count()
    )


def test_flat_directory_is_read_as_single_delivery(spark, tmp_path):
    (tmp_path / "players.csv").write_text("﻿player_id\n5", encoding="utf-8")
    accepted_df = Deliveries.open(spark, str(tmp_path)).accepted("players")
    assert values(accepted_df, "delivery_id", "line_no", "player_id") == [(0, 2, 5)]


def test_directory_without_csv_files_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No CSV files"):
        Deliveries.open(spark, str(tmp_path))


def test_warehouse_load_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    lines = corrupt_lines(
        as_csv_lines(
            {name: rows * 9 for name, rows in HANDCRAFTED_TABLES.items()}, rng
        ),
        rng,
    )
    first_delivery = make_deliveries(
        spark, [line for line in lines if line["delivery_id"] == 1]
    )
    all_deliveries = Deliveries.open(spark, write_files(tmp_path / "inbox", lines))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        warehouse.load(first_delivery)
    assert warehouse.ledger().count() == warehouse.table("tracking").count() == 0

    for deliveries in (first_delivery, all_deliveries, all_deliveries):
        warehouse.load(deliveries)
    assert len(warehouse.log.batches()) == 2
    assert_same_rows(warehouse.quarantine(), all_deliveries.rejected())
    for name in SEASON_TABLES:
        assert_same_rows(warehouse.table(name), all_deliveries.accepted(name))
    ledger_rows = rows_by(warehouse.ledger(), "delivery_id", "file_name").values()
    assert len(ledger_rows) == 26
    assert (
        sum(row.rejected_lines for row in ledger_rows)
        == warehouse.quarantine().count()
        > 0
    )
    data_lines = [line for line in lines if line["line_no"] > 1 and line["line_text"]]
    assert sum(row.data_lines for row in ledger_rows) == len(data_lines)
    assert warehouse.season().table("games").count() == 1


def test_null_token_allows_numeric_type_inference(spark, tmp_path):
    (tmp_path / "a.csv").write_text("speed\n9.5\nNA\n100.25\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [("speed", "double")]
    assert read_csv(spark, str(tmp_path), null_token="").dtypes == [("speed", "string")]


def test_shard_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'player_id,display_name,weight\n1,"A ""B"", Jr.",200\n'
    )
    (tmp_path / "b.csv").write_text("weight,college,player_id\n210,none,2\n")
    players_df = read_csv_shards(
        spark, [str(path) for path in tmp_path.iterdir()], PLAYERS
    )
    assert values(players_df, "player_id", "display_name", "weight") == [
        (1, 'A "B", Jr.', 200),
        (2, None, 210),
    ]
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), PLAYERS).collect()
