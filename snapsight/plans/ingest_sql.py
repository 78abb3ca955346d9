"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from pyspark.sql.types import StructField

from snapsight.plans.features_sql import LABELED_EXAMPLES
from snapsight.sources.schemas import SEASON_TABLES

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_DATE = r"\d{4}-\d\d-\d\d"

# Maps each Spark type to its DuckDB type and a regex matching valid input values.
_TYPES = {
    "bigint": ("BIGINT", r"-?\d+"),
    "int": ("INTEGER", r"-?\d+"),
    "double": ("DOUBLE", r"-?\d+(\.\d+)?"),
    "boolean": ("BOOLEAN", "(?i)true|false|1|0"),
    "date": ("DATE", _DATE),
    "timestamp_ntz": ("TIMESTAMP", _DATE + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"),
    "string": ("VARCHAR", "(?s).*"),
}

_SPLIT_LINES = rf"""
SELECT *, regexp_extract(file_name, '^tracking|^[a-z_]+') AS table_name,
    CASE WHEN regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') THEN list_transform(
        regexp_extract_all(line_text || ',', '({_FIELD}),', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) END AS fields
FROM csv_lines
WHERE regexp_full_match(file_name, '(games|players|plays|player_play|tracking_week_[1-9])\.csv')
"""

_HEADERS = f"""
SELECT delivery_id, file_name, fields AS header FROM ({_SPLIT_LINES}) WHERE line_no = 1
"""

_DATA_LINES = f"""
SELECT *, (len(fields) = len(header)) IS TRUE AS is_sound
FROM ({_SPLIT_LINES}) JOIN ({_HEADERS}) USING (delivery_id, file_name)
WHERE line_no > 1 AND line_text <> ''
"""


def _field_text_sql(column: StructField) -> str:
    return f"nullif(nullif(fields[list_position(header, '{column.name}')], ''), 'NA')"


def _cast_sql(text: str, spark_type: str) -> str:
    sql_type, pattern = _TYPES[spark_type]
    return f"if(regexp_full_match({text}, '{pattern}'), TRY_CAST({text} AS {sql_type}), NULL)"


def _validated_lines_sql(table: str) -> str:
    """Build SQL for the table's data lines with typed values, ``reason`` and ``column_name``."""
    columns = [column for column in SEASON_TABLES[table] if column.name != "file_week"]
    casts = (
        f"{_cast_sql(_field_text_sql(c), c.dataType.simpleString())} AS {c.name}"
        for c in columns
    )
    bad_value_cases = (
        f"WHEN {_field_text_sql(c)} IS NOT NULL AND {c.name} IS NULL THEN '{c.name}'"
        for c in columns
    )
    missing_key_cases = (
        f"WHEN {c.name} IS NULL THEN '{c.name}'" for c in columns if not c.nullable
    )
    return rf"""
    SELECT *, TRY_CAST(regexp_extract(file_name, '\d') AS INTEGER) AS file_week,
        CASE {" ".join(bad_value_cases)} END AS unreadable, CASE {" ".join(missing_key_cases)} END AS missing,
        CASE WHEN NOT is_sound THEN 'malformed' WHEN unreadable IS NOT NULL THEN 'bad_value'
            WHEN missing IS NOT NULL THEN 'missing_key' END AS reason,
        CASE WHEN is_sound THEN coalesce(unreadable, missing) END AS column_name
    FROM (SELECT *, {", ".join(casts)} FROM ({_DATA_LINES}) WHERE table_name = '{table}')
    """


def _latest_lines_sql(table: str, keys: str) -> str:
    return f"""
    SELECT {", ".join(SEASON_TABLES[table].names)},
        count(*) OVER (PARTITION BY {keys}) AS source_lines
    FROM ({_validated_lines_sql(table)})
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY delivery_id DESC, line_no DESC) = 1
    """


_VERDICTS = " UNION ALL ".join(
    f"SELECT delivery_id, file_name, line_no, reason, column_name, line_text FROM ({_validated_lines_sql(name)})"
    for name in SEASON_TABLES
)

CSV_LOAD_TABLES = f"""
SELECT delivery_id, file_name, count(line_no) AS data_lines,
    count(line_no) FILTER (reason IS NULL) AS loaded_rows, count(reason) AS rejected_lines
FROM ({_HEADERS}) LEFT JOIN ({_VERDICTS}) USING (delivery_id, file_name)
GROUP BY ALL
"""

CSV_REJECTED_LINES = f"SELECT * FROM ({_VERDICTS}) WHERE reason IS NOT NULL"

TRACKING_CSV_LOAD = f"""
SELECT delivery_id, file_week, line_no, game_id, play_id, player_id, frame_id, frame_time,
    CAST(frame_time AS DATE) AS play_date, club, play_direction, x, y, s, a, dis, dir, event_name
FROM ({_validated_lines_sql("tracking")})
WHERE reason IS NULL
"""

PLAYS_CSV_LOAD = _latest_lines_sql("plays", "game_id, play_id")

PLAYER_PLAY_CSV_LOAD = _latest_lines_sql("player_play", "game_id, play_id, player_id")

CSV_TO_LABELED_EXAMPLES = f"""
WITH tracking AS MATERIALIZED ({TRACKING_CSV_LOAD}),
    plays AS MATERIALIZED ({PLAYS_CSV_LOAD}),
    player_play AS MATERIALIZED ({PLAYER_PLAY_CSV_LOAD}),
    players AS MATERIALIZED ({_latest_lines_sql("players", "player_id")})
{LABELED_EXAMPLES}
"""

CSV_SCHEMA_INFERENCE = rf"""
WITH named AS (
    SELECT delivery_id, file_name, unnest(header) AS column_name,
        CAST(generate_subscripts(header, 1) AS INTEGER) AS column_no
    FROM ({_HEADERS})
), cells AS (
    SELECT delivery_id, file_name, unnest(fields) AS text,
        CAST(generate_subscripts(fields, 1) AS INTEGER) AS column_no
    FROM ({_DATA_LINES})
    WHERE is_sound
), fits AS (
    SELECT delivery_id, file_name, column_no,
        CASE WHEN bool_and(regexp_full_match(text, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and({_cast_sql("text", "date")} IS NOT NULL) THEN 'date'
            WHEN bool_and({_cast_sql("text", "timestamp_ntz")} IS NOT NULL) THEN 'timestamp'
        END AS first_fit
    FROM cells
    WHERE text NOT IN ('', 'NA')
    GROUP BY ALL
)
SELECT delivery_id, file_name, column_no, column_name,
    coalesce(first_fit, 'string') AS inferred_type,
    CASE WHEN bool_or(text = 'NA') THEN 'string' ELSE inferred_type END AS type_if_na_is_text,
    count(*) FILTER (text IN ('', 'NA')) AS null_count
FROM named
LEFT JOIN fits USING (delivery_id, file_name, column_no)
LEFT JOIN cells USING (delivery_id, file_name, column_no)
GROUP BY delivery_id, file_name, column_no, column_name, first_fit
"""
