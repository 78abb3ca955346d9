"""DuckDB SQL equivalents of the audit jobs."""

from snapsight.plans.features_sql import DATED_FRAMES, LABELED_EXAMPLES, MEASURE_VALUES


def _duplicate_keys_sql(table: str, keys: str, compare_columns: str = "*") -> str:
    return f"""
    SELECT '{table}' AS table_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS row_count,
        count(*) AS key_count, count(*) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (versions > 1) AS conflicting_keys,
        CAST(coalesce(max(copies), 0) AS BIGINT) AS max_rows_per_key
    FROM (
        SELECT sum(copies) AS copies, count(*) AS versions
        FROM (SELECT {compare_columns}, count(*) AS copies FROM {table} GROUP BY ALL)
        GROUP BY {keys}
    )
    """


REPEATED_KEY_AUDIT = " UNION ALL ".join(
    [
        _duplicate_keys_sql(
            "tracking", "game_id, play_id, player_id, frame_id", "* EXCLUDE (file_week)"
        ),
        _duplicate_keys_sql("plays", "game_id, play_id"),
        _duplicate_keys_sql("player_play", "game_id, play_id, player_id"),
        _duplicate_keys_sql("players", "player_id"),
    ]
)

DROPPED_FRAME_AUDIT = f"""
SELECT file_week,
    CASE
        WHEN frame_time IS NULL THEN 'no_time'
        WHEN listed IS NULL THEN 'unknown_play'
        WHEN club = 'football' THEN 'ball'
        WHEN club IS NULL THEN 'no_club'
        WHEN player_id IS NULL THEN 'no_player_id'
        WHEN players.player_id IS NULL THEN 'not_on_roster'
        WHEN (roster_position IN ('QB', 'RB', 'FB', 'TE', 'WR')) IS NOT TRUE THEN 'other_position'
        WHEN snap_frame IS NULL THEN 'no_snap'
        WHEN frame_id >= snap_frame THEN 'from_snap_on'
        ELSE 'used'
    END AS outcome,
    count(*) AS row_count
FROM ({DATED_FRAMES})
LEFT JOIN (SELECT DISTINCT game_id, play_id, true AS listed FROM plays) USING (game_id, play_id)
LEFT JOIN players USING (player_id)
GROUP BY ALL
"""

PLAY_COVERAGE_AUDIT = """
WITH mentions AS (
    SELECT *, 'tracking' AS source FROM tracking
    UNION ALL BY NAME
    SELECT game_id, play_id, 'plays' AS source FROM plays
    UNION ALL BY NAME
    SELECT game_id, play_id, player_id, 'player_play' AS source FROM player_play
)
SELECT game_id, play_id,
    bool_or(source = 'plays') AS in_plays,
    count(games.game_id) > 0 AS in_games,
    count(DISTINCT player_id) FILTER (source = 'player_play') AS charted_players,
    count(*) FILTER (source = 'tracking') AS tracking_rows,
    count(DISTINCT player_id) FILTER (source = 'tracking') AS tracked_players,
    count(DISTINCT CAST(frame_time AS DATE)) AS date_count,
    count(*) FILTER (file_week > week_no) AS late_rows,
    count(*) FILTER (event_name IN ('ball_snap', 'autoevent_ballsnap')) > 0 AS has_snap,
    count(*) FILTER (club = 'football') > 0 AS has_ball
FROM mentions LEFT JOIN games USING (game_id)
GROUP BY game_id, play_id
"""

MISSING_FEATURE_AUDIT = f"""
SELECT game_id, play_id, player_id, play_date, roster_position, label,
    string_agg(feature, ',' ORDER BY slot) AS missing_features,
    CAST(count(*) AS INTEGER) AS missing_count
FROM ({MEASURE_VALUES})
WHERE value IS NULL
GROUP BY ALL
"""

LOST_LABEL_AUDIT = f"""
WITH charted AS (
    SELECT game_id, play_id, count(DISTINCT player_id) AS players
    FROM player_play WHERE was_targeted_receiver OR had_rush_attempt GROUP BY ALL
), labeled AS (
    SELECT game_id, play_id, count(DISTINCT player_id) AS players
    FROM ({LABELED_EXAMPLES}) WHERE label = 1 GROUP BY ALL
)
SELECT coalesce(charted.players, 0) AS recipients,
    coalesce(labeled.players, 0) AS labeled_recipients, count(*) AS play_count
FROM (SELECT DISTINCT game_id, play_id FROM plays)
LEFT JOIN charted USING (game_id, play_id)
LEFT JOIN labeled USING (game_id, play_id)
GROUP BY ALL
"""
