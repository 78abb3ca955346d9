"""DuckDB batch queries that compute the final state of the incrementally maintained tables."""

from snapsight.plans.features_sql import LABELED_EXAMPLES, PRESNAP_FEATURES

STREAM_TRACKING_APPEND = """
SELECT game_id, CAST(frame_time AS DATE) AS play_date, count(*) AS row_count,
    count(*) FILTER (club = 'football') AS ball_rows, count(DISTINCT play_id) AS play_count,
    max(frame_time) AS last_frame_time
FROM tracking
GROUP BY ALL
"""

STREAM_SNAP_FRAMES = """
SELECT game_id, play_id, CAST(frame_time AS DATE) AS play_date,
    frame_id AS snap_frame, frame_time AS snap_time
FROM tracking
WHERE event_name IN ('ball_snap', 'autoevent_ballsnap') AND frame_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, play_date ORDER BY frame_id, frame_time
) = 1
"""

STREAM_PRESNAP_FEATURES = PRESNAP_FEATURES

WEEKLY_EXAMPLES_UPSERT = f"""
SELECT *
FROM ({LABELED_EXAMPLES})
JOIN (
    SELECT game_id, play_id, max(file_week) AS last_file_week FROM tracking GROUP BY ALL
) USING (game_id, play_id)
"""

TRACKING_MERGE_CORRECTIONS = """
SELECT game_id, play_id, player_id, frame_id, x, y, s, a, dis, dir, file_week,
    min(file_week) OVER (PARTITION BY game_id, play_id, player_id, frame_id) AS first_file_week
FROM tracking
WHERE player_id IS NOT NULL OR club = 'football'
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, player_id, frame_id
    ORDER BY file_week DESC, x DESC NULLS LAST, y DESC NULLS LAST, s DESC NULLS LAST,
        a DESC NULLS LAST, dis DESC NULLS LAST, dir DESC NULLS LAST
) = 1
"""
