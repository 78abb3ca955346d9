"""DuckDB reference queries for the feature jobs, kept as simple as possible."""

# All tracking rows, with the play date, the snap frame for that play and date, and a pre-snap flag.
DATED_FRAMES = """
SELECT *, coalesce(play_date IS NOT NULL AND frame_id < snap_frame, false) AS is_presnap
FROM (
    SELECT *, CAST(frame_time AS DATE) AS play_date,
        min(frame_id) FILTER (event_name IN ('ball_snap', 'autoevent_ballsnap'))
            OVER (PARTITION BY game_id, play_id, CAST(frame_time AS DATE)) AS snap_frame
    FROM tracking
)
"""

_TRACKED_DATES = """
SELECT DISTINCT game_id, play_id, CAST(frame_time AS DATE) AS play_date FROM tracking
"""

_PRESNAP_PLAYER_FRAMES = f"""
SELECT * FROM ({DATED_FRAMES}) WHERE is_presnap AND player_id IS NOT NULL AND club <> 'football'
"""

PLAY_DATES = f"""
SELECT DISTINCT game_id, play_id, play_date, offense_formation, receiver_alignment
FROM plays LEFT JOIN ({_TRACKED_DATES}) USING (game_id, play_id)
"""

SNAP_FRAMES = """
SELECT game_id, play_id, CAST(frame_time AS DATE) AS play_date, min(frame_id) AS snap_frame
FROM tracking
WHERE event_name IN ('ball_snap', 'autoevent_ballsnap')
GROUP BY ALL
"""

TAG_PRESNAP_FRAMES = f"""
SELECT game_id, play_id, player_id, play_date, frame_id, club, x, y, event_name, file_week,
    CASE WHEN is_presnap THEN 'before_snap' END AS frame_type
FROM ({DATED_FRAMES})
"""

OFFENSE_PRESNAP_FRAMES = f"""
SELECT game_id, play_id, player_id, play_date, frame_id, frames.club, x, y, s, a, dis, dir,
    roster_position, offense_formation, receiver_alignment,
    in_motion_at_ball_snap, shift_since_lineset
FROM ({_PRESNAP_PLAYER_FRAMES}) AS frames
JOIN (SELECT DISTINCT * FROM plays) USING (game_id, play_id)
JOIN players USING (player_id)
LEFT JOIN (SELECT DISTINCT * FROM player_play) USING (game_id, play_id, player_id)
WHERE roster_position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

FRAMES_PER_POSITION = f"""
SELECT roster_position, count(*) AS frames, count(*) FILTER (is_presnap) AS presnap_frames
FROM ({DATED_FRAMES})
JOIN players USING (player_id)
SEMI JOIN plays USING (game_id, play_id)
WHERE frame_time IS NOT NULL AND club <> 'football'
    AND roster_position IN ('QB', 'RB', 'FB', 'TE', 'WR')
GROUP BY ALL
"""

FINAL_POSITIONS = f"""
SELECT game_id, play_id, player_id, play_date,
    frame_id AS final_frame, x AS final_x, y AS final_y, roster_position
FROM ({_PRESNAP_PLAYER_FRAMES}) LEFT JOIN players USING (player_id)
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, player_id, play_date
    ORDER BY frame_id DESC, file_week DESC, x DESC NULLS LAST, y DESC NULLS LAST
) = 1
"""

MOVEMENT_SUMMARY = f"""
SELECT game_id, play_id, player_id, play_date, count(*) AS frames,
    avg(s) AS mean_speed, max(s) AS max_speed,
    avg(a) AS mean_acceleration, max(a) AS max_acceleration,
    sum(dis) AS total_distance,
    avg(dir) AS mean_direction, max(dir) - min(dir) AS change_in_direction
FROM ({_PRESNAP_PLAYER_FRAMES})
GROUP BY ALL
"""

CIRCULAR_HEADING_FEATURES = f"""
WITH angles AS (
    SELECT game_id, play_id, player_id, play_date, dir - 360 * floor(dir / 360) AS angle
    FROM ({OFFENSE_PRESNAP_FRAMES})
    WHERE dir IS NOT NULL
), gaps AS (
    SELECT *, coalesce(lead(angle) OVER track, first_value(angle) OVER track + 360) - angle AS gap
    FROM angles
    WINDOW track AS (PARTITION BY game_id, play_id, player_id, play_date ORDER BY angle)
), means AS (
    SELECT game_id, play_id, player_id, play_date, count(*) AS headings, max(gap) AS widest_gap,
        avg(sin(radians(angle))) AS sine, avg(cos(radians(angle))) AS cosine,
        sqrt(sine * sine + cosine * cosine) AS length
    FROM gaps
    GROUP BY game_id, play_id, player_id, play_date
)
SELECT game_id, play_id, player_id, play_date, headings,
    CASE WHEN length >= 1e-6
        THEN round((degrees(atan2(sine, cosine)) + 360) % 360, 4) % 360 END AS circular_mean,
    CASE WHEN length >= 1e-6 THEN length ELSE 0 END AS steadiness,
    round(360 - widest_gap, 4) AS heading_span
FROM means
"""

PRESNAP_FEATURES = f"""
SELECT game_id, play_id, player_id, play_date, final_x, final_y, mean_speed, max_speed,
    mean_acceleration, max_acceleration, total_distance, mean_direction, change_in_direction,
    in_motion_at_ball_snap, shift_since_lineset,
    offense_formation, receiver_alignment, roster_position
FROM ({FINAL_POSITIONS})
JOIN ({MOVEMENT_SUMMARY}) USING (game_id, play_id, player_id, play_date)
JOIN (SELECT DISTINCT * FROM plays) USING (game_id, play_id)
LEFT JOIN (SELECT DISTINCT * FROM player_play) USING (game_id, play_id, player_id)
WHERE roster_position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

FEATURE_PREVIEW = f"""
SELECT * FROM ({PRESNAP_FEATURES}) ORDER BY game_id, play_id, player_id, play_date LIMIT 10
"""

GOT_BALL_OUTCOMES = f"""
SELECT DISTINCT game_id, play_id, player_id, play_date, was_targeted_receiver, had_rush_attempt,
    was_targeted_receiver OR had_rush_attempt AS got_ball
FROM player_play LEFT JOIN ({_TRACKED_DATES}) USING (game_id, play_id)
"""

LABELED_EXAMPLES = f"""
SELECT features.*, was_targeted_receiver, had_rush_attempt,
    (was_targeted_receiver OR had_rush_attempt) IS TRUE AS got_ball,
    CAST(features.in_motion_at_ball_snap IS TRUE AS DOUBLE) AS in_motion_numeric,
    CAST(features.shift_since_lineset IS TRUE AS DOUBLE) AS shift_numeric,
    CAST(got_ball AS DOUBLE) AS label
FROM ({PRESNAP_FEATURES}) AS features
LEFT JOIN (SELECT DISTINCT * FROM player_play) USING (game_id, play_id, player_id)
"""

COMPLETE_EXAMPLES = f"""
SELECT * FROM ({LABELED_EXAMPLES})
WHERE final_x + final_y + mean_speed + max_speed + mean_acceleration + max_acceleration
    + total_distance + mean_direction + change_in_direction IS NOT NULL
"""

MEASURE_NAMES = """[
    'final_x', 'final_y', 'mean_speed', 'max_speed', 'mean_acceleration',
    'max_acceleration', 'total_distance', 'mean_direction', 'change_in_direction'
]"""

# One row per example and measure, with the measure's index in the feature vector.
MEASURE_VALUES = f"""
SELECT game_id, play_id, player_id, play_date, roster_position, label,
    unnest(range(9)) AS slot,
    unnest({MEASURE_NAMES}) AS feature,
    unnest([final_x, final_y, mean_speed, max_speed, mean_acceleration,
        max_acceleration, total_distance, mean_direction, change_in_direction]) AS value
FROM ({LABELED_EXAMPLES})
"""

NEAREST_DEFENDER_FEATURES = f"""
WITH kept AS (
    FROM ({TAG_PRESNAP_FRAMES})
    WHERE frame_type = 'before_snap' AND club <> 'football'
      AND player_id IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, play_id, play_date, player_id, frame_id
        ORDER BY file_week DESC, x DESC, y DESC, club DESC
    )
),
nearest AS (
    SELECT game_id, play_id, own.player_id, play_date, frame_id, other.player_id AS defender_id,
           (other.x - own.x) * (other.x - own.x) + (other.y - own.y) * (other.y - own.y) AS squared
    FROM kept own JOIN kept other USING (game_id, play_id, play_date, frame_id)
    WHERE own.club <> other.club
    QUALIFY 1 = row_number() OVER (
        PARTITION BY game_id, play_id, play_date, own.player_id, frame_id
        ORDER BY round(squared, 6), other.player_id
    )
),
compared AS (
    SELECT *, sqrt(squared) AS cushion, defender_id <> lag(defender_id) OVER (
        PARTITION BY game_id, play_id, play_date, player_id ORDER BY frame_id
    ) AS changed
    FROM nearest
)
SELECT game_id, play_id, player_id, play_date, count(cushion) AS frames,
       avg(cushion) AS mean_cushion, min(cushion) AS min_cushion,
       arg_max(cushion, frame_id) AS final_cushion, arg_max(defender_id, frame_id) AS defender_id,
       count(*) FILTER (changed) AS defender_changes
FROM ({PRESNAP_FEATURES}) LEFT JOIN compared USING (game_id, play_id, player_id, play_date)
GROUP BY game_id, play_id, player_id, play_date
"""
