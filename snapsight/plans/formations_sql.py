"""DuckDB SQL equivalents of the formation jobs."""

from snapsight.plans.features_sql import DATED_FRAMES, FINAL_POSITIONS, PRESNAP_FEATURES

BALL_POSITION = f"""
SELECT game_id, play_id, play_date, frame_id AS ball_frame, x AS ball_x, y AS ball_y
FROM ({DATED_FRAMES})
WHERE is_presnap AND club = 'football'
QUALIFY row_number() OVER (
    PARTITION BY game_id, play_id, play_date
    ORDER BY frame_id, file_week DESC, x DESC NULLS LAST, y DESC NULLS LAST
) = 1
"""

BALL_RELATIVE_POSITIONS = f"""
SELECT game_id, play_id, player_id, play_date, roster_position, final_x, final_y, ball_x, ball_y,
    final_x - ball_x AS x_relative, final_y - ball_y AS y_relative
FROM ({PRESNAP_FEATURES}) LEFT JOIN ({BALL_POSITION}) USING (game_id, play_id, play_date)
"""

MIRRORED_ALIGNMENT = f"""
WITH directions AS (
    SELECT game_id, play_id, play_direction
    FROM tracking
    WHERE play_direction IN ('left', 'right')
    GROUP BY game_id, play_id, play_direction
    QUALIFY row_number() OVER (
        PARTITION BY game_id, play_id ORDER BY count(*) DESC, play_direction DESC
    ) = 1
)
SELECT game_id, play_id, player_id, play_date, roster_position, play_direction,
    x_relative * CASE play_direction WHEN 'right' THEN 1 WHEN 'left' THEN -1 END AS forward_offset,
    y_relative * CASE play_direction WHEN 'right' THEN 1 WHEN 'left' THEN -1 END AS lateral_offset
FROM ({BALL_RELATIVE_POSITIONS}) LEFT JOIN directions USING (game_id, play_id)
"""

FORMATION_SUMMARY = f"""
WITH ball AS ({BALL_POSITION}),
line AS (
    SELECT game_id, play_id, play_date, avg(final_x - ball_x) AS line_x
    FROM ({FINAL_POSITIONS}) JOIN ball USING (game_id, play_id, play_date)
    WHERE roster_position IN ('C', 'G', 'T')
    GROUP BY ALL
), offence AS (
    SELECT game_id, play_id, play_date, offense_formation, receiver_alignment,
        count(*) FILTER (roster_position = 'WR' AND final_y < ball_y) AS num_wr_left,
        count(*) FILTER (roster_position = 'WR' AND final_y > ball_y) AS num_wr_right,
        avg(final_x - ball_x) FILTER (roster_position = 'RB') AS back_x,
        avg(final_x - ball_x) FILTER (roster_position = 'TE') AS tight_end_x,
        count(*) FILTER (in_motion_at_ball_snap) AS num_players_in_motion,
        max(final_y - ball_y) - min(final_y - ball_y) AS spread,
        sum(total_distance) AS distance
    FROM ({PRESNAP_FEATURES}) LEFT JOIN ball USING (game_id, play_id, play_date)
    GROUP BY ALL
)
SELECT game_id, play_id, play_date, num_wr_left, num_wr_right,
    round(back_x, 6) AS rb_avg_depth, num_players_in_motion,
    round(spread, 6) AS offense_horizontal_spread, round(distance, 6) AS team_total_distance,
    round(line_x, 6) AS avg_ol_x, round(tight_end_x, 6) AS avg_te_x,
    round(tight_end_x - line_x, 6) AS te_position_relative_to_ol,
    offense_formation, receiver_alignment
FROM offence LEFT JOIN line USING (game_id, play_id, play_date)
"""

FORMATION_PROFILES = f"""
SELECT offense_formation, receiver_alignment, count(*) AS play_count,
    avg(CAST(num_players_in_motion > 0 AS DOUBLE)) AS motion_share,
    avg(offense_horizontal_spread) AS mean_spread,
    avg(abs(rb_avg_depth)) AS mean_rb_distance,
    median(team_total_distance) AS median_team_distance
FROM ({FORMATION_SUMMARY})
GROUP BY ALL
"""

TWO_TIGHT_END_PLAYS = f"""
SELECT game_id, play_id, play_date, count(*) AS num_tes, count(*) OVER () AS two_te_count
FROM ({PRESNAP_FEATURES})
WHERE roster_position = 'TE'
GROUP BY game_id, play_id, play_date
HAVING count(*) = 2
"""

PERSONNEL_GROUPINGS = f"""
WITH line_ups AS (
    SELECT game_id, play_id, play_date, possession_club,
        count(*) FILTER (roster_position IN ('RB', 'FB')) AS backs,
        count(*) FILTER (roster_position = 'TE') AS tight_ends,
        count(*) FILTER (roster_position = 'WR') AS wide_receivers
    FROM ({PRESNAP_FEATURES}) JOIN (SELECT DISTINCT * FROM plays) USING (game_id, play_id)
    GROUP BY ALL
)
SELECT possession_club, backs, tight_ends, wide_receivers, count(*) AS play_count,
    count(*) / sum(count(*)) OVER (PARTITION BY possession_club) AS club_share
FROM line_ups
GROUP BY possession_club, backs, tight_ends, wide_receivers
"""
