"""DuckDB SQL equivalents of the encoding and weighting jobs."""

from snapsight.plans.features_sql import (
    COMPLETE_EXAMPLES,
    LABELED_EXAMPLES,
    PRESNAP_FEATURES,
)


def _one_hot_sql(column: str, training_table: str) -> str:
    """Build SQL that one-hot encodes ``examples.<column>`` using the training table's vocabulary."""
    subquery = f"""
        SELECT coalesce(list(CAST((known = examples.{column}) IS TRUE AS DOUBLE)
            ORDER BY uses DESC, known), [])
        FROM (SELECT {column} AS known, count(*) AS uses FROM {training_table} GROUP BY ALL)
        WHERE known IS NOT NULL
    """
    return f"({subquery})"


CATEGORY_INDEX = f"""
WITH pairs AS (
    SELECT unnest(['offense_formation', 'receiver_alignment', 'roster_position']) AS column_name,
        unnest([offense_formation, receiver_alignment, roster_position]) AS category, 1 AS uses
    FROM ({PRESNAP_FEATURES})
    UNION ALL
    SELECT unnest(['offense_formation', 'receiver_alignment', 'roster_position']), NULL, 0
)
SELECT column_name, category,
    CAST(row_number() OVER (
        PARTITION BY column_name ORDER BY category IS NULL, sum(uses) DESC, category
    ) - 1 AS INTEGER) AS category_index,
    CAST(sum(uses) AS BIGINT) AS examples
FROM pairs
GROUP BY column_name, category
"""

ONE_HOT_CATEGORIES = f"""
WITH examples AS MATERIALIZED (
    SELECT *, (week_no <= 7) IS TRUE AS is_training
    FROM ({PRESNAP_FEATURES}) LEFT JOIN games USING (game_id)
), training AS (SELECT * FROM examples WHERE is_training)
SELECT game_id, play_id, player_id, play_date, is_training,
    {_one_hot_sql("offense_formation", "training")} AS formation_vec,
    {_one_hot_sql("receiver_alignment", "training")} AS alignment_vec,
    {_one_hot_sql("roster_position", "training")} AS position_vec
FROM examples
"""

FEATURE_VECTORS = f"""
WITH complete AS MATERIALIZED ({COMPLETE_EXAMPLES})
SELECT game_id, play_id, player_id, play_date,
    [final_x, final_y, mean_speed, max_speed, mean_acceleration, max_acceleration, total_distance,
        mean_direction, change_in_direction, shift_numeric, in_motion_numeric]
    || {_one_hot_sql("offense_formation", "complete")}
    || {_one_hot_sql("receiver_alignment", "complete")}
    || {_one_hot_sql("roster_position", "complete")} AS features,
    label
FROM complete AS examples
"""

CLASS_BALANCE = f"""
SELECT label, count(*) AS examples, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM ({LABELED_EXAMPLES})
GROUP BY label
"""

CLASS_WEIGHTS = f"""
SELECT game_id, play_id, player_id, play_date, label,
    count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS class_weight
FROM ({COMPLETE_EXAMPLES})
"""
