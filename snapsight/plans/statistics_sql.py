"""DuckDB reference queries for the exact descriptive statistics jobs."""

from snapsight.columns import CATEGORIES, NUMERIC_FEATURES
from snapsight.plans.baseline_sql import RANK_SUM_AUC
from snapsight.plans.features_sql import (
    COMPLETE_EXAMPLES,
    LABELED_EXAMPLES,
    MEASURE_NAMES,
    MEASURE_VALUES,
)

GOT_BALL_RATES = f"""
SELECT CAST(3 - grouping(roster_position) - grouping(offense_formation)
        - grouping(receiver_alignment) AS INTEGER) AS detail,
    roster_position, offense_formation, receiver_alignment,
    count(*) AS examples, count(*) FILTER (got_ball) AS positives, avg(label) AS got_ball_rate
FROM ({LABELED_EXAMPLES})
GROUP BY ROLLUP (roster_position, offense_formation, receiver_alignment)
HAVING count(*) > 0
"""

MOTION_EFFECT = f"""
SELECT roster_position,
    in_motion_at_ball_snap IS TRUE AS in_motion, shift_since_lineset IS TRUE AS shifted,
    count(*) AS examples, count(*) FILTER (got_ball) AS positives, avg(label) AS got_ball_rate,
    avg(label) / nullif(any_value(position_rate), 0) AS lift,
    avg(total_distance) AS mean_total_distance
FROM (
    SELECT *, avg(label) OVER (PARTITION BY roster_position) AS position_rate
    FROM ({LABELED_EXAMPLES})
)
GROUP BY ALL
"""

FEATURE_AUC_RANKING = f"""
SELECT feature, {RANK_SUM_AUC}, greatest(roc_auc, 1 - roc_auc) AS separation
FROM (
    SELECT feature, label,
        CASE WHEN value IS NOT NULL
            THEN (rank() OVER rising + count(*) OVER rising) / 2 END AS mean_rank
    FROM ({MEASURE_VALUES})
    WINDOW rising AS (PARTITION BY feature ORDER BY round(value, 9) NULLS LAST)
)
RIGHT JOIN (SELECT unnest({MEASURE_NAMES}) AS feature) USING (feature)
GROUP BY feature
"""

WEEKLY_FEATURE_DRIFT = f"""
WITH examples AS (FROM ({COMPLETE_EXAMPLES}) JOIN games USING (game_id)),
paired AS (
    SELECT weeks.week_no, examples.week_no <= 7 AS is_training, examples.* EXCLUDE (week_no)
    FROM (SELECT DISTINCT week_no FROM examples WHERE week_no > 7) weeks
    JOIN examples ON examples.week_no <= 7 OR examples.week_no = weeks.week_no
),
cells AS (
    SELECT week_no, is_training, feature, round(value, 9) AS number, NULL AS category
    FROM paired UNPIVOT (value FOR feature IN ({", ".join(NUMERIC_FEATURES)}))
    UNION ALL
    SELECT week_no, is_training, feature, NULL, value
    FROM paired UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(CATEGORIES)}))
),
tallies AS (
    SELECT week_no, feature, number, category,
           count(*) FILTER (is_training) AS train, count(*) FILTER (NOT is_training) AS later
    FROM cells GROUP BY ALL
),
shares AS (
    SELECT *, train / sum(train) OVER whole - later / sum(later) OVER whole AS gap,
           sum(train) OVER so_far / sum(train) OVER whole
               - sum(later) OVER so_far / sum(later) OVER whole AS running_gap,
           number NOT BETWEEN min(number) FILTER (train > 0) OVER whole
                          AND max(number) FILTER (train > 0) OVER whole AS is_outside
    FROM tallies
    WINDOW whole AS (PARTITION BY week_no, feature),
           so_far AS (PARTITION BY week_no, feature ORDER BY number)
)
SELECT week_no, feature, sum(train)::BIGINT AS train_rows, sum(later)::BIGINT AS week_rows,
       if(count(number) > 0, max(abs(running_gap)), sum(abs(gap)) / 2) AS drift,
       sum(if(is_outside OR train = 0 AND category IS NOT NULL, later, 0))::BIGINT AS unseen_rows
FROM shares GROUP BY week_no, feature HAVING sum(train) > 0
"""
