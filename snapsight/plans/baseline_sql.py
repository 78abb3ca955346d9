"""DuckDB reference queries for the baseline jobs."""

USAGE_BASELINE_SCORES = """
WITH appearances AS (
    SELECT DISTINCT game_id, play_id, player_id, roster_position,
        (was_targeted_receiver OR had_rush_attempt) IS TRUE AS got_ball
    FROM player_play JOIN players USING (player_id)
    WHERE roster_position IN ('QB', 'RB', 'FB', 'TE', 'WR')
)
SELECT game_id, play_id, player_id, roster_position,
    count(*) OVER earlier AS earlier_plays,
    count(*) FILTER (got_ball) OVER earlier AS earlier_positives,
    earlier_positives / greatest(earlier_plays, 1) AS score,
    CAST(got_ball AS DOUBLE) AS label
FROM appearances
WINDOW earlier AS (
    PARTITION BY player_id ORDER BY game_id, play_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""

_SEGMENTED_SCORES = f"""
SELECT unnest([roster_position, 'ALL']) AS segment, score, label FROM ({USAGE_BASELINE_SCORES})
"""

_CONFUSION_METRICS = """
    count(*) FILTER (predicted AND label = 1) AS tp,
    count(*) FILTER (predicted AND label = 0) AS fp,
    count(*) FILTER (NOT predicted AND label = 0) AS tn,
    count(*) FILTER (NOT predicted AND label = 1) AS fn,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    CASE WHEN tp > 0 THEN 2 * "precision" * recall / ("precision" + recall) ELSE 0 END AS f1
"""

# Rank-sum (Mann-Whitney U) formula for ROC AUC. Rows need a label and the mean rank of their score.
RANK_SUM_AUC = """
    count(mean_rank) FILTER (label = 1) AS positives,
    count(mean_rank) FILTER (label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc
"""

ROC_AUC_EXACT = f"""
SELECT segment, {RANK_SUM_AUC}
FROM (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM ({_SEGMENTED_SCORES})
    WINDOW rising AS (PARTITION BY segment ORDER BY score)
)
GROUP BY segment
"""

PR_CURVE_AREA = f"""
WITH points AS (
    SELECT DISTINCT segment, score,
        count(*) OVER whole AS n, CAST(sum(label) OVER whole AS BIGINT) AS positives,
        sum(label) OVER falling / nullif(positives, 0) AS recall,
        avg(label) OVER falling AS hit_rate
    FROM ({_SEGMENTED_SCORES})
    WINDOW whole AS (PARTITION BY segment), falling AS (PARTITION BY segment ORDER BY score DESC)
), strips AS (
    SELECT *, recall - lag(recall, 1, 0) OVER falling AS width,
        (hit_rate + lag(hit_rate, 1, hit_rate) OVER falling) / 2 AS height
    FROM points
    WINDOW falling AS (PARTITION BY segment ORDER BY score DESC)
)
SELECT segment, n, positives, sum(width * height) AS pr_auc FROM strips GROUP BY ALL
"""

THRESHOLD_CURVE = f"""
WITH cells AS (
    SELECT DISTINCT score AS threshold,
        count(*) FILTER (label = 1) OVER falling AS tp,
        count(*) FILTER (label = 0) OVER falling AS fp,
        count(*) FILTER (label = 0) OVER () - fp AS tn,
        count(*) FILTER (label = 1) OVER () - tp AS fn
    FROM ({USAGE_BASELINE_SCORES})
    WINDOW falling AS (ORDER BY score DESC)
), rates AS (
    SELECT *, tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        fp / greatest(fp + tn, 1) AS false_positive_rate
    FROM cells
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM rates
"""

CONFUSION_METRICS = f"""
WITH scores AS ({USAGE_BASELINE_SCORES})
SELECT 'default' AS rule_name, {_CONFUSION_METRICS}
FROM (SELECT label, score > 0.5 AS predicted FROM scores)
UNION ALL
SELECT 'favor_recall', {_CONFUSION_METRICS}
FROM (SELECT label, score >= 0.3 AS predicted FROM scores)
"""

METRICS_BY_WEEK_AND_FORMATION = f"""
SELECT week_no, offense_formation, count(*) AS n, {_CONFUSION_METRICS}
FROM (SELECT *, score >= 0.3 AS predicted FROM ({USAGE_BASELINE_SCORES}))
LEFT JOIN games USING (game_id)
LEFT JOIN (SELECT DISTINCT * FROM plays) USING (game_id, play_id)
GROUP BY week_no, offense_formation
"""
