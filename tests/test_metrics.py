import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from snapsight.functions.vectors import apply_threshold, predict_class
from snapsight.operators import metrics
from snapsight.operators.picks import likely_recipients
from snapsight.sources.literals import create_small_dataframe
from tests.helpers import pairwise_auc, physical_plan, rows_by, values

SCORES = [0.9, 0.8, 0.6, 0.5, 0.5, 0.3, 0.2, 0.2, 0.1, 0.05]
LABELS = [1, 0, 1, 1, 0, 1, 0, 0, 0, 0]


def make_scored_df(spark, scores, labels):
    records = [
        {"score": score, "label": float(label)} for score, label in zip(scores, labels)
    ]
    return create_small_dataframe(spark, records, "score double, label double")


def test_compare_rules_handles_boundary_scores_and_zero_denominators(spark):
    score = col("score")
    rules = {
        "likelier": predict_class(score),
        "eager": apply_threshold(score),
        "never": apply_threshold(score, 1.0),
    }
    assert values(
        metrics.compare_rules(make_scored_df(spark, SCORES, LABELS), rules)
    ) == [
        ("eager", 4, 2, 4, 0, 2 / 3, 1, 4 / 5),
        ("likelier", 2, 1, 5, 2, 2 / 3, 1 / 2, 4 / 7),
        ("never", 0, 0, 6, 4, 0, 0, 0),
    ]


def test_classification_report(spark):
    df = make_scored_df(spark, SCORES + [None], LABELS + [1]).withColumnRenamed(
        "score", "probability"
    )
    report_df = metrics.classification_report(df)
    assert values(
        report_df, "n", "positives", *metrics.CONFUSION_METRICS, "roc_auc"
    ) == [(10, 4, 2, 1, 5, 2, 2 / 3, 1 / 2, 4 / 7, 0.8125)]


def test_roc_and_pr_auc_match_reference_with_tied_scores(spark, like_large_data):
    rng = np.random.default_rng(1)
    labels = (rng.random(3_000) < 0.2).astype(int)
    scores = np.where(rng.random(3_000) < 1 / 3, 0.5, np.round(rng.normal(labels), 2))
    df = make_scored_df(spark, scores + 0.0, labels)
    areas = metrics.curve_areas(df, "score").first()
    exact_evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName="areaUnderPR", numBins=0
    )
    assert areas.roc_auc == pytest.approx(pairwise_auc(scores, labels), abs=1e-12)
    assert areas.pr_auc == pytest.approx(exact_evaluator.evaluate(df), abs=1e-12)


@pytest.mark.parametrize(
    ("labels", "pr_auc"), [([1, 1], 1.0), ([0, 0], None), ([], None)]
)
def test_roc_auc_is_null_without_both_classes(spark, labels, pr_auc):
    df = make_scored_df(spark, [0.2, 0.7], labels)
    assert values(metrics.curve_areas(df, "score"), "roc_auc", "pr_auc") == [
        (None, pr_auc)
    ]
    assert values(metrics.binned_roc_auc(df, "score"), "n", "roc_auc") == [
        (len(labels), None)
    ]


@pytest.mark.parametrize("shape", ["smooth", "narrow", "rare positives beside a tie"])
def test_binned_roc_auc_is_within_tolerance_across_score_distributions(spark, shape):
    rng = np.random.default_rng(2)
    labels = (
        rng.random(20_000) < (0.0005 if shape.startswith("rare") else 0.05)
    ).astype(int)
    scores = rng.normal(labels)
    if shape == "narrow":
        scores = np.append(0.5 + scores[:-1] * 1e-9, 1e6)
    elif shape.startswith("rare"):
        scores = np.where(labels == 1, 1e-12, np.where(scores < 1, 0.0, scores))
    binned = metrics.binned_roc_auc(
        make_scored_df(spark, scores, labels), "score"
    ).first()
    assert (binned.positives, binned.n) == (labels.sum(), len(labels))
    assert binned.roc_auc == pytest.approx(pairwise_auc(scores, labels), abs=0.002)


def test_f1_tie_selects_higher_threshold(spark):
    curve_df = metrics.threshold_curve(
        make_scored_df(spark, [4.0, 3.0, 2.0, 1.0], [1, 0, 0, 1]), "score"
    )
    assert values(curve_df, "threshold", "f1", "is_best") == [
        (1, 2 / 3, False),
        (2, 2 / 5, False),
        (3, 1 / 2, False),
        (4, 2 / 3, True),
    ]


def test_likely_recipients_selects_highest_probability_regardless_of_label(spark):
    candidates_df = spark.sql("""
        SELECT 1 AS game_id, DATE '2024-09-08' AS play_date, 'WR' AS roster_position, *
        FROM VALUES (1, 7, 0.6D, 1), (1, 5, 0.6D, 0), (1, 2, 0.1D, 1), (2, 9, 0.2D, 0)
            AS rows (play_id, player_id, probability, label)
        """)
    recipients_df = likely_recipients(candidates_df)
    tied, single = (rows_by(recipients_df, "play_id")[play_id] for play_id in (1, 2))
    assert (tied.player_id, tied.label, tied.runner_up_probability) == (5, 0, 0.6)
    assert (tied.candidates, tied.recipients) == (3, 2)
    assert (single.player_id, single.recipients, single.runner_up_probability) == (
        9,
        0,
        None,
    )
    assert "row_number(), 2, Partial" in physical_plan(recipients_df)
