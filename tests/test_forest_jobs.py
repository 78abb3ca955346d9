"""Tests for the model jobs, using full-size random forests evaluated on held-out data."""

from functools import cache

import numpy as np
import pytest

from snapsight.columns import DATED_PLAY_KEY, MEASURES, TRACK_KEY
from snapsight.models.forest import DEFAULT_FOREST, RecipientModel
from snapsight.plans import forests, incremental
from snapsight.plans.baseline_sql import USAGE_BASELINE_SCORES
from snapsight.plans.features_sql import COMPLETE_EXAMPLES
from snapsight.plans.ingest_sql import CSV_TO_LABELED_EXAMPLES
from tests.helpers import pairwise_auc, rows_by, run_sql

KEY = list(TRACK_KEY)


def as_pandas(table):
    return table.to_pandas().sort_values(KEY, ignore_index=True)


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    """Cache training so that jobs using the same parameter grid and season share one run."""
    cached_train = cache(forests._train)

    def train_once(spark, data_dir, grid=(DEFAULT_FOREST,)):
        return cached_train(spark, data_dir, tuple(grid))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forests, "_train", train_once)
        yield


@pytest.fixture(scope="module")
def scoring_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("scoring"))


@pytest.fixture(scope="module")
def examples(large_dir):
    query = f"FROM ({COMPLETE_EXAMPLES}) LEFT JOIN games USING (game_id)"
    return as_pandas(run_sql(query, large_dir))


@pytest.fixture(scope="module")
def scores(spark, large_dir):
    return as_pandas(forests.forest_scores(spark, large_dir).toArrow())


@pytest.fixture(scope="module")
def later_scores(spark, large_dir, scoring_folder):
    scores_df = forests.saved_model_scores_new_weeks(spark, large_dir, scoring_folder)
    return as_pandas(scores_df.toArrow())


def test_full_season_model_meets_minimum_auc(spark, large_dir):
    labels = run_sql(COMPLETE_EXAMPLES, large_dir)["label"].to_numpy()
    report = rows_by(forests.train_and_evaluate(spark, large_dir), "split")
    assert sum(row.n for row in report.values()) == len(labels)
    assert sum(row.positives for row in report.values()) == labels.sum()
    for row in report.values():
        assert (row.tp + row.fp + row.tn + row.fn, row.tp + row.fn) == (
            row.n,
            row.positives,
        )
    assert report["test"].roc_auc >= 0.73


def test_csv_to_model_report_end_to_end(spark, large_dir):
    test_row = rows_by(forests.csv_to_model_report(spark, large_dir), "split")["test"]
    settings = (
        test_row.num_trees,
        test_row.max_depth,
        test_row.max_bins,
        test_row.min_child_rows,
    )
    assert settings == (200, 10, 128, 50)
    assert test_row.roc_auc >= 0.6


def test_every_complete_example_is_scored(scores, examples):
    assert scores[[*KEY, "label"]].equals(examples[[*KEY, "label"]])
    assert scores.probability.between(0, 1).all()
    np.testing.assert_allclose(scores.raw_score, 200 * scores.probability)
    test_scores = scores[scores.split == "test"]
    assert pairwise_auc(test_scores.probability, test_scores.label) >= 0.73


def test_training_summary(spark, large_dir, scores):
    summary = rows_by(forests.training_summary(spark, large_dir), "label")
    class_counts = scores[scores.split == "train"].label.value_counts().to_dict()
    assert {label: row.examples for label, row in summary.items()} == class_counts


def test_lower_threshold_changes_predictions_but_not_probabilities(
    spark, large_dir, scores
):
    predictions = as_pandas(forests.forest_recall_threshold(spark, large_dir).toArrow())
    np.testing.assert_allclose(
        predictions.probability, scores[scores.split == "test"].probability
    )
    assert (predictions.custom_prediction == (predictions.probability >= 0.3)).all()
    assert predictions[predictions.label == 1].custom_prediction.mean() >= 0.75
    assert (predictions.custom_prediction == 0).mean() >= 0.1


def test_base_probability_plus_contributions_equals_score(spark, large_dir, scores):
    explanations = (
        forests.forest_prediction_explanations(spark, large_dir).toPandas().groupby(KEY)
    )
    reconstructed = (
        explanations.base_probability.first() + explanations.contribution.sum()
    )
    np.testing.assert_allclose(reconstructed, scores.probability)


def test_calibration_reports_overestimated_probabilities(spark, large_dir, scores):
    report = (
        forests.forest_calibration(spark, large_dir).toPandas().sort_values("band_no")
    )
    for split, split_scores in scores.groupby("split"):
        bins, bin_edges = report[report.split == split], np.arange(11) / 10
        assert (
            bins.n.tolist()
            == np.histogram(split_scores.probability, bin_edges)[0].tolist()
        )
        assert (
            bins.positives.sum() == split_scores.label.sum() and (bins.n > 0).sum() >= 5
        )
        assert (bins.gap.isna() == (bins.n == 0)).all()
        mean_gap = (bins.gap * bins.n).sum() / len(split_scores)
        assert (
            mean_gap
            == pytest.approx((split_scores.probability - split_scores.label).mean())
            and mean_gap > 0.1
        )
        lower_positive_rate, upper_positive_rate = (
            half.positives.sum() / half.n.sum() for half in (bins[:5], bins[5:])
        )
        assert upper_positive_rate >= 2.5 * lower_positive_rate


def test_holdout_tuning(spark, large_dir, scores, tmp_path):
    tuning_df = forests.forest_holdout_tuning(spark, large_dir, str(tmp_path))
    report = rows_by(tuning_df, "num_trees", "max_depth")
    assert set(report) == {(50, 5), (50, 10), (200, 5), (200, 10)}
    (best,) = (row for row in report.values() if row.is_best)
    assert (
        best.validation_auc
        == max(row.validation_auc for row in report.values())
        >= 0.73
    )
    saved_settings = RecipientModel.load(spark, f"{tmp_path}/model").settings
    assert (saved_settings.num_trees, saved_settings.max_depth) == (
        best.num_trees,
        best.max_depth,
    )
    assert best.fit_rows + best.validation_rows == (scores.split == "train").sum()


def test_cross_validation(spark, large_dir, examples, tmp_path):
    report = forests.forest_cross_validation(spark, large_dir, str(tmp_path)).toPandas()
    saved_settings = RecipientModel.load(spark, f"{tmp_path}/model").settings
    assert (report.is_best == (report.max_depth == saved_settings.max_depth)).all()
    assert report.groupby("max_depth").n.sum().to_dict() == {
        5: len(examples),
        10: len(examples),
    }
    assert report.is_best.sum() == 3 and (report.roc_auc >= 0.72).all()
    assert (report[report.is_best].mean_pr_auc == report.mean_pr_auc.max()).all()


def test_weekly_backtest(spark, large_dir, examples):
    report = (
        forests.forest_weekly_backtest(spark, large_dir).toPandas().set_index("week_no")
    )
    weekly_counts = examples.groupby("week_no").size()
    assert report.test_rows.to_dict() == weekly_counts[1:].to_dict()
    assert (
        report.train_rows.to_dict()
        == (weekly_counts.cumsum() - weekly_counts)[1:].to_dict()
    )
    assert (
        report.query("train_rows >= 1000 and test_rows >= 1000").roc_auc.min() >= 0.68
    )


def test_formation_features_add_nine_slots_and_preserve_row_count(
    spark, large_dir, examples
):
    baseline, with_formation = sorted(
        forests.forest_with_formation_features(spark, large_dir).collect()
    )
    assert with_formation.width == baseline.width + 9
    assert (with_formation.train_rows, with_formation.test_rows) == (
        baseline.train_rows,
        baseline.test_rows,
    )
    assert with_formation.train_rows + with_formation.test_rows == len(examples)
    assert min(baseline.test_auc, with_formation.test_auc) >= 0.73


def test_class_weights_improve_recall(spark, large_dir):
    balanced, unweighted = sorted(
        forests.forest_class_weight_effect(spark, large_dir).collect()
    )
    assert balanced.recall > unweighted.recall
    assert (balanced.n, balanced.tp + balanced.fn) == (
        unweighted.n,
        unweighted.tp + unweighted.fn,
    )
    for row in (balanced, unweighted):
        assert 1 / row.positive_weight + 1 / row.negative_weight == pytest.approx(2)
        assert row.roc_auc >= 0.6


def test_roster_position_has_higher_importance_than_field_coordinates(spark, large_dir):
    ranking = rows_by(forests.forest_feature_importance(spark, large_dir), "feature")
    assert sorted(row.importance_rank for row in ranking.values()) == list(range(1, 15))
    for coordinate in ("final_x", "final_y"):
        assert ranking["roster_position"].importance > ranking[coordinate].importance


def test_logistic_coefficients_cover_every_slot(spark, large_dir, examples):
    categories = examples[
        ["offense_formation", "receiver_alignment", "roster_position"]
    ]
    coefficients_by_slot = rows_by(
        forests.logistic_coefficients(spark, large_dir), "slot"
    )
    assert sorted(coefficients_by_slot) == list(
        range(-1, 11 + categories.nunique().sum())
    )


def test_saved_model_scores_later_weeks(spark, later_scores, examples, scoring_folder):
    assert as_pandas(spark.read.parquet(f"{scoring_folder}/scores").toArrow()).equals(
        later_scores
    )
    assert (
        RecipientModel.load(spark, f"{scoring_folder}/model").settings == DEFAULT_FOREST
    )
    later_examples = examples[examples.week_no > 7].reset_index(drop=True)
    assert later_scores[[*KEY, "week_no", "label"]].equals(
        later_examples[[*KEY, "week_no", "label"]]
    )
    assert pairwise_auc(later_scores.probability, later_scores.label) >= 0.73


def test_last_timeline_frame_matches_saved_model_score(spark, large_dir, later_scores):
    timeline = (
        forests.recipient_probability_timeline(spark, large_dir).toArrow().to_pandas()
    )
    assert (
        timeline.probability.isna() == timeline[list(MEASURES)].isna().any(axis=1)
    ).all()
    last_frames = timeline.loc[timeline.groupby(KEY).frame_id.idxmax()]
    np.testing.assert_allclose(
        later_scores[KEY].merge(last_frames).probability, later_scores.probability
    )


def test_tuned_model_predicts_recipients_from_csv(spark, large_dir, tmp_path):
    predictions = forests.csv_to_recipient_scores(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    expected = (
        run_sql(CSV_TO_LABELED_EXAMPLES, large_dir).to_pandas().dropna(subset=MEASURES)
    )
    assert len(predictions) == len(expected) == len(predictions.merge(expected))
    assert pairwise_auc(predictions.probability, predictions.label) >= 0.72
    assert (predictions.custom_prediction == (predictions.probability >= 0.3)).all()
    assert predictions[predictions.label == 1].custom_prediction.mean() >= 0.75
    assert (predictions.validation_pr_auc >= predictions.runner_up_pr_auc).all()
    saved_settings = RecipientModel.load(spark, f"{tmp_path}/model").settings
    assert set(predictions.feature_subset) == {saved_settings.feature_subset}


def test_likely_recipient_has_highest_saved_model_score_per_play(
    spark, large_dir, later_scores
):
    recipients = as_pandas(
        forests.likely_recipient_per_play(spark, large_dir).toArrow()
    )
    top_score_indices = later_scores.groupby(list(DATED_PLAY_KEY)).probability.idxmax()
    assert (
        recipients.player_id.tolist()
        == later_scores.player_id[top_score_indices].tolist()
    )
    assert recipients.candidates.sum() == len(later_scores)
    assert recipients.label.mean() > later_scores.label.mean()


def test_forest_and_baseline_are_evaluated_on_same_rows(spark, large_dir, later_scores):
    baseline_scores = (
        run_sql(USAGE_BASELINE_SCORES, large_dir).to_pandas().drop(columns="label")
    )
    joined_scores = later_scores.merge(baseline_scores, how="left").fillna({"score": 0})
    report = rows_by(forests.forest_vs_usage_baseline(spark, large_dir), "scorer")
    for scorer, score in [
        ("forest", joined_scores.probability),
        ("usage_baseline", joined_scores.score),
    ]:
        assert report[scorer].n == len(joined_scores)
        assert report[scorer].roc_auc == pytest.approx(
            pairwise_auc(score, joined_scores.label)
        )


def test_streamed_scores_equal_batch_scores(
    spark, large_dir, later_scores, examples, tmp_path
):
    def run_stream():
        scores_df = incremental.stream_recipient_scores(spark, large_dir, str(tmp_path))
        return as_pandas(scores_df.toArrow())

    streamed_scores = run_stream()
    assert streamed_scores[KEY].equals(examples[KEY])
    np.testing.assert_allclose(
        streamed_scores.probability[examples.week_no > 7], later_scores.probability
    )
    assert run_stream().equals(streamed_scores)
    assert len(list(tmp_path.glob("model/*/forest"))) == 1
