"""Jobs that train, tune, apply and explain the ball recipient model.

Jobs that take a ``folder`` save the final model to its ``model`` subfolder and any scores to
``scores``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from snapsight.columns import (
    DATED_PLAY_KEY,
    MEASURES,
    NUMERIC_FEATURES,
    PLAYER_PLAY_KEY,
    TEAM_MEASURES,
    TRACK_KEY,
)
from snapsight.functions.splits import TEST, in_training_weeks
from snapsight.functions.vectors import RECALL_THRESHOLD, apply_threshold
from snapsight.models import experiments, explain, linear
from snapsight.models.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    RecipientModel,
    TrainingSet,
    settings_grid,
)
from snapsight.models.training import (
    PR_AREA,
    TrainingRun,
    compare_settings,
    divide,
    train,
)
from snapsight.operators.examples import (
    complete_examples,
    complete_examples_by_week,
    examples_by_frame,
    has_complete_measures,
    labeled_examples,
    filter_complete_examples,
)
from snapsight.operators.formation import formation_summary
from snapsight.operators.metrics import CONFUSION_METRICS, curve_areas
from snapsight.operators.picks import likely_recipients
from snapsight.operators.usage import usage_baseline_scores
from snapsight.sizing import ensure_parallelism
from snapsight.sources.deliveries import Deliveries
from snapsight.sources.season import Season
from snapsight.sources.warehouse import load_warehouse
from snapsight.workspace import new_scratch_path, materialize_as_parquet

logger = logging.getLogger(__name__)


def csv_to_model_report(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[ForestSettings] = (DEFAULT_FOREST,),
) -> DataFrame:
    """Train a random forest from raw CSV files and report its settings and train/test metrics.

    ``data_dir`` may contain the files directly. Rejected lines and incomplete examples are
    excluded, and the training class balance is logged. If ``grid`` has several candidates, the one
    with the best ROC AUC on a holdout from the training set is refitted on the full training set.
    """
    season = load_warehouse(Deliveries.open(spark, data_dir)).season()
    return train(labeled_examples(season), grid).report()


def csv_to_recipient_scores(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    *,
    csv_dir: str = "",
    grid: Sequence[ForestSettings] = tuple(
        settings_grid(feature_subset=["sqrt", "onethird"])
    ),
    metric: str = PR_AREA,
    threshold: float = RECALL_THRESHOLD,
) -> DataFrame:
    """Tune and save a forest on the loaded season, then flag likely recipients in raw CSV files.

    The candidate with the best holdout ``metric`` is refitted on all complete examples, with ties
    broken by grid order. The CSV files are read from ``csv_dir`` (default: ``data_dir``) and used
    only for scoring. Their rejected lines and incomplete examples are excluded and counted.
    """
    examples = complete_examples(Season.from_parquet(spark, data_dir))
    train_df, validation_df = divide(examples, TRACK_KEY)
    trials = compare_settings(TrainingSet(train_df), validation_df, grid)
    best_trial, *other_trials = sorted(
        trials, key=lambda trial: -(trial.area(metric) or 0)
    )
    folder = folder or new_scratch_path(spark, "scoring")
    model = _save_and_reload(
        spark, TrainingSet(examples).fit(best_trial.settings), folder
    )

    warehouse = load_warehouse(
        Deliveries.open(spark, csv_dir or data_dir), f"{folder}/warehouse"
    )
    logger.info("Set aside %d rejected lines.", warehouse.quarantine().count())
    auc_metrics = {
        "validation_pr_auc": best_trial.validation_pr_auc,
        "runner_up_pr_auc": other_trials[0].validation_pr_auc if other_trials else None,
    }
    scores = model.score(
        ensure_parallelism(complete_examples(warehouse.season()))
    ).select(
        *TRACK_KEY,
        "label",
        "probability",
        apply_threshold(col("probability"), threshold).alias("custom_prediction"),
        lit(best_trial.settings.feature_subset).alias("feature_subset"),
        *(lit(auc).cast("double").alias(name) for name, auc in auc_metrics.items()),
    )
    return materialize_as_parquet(scores, f"{folder}/scores")


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[ForestSettings] = (DEFAULT_FOREST,),
) -> DataFrame:
    """Fit the class-weighted forest and report metrics for the training and test splits."""
    report = _train(spark, data_dir, grid).report()
    return report.select("split", "n", "positives", *CONFUSION_METRICS, "roc_auc")


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a training run: class counts and weights, excluded examples and hyperparameters."""
    return _train(spark, data_dir).summary()


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every training and test example with the player's probability of getting the ball."""
    scores = _train(spark, data_dir).scores()
    return scores.select(
        *TRACK_KEY, "label", "split", "raw_score", "probability", "prediction"
    )


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed positive rate in each probability bin."""
    return _train(spark, data_dir).calibration()


def forest_recall_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test examples, adding a prediction at a 0.3 threshold for higher recall."""
    custom_prediction = apply_threshold(col("probability")).alias("custom_prediction")
    scores = _train(spark, data_dir).scores(TEST)
    return scores.select(
        *TRACK_KEY, "label", "probability", "prediction", custom_prediction
    )


def forest_holdout_tuning(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Grid search tree count and depth on a holdout from the training set, then refit the best."""
    grid = settings_grid(num_trees=[50, 200], max_depth=[5, 10])
    run = _train(spark, data_dir, grid)
    if folder:
        run.model.save(spark, f"{folder}/model")
    return run.tuning_report().drop("feature_subset", "validation_pr_auc")


def forest_cross_validation(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Select tree depth by PR AUC using 3-fold cross-validation grouped by play, then refit."""
    examples = complete_examples(Season.from_parquet(spark, data_dir))
    cv_result = experiments.cross_validate(examples, settings_grid(max_depth=[5, 10]))
    if folder:
        cv_result.model.save(spark, f"{folder}/model")
    return cv_result.report.drop("num_trees", "max_bins", "min_child_rows")


def forest_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an expanding-window backtest: train on all earlier weeks and test on the next."""
    examples = complete_examples_by_week(Season.from_parquet(spark, data_dir))
    return experiments.weekly_backtest(examples)


def forest_with_formation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model using only player features with one that also uses formation features."""
    season = Season.from_parquet(spark, data_dir)
    formation_features = formation_summary(season).select(
        *DATED_PLAY_KEY, *TEAM_MEASURES
    )
    joined = labeled_examples(season).join(
        formation_features, list(DATED_PLAY_KEY), "left"
    )
    examples, _ = filter_complete_examples(joined.fillna(0, TEAM_MEASURES))
    return experiments.compare_feature_sets(
        examples,
        {
            "player": NUMERIC_FEATURES,
            "player_and_team": NUMERIC_FEATURES + TEAM_MEASURES,
        },
    )


def forest_class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precision and recall with and without class weighting."""
    return experiments.compare_class_weighting(
        complete_examples(Season.from_parquet(spark, data_dir))
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-snap feature importances of a forest fitted on all complete examples."""
    model = TrainingSet(complete_examples(Season.from_parquet(spark, data_dir))).fit()
    return explain.feature_importance(spark, model)


def forest_prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each example's predicted probability into per-feature contributions."""
    run = _train(spark, data_dir)
    return explain.explain_scores(run.model, ensure_parallelism(run.examples))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted logistic regression and return one coefficient per encoded feature."""
    return linear.fit_logistic_coefficients(
        complete_examples(Season.from_parquet(spark, data_dir))
    )


def saved_model_scores_new_weeks(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train on weeks 1-7, save and reload the model, and write its scores for later weeks."""
    examples = complete_examples_by_week(Season.from_parquet(spark, data_dir))
    folder = folder or new_scratch_path(spark, "scoring")
    model = _save_and_reload(
        spark, TrainingSet(examples.filter(in_training_weeks())).fit(), folder
    )
    scores = model.score(ensure_parallelism(examples.filter(~in_training_weeks())))
    scores = scores.select(*TRACK_KEY, "week_no", "label", "probability", "prediction")
    return materialize_as_parquet(scores, f"{folder}/scores")


def likely_recipient_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely ball recipient for each play after week 7."""
    return likely_recipients(_score_later_weeks(Season.from_parquet(spark, data_dir)))


def recipient_probability_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each eligible player frame by frame, using a model trained on weeks 1-7."""
    season = Season.from_parquet(spark, data_dir)
    model = TrainingSet(
        complete_examples_by_week(season).filter(in_training_weeks())
    ).fit()
    frames = materialize_as_parquet(examples_by_frame(season))
    scored = model.score(ensure_parallelism(frames.filter(has_complete_measures())))
    timeline = scored.unionByName(
        frames.filter(~has_complete_measures()), allowMissingColumns=True
    )
    frame_columns = "frame_id", "frames_to_snap"
    return timeline.select(
        *TRACK_KEY, *frame_columns, *MEASURES, "label", "probability"
    )


def forest_vs_usage_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest with a historical usage baseline on the same examples after week 7."""
    season = Season.from_parquet(spark, data_dir)
    baseline_scores = usage_baseline_scores(season).select(*PLAYER_PLAY_KEY, "score")
    joined = _score_later_weeks(season).join(
        baseline_scores, list(PLAYER_PLAY_KEY), "left"
    )
    scorers = {"forest": col("probability"), "usage_baseline": zeroifnull("score")}
    scores = joined.withColumns(scorers).unpivot(
        "label", list(scorers), "scorer", "value"
    )
    return curve_areas(scores, "value", ["scorer"])


def _save_and_reload(
    spark: SparkSession, model: RecipientModel, folder: str
) -> RecipientModel:
    """Save the model under ``folder`` and return the reloaded copy."""
    model.save(spark, f"{folder}/model")
    logger.info("Stored the model in %s/model.", folder)
    return RecipientModel.load(spark, f"{folder}/model")


def _score_later_weeks(season: Season) -> DataFrame:
    examples = complete_examples_by_week(season)
    model = TrainingSet(examples.filter(in_training_weeks())).fit()
    return model.score(ensure_parallelism(examples.filter(~in_training_weeks())))


def _train(
    spark: SparkSession,
    data_dir: str,
    grid: Sequence[ForestSettings] = (DEFAULT_FOREST,),
) -> TrainingRun:
    return train(labeled_examples(Season.from_parquet(spark, data_dir)), grid)
