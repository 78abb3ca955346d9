"""Experiments that train and compare several forests on materialized, complete examples."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from snapsight.columns import PLAY_KEY, TRACK_KEY
from snapsight.functions.splits import SEED, assign_fold
from snapsight.models.balance import UNWEIGHTED, ClassCounts
from snapsight.models.forest import (
    DEFAULT_FOREST,
    ForestSettings,
    RecipientModel,
    SingleClassError,
    TrainingSet,
)
from snapsight.models.training import (
    CONCURRENT_FITS,
    QUALITY_FIELDS,
    SETTINGS_FIELDS,
    best_settings,
    divide,
    evaluate,
)
from snapsight.sources.literals import create_small_dataframe
from snapsight.workspace import run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrossValidationResult:
    """One ``report`` row per grid point and fold, and the best model refitted on all examples."""

    report: DataFrame
    model: RecipientModel


def cross_validate(
    examples: DataFrame,
    grid: Sequence[ForestSettings],
    num_folds: int = 3,
    seed: int = SEED,
) -> CrossValidationResult:
    """Select the best settings by mean PR AUC, using k-fold cross-validation grouped by play.

    PR AUC suits a rare positive class better than ROC AUC, which is inflated by the many easy
    negatives. A fold without both classes has null AUCs and is excluded from the mean.
    """
    spark = examples.sparkSession
    fold = assign_fold(PLAY_KEY, num_folds, seed)

    def evaluate_fold(fold_no: int) -> list[dict]:
        validation_df = examples.filter(fold == fold_no)
        results = _evaluate_grid(examples.filter(fold != fold_no), validation_df, grid)
        for result in results:
            result.update(
                fold_no=fold_no,
                pr_auc=result["pr_auc"] if result["negatives"] else None,
            )
        return results

    fold_results = run_concurrently(
        spark, evaluate_fold, range(1, num_folds + 1), CONCURRENT_FITS
    )
    grid_results = dict(zip(grid, zip(*fold_results)))
    mean_aucs = {
        params: _mean_pr_auc(results) for params, results in grid_results.items()
    }
    best_params = best_settings(mean_aucs)
    model = TrainingSet(examples).fit(best_params)
    logger.info("Refitted %s on all examples.", model.settings)

    report = create_small_dataframe(
        spark,
        [
            {
                **asdict(params),
                **result,
                "mean_pr_auc": mean_aucs[params],
                "is_best": params == best_params,
            }
            for params, results in grid_results.items()
            for result in results
        ],
        f"{SETTINGS_FIELDS}, fold_no int, n long, positives long, roc_auc double, pr_auc double, "
        "mean_pr_auc double, is_best boolean",
    )
    return CrossValidationResult(report, model)


def weekly_backtest(
    examples: DataFrame, last_week: int = 9, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Run an expanding-window backtest over ``week_no`` 1 to ``last_week``.

    Each week after the first is evaluated with a forest trained on all earlier weeks. Its metrics
    are null if those weeks contain only one class.
    """
    week = col("week_no")
    examples = examples.filter(week.between(1, last_week))
    week_counts = dict(examples.groupBy(week).count().collect())

    def evaluate_week(week_no: int) -> dict:
        train_df = examples.filter(week < week_no)
        test_df = examples.filter(week == week_no)
        (result,) = _evaluate_grid(train_df, test_df, [settings])
        return {
            **result,
            "week_no": week_no,
            "train_rows": sum(count for w, count in week_counts.items() if w < week_no),
            "test_rows": result["n"],
            "test_positives": result["positives"],
        }

    test_weeks = sorted(week_counts, reverse=True)[:-1]  # Start the slowest fits first.
    results = run_concurrently(
        examples.sparkSession, evaluate_week, test_weeks, CONCURRENT_FITS
    )
    return create_small_dataframe(
        examples.sparkSession,
        reversed(results),
        "week_no int, train_rows long, test_rows long, test_positives long, "
        "tp long, fp long, tn long, fn long, roc_auc double",
    )


def compare_feature_sets(
    examples: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate one forest per numeric feature set, on the same train/test split grouped by play."""
    train_df, test_df = divide(examples, PLAY_KEY)

    def evaluate_feature_set(name: str) -> dict:
        training_set = TrainingSet(train_df, feature_sets[name])
        metrics = evaluate(training_set.fit(settings), test_df)
        return {
            "feature_set": name,
            "width": training_set.encoding.width,
            "train_rows": training_set.classes.total,
            "test_rows": metrics["n"],
            "test_auc": metrics["roc_auc"],
        }

    return create_small_dataframe(
        examples.sparkSession,
        run_concurrently(
            examples.sparkSession, evaluate_feature_set, feature_sets, CONCURRENT_FITS
        ),
        "feature_set string, width int, train_rows long, test_rows long, test_auc double",
    )


def compare_class_weighting(
    examples: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compare a forest's test metrics under ``balanced`` class weighting and under ``none``."""
    train_df, test_df = divide(examples, TRACK_KEY)
    training_set = TrainingSet(train_df)
    weightings = {
        "balanced": training_set.classes.balanced_weights(),
        "none": UNWEIGHTED,
    }

    def evaluate_weighting(name: str) -> dict:
        weights = weightings[name]
        return {
            "weighting": name,
            "positive_weight": weights.positive,
            "negative_weight": weights.negative,
            **evaluate(training_set.fit(settings, weights), test_df),
        }

    return create_small_dataframe(
        examples.sparkSession,
        run_concurrently(
            examples.sparkSession, evaluate_weighting, weightings, CONCURRENT_FITS
        ),
        "weighting string, positive_weight double, negative_weight double, n long, "
        + QUALITY_FIELDS,
    )


def _evaluate_grid(
    train_df: DataFrame, test_df: DataFrame, grid: Sequence[ForestSettings]
) -> list[dict]:
    """Return test metrics per grid point, or only class counts if ``train_df`` lacks a class."""
    try:
        training_set = TrainingSet(train_df)
    except SingleClassError as error:
        logger.warning("Skipped a trial. %s", error)
        class_counts = ClassCounts.of(test_df)
        return [
            {"n": class_counts.total, **asdict(class_counts), "pr_auc": None}
            for _ in grid
        ]
    return [evaluate(training_set.fit(settings), test_df) for settings in grid]


def _mean_pr_auc(results: Sequence[dict]) -> float | None:
    pr_aucs = [result["pr_auc"] for result in results if result["pr_auc"] is not None]
    return fmean(pr_aucs) if pr_aucs else None
