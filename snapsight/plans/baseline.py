"""Jobs that compute and evaluate a baseline score from each player's historical usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapsight.columns import PLAY_KEY
from snapsight.functions.vectors import apply_threshold, predict_class
from snapsight.operators import metrics, usage
from snapsight.operators.joins import lookup_join
from snapsight.sources.season import Season


def usage_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline score: each eligible player's ``got_ball`` rate over prior plays."""
    return usage.usage_baseline_scores(Season.from_parquet(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's exact ROC AUC, overall and per position."""
    return _baseline_auc_by_segment(spark, data_dir).select(
        "segment", "positives", "negatives", "roc_auc"
    )


def pr_curve_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's precision-recall AUC, overall and per position."""
    return _baseline_auc_by_segment(spark, data_dir).select(
        "segment", "n", "positives", "pr_auc"
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's ROC AUC from about 1,000 score bins."""
    return metrics.binned_roc_auc(usage_baseline_scores(spark, data_dir), "score").drop(
        "n"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's ROC and precision-recall points per threshold, flagging the best F1."""
    return metrics.threshold_curve(usage_baseline_scores(spark, data_dir), "score")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix for the default and recall-oriented rules."""
    score = col("score")
    rules = {"default": predict_class(score), "favor_recall": apply_threshold(score)}
    return metrics.compare_rules(usage_baseline_scores(spark, data_dir), rules)


def metrics_by_week_and_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's classification metrics by week and formation at a threshold of 0.3."""
    season = Season.from_parquet(spark, data_dir)
    scores = lookup_join(
        usage.usage_baseline_scores(season), season.weeks(), ["game_id"]
    )
    scores = scores.join(season.plays("offense_formation"), list(PLAY_KEY), "left")
    group_cols = ("week_no", "offense_formation")
    confusion_df = metrics.confusion_matrix(
        scores, apply_threshold(col("score")), group_cols
    )
    row_count = sum(map(col, metrics.CONFUSION_CELLS)).alias("n")
    return metrics.with_precision_recall_f1(confusion_df).select(
        *group_cols, row_count, *metrics.CONFUSION_METRICS
    )


def _baseline_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = metrics.with_segments(
        usage_baseline_scores(spark, data_dir), "roster_position"
    )
    return metrics.curve_areas(scores, "score", ["segment"])
