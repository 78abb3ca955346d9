"""Unweighted binary classification metrics, computed for any number of groups in one pass.

Inputs have a ``label`` of 1.0 or 0.0. ``group_cols`` lists the grouping columns, such as the split
or the week; without it the result is a single row. Rows with a null score are ignored.
"""

from collections.abc import Mapping, Sequence
from math import inf, nextafter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from snapsight.functions.arithmetic import ratio_or_zero, sum_or_zero
from snapsight.functions.vectors import DEFAULT_THRESHOLD
from snapsight.operators.ordered import running_totals
from snapsight.workspace import materialize

CONFUSION_CELLS = ("tp", "fp", "tn", "fn")
CONFUSION_METRICS = (*CONFUSION_CELLS, "precision", "recall", "f1")
OVERALL = "ALL"


def confusion_matrix(
    df: DataFrame, prediction: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count true and false positives and negatives for a 1.0/0.0 ``prediction``."""
    return df.groupBy(*group_cols).agg(*_confusion_aggregates(prediction))


def compare_rules(df: DataFrame, predictions: Mapping[str, Column]) -> DataFrame:
    """Return one row of confusion counts, precision, recall and F1 per named prediction rule."""
    confusion_df = df.agg(
        *(
            struct(*_confusion_aggregates(rule)).alias(name)
            for name, rule in predictions.items()
        )
    )
    per_rule = confusion_df.unpivot([], list(predictions), "rule_name", "cells")
    return with_precision_recall_f1(per_rule.select("rule_name", "cells.*"))


def with_precision_recall_f1(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 for the positive class. Each is 0 if its denominator is zero."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return confusion_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def curve_areas(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts and the exact areas under the ROC and precision-recall curves.

    ``roc_auc`` is the fraction of (positive, negative) pairs ranked correctly, with ties counted as
    0.5; it is null unless both classes are present. ``pr_auc`` applies the trapezoidal rule over all
    distinct scores, extending the first precision to recall 0; it is null without positives.
    """
    return (
        _cumulative_class_counts(df, score_col, group_cols)
        .groupBy(*group_cols)
        .agg(*_roc_aggregates(), _pr_auc())
    )


def binned_roc_auc(df: DataFrame, score_col: str, num_bins: int = 1000) -> DataFrame:
    """Compute class counts and approximate ROC AUC from about ``num_bins`` bins, without a full sort.

    Half of the bins each hold a single quantile value, and the rest hold the scores between adjacent
    quantiles. A frequent score therefore gets its own bin, and a bin of mixed scores holds at most
    about ``2 / num_bins`` of the rows, which also bounds the error.
    """
    scored = materialize(df.select(score_col, "label").dropna())
    quantiles = [i / (num_bins // 2) for i in range(1, num_bins // 2 + 1)]
    edges = sorted(
        set(scored.approxQuantile(score_col, quantiles, 0.1 / num_bins))
    ) or [0.0]
    splits = sorted({-inf, *edges, *(nextafter(edge, inf) for edge in edges), inf})
    binned = Bucketizer(splits=splits, inputCol=score_col, outputCol="bin").transform(
        scored
    )

    # An unpartitioned window is safe here because there is only one row per bin.
    cumulative_window = Window.orderBy(desc("bin"))
    bin_counts = _tallies(binned, "bin").withColumn(
        "positives_before",
        F.sum("positives").over(cumulative_window) - col("positives"),
    )
    return bin_counts.agg(*_roc_aggregates())


def threshold_curve(df: DataFrame, score_col: str) -> DataFrame:
    """Compute the confusion matrix and its rates using each distinct score as the ``threshold``.

    Rows at or above the threshold are predicted positive. ``is_best`` flags the highest F1, with
    ties broken by the higher threshold.
    """
    tp = col("positives_before") + col("positives")
    fp = col("negatives_before") + col("negatives")
    confusion_df = _cumulative_class_counts(df, score_col).select(
        col(score_col).alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (col("negatives_total") - fp).alias("tn"),
        (col("positives_total") - tp).alias("fn"),
    )
    curve = with_precision_recall_f1(confusion_df)
    best_threshold = curve.agg(F.max(struct("f1", "threshold"))["threshold"]).scalar()
    return curve.withColumns(
        {
            "false_positive_rate": ratio_or_zero(col("fp"), col("fp") + col("tn")),
            "is_best": col("threshold") == best_threshold,
        }
    )


def classification_report(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics for a model's ``probability``, predicting positive above 0.5.

    The confusion matrix and the curves share the same class counts, so each row is scored once.
    """
    predicted_positive = col("probability") > DEFAULT_THRESHOLD
    positives = col("positives")
    negatives = col("negatives")
    confusion_exprs = {
        "tp": when(predicted_positive, positives),
        "fp": when(predicted_positive, negatives),
        "tn": when(~predicted_positive, negatives),
        "fn": when(~predicted_positive, positives),
    }
    report = (
        _cumulative_class_counts(scored, "probability", group_cols)
        .groupBy(*group_cols)
        .agg(
            *_roc_aggregates(),
            _pr_auc(),
            *(
                sum_or_zero(count).alias(name)
                for name, count in confusion_exprs.items()
            ),
        )
    )
    return with_precision_recall_f1(report)


def with_segments(df: DataFrame, segment_col: str) -> DataFrame:
    """Explode each row into two, with ``segment`` set to its ``segment_col`` value and to ``ALL``."""
    return df.withColumn("segment", explode(array(segment_col, lit(OVERALL))))


def _confusion_aggregates(prediction: Column) -> list[Column]:
    actual = col("label") == 1
    predicted = prediction == 1
    return [
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & ~actual).alias("tn"),
        count_if(~predicted & actual).alias("fn"),
    ]


def _tallies(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    return (
        df.filter(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )


def _cumulative_class_counts(
    df: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct score, with its class counts and those of all higher scores."""
    class_counts = _tallies(df, score_col, group_cols)
    return running_totals(
        class_counts, group_cols, [desc(score_col)], ["positives", "negatives"]
    )


def _roc_aggregates() -> list[Column]:
    # Use doubles for pair counts: the product of two class counts can overflow 64 bits.
    concordant_pairs = F.sum(
        col("negatives") * (col("positives_before") + col("positives") / 2)
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return [
        sum_or_zero(col("positives") + col("negatives")).alias("n"),
        sum_or_zero("positives").alias("positives"),
        sum_or_zero("negatives").alias("negatives"),
        try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
    ]


def _pr_auc() -> Column:
    positives = col("positives")
    tp_before = col("positives_before")
    predicted_positives_before = tp_before + col("negatives_before")
    precision = try_divide(
        tp_before + positives, predicted_positives_before + positives + col("negatives")
    )
    precision_before = coalesce(
        try_divide(tp_before, predicted_positives_before), precision
    )
    trapezoid_sum = F.sum(positives * (precision_before + precision) / 2)
    return try_divide(trapezoid_sum, F.sum(positives)).alias("pr_auc")
