"""Tests for model training, tuning and explainability, using small forests on synthetic data."""

import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from snapsight.columns import NUMERIC_FEATURES
from snapsight.models import experiments
from snapsight.models.balance import ClassCounts
from snapsight.models.encoding import FeatureEncoding
from snapsight.models.forest import (
    ForestSettings,
)
from snapsight.models.linear import fit_logistic_coefficients
from snapsight.workspace import materialize
from tests.helpers import rows_by, values

SMALL_FOREST_SETTINGS = ForestSettings(num_trees=12, max_depth=4, min_child_rows=10)
NUM_ROWS = 3_000


@pytest.fixture(scope="module")
def examples(spark):
    """Only max speed and position predict the label. Shift is constant and the rest is noise."""
    row_id = col("id")

    def uniform_noise(salt):
        return pmod(xxhash64(lit(salt), row_id), lit(1_000)) / 1_000

    def random_choice(*choices):
        return lit(list(choices))[
            (uniform_noise(str(choices)) * len(choices)).cast("int")
        ]

    df = spark.range(NUM_ROWS).withColumns(
        {
            "game_id": lit(1),
            "play_id": floor(row_id / 6),
            "player_id": row_id % 6,
            "play_date": lit("2024-09-08").cast("date"),
            "week_no": (row_id % 4 + 1).cast("int"),
            **{name: uniform_noise(name) for name in NUMERIC_FEATURES},
            "shift_numeric": lit(0.0),
            "offense_formation": random_choice("SHOTGUN", "", 'a "b"\n×', None),
            "receiver_alignment": lit(None).cast("string"),
            "roster_position": random_choice("QB", "RB", "WR"),
        }
    )
    signal = col("max_speed") + 0.4 * (col("roster_position") == "RB").cast("int")
    label = (signal + 0.3 * uniform_noise("luck") > 1.15).cast("double")
    return materialize(df.withColumn("label", label))


def positive_rate(node) -> float:
    return node.impurityStats[1] / sum(node.impurityStats)


def feature_at(encoding: FeatureEncoding, slot: int) -> str:
    return next(name for name, slots in encoding.slots.items() if slot in slots)


def weighted_gini(node) -> float:
    return sum(node.impurityStats) * 2 * positive_rate(node) * (1 - positive_rate(node))


def test_cross_validation_evaluates_each_example_once_per_grid_point(examples):
    cv_result = experiments.cross_validate(
        examples, [replace(SMALL_FOREST_SETTINGS, max_depth=1), SMALL_FOREST_SETTINGS]
    )
    report = cv_result.report.toPandas()
    for depth, folds in report.groupby("max_depth"):
        assert sorted(folds.fold_no) == [1, 2, 3]
        assert (folds.n.sum(), folds.positives.sum()) == (
            NUM_ROWS,
            ClassCounts.of(examples).positives,
        )
        assert (folds.n % 6 == 0).all()
        np.testing.assert_allclose(folds.mean_pr_auc, folds.pr_auc.mean())
        assert (folds.is_best == (depth == 4)).all()
    assert cv_result.model.settings == SMALL_FOREST_SETTINGS


def test_backtest_trains_on_earlier_weeks_only(examples):
    """Week 1 has no positives, and the last week's labels are inverted."""
    row_id = col("id")
    week = col("week_no")
    label = col("label")
    weekly_df = examples.withColumns(
        {
            "label": when(week == 1, 0.0).when(week == 4, 1 - label).otherwise(label),
            "week_no": when(row_id < 4, 10).when(
                row_id >= 8, lit([0, 1, 2, 3, 7])[week]
            ),
        }
    )
    results = rows_by(
        experiments.weekly_backtest(weekly_df, settings=SMALL_FOREST_SETTINGS),
        "week_no",
    )
    assert {
        week_no: (row.train_rows, row.test_rows) for week_no, row in results.items()
    } == {
        2: (748, 748),
        3: (1496, 748),
        7: (2244, 748),
    }
    assert results[2].test_positives > 0 and results[2][4:] == (None,) * 5
    assert results[3].roc_auc > 0.85 and results[7].roc_auc < 0.15
    assert sum(results[3][4:8]) == 748
    assert results[3].tp + results[3].fn == results[3].test_positives


def test_logistic_coefficients_match_newtons_method(examples):
    encoder = FeatureEncoding.learn(examples)
    pdf = (
        encoder.with_indexes(examples)
        .select(encoder.array.alias("slots"), "label")
        .toPandas()
    )
    features = np.stack(pdf.slots)
    labels = pdf.label.to_numpy()
    std = features.std(axis=0)
    scaled = (features - features.mean(axis=0)) / np.where(std > 0, std, np.inf)
    design = np.column_stack([np.ones(NUM_ROWS), scaled])
    weights = 0.5 / np.where(labels == 1, labels.sum(), NUM_ROWS - labels.sum())
    ridge = np.diag([0] + [0.01] * features.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - labels)) + ridge @ coefficients
        hessian = (design.T * weights * probs * (1 - probs)) @ design + ridge
        coefficients -= np.linalg.solve(hessian, gradient)

    actual = dict(values(fit_logistic_coefficients(examples)))
    assert list(actual) == list(range(-1, features.shape[1]))
    np.testing.assert_allclose(list(actual.values()), coefficients, atol=0.002)
    assert actual[NUMERIC_FEATURES.index("shift_numeric")] == 0


def test_logistic_coefficients_are_empty_for_single_class(examples):
    assert fit_logistic_coefficients(examples.where("label = 1")).count() == 0
