"""Check that approximate statistics stay within their error bounds."""

import numpy as np
import pytest

from snapsight.columns import MEASURES
from snapsight.operators.profiles import feature_bin_edges, weekly_distinct_counts
from snapsight.plans import baseline, statistics
from snapsight.plans.baseline_sql import ROC_AUC_EXACT
from snapsight.plans.features_sql import COMPLETE_EXAMPLES, DATED_FRAMES
from snapsight.sources.season import read_table
from tests.helpers import assert_same_rows, rows_by, run_sql, values

EXACT_COUNTS_SQL = """
SELECT file_week, count(*), count(DISTINCT (game_id, play_id)), count(DISTINCT player_id),
    count(DISTINCT (game_id, play_id, player_id)) FILTER (player_id IS NOT NULL)
FROM tracking GROUP BY ROLLUP (file_week)
"""

SPEEDS_SQL = f"""
SELECT roster_position, if(is_presnap, 'before_snap', 'other') AS phase, list(s) AS speeds
FROM ({DATED_FRAMES}) JOIN players USING (player_id) WHERE s IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, population, quantile):
    is_close = np.isclose(population, estimate, rtol=1e-9, atol=0)
    assert is_close.any()
    assert np.mean((population < estimate) & ~is_close) <= quantile + 0.002
    assert np.mean((population < estimate) | is_close) >= quantile - 0.002


def test_bin_edges(spark, data_dir):
    examples = run_sql(COMPLETE_EXAMPLES, data_dir)
    actual = rows_by(
        statistics.feature_bin_edges(spark, data_dir), "feature", "edge_no"
    )
    assert len(actual) == len(MEASURES) * 127
    assert {row.n for row in actual.values()} == {examples.num_rows}
    for feature in MEASURES:
        edges = [actual[feature, edge_no].edge for edge_no in range(1, 128)]
        assert edges == sorted(edges)
        for edge_no, edge in enumerate(edges, start=1):
            assert_near_quantile(edge, examples[feature].to_numpy(), edge_no / 128)


def test_empty_input_has_no_bin_edges(spark):
    assert feature_bin_edges(spark.range(0), ["id"]).count() == 0


def test_speed_quantiles(spark, data_dir):
    quantiles_df = statistics.speed_quantiles_by_position(spark, data_dir)
    actual = rows_by(quantiles_df, "roster_position", "phase")
    groups = run_sql(SPEEDS_SQL, data_dir).to_pylist()
    assert len(actual) == len(groups)
    for group in groups:
        row = actual[group["roster_position"], group["phase"]]
        speeds = np.array(group["speeds"])
        assert (row.frames, row.max_speed) == (len(speeds), speeds.max())
        for estimate, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_near_quantile(estimate, speeds, quantile)


def test_distinct_counts(spark, data_dir):
    actual = rows_by(statistics.weekly_distinct_counts(spark, data_dir), "file_week")
    exact = [
        tuple(row.values()) for row in run_sql(EXACT_COUNTS_SQL, data_dir).to_pylist()
    ]
    assert len(actual) == len(exact)
    for week, row_count, *distinct_counts in exact:
        assert actual[week].row_count == row_count
        assert actual[week][2:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_dir):
    df = read_table(spark, large_dir, "tracking")
    duplicated_df = df.unionByName(df.sample(0.5, seed=1)).repartition(5, "frame_id")
    assert_same_rows(
        weekly_distinct_counts(duplicated_df).drop("row_count"),
        weekly_distinct_counts(df).drop("row_count"),
    )


def test_empty_input_has_zero_total_counts(spark, tiny_dir):
    empty_df = read_table(spark, tiny_dir, "tracking").filter("file_week < 0")
    assert values(weekly_distinct_counts(empty_df)) == [(None, 0, 0, 0, 0)]


def test_baseline_binned_roc_auc(spark, data_dir):
    (exact,) = run_sql(
        f"FROM ({ROC_AUC_EXACT}) WHERE segment = 'ALL'", data_dir
    ).to_pylist()
    assert values(baseline.roc_auc_binned(spark, data_dir)) == [
        (
            exact["positives"],
            exact["negatives"],
            pytest.approx(exact["roc_auc"], abs=0.005),
        )
    ]
