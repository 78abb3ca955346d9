import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from snapsight.operators.ordered import exact_median, running_totals
from snapsight.sources.literals import create_small_dataframe
from tests.helpers import assert_same_rows, values


@pytest.mark.parametrize("by", [[], ["team"], ["team", "half"]])
def test_running_totals_match_window_aggregation(spark, by, like_large_data):
    row_id = col("id")
    df = spark.range(5_000).select(
        when(row_id % 3 == 0, -1).when(row_id % 3 == 1, row_id % 40).alias("team"),
        (row_id % 2).alias("half"),
        F.hash(row_id).alias("moment"),
        (row_id % 7).alias("points"),
    )
    window = Window.partitionBy(*by)
    preceding_window = window.orderBy(desc("moment")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = df.withColumns(
        {
            "points_before": zeroifnull(F.sum("points").over(preceding_window)),
            "points_total": F.sum("points").over(window),
        }
    )
    assert_same_rows(running_totals(df, by, [desc("moment")], ["points"]), expected_df)


def test_exact_median_of_odd_even_tied_and_null_groups(spark, like_large_data):
    rng = random.Random(3)
    groups = {
        size: [float(rng.randint(0, 5)) for _ in range(size)] for size in range(1, 40)
    }
    groups[None] = [rng.random() for _ in range(1_000)]
    records = [
        {"key": key, "value": value} for key, group in groups.items() for value in group
    ]
    records += [{"key": 1}, {"key": 99}]
    medians_df = exact_median(
        create_small_dataframe(spark, records, "key int, value double"),
        ["key"],
        "value",
    )
    assert dict(values(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }
