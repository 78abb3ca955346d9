import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from snapsight.operators.joins import lookup_join, salted_join, union_all
from snapsight.sizing import measured_bytes
from tests.helpers import assert_same_rows, physical_plan, values

NUM_ROWS = 30_000


@pytest.fixture
def rows(spark):
    """Skewed input: a third of the rows are duplicates with key 0, and a third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    value = when(bucket > 0, col("id"))
    return spark.range(NUM_ROWS, numPartitions=24).select(
        key.alias("key"), value.alias("value")
    )


@pytest.fixture
def facts(spark):
    """Lookup table of even keys. Its join key is an int, narrower than the long key in `rows`."""
    even_df = spark.range(0, NUM_ROWS, 2)
    return even_df.select(
        col("id").cast("int").alias("key"), (col("id") * 10).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(rows, facts, how, like_large_data):
    assert_same_rows(
        salted_join(rows, facts, ["key"], how), rows.join(facts, "key", how)
    )


def test_salted_join_keeps_all_matches_for_hot_key(rows, facts, like_large_data):
    dup_keys_df = facts.unionByName(facts.withColumn("fact", col("fact") + 1))
    assert_same_rows(
        salted_join(rows, dup_keys_df, ["key"]), rows.join(dup_keys_df, "key", "left")
    )


def test_salted_join_result_does_not_depend_on_key_source(rows, facts, like_large_data):
    wrong_hot_key_df = rows.withColumn("key", lit(4).cast("long"))
    joined_df = salted_join(rows, facts, ["key"], key_source=wrong_hot_key_df)
    assert_same_rows(joined_df, rows.join(facts, "key", "left"))


def test_salted_join_balances_duplicate_and_null_keys(
    rows, facts, like_large_data, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "32")

    def get_max_partition_size(df):
        return max(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )

    assert get_max_partition_size(rows.join(facts, "key", "left")) >= NUM_ROWS / 3
    assert get_max_partition_size(salted_join(rows, facts, ["key"])) < NUM_ROWS / 10


def test_uniform_keys_skip_salting_and_extra_shuffle(spark, facts, like_large_data):
    df = spark.range(NUM_ROWS).select((col("id") % 1_000).alias("key"), "id")
    plan = physical_plan(
        salted_join(df, facts, ["key"]).groupBy("key", "id").agg(F.sum("fact"))
    )
    assert "_piece" not in plan and plan.count("Exchange") == 2


def test_lookup_join_broadcasts_when_measured_size_is_small(spark, rows, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    small_df = spark.range(100_000).groupBy((col("id") % 5).alias("key")).count()
    plan = physical_plan(lookup_join(rows, small_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_join_shuffles_above_broadcast_threshold(rows, facts, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "1k")
    plan = physical_plan(lookup_join(rows, facts, ["key"]))
    assert "SortMergeJoin" in plan and "_piece" in plan


def test_measured_bytes_includes_string_binary_and_array_columns(spark):
    text_df = spark.range(10).select(repeat(lit("é"), 500).alias("text"))
    assert 10_000 < measured_bytes(text_df) < 11_000
    assert (
        10_000 < measured_bytes(text_df.select(array("text").alias("texts"))) < 11_000
    )
    assert 10_000 < measured_bytes(text_df.select(col("text").cast("binary"))) < 11_000
    assert measured_bytes(text_df.limit(0)) == 0


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    df = spark.sql("SELECT 1 AS x, 2 AS y")
    assert values(union_all([df, df.select("y", "x"), df])) == [(1, 2)] * 3
