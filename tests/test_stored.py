import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import IntegerType, StructType

from snapsight.sources import batches
from snapsight.sources.literals import create_small_dataframe
from snapsight.sources.stored import AppendTable, KeyedTable
from tests.helpers import physical_plan, values

SCHEMA = StructType().add("key", IntegerType()).add("value", IntegerType())


def pairs(spark, mapping: dict):
    return create_small_dataframe(
        spark, [{"key": k, "value": v} for k, v in mapping.items()], SCHEMA
    )


def test_append_is_idempotent_per_batch_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "new"), SCHEMA)
    assert values(table.read()) == []
    for batch_name, value in [("a-1", 1), ("b", 1), ("a-1", 2)]:
        table.append(batch_name, pairs(spark, {7: value}))
    assert values(table.read()) == [(7, 1), (7, 1)]
    assert values(table.read("b")) == [(7, 1)]


def test_live_directory_count_and_commit_listings_stay_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "TIER_BATCHES", 3)
    monkeypatch.setattr(batches, "PAGE_SIZE", 3)
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for i in range(10):
        table.append(f"batch-{i}", pairs(spark, {i: 0}))
    assert len(table.live()) == 2
    assert values(table.read(), "key") == [(i,) for i in range(10)]
    assert values(table.read_before("batch-8"), "key") == [(i,) for i in range(8)]
    commit_dirs = (path for path in (tmp_path / "_commits").rglob("*") if path.is_dir())
    assert max(len(list(commit_dir.glob("[!.]*"))) for commit_dir in commit_dirs) == 3


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge("first", pairs(spark, {1: 1}))
    value = when(col("id") < 900, 5).otherwise(raise_error("disk on fire"))
    failing_df = spark.range(1_000).select(
        col("id").cast("int").alias("key"), value.alias("value")
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        table.merge("second", failing_df)
    assert values(table.read()) == [(1, 1)] and table.merged() == ["first"]
    table.merge("second", pairs(spark, {1: 2}))
    assert values(table.read()) == [(1, 2)]


def test_upserts_and_deletes_match_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "TIER_BATCHES", 3)
    rng = random.Random(8)
    keys = [None, *range(7)]
    expected = {}
    for i in range(10):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        upserts = {
            key: rng.choice([i, None]) for key in rng.sample(keys, rng.randint(0, 4))
        }
        deletes = dict.fromkeys(rng.sample(keys, 3))
        table.merge(
            f"batch-{i}", pairs(spark, upserts), replacing=pairs(spark, deletes)
        )
        table.merge("batch-0", pairs(spark, {0: -1}))
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert values(table.read()) == values(pairs(spark, expected))
    assert table.merged() == [f"batch-{i}" for i in range(10)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2


def test_key_filter_is_pushed_down_to_file_scan(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_name in ("first", "second"):
        table.merge(batch_name, pairs(spark, {1: 1}))
    assert "GreaterThan(key,5)" in physical_plan(table.read().filter("key > 5"))
