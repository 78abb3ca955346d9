from types import SimpleNamespace

import pytest
from pyspark.sql.functions import current_timestamp

from snapsight.sizing import ensure_parallelism
from snapsight.workspace import (
    materialize,
    new_scratch_path,
    run_concurrently,
    shared_folder,
)


def make_stub_session(master: str, conf: dict):
    """Return a minimal SparkSession stub for resolving the shared folder."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert shared_folder(session) == "hdfs:///scratch"
    assert new_scratch_path(session, "model").startswith("hdfs:///scratch/model-")
    assert new_scratch_path(session, "model") != new_scratch_path(session, "model")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, {}))


def test_local_session_reuses_fallback_temp_dir():
    session = make_stub_session("local[4]", {})
    assert shared_folder(session) == shared_folder(session)


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(spark.range(5).select(current_timestamp()))
    assert materialized_df.collect() == materialized_df.collect()


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "analytics")
    results = run_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(5), 3
    )
    assert results == [(n, "analytics") for n in range(5)]


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert (
        ensure_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
