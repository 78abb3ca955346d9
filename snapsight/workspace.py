"""Shared storage for intermediate results, and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from snapsight.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder, reachable by every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may fall back to a temporary folder; on a cluster that would leave each
    machine with a different part of the data.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="snapsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary directory inside the shared folder that the caller can delete after use."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = new_scratch_path(spark, purpose)
        self._file_system, self._location = files.resolve_hadoop_path(spark, self.path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, folder: str = "") -> DataFrame:
    """Write ``df`` as Parquet, by default to the shared folder, and read it back.

    Unlike a checkpoint, the result supports column pruning and has accurate size statistics. A
    checkpoint inherits its source plan's size estimate, which quickly grows to millions of digits
    in iterative joins.
    """
    folder = folder or new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Call ``job`` on every item, ``parallelism`` at a time, and return the results in order.

    The calls inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
